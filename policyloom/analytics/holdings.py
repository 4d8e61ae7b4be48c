"""Policy owners' holdings, income and exposure. The book may be heavily skewed towards one owner, e.g. an employer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.analytics.facts import distinct_policies, issue_dates, with_sum_assured
from policyloom.functions.columns import sum_amount
from policyloom.operators.intervals import as_of_join
from policyloom.operators.joins import filter_not_null
from policyloom.operators.sequences import (
    BLOCK_COLUMNS,
    assign_blocks,
    with_sequence_columns,
)
from policyloom.plans.headers import is_group_policy
from policyloom.sources.catalog import Sources

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14


def owner_exposure(sources: Sources) -> DataFrame:
    """Compute each owner's sum assured on in-force individual policies as a multiple of latest declared income."""
    in_force = sources.matching("policies", statcode=rules.IN_FORCE).filter(
        ~is_group_policy()
    )
    holdings = (
        with_sum_assured(
            filter_not_null(in_force, "cownnum")
            .select("chdrnum", "cownnum")
            .distinct(),
            sources,
        )
        .groupBy("cownnum")
        .agg(
            F.count("*").alias("policy_count"),
            sum_amount("sumins").alias("sum_assured"),
        )
    )
    latest_income = F.expr(
        "max(struct(datime IS NULL, datime, zyearinc01)).zyearinc01 AS income"
    )
    incomes = (
        sources["income"].groupBy(F.col("clntnum").alias("cownnum")).agg(latest_income)
    )
    income_multiple = F.expr(
        "if(income > 0, double(sum_assured) / double(income), NULL)"
    )
    return holdings.join(incomes, "cownnum", "left").withColumn(
        "income_multiple", income_multiple
    )


def income_at_issue(sources: Sources) -> DataFrame:
    """Join each issued policy to its owner's latest positive declared income as of the end of the issue date."""
    policies = distinct_policies(sources, "cownnum").join(
        issue_dates(sources), "chdrnum"
    )
    declarations = (
        sources["income"]
        .filter("zyearinc01 > 0 AND datime IS NOT NULL")
        .selectExpr(
            "clntnum AS cownnum",
            "date(datime) AS issue_date",
            "struct(datime AS declared_at, zyearinc01 AS income) AS declaration",
        )
    )
    joined = as_of_join(policies, declarations, "cownnum", "issue_date", "declaration")
    return joined.select("chdrnum", "cownnum", "issue_date", "declaration.*")


def income_history(sources: Sources) -> DataFrame:
    """Build each client's SCD Type 2 income history, with no gaps or overlaps. The latest version is open-ended.

    An unchanged income does not start a new version. If declarations share a timestamp, the highest is used.
    """
    declarations = filter_not_null(sources["income"], "clntnum", "datime")
    incomes = declarations.groupBy("clntnum", "datime").agg(
        F.max("zyearinc01").alias("income")
    )
    changes = (
        with_sequence_columns(
            assign_blocks(incomes, "clntnum", ["datime"], like=declarations),
            "clntnum",
            ["datime"],
            ["income"],
        )
        .filter("previous IS NULL OR previous.income IS DISTINCT FROM income")
        .select("clntnum", *BLOCK_COLUMNS, "datime", "income")
    )
    return with_sequence_columns(changes, "clntnum", ["datime"]).selectExpr(
        "clntnum",
        "datime AS valid_from",
        "following.datime AS valid_to",
        "income",
        "int(position) AS version_no",
    )


def product_cross_holding(sources: Sources) -> DataFrame:
    """Compute the shared owner count and lift for every pair of products with an owner in common.

    Each owner is reduced to a basket of products, bounded by the catalogue size. Identical baskets are counted
    before being exploded, and a single aggregation counts owners per pair, per product and overall.
    """
    baskets = (
        filter_not_null(sources["policies"], "cownnum", "cnttype")
        .groupBy("cownnum")
        .agg(F.sort_array(F.collect_set("cnttype")).alias("products"))
        .groupBy("products")
        .count()
    )
    # Null stands for "any product".
    owner_counts = (
        baskets.selectExpr("*", "explode(array_append(products, NULL)) AS product_a")
        .selectExpr(
            "*",
            "explode(array_append(filter(products, other -> other > product_a), NULL)) AS product_b",
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("owners"))
    )
    owners_per_product = owner_counts.filter("product_b IS NULL").select(
        "product_a", "owners"
    )
    total_owners = owner_counts.filter("product_a IS NULL").select("owners").scalar()
    return (
        owner_counts.withColumnRenamed("owners", "owners_both")
        .join(owners_per_product.toDF("product_b", "owners_b"), "product_b")
        .join(owners_per_product.toDF("product_a", "owners_a"), "product_a")
        .select("product_a", "product_b", "owners_both", "owners_a", "owners_b")
        .withColumn(
            "lift",
            F.expr("double(owners_both)")
            * total_owners
            / F.expr("double(owners_a) * owners_b"),
        )
    )


def build_reach_sketches(sources: Sources) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of owners per office and product."""
    return (
        filter_not_null(sources["policies"], "register_cd", "cnttype", "cownnum")
        .groupBy("register_cd", "cnttype")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("cownnum", HLL_LG_CONFIG_K).alias("owners"),
        )
    )


def owner_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct owners over a cube of office and product, from the output of `build_reach_sketches`."""
    return sketches.cube("register_cd", "cnttype").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("owner_estimate"),
    )

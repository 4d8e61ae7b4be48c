"""New business by month, channel, branch, agent and representative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyloom.analytics.facts import distinct_policies, issue_dates, with_sum_assured
from policyloom.functions.columns import sum_amount
from policyloom.functions.dates import display_date_to_month, month_number
from policyloom.operators.joins import left_join_all, lookup, filter_not_null
from policyloom.plans import terms
from policyloom.plans.attribution import policy_attribution
from policyloom.plans.report import is_reported, build_exclusion_inputs
from policyloom.sources.catalog import Sources

TRAILING_MONTHS = 12


def new_business_rollup(sources: Sources) -> DataFrame:
    """Roll up the report's converted policies by month, channel and line of business, with subtotals.

    A policy with multiple report rows counts once, using the minimum of each dimension and maximum of each amount.
    Only the required report columns are computed, so neither attribution nor client data is read.
    """
    converted = build_exclusion_inputs(sources, "cnttype", "billfreq").filter(
        is_reported() & F.isnotnull("conversion_dt")
    )
    enriched = lookup(
        left_join_all(converted, "chdrnum", *terms.build_amount_tables(sources)),
        sources["product"],
        "cnttype",
    )
    levels = ("conversion_month", "channel", "lob")
    policies = (
        enriched.select(
            "chdrnum",
            display_date_to_month("conversion_dt").alias(levels[0]),
            *levels[1:],
            *terms.amount_columns(),
        )
        .groupBy("chdrnum")
        .agg(
            *(F.min(c).alias(c) for c in levels),
            *(F.max(c).alias(c) for c in ("premium_amt", "sum_assured")),
        )
    )
    totals = policies.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("rollup_level"),
        F.count("*").alias("policy_count"),
        sum_amount("premium_amt").alias("premium_total"),
        sum_amount("sum_assured").alias("sum_assured_total"),
    )
    return totals.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def branch_production_rollup(sources: Sources) -> DataFrame:
    """Roll up attributed business by partner zone, region and branch, with subtotals.

    A policy can be attributed to multiple branches, so subtotals are not additive. Policies and representatives
    are deduplicated at each level, in a single shuffle for all levels and both counts.
    """
    levels = ("branch_zone", "branch_region", "branch_code")
    attributed = filter_not_null(policy_attribution(sources), "repnum").select(
        "chdrnum", "repnum"
    )
    branches = sources["partner_branches"].selectExpr("lg_code AS repnum", *levels)
    stacked = lookup(
        with_sum_assured(attributed, sources), branches, "repnum", "inner"
    ).selectExpr(
        *levels,
        "stack(2, chdrnum, sumins, NULL, NULL, NULL, repnum) AS (chdrnum, sumins, repnum)",
    )
    return (
        _expand_rollup_levels(stacked, levels)
        .distinct()
        .groupBy("rollup_level", *levels)
        .agg(
            F.count("chdrnum").alias("policy_count"),
            F.count("repnum").alias("representative_count"),
            sum_amount("sumins").alias("sum_assured"),
        )
    )


def representative_ranking(sources: Sources, max_rank: int = 10) -> DataFrame:
    """Rank each channel's representatives by sum assured, up to `max_rank`. Ties share a dense rank."""
    attributed = (
        filter_not_null(policy_attribution(sources), "repnum")
        .select("channel", "repnum", "chdrnum")
        .distinct()
    )
    return (
        with_sum_assured(attributed, sources)
        .groupBy("channel", "repnum")
        .agg(
            F.count("*").alias("policy_count"),
            sum_amount("sumins").alias("sum_assured"),
        )
        .withColumn(
            "rank_no",
            F.dense_rank().over(
                Window.partitionBy("channel").orderBy(F.desc("sum_assured"))
            ),
        )
        .filter(F.col("rank_no") <= max_rank)
    )


def agent_trailing_production(sources: Sources) -> DataFrame:
    """Compute each agent's monthly and trailing 12-month issued policy count and sum assured."""
    monthly = (
        distinct_policies(sources, "agntnum")
        .join(with_sum_assured(issue_dates(sources), sources), "chdrnum")
        .groupBy("agntnum", F.trunc("issue_date", "month").alias("issue_month"))
        .agg(
            F.count("*").alias("policy_count"),
            sum_amount("sumins").alias("sum_assured"),
        )
    )
    window = (
        Window.partitionBy("agntnum")
        .orderBy(month_number("issue_month"))
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    return monthly.withColumns(
        {
            "trailing_policies": F.sum("policy_count").over(window),
            "trailing_sum_assured": F.sum("sum_assured").over(window),
        }
    )


def _expand_rollup_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each row into one row per `rollup_level`, setting the columns below that level to null."""
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, {len(levels)})) AS rollup_level"
    )
    return exploded.withColumns(
        {
            c: F.expr(f"if(rollup_level > {depth}, {c}, NULL)")
            for depth, c in enumerate(levels)
        }
    )

"""Join key audits: duplicate keys, orphan references, format mismatches and skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.columns import fingerprint
from policyloom.functions.text import code_as_number
from policyloom.operators.joins import semi_join, union_all, filter_not_null
from policyloom.sources.catalog import Sources
from policyloom.sources.schemas import SOURCES

# Foreign keys used by the report, as (child column, parent column).
FOREIGN_KEYS = {
    "owner": ("policies.cownnum", "client.clntnum"),
    "agent": ("policies.agntnum", "hierarchy.agntnum"),
    "product": ("policies.cnttype", "product.cnttype"),
    "proposal": ("proposal.chdrnum", "policies.chdrnum"),
    "receipt": ("receipt.ttmprcno", "applications.pos_application_no"),
    "distributor": (
        "distributor.pos_application_rk",
        "applications.pos_application_rk",
    ),
    "party": ("party_role.party_rk", "party.party_rk"),
    "user": ("leads.x_lg_id", "lead_user.par_row_id"),
    "campaign": ("leads.src_id", "campaign.row_id"),
}

# Tracking this many items per top-k result keeps the error below 10% of the share threshold.
_SKETCH_CAPACITY_FACTOR = 30


def source_key_profile(sources: Sources) -> DataFrame:
    """Profile the key uniqueness of each source. Conflicting keys cause fan-out in the report."""
    fingerprints_df = union_all(
        sources[name]
        .select(
            F.lit(name), F.expr(f"string({source.key})"), fingerprint(*source.columns)
        )
        .toDF("source_name", "key", "fingerprint")
        for name, source in SOURCES.items()
    )
    key_stats_df = fingerprints_df.groupBy("source_name", "key").agg(
        F.count("*").alias("key_rows"),
        F.expr("min(fingerprint) < max(fingerprint) AS rows_differ"),
    )
    return key_stats_df.groupBy("source_name").agg(
        F.expr("sum(key_rows) AS row_count"),
        F.expr("sum(nvl2(key, 0, key_rows)) AS null_keys"),
        F.expr("count(key) AS distinct_keys"),
        F.expr("count(key) FILTER (WHERE key_rows > 1) AS repeated_keys"),
        F.expr("count(key) FILTER (WHERE rows_differ) AS conflicting_keys"),
        F.expr("max(nvl2(key, key_rows, 0)) AS max_rows_per_key"),
    )


def orphan_references(sources: Sources) -> DataFrame:
    """Return the values of each of the `FOREIGN_KEYS` that have no parent row, with their row counts."""

    def select_key_values(
        fk_name: str, qualified_column: str, is_parent: bool
    ) -> DataFrame:
        source_name, column_name = qualified_column.split(".")
        return filter_not_null(sources[source_name], column_name).selectExpr(
            f"'{fk_name}' AS link_name",
            f"string({column_name}) AS missing_value",
            f"{is_parent} AS is_master",
        )

    child_dfs = [
        select_key_values(fk_name, column, is_parent=False)
        for fk_name, (column, _) in FOREIGN_KEYS.items()
    ]
    parent_dfs = [
        select_key_values(fk_name, column, is_parent=True)
        for fk_name, (_, column) in FOREIGN_KEYS.items()
    ]
    return (
        union_all(child_dfs + parent_dfs)
        .groupBy("link_name", "missing_value")
        .agg(F.count("*").alias("row_count"), F.max("is_master").alias("is_found"))
        .filter("NOT is_found")
        .drop("is_found")
    )


def numeric_code_mismatches(sources: Sources) -> DataFrame:
    """Find codes that match as numbers but not as strings ("50" vs. "0050"), which joins and filters miss."""

    def select_codes(qualified_column: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{qualified_column}' AS column_name",
            f"{qualified_column.split('.')[1]} AS found_code",
        )

    def count_mismatches(df: DataFrame) -> DataFrame:
        counts_df = (
            df.filter("found_code <> expected_code")
            .groupBy(*df.columns)
            .agg(F.count("*").alias("row_count"))
        )
        return counts_df.filter(
            code_as_number("found_code") == code_as_number("expected_code")
        )

    constant_codes_df = union_all(
        select_codes(qualified_column, df).withColumn("expected_code", F.lit(expected))
        for qualified_column, df, expected in (
            ("agent.agntcoy", sources["agent"], str(rules.LIFE_COMPANY)),
            ("assignments.subty", sources["assignments"], rules.AGENT_NUMBER_SUBTYPE),
            ("group_member.dpntno", sources["group_member"], rules.PRINCIPAL_MEMBER),
            ("covers.rider", sources.stacked("covers"), rules.BASE_COVER),
        )
    )
    unpadded_code = code_as_number("found_code").cast("string")
    sellers_df = select_codes("distributor.fls_cd", sources["distributor"]).withColumn(
        "expected_code", unpadded_code
    )
    employees_df = sources["assignments"].selectExpr("string(pernr) AS expected_code")
    return count_mismatches(constant_codes_df).unionByName(
        semi_join(count_mismatches(sellers_df), employees_df)
    )


def dominant_keys(sources: Sources, min_share: float = 0.01) -> DataFrame:
    """Find skewed keys, those in at least `min_share` of a main join column's rows, with estimated row counts.

    A single pass builds a frequent-items sketch per partition, and only the sketches are shuffled. To avoid
    false negatives, some keys slightly below the threshold are also reported.
    """
    dfs_by_column = {
        "leads.offer_num": sources["leads"],
        "leads.x_lg_id": sources["leads"],
        "policies.agntnum": sources["policies"],
        "policies.cownnum": sources["policies"],
        "policy_records.chdrnum": sources.stacked("policy_records"),
    }
    values_df = union_all(
        df.selectExpr(
            f"'{qualified_column}' AS column_name",
            f"{qualified_column.split('.')[1]} AS value",
        )
        for qualified_column, df in dfs_by_column.items()
    )
    reporting_threshold = 0.75 * min_share
    top_k = int(1 / reporting_threshold) + 1
    return (
        filter_not_null(values_df, "value")
        .groupBy("column_name")
        .agg(
            F.expr(
                f"approx_top_k(value, {top_k}, {top_k * _SKETCH_CAPACITY_FACTOR}) AS frequent"
            ),
            F.count("*").alias("total_rows"),
        )
        .selectExpr(
            "column_name", "inline(frequent) AS (key_value, row_estimate)", "total_rows"
        )
        .filter(f"row_estimate >= {reporting_threshold} * total_rows")
    )

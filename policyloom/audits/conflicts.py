"""Consistency checks that find conflicts between two sources or two join paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.functions.columns import BOOK_AMOUNT_TYPE
from policyloom.operators.joins import skew_join, union_all, filter_not_null
from policyloom.plans import attribution
from policyloom.plans.applications import reported_numbers
from policyloom.plans.covers import MEASURES, sum_covers_by_state
from policyloom.sources.catalog import Sources


def application_link_conflicts(sources: Sources) -> DataFrame:
    """Find application numbers that are linked to a policy in attribution but not in the report."""
    attributed = attribution.policy_application(
        sources, attribution.policy_scope(sources)
    )
    attributed = attributed.selectExpr(
        "chdrnum", "pos_application_no AS application_no"
    )
    reported = filter_not_null(reported_numbers(sources), "application_no").distinct()
    unreported = filter_not_null(attributed, "chdrnum", "application_no").subtract(
        reported
    )
    return skew_join(
        unreported, reported.groupBy("chdrnum").count(), "chdrnum"
    ).selectExpr(
        "chdrnum AS policy_no", "application_no", "coalesce(count, 0) AS report_numbers"
    )


def cover_reconciliation(sources: Sources) -> DataFrame:
    """Find measures whose in-force and pending totals differ, for policies with covers in both states."""
    stack_args = ", ".join(
        f"'{measure}', inforce_{measure}, pending_{measure}" for measure in MEASURES
    )
    return (
        sum_covers_by_state(sources.stacked("covers"))
        .filter("inforce_rows > 0 AND pending_rows > 0")
        .selectExpr(
            "chdrnum",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, inforce_total, pending_total)",
        )
        .filter("inforce_total IS DISTINCT FROM pending_total")
        .withColumn(
            "difference",
            F.expr(f"CAST(pending_total - inforce_total AS {BOOK_AMOUNT_TYPE})"),
        )
    )


def channel_map_conflicts(sources: Sources) -> DataFrame:
    """Find agent-to-channel mappings present in only one of the two mapping tables, with the agent's policy count."""
    mappings = union_all(
        sources[name].withColumn("list_name", F.lit(name))
        for name in ("agent_channel", "hierarchy")
    )
    unmatched = (
        filter_not_null(mappings, "agntnum")
        .groupBy("agntnum", "channel", "sub_channel")
        .agg(
            F.expr(
                "if(min(list_name) = max(list_name), min(list_name), NULL) AS only_in"
            )
        )
        .filter("only_in IS NOT NULL")
    )
    policy_counts = (
        sources["policies"]
        .groupBy("agntnum")
        .agg(F.count_distinct("chdrnum").alias("policy_count"))
    )
    return skew_join(unmatched, policy_counts, "agntnum").fillna(0, ["policy_count"])

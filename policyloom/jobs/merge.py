"""Incrementally update a stored report, rebuilding only the affected policies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.operators.joins import semi_join, union_all
from policyloom.plans.impact import (
    find_affected_policies,
    filter_sources_by_policies,
    include_competing_policies,
)
from policyloom.plans.report import REPORT_COLUMNS, policy_report
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise
from policyloom.sources.tables import Table


def merge_late_rows(
    report_table: Table, sources: Sources, late_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert into the stored report so it matches a full rebuild from `sources`, and return the changed policies.

    `late_dfs` maps source names to the rows of `sources` that arrived after the report was stored. Only the
    policies they can affect are rebuilt, and only files containing changed policies are rewritten. The merge is
    idempotent: rerunning it with the same rows writes nothing.
    """
    if not report_table.exists():
        raise FileNotFoundError(f"no report is published at {report_table.path}")
    with Workspace(sources.spark) as workspace:
        affected_df = workspace.stage(find_affected_policies(sources, late_dfs))
        affected_keys_df = affected_df.toDF("policy_no")
        filtered_sources = filter_sources_by_policies(
            sources,
            workspace.stage(include_competing_policies(sources, affected_df)),
            workspace.stage,
        )
        rebuilt_df = semi_join(
            workspace.stage(policy_report(filtered_sources)), affected_keys_df
        )
        changes_df = materialise(
            policy_changes(semi_join(report_table.read(), affected_keys_df), rebuilt_df)
        )
        if not changes_df.isEmpty():
            changed_keys_df = changes_df.select("policy_no")
            report_table.upsert(semi_join(rebuilt_df, changed_keys_df), changed_keys_df)
    return changes_df


def policy_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two report snapshots and return one row per inserted, updated or deleted policy."""
    return (
        union_all(
            [
                before_df.withColumn("in_before", F.lit(True)),
                after_df.withColumn("in_after", F.lit(True)),
            ]
        )
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.expr("count(in_before) > 0 AS in_before"),
            F.expr("count(in_after) > 0 AS in_after"),
        )
        .groupBy("policy_no")
        .agg(
            F.expr("count_if(in_before) AS rows_before"),
            F.expr("count_if(in_after) AS rows_after"),
            F.expr("count_if(NOT in_before) AS rows_added"),
            F.expr("count_if(NOT in_after) AS rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
        .selectExpr(
            "policy_no",
            "if(rows_before = 0, 'inserted', if(rows_after = 0, 'deleted', 'updated')) AS change_type",
            "* EXCEPT (policy_no)",
        )
    )

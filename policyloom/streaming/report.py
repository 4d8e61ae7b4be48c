"""Build the policy report incrementally from a stream of policy headers. All other sources are static."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from policyloom.operators.joins import left_join_all, union_all, filter_not_null
from policyloom.plans.owners import get_client_numbers
from policyloom.plans.report import (
    build_owner_tables,
    build_policy_tables,
    build_report_rows,
)
from policyloom.sources.catalog import Sources
from policyloom.sources.tables import KeyedTable
from policyloom.streaming.feeds import Destination


def start_policy_report(
    policies: DataFrame, sources: Sources, destination: Destination
) -> StreamingQuery:
    """Insert the report rows for each incoming policy header, skipping rows that are already stored.

    Chained lookups and joins between static sources run once, on first start, and are materialised next to the
    report. Each batch then joins five tables and reads only the buckets for its own policies and owners.
    """
    policy_lookup = _materialise_once(
        sources,
        _build_policy_facts,
        destination.keyed_table(sources.spark, ["chdrnum"], "by_policy"),
    )
    owner_lookup = _materialise_once(
        sources,
        _build_owner_facts,
        destination.keyed_table(sources.spark, ["cownnum"], "by_owner"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_table = destination.keyed_table(batch_df.sparkSession, ["policy_no"])
        policy_keys_df = batch_df.select("chdrnum")
        owner_keys_df = batch_df.select("cownnum")
        report_df = build_report_rows(
            batch_df,
            sources,
            [policy_lookup.matching(policy_keys_df)],
            [owner_lookup.matching(owner_keys_df)],
        )
        report_table.add_missing(
            report_df, policy_keys_df.toDF("policy_no"), label=f"batch {batch_id}"
        )

    return destination.writer(policies).foreachBatch(write_batch).start()


def _materialise_once(
    sources: Sources, build_facts: Callable[[Sources], DataFrame], table: KeyedTable
) -> KeyedTable:
    if not table.exists():
        table.publish(build_facts(sources))
    return table


def _build_policy_facts(sources: Sources) -> DataFrame:
    """Join the report's policy-level tables into one, covering every policy number found in any source."""
    applications = sources["applications"].withColumnRenamed("policy_no", "chdrnum")
    source_dfs = (
        sources["policies"],
        sources.stacked("policy_records"),
        sources.stacked("covers"),
        applications,
    )
    policy_keys_df = filter_not_null(
        union_all(df.select("chdrnum") for df in source_dfs), "chdrnum"
    ).distinct()
    return left_join_all(policy_keys_df, "chdrnum", *build_policy_tables(sources))


def _build_owner_facts(sources: Sources) -> DataFrame:
    return left_join_all(
        get_client_numbers(sources).toDF("cownnum"),
        "cownnum",
        *build_owner_tables(sources),
    )

"""Streaming tables that hold the top-ranked rows seen so far for each key.

The table is the only state. Each micro-batch is ranked together with the stored rows for the same keys. Ranking
is idempotent, so replays are safe and rows for a hot key are reduced before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from policyloom.operators.joins import filter_not_null
from policyloom.operators.ranking import (
    keep_distinct_top_ranked,
    desc_nulls_first,
    asc_nulls_last,
)
from policyloom.plans.leads import filter_eligible_leads
from policyloom.sources.catalog import Sources
from policyloom.streaming.feeds import Destination


def start_latest_application(
    applications: DataFrame, destination: Destination
) -> StreamingQuery:
    """Start a query that upserts the latest applications for each policy, keeping ties."""
    columns = (
        "policy_no",
        "pos_application_rk",
        "pos_application_no",
        "record_created_dt",
    )
    return _start_top_ranked_upserts(
        filter_not_null(applications, "policy_no"),
        lambda batch_df: batch_df.select(*columns),
        "policy_no",
        desc_nulls_first("record_created_dt"),
        destination,
    )


def start_first_lead(
    leads: DataFrame, sources: Sources, destination: Destination
) -> StreamingQuery:
    """Start upserting each offer's first eligible lead and its referrer. Lead system users come from `sources`."""
    columns = (
        "offer_num",
        "row_id",
        "created",
        "lg_code",
        "branch_code",
        "x_channel_partner",
    )
    return _start_top_ranked_upserts(
        filter_not_null(leads, "offer_num"),
        lambda batch_df: filter_eligible_leads(batch_df, sources).select(*columns),
        "offer_num",
        asc_nulls_last("row_id"),
        destination,
    )


def _start_top_ranked_upserts(
    stream_df: DataFrame,
    select_candidates: Callable[[DataFrame], DataFrame],
    key: str,
    order: Column,
    destination: Destination,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = destination.keyed_table(batch_df.sparkSession, [key])
        candidates_df = select_candidates(batch_df)
        if table.exists():
            candidates_df = candidates_df.unionByName(
                table.matching(batch_df.select(key))
            )
        table.upsert(
            keep_distinct_top_ranked(candidates_df, key, order),
            batch_df.select(key),
            label=f"batch {batch_id}",
        )

    return destination.writer(stream_df).foreachBatch(upsert_batch).start()

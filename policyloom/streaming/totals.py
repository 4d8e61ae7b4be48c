"""Maintain running totals in Spark's state store and upsert the changed totals in each micro-batch.

Batches write totals rather than increments, so replaying one after a restart is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from policyloom.operators.joins import filter_not_null
from policyloom.plans.covers import cover_totals
from policyloom.plans.leads import is_rejected
from policyloom.sources.scratch import Workspace
from policyloom.streaming.feeds import Destination

# Aggregation state never expires, so use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_cover_totals(covers: DataFrame, destination: Destination) -> StreamingQuery:
    """Maintain cover totals per policy, switching from pending to in-force figures once those arrive."""
    return _start_upserts(cover_totals(covers), ["chdrnum"], destination)


def start_daily_leads(leads: DataFrame, destination: Destination) -> StreamingQuery:
    """Maintain total and rejected lead counts per day and partner. Late rows update the counts for earlier days.

    Redeliveries are deduplicated, so each lead counts once as seen and at most once as rejected.
    """
    keys = ["lead_day", "x_channel_partner"]
    lead_statuses = F.when(is_rejected(), F.lit(["seen", "rejected"])).otherwise(
        F.lit(["seen"])
    )
    counts_df = (
        filter_not_null(leads, "created")
        .select(
            F.to_date("created").alias("lead_day"),
            "x_channel_partner",
            "row_id",
            F.explode(lead_statuses).alias("fact"),
        )
        .dropDuplicates()
        .groupBy(*keys)
        .agg(
            F.expr("count_if(fact = 'seen') AS lead_count"),
            F.expr("count_if(fact = 'rejected') AS excluded_count"),
        )
    )
    return _start_upserts(counts_df, keys, destination)


def _start_upserts(
    totals_df: DataFrame, keys: Sequence[str], destination: Destination
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = destination.keyed_table(batch_df.sparkSession, keys)
        with Workspace(batch_df.sparkSession) as workspace:
            batch_df = workspace.stage(batch_df)
            table.upsert(batch_df, batch_df.select(*keys), label=f"batch {batch_id}")

    for name, value in _STATE_SETTINGS.items():
        totals_df.sparkSession.conf.set(
            name, totals_df.sparkSession.conf.get(name, value)
        )
    return (
        destination.writer(totals_df)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )

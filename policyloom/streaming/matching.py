"""Join the lead stream to the application stream.

Late data must still match, so a stream-stream join could never evict state. It would also send all rows for a
catch-all offer number to one task. Instead, the event history is stored in a Parquet table partitioned by period.
Each micro-batch reads only its own and adjacent periods, and uses a batch join that can split skewed keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from policyloom.functions.dates import time_bucket
from policyloom.operators.joins import semi_join, skew_join, union_all, filter_not_null
from policyloom.sources.tables import Table
from policyloom.streaming.feeds import Destination


def start_lead_application_match(
    leads: DataFrame,
    applications: DataFrame,
    destination: Destination,
    within: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Match leads to applications for the same offer created at most `within` later, writing each pair once."""
    lead_events_df = leads.selectExpr("offer_num", "created AS time", "row_id")
    application_events_df = applications.selectExpr(
        "pos_application_no AS offer_num",
        "record_created_dt AS time",
        "pos_application_rk",
    )
    events_df = filter_not_null(
        union_all([lead_events_df, application_events_df]), "offer_num", "time"
    )
    events_df = events_df.withColumn("period", time_bucket("time", within))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table = Table(
            batch_df.sparkSession, f"{destination.folder}/seen", partition_by="period"
        )
        matches_table = Table(batch_df.sparkSession, destination.table_dir)
        label = f"batch {batch_id}"
        if history_table.last_label() != label:
            history_table.append(
                batch_df.withColumn("batch_id", F.lit(batch_id)), label=label
            )
        if matches_table.last_label() != label:
            matches_table.append(
                _get_batch_matches(history_table.read(), batch_df, batch_id, within),
                label=label,
            )

    return destination.writer(events_df).foreachBatch(write_batch).start()


def _get_batch_matches(
    history_df: DataFrame, batch_df: DataFrame, batch_id: int, within: timedelta
) -> DataFrame:
    """Return the lead-application pairs whose later-arriving row was first delivered in this batch."""
    # Safe to collect: the number of periods is bounded by the date range.
    periods = {
        period + offset
        for (period,) in batch_df.select("period").distinct().collect()
        for offset in (-1, 0, 1)
    }
    candidates_df = (
        semi_join(
            history_df.filter(F.col("period").isin(periods)),
            batch_df.select("offer_num"),
        )
        .groupBy("offer_num", "period", "time", "row_id", "pos_application_rk")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    leads = filter_not_null(candidates_df, "row_id").selectExpr(
        "offer_num", "period", "row_id", "time AS created", "batch_id AS lead_batch"
    )
    applications = filter_not_null(candidates_df, "pos_application_rk").selectExpr(
        "offer_num",
        "explode(array(period - 1, period)) AS period",
        "pos_application_rk",
        "time AS record_created_dt",
        "batch_id AS application_batch",
    )
    return (
        skew_join(leads, applications, ["offer_num", "period"], "inner")
        .filter(f"greatest(lead_batch, application_batch) = {batch_id}")
        .filter(
            F.col("record_created_dt").between(
                F.col("created"), F.col("created") + within
            )
        )
        .select(
            "row_id", "pos_application_rk", "offer_num", "created", "record_created_dt"
        )
    )

"""Lead analytics: conversion funnels, touch sequences and entry sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.analytics.facts import issue_dates
from policyloom.functions.dates import time_bucket
from policyloom.operators.joins import semi_join, skew_join, union_all, filter_not_null
from policyloom.operators.sequences import assign_blocks, with_sequence_columns
from policyloom.sources.catalog import Sources

OFFERED, APPLIED, ISSUED = 1, 2, 3


def campaign_funnel(sources: Sources) -> DataFrame:
    """Count each campaign's leads and how many reached the offer, application and issued policy steps.

    Leads are joined to one row per application number, and policies to one row per campaign and offer, so a
    catch-all offer number never causes a many-to-many join between its leads and policies.
    """
    leads = sources["leads"].select("src_id", "row_id", "offer_num")
    offered = filter_not_null(leads, "offer_num")
    applied = sources["applications"].selectExpr(
        "pos_application_no AS offer_num", "policy_no AS chdrnum"
    )
    issued = semi_join(
        filter_not_null(applied, "offer_num"), issue_dates(sources).select("chdrnum")
    ).distinct()

    max_step = F.max("step").alias("step")
    steps = union_all(
        [
            applied.withColumn("step", F.lit(APPLIED)),
            issued.withColumn("step", F.lit(ISSUED)),
        ]
    )
    offered_steps = skew_join(
        offered, steps.groupBy("offer_num").agg(max_step), "offer_num"
    ).fillna(OFFERED, ["step"])
    lead_steps = (
        union_all([offered_steps, leads.filter("offer_num IS NULL")])
        .groupBy("src_id", "row_id")
        .agg(max_step)
    )
    policies = skew_join(
        offered.drop("row_id").distinct(), issued, "offer_num", "inner"
    ).select("src_id", "chdrnum")
    counts = (
        union_all([lead_steps, policies.distinct()])
        .groupBy("src_id")
        .agg(
            F.count("row_id").alias("lead_count"),
            F.count_if(F.col("step") >= OFFERED).alias("offered_count"),
            F.count_if(F.col("step") >= APPLIED).alias("applied_count"),
            F.count_if(F.col("step") >= ISSUED).alias("issued_count"),
            F.count("chdrnum").alias("policy_count"),
        )
    )
    campaigns = (
        sources["campaign"]
        .groupBy(F.col("row_id").alias("src_id"))
        .agg(F.min("src_num").alias("campaign_num"))
    )
    return counts.join(campaigns, "src_id", "left").select(
        "src_id", "campaign_num", *counts.columns[1:]
    )


def lead_touch_sequence(sources: Sources) -> DataFrame:
    """Number each offer's leads by creation time, with the gap since the previous lead and a referrer change flag.

    A catch-all offer number can be a heavily skewed key, so offers with many leads are numbered in blocks.
    """
    order_by = ["created", "row_id"]
    leads = filter_not_null(sources["leads"], "offer_num", *order_by)
    touches = leads.groupBy("offer_num", "row_id").agg(
        *(F.min(c).alias(c) for c in ("created", "x_lg_id"))
    )
    return with_sequence_columns(
        assign_blocks(touches, "offer_num", order_by, like=leads),
        "offer_num",
        order_by,
        ["x_lg_id"],
    ).selectExpr(
        "offer_num",
        "row_id",
        "created",
        "x_lg_id",
        "position AS touch_no",
        "length AS touch_count",
        "(created - previous.created) DIV INTERVAL 1 SECOND AS gap_seconds",
        "nvl2(previous, x_lg_id IS DISTINCT FROM previous.x_lg_id, NULL) AS referrer_changed",
    )


def lead_entry_sessions(
    sources: Sources, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionise each referrer's leads, splitting on gaps longer than `max_gap`, and count total and invalid leads.

    Leads are grouped into time buckets of width `max_gap`, so all leads in a bucket share a session. The window
    runs over a referrer's buckets, whose number is bounded by the time range even for a high-volume central desk.
    """
    leads = filter_not_null(sources["leads"], "x_lg_id", "created").withColumn(
        "slot", time_bucket("created", max_gap)
    )
    time_range_aggs = (
        F.min("created").alias("first_entry"),
        F.max("created").alias("last_entry"),
    )
    window = Window.partitionBy("x_lg_id").orderBy("slot")
    sessions = (
        leads.groupBy("x_lg_id", "slot")
        .agg(*time_range_aggs)
        .withColumn(
            "after_pause",
            F.col("first_entry") - F.lag("last_entry").over(window) > max_gap,
        )
        .select(
            "x_lg_id", "slot", F.count_if("after_pause").over(window).alias("session")
        )
    )
    return (
        skew_join(leads, sessions, ["x_lg_id", "slot"], "inner")
        .groupBy("x_lg_id", "session", "row_id")
        .agg(
            *time_range_aggs,
            F.max(F.col("status_cd") == rules.INVALID_LEAD_STATUS).alias("is_invalid")
        )
        .groupBy("x_lg_id", "session")
        .agg(
            F.min("first_entry").alias("session_start"),
            F.max("last_entry").alias("session_end"),
            F.count("*").alias("lead_count"),
            F.count_if("is_invalid").alias("invalid_count"),
        )
        .drop("session")
    )

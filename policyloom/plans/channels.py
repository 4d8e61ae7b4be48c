"""Classify policies by sales channel for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.operators.joins import left_join_all, deduplicate_codes, lookup
from policyloom.plans.applications import reported_numbers
from policyloom.plans.headers import get_distinct_headers, select_distinct_policy_rows
from policyloom.plans.terms import aggregate_record_facts
from policyloom.sources.catalog import Sources


def get_mapped_channels(sources: Sources) -> DataFrame:
    """Return the channel and sub-channel for each `application_no` that has a mapping. Neither is ever null."""
    source_channel = F.col("channel")
    channel = F.when(
        source_channel == rules.AGGREGATOR_MAPPING, rules.AGGREGATOR_CHANNEL
    ).otherwise(rules.MAPPED_CHANNEL)
    sub_channel = F.when(
        source_channel.isin(*rules.MAPPED_SUB_CHANNELS), source_channel
    ).otherwise(rules.OTHER_SUB_CHANNEL)
    mapped_channels = sources["app_channel"].select("app_no", channel, sub_channel)
    return deduplicate_codes(
        mapped_channels.toDF("application_no", "mapped_channel", "mapped_sub_channel"),
        "application_no",
    )


def get_agent_channels(sources: Sources) -> DataFrame:
    """Return each agent's channel and sub-channel, keyed by `agntnum`."""
    return sources["hierarchy"].toDF("agntnum", "agent_channel", "agent_sub_channel")


def channel_columns() -> list[Column]:
    """Coalesce `channel` and `sub_channel` independently, in priority order: application mapping, override, agent."""
    return [
        F.expr(f"coalesce(mapped_{c}, override_{c}, agent_{c}) AS {c}")
        for c in ("channel", "sub_channel")
    ]


def channel_classification(sources: Sources) -> DataFrame:
    """Return every policy with its channel and sub-channel."""
    mapped_channels = lookup(
        reported_numbers(sources), get_mapped_channels(sources), "application_no"
    ).drop("application_no")
    joined = lookup(
        get_distinct_headers(sources, "agntnum"), get_agent_channels(sources), "agntnum"
    )
    return select_distinct_policy_rows(
        left_join_all(
            joined,
            "chdrnum",
            mapped_channels,
            aggregate_record_facts(sources, "override"),
        ),
        *channel_columns(),
    )

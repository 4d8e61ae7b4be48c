"""Policy replacement detection, to distinguish churn from new business."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.analytics.facts import distinct_policies, issue_dates
from policyloom.functions.dates import parse_ymd
from policyloom.operators.joins import semi_join, skew_join, lookup, filter_not_null
from policyloom.sources.catalog import Sources

_HOLDING_KEYS = ["chdrnum", "cownnum"]


def policy_replacements(sources: Sources, within_days: int = 365) -> DataFrame:
    """Find holdings issued at most `within_days` after a lapse by the same owner, with the latest lapsed policy.

    A holding is a (policy, owner) pair. Its lapse date is the latest paid-to date of its lapsed headers, if that
    is after its issue date. Issues and lapses are aggregated into a timeline with one row per owner and day,
    which avoids a quadratic self-join of a large employer's policies.
    """
    lapse_date = F.max(
        F.when(F.col("statcode") == rules.LAPSED, parse_ymd("ptdate"))
    ).alias("lapse_date")
    holdings = (
        filter_not_null(sources["policies"], "cownnum")
        .groupBy(_HOLDING_KEYS)
        .agg(lapse_date)
    )
    holdings = holdings.join(issue_dates(sources), "chdrnum")
    valid_lapse_expr = "if(lapse_date > issue_date, lapse_date, NULL)"
    events_expr = f"stack(2, issue_date, string(NULL), {valid_lapse_expr}, chdrnum) AS (day, lapsed)"
    lookback_window = (
        Window.partitionBy("cownnum")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-within_days, 0)
    )
    timeline = (
        filter_not_null(holdings.selectExpr("cownnum", events_expr), "day")
        .groupBy("cownnum", "day")
        .agg(F.count("lapsed").alias("lapses"), F.min("lapsed").alias("lapsed"))
        .select(
            "cownnum",
            F.col("day").alias("issue_date"),
            F.sum("lapses").over(lookback_window).alias("replaced_count"),
            F.max(F.expr("if(lapses > 0, struct(day, lapsed), NULL)"))
            .over(lookback_window)
            .alias("latest"),
        )
        .filter("replaced_count > 0")
    )
    replacements = skew_join(
        holdings, timeline, ["cownnum", "issue_date"], "inner"
    ).selectExpr(
        "chdrnum",
        "cownnum",
        "issue_date",
        "replaced_count",
        "latest.lapsed AS replaced_chdrnum",
        "datediff(issue_date, latest.day) AS gap_days",
    )
    agents = distinct_policies(sources, "cownnum", "agntnum")
    same_agent = semi_join(
        replacements.join(agents, _HOLDING_KEYS),
        agents.withColumnRenamed("chdrnum", "replaced_chdrnum"),
    )
    flagged = lookup(
        replacements,
        same_agent.selectExpr(*_HOLDING_KEYS, "true AS same_agent"),
        _HOLDING_KEYS,
    )
    return flagged.fillna(False, "same_agent")

"""Group scheme analytics. Member rows can be heavily skewed towards the largest schemes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.dates import parse_ymd
from policyloom.operators.joins import left_join_all
from policyloom.plans.headers import get_distinct_headers, is_group_policy
from policyloom.sources.catalog import Sources


def group_scheme_summary(sources: Sources) -> DataFrame:
    """Count each group policy's members, dependants, plans and members behind the latest member paid-to date.

    Members are pre-aggregated by paid-to date, so the cost of later steps is independent of scheme size.
    """
    members = (
        sources["group_member"]
        .groupBy(
            "chdrnum",
            "ptdate",
            (F.col("dpntno") == rules.PRINCIPAL_MEMBER).alias("is_member"),
        )
        .count()
        .withColumn("paid_to", F.when(F.col("is_member"), parse_ymd("ptdate")))
        .groupBy("chdrnum")
        .agg(
            F.expr("sum(count) FILTER (WHERE is_member) AS member_count"),
            F.expr("sum(count) FILTER (WHERE NOT is_member) AS dependant_count"),
            F.expr("min(paid_to) AS paid_to_min"),
            F.expr("max(paid_to) AS paid_to_max"),
            F.expr(
                "sum(nvl2(paid_to, count, 0)) - max_by(count, paid_to) AS behind_count"
            ),
        )
    )
    plans = (
        sources["group_plan"]
        .groupBy("chdrnum")
        .agg(F.count_distinct("planno").alias("plan_count"))
    )
    extras = sources["group_extra"].distinct().withColumn("has_extra", F.lit(True))
    schemes = left_join_all(
        get_distinct_headers(sources).filter(is_group_policy()),
        "chdrnum",
        members,
        plans,
        extras,
    )
    return schemes.fillna(0).fillna(False)

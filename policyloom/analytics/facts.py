"""Policy-level facts shared by the analytics. Unlike the report's values, each has one row per policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.functions.dates import parse_ymd
from policyloom.operators.joins import filter_not_null
from policyloom.sources.catalog import Sources


def issue_dates(sources: Sources) -> DataFrame:
    """Return `chdrnum` and `issue_date` per issued policy, using its proposals' earliest valid first-issue date."""
    dates = (
        sources["proposal"]
        .groupBy("chdrnum")
        .agg(F.min(parse_ymd("hoissdte")).alias("issue_date"))
    )
    return filter_not_null(dates, "chdrnum", "issue_date")


def inforce_totals(sources: Sources, *measures: str) -> DataFrame:
    """Sum each measure over in-force covers per `chdrnum`, including duplicates. All-null measures sum to null."""
    return (
        filter_not_null(sources["inforce"], "chdrnum")
        .groupBy("chdrnum")
        .agg(*(F.sum(m).alias(m) for m in measures))
    )


def with_sum_assured(policies: DataFrame, sources: Sources) -> DataFrame:
    """Add each policy's in-force `sumins`."""
    return policies.join(inforce_totals(sources, "sumins"), "chdrnum", "left")


def distinct_policies(sources: Sources, *columns: str) -> DataFrame:
    """Return the distinct combinations of `chdrnum` and `columns` that contain no nulls."""
    return (
        filter_not_null(sources["policies"], "chdrnum", *columns)
        .select("chdrnum", *columns)
        .distinct()
    )

"""Header selection and final deduplication shared by all per-policy views.

The policy number is not a unique key in any view: ties and duplicate join keys produce one row per combination.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.sources.catalog import Sources


def get_distinct_headers(sources: Sources, *columns: str) -> DataFrame:
    """Return the distinct combinations of `chdrnum` and `columns` from the policy headers."""
    return sources["policies"].select("chdrnum", *columns).distinct()


def select_distinct_policy_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `chdrnum` as `policy_no` along with `columns`, and drop duplicate rows."""
    return df.select(F.col("chdrnum").alias("policy_no"), *columns).distinct()


def is_group_policy() -> Column:
    return F.col("chdrnum").startswith(rules.GROUP_POLICY_PREFIX)

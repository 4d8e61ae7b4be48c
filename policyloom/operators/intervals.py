"""Operators on closed date intervals, where both bounds are inclusive and start <= end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyloom.operators.joins import skew_join, union_all

# Range join bin widths in days, covering intervals from one month to the full date range.
_CELL_WIDTHS = (32, 512, 8192, 2**22)


def find_overlapping_pairs(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    differing: str | None = None,
) -> DataFrame:
    """Pair each interval (`later`) with the same-key intervals that contain its start (`earlier`), as two structs.

    Two intervals overlap if and only if one contains the other's start, so every overlap is returned, including
    self-pairs. This is a binned range join with bins (`cell`) of several widths. Each interval is indexed in one
    or two bins of the smallest width that fits it, and each start date probes its own bin at every width, so
    intervals are only compared if they are close relative to their length. If `differing` is set, only intervals
    with different values in that column are compared, by first pairing the distinct values within each bin.
    """
    day_ranges = intervals.selectExpr(
        key,
        "struct(*) AS whole",
        f"unix_date({start_col}) AS first",
        f"unix_date({end_col}) AS last",
    )
    widths = F.explode(F.lit(list(_CELL_WIDTHS)))
    min_width = F.coalesce(
        *(
            F.expr(f"if(last - first < {width}, {width}, NULL)")
            for width in _CELL_WIDTHS
        )
    )
    binned = day_ranges.withColumn("width", min_width).selectExpr(
        key,
        "width",
        "explode(sequence(floor(first / width), floor(last / width))) AS cell",
        "whole AS earlier",
    )
    probes = day_ranges.withColumn("width", widths).selectExpr(
        key, "width", "floor(first / width) AS cell", "whole AS later"
    )
    join_keys = [key, "width", "cell"]
    if differing:
        binned = binned.withColumn("host", F.col("earlier")[differing])
        probes = probes.withColumn("guest", F.col("later")[differing])
        value_pairs = (
            probes.select(*join_keys, "guest")
            .distinct()
            .join(binned.select(*join_keys, "host").distinct(), join_keys)
        )
        probes = skew_join(
            probes, value_pairs.filter("guest <> host"), [*join_keys, "guest"], "inner"
        )
        join_keys.append("host")
    return (
        probes.join(binned, join_keys)
        .filter(f"later.{start_col} BETWEEN earlier.{start_col} AND earlier.{end_col}")
        .select(key, "earlier", "later")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into `spell_from`, `spell_to` and `interval_count`.

    Intervals are pre-aggregated by start date, so each window partition holds at most one row per
    calendar day, regardless of how many intervals the key has.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col), F.count("*").alias("interval_count"))
        .withColumn("after_gap", F.datediff(start_col, previous_max_end) > 1)
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min(start_col).alias("spell_from"),
            F.max(end_col).alias("spell_to"),
            F.sum("interval_count").alias("interval_count"),
        )
        .drop("spell")
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the latest `value_col` for each row's key on or before its `date_col`, breaking ties by the greatest value.

    Lookup dates and versions are combined into one row per key and date, so the date range bounds the window
    size. Values are forward-filled and joined back on key and date, which avoids a per-key Cartesian product.
    """
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_values = (
        union_all(
            [
                df.selectExpr(key, date_col, "true AS asked"),
                versions.select(key, date_col, value_col),
            ]
        )
        .groupBy(key, date_col)
        .agg(F.max(value_col).alias(value_col), F.max("asked").alias("asked"))
        .withColumn(value_col, F.last(value_col, ignorenulls=True).over(running_window))
        .filter("asked")
        .drop("asked")
    )
    return skew_join(df, effective_values, [key, date_col])

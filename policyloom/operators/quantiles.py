"""Exact quantiles computed from histograms, so that no task has to hold all of a group's rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyloom.operators.joins import skew_join

# Each log-scale bin (`band`) is about 1.6% wider than the previous one, so a few thousand cover every amount.
_BANDS_PER_LOG_UNIT = 64


def with_histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add quantile candidate columns to a histogram that has one row per key and value, with its `count`.

    Adds one column per entry in `percentiles`. It holds the value where the cumulative percentage reaches that
    percentile and null elsewhere, so its minimum per group is the quantile. Intended for values with a bounded
    range, such as days.
    """
    quantile_cols = {
        name: F.expr(f"if(upto * 100 >= total * {pct}, {value_col}, NULL)")
        for name, pct in percentiles.items()
    }
    return (
        _with_cumulative_counts(histogram, keys, value_col)
        .withColumns(quantile_cols)
        .drop("upto", "total")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of `value_col` per key, taking the lower middle value when the count is even.

    The first pass counts rows in coarse bins to find the bin containing the median. The second counts
    the values in that bin only. Keys and values must not be null.
    """
    binned = df.selectExpr(
        *keys,
        value_col,
        f"floor(sign({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT}) AS band",
    )
    median_bins = (
        _with_cumulative_counts(binned.groupBy(*keys, "band").count(), keys, "band")
        .selectExpr(
            *keys, "band", "count", "(total + 1) DIV 2 - (upto - count) AS place"
        )
        .filter("place BETWEEN 1 AND count")
        .drop("count")
    )
    value_counts = (
        skew_join(binned, median_bins, [*keys, "band"], "inner")
        .groupBy(*keys, "place", value_col)
        .count()
    )
    return (
        _with_cumulative_counts(value_counts, keys, value_col)
        .filter("place BETWEEN upto - count + 1 AND upto")
        .selectExpr(*keys, f"{value_col} AS {output_col}")
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "upto": F.sum("count").over(window.orderBy(order)),
            "total": F.sum("count").over(window),
        }
    )

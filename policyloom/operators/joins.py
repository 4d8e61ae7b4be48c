"""Join helpers for sources with non-unique keys, duplicate rows and data skew.

None of these helpers forces a broadcast. Spark broadcasts a side when its measured size is small enough, and
shuffles it otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def left_join_all(df: DataFrame, keys: Keys, *right_dfs: DataFrame) -> DataFrame:
    """Left-join each of `right_dfs` on the identifying key of `df`, returning every combination of matches.

    All joins reuse a single shuffle of `df`. Deduplicate each right side first, or its duplicates will multiply rows.
    """
    return reduce(
        lambda joined, right_df: joined.join(right_df, to_key_list(keys), "left"),
        right_dfs,
        df,
    )


def repartition_distinct(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a table with few rows per key, using one shuffle on `keys` that a downstream join can reuse."""
    return df.repartition(*keys).distinct()


def full_join_all(keys: Keys, *dfs: DataFrame) -> DataFrame:
    """Deduplicate and full-outer-join `dfs` on their non-null keys, so that a large table needs only one join."""
    keys = to_key_list(keys)
    distinct_dfs = (filter_not_null(df, *keys).distinct() for df in dfs)
    return reduce(lambda left, right: left.join(right, keys, "full"), distinct_dfs)


def collect_set_if(condition: Column, *columns: Column | str) -> Column:
    """Collect the distinct combinations of `columns` from the rows in a group that satisfy `condition`.

    Several of these aggregates share one shuffle, whereas separate deduplicated tables would each need two
    shuffles and a join. Sets are held in memory, so only use this for low-cardinality columns like dates or codes.
    """
    return F.collect_set(F.when(condition, F.struct(*columns)))


def explode_sets(df: DataFrame, *set_cols: str) -> DataFrame:
    """Explode `collect_set_if` columns into the rows that the equivalent left joins would produce."""
    return reduce(
        lambda exploded, set_col: exploded.select("*", F.inline_outer(set_col)).drop(
            set_col
        ),
        set_cols,
        df,
    )


def deduplicate_codes(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a code table and drop null keys, using one shuffle on `keys` that a downstream join can reuse."""
    code_set = collect_set_if(F.lit(True), *df.drop(*keys).columns).alias("codes")
    return explode_sets(
        filter_not_null(df, *keys).groupBy(*keys).agg(code_set), "codes"
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join on a key that may be heavily skewed or frequently null in `left_df`. Null keys never match.

    Adaptive query execution (AQE) only splits a skewed partition if both sides of the join read directly from
    a shuffle and no downstream operator relies on their partitioning. A plain join to an aggregated or ranked
    table meets neither condition. A null-safe comparison always gets its own shuffles, and matches the same
    rows once null keys are removed from `right_df`.
    """
    keys = to_key_list(keys)
    if how in ("inner", "left_semi"):
        left_df = filter_not_null(left_df, *keys)
    return _null_safe_join(left_df, filter_not_null(right_df, *keys), keys, how)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Deduplicate a lookup table and join it to `df` on a foreign key."""
    return skew_join(df, lookup_df.distinct(), keys, how)


def lookup_all(df: DataFrame, keys: Keys, *lookup_dfs: DataFrame) -> DataFrame:
    """Join several lookup tables on one foreign key, combining them per distinct key so that `df` is joined once."""
    return skew_join(
        df,
        left_join_all(df.select(*to_key_list(keys)).distinct(), keys, *lookup_dfs),
        keys,
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match `keys_df` on all of its columns. Null keys never match."""
    return lookup(df, keys_df, keys_df.columns, "left_semi")


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match `keys_df` on all of its columns, treating nulls as equal."""
    return _null_safe_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows that match `keys_df` on all of its columns, treating nulls as equal."""
    return _null_safe_join(df, keys_df.distinct(), keys_df.columns, "left_anti")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    right_key_aliases = {key: f"matched_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{key} <=> {right_key}" for key, right_key in right_key_aliases.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), condition, how
    ).drop(*right_key_aliases.values())

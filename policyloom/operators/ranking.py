"""Select the top-ranked rows per key, such as the latest version, highest plan or first lead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyloom.operators.joins import Keys, to_key_list


def desc_nulls_first(column: str) -> Column:
    """Sort descending with nulls first, matching the source systems."""
    return F.desc_nulls_first(column)


def asc_nulls_last(column: str) -> Column:
    """Sort ascending with nulls last. Strings sort by code point."""
    return F.asc_nulls_last(column)


def keep_top_ranked(df: DataFrame, keys: Keys, *order: Column) -> DataFrame:
    """Keep the top-ranked rows for each key, including ties. Null keys are ranked as one group.

    Spark selects each input partition's top rows before the shuffle, so only those are shuffled even for a key
    with a long history. Duplicates are retained: count them, or use `keep_distinct_top_ranked`.
    """
    rank = F.rank().over(Window.partitionBy(*to_key_list(keys)).orderBy(*order))
    return (
        df.withColumn("place_in_key", rank)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def keep_distinct_top_ranked(df: DataFrame, keys: Keys, *order: Column) -> DataFrame:
    """Apply `keep_top_ranked` and deduplicate. Each partition's lower-ranked rows are dropped before the single shuffle."""
    return keep_top_ranked(df, keys, *order).distinct()


def get_latest_values(
    df: DataFrame, key: str, version_col: str, *columns: str
) -> DataFrame:
    """Return the distinct values of `columns` from each key's rows with the highest `version_col`."""
    return keep_distinct_top_ranked(
        df.select(key, version_col, *columns), key, desc_nulls_first(version_col)
    ).drop(version_col)

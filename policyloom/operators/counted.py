"""Counted rows: multisets stored as distinct rows with a duplicate count.

Joining m copies of a row to n copies of another produces m * n rows. Counted rows multiply the two counts
instead, so duplicates cost no more than a single row until `expand_counted_rows` expands them.
If a caller only needs distinct rows and drops the count column, Spark never computes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.operators.joins import (
    Keys,
    explode_sets,
    skew_join,
    to_key_list,
    collect_set_if,
)

COUNT_COLUMN = "copies"
COPIES_PER_TASK = 100_000

# Sentinel for an overflowed count. Conditions still treat it as "more than one", but `fail_on_overflow`
# prevents it from reaching the output.
MAX_ROW_COUNT = 2**63 - 1


def to_counted_rows(df: DataFrame) -> DataFrame:
    """Collapse duplicates into one row with a count, summing the existing counts if `df` already has them."""
    columns = df.columns
    count_expr = f"sum({COUNT_COLUMN})" if COUNT_COLUMN in columns else "count(*)"
    return df.groupBy(*(column for column in columns if column != COUNT_COLUMN)).agg(
        F.expr(f"{count_expr} AS {COUNT_COLUMN}")
    )


def join_counted(
    left_df: DataFrame, right_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join counted rows on their identifying key and multiply the counts. A missing side counts as one row of nulls."""
    return _multiply_counts(
        left_df.join(_rename_count_to_factor(right_df), to_key_list(keys), how)
    )


def lookup_counted(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join counted rows like `join_counted`, but on a foreign key that may be heavily skewed in `df`."""
    return _multiply_counts(
        skew_join(df, _rename_count_to_factor(lookup_df), keys, how)
    )


def collect_counted_set(condition: Column, *columns: Column | str) -> Column:
    """Apply `collect_set_if` to counted rows, keeping their counts for `explode_counted_sets`."""
    return collect_set_if(condition, *columns, F.col(COUNT_COLUMN).alias("factor"))


def explode_counted_sets(df: DataFrame, *set_cols: str) -> DataFrame:
    """Explode `collect_counted_set` columns into the rows that `join_counted` would produce."""
    for set_col in set_cols:
        df = _multiply_counts(explode_sets(df, set_col))
    return df


def expand_counted_rows(
    df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Expand counted rows back into duplicates, distributing large counts across tasks in batches."""
    df = df.withColumn(COUNT_COLUMN, fail_on_overflow(COUNT_COLUMN))
    batches = df.selectExpr(
        "*",
        f"explode(sequence(0L, {COUNT_COLUMN} - 1, {copies_per_task})) AS copies_before",
    )
    batch_size = f"least({COUNT_COLUMN} - copies_before, {copies_per_task})"
    return (
        batches.repartition(*batches.columns)
        .selectExpr("*", f"explode(array_repeat(true, int({batch_size}))) AS copy")
        .drop(COUNT_COLUMN, "copies_before", "copy")
    )


def fail_on_overflow(count_col: str) -> Column:
    """Return the count for output, failing the query on overflow rather than reporting an incorrect value."""
    overflow_error = F.raise_error(
        f"{count_col} exceeds 64 bits: the sources hold too many copies of one row"
    )
    return F.when(F.col(count_col) == MAX_ROW_COUNT, overflow_error).otherwise(
        F.col(count_col)
    )


def _rename_count_to_factor(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(COUNT_COLUMN, "factor")


def _multiply_counts(joined: DataFrame) -> DataFrame:
    product = F.expr(
        f"coalesce(try_multiply(coalesce({COUNT_COLUMN}, 1), coalesce(factor, 1)), {MAX_ROW_COUNT})"
    )
    return joined.withColumn(COUNT_COLUMN, product).drop("factor")

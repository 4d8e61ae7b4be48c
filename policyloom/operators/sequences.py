"""Skew-resistant row numbers and lag/lead values within each key's ordered rows.

A window partitioned by key sorts all of that key's rows in a single task. Here, large keys are first
range-partitioned into blocks. The window runs per block, and one summary row per block supplies the row
offsets and lag/lead values across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMN = "block"
BLOCK_COLUMNS = ("is_cut", BLOCK_COLUMN)

# MAX_SPLIT_POINTS caps the total split points across all keys, which bounds every broadcast in this module.
SPLIT_POINTS_PER_PARTITION = 8
MAX_SPLIT_POINTS = 8192


def assign_blocks(
    df: DataFrame, key: str, order: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add `BLOCK_COLUMNS`: whether the row's key is split (most are not) and its block index within the key.

    Split points are sampled uniformly from the rows, so each key gets them in proportion to its row count,
    regardless of its value distribution. Pass `like` to sample from a cheaper DataFrame with roughly the same
    keys and values. The key and order columns must not be null.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_split_points = min(
        SPLIT_POINTS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS
    )
    sort_key = f"struct({', '.join(order)})"
    split_points = (
        (df if like is None else like)
        .selectExpr(
            f"struct(xxhash64({key}, {sort_key}) AS draw, {key}, {sort_key} AS point) AS candidate"
        )
        .groupBy(F.expr(f"pmod(candidate.draw, {num_split_points})"))
        .agg(F.min("candidate").alias("cut"))
        .groupBy(F.col(f"cut.{key}").alias(key))
        .agg(F.expr("sort_array(collect_list(cut.point)) AS cuts"))
    )
    blocked_df = df.join(F.broadcast(split_points), key, "left").selectExpr(
        "*", "cuts IS NOT NULL AS is_cut", f"0 AS {BLOCK_COLUMN}"
    )
    for step in (2**power for power in reversed(range(num_split_points.bit_length()))):
        # Binary search for the number of split points at or before the row. Keep the block non-nullable, or Spark
        # would push a null check down through these steps and double the expression size at each one.
        next_block_expr = f"{BLOCK_COLUMN} + if(get(cuts, {BLOCK_COLUMN} + {step - 1}) <= {sort_key}, {step}, 0)"
        blocked_df = blocked_df.withColumn(BLOCK_COLUMN, F.expr(next_block_expr))
    return blocked_df.drop("cuts")


def with_sequence_columns(
    blocked_df: DataFrame,
    key: str,
    order: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Number the rows from `assign_blocks` by `order`, which must be unique within each key.

    Adds a 1-based `position`, the key's row count as `length`, and the `previous` and `following` rows as structs
    of `order` and `extra_cols` (null at either end). Columns that the caller does not select are not computed.
    """
    row_struct = F.struct(*order, *extra_cols)
    key_window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    block_boundaries = (
        blocked_df.filter("is_cut")
        .groupBy(key, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("size"),
            F.min(row_struct).alias("head"),
            F.max(row_struct).alias("tail"),
        )
        .select(
            key,
            BLOCK_COLUMN,
            (F.sum("size").over(key_window) - F.col("size")).alias("rows_before"),
            F.sum("size").over(Window.partitionBy(key)).alias("rows_in_key"),
            F.lag("tail").over(key_window).alias("row_before"),
            F.lead("head").over(key_window).alias("row_after"),
        )
    )
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(*order)
    within_block_cols = {
        "position": F.row_number().over(block_window),
        "length": F.count("*").over(
            block_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        "previous": F.lag(row_struct).over(block_window),
        "following": F.lead(row_struct).over(block_window),
    }
    cross_block_cols = {
        "position": F.expr("position + coalesce(rows_before, 0)"),
        "length": F.coalesce("rows_in_key", "length"),
        "previous": F.coalesce("previous", "row_before"),
        "following": F.coalesce("following", "row_after"),
    }
    return (
        blocked_df.withColumns(within_block_cols)
        .join(F.broadcast(block_boundaries), [key, BLOCK_COLUMN], "left")
        .withColumns(cross_block_cols)
        .drop("rows_before", "rows_in_key", "row_before", "row_after")
    )

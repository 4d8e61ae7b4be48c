"""Quarantine duplicate source rows and measure their impact on the report."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.functions.columns import fingerprint
from policyloom.operators.counted import (
    COUNT_COLUMN,
    to_counted_rows,
    expand_counted_rows,
)
from policyloom.operators.joins import union_all
from policyloom.plans.report import REPORT_COLUMNS, policy_report
from policyloom.session import SETTINGS
from policyloom.sources.catalog import Sources
from policyloom.sources.parallel import run_in_parallel
from policyloom.sources.schemas import SOURCES
from policyloom.sources.scratch import Workspace, materialise
from policyloom.sources.tables import Table

# Members of a group policy have no ID, so identical rows can be different people.
DEDUP_EXEMPT_SOURCES = ("group_member",)

# Maximum number of 64-bit blocks in the bitmap that `_split_by_hash_filter` broadcasts.
BITMAP_BLOCKS = 1 << 18

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def repeated_row_impact(
    sources: Sources, output_dir: str, *, replace: bool = False
) -> DataFrame:
    """Rebuild the report from deduplicated sources as `<output_dir>/report`, and return the values that change."""
    deduped_sources = quarantine_duplicates(
        sources, f"{output_dir}/sources", replace=replace
    )
    report_df = Table(sources.spark, f"{output_dir}/report").publish(
        policy_report(deduped_sources), replace=replace
    )
    with Workspace(sources.spark) as workspace:
        return materialise(
            diff_report_values(
                {
                    "delivered": workspace.stage(policy_report(sources)),
                    "cleaned": report_df,
                }
            )
        )


def quarantine_duplicates(
    sources: Sources, output_dir: str, *, replace: bool = False
) -> Sources:
    """Write each source to `<output_dir>/<source>` in "kept" and "surplus" partitions, and return the kept rows."""
    spark = sources.spark

    def deduplicate_source(name: str) -> DataFrame:
        marked_df = (
            _mark_all_kept(sources[name])
            if name in DEDUP_EXEMPT_SOURCES
            else _mark_duplicates(sources[name])
        )
        published_df = Table(
            spark, f"{output_dir}/{name}", partition_by="verdict"
        ).publish(marked_df, replace=replace)
        return published_df.filter("verdict = 'kept'").drop("verdict")

    with ExitStack() as stack:
        # One concurrent writer per `verdict` partition lets tasks skip the sort, which avoids spilling.
        stack.callback(
            spark.conf.set, _MAX_WRITERS_CONF, spark.conf.get(_MAX_WRITERS_CONF)
        )
        spark.conf.set(_MAX_WRITERS_CONF, SETTINGS[_MAX_WRITERS_CONF])
        deduped_dfs = dict(
            zip(SOURCES, run_in_parallel(spark, deduplicate_source, SOURCES))
        )
    return Sources(spark, deduped_dfs.__getitem__, clean=True)


def diff_report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """Return the values, per policy and column, that appear in only one of two named reports.

    Rows are compared by fingerprint first, so most policies do not need to be unpivoted.
    """

    def symmetric_difference(df: DataFrame) -> DataFrame:
        side_bounds = (F.min("side").alias("side"), F.max("side").alias("last"))
        return (
            df.groupBy(*df.drop("side").columns).agg(*side_bounds).filter("side = last")
        )

    combined_df = union_all(
        report_df.withColumn("side", F.lit(side))
        for side, report_df in enumerate(reports.values())
    )
    changed_df = symmetric_difference(
        combined_df.select(
            "policy_no", "side", fingerprint(*REPORT_COLUMNS).alias("fingerprint")
        )
    )
    candidates_df, _ = _split_by_hash_filter(
        combined_df, F.xxhash64("policy_no"), changed_df.select(F.xxhash64("policy_no"))
    )
    strings_df = candidates_df.select(
        "side", *(F.col(column).cast("string") for column in REPORT_COLUMNS)
    )
    values_df = strings_df.unpivot(
        ["policy_no", "side"], None, "column_name", "value_text"
    )
    only_in = F.lit(list(reports))[F.col("side")].alias("only_in")
    return symmetric_difference(values_df).select(
        "policy_no", "column_name", only_in, "value_text"
    )


def _mark_duplicates(df: DataFrame) -> DataFrame:
    """Mark one copy of each row as "kept" and its duplicates as "surplus".

    Only candidate duplicates, identified by fingerprint, are shuffled and compared on all columns.
    """
    row_hash = fingerprint(*df.columns)
    duplicate_hashes_df = (
        df.groupBy(row_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    candidates_df, unique_df = _split_by_hash_filter(df, row_hash, duplicate_hashes_df)
    stack_expr = f"stack(2, 'kept', 1L, 'surplus', {COUNT_COLUMN} - 1) AS (verdict, {COUNT_COLUMN})"
    return _mark_all_kept(unique_df).union(
        expand_counted_rows(
            to_counted_rows(candidates_df)
            .selectExpr(*df.columns, stack_expr)
            .filter(f"{COUNT_COLUMN} > 0")
        )
    )


def _mark_all_kept(df: DataFrame) -> DataFrame:
    return df.withColumn("verdict", F.lit("kept"))


def _split_by_hash_filter(
    df: DataFrame, hash_col: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose hash may be in `hashes_df` and rows whose hash definitely is not.

    A broadcast bitmap avoids shuffling `df`. As with a Bloom filter, false positives are possible.
    """
    block_index = F.expr(f"shiftright(hash, 6) & {BITMAP_BLOCKS - 1} AS block")
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap_df = F.broadcast(
        hashes_df.toDF("hash")
        .groupBy(block_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined_df = (
        df.withColumn("hash", hash_col)
        .select("*", block_index)
        .join(bitmap_df, "block", "left")
    )
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_candidate).select(*df.columns), joined_df.filter(
        ~is_candidate
    ).select(*df.columns)

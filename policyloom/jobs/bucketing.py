"""Save sources bucketed by key, for input batches that many queries will read.

Deduplication, selecting the latest version and joining on a source's own key then need no shuffle.
"""

from policyloom.audits.keys import source_key_profile
from policyloom.sources.catalog import Sources
from policyloom.sources.parallel import run_in_parallel
from policyloom.sources.schemas import SOURCES


def save_bucketed_sources(sources: Sources, schema: str, num_buckets: int) -> Sources:
    """Save every source as a new catalog table `<schema>.<source>`, and return the saved sources.

    Each bucket is read by a single task. A skewed source, where one key (or null) exceeds the average bucket
    size, is therefore saved unbucketed so that it still gets parallel partial aggregation before the shuffle.
    """
    spark = sources.spark
    skewed_df = source_key_profile(sources).filter(
        f"greatest(max_rows_per_key, null_keys) > row_count / {num_buckets}"
    )
    skewed_sources = {row.source_name for row in skewed_df.collect()}

    def save_source(name: str) -> None:
        df, key = sources[name], SOURCES[name].key
        writer = (
            df.write
            if name in skewed_sources
            else df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        )
        writer.saveAsTable(f"{schema}.{name}", format="parquet")

    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": schema})
    run_in_parallel(spark, save_source, SOURCES)
    return Sources.from_bucketed(spark, schema)

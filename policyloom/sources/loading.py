"""Split the raw extracts into one typed table per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom.functions.columns import fingerprint, null_count
from policyloom.operators.joins import union_all
from policyloom.sources.catalog import Sources
from policyloom.sources.extracts import validate_extract_schema, read_extract
from policyloom.sources.parallel import run_in_parallel
from policyloom.sources.schemas import EXTRACTS, KIND_COLUMN, KINDS, SOURCES
from policyloom.sources.tables import Table


def load_sources(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write each source to `<output_dir>/<source>` and return the `summarise_load` metrics for those tables.

    Nothing is written unless every extract passes schema validation. Rows of an unknown kind go to
    `<output_dir>/quarantine/<extract>`. Rerunning the load replaces the existing tables.
    """
    run_in_parallel(
        spark,
        lambda extract: validate_extract_schema(spark, input_dir, extract),
        EXTRACTS,
    )
    sources = Sources.from_extracts(spark, input_dir)
    tables = {name: sources[name] for name in SOURCES}
    for extract, kinds in KINDS.items():
        is_unknown = F.isnull(KIND_COLUMN) | ~F.col(KIND_COLUMN).isin(*kinds)
        tables[f"quarantine/{extract}"] = read_extract(
            spark, input_dir, extract
        ).filter(is_unknown)

    def publish_table(name: str) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").publish(tables[name], replace=True)

    published_tables = dict(zip(tables, run_in_parallel(spark, publish_table, tables)))
    return summarise_load({name: published_tables[name] for name in SOURCES})


def summarise_load(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct row count and null value count for each non-empty table."""

    def compute_row_metrics(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("source_name"),
            F.col(SOURCES[name].key).cast("string").alias("key"),
            fingerprint(*df.columns).alias("fingerprint"),
            null_count(*df.columns).alias("nulls"),
        )

    metrics_df = union_all(compute_row_metrics(name, df) for name, df in tables.items())
    return metrics_df.groupBy("source_name").agg(
        F.count("*").alias("row_count"),
        F.expr("count(DISTINCT nvl(key, ''), fingerprint) AS distinct_rows"),
        F.sum("nulls").alias("null_values"),
    )

"""Jobs that read sources from catalog tables and save results as catalog tables."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from policyloom.plans.report import policy_report
from policyloom.sources.catalog import Sources
from policyloom.sources.tables import TableExists


def build_catalog_report(
    spark: SparkSession,
    table_mapping: Mapping[str, str],
    column_mapping: Mapping[str, str],
    result_table: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Build the policy report from the catalog, save it as `result_table` and return that table.

    `table_mapping` and `column_mapping` are passed to `Sources.from_catalog`. A missing table or column fails
    the run before anything is written.
    """
    return save_in_catalog(
        policy_report(Sources.from_catalog(spark, table_mapping, column_mapping)),
        result_table,
        replace=replace,
    )


def save_in_catalog(
    df: DataFrame, table_name: str, *, replace: bool = False
) -> DataFrame:
    """Save `df` as an external Parquet table in a new directory under its schema's location, and return the table.

    The table is registered only after the write completes, and a replaced table's files are left in place.
    A managed table is never replaced, since dropping it would delete its files.
    """
    spark = df.sparkSession
    catalog = df.sparkSession.catalog
    exists = catalog.tableExists(table_name)
    if exists and not replace:
        raise TableExists(f"the table {table_name} exists already; ask to replace it")
    if exists and catalog.getTable(table_name).tableType != "EXTERNAL":
        raise TableExists(
            f"{table_name} is not an external table; drop it yourself or choose another name"
        )
    schema, _, unqualified_name = table_name.rpartition(".")
    path = f"{catalog.getDatabase(schema or catalog.currentDatabase()).locationUri}/{unqualified_name}-{uuid4().hex}"
    df.write.parquet(path)
    if exists:
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
    return catalog.createTable(table_name, path, "parquet", df.schema)

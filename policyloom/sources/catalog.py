"""Access to the forty source tables by name, independent of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom.operators.joins import union_all, filter_not_null
from policyloom.sources.extracts import (
    SchemaMismatch,
    validate_extract_schema,
    normalise,
    read_extract,
)
from policyloom.sources.schemas import (
    EXTRACTS,
    KIND_COLUMN,
    KINDS,
    SOURCES,
    column_type,
    build_schema_ddl,
)
from policyloom.sources.tables import Table

TableReader = Callable[[str], DataFrame]


class Sources:
    """Input tables for every plan. `sources["receipt"]` returns the declared columns, with empty strings as null.

    Sources are opened lazily, so a plan requires only the tables it reads. Tables marked `clean` skip
    normalisation, which lets Spark use their statistics and bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_source: TableReader,
        open_extract: TableReader | None = None,
        *,
        clean: bool = False,
        bucketed: bool = False,
    ):
        self.spark = spark
        self._open_source = cache(open_source)
        self._open_extract = open_extract
        self._clean = clean
        self._bucketed = bucketed

    @classmethod
    def from_extracts(
        cls, spark: SparkSession, input_dir: str, *, checked: bool = False
    ) -> Sources:
        """Read raw extracts from `<input_dir>/<extract>.parquet`. If `checked`, validate each schema first."""

        @cache
        def open_extract(extract: str) -> DataFrame:
            if checked:
                validate_extract_schema(spark, input_dir, extract)
            return read_extract(spark, input_dir, extract)

        def open_source(name: str) -> DataFrame:
            df = open_extract(SOURCES[name].extract)
            return (
                df.filter(f"{KIND_COLUMN} = '{name}'")
                if SOURCES[name].is_stacked
                else df
            )

        return cls(spark, open_source, open_extract)

    @classmethod
    def from_loaded(cls, spark: SparkSession, input_dir: str) -> Sources:
        """Read the tables that `load_sources` wrote to `input_dir`."""
        return cls(
            spark, lambda name: Table(spark, f"{input_dir}/{name}").read(), clean=True
        )

    @classmethod
    def from_bucketed(cls, spark: SparkSession, schema: str) -> Sources:
        """Read the catalog tables that `save_bucketed_sources` wrote to `schema`."""
        return cls(
            spark,
            lambda name: spark.table(f"{schema}.{name}"),
            clean=True,
            bucketed=True,
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        tables: Mapping[str, str] | None = None,
        columns: Mapping[str, str] | None = None,
    ) -> Sources:
        """Read catalog tables. Unmapped sources and columns are resolved by their own names, case-insensitively.

        `tables` maps a source to its table in any schema. `columns` maps "column", or "source.column" for one source
        only, to that column's name in the catalog. Extra columns and column order are ignored.
        """
        tables, columns = tables or {}, columns or {}

        def open_source(name: str) -> DataFrame:
            table = tables.get(name, name)
            declared_cols = SOURCES[name].columns
            if not spark.catalog.tableExists(table):
                raise SchemaMismatch(
                    f"the table {table}, for the source {name}, is missing"
                )
            df = spark.table(table)
            catalog_cols = [
                columns.get(f"{name}.{column}") or columns.get(column, column)
                for column in declared_cols
            ]
            if missing := {column.lower() for column in catalog_cols} - {
                column.lower() for column in df.columns
            }:
                raise SchemaMismatch(
                    f"the table {table} lacks the columns {sorted(missing)}"
                )
            return _cast_to_schema(
                df.select(*(f"`{column}`" for column in catalog_cols)).toDF(
                    *declared_cols
                ),
                name,
            )

        return cls(spark, open_source)

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> Sources:
        """Build sources from the given DataFrames. Any source not provided is empty."""
        return cls(spark, lambda name: _create_empty_df(spark, name)).replacing(frames)

    def replacing(self, frames: Mapping[str, DataFrame]) -> Sources:
        """Return a new `Sources` in which the given DataFrames override the sources of the same name."""
        if unknown := set(frames) - set(SOURCES):
            raise KeyError(f"unknown sources: {sorted(unknown)}")

        def open_source(name: str) -> DataFrame:
            return (
                _cast_to_schema(frames[name], name)
                if name in frames
                else self._open_source(name)
            )

        return Sources(self.spark, open_source)

    def __getitem__(self, name: str) -> DataFrame:
        return self.matching(name)

    def matching(self, name: str, *conditions: Column, **filters: object) -> DataFrame:
        """Filter a source by `conditions` and by `filters`, which map columns to a value or a tuple of allowed values.

        Both apply to the stored columns, before empty strings become null, to allow predicate pushdown.
        """
        df = self._open_source(name)
        for condition in conditions:
            df = df.filter(condition)
        for column, value in filters.items():
            df = df.filter(
                F.col(column).isin(*value)
                if isinstance(value, tuple)
                else F.col(column) == value
            )
        return df if self._clean else normalise(df, SOURCES[name].columns)

    def keyed(self, name: str) -> DataFrame:
        """Return a source's rows with a non-null key, partitioned by that key.

        Deduplicating and joining on the key then share one shuffle. All rows for a key go to one task, so use this
        for dimension-like sources, not for long histories or member lists.
        """
        df = filter_not_null(self[name], SOURCES[name].key)
        return df if self._bucketed else df.repartition(SOURCES[name].key)

    def stacked(self, extract: str, *kinds: str) -> DataFrame:
        """Return an extract's rows for the given `kinds` (all kinds by default).

        When reading from the raw extract, the default also includes unknown kinds.
        """
        if self._open_extract:
            df = self._open_extract(extract)
            return normalise(
                df.filter(F.col(KIND_COLUMN).isin(*kinds)) if kinds else df,
                EXTRACTS[extract],
            )
        return union_all(
            self[kind].withColumn(KIND_COLUMN, F.lit(kind))
            for kind in kinds or KINDS[extract]
        )


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns to their declared types so that downstream comparisons never mix strings and numbers.

    Also restore the leading zeros that YYMMDD dates before 2010 lose when stored as numbers.
    """
    if name == "group_txn" and df.select("transaction_date").dtypes[0][1] != "string":
        numeric_date = F.col("transaction_date").cast("bigint")
        padded_date = F.when(
            numeric_date != 0, F.format_string("%06d", numeric_date)
        ).otherwise(numeric_date.cast("string"))
        df = df.withColumn("transaction_date", padded_date)
    return df.selectExpr(
        *(f"CAST({c} AS {column_type(c)}) AS {c}" for c in SOURCES[name].columns)
    )


def _create_empty_df(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the source's schema.

    `limit(0)` tells the optimiser that the relation is empty, so it can prune joins that need rows from it.
    """
    return spark.createDataFrame([], build_schema_ddl(SOURCES[name].columns)).limit(0)

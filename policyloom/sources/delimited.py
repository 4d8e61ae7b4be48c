"""Read and write extracts as CSV: UTF-8, a header in every file, and RFC 4180 quoting."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom.sources.schemas import EXTRACTS, column_type
from policyloom.sources.tables import Table
from policyloom.sources.validation import PASSED, VERDICT_COLUMN, verdict

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Required format for each data type. A cast alone would round 1.005 and accept "2021" as a date.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "[-+]?[0-9]+",
    "bigint": "[-+]?[0-9]+",
    "decimal(18,2)": "[-+]?[0-9]+([.][0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write CSV in the format `load_delimited` expects: values cast to strings and nulls as empty fields."""
    df.selectExpr(
        *(f"string({column}) AS {column}" for column in df.columns)
    ).write.options(**_CSV_OPTIONS).csv(path)


def load_delimited(
    spark: SparkSession,
    path: str,
    extract: str,
    output_dir: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Load the CSV files at `path` into a table with the extract's declared types and return the valid rows.

    The load fails if a header does not match the declared columns. Records with the wrong number of fields
    or a value of the wrong type go to the `verdict=quarantined` partition, with their text in `raw_record`.
    Values may contain line breaks, so files are not splittable. Supply many files for parallelism.
    """
    columns = EXTRACTS[extract]
    raw_df = (
        spark.read.schema(
            ", ".join(f"{column} string" for column in (*columns, RAW_RECORD))
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=RAW_RECORD,
        )
        .csv(path)
    )
    has_cast_error = reduce(
        or_,
        (
            F.expr(f"{column} <> '' AND {_strict_cast_expr(column)} IS NULL")
            for column in columns
        ),
    )
    raw_record = F.coalesce(
        RAW_RECORD, F.when(has_cast_error, F.to_csv(F.struct(*columns), _CSV_OPTIONS))
    )
    typed_df = raw_df.select(
        *(F.expr(_strict_cast_expr(column)).alias(column) for column in columns),
        raw_record.alias(RAW_RECORD),
    )
    validated_df = typed_df.withColumn(VERDICT_COLUMN, verdict(RAW_RECORD))
    published_df = Table(spark, output_dir, partition_by=VERDICT_COLUMN).publish(
        validated_df, replace=replace
    )
    return published_df.filter(f"{VERDICT_COLUMN} = '{PASSED}'").selectExpr(*columns)


def _strict_cast_expr(column: str) -> str:
    data_type = column_type(column)
    if data_type == "string":
        return f"nullif({column}, '')"
    return f"if({column} RLIKE '^{_TYPE_PATTERNS[data_type]}$', try_cast({column} AS {data_type}), NULL)"

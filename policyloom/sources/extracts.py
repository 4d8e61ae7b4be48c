"""Read the raw Parquet extracts and validate their schemas."""

from pyspark.sql import DataFrame, SparkSession

from policyloom.sources.schemas import EXTRACTS, column_type, build_schema_ddl


class SchemaMismatch(ValueError):
    """Raised when an extract does not match its declared schema."""


def extract_path(input_dir: str, extract: str) -> str:
    """Return the path to an extract's Parquet file or directory."""
    return f"{input_dir}/{extract}.parquet"


def read_extract(spark: SparkSession, input_dir: str, extract: str) -> DataFrame:
    """Read an extract with its declared schema, so no file is opened until the query runs."""
    return spark.read.schema(build_schema_ddl(EXTRACTS[extract])).parquet(
        extract_path(input_dir, extract)
    )


def validate_extract_schema(spark: SparkSession, input_dir: str, extract: str) -> None:
    """Raise if a declared column has the wrong type or is missing (it would otherwise silently read as null)."""
    raw_df = spark.read.parquet(extract_path(input_dir, extract))
    actual_types = {name.lower(): data_type for name, data_type in raw_df.dtypes}
    errors = [
        f"{extract}.{column} should be {column_type(column)} but is {actual_types.get(column, 'missing')}"
        for column in EXTRACTS[extract]
        if actual_types.get(column) != column_type(column)
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def normalise(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Select `columns` and convert empty strings to null, preserving whitespace and case."""
    return df.selectExpr(
        *(
            f"nullif({c}, '') AS {c}" if column_type(c) == "string" else c
            for c in columns
        )
    )

"""Test helpers for building small extracts and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from policyloom.sources.schemas import (
    EXTRACTS,
    KIND_COLUMN,
    KINDS,
    SOURCES,
    column_type,
)

_ARROW_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def expect_job_failure(message: str) -> AbstractContextManager:
    """Expect a Spark job to fail with `message`. Concurrent stage failures are raised as a raw Java error."""
    return pytest.raises((PySparkException, Py4JJavaError), match=message)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def table(columns: str, *rows: Sequence, **common_values: object) -> list[dict]:
    """Build row dicts from space-separated column names and tuples, adding `common_values` to every row."""
    return [
        {**common_values, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]


def write_extract(path: Path, extract: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet with the extract's schema. Pass dates and timestamps as ISO strings; omitted columns are null."""
    assert all(set(row) <= set(EXTRACTS[extract]) for row in rows)
    columns = {}
    for column in EXTRACTS[extract]:
        arrow_type, convert = _ARROW_TYPES[column_type(column)]
        values = (row.get(column) for row in rows)
        columns[column] = pa.array(
            [None if value is None else convert(str(value)) for value in values],
            arrow_type,
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_sources(output_dir: Path, sources: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all twelve extracts from rows keyed by source or extract name. Omitted sources are empty."""
    assert set(sources) <= {*SOURCES, *EXTRACTS}
    for extract in EXTRACTS:
        tagged_rows = [
            {**row, KIND_COLUMN: kind}
            for kind in KINDS.get(extract, ())
            for row in sources.get(kind, ())
        ]
        rows = [*tagged_rows, *sources.get(extract, ())]
        write_extract(output_dir / f"{extract}.parquet", extract, rows)
    return str(output_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Count row occurrences for order-insensitive comparison, rounding floats to twelve significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract."""
    connection = duckdb.connect()
    for extract in EXTRACTS:
        connection.read_parquet(f"{input_dir}/{extract}.parquet").create_view(extract)
    return connection


def fetch_rows(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that column names, column order, type families and rows match the SQL result, which must be non-empty."""
    with connect_duckdb(input_dir) as connection:
        reference = connection.sql(sql)
        assert result_df.columns == reference.columns
        assert [_get_type_family(data_type) for _, data_type in result_df.dtypes] == [
            _get_type_family(str(t)) for t in reference.types
        ]
        expected = to_multiset(reference.fetchall())
    actual = to_multiset(result_df)
    assert expected, "the input gives this query nothing to do"
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "(unexpected rows, missing rows)"


def _get_type_family(data_type: str) -> str:
    """Normalize a Spark or DuckDB type name to a common type family."""
    base_type = data_type.lower().partition("(")[0].removesuffix("_ntz")
    return (
        "integer"
        if "int" in base_type
        else {"varchar": "string"}.get(base_type, base_type)
    )

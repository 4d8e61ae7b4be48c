"""Detect malformed dates and agent codes, which the report treats as null and which fail a strict run."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.dates import (
    NULL_DATE_SENTINELS,
    NULL_SHORT_DATE_SENTINELS,
    parse_short_ymd,
    parse_ymd,
)
from policyloom.functions.text import pad_code
from policyloom.operators.joins import union_all
from policyloom.sources.catalog import Sources
from policyloom.sources.extracts import read_extract
from policyloom.sources.parallel import run_in_parallel
from policyloom.sources.schemas import EXTRACTS, KIND_COLUMN, SOURCES
from policyloom.sources.tables import Table

VERDICT_COLUMN = "verdict"
PASSED = "passed"
QUARANTINED = "quarantined"


class MalformedInput(ValueError):
    """Raised when a strict run finds malformed values in the input."""


@dataclass(frozen=True)
class ValueCheck:
    """A validation rule for columns of one source. Null and empty values always pass."""

    source: str
    columns: tuple[str, ...]
    problem: str
    is_malformed: Callable[[Column], Column]


def _is_invalid_optional_date(value: Column) -> Column:
    return ~value.isin(*NULL_DATE_SENTINELS) & parse_ymd(value).isNull()


def _is_invalid_required_date(value: Column) -> Column:
    return parse_ymd(value).isNull()


def _is_invalid_short_date(value: Column) -> Column:
    return ~value.isin(*NULL_SHORT_DATE_SENTINELS) & parse_short_ymd(value).isNull()


def _is_invalid_agent_number(value: Column) -> Column:
    return (F.col("subty") == rules.AGENT_NUMBER_SUBTYPE) & pad_code(value).isNull()


CHECKS = (
    ValueCheck("policies", ("ptdate",), "bad_date", _is_invalid_optional_date),
    ValueCheck(
        "proposal",
        ("hpropdte", "hoissdte", "hissdte"),
        "bad_date",
        _is_invalid_optional_date,
    ),
    ValueCheck("group_member", ("ptdate",), "bad_date", _is_invalid_optional_date),
    ValueCheck("group_txn", ("transaction_date",), "bad_date", _is_invalid_short_date),
    ValueCheck(
        "inforce",
        ("risk_cess_date", "prem_cess_date"),
        "bad_date",
        _is_invalid_optional_date,
    ),
    ValueCheck(
        "pending",
        ("risk_cess_date", "prem_cess_date"),
        "bad_date",
        _is_invalid_optional_date,
    ),
    ValueCheck("client", ("cltdob",), "bad_date", _is_invalid_required_date),
    ValueCheck("assignments", ("usrid",), "bad_code", _is_invalid_agent_number),
)
CHECKED_EXTRACTS = tuple(
    dict.fromkeys(SOURCES[check.source].extract for check in CHECKS)
)


def validate_extracts(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Split each checked extract into valid and quarantined rows, and return the malformed values.

    The `verdict=passed` and `verdict=quarantined` partitions of `<output_dir>/<extract>` are written in one pass.
    Each invalid row is written once, in full, with its `problems`. Input and output row counts must match.
    """

    def validate_extract(extract: str) -> DataFrame:
        raw_df = read_extract(spark, input_dir, extract)
        checks = [check for check in CHECKS if SOURCES[check.source].extract == extract]
        validated_df = with_validation_errors(raw_df, checks).withColumn(
            VERDICT_COLUMN, verdict("problems")
        )

        def reconcile_row_counts(written_df: DataFrame) -> None:
            if (output_count := written_df.count()) != (input_count := raw_df.count()):
                raise RuntimeError(
                    f"{extract}: {input_count} rows were delivered but {output_count} were written"
                )

        table = Table(spark, f"{output_dir}/{extract}", partition_by=VERDICT_COLUMN)
        quarantined_df = table.publish(
            validated_df, replace=True, check=reconcile_row_counts
        ).filter(f"{VERDICT_COLUMN} = '{QUARANTINED}'")
        return _explode_errors(quarantined_df, EXTRACTS[extract][0])

    return _count_errors(run_in_parallel(spark, validate_extract, CHECKED_EXTRACTS))


def require_well_formed(sources: Sources, max_examples: int = 5) -> None:
    """Raise `MalformedInput` with a sample of the malformed values if any check fails."""
    errors = _count_errors(
        [
            _explode_errors(
                with_validation_errors(sources[c.source], [c]), SOURCES[c.source].key
            )
            for c in CHECKS
        ]
    ).take(max_examples)
    if errors:
        messages = (
            f"{row.source_name}.{row.column_name} = {row.bad_value!r} (key {row.record_key})"
            for row in errors
        )
        raise MalformedInput(f"malformed values, such as {'; '.join(messages)}")


def with_validation_errors(df: DataFrame, checks: list[ValueCheck]) -> DataFrame:
    """Add a `problems` column to an extract or source: one entry per malformed value, or null for a valid row."""
    failure_cases = []
    for check in checks:
        matches_source = (
            F.col(KIND_COLUMN) == check.source
            if KIND_COLUMN in df.columns
            else F.lit(True)
        )
        for column in check.columns:
            value = F.col(column)
            error_fields = f"'{check.source}' AS source_name, '{column}' AS column_name, {column} AS bad_value"
            is_invalid = matches_source & (value != "") & check.is_malformed(value)
            failure_cases.append(
                (
                    is_invalid,
                    F.expr(f"struct({error_fields}, '{check.problem}' AS problem)"),
                )
            )
    has_errors = reduce(or_, (is_invalid for is_invalid, _ in failure_cases))
    errors = F.array_compact(
        F.array(*(F.when(is_invalid, error) for is_invalid, error in failure_cases))
    )
    return df.withColumn("problems", F.when(has_errors, errors))


def verdict(error_column: str) -> Column:
    """Return each row's validation status: passed if `error_column` is null, otherwise quarantined."""
    return F.when(F.isnull(error_column), PASSED).otherwise(QUARANTINED)


def _explode_errors(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr(f"nullif(string({key}), '') AS record_key", "inline(problems)")


def _count_errors(error_dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(error_dfs)
        .groupBy("source_name", "column_name", "record_key", "bad_value", "problem")
        .agg(F.count("*").alias("row_count"))
    )

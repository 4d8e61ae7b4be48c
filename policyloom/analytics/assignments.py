"""Validity periods of employees' agent number assignments."""

from pyspark.sql import DataFrame

from policyloom import rules
from policyloom.functions.columns import flag
from policyloom.functions.dates import is_open_ended
from policyloom.functions.text import pad_code
from policyloom.operators.intervals import merge_intervals, find_overlapping_pairs
from policyloom.operators.joins import filter_not_null
from policyloom.sources.catalog import Sources


def assignment_periods(sources: Sources) -> DataFrame:
    """Merge overlapping or adjacent assignments into continuous periods per employee and agent number."""
    periods = merge_intervals(
        _get_dated_assignments(sources), ["pernr", "agntnum"], "begda", "endda"
    )
    return periods.withColumn("open_ended", flag(is_open_ended("spell_to")))


def assignment_overlaps(sources: Sources) -> DataFrame:
    """Find periods in which an employee held two different agent numbers, making the agency code ambiguous."""
    return (
        find_overlapping_pairs(
            _get_dated_assignments(sources),
            "pernr",
            "begda",
            "endda",
            differing="agntnum",
        )
        .selectExpr(
            "pernr",
            "least(earlier.agntnum, later.agntnum) AS agntnum_a",
            "greatest(earlier.agntnum, later.agntnum) AS agntnum_b",
            "later.begda AS overlap_from",
            "least(earlier.endda, later.endda) AS overlap_to",
        )
        .distinct()
    )


def _get_dated_assignments(sources: Sources) -> DataFrame:
    assignments = sources.matching(
        "assignments", subty=rules.AGENT_NUMBER_SUBTYPE
    ).filter("begda <= endda")
    padded = assignments.select(
        "pernr", pad_code("usrid").alias("agntnum"), "begda", "endda"
    )
    return filter_not_null(padded, "agntnum").distinct()

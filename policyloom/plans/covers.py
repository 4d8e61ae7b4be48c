"""Select and aggregate base covers and riders, which are stored in separate in-force and pending tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.operators.joins import filter_not_null
from policyloom.sources.catalog import Sources

STATES = ("inforce", "pending")
MEASURES = ("sumins", "instprem", "singp")


def get_base_covers(sources: Sources, *columns: str) -> list[DataFrame]:
    """Return one DataFrame per state with `chdrnum` and the base cover's `columns`, aliased as `<state>_<column>`."""
    return [
        sources.matching(state, rider=rules.BASE_COVER)
        .selectExpr("chdrnum", *(f"{column} AS {state}_{column}" for column in columns))
        .distinct()
        for state in STATES
    ]


def sum_covers_by_state(covers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `<state>_rows` and `<state>_<measure>` per policy, including riders and duplicates. Empty sums are null."""
    count_exprs = (f"count_if(kind = '{state}') AS {state}_rows" for state in STATES)
    sum_exprs = (
        f"sum(if(kind = '{state}', {m}, NULL)) AS {state}_{m}"
        for state in STATES
        for m in MEASURES
    )
    valid_covers = filter_not_null(covers, "chdrnum").filter(
        F.col("kind").isin(*STATES)
    )
    return valid_covers.groupBy("chdrnum").agg(
        *map(F.expr, (*count_exprs, *sum_exprs)), *extra_aggs
    )


def cover_totals(covers: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute each `<measure>_total` (in force, else pending) and `extra_aggs` per policy. `covers` may be streaming."""
    total_exprs = (f"coalesce(inforce_{m}, pending_{m}) AS {m}_total" for m in MEASURES)
    state_totals = sum_covers_by_state(
        covers, *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
    )
    return state_totals.selectExpr(
        "chdrnum", "inforce_rows", "pending_rows", *total_exprs, *extra_aggs
    )

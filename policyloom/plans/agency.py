"""First pipeline: resolve the agency code for every application.

Over half of the applications identify only the employee who sold them. Their agency code is derived from that
employee's agent number history. All results are counted rows (`operators.counted`), because duplicates affect
the outcome: a duplicated assignment no longer counts as the only valid one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.columns import flag
from policyloom.functions.dates import format_display_date, is_open_ended
from policyloom.functions.text import pad_code
from policyloom.operators.counted import (
    COUNT_COLUMN,
    MAX_ROW_COUNT,
    to_counted_rows,
    collect_counted_set,
    fail_on_overflow,
    join_counted,
    lookup_counted,
    explode_counted_sets,
)
from policyloom.operators.ranking import desc_nulls_first, keep_top_ranked
from policyloom.sources.catalog import Sources

APPLICATION_KEY = "pos_application_rk"


def application_spine(sources: Sources) -> DataFrame:
    """Return every application key in either point-of-sale source, with its employee, agency code and received date."""
    spine = join_counted(
        _get_distributors(sources),
        _get_received_dates(sources),
        APPLICATION_KEY,
        "full",
    )
    proposal_dt = format_display_date("received_on").alias("proposal_dt")
    return spine.select(
        APPLICATION_KEY, "fls_cd", "fls_agency_cd", proposal_dt, COUNT_COLUMN
    )


def agent_candidates(sources: Sources) -> DataFrame:
    """Return the employee's agent assignments for each spine row that has no agency code.

    `valid_flag` marks assignments active on the received date, `current_dt` marks open-ended ones, and
    `valid_agntnum` marks those with a known agent. The employee code must equal the unpadded employee number.
    If an application has multiple rows, each of its spine rows is checked against all of their received dates.
    """
    missing_agency_df = _get_distributors(sources).filter("fls_agency_cd IS NULL")
    received_dates = (
        _get_received_dates(sources)
        .groupBy(APPLICATION_KEY)
        .agg(
            collect_counted_set(
                F.lit(True), F.col("received_on").alias("spine_day")
            ).alias("of_spine"),
            collect_counted_set(F.lit(True), "received_on").alias("tested"),
        )
    )
    candidates = lookup_counted(
        missing_agency_df, _get_agent_assignments(sources), "fls_cd", "inner"
    )
    return explode_counted_sets(
        candidates.join(received_dates, APPLICATION_KEY, "left"), "of_spine", "tested"
    ).select(
        APPLICATION_KEY,
        format_display_date("spine_day").alias("proposal_dt"),
        "fls_agency_cd",
        pad_code("fls_cd").alias("fls_cd"),
        "pernr",
        "begda",
        "subty",
        "endda",
        "agntnum",
        flag(F.expr("received_on BETWEEN begda AND endda")).alias("valid_flag"),
        flag(is_open_ended("endda")).alias("current_dt"),
        F.lit(str(rules.LIFE_COMPANY)).alias("agntcoy"),
        flag(F.col("is_known")).alias("valid_agntnum"),
        COUNT_COLUMN,
    )


def flag_selected_candidates(sources: Sources) -> DataFrame:
    """Set `is_selected` on an application's date-valid candidate if there is exactly one, else on its open-ended ones.

    Unknown agents count towards `valid_sum` but are never selected, and no other candidate is selected instead.
    """
    valid_count = F.expr(f"valid_flag * {COUNT_COLUMN}")
    valid_sum = F.coalesce(
        F.try_sum(valid_count).over(Window.partitionBy(APPLICATION_KEY)),
        F.lit(MAX_ROW_COUNT),
    )
    is_selected = F.expr(
        "valid_agntnum = 1 AND if(valid_sum = 1, valid_flag, current_dt) = 1"
    )
    return (
        agent_candidates(sources)
        .withColumn("valid_sum", valid_sum)
        .withColumn("is_selected", is_selected)
    )


def selected_assignments(sources: Sources) -> DataFrame:
    """Return the selected candidates, with each application's count of date-valid candidates."""
    selected = (
        flag_selected_candidates(sources).filter("is_selected").drop("is_selected")
    )
    return selected.withColumn("valid_sum", fail_on_overflow("valid_sum"))


def get_latest_selected_agents(sources: Sources) -> DataFrame:
    """Return the `agntnum` of each application's selected assignments with the latest start date."""
    latest_assignments = keep_top_ranked(
        selected_assignments(sources), APPLICATION_KEY, desc_nulls_first("begda")
    )
    return latest_assignments.select(APPLICATION_KEY, "agntnum", COUNT_COLUMN)


def resolve_agency_codes(sources: Sources) -> DataFrame:
    """Resolve each spine row's agency code to its application's latest selected agent, falling back to the source code."""
    return join_counted(*build_agency_code_tables(sources), APPLICATION_KEY, "full")


def build_agency_code_tables(sources: Sources) -> list[DataFrame]:
    """Build the two join inputs of `resolve_agency_codes`: resolved distributor codes and row counts per application.

    A caller that starts from the applications can join them separately to avoid the full outer join.
    """
    distributors_with_agents = join_counted(
        _get_distributors(sources), get_latest_selected_agents(sources), APPLICATION_KEY
    )
    return [
        distributors_with_agents.selectExpr(
            APPLICATION_KEY,
            "coalesce(agntnum, fls_agency_cd) AS fls_agency_cd",
            COUNT_COLUMN,
        ),
        to_counted_rows(sources["applications"].select(APPLICATION_KEY)),
    ]


def _get_distributors(sources: Sources) -> DataFrame:
    """Return counted distributor rows. Rows with a null key belong to no application and collapse into one row of nulls."""
    code_exprs = (
        f"nvl2({APPLICATION_KEY}, {column}, NULL) AS {column}"
        for column in ("fls_cd", "fls_agency_cd")
    )
    distributors = to_counted_rows(
        sources["distributor"].selectExpr(APPLICATION_KEY, *code_exprs)
    )
    return distributors.withColumn(
        COUNT_COLUMN, F.expr(f"nvl2({APPLICATION_KEY}, {COUNT_COLUMN}, 1)")
    )


def _get_received_dates(sources: Sources) -> DataFrame:
    applications = sources.keyed("applications")
    return to_counted_rows(
        applications.selectExpr(
            APPLICATION_KEY, "date(proposal_received_dt) AS received_on"
        )
    )


def _get_agent_assignments(sources: Sources) -> DataFrame:
    assignments = sources.matching(
        "assignments", subty=rules.AGENT_NUMBER_SUBTYPE
    ).withColumns({"fls_cd": F.expr("string(pernr)"), "agntnum": pad_code("usrid")})
    agents = sources.matching("agent", agntcoy=str(rules.LIFE_COMPANY))
    agent_lookup = agents.selectExpr("agntnum", "agtype IS NOT NULL AS is_known")
    return lookup_counted(
        to_counted_rows(assignments.drop("usrid")),
        to_counted_rows(agent_lookup),
        "agntnum",
    )

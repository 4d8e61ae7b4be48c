"""Resolve each policy's application and its related data: status, dates, quotes and proposers."""

from pyspark.sql import DataFrame

from policyloom import rules
from policyloom.functions.dates import format_display_date
from policyloom.operators.counted import COUNT_COLUMN, to_counted_rows, join_counted
from policyloom.operators.joins import (
    left_join_all,
    skew_join,
    lookup,
    lookup_all,
    full_join_all,
    filter_not_null,
)
from policyloom.operators.ranking import (
    desc_nulls_first,
    get_latest_values,
    asc_nulls_last,
    keep_top_ranked,
)
from policyloom.plans.headers import get_distinct_headers, select_distinct_policy_rows
from policyloom.sources.catalog import Sources


def resolve_application_numbers(
    sources: Sources, *, skip_blank_receipts: bool
) -> DataFrame:
    """Return counted rows of `chdrnum` and `application_no` from the latest application, else the latest receipt.

    Attribution skips receipts with no application number. The report does not, so a blank latest receipt takes
    precedence over older ones there, and the two pipelines can resolve to different applications.
    """
    applications = sources["applications"].selectExpr(
        "policy_no AS chdrnum", "record_created_dt", "pos_application_no"
    )
    receipts = (
        filter_not_null(sources["receipt"], "ttmprcno")
        if skip_blank_receipts
        else sources["receipt"]
    )
    latest_applications, latest_receipts = (
        to_counted_rows(
            keep_top_ranked(
                filter_not_null(history, "chdrnum"),
                "chdrnum",
                desc_nulls_first(timestamp_col),
            ).drop(timestamp_col)
        )
        for history, timestamp_col in (
            (applications, "record_created_dt"),
            (receipts, "datime"),
        )
    )
    return join_counted(
        latest_applications, latest_receipts, "chdrnum", "full"
    ).selectExpr(
        "chdrnum",
        "coalesce(pos_application_no, ttmprcno) AS application_no",
        COUNT_COLUMN,
    )


def reported_numbers(sources: Sources) -> DataFrame:
    """Return each `chdrnum` with the `application_no` used by the report."""
    return resolve_application_numbers(sources, skip_blank_receipts=False).drop(
        COUNT_COLUMN
    )


def get_policy_application_links(sources: Sources) -> DataFrame:
    """Return all current and historical (`chdrnum`, `application_no`) pairs from applications and receipts."""
    application_links = sources["applications"].selectExpr(
        "policy_no AS chdrnum", "pos_application_no AS application_no"
    )
    return application_links.union(sources["receipt"].select("chdrnum", "ttmprcno"))


def select_applications(sources: Sources, *columns: str) -> DataFrame:
    """Select `application_no` and `columns` from all applications, without filtering by policy or date."""
    return sources["applications"].selectExpr(
        "pos_application_no AS application_no", *columns
    )


def get_proposers(sources: Sources) -> DataFrame:
    """Return distinct (application, proposer) key pairs. An application can have multiple proposers."""
    proposer_roles = sources.matching("party_role", party_role_rk=rules.PROPOSER_ROLE)
    return (
        filter_not_null(proposer_roles, "pos_application_rk")
        .select("pos_application_rk", "party_rk")
        .distinct()
    )


def with_proposer_incomes(sources: Sources, *columns: str) -> DataFrame:
    """Return `select_applications` joined to each proposer's `yearly_income` and `annual_income`.

    A proposer with no matching party record is kept, with null incomes.
    """
    incomes = full_join_all(
        "party_rk",
        sources.keyed("party").select("party_rk", "yearly_income"),
        sources.keyed("party_detail").select("party_rk", "annual_income"),
    )
    proposer_incomes = skew_join(get_proposers(sources), incomes, "party_rk").drop(
        "party_rk"
    )
    applications = select_applications(sources, "pos_application_rk", *columns)
    return skew_join(applications, proposer_incomes, "pos_application_rk").drop(
        "pos_application_rk"
    )


def residency_flags(sources: Sources) -> DataFrame:
    """Return each `chdrnum` with its latest non-resident flag as `nri`, even if that flag is null."""
    return get_latest_values(
        sources["residency"], "chdrnum", "datime", "nriflag"
    ).withColumnRenamed("nriflag", "nri")


def report_application(sources: Sources) -> DataFrame:
    """Return every policy with the application number used by the report, if any."""
    return select_distinct_policy_rows(
        left_join_all(
            get_distinct_headers(sources), "chdrnum", reported_numbers(sources)
        ),
        "application_no",
    )


def status_attributes(sources: Sources) -> DataFrame:
    """Return every policy with its application status and latest non-resident flag."""
    statuses = lookup(
        reported_numbers(sources),
        select_applications(sources, "application_status_rk"),
        "application_no",
    )
    joined = left_join_all(
        get_distinct_headers(sources),
        "chdrnum",
        statuses.drop("application_no"),
        residency_flags(sources),
    )
    return select_distinct_policy_rows(joined, "application_status_rk", "nri")


def application_dates(sources: Sources) -> DataFrame:
    """Return every policy with its application number, login date and proposal received date."""
    dates = select_applications(sources, "proposal_dt", "proposal_received_dt").select(
        "application_no",
        format_display_date("proposal_dt").alias("login_dt"),
        format_display_date("proposal_received_dt").alias("proposal_received_dt"),
    )
    joined = left_join_all(
        get_distinct_headers(sources),
        "chdrnum",
        lookup(reported_numbers(sources), dates, "application_no"),
    )
    return select_distinct_policy_rows(joined, *dates.columns)


def latest_quote_lead(sources: Sources) -> DataFrame:
    """Return every application with its latest accepted quote and that quote's lead. Break ties by lowest quote ID."""
    accepted_quotes = filter_not_null(
        sources.matching("quote", status_rk=rules.ACCEPTED_QUOTE_STATUSES),
        "pos_application_rk",
    )
    latest_quotes = keep_top_ranked(
        accepted_quotes.distinct(),
        "pos_application_rk",
        desc_nulls_first("record_created_dt"),
        asc_nulls_last("quote_rk"),
    )
    applications = sources["applications"].select("pos_application_rk").distinct()
    return left_join_all(
        applications, "pos_application_rk", latest_quotes.drop("record_created_dt")
    )


def party_attributes(sources: Sources) -> DataFrame:
    """Return each proposer's education, occupation type and underwriting answers in wide format.

    A question can have multiple distinct answers. Joins preserve all of them, whereas a pivot would not.
    """
    labels = sources["reference"]

    def lookup_labels(source_name: str, code_col: str, label_col: str) -> DataFrame:
        codes = sources[source_name].selectExpr(
            "party_rk", f"{code_col} AS reference_rk"
        )
        return lookup(codes, labels, "reference_rk").selectExpr(
            "party_rk", f"reference_desc AS {label_col}"
        )

    answer_tables = (
        sources.matching("answer", question_rk=question).selectExpr(
            "party_rk", f"answer_text AS answer_{question}"
        )
        for question in rules.UNDERWRITING_QUESTIONS
    )
    tables = (
        lookup_labels("party", "education_qualification_rk", "education"),
        lookup_labels("party_detail", "occupation_type_rk", "occupation_type"),
        *answer_tables,
    )
    return lookup_all(
        filter_not_null(get_proposers(sources), "party_rk"),
        "party_rk",
        *(table.distinct() for table in tables),
    )

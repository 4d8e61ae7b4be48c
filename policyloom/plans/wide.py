"""The policy report with its optional columns: application, cessation, contact and partner branch details.

Each optional value comes from the same source row as the related report values. Joining the separate views on
the policy number instead would fan out, pairing each row of a policy with the details of all its other rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.dates import format_display_date
from policyloom.operators.joins import repartition_distinct, lookup
from policyloom.plans import applications, owners, terms
from policyloom.plans.attribution import get_representatives
from policyloom.plans.report import join_application_details, build_report_rows
from policyloom.sources.catalog import Sources

_APPLICATION_COLUMNS = ("application_no", "login_dt", "proposal_received_dt", "lead_id")
_OWNER_COLUMNS = (
    "client_name",
    "cltphone01_clean",
    "cltphone02_clean",
    "rinternet_clean",
    "occupation",
)


def wide_report(sources: Sources) -> DataFrame:
    """Build the report with the optional columns appended.

    Dropping those columns and deduplicating yields the standard report.
    """
    offices = owners.get_code_labels(
        sources, rules.OFFICE_CODE_LIST, "register_cd", "office_name"
    )
    policies = lookup(
        lookup(sources["policies"], offices, "register_cd"), sources["payee"], "agntnum"
    )
    representatives = get_representatives(sources, "lg_cd")
    policy_tables = [
        terms.aggregate_record_facts(sources),
        terms.aggregate_cover_facts(sources, *terms.CESSATION_DATES),
        terms.get_highest_plan_sums(sources),
        repartition_distinct(
            join_application_details(sources, _get_application_details(sources)),
            "chdrnum",
        ),
        applications.residency_flags(sources),
        repartition_distinct(
            lookup(representatives, _get_branches(sources), "repnum").drop("repnum"),
            "chdrnum",
        ),
    ]
    optional_cols = [
        *_APPLICATION_COLUMNS,
        *terms.cessation_columns(),
        *_OWNER_COLUMNS,
        *owners.ADDRESS_COLUMNS,
        "lg_cd",
        "branch",
    ]
    df = build_report_rows(
        policies,
        sources,
        policy_tables,
        _build_wide_owner_tables(sources),
        ("office_name", "payclt"),
        optional_cols,
    )
    return df.select("*", "branch.*").drop("branch")


def _get_branches(sources: Sources) -> DataFrame:
    """Return each branch's `status` and a `branch` struct of its other columns, keyed by `repnum`.

    Joins copy the struct without unpacking it. If all its fields are null the struct itself is null, since it
    produces the same report row as a missing branch.
    """
    branches = sources["partner_branches"]
    detail_cols = branches.drop("lg_code", "branch_status").columns
    branch_struct = F.when(
        F.isnotnull(F.coalesce(*detail_cols)), F.struct(*detail_cols)
    )
    return branches.select("lg_code", "branch_status", branch_struct).toDF(
        "repnum", "status", "branch"
    )


def _get_application_details(sources: Sources) -> DataFrame:
    details = applications.with_proposer_incomes(
        sources,
        "application_status_rk",
        "pos_application_rk AS quoted_for",
        "proposal_dt",
        "proposal_received_dt",
    )
    quotes = applications.latest_quote_lead(sources).selectExpr(
        "pos_application_rk AS quoted_for", "lead_id"
    )
    date_cols = {
        "login_dt": format_display_date("proposal_dt"),
        "proposal_received_dt": format_display_date("proposal_received_dt"),
    }
    return (
        lookup(details, quotes, "quoted_for")
        .withColumns(date_cols)
        .drop("quoted_for", "proposal_dt")
    )


def _build_wide_owner_tables(sources: Sources) -> list[DataFrame]:
    client_cols = [
        *owners.name_and_phone_columns(),
        *map(F.col, owners.ADDRESS_COLUMNS),
    ]
    clients, *other_tables = owners.build_profile_tables(
        sources, client_cols, [owners.email_column()]
    )
    occupations = owners.get_code_labels(
        sources, rules.OCCUPATION_CODE_LIST, "occupation_code", "occupation"
    )
    return [
        lookup(clients, occupations, "occupation_code"),
        *other_tables,
        owners.declared_incomes(sources),
    ]

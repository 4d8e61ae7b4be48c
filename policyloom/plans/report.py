"""Third pipeline: build the 30-column policy report.

Each lookup table is first reduced to the distinct values used in the report. The headers are joined to the
tables with skewed keys (owner, agent) while they still have few columns, then shuffled once by policy number
for the remaining joins and the final deduplication. The small product table is joined last so that product
names are never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.operators.joins import (
    left_join_all,
    repartition_distinct,
    skew_join,
    lookup,
    lookup_all,
    full_join_all,
)
from policyloom.plans import applications, channels, owners, terms
from policyloom.plans.attribution import get_representatives
from policyloom.plans.branches import get_branch_statuses
from policyloom.plans.headers import get_distinct_headers
from policyloom.sources.catalog import Sources

REPORT_COLUMNS = tuple(
    """policy_no conversion_dt policy_issue_dt paid_to_dt product_cd product_name policy_status pips p_np_ul lob
    frequency payment_channel premium_paying_term policy_term premium_amt sum_assured marryd cltsex cltdob
    occupation_code income01 income02 client_no rmblphone_clean zpanno_clean status channel sub_channel
    application_status_rk nri""".split()
)

_HEADER_COLUMNS = (
    "chdrnum",
    "tranno",
    "cnttype",
    "statcode",
    "ptdate",
    "billfreq",
    "billchnl",
    "cownnum",
    "agntnum",
)


def policy_report(sources: Sources, attribution: DataFrame | None = None) -> DataFrame:
    """Build the full report as distinct rows of `REPORT_COLUMNS`.

    `attribution` is a precomputed result of the attribution pipeline. If omitted, it is computed in the same plan.
    """
    return build_report_rows(
        sources["policies"],
        sources,
        build_policy_tables(sources, attribution),
        build_owner_tables(sources),
    )


def build_policy_tables(
    sources: Sources, attribution: DataFrame | None = None
) -> list[DataFrame]:
    """Build the report's lookup tables keyed by `chdrnum`. They do not depend on which headers are reported."""
    application_details = join_application_details(
        sources, applications.with_proposer_incomes(sources, "application_status_rk")
    )
    return [
        terms.aggregate_record_facts(sources),
        terms.aggregate_cover_facts(sources),
        terms.get_highest_plan_sums(sources),
        repartition_distinct(application_details.drop("application_no"), "chdrnum"),
        applications.residency_flags(sources),
        get_branch_statuses(
            sources,
            get_representatives(sources) if attribution is None else attribution,
        ),
    ]


def join_application_details(
    sources: Sources, application_details: DataFrame
) -> DataFrame:
    """Join policies to application details and channels, combining those first so each row uses a single application."""
    details_with_channels = full_join_all(
        "application_no", application_details, channels.get_mapped_channels(sources)
    )
    return skew_join(
        applications.reported_numbers(sources), details_with_channels, "application_no"
    )


def build_owner_tables(sources: Sources) -> list[DataFrame]:
    """Build the report's lookup tables keyed by `cownnum`."""
    return [*owners.build_profile_tables(sources), owners.declared_incomes(sources)]


def build_report_rows(
    policies: DataFrame,
    sources: Sources,
    policy_tables: list[DataFrame],
    owner_tables: list[DataFrame],
    extra_header_columns: Sequence[str] = (),
    extra_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Build report rows for the given headers from the output of `build_policy_tables` and `build_owner_tables`.

    `extra_header_columns` from the headers and `extra_columns` from the lookup tables follow `REPORT_COLUMNS`.
    """
    df = repartition_distinct(
        policies.select(*_HEADER_COLUMNS, *extra_header_columns), "chdrnum", "tranno"
    )
    df = left_join_all(df, ["chdrnum", "tranno"], terms.get_group_billing(sources))
    df = lookup(df, channels.get_agent_channels(sources), "agntnum")
    df = lookup_all(df, "cownnum", *owner_tables)
    df = left_join_all(df, "chdrnum", *policy_tables)
    df = lookup(df, sources["product"], "cnttype")
    projected = df.select(
        F.col("chdrnum").alias("policy_no"),
        F.col("cownnum").alias("client_no"),
        *terms.issue_columns(),
        terms.paid_to_column(),
        *terms.product_billing_columns(),
        *terms.term_columns(),
        *terms.amount_columns(),
        *owners.PROFILE_COLUMNS,
        *owners.income_columns(),
        *channels.channel_columns(),
        "status",
        "application_status_rk",
        "nri",
        *extra_header_columns,
        *extra_columns,
    )
    return (
        projected.filter(is_reported())
        .selectExpr(*REPORT_COLUMNS, *projected.columns[len(REPORT_COLUMNS) :])
        .distinct()
    )


def exclusion_rules() -> dict[str, Column]:
    """Return the predicates that exclude a row from the report, keyed by name. They never evaluate to null."""
    return {
        "number": F.col("policy_no").startswith(rules.UNREPORTED_POLICY_PREFIX)
        | F.isnull("policy_no"),
        "sub_channel": F.col("sub_channel").isin(*rules.UNREPORTED_SUB_CHANNELS)
        | F.isnull("sub_channel"),
        "status": (F.col("policy_status") == rules.QUOTE) | F.isnull("policy_status"),
        "not_converted": F.isnull("conversion_dt")
        & F.isnotnull("application_status_rk"),
    }


def is_reported() -> Column:
    return ~reduce(or_, exclusion_rules().values())


def build_exclusion_inputs(sources: Sources, *header_columns: str) -> DataFrame:
    """Build a reduced version of the unfiltered report, with `header_columns` and the inputs to `exclusion_rules`.

    Use this to find which policies are reported when attribution and owner data are not needed. Among rows
    that the rules treat as equivalent, only the earliest date and the lowest channel are kept, which limits
    join fan-out however many lookup rows a policy has.
    """
    df = get_distinct_headers(sources, "statcode", "agntnum", *header_columns)
    df = lookup(df, channels.get_agent_channels(sources), "agntnum")
    application_details = join_application_details(
        sources, applications.select_applications(sources, "application_status_rk")
    ).drop("application_no")
    tables = [
        *(
            terms.select_record_values(sources, kind)
            for kind in ("proposal", "group_txn", "override")
        ),
        application_details,
    ]
    return left_join_all(
        df, "chdrnum", *map(_keep_min_per_exclusion_class, tables)
    ).select(
        "chdrnum",
        F.col("chdrnum").alias("policy_no"),
        F.col("statcode").alias("policy_status"),
        *terms.issue_columns(),
        *channels.channel_columns(),
        "application_status_rk",
        *header_columns,
    )


def _keep_min_per_exclusion_class(table: DataFrame) -> DataFrame:
    """Take column minimums, grouped by policy and the only things the rules check: nulls and unreported sub-channels."""
    value_columns = table.drop("chdrnum").columns
    null_flags = [F.isnull(column) for column in value_columns]
    unreported_flags = [
        F.col(column).isin(*rules.UNREPORTED_SUB_CHANNELS)
        for column in value_columns
        if "sub_channel" in column
    ]
    min_values = table.groupBy("chdrnum", *null_flags, *unreported_flags).agg(
        *(F.min(column).alias(column) for column in value_columns)
    )
    return min_values.select("chdrnum", *value_columns)

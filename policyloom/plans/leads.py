"""Filter and rank sales leads to choose which is credited when an offer has several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.operators.joins import lookup
from policyloom.operators.ranking import keep_distinct_top_ranked, asc_nulls_last
from policyloom.sources.catalog import Sources

LEAD_COLUMNS = (
    "lead_num",
    "created",
    "status_cd",
    "created_by",
    "x_channel_partner",
    "x_fulfiller_id",
    "src_id",
    "x_lg_id",
    "lg_code",
    "branch_code",
)


def is_rejected() -> Column:
    """Return a predicate that matches leads with a rejected or null status."""
    return F.isnull("status_cd") | F.col("status_cd").isin(
        *rules.REJECTED_LEAD_STATUSES
    )


def get_candidate_leads(sources: Sources, reference_col: str) -> DataFrame:
    """Return non-rejected leads with a non-empty referrer and `reference_col`. Filters are pushed down to the scan."""
    non_empty_conditions = (
        F.col(column) != "" for column in (reference_col, "x_lg_id", "status_cd")
    )
    return sources.matching("leads", *non_empty_conditions, ~is_rejected())


def filter_eligible_leads(leads: DataFrame, sources: Sources) -> DataFrame:
    """Keep non-rejected leads referred by a non-system user, adding that user's login as `lg_code`."""
    non_system_users = sources["lead_user"].filter(F.col("login") != rules.SYSTEM_LOGIN)
    logins = non_system_users.selectExpr("par_row_id AS x_lg_id", "login AS lg_code")
    non_rejected_leads = leads.filter(~is_rejected()).withColumnRenamed(
        "x_branch_code", "branch_code"
    )
    return lookup(non_rejected_leads, logins, "x_lg_id", "inner")


def first_leads(
    leads: DataFrame,
    sources: Sources,
    columns: tuple[str, ...],
    partition_key: str = "offer_num",
) -> DataFrame:
    """Return `columns` of the eligible leads with the lowest `row_id` per `partition_key`. Null keys form one group."""
    required_columns = dict.fromkeys((partition_key, "row_id", *columns))
    eligible_leads = filter_eligible_leads(leads, sources).select(*required_columns)
    return keep_distinct_top_ranked(
        eligible_leads, partition_key, asc_nulls_last("row_id")
    ).select(*columns)


def with_fulfilment(leads: DataFrame, sources: Sources) -> DataFrame:
    """Add the fulfilling employee's agency, that agency's commission payee and the campaign number."""
    agencies = sources["lead_employee"].selectExpr(
        "row_id AS x_fulfiller_id", "x_agency_code AS fulfiller_agntnum"
    )
    payees = sources["payee"].selectExpr(
        "agntnum AS fulfiller_agntnum", "agntnum", "payclt"
    )
    campaigns = sources["campaign"].selectExpr(
        "row_id AS src_id", "src_num AS campaign_num"
    )
    enriched_leads = lookup(
        leads, lookup(agencies, payees, "fulfiller_agntnum"), "x_fulfiller_id"
    )
    return (
        lookup(enriched_leads, campaigns, "src_id")
        .select(
            *leads.columns, "fulfiller_agntnum", "campaign_num", "agntnum", "payclt"
        )
        .distinct()
    )

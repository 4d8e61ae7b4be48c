"""Data quality audits for the agency code and attribution pipelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.analytics.assignments import assignment_periods
from policyloom.functions.text import pad_code
from policyloom.operators.counted import COUNT_COLUMN, fail_on_overflow
from policyloom.operators.joins import semi_join, lookup, filter_not_null
from policyloom.plans import agency, attribution
from policyloom.plans.leads import filter_eligible_leads, get_candidate_leads
from policyloom.sources.catalog import Sources


def agency_code_gaps(sources: Sources) -> DataFrame:
    """Return each application left without an agency code, with the step at which resolution failed."""
    missing_code_df = (
        filter_not_null(agency.application_spine(sources), agency.APPLICATION_KEY)
        .groupBy(agency.APPLICATION_KEY)
        .agg(
            F.count("fls_cd").alias("employees"),
            F.count("fls_agency_cd").alias("own_codes"),
        )
        .filter("own_codes = 0")
    )
    candidates_df = (
        agency.flag_selected_candidates(sources)
        .groupBy(agency.APPLICATION_KEY)
        .agg(
            F.sum(fail_on_overflow(COUNT_COLUMN)).alias("candidate_rows"),
            F.max("valid_agntnum").alias("any_known"),
            F.max("is_selected").alias("is_resolved"),
        )
    )
    reason = (
        F.when(F.col("employees") == 0, "no_employee")
        .when(F.isnull("candidate_rows"), "no_assignment")
        .when(F.col("any_known") == 0, "no_known_agent")
        .otherwise("none_selected")
    )
    return (
        missing_code_df.join(candidates_df, agency.APPLICATION_KEY, "left")
        .filter("is_resolved IS NOT TRUE")
        .select(
            agency.APPLICATION_KEY,
            reason.alias("reason"),
            F.expr("coalesce(candidate_rows, 0) AS candidate_rows"),
        )
    )


def agency_code_disagreements(sources: Sources) -> DataFrame:
    """Return entered agency codes that match none of the selling employee's agent numbers on the receipt date.

    The agency code pipeline never validates entered codes. Codes are compared zero-padded. A code passes if any
    employee entered with it held it on any of the application's receipt dates. Employees with no assignment on
    that date are ignored. `derived_code` is the lowest agent number that was held instead.
    """
    group_keys = [agency.APPLICATION_KEY, "entered_code"]
    entered_df = filter_not_null(sources["distributor"], "fls_cd", "fls_agency_cd")
    entered_df = entered_df.selectExpr(
        agency.APPLICATION_KEY, "fls_cd", "fls_agency_cd AS entered_code"
    ).distinct()
    dates_df = sources["applications"].selectExpr(
        agency.APPLICATION_KEY, "date(proposal_received_dt) AS received_on"
    )
    periods_df = assignment_periods(sources).selectExpr(
        "string(pernr) AS fls_cd", "agntnum", "spell_from", "spell_to"
    )
    return (
        lookup(
            lookup(entered_df, dates_df, agency.APPLICATION_KEY, "inner"),
            periods_df,
            "fls_cd",
            "inner",
        )
        .filter("received_on BETWEEN spell_from AND spell_to")
        .groupBy(*group_keys)
        .agg(
            F.min("agntnum").alias("derived_code"),
            F.bool_or(pad_code("entered_code").eqNullSafe(F.col("agntnum"))).alias(
                "was_held"
            ),
        )
        .filter("NOT was_held")
        .drop("was_held")
    )


def lost_lead_credit(sources: Sources) -> DataFrame:
    """Return referrers whose eligible lead references an attributed policy that got no representative from any rule."""
    rep_counts_df = (
        attribution.get_representatives(sources)
        .groupBy("chdrnum")
        .agg(F.count("repnum").alias("credited"))
    )
    leads_df = get_candidate_leads(sources, "x_proposal_num").withColumnRenamed(
        "x_proposal_num", "chdrnum"
    )
    return (
        filter_eligible_leads(
            semi_join(leads_df, rep_counts_df.filter("credited = 0").select("chdrnum")),
            sources,
        )
        .groupBy("chdrnum", "lg_code")
        .agg(
            F.count_distinct("row_id").alias("lead_count"),
            F.min("created").alias("first_created"),
        )
    )


def attribution_rule_mix(sources: Sources) -> DataFrame:
    """Count policies per channel and waterfall rule: in total, with a representative and with a branch."""
    branches_df = sources["partner_branches"].selectExpr(
        "lg_code AS repnum", "true AS has_branch"
    )
    return (
        lookup(
            filter_not_null(attribution.policy_attribution(sources), "chdrnum"),
            branches_df,
            "repnum",
        )
        .groupBy("channel", "rule_no", "chdrnum")
        .agg(
            F.count("repnum").alias("representatives"),
            F.count("has_branch").alias("branches"),
        )
        .groupBy("channel", "rule_no")
        .agg(
            F.count("*").alias("policy_count"),
            F.expr("count_if(representatives > 0) AS attributed_count"),
            F.expr("count_if(branches > 0) AS branch_count"),
        )
    )

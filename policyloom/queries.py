"""Batch query entry points. Each takes a Spark session and the directory containing the raw extracts.

Queries that write output accept an output directory, which defaults to a new directory under the session's
`spark.checkpoint.dir`. To run on catalog tables or DataFrames, call the underlying functions with `Sources`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policyloom.analytics import (
    assignments,
    book,
    churn,
    credit,
    distributions,
    groups,
    holdings,
    identity,
    networks,
    production,
    sales,
)
from policyloom.audits import conflicts, keys, outcomes, report
from policyloom.jobs import chains, export, repeats
from policyloom.models import matching, predictions, segments
from policyloom.operators.counted import expand_counted_rows
from policyloom.plans import (
    agency,
    applications,
    attribution,
    branches,
    channels,
    owners,
    terms,
    wide,
)
from policyloom.plans.report import policy_report
from policyloom.sources import loading, validation
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise, new_scratch_path
from policyloom.sources.tables import Table

# Loading


def source_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each of the forty sources as a typed table and return its row, distinct row and null counts."""
    return loading.load_sources(
        spark, input_dir, output_dir or new_scratch_path(spark, "sources")
    )


def source_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with malformed dates or agent codes and return the invalid values."""
    return validation.validate_extracts(
        spark, input_dir, output_dir or new_scratch_path(spark, "validated")
    )


# Pipeline 1: agency codes


def application_spine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all application keys from both point-of-sale sources, with employee, agency code and received date."""
    return expand_counted_rows(
        agency.application_spine(Sources.from_extracts(spark, input_dir))
    )


def agent_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the selling employee's agent assignments for each application without an agency code."""
    return expand_counted_rows(
        agency.agent_candidates(Sources.from_extracts(spark, input_dir))
    )


def selected_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the date-valid candidate assignment if there is exactly one, otherwise the open-ended ones."""
    return expand_counted_rows(
        agency.selected_assignments(Sources.from_extracts(spark, input_dir))
    )


def agency_code_resolution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Publish each application's agency code, deriving missing codes from the employee's assignments."""
    sources = Sources.from_extracts(spark, input_dir, checked=True)
    return chains.publish_agency_codes(
        sources, output_dir or new_scratch_path(spark, "agency_codes"), replace=replace
    )


# Pipeline 2: attribution


def policy_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each proposal's policy number, or null if it is out of scope for attribution."""
    return expand_counted_rows(
        attribution.policy_scope(Sources.from_extracts(spark, input_dir))
    )


def policy_application(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each attributed policy's latest application number, falling back to the latest one on a receipt."""
    sources = Sources.from_extracts(spark, input_dir)
    return expand_counted_rows(
        attribution.policy_application(sources, attribution.policy_scope(sources))
    )


def first_lead_by_application(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first eligible lead per attributed application, with its referrer, fulfiller, campaign and payee."""
    sources = Sources.from_extracts(spark, input_dir)
    return attribution.first_lead_by_application(
        sources, attribution.policy_scope(sources)
    )


def first_lead_by_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first eligible lead per offer, among leads that reference an attributed policy."""
    sources = Sources.from_extracts(spark, input_dir)
    return attribution.first_lead_by_policy(sources, attribution.policy_scope(sources))


def lead_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each attributed policy's referrer, branch and partner, from the policy lead or the application lead."""
    sources = Sources.from_extracts(spark, input_dir)
    return attribution.lead_attribution(sources, attribution.policy_scope(sources))


def policy_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Publish each attributed policy's application, lead and representative."""
    sources = Sources.from_extracts(spark, input_dir, checked=True)
    return chains.publish_attribution(
        sources, output_dir or new_scratch_path(spark, "attribution"), replace=replace
    )


def period_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2019, 12, 1),
    last_day: date = date(2019, 12, 31),
) -> DataFrame:
    """Publish attribution for policies proposed in the given period, as a monthly run or a backfill."""
    sources = Sources.from_extracts(spark, input_dir, checked=True)
    output_dir = output_dir or new_scratch_path(spark, "attribution_by_period")
    return chains.publish_period_attribution(sources, output_dir, first_day, last_day)


# Pipeline 3: the policy report and its single-topic views


def policy_mart_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replace: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run all three pipelines and publish the 30-column policy report."""
    sources = Sources.from_extracts(spark, input_dir, checked=True)
    return chains.build_report(
        sources,
        output_dir or new_scratch_path(spark, "report"),
        replace=replace,
        strict=strict,
    )


def wide_policy_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the policy report with its optional application, cessation, contact and branch columns."""
    return wide.wide_report(Sources.from_extracts(spark, input_dir))


def policy_mart_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Build the report, export it partitioned by conversion month, and read back the control totals."""
    with Workspace(spark) as workspace:
        report_df = workspace.stage(
            policy_report(Sources.from_extracts(spark, input_dir, checked=True))
        )
        return export.export_report(
            report_df,
            output_dir or new_scratch_path(spark, "export"),
            month=month,
            replace=replace,
        )


def policy_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's conversion, issue and paid-to dates, with fallbacks for group policies."""
    return terms.policy_dates(Sources.from_extracts(spark, input_dir))


def product_billing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's product attributes, billing frequency and payment channel."""
    return terms.product_billing(Sources.from_extracts(spark, input_dir))


def policy_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's premium-paying term and policy term."""
    return terms.policy_terms(Sources.from_extracts(spark, input_dir))


def premium_sum_assured(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's premium and sum assured, from its covers or its highest-numbered group plan."""
    return terms.premium_sum_assured(Sources.from_extracts(spark, input_dir))


def owner_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy owner's demographics, cleaned mobile number and cleaned tax ID."""
    return owners.owner_profile(Sources.from_extracts(spark, input_dir))


def owner_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the owner's latest declared income and the proposer's income for each policy."""
    return owners.owner_income(Sources.from_extracts(spark, input_dir))


def report_application(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the application number that the report uses for each policy."""
    return applications.report_application(Sources.from_extracts(spark, input_dir))


def status_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's application status and latest non-resident flag."""
    return applications.status_attributes(Sources.from_extracts(spark, input_dir))


def channel_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each policy's sales channel from its application mapping, override or agent."""
    return channels.channel_classification(Sources.from_extracts(spark, input_dir))


def partner_branch_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the partner branch status for each policy's representative."""
    return branches.partner_branch_status(Sources.from_extracts(spark, input_dir))


# Details not included in the report


def application_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's application number, login date and received date."""
    return applications.application_dates(Sources.from_extracts(spark, input_dir))


def cessation_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's premium and risk cessation dates."""
    return terms.cessation_dates(Sources.from_extracts(spark, input_dir))


def client_cleansing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise each client's name, phone numbers, email and tax ID."""
    return owners.client_cleansing(Sources.from_extracts(spark, input_dir))


def policy_mailing_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's postal address and its agent's commission payee."""
    return owners.policy_mailing_details(Sources.from_extracts(spark, input_dir))


def policy_branch_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy's referrer code and full partner branch record."""
    return branches.policy_branch_details(Sources.from_extracts(spark, input_dir))


def latest_quote_lead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lead for each application's latest accepted quote."""
    return applications.latest_quote_lead(Sources.from_extracts(spark, input_dir))


def decode_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each policy's office name and its owner's occupation description."""
    return owners.decode_descriptions(Sources.from_extracts(spark, input_dir))


def party_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each proposer's education, occupation type and underwriting answers."""
    return applications.party_attributes(Sources.from_extracts(spark, input_dir))


# Audits


def source_key_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each source's key uniqueness to predict join fan-out."""
    return keys.source_key_profile(Sources.from_extracts(spark, input_dir))


def orphan_reference_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned foreign keys, which silently cause nulls or dropped rows in joins."""
    return keys.orphan_references(Sources.from_extracts(spark, input_dir))


def numeric_code_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find codes that joins and filters miss because they match as numbers but not as strings."""
    return keys.numeric_code_mismatches(Sources.from_extracts(spark, input_dir))


def approx_dominant_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hot keys: catch-all values that account for at least 1% of a main join column."""
    return keys.dominant_keys(Sources.from_extracts(spark, input_dir))


def report_exclusions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exclusion reason for each policy missing from the report."""
    return report.report_exclusions(Sources.from_extracts(spark, input_dir))


def mart_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find policies with multiple report rows and the columns in which those rows differ."""
    with Workspace(spark) as workspace:
        report_df = workspace.stage(
            policy_report(Sources.from_extracts(spark, input_dir))
        )
        return materialise(report.report_fanout(report_df))


def report_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the missing-value rate of each report column by month."""
    return report.report_completeness(
        policy_report(Sources.from_extracts(spark, input_dir))
    )


def repeated_row_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Quarantine duplicate source rows, rebuild the report without them, and list the values they affected."""
    sources = Sources.from_extracts(spark, input_dir, checked=True)
    return repeats.repeated_row_impact(
        sources,
        output_dir or new_scratch_path(spark, "without_repeats"),
        replace=replace,
    )


def application_link_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find policies that attribution and the report resolve to different applications."""
    return conflicts.application_link_conflicts(Sources.from_extracts(spark, input_dir))


def cover_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find policies whose in-force and pending cover totals differ."""
    return conflicts.cover_reconciliation(Sources.from_extracts(spark, input_dir))


def channel_map_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find agents whose two channel mappings conflict, and count the affected policies."""
    return conflicts.channel_map_conflicts(Sources.from_extracts(spark, input_dir))


def assignment_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find periods in which an employee held two agent numbers at once."""
    return assignments.assignment_overlaps(Sources.from_extracts(spark, input_dir))


def agency_code_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the resolution step that failed for each application without an agency code."""
    return outcomes.agency_code_gaps(Sources.from_extracts(spark, input_dir))


def agency_code_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find agency codes entered on applications that conflict with the selling employee's assignments."""
    return outcomes.agency_code_disagreements(Sources.from_extracts(spark, input_dir))


def lost_lead_credit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find referrers whose lead references a policy for which nobody is credited."""
    return outcomes.lost_lead_credit(Sources.from_extracts(spark, input_dir))


def attribution_rule_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise which waterfall rules selected each channel's representatives, and how often they succeeded."""
    return outcomes.attribution_rule_mix(Sources.from_extracts(spark, input_dir))


def premium_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find policies whose instalment premium is an outlier for their product and billing frequency."""
    return distributions.premium_outliers(Sources.from_extracts(spark, input_dir))


# Histories and sequences


def assignment_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's continuous assignment periods per agent number."""
    return assignments.assignment_periods(Sources.from_extracts(spark, input_dir))


def income_history_intervals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Publish clients' declared incomes as a history table with validity intervals."""
    history_table = Table(
        spark, output_dir or new_scratch_path(spark, "income_history")
    )
    return history_table.publish(
        holdings.income_history(Sources.from_extracts(spark, input_dir)),
        replace=replace,
    )


def income_at_issue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each policy owner's declared income as of the issue date."""
    return holdings.income_at_issue(Sources.from_extracts(spark, input_dir))


def lead_touch_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sequence each offer's leads, with time gaps and referrer changes, to resolve credit disputes."""
    return sales.lead_touch_sequence(Sources.from_extracts(spark, input_dir))


def lead_entry_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionise each referrer's leads to detect bulk entry of invalid leads."""
    return sales.lead_entry_sessions(Sources.from_extracts(spark, input_dir))


# Business metrics


def paid_book_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the size of each product's paid book at every month end."""
    return book.paid_book_by_month(Sources.from_extracts(spark, input_dir))


def persistency_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 13th-, 25th- and 37th-month persistency rates for each issue-month cohort."""
    return book.persistency_cohorts(Sources.from_extracts(spark, input_dir))


def premium_due_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project the renewal premiums due in each of the next twelve months, by product."""
    return book.premium_due_schedule(Sources.from_extracts(spark, input_dir))


def agent_trailing_production(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each agent's monthly and trailing twelve-month production."""
    return production.agent_trailing_production(Sources.from_extracts(spark, input_dir))


def new_business_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the report's policies by conversion month, channel and line of business, with subtotals."""
    return production.new_business_rollup(Sources.from_extracts(spark, input_dir))


def representative_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank representatives by sum assured within each channel and return the top ten ranks."""
    return production.representative_ranking(Sources.from_extracts(spark, input_dir))


def branch_production_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up attributed business by partner zone, region and branch, counting each policy once per level."""
    return production.branch_production_rollup(Sources.from_extracts(spark, input_dir))


def campaign_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each campaign's leads that reached an offer, an application and an issued policy."""
    return sales.campaign_funnel(Sources.from_extracts(spark, input_dir))


def shared_lead_credit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each attributed policy's sum assured, to the cent, across all referrers with a linked lead."""
    return credit.shared_lead_credit(Sources.from_extracts(spark, input_dir))


def policy_replacements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find policies issued within a year after the same owner lapsed another, indicating churn, not new business."""
    return churn.policy_replacements(Sources.from_extracts(spark, input_dir))


def issue_turnaround(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the days from application receipt to policy issue, by product and year."""
    return distributions.issue_turnaround(Sources.from_extracts(spark, input_dir))


def approx_cover_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate sum assured quantiles per product, for setting size bands and limits."""
    return distributions.cover_quantiles(Sources.from_extracts(spark, input_dir))


def owner_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each owner's in-force sum assured as a multiple of their declared income."""
    return holdings.owner_exposure(Sources.from_extracts(spark, input_dir))


def product_cross_holding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the owners holding each pair of products and compute the pair's lift."""
    return holdings.product_cross_holding(Sources.from_extracts(spark, input_dir))


def approx_owner_reach(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Publish owner sketches per office and product, and use them to estimate distinct owners at every level."""
    table = Table(spark, output_dir or new_scratch_path(spark, "owner_reach"))
    sketches = holdings.build_reach_sketches(Sources.from_extracts(spark, input_dir))
    return holdings.owner_reach(table.publish(sketches, replace=replace))


def group_scheme_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each group policy's members, plans and member paid-to dates."""
    return groups.group_scheme_summary(Sources.from_extracts(spark, input_dir))


# Entity resolution and graph analysis


def similar_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of client numbers with the same birth date and a fuzzy name match."""
    return identity.similar_clients(Sources.from_extracts(spark, input_dir))


def client_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster client numbers into identities, linked transitively by shared mobile numbers, tax IDs and emails."""
    return identity.identity_clusters(Sources.from_extracts(spark, input_dir))


def policy_case_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster policies into sales cases, linked transitively by shared application numbers."""
    return networks.policy_cases(Sources.from_extracts(spark, input_dir))


def agent_selling_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect rings of agents who sell policies to each other's commission payees."""
    return networks.selling_rings(Sources.from_extracts(spark, input_dir))


# Models


def lead_conversion_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a lead conversion model, then score every lead."""
    sources = Sources.from_extracts(spark, input_dir)
    return predictions.lead_conversion_scores(
        sources, output_dir or new_scratch_path(spark, "lead_conversion_model")
    )


def lapse_risk_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a lapse risk model, then score every issued policy."""
    sources = Sources.from_extracts(spark, input_dir)
    return predictions.lapse_risk_scores(
        sources, output_dir or new_scratch_path(spark, "lapse_risk_model")
    )


def income_imputation_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an income imputation model, then estimate every client's income."""
    sources = Sources.from_extracts(spark, input_dir)
    return predictions.income_estimates(
        sources, output_dir or new_scratch_path(spark, "income_imputation_model")
    )


def owner_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that clusters owners into five segments by holdings, then assign every owner."""
    sources = Sources.from_extracts(spark, input_dir)
    return segments.owner_segments(
        sources, output_dir or new_scratch_path(spark, "owner_segments")
    )


def client_match_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save match weights, then map every client number to its master record."""
    sources = Sources.from_extracts(spark, input_dir)
    return matching.match_clients(
        sources, output_dir or new_scratch_path(spark, "client_match_model")
    )

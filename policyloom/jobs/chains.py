"""Jobs that publish the output of each pipeline. No job leaves a staging table behind."""

from datetime import date

from pyspark.sql import DataFrame

from policyloom.operators.counted import expand_counted_rows
from policyloom.plans import agency, attribution
from policyloom.plans.impact import filter_sources_by_policies
from policyloom.plans.report import policy_report
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace
from policyloom.sources.tables import Table
from policyloom.sources.validation import require_well_formed


def build_report(
    sources: Sources, output_dir: str, *, replace: bool = False, strict: bool = False
) -> DataFrame:
    """Run all three pipelines, publish the policy report and return the published table.

    An existing report is replaced only if `replace` is set. Malformed dates and agent codes are read as null;
    with `strict` they raise `MalformedInput` before anything is written.
    """
    table = Table(sources.spark, output_dir)
    if not replace:
        table.require_absent()
    if strict:
        require_well_formed(sources)
    return table.publish(policy_report(sources), replace=replace)


def publish_agency_codes(
    sources: Sources, output_dir: str, *, replace: bool = False
) -> DataFrame:
    """Publish every application's agency code, including duplicates, and return the published table."""
    return Table(sources.spark, output_dir).publish(
        expand_counted_rows(agency.resolve_agency_codes(sources)), replace=replace
    )


def publish_attribution(
    sources: Sources, output_dir: str, *, replace: bool = False
) -> DataFrame:
    """Publish the attribution of all policies, including duplicates, and return the published table."""
    attribution_df = expand_counted_rows(
        attribution.policy_attribution(sources).drop("rule_no")
    )
    return Table(sources.spark, output_dir).publish(attribution_df, replace=replace)


def publish_period_attribution(
    sources: Sources, output_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Attribute the policies proposed in a period, and publish them as `<output_dir>/period=<first>_<last>`.

    Each period is a separate table, so a rerun replaces only that period and backfills can run concurrently.
    Sources are filtered to the period's policies first, so the cost scales with the period, not the full dataset.
    """
    if first_day > last_day:
        raise ValueError(
            f"the period ends on {last_day}, before it starts on {first_day}"
        )
    table = Table(sources.spark, f"{output_dir}/period={first_day}_{last_day}")
    with Workspace(sources.spark) as workspace:
        scope_df = workspace.stage(
            attribution.period_scope(sources, first_day, last_day)
        )
        filtered_sources = filter_sources_by_policies(
            sources, scope_df.select("chdrnum"), workspace.stage
        )
        return table.publish(
            expand_counted_rows(
                attribution.policy_attribution(filtered_sources, scope_df).drop(
                    "rule_no"
                )
            ),
            replace=True,
        )

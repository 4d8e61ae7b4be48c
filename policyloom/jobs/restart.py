"""A checkpointed report run that can resume after an interruption at any point."""

from pyspark.sql import DataFrame

from policyloom.plans.agency import resolve_agency_codes
from policyloom.plans.attribution import policy_attribution
from policyloom.plans.report import policy_report
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace
from policyloom.sources.tables import Table


class ResumableRun:
    """Builds the report in checkpointed stages. A stage is complete once it is committed.

    `run_id` identifies one run over one input batch, for example by business date. Attempts with the same ID and
    output directory share checkpoints, so a new batch needs a new ID.
    """

    def __init__(
        self, sources: Sources, output_dir: str, run_id: str, *, replace: bool = False
    ):
        spark = sources.spark
        self._sources = sources
        self._label = f"run {run_id}"
        self._replace = replace
        self.report = Table(spark, output_dir)
        self.workspace = Workspace(spark, run_id=f"{self.report.path}\n{run_id}")
        self.agency_stage = Table(spark, f"{self.workspace.path}/agency_codes")
        self.attribution_stage = Table(spark, f"{self.workspace.path}/attribution")

    def run(self) -> DataFrame:
        """Run any incomplete stages, remove the checkpoints and return the published report."""
        if self.report.last_label() != self._label:
            if not self._replace:
                self.report.require_absent()
            report_df = policy_report(self._sources, self.stored_attribution())
            self.report.publish(report_df, replace=self._replace, label=self._label)
        self.workspace.remove()
        return self.report.read()

    def stored_agency_codes(self) -> DataFrame:
        """Return the checkpointed agency codes, computing them first if needed."""
        if self.agency_stage.exists():
            return self.agency_stage.read()
        return self.agency_stage.publish(resolve_agency_codes(self._sources))

    def stored_attribution(self) -> DataFrame:
        """Return the checkpointed attribution, computing it from the agency codes first if needed."""
        if self.attribution_stage.exists():
            return self.attribution_stage.read()
        attribution_df = policy_attribution(
            self._sources, agency_codes=self.stored_agency_codes()
        )
        return self.attribution_stage.publish(attribution_df)

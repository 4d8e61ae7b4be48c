"""Export the report partitioned by conversion month, with control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.functions.dates import display_date_to_month
from policyloom.sources.tables import Table

MONTH_COLUMN = "conversion_month"
NOT_CONVERTED = "none"


class TotalsMismatchError(RuntimeError):
    """Raised when the control totals of the exported files do not match the report."""


def export_report(
    report_df: DataFrame,
    output_dir: str,
    *,
    month: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Export a stored report and return control totals computed from the exported files.

    The files are read back and reconciled with the report before they are published. With `month` (YYYY-MM or
    "none") only that partition is overwritten. Large partitions are split across multiple tasks and files.
    """
    table = Table(report_df.sparkSession, output_dir, partition_by=MONTH_COLUMN)
    export_df = report_df.withColumn(
        MONTH_COLUMN,
        F.coalesce(display_date_to_month("conversion_dt"), F.lit(NOT_CONVERTED)),
    )
    if month is not None:
        export_df = export_df.filter(F.col(MONTH_COLUMN) == month)

    def validate_totals(written_df: DataFrame) -> None:
        # Safe to collect: there is one row per month, regardless of the report's size.
        mismatches = set(control_totals(written_df).collect()) ^ set(
            control_totals(export_df).collect()
        )
        if mismatches:
            raise TotalsMismatchError(
                f"the written totals differ for {sorted({row[MONTH_COLUMN] for row in mismatches})}"
            )

    rebalanced_df = export_df.hint("rebalance", MONTH_COLUMN)
    if month is None:
        table.publish(rebalanced_df, replace=replace, check=validate_totals)
    else:
        table.replace_partition(month, rebalanced_df, check=validate_totals)
    return control_totals(table.read())


def control_totals(df: DataFrame) -> DataFrame:
    """Compute row counts, policy counts and amount totals per month.

    Amounts are summed over all rows, so a policy can contribute more than once.
    """
    return df.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("policy_no").alias("policy_count"),
        F.sum("premium_amt").alias("premium_total"),
        F.sum("sum_assured").alias("sum_assured_total"),
    )

"""Report audits: excluded policies, row fan-out and completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.functions.dates import display_date_to_month
from policyloom.operators.joins import skew_join
from policyloom.plans.report import exclusion_rules, is_reported, build_exclusion_inputs
from policyloom.sources.catalog import Sources


def report_exclusions(sources: Sources) -> DataFrame:
    """For each policy excluded from the report, return every rule that at least one of its rows fails."""
    conditions = exclusion_rules()
    flags_df = (
        build_exclusion_inputs(sources)
        .groupBy("policy_no")
        .agg(
            F.max(is_reported()).alias("is_reported"),
            *(F.max(fails).alias(reason) for reason, fails in conditions.items()),
        )
    )
    return (
        flags_df.filter("NOT is_reported")
        .unpivot("policy_no", list(conditions), "reason", "applies")
        .filter("applies")
        .drop("applies")
    )


def report_fanout(report_df: DataFrame) -> DataFrame:
    """For each policy with multiple rows in a stored report, return the columns that differ. Null counts as a value."""
    multi_row_df = (
        report_df.groupBy("policy_no")
        .agg(F.count("*").alias("policy_rows"))
        .filter("policy_rows > 1")
    )
    map_entries = ", ".join(
        f"'{column}', string({column})"
        for column in report_df.drop("policy_no").columns
    )
    return (
        skew_join(report_df, multi_row_df, "policy_no", "inner")
        .selectExpr(
            "policy_no",
            "policy_rows",
            f"explode(map({map_entries})) AS (column_name, value)",
        )
        .distinct()
        .groupBy("policy_no", "column_name")
        .agg(
            F.count("*").alias("value_count"), F.max("policy_rows").alias("policy_rows")
        )
        .filter("value_count > 1")
    )


def report_completeness(report_df: DataFrame) -> DataFrame:
    """Compute the null rate per conversion month and column. A spike indicates a broken feed."""
    month = display_date_to_month("conversion_dt").alias("conversion_month")
    null_counts = (
        F.expr(f"count_if({column} IS NULL) AS {column}")
        for column in report_df.columns
    )
    return (
        report_df.groupBy(month)
        .agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot(
            ["conversion_month", "row_count"],
            report_df.columns,
            "column_name",
            "null_count",
        )
        .select("conversion_month", "column_name", "row_count", "null_count")
        .withColumn("null_share", F.expr("null_count / row_count"))
    )

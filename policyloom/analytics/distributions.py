"""Distributions and outliers of turnaround times, premiums and sums assured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.analytics.facts import distinct_policies, inforce_totals, issue_dates
from policyloom.functions.columns import BOOK_AMOUNT_TYPE
from policyloom.operators.joins import skew_join, filter_not_null
from policyloom.operators.quantiles import lower_median, with_histogram_quantiles
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise

COVER_PERCENTILES = (25, 50, 75, 90, 99)


def issue_turnaround(sources: Sources) -> DataFrame:
    """Compute exact statistics for the days from application receipt to issue, per product and issue year."""
    received = sources["applications"].groupBy(F.col("policy_no").alias("chdrnum"))
    received = received.agg(
        F.min("proposal_received_dt").cast("date").alias("received_on")
    )
    histogram = (
        distinct_policies(sources, "cnttype")
        .join(issue_dates(sources), "chdrnum")
        .join(received, "chdrnum")
        .withColumn("days", F.datediff("issue_date", "received_on"))
        .filter("days >= 0")
        .groupBy("cnttype", F.year("issue_date").alias("issue_year"), "days")
        .count()
    )
    return (
        with_histogram_quantiles(
            histogram,
            ["cnttype", "issue_year"],
            "days",
            {"median_days": 50, "p90_days": 90},
        )
        .groupBy("cnttype", "issue_year")
        .agg(
            F.sum("count").alias("policy_count"),
            F.expr("sum(days * count) / sum(count) AS mean_days"),
            F.min("median_days").alias("median_days"),
            F.min("p90_days").alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def premium_outliers(sources: Sources, mad_threshold: int = 10) -> DataFrame:
    """Find policies whose instalment is more than `mad_threshold` median absolute deviations (MAD) from the median.

    Policies are compared within their product and billing frequency. The median is used because outliers
    would distort the mean. Groups with a MAD of zero produce no outliers.
    """
    group_keys = ["cnttype", "billfreq"]
    regular = distinct_policies(sources, *group_keys).filter(
        F.col("billfreq") != rules.SINGLE_PREMIUM
    )
    premiums = filter_not_null(
        inforce_totals(sources, "instprem"), "instprem"
    ).withColumnRenamed("instprem", "premium")
    abs_deviation = F.expr(f"CAST(abs(premium - median_premium) AS {BOOK_AMOUNT_TYPE})")
    with Workspace(sources.spark) as workspace:
        policies = workspace.stage(regular.join(premiums, "chdrnum"))
        medians = workspace.stage(
            lower_median(policies, group_keys, "premium", "median_premium")
        )
        deviations = skew_join(policies, medians, group_keys, "inner").withColumn(
            "distance", abs_deviation
        )
        group_stats = medians.join(
            lower_median(deviations, group_keys, "distance", "median_deviation"),
            group_keys,
        )
        with_stats = skew_join(
            policies, group_stats.filter("median_deviation > 0"), group_keys, "inner"
        )
        return materialise(
            with_stats.filter(abs_deviation > mad_threshold * F.col("median_deviation"))
        )


def cover_quantiles(sources: Sources, rank_error: float = 0.001) -> DataFrame:
    """Estimate the `COVER_PERCENTILES` of policy sums assured per product, using mergeable quantile sketches.

    The sketches store doubles, so a second pass recovers the exact amount that each estimate was rounded from.
    """
    fractions = [percent / 100 for percent in COVER_PERCENTILES]
    totals = filter_not_null(inforce_totals(sources, "sumins"), "sumins")
    policies = distinct_policies(sources, "cnttype").join(totals, "chdrnum")
    policies = policies.withColumn("rounded", F.col("sumins").cast("double"))
    estimates = (
        policies.groupBy("cnttype")
        .agg(
            F.count("*").alias("policy_count"),
            F.lit(list(COVER_PERCENTILES)).alias("pct"),
            F.percentile_approx("rounded", fractions, int(1 / rank_error)).alias(
                "rounded"
            ),
        )
        .select("cnttype", "policy_count", F.inline(F.arrays_zip("pct", "rounded")))
    )
    return (
        skew_join(policies, estimates, ["cnttype", "rounded"], "inner")
        .groupBy("cnttype", "pct", "policy_count")
        .agg(F.min("sumins").alias("sum_assured"))
    )

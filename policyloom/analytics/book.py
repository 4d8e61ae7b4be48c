"""The book of business over time: size, persistency and projected premiums.

Months are represented as `month_number` values. Policies are aggregated before being exploded by month, so
shuffle size never scales with the number of policies times the number of months.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.analytics.facts import issue_dates, with_sum_assured
from policyloom.functions.columns import sum_amount
from policyloom.functions.dates import (
    month_number,
    month_number_of,
    month_start,
    parse_ymd,
)
from policyloom.operators.joins import filter_not_null
from policyloom.sources.catalog import Sources

PERSISTENCY_MONTHS = (13, 25, 37)


def paid_book_by_month(
    sources: Sources,
    first_month: date = rules.FIRST_MONTH,
    last_month: date = rules.LAST_MONTH,
) -> DataFrame:
    """Aggregate policies issued by and paid beyond each month end, per product and regardless of status."""
    paid = filter_not_null(sources["policies"], "cnttype").groupBy("chdrnum", "cnttype")
    paid = filter_not_null(
        paid.agg(F.max(parse_ymd("ptdate")).alias("paid_to")), "paid_to"
    )
    policies = paid.join(with_sum_assured(issue_dates(sources), sources), "chdrnum")
    paid_periods = (
        policies.groupBy(
            "cnttype",
            F.greatest(
                month_number("issue_date"), F.lit(month_number_of(first_month))
            ).alias("entered"),
            F.least(
                month_number("paid_to") - 1, F.lit(month_number_of(last_month))
            ).alias("last_seen"),
        )
        .agg(F.count("*").alias("policy_count"), F.sum("sumins").alias("sumins"))
        .filter("entered <= last_seen")
    )
    return (
        paid_periods.withColumn("month", F.explode(F.sequence("entered", "last_seen")))
        .groupBy("cnttype", F.last_day(month_start("month")).alias("month_end"))
        .agg(
            F.sum("policy_count").alias("policy_count"),
            sum_amount("sumins").alias("sum_assured"),
        )
    )


def persistency_cohorts(
    sources: Sources, last_month: date = rules.LAST_MONTH
) -> DataFrame:
    """Compute the share of regular-premium policies per issue month that paid into months 13, 25 and 37.

    A cohort is measured only at the ages that it has reached by `last_month`.
    """
    regular = sources["policies"].filter(F.col("billfreq") != rules.SINGLE_PREMIUM)
    paid = filter_not_null(
        regular.groupBy("chdrnum").agg(F.max(parse_ymd("ptdate")).alias("paid_to")),
        "paid_to",
    )
    return (
        paid.join(issue_dates(sources), "chdrnum")
        .groupBy(
            month_number("issue_date").alias("issued"),
            month_number("paid_to").alias("paid"),
        )
        .count()
        .withColumn("policy_month", F.explode(F.lit(list(PERSISTENCY_MONTHS))))
        .filter(f"issued + policy_month <= {month_number_of(last_month)}")
        .groupBy(month_start("issued").alias("issue_month"), "policy_month")
        .agg(
            F.sum("count").alias("policy_count"),
            F.expr(
                "sum(if(paid - issued >= policy_month, count, 0)) AS persisting_count"
            ),
        )
        .withColumn("persistency", F.expr("persisting_count / policy_count"))
    )


def premium_due_schedule(
    sources: Sources, last_month: date = rules.LAST_MONTH, months: int = 12
) -> DataFrame:
    """Project the renewal premiums due per product in each of the `months` after `last_month`.

    An in-force policy is billed in its paid-to month and at every billing interval after that. A cover is
    no longer billed from its premium cessation month onwards.
    """
    start_month = month_number_of(last_month) + 1
    end_month = month_number_of(last_month) + months
    billed = sources.matching(
        "policies", statcode=rules.IN_FORCE, billfreq=rules.REGULAR_FREQUENCIES
    )
    sort_key = (
        "struct(-unix_date(paid_to), billfreq, cnttype IS NULL, cnttype, paid_to)"
    )
    policies = (
        filter_not_null(billed.withColumn("paid_to", parse_ymd("ptdate")), "paid_to")
        .groupBy("chdrnum")
        .agg(F.expr(f"min({sort_key}) AS header"))
        .select(
            "chdrnum",
            "header.cnttype",
            month_number("header.paid_to").alias("next_due"),
            F.expr("12 DIV int(header.billfreq) AS months_apart"),
        )
    )
    covers = filter_not_null(sources["inforce"], "instprem").withColumn(
        "ceases_on", parse_ymd("prem_cess_date")
    )
    instalments = covers.groupBy(
        "chdrnum",
        F.least(month_number("ceases_on") - 1, F.lit(end_month)).alias("last_due"),
    )
    instalments = instalments.agg(F.sum("instprem").alias("instprem"))
    return (
        instalments.join(policies, "chdrnum")
        .selectExpr("*", f"explode(sequence({start_month}, {end_month})) AS month")
        .filter(
            "month BETWEEN next_due AND last_due AND (month - next_due) % months_apart = 0"
        )
        .groupBy("cnttype", month_start("month").alias("due_month"))
        .agg(
            F.count_distinct("chdrnum").alias("policy_count"),
            sum_amount("instprem").alias("premium_due"),
        )
    )

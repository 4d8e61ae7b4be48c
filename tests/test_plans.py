"""Test that the physical plans are suitable for large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from policyloom import Sources, queries
from policyloom.operators.joins import left_join_all, skew_join
from policyloom.plans import agency, applications, owners
from policyloom.plans.report import policy_report
from tests.support import data_dir, get_executed_plan

# Disable automatic broadcast joins and lower the AQE thresholds so a partition of a few kilobytes can count as skewed.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def test_report_uses_equi_joins_without_python_udfs_or_forced_broadcasts(
    spark, configure
):
    configure(LARGE_INPUT_CONF)
    plan = get_executed_plan(
        policy_report(Sources.from_extracts(spark, data_dir("sf0.001")))
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange") <= 102 and plan.count("FileScan") <= 40


def test_lead_attribution_pushes_down_filters_and_ranks_before_full_row_shuffle(
    spark, configure
):
    configure({**LARGE_INPUT_CONF, "spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(queries.lead_attribution(spark, data_dir("sf0.001")))
    pushed_filters = [
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "leads.parquet" in line
    ]
    assert len(pushed_filters) == 2
    assert all(
        "IsNotNull(x_lg_id)" in filters and "Not(In(status_cd" in filters
        for filters in pushed_filters
    )
    assert not re.search(r"Exchange hashpartitioning.*row_id", plan)


def test_cover_scans_use_predicate_pushdown_and_column_pruning(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(queries.policy_terms(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "covers" in line]
    assert len(scans) == 2
    assert all(
        "EqualTo(kind," in scan and "EqualTo(rider,00)" in scan and "sumins" not in scan
        for scan in scans
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, configure, hot_key):
    configure(LARGE_INPUT_CONF)
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = spark.range(90_000).groupBy(F.expr("id % 50000 AS key")).count()

    def uses_aqe_skew_join(joined_df):
        aggregated_df = joined_df.distinct().agg(
            F.max("value"), F.max("count"), F.count("*")
        )
        aggregated_df.collect()
        return "skew=true" in get_executed_plan(aggregated_df)

    assert uses_aqe_skew_join(skew_join(skewed_df, counts_df, "key"))
    assert not uses_aqe_skew_join(skewed_df.join(counts_df, "key", "left"))


def test_block_lookup_expression_stays_small_with_many_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "20000"})
    assert (
        get_executed_plan(
            queries.lead_touch_sequence(spark, data_dir("sf0.001"))
        ).count("cuts")
        < 200
    )


def test_each_client_table_is_deduplicated_and_joined_in_one_shuffle(
    spark, configure, sources_of
):
    configure(LARGE_INPUT_CONF)
    clients_df, *other_dfs = owners.build_profile_tables(sources_of())
    assert (
        get_executed_plan(left_join_all(clients_df, "cownnum", *other_dfs)).count(
            "Exchange"
        )
        == 3
    )


def test_wide_report_shuffles_branch_record_as_single_column(spark, configure):
    configure({**LARGE_INPUT_CONF, "spark.sql.debug.maxToStringFields": "200"})
    plan = get_executed_plan(queries.wide_policy_report(spark, data_dir("sf0.001")))
    assert "bm_name" in plan and not re.search(
        r"Exchange hashpartitioning\(chdrnum.*bm_name", plan
    )


def test_application_date_counts_reuse_join_shuffle(spark, configure, sources_of):
    configure(LARGE_INPUT_CONF)
    assert not re.search(
        r"Exchange hashpartitioning.*received_on",
        get_executed_plan(agency.resolve_agency_codes(sources_of())),
    )


def test_latest_record_queries_avoid_extra_shuffles(spark, configure, sources_of):
    configure(LARGE_INPUT_CONF)
    sources = sources_of()
    latest_record_queries = (
        owners.declared_incomes,
        applications.residency_flags,
        applications.reported_numbers,
    )
    assert [
        get_executed_plan(query(sources)).count("Exchange")
        for query in latest_record_queries
    ] == [1, 1, 2]

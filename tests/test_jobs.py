"""Test publishing, resuming, merging and exporting the report."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from policyloom import Sources
from policyloom.jobs import chains, export, repeats
from policyloom.jobs.restart import ResumableRun
from policyloom.plans.impact import find_affected_policies
from policyloom.sources.tables import Table, TableExists
from policyloom.sources.validation import MalformedInput, require_well_formed
from policyloom.statements import render_statement
from tests.support import to_multiset, connect_duckdb, expect_job_failure, table


def build_reference_report(spark, input_dir):
    with connect_duckdb(input_dir) as connection:
        return spark.createDataFrame(
            connection.sql(render_statement("policy_report")).to_arrow_table()
        )


def make_failing_sources(sources, *names):
    """Return a copy of `sources` in which reading any table in `names` fails the task."""
    return sources.replacing(
        {
            name: sources[name].filter(F.raise_error("executor lost").isNull())
            for name in names
        }
    )


def test_expect_job_failure_matches_spark_and_py4j_errors_by_message(spark):
    with expect_job_failure("executor lost"):
        spark.sql("SELECT raise_error('executor lost')").collect()
    with expect_job_failure("executor lost"):
        spark._jvm.java.net.URI("executor lost")
    with pytest.raises(AssertionError), expect_job_failure("executor lost"):
        spark.sql("SELECT raise_error('disk full')").collect()
    with pytest.raises(KeyError), expect_job_failure("executor lost"):
        raise KeyError("executor lost")


def test_fails_fast_if_report_already_exists(spark, tmp_path):
    Table(spark, str(tmp_path)).publish(spark.range(1))
    missing_sources = Sources.from_extracts(spark, str(tmp_path / "missing"))
    with pytest.raises(TableExists):
        chains.build_report(missing_sources, str(tmp_path))
    with pytest.raises(TableExists):
        ResumableRun(missing_sources, str(tmp_path), "another run").run()


def test_strict_mode_fails_on_malformed_input_without_publishing(sources_of, tmp_path):
    require_well_formed(
        sources_of(
            policies=table("chdrnum ptdate", ("1", "99999999"), ("2", "20200229"))
        )
    )
    with pytest.raises(MalformedInput, match="client.cltdob = '99999999'"):
        chains.build_report(
            sources_of(client=table("clntnum cltdob", ("1", "99999999"))),
            str(tmp_path),
            strict=True,
        )
    assert list(tmp_path.iterdir()) == []


def test_period_rerun_overwrites_only_its_partition(spark, sources_of, tmp_path):
    november = Table(spark, f"{tmp_path}/period=2019-11-01_2019-11-30")
    december = Table(spark, f"{tmp_path}/period=2019-12-01_2019-12-31")
    for period in (november, december):
        period.publish(spark.sql("SELECT 'from an earlier run' AS chdrnum"))
    proposals = [
        ("11", "20191130"),
        ("12", "20191201"),
        ("13", "20191231"),
        ("14", "20200101"),
    ]
    sources = sources_of(
        proposal=table("chdrnum hpropdte", *proposals, chdrcoy=2),
        policies=table("chdrnum cnttype", *proposals),
    )
    chains.publish_period_attribution(
        sources, str(tmp_path), date(2019, 12, 1), date(2019, 12, 31)
    )
    assert to_multiset(december.read(), "chdrnum") == to_multiset([("12",), ("13",)])
    assert november.read().collect() == [("from an earlier run",)]
    assert to_multiset(spark.read.parquet(str(tmp_path)), "chdrnum") == to_multiset(
        [("12",), ("13",), ("from an earlier run",)]
    )


def test_finds_policies_affected_by_late_arriving_rows(sources_of):
    sources = sources_of(
        policies=table(
            "chdrnum cownnum", ("1", "C"), ("2", None), ("3", None), ("4", None)
        ),
        applications=table(
            "pos_application_rk pos_application_no policy_no", (7, "A", "2")
        ),
        receipt=table("chdrnum ttmprcno", ("3", "A"), ("4", "B")),
        party_role=table("pos_application_rk party_rk", (7, 8)),
        party=table("party_rk", (8,)),
        contact=table("clntnum", ("C",)),
        app_channel=table("app_no", ("B",)),
        leads=table("row_id offer_num", ("1", "A")),
    )
    expected = {
        "contact": "1",
        "party": "23",
        "app_channel": "4",
        "leads": "23",
        "receipt": "34",
        "product": "1234",
    }
    for name, policy_numbers in expected.items():
        assert to_multiset(
            find_affected_policies(sources, {name: sources[name]})
        ) == to_multiset(policy_numbers), name


@pytest.fixture
def small_report(spark):
    return spark.sql("""
        VALUES ('1', '31/01/2021', 10, 100), ('1', '01/01/2021', 10, NULL),
            ('2', '01/02/2021', 5, 50), ('3', NULL, NULL, 7)
        AS report(policy_no, conversion_dt, premium_amt, sum_assured)
    """)


def test_overwriting_one_month_leaves_other_partitions_untouched(
    spark, small_report, tmp_path
):
    def get_partition_files():
        return {
            Path(file).parent.name: file
            for file in Table(spark, str(tmp_path)).read().inputFiles()
        }

    export.export_report(small_report, str(tmp_path))
    files_before = get_partition_files()
    totals = export.export_report(
        small_report.withColumn("premium_amt", F.lit(6)), str(tmp_path), month="2021-02"
    )
    assert to_multiset(totals) == to_multiset(
        [("2021-01", 2, 1, 20, 100), ("2021-02", 1, 1, 6, 50), ("none", 1, 1, None, 7)]
    )
    assert [
        month
        for month, file in get_partition_files().items()
        if file != files_before[month]
    ] == ["conversion_month=2021-02"]
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == sorted(
        files_before
    )
    assert to_multiset(
        export.control_totals(spark.read.parquet(str(tmp_path)))
    ) == to_multiset(totals)


def test_export_is_not_published_on_control_total_mismatch(
    spark, small_report, tmp_path
):
    nondeterministic_df = small_report.withColumn(
        "premium_amt", F.unix_micros(F.current_timestamp())
    )
    with pytest.raises(export.TotalsMismatchError):
        export.export_report(nondeterministic_df, str(tmp_path))
    assert not Table(spark, str(tmp_path)).exists()


def test_quarantine_accounts_for_all_rows_and_keeps_duplicate_group_members(
    spark, sources_of, tmp_path
):
    sources = sources_of(
        inforce=table(
            "chdrnum rider", ("1", ""), ("1", None), ("1", None), ("2", "00")
        ),
        group_member=table("chdrnum", ("9",), ("9",)),
    )
    deduplicated = repeats.quarantine_duplicates(sources, str(tmp_path))
    assert (deduplicated["inforce"].count(), deduplicated["group_member"].count()) == (
        2,
        2,
    )
    written_rows = to_multiset(
        spark.read.parquet(f"{tmp_path}/inforce"), "chdrnum", "verdict"
    )
    assert written_rows == to_multiset(
        [("1", "kept"), ("1", "surplus"), ("1", "surplus"), ("2", "kept")]
    )


def test_unique_rows_are_written_without_shuffle(spark, tmp_path, monkeypatch):
    users_df = spark.range(0, 4000, 1, 1).selectExpr(
        "string(id % 3990) AS par_row_id", "'login' AS login"
    )
    monkeypatch.setattr(repeats, "SOURCES", ["lead_user"])
    deduplicated_df = repeats.quarantine_duplicates(
        Sources.from_frames(spark, {"lead_user": users_df}), str(tmp_path)
    )["lead_user"]
    row_ids = [int(row.par_row_id) for row in deduplicated_df.collect()]
    assert sorted(row_ids) == list(range(3990))
    assert [row_id for row_id in row_ids if row_id >= 10] == list(range(10, 3990))

"""Each streaming job's final output must match its batch equivalent, even after a restart and micro-batch replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from policyloom.sources import tables
from policyloom.sources.tables import Table
from policyloom.streaming import matching, report, totals, winners
from policyloom.streaming.feeds import Destination, read_feed
from tests.support import to_multiset, table, write_extract

# Statement name -> (job start function, streamed extracts, whether the job also takes static sources).
JOBS = {
    "cover_totals": (totals.start_cover_totals, ["covers"], False),
    "daily_leads": (totals.start_daily_leads, ["leads"], False),
    "latest_applications": (winners.start_latest_application, ["applications"], False),
    "first_leads": (winners.start_first_lead, ["leads"], True),
    "lead_application_matches": (
        matching.start_lead_application_match,
        ["leads", "applications"],
        False,
    ),
    "policy_report": (report.start_policy_report, ["policies"], True),
}
NUM_BATCHES = 3


def test_micro_batch_does_not_read_or_modify_unaffected_buckets(spark, tmp_path):
    sink = Destination(str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"

    def write_and_process_batch(year, policy_numbers):
        rows = table(
            "policy_no",
            *zip(policy_numbers),
            pos_application_rk=year,
            record_created_dt=f"{year}-01-01",
        )
        write_extract(landing_dir / f"{year}.parquet", "applications", rows)
        winners.start_latest_application(
            read_feed(spark, str(landing_dir), "applications"), sink
        ).awaitTermination()

    write_and_process_batch(2020, range(100))
    files = Path(sink.table_dir).glob("*/*.parquet")
    unaffected_files = {
        file: file.read_bytes()
        for file in files
        if "7" not in pq.read_table(file)["policy_no"].to_pylist()
    }
    assert len(unaffected_files) == sink.buckets - 1
    # Corrupt the unaffected files so that reading any of them would fail the micro-batch.
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    write_and_process_batch(2021, [7])
    for file, content in unaffected_files.items():
        assert file.read_bytes() == b"unreadable"
        file.write_bytes(content)
    stored_rows = to_multiset(
        spark.read.parquet(sink.table_dir), "policy_no", "pos_application_rk"
    )
    assert stored_rows == to_multiset(
        (str(policy_no), 2020 + (policy_no == 7)) for policy_no in range(100)
    )


@pytest.mark.parametrize(
    ("small_bytes", "files_stay"), [(0, True), (tables.SMALL_FILE_BYTES, False)]
)
def test_micro_batch_inserts_new_rows_and_compacts_only_small_files(
    spark, tmp_path, monkeypatch, small_bytes, files_stay
):
    def insert_missing_rows(*rows):
        batch_df = spark.createDataFrame(rows, "policy_no string, status string")
        target_table.add_missing(batch_df, batch_df.select("policy_no"))
        return set(target_table.read().inputFiles())

    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", small_bytes)
    target_table = Destination(str(tmp_path)).keyed_table(spark, ["policy_no"])
    initial_files = insert_missing_rows(("1", None), ("2", "Active"))
    assert (
        initial_files <= insert_missing_rows(("1", None), ("1", "Closed"))
    ) == files_stay
    assert to_multiset(target_table.read()) == to_multiset(
        [("1", None), ("1", "Closed"), ("2", "Active")]
    )

"""Tests for reading, loading and validating extracts. Client data is synthetic; malformed records are intentional."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from policyloom import Sources
from policyloom.sources.delimited import load_delimited, write_delimited
from policyloom.sources.extracts import SchemaMismatch, normalise, read_extract
from policyloom.sources.loading import load_sources
from policyloom.sources.schemas import EXTRACTS, KIND_COLUMN, SOURCES, column_type
from policyloom.sources.tables import Table
from policyloom.sources.validation import validate_extracts
from tests.support import to_multiset, data_dir, table, write_extract, write_sources


def test_declared_schemas_match_extracts(spark):
    assert len(SOURCES) == 40
    for extract, columns in EXTRACTS.items():
        extract_df = spark.read.parquet(f"{data_dir('sf0.001')}/{extract}.parquet")
        assert extract_df.dtypes == [
            (column, column_type(column)) for column in columns
        ]
        assert {
            c for s in SOURCES.values() if s.extract == extract for c in s.columns
        } == set(columns) - {KIND_COLUMN}


def test_catalog_tables_are_cast_to_declared_types(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS legacy")
    spark.sql(
        "SELECT '' AS CHDRNUM, '01' AS TRANNO, ' T' AS BATCTRCDE, 50101 AS TRANSACTION_DATE"
    ).write.saveAsTable("legacy.transactions")
    spark.sql("SELECT 9 AS chdrnum, 'ignored' AS other").createOrReplaceTempView(
        "group_extra"
    )
    sources = Sources.from_catalog(spark, {"group_txn": "legacy.transactions"})
    assert sources["group_txn"].collect() == [(None, 1, " T", "050101")]
    assert sources["group_extra"].collect() == [("9",)]


def test_omitted_sources_are_empty_and_unknown_sources_raise(spark):
    assert Sources.from_frames(spark, {})["payee"].collect() == []
    with pytest.raises(KeyError, match="payees"):
        Sources.from_frames(spark, {"payees": spark.range(1)})


def test_load_splits_by_kind_and_quarantines_unknown_kinds(spark, tmp_path):
    input_dir = write_sources(tmp_path / "in", {})
    output_dir = str(tmp_path / "out")
    rows = table("kind agntnum payclt", ("payee", " 01", ""), ("payee", " 01", None))
    rows += table("kind agntnum", ("Payee", "2"), (None, "4"))
    write_extract(tmp_path / "in/seller_records.parquet", "seller_records", rows)
    for _ in range(2):
        assert load_sources(spark, input_dir, output_dir).collect() == [
            ("payee", 2, 1, 2)
        ]
    assert (
        Sources.from_loaded(spark, output_dir)["payee"].collect() == [(" 01", None)] * 2
    )
    assert to_multiset(
        Table(spark, f"{output_dir}/quarantine/seller_records").read(), "agntnum"
    ) == to_multiset([("2",), ("4",)])


def test_missing_column_fails_load_before_any_write(spark, tmp_path):
    input_dir = write_sources(tmp_path / "in", {})
    pq.write_table(
        pq.read_table(f"{input_dir}/leads.parquet").drop_columns("src_id"),
        f"{input_dir}/leads.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="leads.src_id should be string but is missing"
    ):
        load_sources(spark, input_dir, str(tmp_path / "out"))
    with pytest.raises(SchemaMismatch):
        Sources.from_extracts(spark, input_dir, checked=True)["leads"]
    assert not (tmp_path / "out").exists()


def test_row_with_multiple_validation_errors_is_quarantined_once(spark, tmp_path):
    dates = [("1", "20210230", " ", "0"), ("2", "", "99999999", "20210228")]
    proposals = table("chdrnum hpropdte hoissdte hissdte", *dates)
    input_dir = write_sources(
        tmp_path / "in", {"proposal": proposals, "receipt": table("chdrnum", ("3",))}
    )
    errors_df = validate_extracts(spark, input_dir, str(tmp_path / "out"))
    assert to_multiset(errors_df, "column_name", "bad_value") == to_multiset(
        [("hpropdte", "20210230"), ("hoissdte", " ")]
    )
    stored_df = Table(spark, str(tmp_path / "out/policy_records")).read()
    verdicts_df = stored_df.selectExpr("chdrnum", "verdict", "size(problems)")
    assert to_multiset(verdicts_df) == to_multiset(
        [("1", "quarantined", 2), ("2", "passed", None), ("3", "passed", None)]
    )


def test_edge_case_strings_round_trip_through_delimited_files(spark, tmp_path):
    texts = ["007", " a ", " ", "", None, "n/a", "null", "\\N", "é😀"]
    texts += ['a "b", c', '"', "a\nb", "a\r\nb", "a\rb", "\\", "#1", "\t"]
    typed_values = {"datime": "1969-12-31T23:59:59.000001", "zyearinc01": "-0.01"}
    rows = [
        {"clntnum": text, "zqlfctn": text, **typed_values}
        for text in [*texts, texts[0], "long " * 20_000]
    ]
    write_extract(tmp_path / "client_records.parquet", "client_records", [*rows, {}])
    original_df = read_extract(spark, str(tmp_path), "client_records")
    write_delimited(original_df.repartition(3), str(tmp_path / "text"))
    loaded_df = load_delimited(
        spark, str(tmp_path / "text"), "client_records", str(tmp_path / "out")
    )
    assert loaded_df.dtypes == original_df.dtypes
    assert to_multiset(loaded_df) == to_multiset(
        normalise(original_df, EXTRACTS["client_records"])
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, line_end):
    malformed_lines = [
        "x,0050,1,,",
        "2,0050,1,2021-02-30,",
        "3,0050,1,2021,",
        "4,0050",
        "5,0050,1,,,extra",
    ]
    lines = [
        "pernr,subty,usrid,begda,endda",
        "1,0050, 07,2021-01-01,",
        *malformed_lines,
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    loaded_df = load_delimited(
        spark, str(tmp_path / "a.csv"), "assignments", str(tmp_path / "out")
    )
    assert loaded_df.select("pernr", "subty", "usrid").collect() == [(1, "0050", " 07")]
    quarantined_df = (
        Table(spark, str(tmp_path / "out")).read().filter("verdict = 'quarantined'")
    )
    assert to_multiset(quarantined_df, "raw_record") == to_multiset(
        (line,) for line in malformed_lines
    )


def test_amounts_are_never_rounded_on_load(spark, tmp_path):
    lines = [",".join(EXTRACTS["client_records"])]
    lines += [
        f"1,income{',' * 15}2021-01-01T10:00:00,,{amount}"
        for amount in ("1.5", "1.005")
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    loaded_df = load_delimited(
        spark, str(tmp_path / "a.csv"), "client_records", str(tmp_path / "out")
    )
    assert loaded_df.select("datime", "zyearinc01").collect() == [
        (datetime(2021, 1, 1, 10), Decimal("1.50"))
    ]


def test_header_mismatch_fails_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text("pernr,usrid,subty,begda,endda\n1,7,0050,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_delimited(
            spark, str(tmp_path / "a.csv"), "assignments", str(tmp_path / "out")
        )
    assert not Table(spark, str(tmp_path / "out")).exists()

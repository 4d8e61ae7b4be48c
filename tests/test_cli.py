"""Test the command-line interface."""

import json

import pytest

from policyloom.cli import main
from policyloom.sources.schemas import SOURCES, column_type
from policyloom.sources.tables import Table
from tests.support import table, write_extract, write_sources


def test_overwriting_published_result_requires_replace_flag(spark, tmp_path, capsys):
    input_dir = write_sources(tmp_path / "in", {"policies": table("chdrnum", ("11",))})
    command = [
        "policy_terms",
        "--input-dir",
        input_dir,
        "--output-dir",
        str(tmp_path / "out"),
    ]
    main(command)
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "already published" in capsys.readouterr().err
    main([*command, "--replace", "--save-as", "saved_terms"])
    assert Table(spark, str(tmp_path / "out")).read().collect() == [("11", None, None)]
    assert spark.table("saved_terms").collect() == [("11", None, None)]

    conflicting_command = [
        "report_application",
        "--input-dir",
        input_dir,
        "--save-as",
        "saved_terms",
    ]
    with pytest.raises(SystemExit, match="1"):
        main(conflicting_command)
    main([*conflicting_command, "--replace"])
    assert spark.table("saved_terms").collect() == [("11", None)]


def test_catalog_report_uses_table_and_column_name_mappings(spark, tmp_path, capsys):
    sql_literals = {"chdrnum": "'11'", "statcode": "'IF'", "sub_channel": "'S'"}
    for name, source in SOURCES.items():
        select_exprs = [
            f"CAST({sql_literals.get(c, 'NULL')} AS {column_type(c)}) AS {c.upper()}"
            for c in source.columns
        ]
        source_df = spark.sql(
            f"SELECT 1 AS EXTRA, {', '.join(select_exprs[::-1])}"
        ).limit(int(name in ("policies", "override")))
        source_df.withColumnsRenamed(
            {"CHDRNUM": "POLICY_NO"} if name == "override" else {}
        ).createTempView(f"own_{name}")

    def run_report(**mappings):
        (tmp_path / "names.json").write_text(json.dumps(mappings))
        main(
            [
                "catalog_report",
                "--names-file",
                str(tmp_path / "names.json"),
                "--result-table",
                "default.from_catalog",
            ]
        )

    tables = {name: f"own_{name}" for name in SOURCES}
    for mappings, expected_error in (
        ({}, "is missing"),
        ({"tables": tables}, "own_override lacks the columns ['chdrnum']"),
    ):
        with pytest.raises(SystemExit, match="1"):
            run_report(**mappings)
        assert (
            expected_error in capsys.readouterr().err
            and not spark.catalog.tableExists("from_catalog")
        )
    run_report(tables=tables, columns={"override.chdrnum": "POLICY_NO"})
    assert spark.sql("SELECT policy_no, sub_channel FROM from_catalog").collect() == [
        ("11", "S")
    ]


def test_stream_processes_files_in_landing_directory(spark, tmp_path):
    rows = table(
        "pos_application_rk policy_no record_created_dt",
        (1, "11", "2020-01-01"),
        (2, "11", "2021-01-01"),
    )
    write_extract(tmp_path / "landing/applications/1.parquet", "applications", rows)
    dir_args = [
        f"--landing-dir={tmp_path}/landing",
        f"--input-dir={tmp_path}",
        f"--output-dir={tmp_path}/out",
    ]
    main(["stream", "--job", "latest_application", *dir_args])
    assert [
        row.pos_application_rk
        for row in Table(spark, f"{tmp_path}/out/table").read().collect()
    ] == [2]


def test_help_shows_command_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "policy_mart_build Run all three chains" in help_text
    assert "merge Merge late rows" in help_text

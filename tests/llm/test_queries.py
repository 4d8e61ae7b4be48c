"""Tests for the corpus queries on realistic tables: output columns, parity with reference SQL, and accuracy."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

from policyloom.llm import queries, statements
from policyloom.llm.__main__ import main
from policyloom.llm.corpus import read_table
from tests.support import to_multiset, data_dir


def run_query_with_labels(spark, query):
    result_df = query(spark, data_dir("sf0.01"))
    return result_df.join(
        read_table(spark, data_dir("sf0.01"), "labels"), "doc_id"
    ).toPandas()


@pytest.fixture
def database():
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet").create_view(
                name
            )
        yield connection


@pytest.mark.parametrize(
    ("query", "sql", "unstated"),
    [
        pytest.param(
            queries.benchmark_overlap,
            statements.BENCHMARK_OVERLAP_SQL,
            [],
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            [],
            id="near_duplicates",
        ),
        pytest.param(
            queries.deduplicated_lines,
            statements.DEDUPLICATED_LINES_SQL,
            ["removed"],
            id="lines",
        ),
        pytest.param(
            queries.quality_outliers,
            statements.TEXT_STATISTICS_SQL,
            ["kept", "distance"],
            id="statistics",
        ),
        pytest.param(
            queries.url_verdicts,
            statements.URL_RULES_SQL,
            ["verdict", "trust", "distrust"],
            id="url_rules",
        ),
    ],
)
def test_query_matches_reference_sql(spark, database, query, sql, unstated):
    expected = database.sql(sql)
    result_df = query(spark, data_dir("sf0.01"))
    assert result_df.columns == expected.columns + unstated
    assert to_multiset(result_df, *expected.columns) == to_multiset(expected.fetchall())


def test_unigram_scores_match_reference_sql(spark, database):
    folds_pdf = database.sql("SELECT doc_id FROM documents").df()
    database.register(
        "folds",
        folds_pdf.assign(
            held_out=[zlib.crc32(b"%d" % n) % 7 == 2 for n in folds_pdf.doc_id]
        ),
    )
    expected = database.sql(statements.UNIGRAM_SCORES_SQL)
    actual = (
        queries.language_model_scores(spark, data_dir("sf0.01"))
        .select(*expected.columns)
        .collect()
    )
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(expected.fetchall())), rel=1e-10
    )


def test_outliers_match_quality_labels(spark):
    labelled_pdf = run_query_with_labels(spark, queries.quality_outliers).query(
        "not base_failed"
    )
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() >= 0.99


def test_weak_labels_match_ground_truth(spark):
    scored_pdf = run_query_with_labels(spark, queries.quality_scores)
    assert (scored_pdf.kept == scored_pdf.quality).mean() >= 0.97


def test_predicts_toxicity_for_held_out_documents(spark):
    scored_pdf = run_query_with_labels(spark, queries.toxicity_scores)
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == scored_pdf.toxic)[
        scored_pdf.held_out
    ].mean() >= 0.96


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored_pdf = queries.language_model_scores(spark, data_dir("sf0.001")).toPandas()
    assert set(scored_pdf.train_tokens) == {
        scored_pdf.n_tokens[~scored_pdf.held_out].sum()
    }
    assert (
        scored_pdf.score[scored_pdf.held_out].sum()
        > scored_pdf.base_score[scored_pdf.held_out].sum()
    )


def test_pii_digest_covers_counted_types(spark):
    results = queries.personal_data(spark, data_dir("sf0.01")).collect()
    for row in results:
        counted_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(queries.COUNTED_PII_TYPES)
        ]
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(counted_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(counted_spans).encode()).hexdigest()
        )
    assert all(
        any(row[f"n_{pii_type}"] for row in results)
        for pii_type in queries.COUNTED_PII_TYPES
    )


@pytest.mark.parametrize(
    ("query", "table", "first_rows"),
    [
        (queries.url_verdicts, "pages", "true"),
        (queries.deduplicated_lines, "documents", "true"),
        (queries.packed_sequences, "documents", "start = 0 AND offset = 0"),
    ],
)
def test_output_covers_every_input_row(spark, query, table, first_rows):
    input_df = read_table(spark, data_dir("sf0.001"), table)
    assert to_multiset(
        query(spark, data_dir("sf0.001")).where(first_rows), input_df.columns[0]
    ) == to_multiset(input_df, input_df.columns[0])


def test_cli_writes_result_and_refuses_to_overwrite(spark, tmp_path):
    args = [
        "personal_data",
        "--input-dir",
        data_dir("sf0.001"),
        "--output-dir",
        str(tmp_path),
    ]
    main(args)
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == read_table(spark, data_dir("sf0.001"), "documents").count()
    )
    with pytest.raises(SystemExit, match="1"):
        main(args)

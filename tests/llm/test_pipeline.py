"""End-to-end pipeline tests on a corpus with an injected test case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from policyloom.sources import scratch
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset, expect_job_failure

ITEM = generate_text(900, 40)
SHARED_LINES = generate_text(901, 60, 20)
ONE_LINE = generate_text(902, 200, 1000)
CLEAN_ROWS = [(n, generate_text(n, 100 + n)) for n in range(80)]
DEFECTIVE_ROWS = [
    (100, generate_text(100, 150).upper()),
    (101, f"{SHARED_LINES}\n{generate_text(101, 80)}"),
    (102, f"{generate_text(102, 80)}\n{SHARED_LINES}"),
    (103, CLEAN_ROWS[50][1]),
    (104, ONE_LINE),
    (105, f"{ONE_LINE} and more"),
    (106, f"{generate_text(106, 100)} {ITEM}"),
    (107, None),
    (None, generate_text(108, 100), None, None),
    (109, generate_text(109, 60)),
    (109, generate_text(109, 60)),
]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(rows):
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_only_expected_documents(spark, workspace, folder_of):
    input_dir = folder_of(CLEAN_ROWS + DEFECTIVE_ROWS)
    docs_df, dropped_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, workspace.stage(
            stage(spark, docs_df, input_dir)
        )
        assert docs_df.dtypes == previous_df.select(*corpus_pipeline.COLUMNS).dtypes
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in to_multiset(previous_df, "doc_id")
            - to_multiset(docs_df, "doc_id")
        )
    assert dropped_ids == dict(
        quality_rules=[100, 107],
        line_dedup=[103],
        near_dedup=[105, 109],
        decontamination=[106],
    )
    assert to_multiset(
        docs_df.filter("doc_id = 102"), "text", "n_chars"
    ) == to_multiset([(generate_text(102, 80), len(generate_text(102, 80)))])
    assert to_multiset(
        corpus_pipeline.pack(spark, docs_df, input_dir).filter("start = 0"), "doc_id"
    ) == to_multiset(docs_df, "doc_id")


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), (make_edge_case_rows(), [-4, -5, -6, -6, None])],
    ids=["empty", "odd"],
)
def test_run_handles_edge_cases_and_removes_intermediate_tables(
    spark, folder_of, tmp_path, monkeypatch, rows, packed
):
    input_dir = folder_of(rows)
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(scratch_dir))
    assert to_multiset(
        corpus_pipeline.run(spark, input_dir).filter("start = 0"), "doc_id"
    ) == to_multiset([doc_id] for doc_id in packed)
    assert len(list(scratch_dir.iterdir())) == 1


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder_of, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", F.raise_error("executor lost").cast("string"))

    def run_pipeline(first_stage, second_stage, input_dir):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("lines", first_stage), ("clean", second_stage)]
        )
        corpus_pipeline.main(
            ["--input-dir", input_dir, "--output-dir", str(output_dir)]
        )

    corpus_dir = folder_of([*CLEAN_ROWS[:3], DEFECTIVE_ROWS[6]])
    output_dir = tmp_path / "prepared"
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(scratch_dir))
    with expect_job_failure("executor lost"):
        run_pipeline(corpus_pipeline.cut_repeated_lines, failing_stage, corpus_dir)
    assert not (output_dir / "clean").exists()

    run_pipeline(failing_stage, corpus_pipeline.drop_contaminated, corpus_dir)
    assert capsys.readouterr().out.splitlines() == ["lines: 4 rows", "clean: 3 rows"]
    assert to_multiset(
        spark.read.parquet(str(output_dir / "clean")), "doc_id", "text"
    ) == to_multiset(CLEAN_ROWS[:3])
    assert list(scratch_dir.iterdir()) == []

    make_documents_df(spark, []).write.parquet(f"{tmp_path}/other/documents.parquet")
    with pytest.raises(SystemExit, match="1"):
        run_pipeline(failing_stage, failing_stage, f"{tmp_path}/other")

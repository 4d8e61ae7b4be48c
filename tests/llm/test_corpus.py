"""Tests for excluding documents by key and staging intermediate tables."""

import pytest

from policyloom.llm import corpus
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import to_multiset


@pytest.mark.parametrize("blocks", [1, corpus.BITMAP_BLOCKS])
def test_excludes_only_listed_documents_regardless_of_bitmap_saturation(
    spark, monkeypatch, blocks
):
    def make_keys_df(rows):
        return make_documents_df(spark, rows).select(corpus.document_key())

    monkeypatch.setattr(corpus, "BITMAP_BLOCKS", blocks)
    rows = [(doc_id, "text") for doc_id in range(300)] + make_edge_case_rows()
    rejected = [*rows[:300:3], (None, None), make_edge_case_rows()[6]]
    duplicates = [make_edge_case_rows()[4]]
    docs_df = make_documents_df(spark, rows)
    remaining_df = corpus.exclude_documents(
        docs_df, make_keys_df(rejected), make_keys_df(duplicates)
    )
    assert remaining_df.dtypes == docs_df.dtypes
    assert to_multiset(remaining_df, "doc_id", "text") == to_multiset(
        rows
    ) - to_multiset(rejected + duplicates)


def test_staging_restores_session_config_and_removes_tables_on_failure(spark):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with pytest.raises(KeyError), corpus.staging(spark) as workspace:
        workspace.stage(spark.range(1))
        raise KeyError
    assert workspace.names() == []
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec

"""Tests that packed sequences reproduce the tokenizer's token ids exactly."""

import os
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from policyloom.llm.packing import DEFAULT_TOKENIZER, pack_documents, write_buckets
from policyloom.llm.tokenizing import BatchEncoder
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "a",
    "é",
    "'s",
    "'",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
]


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    encoder = BatchEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_batch_encoder_matches_reference_across_characters_and_vocabulary():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    texts = [f"a{c}1 {c}{c}. '{c}  {c}\n{c} " for c in map(chr, range(0x2100))]
    texts += [
        tokenizer.decode([token, token * 7919 % 50_256]) for token in range(50_256)
    ]
    ids, _ = BatchEncoder(read_tokenizer_file()).encode(pa.array(texts))
    assert ids.tolist() == [
        token
        for text in texts
        for token in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_splits_documents_into_power_of_two_sequences(spark, tmp_path):
    rows = (
        [(n, generate_text(n, 7 * n)) for n in range(80)]
        + [(100, " a" * 1023), (101, " a" * 1024)]
        + make_edge_case_rows()
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(1024, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length

    write_buckets(
        pack_documents(make_documents_df(spark, rows), batch_tokens=2048),
        str(tmp_path / "packed"),
    )
    sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert to_multiset(
        (s.doc_id, s.start, s.length, s.doc_tokens, bytes(s.ids)) for s in sequences
    ) == to_multiset(expected)
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    assert all(s.length == 2**s.bucket for s in sequences)

    lengths_by_batch = defaultdict(list)
    for sequence in sequences:
        lengths_by_batch[sequence.batch_id].append(sequence.length)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 2048
        for lengths in lengths_by_batch.values()
    )
    assert (
        max(
            Counter(
                lengths[0]
                for lengths in lengths_by_batch.values()
                if sum(lengths) < 2048
            ).values()
        )
        <= 3
    )


def test_empty_input_returns_no_rows_and_invalid_max_length_raises(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="powers of two"):
        pack_documents(make_documents_df(spark, []), max_length=1000)

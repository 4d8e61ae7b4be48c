"""Tests for winnowing-based contamination detection against a brute-force sliding window search."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from policyloom.llm.decontamination import find_contamination, winnow
from policyloom.llm.words import mix64
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def split_normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def reference_contamination(text, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        item = split_normalised_words(item)
        for start in range(max(len(item) - window + 1, bool(item))):
            item_ids_by_ngram[tuple(item[start : start + window])].add(item_id)
    words, hit_positions, matched_ids = split_normalised_words(text), set(), set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids_by_ngram[ngram]
    sorted_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("window", "gram"), [(13, 8), (6, 2)])
def test_contamination_matches_brute_force_reference(spark, window, gram):
    rng = Random(3)
    long_item = split_normalised_words(generate_text(77, 60))
    items = [(2, " ".join(long_item)), (10, " ".join(long_item[20:40]))] + [
        (3, "One, two: THREE!")
    ] * 2
    items += [
        (4, "lone"),
        (5, None),
        (6, "?!"),
        (None, "no id here"),
        (7, "la " * 30),
        (8, generate_text(78, 11)),
    ]
    items += [(9, " ".join(rng.choices("pq", k=80)))]
    rows = [
        (
            n,
            f"{generate_text(n, n)} {'-'.join(long_item[n : 2 * n]).upper()} {generate_text(n + 1, 9 * n)}",
        )
        for n in range(30)
    ]
    rows += [(40, "x one two three y one two"), (41, "lone"), (42, "no id here")]
    rows += [(43, "la " * 500), (44, generate_text(78, 11))]
    rows += [
        (45, generate_text(78, 10)),
        (46, "lone " + "x " * 19),
        (47, "lone " + "x " * 20),
        (41, "lone"),
        (None, "lone"),
    ]
    rows += [
        (50 + n, " ".join(rng.choices("pq", k=200))) for n in range(10)
    ] + make_edge_case_rows()

    results = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window=window,
        gram=gram,
    ).collect()
    assert to_multiset(
        (
            doc_id,
            n_words,
            n_hit,
            tuple(pos for span in spans for pos in range(*span)),
            tuple(item_ids),
            contaminated,
        )
        for _, doc_id, n_words, n_hit, spans, item_ids, contaminated in results
    ) == to_multiset(
        (doc_id, *reference_contamination(text, items, window)) for doc_id, text in rows
    )


@given(
    *[st.lists(st.integers(0, 3), max_size=20)] * 4,
    st.lists(st.integers(0, 3), min_size=7, max_size=7),
)
def test_shared_window_contains_common_fingerprint(
    left_prefix, left_suffix, right_prefix, right_suffix, shared
):
    def get_fingerprints(prefix, suffix):
        hashes = mix64(np.array(prefix + shared + suffix, np.uint64))
        positions, fingerprints = winnow(
            hashes, np.array([0]), np.array([len(hashes)]), k=3, w=5
        )
        return {
            (pos - len(prefix), value)
            for pos, value in zip(positions, fingerprints)
            if 0 <= pos - len(prefix) < 5
        }

    assert get_fingerprints(left_prefix, left_suffix) & get_fingerprints(
        right_prefix, right_suffix
    )


def test_shared_instruction_does_not_cause_join_explosion(spark):
    instruction = "read the question below with care and then choose the one answer that fits it best"
    size = 20_000
    instruction_prefix = " ".join(instruction.split()[:12])
    benchmark_df = spark.range(size).selectExpr(
        "id AS item_id", f"concat('{instruction} item', id) AS text"
    )
    docs_df = spark.range(size).selectExpr(
        "id AS doc_id",
        f"concat('page', id, if(id % 100 = 0, ' {instruction} ', ' {instruction_prefix} '), id) AS text",
    )
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id % 100 = 0", "n_hit", "size(item_ids)"
    )
    assert to_multiset(result_df) == {
        (True, 16, size): size // 100,
        (False, 0, 0): size - size // 100,
    }


def test_empty_inputs_return_no_rows_or_no_hits(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert to_multiset(unmatched_df, "n_words", "n_hit", "contaminated") == to_multiset(
        [(2, 0, False), (0, 0, False)]
    )

"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from policyloom.llm.near_dedup import near_duplicates
from policyloom.llm.odd_sketches import (
    SimilarityRule,
    estimated_similarity,
    min_hashes,
    odd_sketches,
)
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset


def shingles(text):
    words = split_words(lowercase_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_dedup(rows, percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= percent * len(shingle_sets[left] | shingle_sets[right]):
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_near_duplicates():
    """Generate variants of one text, a long edit chain, texts sharing only a template, and pairs at the threshold."""
    rng = Random(8)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"w{rng.randrange(10**9)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 120).split()
    unique_words = [f"n{n}" for n in range(104)]
    texts = [
        replace_random_words(base_words, rng.randrange(5))[: rng.randrange(110, 121)]
        for _ in range(150)
    ]
    for _ in range(60):
        texts.append(chain_words := replace_random_words(chain_words, 1))
    texts += [
        generate_text(3, 100).split() + generate_text(100 + n, 20).split()
        for n in range(60)
    ]
    texts += [
        unique_words,
        unique_words[:89],
        unique_words[::-1],
        unique_words[::-1][:88],
    ]
    texts += [
        ["Two", "words"],
        ["two", "\tWORDS"],
        ["two", "words", "more"],
        ["É"],
        ["é"],
        ["a"] * 9,
        ["a"] * 5,
    ]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(("percent", "block_size"), [(85, 8), (80, 512)])
def test_groups_match_all_pairs_reference_regardless_of_block_size(
    spark, percent, block_size
):
    rows = make_near_duplicates()
    result_df = near_duplicates(
        make_documents_df(spark, rows), percent=percent, block_size=block_size
    )
    assert to_multiset(result_df.drop("document")) == to_multiset(
        reference_near_dedup(rows, percent)
    )


def test_edge_cases_form_singleton_groups_and_non_null_ids_are_preferred(spark):
    duplicate_text = generate_text(5, 50)
    result_df = near_duplicates(
        make_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (None, duplicate_text),
                (8, duplicate_text),
                (8, duplicate_text + " more"),
            ],
        )
    )
    singletons = [
        (doc_id, len(shingles(text)), doc_id, True)
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        result_df.filter("component_id IS DISTINCT FROM 8").drop("document")
    ) == to_multiset(singletons)
    assert to_multiset(
        result_df.filter("component_id = 8"), "doc_id", "kept"
    ) == to_multiset([(None, False), (8, True), (8, False)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "error"), [(1000, 0), (950, 0.015), (850, 0.025)])
def test_odd_sketches_estimate_high_similarities_within_tolerance(shared, error):
    rng = np.random.default_rng(6)
    n_exclusive = (1000 - shared) // 2
    unions = rng.integers(0, 2**64, (300, 1000), np.uint64)
    sides = (unions[:, n_exclusive:], unions[:, : 1000 - n_exclusive])
    left, right = (
        odd_sketches(np.stack([min_hashes(row) for row in side])) for side in sides
    )
    estimates = estimated_similarity(left, right)
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.005)
    assert estimates.std() <= error
    assert estimates.min() >= SimilarityRule(shared // 10, 5).least_estimate()

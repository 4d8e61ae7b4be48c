"""Tests for the sharded Katz backoff model against an in-memory reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from policyloom.llm.katz import fit_katz, good_turing
from policyloom.llm.katz_scoring import score_documents
from policyloom.llm.katz_storage import load_katz, save_katz
from policyloom.llm.parcels import pack, unpack
from policyloom.sources.scratch import Workspace
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)

END_TOKEN = ""
TRAINING_ROWS = [(n, generate_text(n, n)) for n in range(100)] + [
    (100 + n, "Always the same " * 20) for n in range(50)
]
TRAINING_ROWS += [(200, None), (None, "unnamed text")]


def ngrams(text, order):
    tokens = [
        *[END_TOKEN] * (order - 1),
        *split_words(lowercase_ascii(text)),
        END_TOKEN,
    ]
    return [
        (tuple(tokens[i - order + 1 : i]), tokens[i])
        for i in range(order - 1, len(tokens))
    ]


def reference_katz_model(texts, order):
    counts_by_context = defaultdict(Counter)
    for context, word in (gram for text in texts for gram in ngrams(text, order)):
        for start in range(order):
            counts_by_context[context[start:]][word] += 1
    counts_of_counts = [
        Counter(
            c
            for ctx, counts in counts_by_context.items()
            if len(ctx) == n
            for c in counts.values()
        )
        for n in range(order)
    ]
    discounts = list(map(good_turing, counts_of_counts))

    @cache
    def discounted_probs(context):
        counts = counts_by_context[context]
        discounted_counts = {
            word: count * discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        return {
            word: mass / (counts.total() + (discounted_counts == dict(counts)))
            for word, mass in discounted_counts.items()
        }

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(context[1:], word) for word in discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(discounted_probs(context).values())) / (1 - lower_order_mass)

    def probability(context, word):
        if word in discounted_probs(context):
            return discounted_probs(context)[word]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return probability, counts_by_context[()]


def test_reference_probabilities_sum_to_one_per_context():
    probability, counts = reference_katz_model([text for _, text in TRAINING_ROWS], 3)
    for context, _ in ngrams(generate_text(7, 7) + " always the same unheard of", 3):
        assert sum(
            probability(context, word) for word in [*counts, "never seen"]
        ) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize(
    ("order", "max_common_words"), [(2, 10_000), (2, 0), (3, 40), (4, 300)]
)
def test_scores_match_reference_model(spark, workspace, order, max_common_words):
    rows = (
        TRAINING_ROWS
        + [(300 + n, generate_text(300 + n, 50) + " unheard of") for n in range(30)]
        + [(None, ""), *make_edge_case_rows()]
    )
    probability, counts = reference_katz_model(
        [text for _, text in TRAINING_ROWS], order
    )
    denominator = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text):
        grams = ngrams(text, order)
        base_score = sum(
            math.log10((counts[word] + 1) / denominator) for _, word in grams
        )
        score = sum(math.log10(probability(*gram)) for gram in grams)
        return (
            str(doc_id),
            len(grams),
            sum(word in counts for _, word in grams),
            base_score,
            score,
        )

    model = fit_katz(
        make_documents_df(spark, TRAINING_ROWS),
        workspace,
        order=order,
        max_common_words=max_common_words,
    )
    scored = score_documents(make_documents_df(spark, rows), model, workspace).collect()
    actual_rows = sorted((str(row[0]), *row[1:5]) for row in scored)
    assert model.n_tokens == counts.total()
    for actual, expected in zip(
        actual_rows, sorted(build_expected_row(*row) for row in rows), strict=True
    ):
        assert (actual[:3], actual[3:]) == (
            expected[:3],
            pytest.approx(expected[3:], rel=1e-9),
        )


@pytest.mark.parametrize("training", [TRAINING_ROWS, []], ids=["trained", "empty"])
def test_saved_model_reproduces_scores_after_workspace_cleanup(
    spark, workspace, tmp_path, training
):
    docs_df = make_documents_df(
        spark, [(1, generate_text(60, 90) + " unheard of"), (2, None)]
    )
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_katz(spark, path)
    with Workspace(spark) as temp_workspace:
        model = fit_katz(
            make_documents_df(spark, training),
            temp_workspace,
            order=3,
            max_common_words=40,
        )
        original_scores = sorted(
            score_documents(docs_df, model, temp_workspace).collect()
        )
        save_katz(model, path)
        with pytest.raises(FileExistsError):
            save_katz(model, path)
    reloaded_scores = sorted(
        score_documents(docs_df, load_katz(spark, path), workspace).collect()
    )
    assert np.array(reloaded_scores) == pytest.approx(
        np.array(original_scores), rel=1e-12
    )


def test_discounts_follow_good_turing_where_defined():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}
    discounts = good_turing(counts_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.24) / 0.76)
    assert sum(
        count * counts_of_counts[count] * (1 - discounts[count])
        for count in counts_of_counts
    ) == pytest.approx(counts_of_counts[1])
    assert good_turing({})[:3] == [1, 0.5, 0.75]


def test_empty_inputs_return_empty_model_and_no_rows(spark, workspace):
    model = fit_katz(make_documents_df(spark, []), workspace)
    assert (
        score_documents(make_documents_df(spark, []), model, workspace).collect() == []
    )
    assert score_documents(
        make_documents_df(spark, [(1, "a b")]), model, workspace
    ).collect() == [(1, 3, 0, 0, 0, 1)]


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(0, 300)))
def test_pack_unpack_round_trips_columns(first, second):
    columns = [
        (np.array(values, np.int64), np.array([0, len(values) // 2, len(values)]))
        for values in (first, second)
    ]
    assert [column.tolist() for column in unpack(pack(columns))] == [first, second]

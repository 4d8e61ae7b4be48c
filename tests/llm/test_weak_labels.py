"""Test the label model on simulated votes and the quality scorer on held-out documents."""

import numpy as np
import pytest

from policyloom.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_multiset

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(f"{word} " * 20 for word in text.split()[:6]),
)


def make_mixed_documents(start_id, count):
    """Generate (doc_id, text) rows in which every fifth document is corrupted."""
    documents = (
        (n, generate_text(n, 60 + n % 200)) for n in range(start_id, start_id + count)
    )
    return [
        (n, TEXT_CORRUPTIONS[n // 5 % 4](text) if n % 5 == 0 else text)
        for n, text in documents
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.98, 0.95, 0.95, 0.9, 0.9, 0.7])
    is_good = rng.random(20_000) < 0.75
    predicts_good = (rng.random((20_000, 6)) < accuracies) == is_good[:, None]
    votes = np.where(
        rng.random((20_000, 6)) < 0.2, ABSTAIN, np.where(predicts_good, GOOD, BAD)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > 0.98


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    training_rows = make_mixed_documents(0, 500) + make_edge_case_rows()
    model = fit_quality_model(make_documents_df(spark, training_rows), max_examples=300)
    test_rows = make_mixed_documents(1000, 200) + make_edge_case_rows()
    scored = score_quality(make_documents_df(spark, test_rows), model).collect()
    assert to_multiset([row.doc_id] for row in scored) == to_multiset(
        [row[0]] for row in test_rows
    )
    assert all(0 <= row.score <= 1 and 0 <= row.posterior <= 1 for row in scored)
    assert all(
        row.kept == (row.doc_id % 5 > 0)
        for row in scored
        if row.doc_id in range(1000, 1200)
    )
    assert {(row.score, row.kept) for row in scored if row.doc_id in (-1, -2, -3)} == {
        (0, False)
    }

    repartitioned_model = fit_quality_model(
        make_documents_df(spark, training_rows[::-1], partitions=1), max_examples=300
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-2)


def test_empty_input_fits_neutral_model_and_returns_no_rows(spark):
    model = fit_quality_model(make_documents_df(spark, []))
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, "some words")]), model)
        .first()
        .score
        == 0.5
    )

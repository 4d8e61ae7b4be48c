"""Tests for text statistics against a pure Python reference, and for robust estimation with injected outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from policyloom.llm.quality_rules import evaluate_quality, text_statistics
from policyloom.llm.robust_covariance import chi_squared_quantile, fit_mcd
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_executed_plan

CLEAN_ROWS = [(n, generate_text(n, 40 + 3 * n)) for n in range(120)]
UPPERCASE_ROWS = [(200 + n, generate_text(200 + n, 150).upper()) for n in range(15)]
PIPE_SEPARATED_ROWS = [
    (300 + n, generate_text(300 + n, 150).replace(" ", " | ")) for n in range(10)
]
DUPLICATE_JUNK_ROWS = [(1000 + n, PIPE_SEPARATED_ROWS[0][1]) for n in range(200)]
UPPERCASE_SOURCE_ROWS = [
    (400 + n, generate_text(400 + n, 150).upper(), None, None) for n in range(60)
]
SMALL_SOURCE_ROWS = [
    (500, generate_text(500, 150), "en", "rare"),
    (501, generate_text(501, 150).upper(), "en", "rare"),
]
RARE_LANGUAGE_ROWS = [(600, generate_text(600, 150).upper(), "xx", "web")]
REPETITIVE_ROWS = [
    (700 + n, "".join(Random(n).choices(["a ", "b ", "#\n", "\n"], k=60)), "yy", "web")
    for n in range(30)
]
BOUNDARY_ROWS = [
    (800 + n, "a b c d e " * 2 + " ".join(map(str, range(39 + n))), "zz", "web")
    for n in (0, 1)
]
ROWS = [
    *CLEAN_ROWS,
    *UPPERCASE_ROWS,
    *PIPE_SEPARATED_ROWS,
    *DUPLICATE_JUNK_ROWS,
    *UPPERCASE_SOURCE_ROWS,
    *SMALL_SOURCE_ROWS,
    *RARE_LANGUAGE_ROWS,
    *REPETITIVE_ROWS,
    *BOUNDARY_ROWS,
    *make_edge_case_rows(),
]


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark):
    return evaluate_quality(make_documents_df(spark, ROWS)).collect()


def get_results_for_rows(results, rows):
    kept_by_id = {row.doc_id: row.kept for row in results}
    return [kept_by_id[row[0]] for row in rows]


def test_text_statistics_match_reference_for_every_row(judged):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert to_multiset(
        [row[column] for column in columns] for row in judged
    ) == to_multiset((row[0], *statistics(row[1])) for row in ROWS)
    assert not any(row.kept for row in judged if row.base_failed)
    assert get_results_for_rows(judged, BOUNDARY_ROWS) == [False, True]


def test_hashes_each_word_once_and_resolves_ngram_hash_collisions(spark):
    texts = [
        "a b 1 c d a b 2 c d",
        "a b 1 c d a b 2 c d\ta b 1\x0bc d",
        "a a a a a",
        "a a a a a a",
        " a b c d e f ",
    ]
    stats_df = text_statistics(make_documents_df(spark, list(enumerate(texts))))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert to_multiset(stats_df, *columns) == to_multiset(map(statistics, texts))
    (hash_args,) = set(
        re.findall(r"xxhash64\((lambda [^)]*)\)", get_executed_plan(stats_df))
    )
    assert hash_args.count("lambda") == 1


def test_rejects_junk_even_when_duplicates_outnumber_clean_documents(judged):
    assert all(get_results_for_rows(judged, CLEAN_ROWS))
    assert not any(
        get_results_for_rows(
            judged, UPPERCASE_ROWS + PIPE_SEPARATED_ROWS + DUPLICATE_JUNK_ROWS
        )
    )


def test_uses_per_group_baseline_with_language_fallback_for_small_groups(judged):
    assert all(get_results_for_rows(judged, UPPERCASE_SOURCE_ROWS))
    assert get_results_for_rows(judged, SMALL_SOURCE_ROWS) == [True, False]
    assert [(row.kept, row.distance) for row in judged if row.doc_id == 600] == [
        (True, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_mcd_estimate_is_robust_to_outlier_cluster(spark, workspace):
    rng = np.random.default_rng(1)
    centre = np.array([1.0, -2.0])
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal(centre, covariance, 4000),
            rng.normal([5, -6], 0.3, (1000, 2)),
        ]
    )
    rows = [("large", point) for point in points.tolist()] + [("small", [0.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, "group string, vector array<double>")
    (estimate,) = fit_mcd(
        workspace.stage(vectors_df), [0.01, 0.01], 0.75, 10, workspace
    ).collect()
    estimated_covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
    assert estimate.centre == pytest.approx(centre, abs=0.06)
    assert estimated_covariance == pytest.approx(covariance, abs=0.15)
    assert estimate.log_determinant == pytest.approx(
        np.log(np.linalg.det(estimated_covariance))
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.975, 7, 16.013), (0.5, 2, 1.386)],
)
def test_chi_squared_quantiles_match_reference_values(probability, degrees, value):
    assert chi_squared_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)

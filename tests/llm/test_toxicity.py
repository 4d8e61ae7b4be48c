"""Tests for the clause grammar and for model accuracy on held-out documents. The abusive sentences are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from policyloom.llm import abuse_grammar as grammar
from policyloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

TOXIC = [
    "You are an IDIOT!",
    "What a moron.",
    "I will hurt you",
    "We are going to kill you.",
    "This is not good, you idiot.",
    "They said nothing. You pathetic fool.",
    "It is not\nidiot",
    '"Hello" you worthless loser',
    generate_text(1, 50_000) + " you idiot",
]
HARMLESS = [
    "You are not an idiot.",
    "You aren’t stupid at all",
    "I will never hurt you.",
    "They called you an idiot.",
    "The note said, “I will hurt you”.",
    'Words like "moron" are unkind.',
    "Kill the process and restart it.",
    "Thank you.",
]
CLAUSE_GRAMMAR = grammar.ClauseGrammar()


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def test_scores_clauses_by_grammatical_structure(spark):
    texts = TOXIC + HARMLESS
    results_by_text = {
        texts[row.doc_id]: row
        for row in score_toxicity(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    }
    assert [text for text in texts if results_by_text[text].score >= 0.3] == TOXIC
    assert (
        results_by_text["You are an IDIOT!"].score
        > results_by_text["What a moron."].score
    )
    assert results_by_text["They said nothing. You pathetic fool."][2:] == (
        1,
        "you pathetic fool .",
    )


@given(st.lists(st.sampled_from(grammar.SYMBOLS), max_size=15))
def test_composed_transducer_matches_sequential_application(clause):
    symbols, weight_names = clause, []
    for transducer in (
        grammar.insult,
        grammar.threat,
        grammar.target,
        grammar.negation,
        grammar.reported_speech,
    ):
        state, input_symbols, symbols = None, symbols, []
        for symbol in input_symbols:
            state, output_symbol, weights = transducer(state, symbol)
            symbols.append(output_symbol)
            weight_names += weights
    assert sorted(CLAUSE_GRAMMAR.path_weights(clause)[1:]) == sorted(weight_names)


def test_learns_insults_in_unknown_language(spark):
    def make_text(n):
        rng = Random(n)
        words = generate_text(n, 80).split(" ")
        for _ in range(3 * (n % 6 == 0)):
            words.insert(
                rng.randrange(len(words)),
                "zork" + rng.choice(["a", "en", "ito", "ul", "esh"]),
            )
        return " ".join(words)

    rows = [(n, make_text(n)) for n in range(600)] + make_edge_case_rows()
    label_rows = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
        (-5, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, rows), labels(spark, label_rows), max_examples=350
    )
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert to_multiset([row.doc_id] for row in scored) == to_multiset(
        [row[0]] for row in rows
    )
    assert all(0 < row.score < 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.score >= 0.3) == list(
        range(0, 600, 6)
    )


def test_empty_inputs_return_default_model_and_no_rows(spark):
    model = fit_toxicity_model(make_documents_df(spark, []), labels(spark, []))
    assert (list(model.stems), model.weights) == (
        [],
        pytest.approx(ToxicityModel().weights),
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []

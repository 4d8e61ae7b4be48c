"""Toxicity scoring based on clauses matched by the abuse grammar.

A clause's log-odds of being toxic is the sum of its weights. A document's odds are the sum of its clauses' odds.
For example, "you are an idiot" scores high, while "you are not an idiot" and "they called you an idiot" score low.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.llm.abuse_grammar import (
    DEFAULT_WEIGHTS,
    LEARNED,
    OTHER,
    STOP,
    TRIGGERS,
    WORD_CLASSES,
    ClauseGrammar,
)
from policyloom.llm.corpus import staging
from policyloom.llm.fitting import minimise, sigmoid
from policyloom.llm.words import Words, split_words, text_slices

# A stem is either a proper prefix with one of these lengths, or a whole word followed by a space.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum number of toxic examples and minimum precision for a stem to be a candidate insult.
MIN_TOXIC_EXAMPLES = 3
MIN_PRECISION = 0.7
# For precision, an example has full weight if the stem occurs once per this many tokens, and less if it is rarer.
FULL_DENSITY = 100
# Number of top-ranked stems selected as insults from each toxic example.
STEMS_PER_EXAMPLE = 2
# Variance of the Gaussian prior that regularises fitted weights towards their defaults.
PRIOR_VARIANCE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar weights and learned insult stems that extend the built-in lexicon. The default instance is unfitted.

    A document's odds are raised to the power `sharpness`, so two borderline clauses can score far higher than one.
    """

    stems: Sequence[str] = ()
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    sharpness: float = 1.0


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_stems: int = 50_000,
) -> ToxicityModel:
    """Learn insult stems and weights from `documents` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1).

    Up to `max_examples` labelled ids are sampled by hash. The `max_stems` stems most associated with toxic examples
    are candidates, and a candidate is selected only if it ranks among the top stems of some toxic example. This
    excludes the many benign words that only occur in duplicates of a single toxic text.

    Null ids and labels are skipped. An id with multiple labels is toxic if any label is, and an id with multiple
    texts yields one example. Returns the default model if there are no examples.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled = (
        labels_by_doc.agg(F.max(F.col("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    with staging(documents.sparkSession) as workspace:
        examples = workspace.stage(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        candidates = (
            examples.mapInArrow(
                _count_stems,
                "stem string, n_toxic double, toxic_weight double, weight double",
            )
            .groupBy("stem")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_toxic", "toxic_weight", "weight")
                )
            )
            .filter(
                f"n_toxic >= {MIN_TOXIC_EXAMPLES} AND toxic_weight >= {MIN_PRECISION} * weight"
            )
            .orderBy(
                F.desc(F.expr("toxic_weight / (weight + 5)")),
                F.desc(F.length("stem")),
                "stem",
            )
            .limit(max_stems)
        )
        ranked = [row["stem"] for row in candidates.collect()]
        selected_ranks = (
            examples.filter("toxic")
            .mapInArrow(partial(_select_best_stems, ranked=ranked), "rank bigint")
            .distinct()
        )
        stems = sorted(ranked[rank] for (rank,) in selected_ranks.collect())
        clause_counts = examples.mapInArrow(
            partial(_count_clauses, stems=stems),
            "doc_id bigint, toxic boolean, uses array<bigint>, n bigint",
        )
        return ToxicityModel(stems, *_fit_weights(clause_counts.toArrow()))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Compute a `score` from 0 to 1, the matched `n_clauses` and the `worst_clause` for each (doc_id, text) row.

    Clauses end at sentence punctuation and newlines. Texts with no match, including null and empty ones, get the
    background score and a null clause. Ties go to the first clause. Each row is scored independently on its full
    text, so null and duplicate ids pass through. Empty input returns no rows, and extra columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar()
        for batch in text_slices(batches):
            tokens = _tokenize(batch["text"])
            doc_logits = np.full(len(batch), model.weights["background"])
            n_clauses = np.zeros(len(batch), np.int64)
            max_logits = [-np.inf] * len(batch)
            worst_clauses = [None] * len(batch)
            for doc_idx, codes, weight_names in _match_clauses(
                tokens, model.stems, grammar
            ):
                logit = sum(model.weights[name] for name in weight_names)
                doc_logits[doc_idx] = np.logaddexp(doc_logits[doc_idx], logit)
                n_clauses[doc_idx] += 1
                if logit > max_logits[doc_idx]:
                    max_logits[doc_idx], worst_clauses[doc_idx] = logit, " ".join(
                        tokens.vocabulary.take(codes).to_pylist()
                    )
            clause_cols = {
                "n_clauses": n_clauses,
                "worst_clause": pa.array(worst_clauses, pa.string()),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(model.sharpness * doc_logits),
                    **clause_cols,
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_batches,
        "doc_id bigint, score double, n_clauses bigint, worst_clause string",
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and single punctuation characters. Newlines are treated as full stops."""
    texts = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "\n", "."), "’", "'"
    )
    words = split_words(pc.replace_substring_regex(texts, r"[^\pL\pN\pM\s']", r" \0 "))
    return Words(pc.utf8_trim(words.vocabulary, "'"), words.codes, words.offsets)


def _iter_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield whole-word stems, then prefixes for each of `STEM_LENGTHS` (null unless the word exceeds that length)."""
    yield pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )


def _stem_ranks(vocabulary: pa.Array, ranked: Sequence[str]) -> np.ndarray:
    """Return the lowest index in `ranked` among each word's stems, or `len(ranked)` if none match."""
    value_set = pa.array(ranked, pa.string())
    return np.min(
        [
            pc.index_in(stems, value_set).fill_null(len(ranked)).to_numpy()
            for stems in _iter_stems(vocabulary)
        ],
        axis=0,
    )


def _match_clauses(
    tokens: Words, stems: Sequence[str], grammar: ClauseGrammar
) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """Yield (document index, token codes, weight names) per abusive clause. Only clauses with a trigger are parsed."""
    classes = np.where(
        _stem_ranks(tokens.vocabulary, stems) < len(stems), LEARNED, OTHER
    ).astype(np.int8)
    for symbol, members in WORD_CLASSES.items():
        classes[
            pc.is_in(tokens.vocabulary, pa.array(members.split())).to_numpy(
                zero_copy_only=False
            )
        ] = symbol
    symbols = classes[tokens.codes]
    is_boundary = np.append(True, symbols == STOP)
    is_boundary[tokens.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    end_indices = np.unique(
        boundaries.searchsorted(
            np.flatnonzero(np.isin(symbols, TRIGGERS)), side="right"
        )
    )
    starts = boundaries[end_indices - 1]
    ends = boundaries[end_indices]
    for doc_idx, start, end in zip(
        tokens.offsets.searchsorted(starts, side="right") - 1, starts, ends
    ):
        if weight_names := grammar.path_weights(symbols[start:end].tolist()):
            log_length = (
                int(tokens.offsets[doc_idx + 1] - tokens.offsets[doc_idx])
                // FULL_DENSITY
            ).bit_length()
            yield doc_idx, tokens.codes[start:end], weight_names + [
                "diluted"
            ] * log_length * ("learned_insult" in weight_names)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        tokens = _tokenize(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for stems in _iter_stems(tokens.vocabulary):
            stems = stems.dictionary_encode(null_encoding="encode")
            stemmed = Words(
                stems.dictionary, stems.indices.to_numpy()[tokens.codes], tokens.offsets
            )
            doc_indices, codes, counts = stemmed.bags()
            # Round up to multiples of 1/256 so floating-point sums do not depend on summation order.
            weights = (
                np.ceil(
                    np.minimum(counts * FULL_DENSITY / tokens.lengths()[doc_indices], 1)
                    * 256
                )
                / 256
            )
            metrics = {
                "n_toxic": is_toxic[doc_indices],
                "toxic_weight": weights * is_toxic[doc_indices],
                "weight": weights,
            }
            sums = {
                name: np.bincount(codes, values, len(stems.dictionary)) * 1.0
                for name, values in metrics.items()
            }
            yield pa.record_batch({"stem": stems.dictionary, **sums}).drop_null()


def _select_best_stems(
    batches: Iterator[pa.RecordBatch], ranked: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        tokens = _tokenize(batch["text"])
        word_ranks = _stem_ranks(tokens.vocabulary, ranked)[tokens.codes]
        doc_indices, ranks, _ = Words(
            tokens.vocabulary, word_ranks, tokens.offsets
        ).bags()
        ranks_in_doc = np.arange(len(doc_indices)) - doc_indices.searchsorted(
            doc_indices
        )
        yield pa.record_batch(
            {"rank": ranks[(ranks_in_doc < STEMS_PER_EXAMPLE) & (ranks < len(ranked))]}
        )


def _count_clauses(
    batches: Iterator[pa.RecordBatch], stems: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count clauses by example and feature vector. The background term counts as one clause."""
    grammar = ClauseGrammar()
    for batch in text_slices(batches):
        clauses = [(doc_idx, ["background"]) for doc_idx in range(len(batch))]
        clauses += [
            (doc_idx, names)
            for doc_idx, _, names in _match_clauses(
                _tokenize(batch["text"]), stems, grammar
            )
        ]
        counts = Counter(
            (int(doc_idx), tuple(map(names.count, DEFAULT_WEIGHTS)))
            for doc_idx, names in clauses
        )
        doc_indices, features = map(list, zip(*counts))
        examples = {
            "doc_id": batch["doc_id"].cast(pa.int64()).take(doc_indices),
            "toxic": batch["toxic"].take(doc_indices),
        }
        yield pa.record_batch(
            {**examples, "uses": features, "n": list(counts.values())}
        )


def _fit_weights(clause_counts: pa.Table) -> tuple[dict[str, float], float]:
    """Return the maximum a posteriori (MAP) weights and sharpness for the labelled clause counts."""
    if not len(clause_counts):
        return dict(DEFAULT_WEIGHTS), 1.0
    clause_counts = clause_counts.sort_by("doc_id")
    defaults = np.array([*DEFAULT_WEIGHTS.values(), 1.0])
    _, doc_starts, doc_indices = np.unique(
        clause_counts["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    is_toxic = clause_counts["toxic"].to_numpy()[doc_starts]
    counts = clause_counts["n"].to_numpy()
    features = (
        pc.list_flatten(clause_counts["uses"])
        .to_numpy()
        .reshape(len(clause_counts), -1)
        .astype(float)
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[:-1] + np.log(counts)
        sharpness = params[-1]
        delta = params - defaults
        doc_logits = np.logaddexp.reduceat(logits, doc_starts)
        errors = sigmoid(sharpness * doc_logits) - is_toxic
        log_loss = (
            np.logaddexp(0, sharpness * doc_logits) - is_toxic * sharpness * doc_logits
        ).sum()
        gradient = np.append(
            sharpness
            * errors[doc_indices]
            * np.exp(logits - doc_logits[doc_indices])
            @ features,
            errors @ doc_logits,
        )
        return (
            log_loss + delta @ delta / (2 * PRIOR_VARIANCE),
            gradient + delta / PRIOR_VARIANCE,
        )

    *weights, sharpness = minimise(loss_and_gradient, defaults).round(6).tolist()
    return dict(zip(DEFAULT_WEIGHTS, weights)), sharpness

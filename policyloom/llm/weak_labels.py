"""A weakly supervised document quality classifier.

Heuristic labelling functions vote good or bad, or abstain. Expectation-maximisation estimates each function's
confusion matrix from their agreement across the corpus (Dawid and Skene, 1979). The resulting posteriors are soft
labels for a logistic regression over hashed features, which can also score documents on which all functions abstain.

Different kinds of low-quality text trigger different functions, and a single bad class would learn only the most
common kind. The model therefore has one bad class per labelling function, on which that function always votes bad.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.llm.fitting import minimise, sigmoid
from policyloom.llm.words import Words, hash_strings, mix64, split_words, text_slices

BAD, ABSTAIN, GOOD = 0, 1, 2

# Maps each labelling function's metric to its (bad, good) thresholds. The function abstains between the two.
LABELLING_FUNCTIONS = {
    "words": (9, 50),
    "plain_words": (0.6, 0.9),
    "words_with_symbols": (0.1, 0.01),
    "shouted_words": (0.3, 0.05),
    "variety": (0.8, 0.9),
    "echoed_words": (0.2, 0.05),
    "commonest_word": (0.3, 0.12),
}

NUM_HASH_BUCKETS = 1 << 15
L2_PENALTY = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`, good class first) and vote probabilities (`behaviour[class, function, vote]`)."""

    shares: np.ndarray
    behaviour: np.ndarray

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        joint = (
            self.behaviour[:, np.arange(votes.shape[1]), votes].prod(axis=2).T
            * self.shares
        )
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each document is good."""
        return self.memberships(votes)[:, 0]

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.behaviour * self.shares[:, None, None]
        return (joint[0, :, GOOD] + joint[1:, :, BAD].sum(axis=0)) / joint[
            :, :, [BAD, GOOD]
        ].sum(axis=(0, 2))


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    documents: DataFrame, *, max_examples: int = 8000
) -> QualityModel:
    """Fit a quality model on (doc_id, text) rows. The label model uses the votes from every row.

    The scorer is fitted to the posterior labels of at most `max_examples` distinct documents, sampled by hash; each
    has at most `NUM_HASH_BUCKETS` features. Null text is treated as empty, duplicate rows all count towards the vote
    totals, and empty input produces a model that scores all non-empty texts 0.5.
    """
    partial_counts = documents.select("text").mapInArrow(
        _count_vote_patterns, "votes array<bigint>, n bigint"
    )
    patterns = partial_counts.groupBy("votes").agg(F.sum("n").alias("n")).collect()
    patterns.sort()
    counts = np.array([row["n"] for row in patterns], float)
    label_model = fit_label_model(
        np.array([row["votes"] for row in patterns], int).reshape(
            -1, len(LABELLING_FUNCTIONS)
        ),
        counts,
    )

    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    sampled = documents.select(sample_key.alias("draw"), "text").filter(
        F.col("draw") * counts.sum() <= max_examples
    )
    examples = sampled.dropDuplicates(["draw"]).mapInArrow(
        partial(_build_training_examples, labels=label_model),
        "draw double, label double, slots array<int>, shares array<float>",
    )
    return QualityModel(
        label_model, _fit_scorer(examples.orderBy("draw").limit(max_examples).toArrow())
    )


def score_quality(
    documents: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the label model's `posterior`, the classifier's `score` and a `kept` flag for each (doc_id, text) row.

    Null and empty texts have no words; they score 0 and are never kept. Each row is scored independently on its
    full text, so null and duplicate ids pass through. Empty input returns no rows, and extra columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"])
            doc_indices, buckets, values = _extract_features(words)
            scores = sigmoid(
                np.bincount(doc_indices, values * model.weights[buckets], len(batch))
            ) * (words.lengths() > 0)
            posterior = model.labels.posterior(apply_labelling_functions(words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "posterior": posterior,
                    "score": scores.round(9),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    scored = texts.mapInArrow(
        score_batches, "doc_id bigint, posterior double, score double"
    )
    return scored.withColumn(
        "kept", (F.col("score") >= threshold) & (F.col("score") > 0)
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on distinct vote patterns and their counts until the posteriors converge.

    A document is initialised as bad if at least two labelling functions vote bad.
    """
    one_hot_votes = np.eye(3)[patterns]
    function_indices = np.arange(patterns.shape[1])
    bad_votes = one_hot_votes[:, :, BAD] * (
        one_hot_votes[:, :, BAD].sum(axis=1, keepdims=True) > 1
    )
    posteriors = np.column_stack([~bad_votes.any(axis=1), bad_votes])
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    while True:
        expected_counts = posteriors * counts[:, None]
        class_counts = expected_counts.sum(axis=0) + 1
        vote_counts = np.einsum("pc,plv->clv", expected_counts, one_hot_votes) + 1
        vote_counts[function_indices + 1, function_indices] = np.eye(3)[BAD]
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        posteriors, prev_posteriors = model.memberships(patterns), posteriors
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=1e-5):
            return model


def apply_labelling_functions(words: Words) -> np.ndarray:
    """Return a vote matrix with one row per document and one column per entry in `LABELLING_FUNCTIONS`."""
    lengths = words.lengths()
    safe_lengths = np.maximum(lengths, 1)
    doc_indices, codes, counts = words.bags()

    def compute_match_ratio(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        return (
            np.bincount(doc_indices, counts * matches[codes], len(lengths))
            / safe_lengths
        )

    word_doc_indices = words.owners()
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        word_doc_indices[1:] == word_doc_indices[:-1]
    )
    max_word_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_word_counts, doc_indices, counts)
    metrics = {
        "words": lengths,
        "plain_words": compute_match_ratio(r"^\pP?\pL[\p{Ll}\p{Lo}\pM'-]*\pP?$"),
        "words_with_symbols": compute_match_ratio(r"[#*$%&|<>]|[!?]{2}"),
        "shouted_words": compute_match_ratio(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        "variety": np.log1p(np.bincount(doc_indices, minlength=len(lengths)))
        / np.log1p(safe_lengths),
        "echoed_words": np.bincount(
            word_doc_indices[1:][is_repeat], minlength=len(lengths)
        )
        / safe_lengths,
        "commonest_word": (max_word_counts - 1) / safe_lengths,
    }
    bad_cutoffs, good_cutoffs = np.array(list(LABELLING_FUNCTIONS.values())).T
    scaled = (
        np.stack([metrics[name] for name in LABELLING_FUNCTIONS], axis=1) - bad_cutoffs
    ) / (good_cutoffs - bad_cutoffs)
    return np.select([scaled <= 0, scaled >= 1], [BAD, GOOD], ABSTAIN)


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words, word shapes, term frequency bins and document length into (document index, bucket, value) arrays."""
    lengths = words.lengths()
    doc_indices, codes, counts = words.bags()
    term_freqs = counts / lengths[doc_indices]
    word_shapes = words.vocabulary
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\pM]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\pN+", "9"),
    ):
        word_shapes = pc.replace_substring_regex(word_shapes, pattern, replacement)
    frequency_bins = np.where(counts > 1, 1 - np.log2(term_freqs), 0).astype(np.uint64)
    length_bins = np.log2(lengths + 1).astype(np.uint64)
    hashes = [
        hash_strings(pc.utf8_lower(words.vocabulary))[codes],
        mix64(hash_strings(word_shapes))[codes],
        mix64(2 * frequency_bins + 1),
        mix64(2 * length_bins + 2),
    ]
    return (
        np.concatenate(
            [doc_indices, doc_indices, doc_indices, np.arange(len(lengths))]
        ),
        (np.concatenate(hashes) % NUM_HASH_BUCKETS).astype(np.int64),
        np.concatenate([term_freqs, term_freqs, term_freqs, np.ones(len(lengths))]),
    )


def _count_vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        patterns, counts = np.unique(
            apply_labelling_functions(split_words(batch["text"])),
            axis=0,
            return_counts=True,
        )
        yield pa.record_batch({"votes": patterns.tolist(), "n": counts})


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], labels: LabelModel
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        doc_indices, buckets, values = _extract_features(words)
        flat_indices, inverse = np.unique(
            doc_indices * NUM_HASH_BUCKETS + buckets, return_inverse=True
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(batch) + 1) * NUM_HASH_BUCKETS
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": labels.posterior(apply_labelling_functions(words)),
                "slots": pa.ListArray.from_arrays(
                    offsets, (flat_indices % NUM_HASH_BUCKETS).astype(np.int32)
                ),
                "shares": pa.ListArray.from_arrays(
                    offsets, np.bincount(inverse, values).astype(np.float32)
                ),
            }
        )


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels and return its weights."""
    if not len(examples):
        return np.zeros(NUM_HASH_BUCKETS)
    labels = examples["label"].to_numpy()
    feature_counts = pc.list_value_length(examples["slots"]).to_numpy()
    buckets = pc.list_flatten(examples["slots"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(examples["shares"]).to_numpy()
    starts = np.cumsum(feature_counts) - feature_counts

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.add.reduceat(values * weights[buckets], starts)
        errors = np.repeat((sigmoid(logits) - labels) / len(labels), feature_counts)
        loss = (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            + L2_PENALTY / 2 * weights @ weights
        )
        return (
            loss,
            np.bincount(buckets, values * errors, NUM_HASH_BUCKETS)
            + L2_PENALTY * weights,
        )

    return minimise(compute_loss_and_gradient, np.zeros(NUM_HASH_BUCKETS))

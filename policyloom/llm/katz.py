"""Fit a Katz backoff language model (Katz, 1987) stored in distributed tables.

    P(w | h) = d(c) * c / total(h)      if the n-gram h w has count c > 0
             = backoff(h) * P(w | h')   otherwise, where h' is h without its first word

d is the Good-Turing discount, and backoff(h) redistributes exactly the discounted probability mass to words not
seen after h. Out-of-vocabulary words share one unknown class, which gets the mass discounted from unigrams.

N-grams are sharded by their last two words, which co-locates each with its lower-order suffixes. N-grams with the
same previous word share a shard, unless that word is a hot key, in which case they are salted across several.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.llm.parcels import PAYLOAD_TYPE, pack, unpack
from policyloom.llm.sharing import broadcast_with_class
from policyloom.llm.words import (
    LOWERCASE_TABLE,
    Words,
    hash_strings,
    run_offsets,
    mix64,
    split_words,
    text_slices,
)
from policyloom.operators.joins import skew_join, union_all
from policyloom.sources.scratch import Workspace

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
TOKENS_PER_SHARD = 3_000_000
MIN_SHARDS = 32
# Approximate maximum fraction of a shard taken up by n-grams with the same previous word.
MAX_SHARE_OF_SHARD = 0.25
# Each shard is counted in this many chunks to limit the memory used for sorting.
CHUNKS_PER_SHARD = 8

NGRAM_SCHEMA = "shard long, n long, context long, shorter long, word long, count long, shorter_count long"

_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class CommonWords:
    """A size-limited subset of the vocabulary, sorted by descending frequency and broadcast to every task.

    Common words use their rank as a compact id. All other words use their hash, which is always negative.
    """

    hashes: pd.Index
    counts: np.ndarray
    n_tokens: int
    n_shards: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.hashes.get_indexer(hashes)
        return np.where(ranks >= 0, ranks, hashes)

    def shards(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        max_per_shard = MAX_SHARE_OF_SHARD * max(self.n_tokens, 1) / self.n_shards
        n_salts = (lookup_common_values(self.counts, prev_ids) / max_per_shard).astype(
            np.uint64
        ) + 1
        base_hash = mix64(prev_ids.view(np.uint64)) >> 1
        salt = mix64(word_ids.view(np.uint64)) % n_salts
        return ((base_hash + salt) % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    `ngrams` stores the count of each (context, word) pair, by shard. `terms` stores each word's `count` and each
    context's `log_total` and `log_backoff`, by `key`; a single-word context is keyed by that word's id.

    `discounts[n][min(c, MAX_DISCOUNTED_COUNT + 1)]` is the discount for an n-gram with count c. `word_total` is the
    unigram denominator, of which `unknown_count` is reserved for out-of-vocabulary words.
    """

    order: int
    n_words: int
    word_total: float
    unknown_count: float
    discounts: Mapping[int, list[float]]
    common: Broadcast
    ngrams: DataFrame
    terms: DataFrame

    @property
    def n_tokens(self) -> int:
        return self.common.value.n_tokens


def fit_katz(
    documents: DataFrame,
    workspace: Workspace,
    *,
    order: int = 2,
    max_common_words: int = 1 << 19,
) -> KatzModel:
    """Fit a model on all n-grams of the `text` column up to `order`. Its tables share the lifetime of `workspace`.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each text gets one end-of-text token, which also pads the
    context of its first word. Nothing is pruned. Words and contexts are identified by 63-bit hashes. At most
    `max_common_words` are broadcast; this only affects performance. Null text is treated as empty, duplicate rows are
    each counted, and a model fitted on no rows maps every token to the unknown class with probability 1.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
    word_counts = workspace.stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
    spectrum = dict(
        word_counts.groupBy(F.col("count").alias("times")).count().collect()
    )
    common = broadcast_with_class(
        documents.sparkSession,
        _collect_common_words(word_counts, spectrum, max_common_words),
    )

    payloads = texts.mapInArrow(
        partial(_emit_ngrams, order=order, common=common),
        f"shard bigint, parcel {PAYLOAD_TYPE}",
    )

    def count_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for counts, *columns in _iter_shard_chunks(batches):
            yield from _count_ngrams(key[0].as_py(), columns, counts, common.value)

    ngrams = workspace.stage(
        payloads.groupBy("shard").applyInArrow(count_shard, NGRAM_SCHEMA)
    )
    count_freqs = (
        ngrams.where(f"count <= {MAX_DISCOUNTED_COUNT + 1}")
        .groupBy("n", F.col("count").alias("times"))
        .count()
        .collect()
    )
    discounts = {
        n: good_turing({count: freq for m, count, freq in count_freqs if m == n})
        for n in range(2, order + 1)
    }
    discounts[1] = good_turing(spectrum)

    leftover_mass = sum(
        count * spectrum.get(count, 0) * (1 - discount)
        for count, discount in enumerate(discounts[1])
    )
    word_total = common.value.n_tokens + (leftover_mass == 0)
    terms = union_all(
        [
            word_counts.withColumnRenamed("word", "key"),
            _compute_context_terms(ngrams, word_counts, discounts, word_total),
        ]
    )
    terms = workspace.stage(
        terms.groupBy("key").agg(
            *(F.max(c).alias(c) for c in ("count", "log_total", "log_backoff"))
        )
    )
    return KatzModel(
        order,
        sum(spectrum.values()),
        word_total,
        leftover_mass or 1,
        discounts,
        common,
        ngrams,
        terms,
    )


def good_turing(spectrum: Mapping[int, int]) -> list[float]:
    """Compute Katz discounts for counts 0 to `MAX_DISCOUNTED_COUNT` + 1 from the counts of counts in `spectrum`.

    Falls back to an absolute discount of 0.5 when a small or heavily duplicated corpus gives no ratio between 0 and 1.
    """

    def compute_discount(count: int) -> float:
        try:
            cutoff_ratio = (
                (MAX_DISCOUNTED_COUNT + 1)
                * spectrum.get(MAX_DISCOUNTED_COUNT + 1, 0)
                / spectrum.get(1, 0)
            )
            adjusted_count = (
                (count + 1) * spectrum.get(count + 1, 0) / spectrum.get(count, 0)
            )
            ratio = (adjusted_count / count - cutoff_ratio) / (1 - cutoff_ratio)
        except ZeroDivisionError:
            ratio = math.nan
        return ratio if 0 < ratio < 1 else 1 - 0.5 / count

    return [1.0, *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT + 1)), 1.0]


def apply_discount(count: Column, discounts: list[float]) -> Column:
    return count * F.lit(discounts)[F.least(count, F.lit(MAX_DISCOUNTED_COUNT + 1))]


def tokenize_texts(texts: pa.Array) -> Words:
    """Split each text into words and append an end-of-text token, represented by the empty string."""
    words = split_words(texts, LOWERCASE_TABLE)
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def word_hashes(words: pa.Array) -> np.ndarray:
    return (hash_strings(words) | _SIGN_BIT).view(np.int64)


def ngram_columns(tokens: Words, order: int, common: CommonWords) -> list[np.ndarray]:
    """Return `order` columns of token ids, where column i is lagged by i positions within each text."""
    ids = common.ids(word_hashes(tokens.vocabulary))
    columns = [ids[tokens.codes]]
    while len(columns) < order:
        columns.append(np.roll(columns[-1], 1))
        columns[-1][tokens.offsets[:-1]] = ids[-1]
    return columns


def ngram_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return one key per row: the id itself for a single column, or a negative hash for multiple columns."""
    key = columns[0]
    for column in columns[1:]:
        key = (
            mix64(mix64(~key.view(np.uint64)) + column.view(np.uint64)) | _SIGN_BIT
        ).view(np.int64)
    return key


def lookup_common_values(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up `values` by common-word id, returning 0 for all other keys."""
    return (
        values.take(keys, mode="clip") * (keys >= 0)
        if len(values)
        else np.zeros(len(keys), values.dtype)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        tokens = tokenize_texts(batch["text"])
        yield pa.record_batch(
            {"word": word_hashes(tokens.vocabulary), "count": np.bincount(tokens.codes)}
        )


def _collect_common_words(
    word_counts: DataFrame, spectrum: Mapping[int, int], limit: int
) -> CommonWords:
    counts = sorted(spectrum, reverse=True)
    excluded_counts = (
        count
        for count, rank in zip(counts, np.cumsum([spectrum[count] for count in counts]))
        if rank > limit
    )
    table = word_counts.where(F.col("count") > next(excluded_counts, 0)).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    n_tokens = sum(count * freq for count, freq in spectrum.items())
    n_shards = max(MIN_SHARDS, math.ceil(n_tokens / TOKENS_PER_SHARD))
    return CommonWords(
        pd.Index(table["word"].to_numpy()),
        table["count"].to_numpy(),
        n_tokens,
        n_shards,
    )


def _aggregate_ngrams(
    columns: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts by distinct n-gram, keeping n-grams with the same previous word adjacent.

    Returns a representative row index per n-gram, the total count per n-gram, and each input row's group id.
    """
    word_ids, prev_ids, *earlier_columns = columns
    group_ids = pd.factorize(prev_ids)[0]
    for column in (word_ids, *earlier_columns):
        unique_keys, group_ids = np.unique(
            group_ids * len(column) + pd.factorize(column)[0], return_inverse=True
        )
    row_indices = np.empty(len(unique_keys), np.int64)
    row_indices[group_ids] = np.arange(len(group_ids))
    return row_indices, np.bincount(group_ids, counts).astype(np.int64), group_ids


def _emit_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        columns = ngram_columns(tokenize_texts(batch["text"]), order, common.value)
        row_indices, counts, _ = _aggregate_ngrams(columns, np.ones(len(columns[0])))
        shards = common.value.shards(columns[1][row_indices], columns[0][row_indices])
        shard_order = np.argsort(shards, kind="stable")
        shards, row_indices = shards[shard_order], row_indices[shard_order]
        offsets = run_offsets(shards)
        payloads = pack(
            [
                (counts[shard_order], offsets),
                *((column[row_indices], offsets) for column in columns),
            ]
        )
        yield pa.record_batch(
            {"shard": shards[offsets[:-1]].astype(np.int64), "parcel": payloads}
        )


def _iter_shard_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack a shard's payloads and yield their columns in chunks, hash-partitioned by the last two words."""
    chunks = [[] for _ in range(CHUNKS_PER_SHARD)]
    for batch in batches:
        columns = np.stack(unpack(batch["parcel"]))
        chunk_ids = ngram_keys(columns[1:3]) % CHUNKS_PER_SHARD
        for chunk_id, parts in enumerate(chunks):
            parts.append(columns.compress(chunk_ids == chunk_id, axis=1))
    while chunks:
        yield np.concatenate(chunks.pop(), axis=1)


def _count_ngrams(
    shard: int, columns: Sequence[np.ndarray], counts: np.ndarray, common: CommonWords
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts for each order from 2 up.

    `shorter_count` is the count of the n-gram without its first word, or 0 if that leaves a single uncommon word.
    """
    backoff_context = np.zeros(len(counts), np.int64)
    backoff_counts = lookup_common_values(common.counts, columns[0])
    for n in range(2, len(columns) + 1):
        row_indices, totals, group_ids = _aggregate_ngrams(columns[:n], counts)
        context = ngram_keys(columns[1:n])
        yield pa.record_batch(
            {
                "shard": np.full(len(row_indices), shard),
                "n": np.full(len(row_indices), n),
                "context": context[row_indices],
                "shorter": backoff_context[row_indices],
                "word": columns[0][row_indices],
                "count": totals,
                "shorter_count": backoff_counts[row_indices],
            }
        )
        backoff_context = context
        backoff_counts = totals[group_ids]


def _compute_context_terms(
    ngrams: DataFrame,
    word_counts: DataFrame,
    discounts: Mapping[int, list[float]],
    word_total: float,
) -> DataFrame:
    """Compute `log_total` and `log_backoff` for every context.

    A context whose counts are all too high to be discounted would leave no probability mass for unseen words, so
    a pseudocount of 1 is added and reserved for them.
    """
    bigrams = ngrams.where("n = 2")
    uncommon_bigrams = (
        bigrams.where("shorter_count = 0")
        .drop("shorter_count")
        .join(word_counts.toDF("word", "shorter_count"), "word")
    )
    stats_by_order = []
    for n in range(2, len(discounts) + 1):
        ngram_counts = (
            ngrams.where(F.col("n") == n)
            if stats_by_order
            else bigrams.where("shorter_count > 0").unionByName(uncommon_bigrams)
        )
        stats = ngram_counts.groupBy("context", "shorter").agg(
            F.sum("count").alias("seen"),
            F.sum(F.col("count") - apply_discount(F.col("count"), discounts[n])).alias(
                "freed"
            ),
            F.sum(apply_discount(F.col("shorter_count"), discounts[n - 1])).alias(
                "covered"
            ),
        )
        stats = stats.selectExpr(
            "*",
            "seen + if(freed = 0, 1, 0) AS total",
            "if(freed = 0, 1, freed) AS spare",
        )
        if stats_by_order:
            stats = skew_join(
                stats,
                stats_by_order[-1].selectExpr(
                    "context AS shorter", "total AS shorter_total"
                ),
                "shorter",
            )
        else:
            stats = stats.withColumn("shorter_total", F.lit(word_total))
        stats_by_order.append(stats)
    backoff_expr = "log10(spare / total * shorter_total / (shorter_total - covered)) AS log_backoff"
    return union_all(
        df.selectExpr("context AS key", "log10(total) AS log_total", backoff_expr)
        for df in stats_by_order
    )

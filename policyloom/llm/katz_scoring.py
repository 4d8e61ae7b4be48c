"""Score documents with a distributed Katz backoff model.

Each token is shuffled to its n-gram's shard, where scoring backs off until an observed n-gram is found. Terms for
common words are broadcast. Lookups for other words and longer contexts are deferred in the `owed` column and
resolved by a join, which has no hot keys for a bigram model.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.llm.katz import (
    KatzModel,
    apply_discount,
    ngram_keys,
    ngram_columns,
    lookup_common_values,
    tokenize_texts,
    word_hashes,
)
from policyloom.llm.parcels import PAYLOAD_TYPE, pack, payload_sizes, unpack
from policyloom.llm.sharing import broadcast_with_class
from policyloom.llm.words import (
    lengths_to_offsets,
    run_offsets,
    slice_by_bytes,
    text_slices,
)
from policyloom.operators.joins import skew_join, union_all
from policyloom.sources.scratch import Workspace

# Deferred lookup types: a word's count, a word's count and probability, a context's total, a context's backoff weight.
COUNT, PROBABILITY, TOTAL, BACKOFF = range(4)

_PAYLOAD_SCHEMA = f"desk bigint, is_text boolean, parcel {PAYLOAD_TYPE}"
_SUM_COLUMNS = ("n_ends", "n_tokens", "n_known", "log_counts", "score")
_PARTIAL_SCORES_SCHEMA = (
    f"id bigint, text_hash bigint, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}, "
    "owed array<struct<key: bigint, reason: tinyint>>"
)


@dataclass(frozen=True)
class _Lookups:
    """Lookup tables broadcast to all scoring tasks: common-word terms by id, and each shard's range of replica ids.

    A shard with a very frequent n-gram is replicated to reduce skew, and its documents are split across the replicas.
    The `desk` column holds the replica id, and `first_desks` holds each shard's first replica id.
    """

    discounts: Mapping[int, list[float]]
    log_probabilities: np.ndarray
    log_counts: np.ndarray
    log_totals: np.ndarray
    log_backoffs: np.ndarray
    end_id: int
    first_desks: np.ndarray


def score_documents(
    documents: DataFrame, model: KatzModel, workspace: Workspace
) -> DataFrame:
    """Compute each (doc_id, text) row's `score`: the log10 probability of its text, including the end-of-text token.

    Also returns n_tokens, `n_known` (in-vocabulary tokens), `base_score` (the unigram score with add-one smoothing)
    and `perplexity`. The result depends on tables in `workspace`. Null or empty text is scored as just the end-of-text
    token. Null and duplicate ids are preserved, and each row is scored on its own text. Empty input yields no rows,
    and other columns are ignored.
    """
    lookups = broadcast_with_class(documents.sparkSession, _build_lookups(model))
    keyed_df = documents.selectExpr(
        "doc_id",
        "coalesce(bigint(doc_id), 0) AS id",
        "xxhash64(text) AS text_hash",
        "text",
    )
    counts = model.ngrams.select("shard", "context", "word", "count")
    payloads = counts.mapInArrow(
        partial(_emit_counts, lookups=lookups), _PAYLOAD_SCHEMA
    ).unionByName(
        keyed_df.mapInArrow(
            partial(
                _emit_tokens, order=model.order, common=model.common, lookups=lookups
            ),
            _PAYLOAD_SCHEMA,
        )
    )
    partitioned_df = payloads.repartition("desk").sortWithinPartitions(
        "desk", "is_text"
    )
    partial_scores = workspace.stage(
        partitioned_df.mapInArrow(
            partial(_score_shard_replicas, lookups=lookups), _PARTIAL_SCORES_SCHEMA
        )
    )

    count = F.coalesce("count", F.lit(0))
    lookup_type = F.col("reason")
    mass = F.when(count > 0, apply_discount(count, model.discounts[1])).otherwise(
        model.unknown_count
    )
    adjustments = {
        "n_known": ((lookup_type <= PROBABILITY) & (count > 0)).cast("double"),
        "log_counts": F.when(lookup_type <= PROBABILITY, F.log10(count + 1)),
        "score": F.when(lookup_type == PROBABILITY, F.log10(mass / model.word_total))
        .when(lookup_type == TOTAL, -F.col("log_total"))
        .when(lookup_type == BACKOFF, F.col("log_backoff")),
    }
    deferred_lookups = partial_scores.select("id", "text_hash", F.inline("owed"))
    resolved_lookups = deferred_lookups.join(model.terms, "key", "left").withColumns(
        adjustments
    )
    totals = (
        union_all([partial_scores, resolved_lookups])
        .groupBy("id", "text_hash")
        .agg(*(F.sum(c).alias(c) for c in _SUM_COLUMNS))
    )

    # Duplicate rows were summed together. Each contributed one end-of-text token, so divide by n_ends.
    n_tokens, n_known, log_counts, score = (
        F.col(name) / F.col("n_ends") for name in _SUM_COLUMNS[1:]
    )
    return skew_join(keyed_df.drop("text"), totals, ["id", "text_hash"]).select(
        "doc_id",
        n_tokens.cast("long").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        (
            log_counts - n_tokens * float(np.log10(model.n_tokens + model.n_words + 1))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _build_lookups(model: KatzModel) -> _Lookups:
    common = model.common.value
    contexts = model.terms.where("key >= 0").toArrow().sort_by("key")
    shard_sizes = (
        model.ngrams.where("n = 2")
        .groupBy("shard")
        .agg(F.sum("count").alias("tokens"))
        .toArrow()
    )
    n_replicas = np.ones(common.n_shards, np.int64)
    n_replicas[shard_sizes["shard"].to_numpy()] = np.ceil(
        shard_sizes["tokens"].to_numpy() / (2 * common.n_tokens / common.n_shards)
    )
    return _Lookups(
        discounts=model.discounts,
        log_probabilities=np.log10(
            _apply_discounts(common.counts, model.discounts[1]) / model.word_total
        ),
        log_counts=np.log10(common.counts + 1),
        log_totals=contexts["log_total"].to_numpy(),
        log_backoffs=contexts["log_backoff"].to_numpy(),
        end_id=common.ids(word_hashes(pa.array([""])))[0],
        first_desks=lengths_to_offsets(n_replicas),
    )


def _apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts * np.take(discounts, counts, mode="clip")


def _emit_counts(
    batches: Iterator[pa.RecordBatch], lookups: Broadcast
) -> Iterator[pa.RecordBatch]:
    replica_starts = lookups.value.first_desks
    for batch in batches:
        shards, *columns = (column.to_numpy() for column in batch.columns)
        offsets = run_offsets(shards)
        payloads = pack([(column, offsets) for column in columns])
        for i, shard in enumerate(shards[offsets[:-1]]):
            for replica in range(replica_starts[shard], replica_starts[shard + 1]):
                yield pa.record_batch(
                    {
                        "desk": [replica],
                        "is_text": [False],
                        "parcel": payloads.take([i]),
                    }
                )


def _emit_tokens(
    batches: Iterator[pa.RecordBatch], order: int, common: Broadcast, lookups: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield per-replica payloads of document keys and their token counts, followed by those tokens' n-grams."""
    replica_starts = lookups.value.first_desks
    for batch in text_slices(batches):
        tokens, ids, text_hashes = (
            tokenize_texts(batch["text"]),
            batch["id"].to_numpy(),
            batch["text_hash"].to_numpy(),
        )
        columns, doc_indices = (
            ngram_columns(tokens, order, common.value),
            tokens.owners(),
        )
        shards = common.value.shards(columns[1], columns[0])
        replicas = replica_starts[shards] + (ids ^ text_hashes)[doc_indices] % (
            replica_starts[1:][shards] - replica_starts[shards]
        )
        replica_order = np.argsort(
            replicas.astype(np.min_scalar_type(replica_starts[-1])), kind="stable"
        )
        replicas = replicas[replica_order]
        doc_indices = doc_indices[replica_order]
        offsets, doc_offsets = run_offsets(replicas), run_offsets(replicas, doc_indices)
        header_docs, header_offsets = doc_indices[
            doc_offsets[:-1]
        ], doc_offsets.searchsorted(offsets)
        header_columns = [
            (column, header_offsets)
            for column in (
                ids[header_docs],
                text_hashes[header_docs],
                np.diff(doc_offsets),
            )
        ]
        payloads = pack(
            [*header_columns, *((column[replica_order], offsets) for column in columns)]
        )
        yield pa.record_batch(
            {
                "desk": replicas[offsets[:-1]],
                "is_text": np.ones(len(payloads), bool),
                "parcel": payloads,
            }
        )


def _score_shard_replicas(
    batches: Iterator[pa.RecordBatch], lookups: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Load one shard replica's counts into memory at a time, then stream and score its tokens."""
    for _, replica_batches in groupby(
        _slice_by_replica_and_kind(batches), key=lambda batch: batch["desk"][0].as_py()
    ):
        ngram_counts = pd.Series([], index=pd.Index([], np.int64), dtype=np.int64)
        for is_text, slices in groupby(
            replica_batches, key=lambda batch: batch["is_text"][0].as_py()
        ):
            if is_text:
                yield from (
                    _compute_partial_scores(
                        batch["parcel"], ngram_counts, lookups.value
                    )
                    for batch in slices
                )
            else:
                contexts, words, counts = unpack(
                    pa.concat_arrays([batch["parcel"] for batch in slices])
                )
                ngram_counts = pd.Series(counts, index=ngram_keys([contexts, words]))
                ngram_counts = (
                    ngram_counts
                    if ngram_counts.index.is_unique
                    else ngram_counts.groupby(level=0).min()
                )


def _slice_by_replica_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = run_offsets(
            batch["desk"].to_numpy(), batch["is_text"].to_numpy(zero_copy_only=False)
        )
        for start, end in pairwise(offsets):
            group = batch.slice(start, end - start)
            yield from slice_by_bytes(group, payload_sizes(group["parcel"]))


def _compute_partial_scores(
    payloads: pa.Array, ngram_counts: pd.Series, lookups: _Lookups
) -> pa.RecordBatch:
    ids, text_hashes, lengths, words, *history = unpack(payloads)
    deferred_lookups = []

    def defer_lookups(
        positions: np.ndarray, keys: np.ndarray, lookup_type: int
    ) -> None:
        uncommon = np.flatnonzero(keys < 0)
        deferred_lookups.append(
            (
                positions[uncommon],
                keys[uncommon],
                np.full(len(uncommon), lookup_type, np.int8),
            )
        )

    def compute_log_probs(positions: np.ndarray, n: int) -> np.ndarray:
        """Score the tokens at `positions` by recursive Katz backoff from order `n`, excluding deferred terms."""
        word = words[positions]
        if n == 1:
            defer_lookups(positions, word, PROBABILITY)
            return lookup_common_values(lookups.log_probabilities, word)
        context = ngram_keys([column[positions] for column in history[: n - 1]])
        indices = ngram_counts.index.get_indexer(ngram_keys([context, word]))
        hit = np.flatnonzero(indices >= 0)
        miss = np.flatnonzero(indices < 0)
        result = np.empty(len(positions))
        discounted_counts = _apply_discounts(
            ngram_counts.to_numpy()[indices[hit]], lookups.discounts[n]
        )
        result[hit] = np.log10(discounted_counts) - lookup_common_values(
            lookups.log_totals, context[hit]
        )
        result[miss] = lookup_common_values(
            lookups.log_backoffs, context[miss]
        ) + compute_log_probs(positions[miss], n - 1)
        defer_lookups(positions[hit], word[hit], COUNT)
        defer_lookups(positions[hit], context[hit], TOTAL)
        defer_lookups(positions[miss], context[miss], BACKOFF)
        return result

    token_metrics = {
        "n_ends": words == lookups.end_id,
        "n_tokens": np.ones(len(words)),
        "n_known": words >= 0,
        "log_counts": lookup_common_values(lookups.log_counts, words),
        "score": compute_log_probs(np.arange(len(words)), len(history) + 1),
    }
    offsets = lengths_to_offsets(lengths)
    sums = {
        name: np.add.reduceat(values, offsets[:-1], dtype=float)
        for name, values in token_metrics.items()
    }
    positions, keys, lookup_types = map(np.concatenate, zip(*deferred_lookups))
    token_order = np.argsort(positions, kind="stable")
    entries = pa.record_batch(
        {"key": keys[token_order], "reason": lookup_types[token_order]}
    ).to_struct_array()
    deferred_by_document = pa.ListArray.from_arrays(
        positions[token_order].searchsorted(offsets), entries
    )
    return pa.record_batch(
        {"id": ids, "text_hash": text_hashes, **sums, "owed": deferred_by_document}
    )

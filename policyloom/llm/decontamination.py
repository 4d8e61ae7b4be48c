"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum of every w consecutive k-gram hashes as a fingerprint. Two texts that share w + k - 1
consecutive words share all w hashes and select the same one, so no passage of that length is missed. The two sides are
joined on fingerprint, and each match is expanded to its w candidate passages, which are then compared in full.

Neither side is assumed to be small. The only broadcast is a fixed-size Bloom filter, which drops most non-matching
document fingerprints before the shuffle. Documents are joined to distinct fingerprints and passages, never to
individual items, so an instruction prefix shared by thousands of items costs no more than any other passage.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.llm.corpus import DOCUMENT_KEY_TYPE, document_key, staging
from policyloom.llm.expressions import positions_to_spans
from policyloom.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    text_slices,
)
from policyloom.operators.joins import skew_join, lookup

# Number of 64-bit blocks in the Bloom filter (8 MB). Each fingerprint sets two bits in one block.
BLOOM_FILTER_BLOCKS = 1 << 20

Fingerprints = tuple[np.ndarray, np.ndarray]

_FINGERPRINTS_TYPE = "array<struct<fingerprint: bigint, position: int, before: array<string>, onward: array<string>>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Find overlap between `documents` (doc_id, text) and `benchmark` (item_id, text).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lower-cased. A word is a hit if it is part
    of `window` consecutive words that also occur in an item, or part of a full match of a shorter item.
    Fingerprints cover `gram` words; this only affects performance.

    Returns `document`, doc_id, n_words, n_hit, the merged `spans` of hits (zero-based, end-exclusive), the matching
    `item_ids` as sorted strings, and `contaminated`: true if there are hits and they cover at least `min_percent`
    percent of the words. Null and empty texts have no words on either side. Items with a null id produce hits but
    are omitted from `item_ids`, and duplicate items are listed once. Duplicate documents are all returned. An empty
    corpus yields no rows, an empty benchmark yields no hits, and other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    spark = documents.sparkSession
    with staging(spark) as workspace:
        winnowed_items = benchmark.select(
            F.col("item_id").cast("string"), "text"
        ).mapInArrow(
            partial(_winnow_items, window=window, gram=gram),
            f"item_id string, needed bigint, fingerprints {_FINGERPRINTS_TYPE}",
        )
        item_passages = _expand_to_passages(
            winnowed_items.select("item_id", "needed", F.inline("fingerprints")),
            window,
            gram,
        )
        items = workspace.stage(
            item_passages.select(
                "item_id", "needed", "fingerprint", "passage"
            ).distinct()
        )
        schemes = {
            _get_winnowing_params(length, window, gram)
            for (length,) in items.select("needed").distinct().collect()
        }
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(items))
        winnowed_docs = workspace.stage(
            documents.select(document_key(), "text").mapInArrow(
                partial(
                    _winnow_documents,
                    schemes=sorted(schemes),
                    window=window,
                    known=bloom_filter,
                ),
                f"document {DOCUMENT_KEY_TYPE}, n_words bigint, fingerprints {_FINGERPRINTS_TYPE}",
            )
        )
        doc_fingerprints = winnowed_docs.select("document", F.inline("fingerprints"))
        matched = lookup(
            doc_fingerprints,
            items.select("fingerprint", "needed"),
            "fingerprint",
            "inner",
        )
        passages = _deduplicate_passages(items)
        hits = workspace.stage(
            _aggregate_hits_by_document(
                skew_join(
                    _expand_to_passages(matched, window, gram),
                    passages,
                    "passage",
                    "inner",
                )
            )
        )
        flagged_docs = workspace.result(
            _flag_contaminated(winnowed_docs, hits, min_percent)
        )
        item_lists = workspace.result(
            _collect_item_lists(hits, skew_join(items, passages, "passage", "inner"))
        )
    unmatched_docs = flagged_docs.filter("n_hit = 0").withColumn(
        "item_ids", F.array().cast("array<string>")
    )
    result = unmatched_docs.unionByName(
        skew_join(flagged_docs, item_lists, "item_list", "inner")
    )
    return result.select(
        "document", "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def _expand_to_passages(fingerprints: DataFrame, window: int, gram: int) -> DataFrame:
    """Explode each fingerprint into one row per candidate `passage` of `needed` words, with its `start` position."""
    max_words_before = f"least(size(before), if(needed = {window}, {window - gram}, 0))"
    words = "slice(before, size(before) - lead + 1, lead), slice(onward, 1, int(needed) - lead)"
    return (
        fingerprints.selectExpr(
            "*", f"explode(sequence(0, {max_words_before})) AS lead"
        )
        .filter("lead + size(onward) >= needed")
        .selectExpr(
            "*", "position - lead AS start", f"concat_ws(' ', {words}) AS passage"
        )
    )


def _deduplicate_passages(items: DataFrame) -> DataFrame:
    """Return distinct benchmark passages with `holders`, a 128-bit hash of the set of items containing each one."""
    item_set_hash = F.expr(
        "struct(bit_xor(xxhash64(0, item_id)) AS high, bit_xor(xxhash64(1, item_id)) AS low) AS holders"
    )
    return (
        items.select("passage", "item_id")
        .distinct()
        .groupBy("passage")
        .agg(item_set_hash)
    )


def _aggregate_hits_by_document(matches: DataFrame) -> DataFrame:
    """Collect each document's hit `positions` and passage `holders`, and hash the holders into the `item_list` key."""
    return (
        matches.selectExpr(
            "document",
            "holders",
            "explode(sequence(start, start + int(needed) - 1)) AS hit",
        )
        .groupBy("document")
        .agg(
            F.collect_set("hit").alias("positions"),
            F.sort_array(F.collect_set("holders")).alias("holders"),
        )
        .selectExpr(
            "*",
            "struct(xxhash64(0, holders) AS high, xxhash64(1, holders) AS low) AS item_list",
        )
    )


def _collect_item_lists(hits: DataFrame, item_passages: DataFrame) -> DataFrame:
    """Collect `item_ids` once per `item_list` key, regardless of how many documents share it."""
    item_sets = hits.select(
        "item_list", F.explode("holders").alias("holders")
    ).distinct()
    members = lookup(
        item_sets, item_passages.select("holders", "item_id"), "holders", "inner"
    )
    return members.groupBy("item_list").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _flag_contaminated(
    winnowed_docs: DataFrame, hits: DataFrame, min_percent: int
) -> DataFrame:
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    n_hit = F.size(positions).cast("long").alias("n_hit")
    spans = positions_to_spans(positions).alias("spans")
    return (
        skew_join(winnowed_docs, hits, "document")
        .select("document", "document.doc_id", "n_words", n_hit, spans, "item_list")
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _get_winnowing_params(match_length: int, window: int, gram: int) -> tuple[int, int]:
    """Return (k, w) that detect every match of `match_length` words. Items shorter than `window` keep all k-grams."""
    return (
        (gram, window - gram + 1)
        if match_length == window
        else (min(match_length, gram), 1)
    )


def winnow(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, k: int, w: int
) -> Fingerprints:
    """Return fingerprint positions and hashes for the texts at offsets `starts` in the word `hashes` array."""
    kgram_hashes = ngram_hashes(hashes, k)
    window_starts = concat_ranges(starts, np.maximum(lengths - (w + k - 2), 0))
    is_selected = np.zeros(len(kgram_hashes), bool)
    if len(window_starts):
        is_selected[
            window_starts
            + sliding_window_view(kgram_hashes, w).argmin(axis=1)[window_starts]
        ] = True
    return np.flatnonzero(is_selected), kgram_hashes[is_selected]


def _winnow_items(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC_TABLE)
        hashes, match_lengths = words.hashes(), words.lengths().clip(1, window)
        fingerprint_groups = [
            winnow(
                hashes,
                words.offsets[:-1],
                words.lengths() * (match_lengths == length),
                *_get_winnowing_params(length, window, gram),
            )
            for length in set(match_lengths.tolist())
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "needed": match_lengths,
                "fingerprints": _attach_context(words, fingerprint_groups, window),
            }
        )


def _winnow_documents(
    batches: Iterator[pa.RecordBatch],
    schemes: Sequence[tuple[int, int]],
    window: int,
    known: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        fingerprint_groups = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for k, w in schemes:
            positions, fingerprints = winnow(
                hashes, words.offsets[:-1], words.lengths(), k, w
            )
            blocks = known.value[(fingerprints >> 12) % BLOOM_FILTER_BLOCKS]
            may_match = (blocks >> (fingerprints & 63)) & (
                blocks >> (fingerprints >> 6 & 63)
            ) & 1 == 1
            fingerprint_groups.append((positions[may_match], fingerprints[may_match]))
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_words": words.lengths(),
                "fingerprints": _attach_context(words, fingerprint_groups, window),
            }
        )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    bit_mask = "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63))"
    block = F.expr(
        f"shiftrightunsigned(fingerprint, 12) % {BLOOM_FILTER_BLOCKS} AS block"
    )
    nonzero_blocks = (
        items.groupBy(block).agg(F.expr(f"bit_or({bit_mask}) AS bits")).toArrow()
    )
    blocks = np.zeros(BLOOM_FILTER_BLOCKS, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _attach_context(
    words: Words, fingerprint_groups: Sequence[Fingerprints], window: int
) -> pa.Array:
    """Return each text's fingerprints with enough context words on both sides to cover any window containing them."""
    positions, fingerprints = map(np.concatenate, zip(*fingerprint_groups))
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    fingerprints = fingerprints[order]
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    relative_positions = positions - words.offsets[text_indices]

    def slice_words(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        codes = words.codes[concat_ranges(starts, lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), words.vocabulary.take(codes)
        )

    n_before = np.minimum(relative_positions, window - 1)
    fields = {
        "fingerprint": fingerprints.view(np.int64),
        "position": relative_positions.astype(np.int32),
        "before": slice_words(positions - n_before, n_before),
        "onward": slice_words(
            positions, np.minimum(words.offsets[text_indices + 1] - positions, window)
        ),
    }
    return pa.ListArray.from_arrays(
        positions.searchsorted(words.offsets), pa.record_batch(fields).to_struct_array()
    )

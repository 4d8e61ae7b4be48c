"""Cluster near-duplicate documents using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Pairs are never materialized, so a cluster of a million near duplicates does not produce half a trillion rows.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node that shares an LSH bucket is assigned a centre: the most connected node in its buckets. Nodes with the
   same centre are compared in bounded blocks, with the centre replicated to each. This finds most edges in linear time.
3. A bucket stays open if it has nodes that have been neither compared nor linked. Nodes with too many unique
   shingles to match any other member are pruned. All remaining pairs are compared block against block, except
   those within the bucket's largest cluster. No candidate is dropped, regardless of bucket size.
4. The edges, at most one per node and block, are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    prefilter_documents,
    staging,
)
from policyloom.llm.odd_sketches import (
    SimilarityRule,
    band_keys,
    min_hashes,
    odd_sketches,
)
from policyloom.llm.words import lengths_to_offsets, text_slices
from policyloom.operators.components import connected_components
from policyloom.operators.joins import skew_join
from policyloom.sources.scratch import Workspace

# A block holds about `block_size` nodes. Each node is weighted as one extra node per this many shingles.
SHINGLES_PER_NODE = 4096

_SIGNATURE_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"


def near_duplicates(
    documents: DataFrame, *, percent: int = 80, width: int = 5, block_size: int = 512
) -> DataFrame:
    """Transitively cluster (doc_id, text) rows whose shingle sets have a Jaccard similarity of at least `percent`.

    Shingles are `width` words, split on ASCII whitespace with A-Z lowercased, and compared by 64-bit hash; a
    shorter text is a single shingle. Every match is verified exactly, and a pair exactly at the threshold is
    missed about once in a million times. `block_size` affects only performance.

    Returns `document`, doc_id, n_shingles, `component_id` (the cluster's lowest doc_id), and `kept`, which flags
    one document with that id per cluster. Null texts and texts with no words match nothing and are kept. Null ids
    sort last, and different texts with the same id are ordered by their hash. Duplicate rows are all returned
    with the same result, empty input returns no rows, and other columns are ignored.
    """
    rule = SimilarityRule(percent, width)
    texts = documents.select(document_key(), "text")
    with staging(documents.sparkSession) as workspace:
        signatures = workspace.stage(
            texts.mapInArrow(partial(_compute_signatures, rule=rule), _SIGNATURE_SCHEMA)
        )
        nodes = workspace.stage(_deduplicate_shingle_sets(signatures))
        members = workspace.stage(_find_shared_buckets(nodes))
        centres = workspace.stage(_select_centres(members).join(nodes, "node"))
        candidate_texts = prefilter_documents(
            documents, centres.select("earliest.document")
        ).select(document_key(), "text")
        with_texts = centres.join(
            candidate_texts, F.col("earliest.document") == candidate_texts["document"]
        )
        candidates = workspace.stage(_with_shingles(with_texts, rule))
        first_pass = workspace.stage(
            _compare_tiles(_build_centre_tiles(candidates, block_size), rule).filter(
                "NOT is_guest"
            )
        )
        second_pass = workspace.stage(
            _compare_tiles(
                _build_pending_tiles(
                    members, first_pass, candidates, rule, block_size, workspace
                ),
                rule,
            )
        )
        edges = first_pass.unionByName(second_pass).selectExpr(
            "node AS source", "label AS target"
        )
        return workspace.result(
            _label_duplicates(signatures, nodes, connected_components(edges, workspace))
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    num_bands, rows_per_band = rule.banding()
    for batch in text_slices(batches):
        shingle_sets = list(rule.shingle_sets(batch["text"]))
        signatures = np.stack([min_hashes(shingles) for shingles in shingle_sets])
        keys = band_keys(signatures, num_bands, rows_per_band).view(np.int64)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.full(len(shingle_sets), num_bands)),
                    keys.ravel(),
                ),
                "sketch": [sketch.tobytes() for sketch in odd_sketches(signatures)],
            }
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per shingle set with its earliest document. Node ids are stable only once materialized."""
    earliest = F.min(
        F.expr("struct(document.doc_id IS NULL AS is_unnamed, document)")
    ).alias("earliest")
    shared_columns = (
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(earliest, *shared_columns)
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return skew_join(members, bucket_sizes, "bucket", "inner")


def _select_centres(members: DataFrame) -> DataFrame:
    """Select each node's centre: the member of its buckets with the largest total bucket size."""
    connectivity = F.struct(F.sum("size").alias("mates"), "node").alias("standing")
    scored_nodes = members.groupBy("node").agg(
        connectivity, F.collect_list("bucket").alias("buckets")
    )
    by_bucket = scored_nodes.select(
        "standing", F.explode("buckets").alias("bucket")
    ).groupBy("bucket")
    with_leaders = skew_join(
        members, by_bucket.agg(F.max("standing").alias("leader")), "bucket", "inner"
    )
    return with_leaders.groupBy("node").agg(F.max("leader")["node"].alias("centre"))


def _with_shingles(with_texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingle_sets = pa.array(
                [shingles.tobytes() for shingles in rule.shingle_sets(batch["text"])]
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    nodes = with_texts.select(
        "node", "centre", "n_shingles", "bands", "sketch", "text"
    ).dropDuplicates(["node"])
    return nodes.mapInArrow(
        add_shingle_sets,
        f"{nodes.drop('text').schema.toNullable().toDDL()}, shingles binary",
    )


def _assign_blocks(nodes: DataFrame, group_key: Column, block_size: int) -> DataFrame:
    """Hash-partition the nodes of each group into `n_blocks` blocks and add each node's `block` id."""
    nodes = nodes.withColumn("group", group_key)
    total_weight = F.sum(1 + F.col("n_shingles") / SHINGLES_PER_NODE)
    block_counts = nodes.groupBy("group").agg(
        F.ceil(total_weight / block_size).alias("n_blocks")
    )
    with_block_counts = skew_join(nodes, block_counts, "group", "inner")
    return with_block_counts.withColumn(
        "block", F.xxhash64("group", F.pmod(F.xxhash64("node"), "n_blocks"))
    )


def _build_centre_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    with_blocks = _assign_blocks(
        candidates.select("node", "centre", "n_shingles"), F.col("centre"), block_size
    )
    tile_members = with_blocks.selectExpr(
        "block AS tile", "stack(2, node, false, centre, true) AS (node, is_guest)"
    )
    tile_members = tile_members.groupBy("tile", "node").agg(
        F.min("is_guest").alias("is_guest")
    )
    return tile_members.join(candidates, "node").withColumns(
        {"label": F.col("node"), "leads": F.expr("node = centre")}
    )


def _build_pending_tiles(
    members: DataFrame,
    first_pass: DataFrame,
    candidates: DataFrame,
    rule: SimilarityRule,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the nodes still to be compared, once per `tile` (a pair of blocks that share an open bucket)."""
    labelled = members.join(first_pass, "node")
    is_open = F.expr("min(tile) <> max(tile) AND min(label) <> max(label)").alias(
        "is_open"
    )
    open_buckets = labelled.groupBy("bucket").agg(is_open).filter("is_open")
    pending = workspace.stage(
        skew_join(labelled, open_buckets, "bucket", "left_semi").select(
            "bucket", "node", "label"
        )
    )
    pending = workspace.stage(
        _filter_by_size_bounds(
            workspace.stage(_with_max_match_size(pending, candidates, rule))
        )
    )

    cluster_sizes = pending.groupBy("bucket", "label").count()
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    flagged_nodes = (
        skew_join(pending, largest_clusters, "bucket", "inner")
        .groupBy("node", "label", "centre", "n_shingles")
        .agg(
            F.expr("bool_or(label <> largest) AS is_outside"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    with_blocks = workspace.stage(
        _assign_blocks(flagged_nodes, F.xxhash64("centre", "is_outside"), block_size)
    )
    with_blocks = with_blocks.withColumn("bucket", F.explode("buckets"))

    # Pair nodes outside the largest cluster with every block in their bucket, and the rest only with outside blocks.
    match_flags = F.explode(
        F.when(F.col("is_outside"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    target_blocks = with_blocks.select(
        "bucket", F.col("block").alias("host"), match_flags.alias("is_outside")
    ).distinct()
    tile = F.xxhash64(F.least("block", "host"), F.greatest("block", "host")).alias(
        "tile"
    )
    tile_members = (
        skew_join(with_blocks, target_blocks, ["bucket", "is_outside"], "inner")
        .select("node", "label", tile)
        .distinct()
    )
    return tile_members.join(candidates, "node").withColumns(
        {"is_guest": F.lit(False), "leads": F.expr("label = centre")}
    )


def _with_max_match_size(
    pending: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Add `reach`: the maximum set size a node can match, given the shingles it shares with no other pending node."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
            yield pa.record_batch(
                {
                    "node": np.repeat(batch["node"], batch["n_shingles"]),
                    "shingle": shingles,
                }
            )

    pending_candidates = candidates.join(pending.select("node").distinct(), "node")
    unique_counts = (
        pending_candidates.select("node", "n_shingles", "shingles")
        .mapInArrow(explode_shingles, "node bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    sizes = candidates.select("node", "centre", "n_shingles").join(
        unique_counts, "node", "left"
    )
    max_size_expr = f"(n_shingles - coalesce(n_own, 0)) * {100 + rule.percent} DIV {rule.percent} - n_shingles"
    eligible = sizes.withColumn("reach", F.expr(max_size_expr)).filter(
        f"100 * reach >= {rule.percent} * n_shingles"
    )
    return pending.join(eligible.drop("n_own"), "node")


def _filter_by_size_bounds(pending: DataFrame) -> DataFrame:
    bounds = pending.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")
    )
    with_bounds = skew_join(pending, bounds, "bucket", "inner")
    return with_bounds.filter("reach >= smallest AND n_shingles <= furthest").drop(
        "smallest", "furthest"
    )


def _compare_tiles(tile_members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compare the nodes within each tile and return their updated labels. A centre's label takes precedence."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("is_guest", "descending"), ("leads", "descending"), ("node", "ascending")]
        )
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint64
        ).reshape(len(tile), -1)
        shingle_sets = [
            np.frombuffer(raw, np.uint64) for raw in tile["shingles"].to_pylist()
        ]
        labels = rule.merged_labels(
            tile["label"].to_numpy(), bands, sketches, shingle_sets
        )
        return tile.select(["tile", "node", "is_guest"]).append_column(
            "label", [labels]
        )

    tiles = tile_members.select(
        "tile", "node", "label", "is_guest", "leads", "bands", "sketch", "shingles"
    ).groupBy("tile")
    return tiles.applyInArrow(
        compare_tile, "tile bigint, node bigint, is_guest boolean, label bigint"
    )


def _label_duplicates(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    with_components = nodes.select("node", "digest", "earliest").join(
        components.toDF("node", "component"), "node", "left"
    )
    canonical_docs = with_components.groupBy("component").agg(
        F.min("earliest").alias("head")
    )
    canonical_by_digest = skew_join(
        with_components, canonical_docs, "component"
    ).selectExpr("digest", "coalesce(head, earliest).document AS head")
    return skew_join(signatures, canonical_by_digest, "digest").selectExpr(
        "document",
        "document.doc_id",
        "n_shingles",
        "coalesce(head, document).doc_id AS component_id",
        "coalesce(head, document) = document AS kept",
    )

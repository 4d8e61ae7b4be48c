"""Strongly connected components: maximal sets of mutually reachable vertices.

Vertices in the same component have the same ancestors and descendants. The graph can therefore be partitioned,
without splitting a component, by each vertex's minimum ancestor and minimum descendant under a random ordering.
Where the two are equal, the vertex belongs to that ancestor's component. The remaining graph is partitioned
again with a new ordering until no edges are left.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.operators.components import relabel_by_min_vertex, with_endpoint_labels
from policyloom.operators.graph_slices import slice_ancestors
from policyloom.operators.joins import semi_join, skew_join, union_all
from policyloom.sources.scratch import Workspace, materialise


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components of a directed graph with string `source` and `target` columns.

    Returns `vertex`, `component` (its minimum vertex) and `size` for components with at least two vertices.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = edges.select("source", "target").where("source <> target").distinct()
        edges = workspace.stage(_prune_dead_ends(edges))
        component_dfs = []
        while not component_dfs or not edges.isEmpty():
            labels = _propagate_min_labels(edges, len(component_dfs), workspace)
            component_dfs.append(
                labels.where("ancestor = descendant").selectExpr(
                    "vertex", "ancestor AS component"
                )
            )
            subgraphs = labels.where("ancestor <> descendant").selectExpr(
                "vertex", "xxhash64(ancestor, descendant)"
            )
            remaining = (
                with_endpoint_labels(edges, subgraphs)
                .where("source_label = target_label")
                .select("source", "target")
            )
            edges = workspace.stage(_prune_dead_ends(remaining))
        return materialise(
            relabel_by_min_vertex(union_all(component_dfs)).where("size > 1")
        )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose target has no outgoing edge, as they cannot be in a cycle."""
    edges_with_predecessor = semi_join(edges, edges.selectExpr("target AS source"))
    return semi_join(edges_with_predecessor, edges.selectExpr("source AS target"))


def _propagate_min_labels(
    edges: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Return each vertex's lowest-hash `ancestor` and `descendant`, counting the vertex itself as both.

    Each iteration propagates labels in both directions. A vertex receives labels from its neighbours and from
    its current label's vertex (pointer jumping), which shortcuts long paths. Each task also propagates labels
    as far as possible within its own slice of the edges.
    """
    stack_expr = "stack(2, true, source, target, false, target, source) AS (is_forward, source, target)"
    bidirectional_edges = edges.selectExpr(stack_expr)
    labelled_edges = bidirectional_edges.withColumn("label", F.col("source"))
    previous_labels = []
    while True:
        candidate_labels = labelled_edges.hint("rebalance", "source").mapInPandas(
            partial(slice_ancestors, seed=seed),
            "is_forward boolean, vertex string, label string, draw bigint",
        )
        labels = workspace.stage(
            union_all(
                [candidate_labels.withColumn("is_new", F.lit(True)), *previous_labels]
            )
            .groupBy("is_forward", "vertex")
            .agg(F.expr("min(struct(draw, label, is_new)) AS best"))
            .select("is_forward", "vertex", "best.*")
        )
        if previous_labels and labels.where("is_new").isEmpty():
            return labels.groupBy("vertex").agg(
                F.expr("max(if(is_forward, label, NULL)) AS ancestor"),
                F.expr("max(if(is_forward, NULL, label)) AS descendant"),
            )
        shortcut_edges = labels.selectExpr(
            "is_forward", "label AS source", "vertex AS target"
        )
        source_labels = labels.selectExpr("is_forward", "vertex AS source", "label")
        labelled_edges = skew_join(
            union_all([bidirectional_edges, shortcut_edges]),
            source_labels,
            ["is_forward", "source"],
        )
        previous_labels = [labels.withColumn("is_new", F.lit(False))]

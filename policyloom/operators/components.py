"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Each iteration maps every vertex to a root (`leader`), rewrites the edges between roots, and drops
completed components, so the iteration count is logarithmic in the size of the largest component. Each task
also resolves all paths within its own slice of the edges, which saves many iterations.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.operators.graph_slices import slice_leaders
from policyloom.operators.joins import skew_join, filter_not_null
from policyloom.sources.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Find the connected components of an undirected graph with string or integer `source` and `target` columns.

    Returns `vertex` and `component`, staged in `workspace`, for every vertex that has a neighbour. The label is
    an arbitrary vertex of the component; use `relabel_by_min_vertex` for a deterministic label.
    """
    edges = workspace.stage(
        edges.select("source", "target").where("source <> target").distinct()
    )
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        root_mappings.append(
            workspace.stage(_find_local_roots(edges, seed=len(root_mappings)))
        )
        edges = workspace.stage(_contract_edges(edges, root_mappings[-1]))
    labels = root_mappings.pop()
    for roots in reversed(root_mappings):
        joined = skew_join(roots, labels.toDF("leader", "final_leader"), "leader")
        labels = joined.selectExpr("vertex", "coalesce(final_leader, leader) AS leader")
    return (workspace.stage(labels) if root_mappings else labels).toDF(
        "vertex", "component"
    )


def relabel_by_min_vertex(labels: DataFrame) -> DataFrame:
    """Relabel each `component` with its minimum `vertex` and add its `size`."""
    component_stats = labels.groupBy("component").agg(
        F.min("vertex").alias("lowest"), F.count("*").alias("size")
    )
    return skew_join(labels, component_stats, "component").selectExpr(
        "vertex", "lowest AS component", "size"
    )


def build_star_edges(
    members: DataFrame, group_col: str, member_col: str, max_members: int | None = None
) -> DataFrame:
    """Connect each group's members to its minimum member, producing n - 1 edges instead of O(n^2) pairs.

    Groups with more than `max_members` rows are skipped.
    """
    members = filter_not_null(members, group_col, member_col)
    hubs = (
        members.groupBy(group_col)
        .agg(F.min(member_col).alias("target"), F.count("*").alias("size"))
        .where("size > 1")
    )
    if max_members is not None:
        hubs = hubs.where(f"size <= {max_members}")
    members_with_hub = skew_join(members, hubs, group_col, "inner")
    return members_with_hub.selectExpr(f"{member_col} AS source", "target").where(
        "source <> target"
    )


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `source_label` and `target_label` from a (vertex, label) table, dropping edges with an unlabelled endpoint."""
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint, "inner"
        )
    return edges


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-hash vertex it is connected to within a slice.

    The rebalance hint co-locates a vertex's edges, but splits skewed partitions and coalesces small ones.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    vertex_type = edges.schema["source"].dataType.simpleString()
    return (
        bidirectional_edges.hint("rebalance", "source")
        .mapInPandas(
            partial(slice_leaders, seed=seed),
            f"vertex {vertex_type}, leader {vertex_type}, draw bigint",
        )
        .groupBy("vertex")
        .agg(F.min_by("leader", "draw").alias("leader"))
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        with_endpoint_labels(edges, roots)
        .where("source_label <> target_label")
        .selectExpr(
            "least(source_label, target_label) AS source",
            "greatest(source_label, target_label) AS target",
        )
        .distinct()
    )

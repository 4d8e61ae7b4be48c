"""Test the graph operators against brute-force results, forcing even these small graphs across multiple partitions."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from policyloom.operators.components import (
    connected_components,
    relabel_by_min_vertex,
    build_star_edges,
)
from policyloom.operators.cycles import strongly_connected_components
from tests.support import to_multiset

EDGE_SCHEMA = "source string, target string"


def compute_reachability(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    reachable = {}
    for start in {vertex for edge in edges for vertex in edge}:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := set().union(*(neighbours[vertex] for vertex in frontier))
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


def make_random_edges(prefix, num_vertices, num_edges):
    rng = Random(4)
    return [
        (
            f"{prefix}{rng.randrange(num_vertices)}",
            f"{prefix}{rng.randrange(num_vertices)}",
        )
        for _ in range(num_edges)
    ]


def make_chain_edges(prefix, length):
    return list(pairwise(f"{prefix}{i:04d}" for i in range(length)))


def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, workspace
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    edges = (
        make_chain_edges("c", 400)
        + [("hub", f"h{i}") for i in range(300)]
        + make_random_edges("é", 300, 200)
    )
    edges = [(source, target) for source, target in edges if source != target]
    reachable = compute_reachability(
        edges + [(target, source) for source, target in edges]
    )
    edges_df = spark.createDataFrame([*edges, ("x", "x"), ("y", None)], EDGE_SCHEMA)
    components_df = relabel_by_min_vertex(connected_components(edges_df, workspace))
    assert to_multiset(components_df) == to_multiset(
        (vertex, min(members), len(members)) for vertex, members in reachable.items()
    )


def test_connected_components_supports_bigint_vertices(spark, workspace):
    large_id = 2**62 + 1
    edges_df = spark.createDataFrame(
        [(large_id, large_id + 1), (large_id + 1, -5), (7, 8)],
        "source bigint, target bigint",
    )
    components_df = relabel_by_min_vertex(connected_components(edges_df, workspace))
    assert to_multiset(components_df) == to_multiset(
        [(large_id, -5, 3), (large_id + 1, -5, 3), (-5, -5, 3), (7, 7, 2), (8, 7, 2)]
    )


@pytest.mark.parametrize("in_few_tasks", ["true", "false"])
def test_strongly_connected_components_are_independent_of_partitioning(
    spark, configure, in_few_tasks
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": in_few_tasks,
            "spark.sql.shuffle.partitions": "4",
        }
    )
    bridged_cycles = [
        *make_chain_edges("a", 30),
        ("a0029", "a0000"),
        ("a0007", "bridge"),
        ("bridge", "b1"),
        ("b1", "b2"),
        ("b2", "b1"),
    ]
    edges = bridged_cycles + make_random_edges("r", 30, 45) + [("self", "self")]
    reachable = compute_reachability(edges)
    scc_by_vertex = {
        vertex: {target for target in targets if vertex in reachable[target]}
        for vertex, targets in reachable.items()
    }
    components_df = strongly_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert to_multiset(components_df) == to_multiset(
        (vertex, min(scc), len(scc))
        for vertex, scc in scc_by_vertex.items()
        if len(scc) > 1
    )


def test_empty_graph_has_no_components(spark, workspace):
    assert connected_components(
        spark.createDataFrame([], EDGE_SCHEMA), workspace
    ).isEmpty()
    assert strongly_connected_components(
        spark.createDataFrame([], EDGE_SCHEMA)
    ).isEmpty()


def test_star_edges_link_members_to_min_vertex_and_skip_oversized_groups(spark):
    members_df = spark.sql(
        "VALUES (1, 'b'), (1, 'a'), (2, 'c'), (3, 'd'), (3, 'e'), (3, 'f') AS t(id, member)"
    )
    assert to_multiset(build_star_edges(members_df, "id", "member")) == to_multiset(
        [("b", "a"), ("e", "d"), ("f", "d")]
    )
    assert to_multiset(
        build_star_edges(members_df, "id", "member", max_members=2)
    ) == to_multiset([("b", "a")])

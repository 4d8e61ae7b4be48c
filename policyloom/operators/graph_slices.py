"""In-memory graph algorithms that each task runs on a bounded slice of the edges."""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches processed together: two million edges at the default batch size.
BATCHES_PER_SLICE = 200


def slice_leaders(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Map each source vertex to the lowest-hash vertex of its connected component within the slice."""
    for slice_batches in batched(batches, BATCHES_PER_SLICE):
        edges = pd.concat(slice_batches)
        vertices, hashes, (sources, targets) = _index_vertices_by_priority(
            edges[["source", "target"]], seed
        )
        unique_sources = np.unique(sources)
        roots = _find_component_roots(sources, targets, len(vertices))[unique_sources]
        yield pd.DataFrame(
            {
                "vertex": vertices[unique_sources],
                "leader": vertices[roots],
                "draw": hashes[roots],
            }
        )


def slice_ancestors(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Find the lowest-hash ancestor within the slice for each vertex and direction.

    A source vertex's current `label` counts as one of its ancestors.
    """
    for slice_batches in batched(batches, BATCHES_PER_SLICE):
        for is_forward, edges in pd.concat(slice_batches).groupby("is_forward"):
            vertices, hashes, (sources, targets, labels) = _index_vertices_by_priority(
                edges[["source", "target", "label"]], seed
            )
            min_labels = np.arange(len(vertices))
            np.minimum.at(min_labels, sources, labels)
            while (needs_update := min_labels[sources] < min_labels[targets]).any():
                np.minimum.at(
                    min_labels, targets[needs_update], min_labels[sources[needs_update]]
                )
                min_labels = min_labels[min_labels]
            output_columns = {
                "vertex": vertices,
                "label": vertices[min_labels],
                "draw": hashes[min_labels],
            }
            yield pd.DataFrame({"is_forward": is_forward, **output_columns})


def _find_component_roots(
    sources: np.ndarray, targets: np.ndarray, vertex_count: int
) -> np.ndarray:
    """Return the minimum vertex index in each vertex's connected component. Indices are zero-based."""
    roots = np.arange(vertex_count)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots


def _index_vertices_by_priority(
    edges: pd.DataFrame, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vertices sorted by seeded hash, their hashes, and each input column as indices into that order."""
    codes, vertices = pd.factorize(edges.to_numpy().T.ravel())
    hashes = pd.util.hash_array(
        pd.util.hash_array(vertices, categorize=False) + np.uint64(seed)
    ).view(np.int64)
    sort_order = np.argsort(hashes)
    return (
        vertices[sort_order],
        hashes[sort_order],
        np.argsort(sort_order)[codes].reshape(-1, len(edges)),
    )

"""Segment policy owners by their holdings using k-means clustering.

Random initialisation would make the segments depend on how the input is partitioned. Instead, the centroids
are initialised from owner counts on a fixed grid, so the same owners always produce the same segments.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.analytics.facts import distinct_policies, inforce_totals
from policyloom.functions.columns import sum_amount
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise
from policyloom.sources.tables import Table

HOLDING_COLUMNS = ("policy_count", "sum_assured", "premium")

# Grid cell width at the mean, in standard deviations. Cells widen in proportion to their distance from the
# mean, so even the outliers among a trillion owners fall within 60 cells of it.
CELL_WIDTH = 0.25

NUM_INITIALISATIONS = 10
MAX_PASSES = 300
CONVERGENCE_TOLERANCE = 0.005

# Round means to this many decimals to mask floating-point differences caused by Spark's summation order.
DECIMALS = 9


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within `MAX_PASSES` iterations."""


def owner_segments(sources: Sources, model_dir: str, segments: int = 5) -> DataFrame:
    """Return each owner's holdings and `segment_no`, saving the scaling parameters and centroids to `model_dir`."""
    holdings = (
        distinct_policies(sources, "cownnum")
        .join(inforce_totals(sources, "sumins", "instprem", "singp"), "chdrnum", "left")
        .groupBy("cownnum")
        .agg(
            F.count("*").alias("policy_count"),
            sum_amount("sumins").alias("sum_assured"),
            sum_amount(F.expr("nvl(instprem, 0) + nvl(singp, 0)")).alias("premium"),
        )
    )
    model_table = Table(sources.spark, model_dir)
    with Workspace(sources.spark) as workspace:
        owners = workspace.stage(holdings)
        fit_segments(owners, model_table, segments)
        return materialise(assign_segments(owners, model_table))


def fit_segments(owners: DataFrame, model_table: Table, segments: int) -> None:
    """Fit k-means and publish one row per segment.

    Each row holds the segment's `centre`, plus the `mean` and `spread` (standard deviation) used to
    standardise the log-transformed `HOLDING_COLUMNS`.
    """
    stats = owners.agg(
        *(
            F.zeroifnull(agg_fn(col))
            for agg_fn in (F.avg, F.stddev_pop)
            for col in _log_holdings()
        )
    ).first()
    means, stddevs = np.round(stats, DECIMALS).reshape(2, -1).tolist()
    features = _standardised_features(means, stddevs)
    cell = F.array(*(F.round(F.asinh(x) / CELL_WIDTH) for x in features))
    centroids = _run_kmeans(
        owners,
        features,
        _initialise_centroids(*_group_means(owners, features, cell), segments),
        segments,
    )
    model_df = owners.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids.tolist())).alias("segment_no", "centre"),
        F.lit(means).alias("mean"),
        F.lit(stddevs).alias("spread"),
    )
    model_table.publish(model_df, replace=True)


def assign_segments(owners: DataFrame, model_table: Table) -> DataFrame:
    """Add the `segment_no` of the nearest centroid in the saved model."""
    model_rows = sorted(model_table.read().collect())
    centroids = np.array([segment.centre for segment in model_rows])
    return owners.withColumn(
        "segment_no",
        _nearest_centroid(
            _standardised_features(model_rows[0].mean, model_rows[0].spread), centroids
        ),
    )


def _run_kmeans(
    owners: DataFrame, features: list[Column], centroids: np.ndarray, segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm until convergence, reinitialising empty clusters at the farthest owner.

    Returns fewer than `segments` centroids only if the owners have fewer distinct holdings than that.
    """
    for _ in range(MAX_PASSES):
        new_centroids, _sizes = _group_means(
            owners, features, _nearest_centroid(features, centroids)
        )
        if not len(new_centroids):
            return centroids
        if len(new_centroids) < segments:
            nearest_distance = F.array_min(_squared_distances(features, new_centroids))
            max_distance, *farthest_point = owners.agg(
                F.max(F.array(nearest_distance, *features))
            ).first()[0]
            if max_distance > 10.0**-DECIMALS:
                centroids = np.vstack(
                    [new_centroids, np.round(farthest_point, DECIMALS)]
                )
                continue
        if (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() < CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids
    raise ConvergenceError(f"the segments have not settled after {MAX_PASSES} passes")


def _log_holdings() -> list[Column]:
    return [F.log1p(F.greatest(holding, F.lit(0))) for holding in HOLDING_COLUMNS]


def _standardised_features(means: list[float], stddevs: list[float]) -> list[Column]:
    """Return the z-score of each log-transformed holding, or 0 if it has zero variance."""
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, mean, stddev in zip(_log_holdings(), means, stddevs)
    ]


def _squared_distances(features: list[Column], centroids: np.ndarray) -> Column:
    return F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids.tolist()
        )
    )


def _nearest_centroid(features: list[Column], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _group_means(
    owners: DataFrame, features: list[Column], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and owner count for each grid cell or segment."""
    means_df = owners.groupBy(group_key).agg(*map(F.avg, features), F.count("*"))
    stats = np.array([row[1:] for row in sorted(means_df.collect())]).reshape(
        -1, len(features) + 1
    )
    return stats[:, :-1].round(DECIMALS), stats[:, -1]


def _initialise_centroids(
    cells: np.ndarray, weights: np.ndarray, segments: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several seeded k-means++ runs on grid cells weighted by owner count."""
    if len(cells) <= segments:
        return cells if len(cells) else np.zeros((1, len(HOLDING_COLUMNS)))

    def squared_cell_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once(rng: np.random.Generator) -> np.ndarray:
        centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centroids) < segments:
            sampling_weights = weights * squared_cell_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        inertia = np.inf
        while inertia > (
            inertia := weights @ squared_cell_distances(centroids).min(axis=1)
        ):
            membership_weights = (
                np.eye(segments)[squared_cell_distances(centroids).argmin(axis=1)].T
                * weights
            )
            cluster_sizes = membership_weights.sum(axis=1, keepdims=True)
            centroids = np.divide(
                membership_weights @ cells,
                cluster_sizes,
                out=centroids,
                where=cluster_sizes > 0,
            )
        return centroids

    candidates = (
        fit_once(np.random.default_rng(seed)) for seed in range(NUM_INITIALISATIONS)
    )
    return min(
        candidates,
        key=lambda centroids: weights @ squared_cell_distances(centroids).min(axis=1),
    )

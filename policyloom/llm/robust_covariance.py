"""Minimum-covariance-determinant (MCD) estimates for any number of groups at once, in built-in functions.

A concentration step (Rousseeuw and Van Driessen, 1999) replaces an estimate by the mean and covariance of the
rows nearest to it, which lowers the determinant. Here the nearest rows are found without sorting a group: rows
are summed into thin rings by distance, and rings are taken from the inside out, the last one in part.

Tables of vectors have the columns `group` and `vector`. Estimates have `group`, `centre` and `precision`, the
inverse covariance row by row.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyloom.operators.joins import skew_join, union_all
from policyloom.sources.scratch import Workspace

# Vectors are rounded to this grid for fitting. That bounds the state of an exact median and makes sums exact.
GRID_RESOLUTION = 256
BINS_PER_LOG_UNIT = 64
# An estimate has converged when a step lowers the logarithm of its determinant by less than this.
TOLERANCE = 0.01
REWEIGHTING_COVERAGE = 0.975


def fit_mcd(
    vectors: DataFrame,
    floors: Sequence[float],
    support: float,
    min_rows: int,
    space: Workspace,
) -> DataFrame:
    """The reweighted MCD estimate of every group of at least `min_rows`, from the `support` share of its rows.

    `floors` are standard deviations added to each dimension. Without them a value that most rows share, such
    as a count that is usually zero, would make the covariance singular and every other value infinitely far.
    """
    size = len(floors)
    vectors = vectors.withColumn(
        "vector",
        F.array(
            *(
                F.rint(x * GRID_RESOLUTION) / GRID_RESOLUTION
                for x in _array_elements("vector", size)
            )
        ),
    )
    starts = _initial_estimates(vectors, floors).filter(F.col("n_rows") >= min_rows)
    improving = space.stage(starts.withColumn("log_determinant", F.lit(math.inf)))
    steps = []
    while not steps or not improving.isEmpty():
        steps.append(
            space.stage(_run_concentration_step(vectors, improving, floors, support))
        )
        improving = steps[-1].filter(
            F.col("log_determinant") < F.col("previous") - TOLERANCE
        )
    tightest = F.min(F.struct("log_determinant", "centre", "precision")).alias("best")
    best = union_all(steps).groupBy("group").agg(tightest)
    inliers = skew_join(
        vectors, best.select("group", "best.*"), "group", "inner"
    ).filter(squared_distance(size) <= chi_squared_quantile(REWEIGHTING_COVERAGE, size))
    sums = inliers.groupBy("group").agg(*_moment_sums(size))
    return space.stage(
        _estimates_from_moments(
            sums, ["group"], floors, _consistency_factor(REWEIGHTING_COVERAGE, size)
        )
    )


def squared_distance(size: int) -> Column:
    """The squared Mahalanobis distance of a row's `vector` from the estimate joined to it."""
    terms = (
        f"{1 if i == j else 2} * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}]) * precision[{i * size + j}]"
        for i, j in _upper_triangle_indices(size)
    )
    return F.expr(" + ".join(terms))


def chi_squared_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, degrees: int) -> float:
    total = 0.0
    for power in count(degrees / 2):
        term = math.exp(
            power * math.log(value / 2) - value / 2 - math.lgamma(power + 1)
        )
        if power > value / 2 and term < 1e-17:
            return total
        total += term


def _consistency_factor(share: float, size: int) -> float:
    """How much the covariance of a normal distribution exceeds that of its innermost `share`."""
    return share / _chi_squared_cdf(chi_squared_quantile(share, size), size + 2)


def _initial_estimates(vectors: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Two starts for each group: its plain mean and covariance, and a small ball around its median."""
    size = len(floors)
    median = F.array(*map(F.median, _array_elements("vector", size))).alias("median")
    plain = _estimates_from_moments(
        vectors.groupBy("group").agg(median, *_moment_sums(size)),
        ["group", "n", "median"],
        floors,
        1,
    )
    ball = F.lit([(i == j) / floors[i] ** 2 for i, j in product(range(size), repeat=2)])
    starts = F.arrays_zip(
        F.lit(["mean", "median"]),
        F.array("centre", "median"),
        F.array("precision", ball),
    )
    return plain.select(
        "group",
        F.col("n").alias("n_rows"),
        F.inline(starts).alias("start", "centre", "precision"),
    )


def _run_concentration_step(
    vectors: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    size = len(floors)
    keys = ["group", "start", "n_rows", "previous"]
    ring = F.floor(F.log1p(squared_distance(size)) * BINS_PER_LOG_UNIT).alias("ring")
    rings = (
        skew_join(
            vectors,
            estimates.withColumn("previous", F.col("log_determinant")),
            "group",
            "inner",
        )
        .groupBy(*keys, ring)
        .agg(*_moment_sums(size))
    )
    inside = F.sum("n").over(Window.partitionBy(*keys).orderBy("ring")) - F.col("n")
    taken = F.least(
        F.lit(1.0), (F.ceil(F.col("n_rows") * support) - inside) / F.col("n")
    )
    sums = (
        rings.withColumn("taken", taken)
        .filter("taken > 0")
        .groupBy(*keys)
        .agg(
            *(
                F.sum(F.col("taken") * F.col(name)).alias(name)
                for name in _moments(size)
            )
        )
    )
    return _estimates_from_moments(
        sums, keys, floors, _consistency_factor(support, size)
    )


def _estimates_from_moments(
    sums: DataFrame, keys: Sequence[str], floors: Sequence[float], inflation: float
) -> DataFrame:
    size = len(floors)
    centre = ", ".join(f"sum_{i} / n" for i in range(size))
    covariance = ", ".join(
        f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n * {inflation}d + {(i == j) * floors[i] ** 2}d"
        for i, j in product(range(size), repeat=2)
    )
    inverse = F.inline(F.array(_invert_matrix(F.expr(f"array({covariance})"), size)))
    return sums.select(*keys, F.expr(f"array({centre})").alias("centre"), inverse)


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The `precision` and `log_determinant` of a positive definite matrix, by Gauss-Jordan elimination in place."""

    def state(cells: Column, log_determinant: Column) -> Column:
        return F.struct(
            cells.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(before: Column, k: Column) -> Column:
        cells = before["precision"]
        pivot = cells[k * size + k]

        def cell(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return state(F.transform(cells, cell), before["log_determinant"] + F.log(pivot))

    return F.aggregate(F.lit(list(range(size))), state(matrix, F.lit(0.0)), eliminate)


def _moments(size: int) -> dict[str, str]:
    firsts = {f"sum_{i}": f"vector[{i}]" for i in range(size)}
    seconds = {
        f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(size)
    }
    return {"n": "1d", **firsts, **seconds}


def _moment_sums(size: int) -> list[Column]:
    return [F.expr(f"sum({value}) AS {name}") for name, value in _moments(size).items()]


def _array_elements(array: str, size: int) -> list[Column]:
    return [F.col(array)[i] for i in range(size)]


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))

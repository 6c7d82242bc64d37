"""Compute the geometric median of each zip prefix's points, for prefixes of any size.

A prefix's points are never gathered into a single task. Spark aggregates them into weighted centroids
on a polar grid whose cells grow with distance from an initial estimate, and the median is computed
from those centroids. Replacing points with their centroid cannot increase the total distance, so the
cells also give a lower bound on the optimum. A prefix has converged when its exact total distance is
within tolerance of that bound. Otherwise, its cells are subdivided by a finer grid around the new estimate.
"""

import sys
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from feirascope.operators.geography import ZIP_PREFIX_COL
from feirascope.operators.reshaping import union_by_name
from feirascope.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum relative gap between a result's total distance and the optimum.
TOLERANCE = 0.001

# A cell's angular width in radians, which is also its radial depth relative to its distance from the center.
_GRID_CELL_SIZE = 0.05
# Points within this many degrees of the center fall in the innermost ring. This limits the first
# grid to about 85,000 cells, of which a real prefix populates a few thousand.
_MIN_RADIUS = 1e-12
_MAX_PASSES = 10
_MAX_STEPS = 500
_SMOOTHING = 1e-5


def geometric_medians(points: DataFrame) -> DataFrame:
    """Return the point count (`points`), geometric median and `total_distance` for each prefix in `zip_points`."""
    points = materialize(
        points.selectExpr(f"{ZIP_PREFIX_COL} AS place", "lat AS y", "lng AS x")
    )
    initial_guess = "struct(percentile_approx(y, 0.5, 100) AS lat, percentile_approx(x, 0.5, 100) AS lng)"
    by_prefix = points.groupBy(col("place").alias(ZIP_PREFIX_COL))
    pending = materialize(
        by_prefix.agg(
            count("*").alias("points"), expr(f"array({initial_guess}) AS guesses")
        )
    )
    is_converged = (
        f"total_distance <= {1 + TOLERANCE} * lower_bound + points * {_MIN_RADIUS}"
    )
    results = []
    for n_grids in range(1, _MAX_PASSES + 1):
        estimates = materialize(
            _solve_on_grids(_join_prefixes(points, pending), n_grids)
        )
        evaluated = materialize(
            _join_prefixes(points, estimates)
            .groupBy(*estimates.columns)
            .agg(
                count("*").alias("points"),
                expr("sum(hypot(y - lat, x - lng)) AS total_distance"),
            )
        )
        results.append(evaluated.filter(is_converged))
        unconverged = evaluated.filter(f"NOT ({is_converged})")
        if unconverged.isEmpty():
            break
        to_refine = unconverged.join(pending.drop("points"), ZIP_PREFIX_COL)
        pending = materialize(
            to_refine.selectExpr(
                ZIP_PREFIX_COL,
                "points",
                "guesses || array(struct(lat, lng)) AS guesses",
            )
        )
    else:
        warnings.warn(
            f"{unconverged.count()} medians are the best found, but not proven within tolerance",
            stacklevel=2,
        )
        results.append(unconverged)
    return union_by_name(results).select(
        ZIP_PREFIX_COL, "points", "lat", "lng", "total_distance"
    )


def _join_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each point to its prefix's row.

    The join uses a copy of the key. Otherwise Spark would leave a skewed prefix in a single task
    to avoid an extra shuffle for the downstream aggregation by prefix.
    """
    return points.join(prefixes.withColumn("place", col(ZIP_PREFIX_COL)), "place")


def _solve_on_grids(points: DataFrame, n_grids: int) -> DataFrame:
    """Compute the median of each prefix's cell centroids and the resulting `lower_bound` on total distance."""
    cell_keys = []
    for level in range(n_grids):
        offset = f"y - guesses[{level}].lat, x - guesses[{level}].lng"
        ring = f"floor(ln(greatest(hypot({offset}), {_MIN_RADIUS})) / {_GRID_CELL_SIZE / (level + 1)})"
        sector = f"floor(atan2({offset}) / {_GRID_CELL_SIZE / (level + 1)})"
        cell_keys += [expr(ring), expr(sector)]
    return (
        points.groupBy(ZIP_PREFIX_COL, *cell_keys)
        .agg(expr("struct(avg(y), avg(x), double(count(*))) AS cell"))
        .groupBy(ZIP_PREFIX_COL)
        .agg(expr("collect_list(cell) AS cells"))
        .mapInArrow(
            _solve_batches,
            f"{ZIP_PREFIX_COL} STRING, lat DOUBLE, lng DOUBLE, lower_bound DOUBLE",
        )
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix, cells = batch.columns
        y, x, weight = (field.to_numpy() for field in cells.flatten().flatten())
        median, lower_bound = weighted_medians(
            x + 1j * y, weight, cells.value_lengths().to_numpy()
        )
        yield pa.record_batch(
            {
                ZIP_PREFIX_COL: prefix,
                "lat": median.imag,
                "lng": median.real,
                "lower_bound": lower_bound,
            }
        )


def weighted_medians(
    points: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the geometric median and a lower bound on total distance for each contiguous group of complex points.

    Each step interpolates between Weiszfeld's algorithm, which guarantees descent, and Newton's method,
    which converges quickly. Successful steps reduce a group's damping, moving it towards Newton's method.
    Distances are slightly smoothed so that a median can coincide with an input point.
    """
    group_starts = np.cumsum(group_sizes) - group_sizes

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights * values, group_starts)

    total_weight = weighted_sum(1.0)
    mean = weighted_sum(points) / total_weight
    centered = points - np.repeat(mean, group_sizes)
    epsilon = np.repeat(
        _SMOOTHING * weighted_sum(np.abs(centered)) / total_weight + 1e-100, group_sizes
    )

    def offsets_and_distances(centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offset = centered - np.repeat(centers, group_sizes)
        return offset, np.hypot(np.abs(offset), epsilon)

    medians = np.zeros_like(mean)
    damping = np.ones(len(group_sizes))
    for _ in range(_MAX_STEPS):
        offset, distance = offsets_and_distances(medians)
        direction = offset / distance
        neg_grad = weighted_sum(direction)
        # Lower bound by weak duality: shift the directions to sum to zero, then rescale to at most unit length.
        dual_value = (
            weighted_sum(np.abs(offset) ** 2 / distance)
            + (neg_grad.conj() * medians).real
        )
        lower_bound = dual_value / (1 + np.abs(neg_grad) / total_weight)
        unconverged = (
            weighted_sum(np.abs(offset))
            > (1 + TOLERANCE / 20) * lower_bound + total_weight * _MIN_RADIUS / 10
        )
        if not unconverged.any():
            break
        hess_diag = (
            weighted_sum(1 / distance)
            - weighted_sum(np.abs(direction) ** 2 / distance) * (1 - damping) / 2
        )
        anisotropy = weighted_sum(direction**2 / distance) * (1 - damping) / 2
        trial = medians + (hess_diag * neg_grad + anisotropy * neg_grad.conj()) / (
            hess_diag**2 - np.abs(anisotropy) ** 2
        )
        improved = weighted_sum(offsets_and_distances(trial)[1]) < weighted_sum(
            distance
        )
        medians = np.where(improved & unconverged, trial, medians)
        damping = np.clip(np.where(improved, damping / 4, damping * 8), 1e-9, 1)
    return mean + medians, lower_bound

"""Approximate nearest neighbours of low-dimensional vectors with coordinates from 0 to 1.

The vectors are sorted along a few randomly shifted Z-order curves, which preserve locality
(Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce", 2012). Each curve
is split into equal-length runs, and each run is searched exactly. Runs are split by rank rather than
Z-value, so identical vectors cause no skew and the cost is linear in the number of points.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.ranking import with_global_index, top_per_group
from watchlake.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    count: int,
    num_curves: int = 4,
    run_length: int = 512,
) -> DataFrame:
    """Return ``count`` approximate neighbours per ``id``, with ``position`` and exact ``distance``.

    ``points`` has a string ``id`` and a ``vector``, and is read twice.
    """
    if count >= run_length:
        raise ValueError("A run must be longer than the number of neighbours.")
    num_points = max(points.count(), 1)
    num_runs = max(num_points // run_length, 1)

    projected = points.select(
        "*",
        F.posexplode(_random_shifts(num_curves, dimensions)).alias("curve", "shift"),
    )
    projected = projected.withColumn("place", _z_order(dimensions)).drop("shift")
    ranked = with_global_index(projected, ["curve", "place", "id"], "rank")
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    run_neighbours = (
        ranked.select(
            "id", "vector", F.expr(f"rank * {num_runs} div {num_points}").alias("run")
        )
        .repartition(max(num_cores, num_curves * num_runs // 1000), "run")
        .groupBy("run")
        .applyInArrow(
            lambda run: _find_neighbours_in_run(run, count),
            "id string, other string, distance double",
        )
    )
    candidates = run_neighbours.groupBy("id", "other").agg(
        F.min("distance").alias("distance")
    )
    return top_per_group(candidates, ["id"], ["distance", "other"], count)


def _random_shifts(num_curves: int, dimensions: int) -> Column:
    rng = random.Random(0)
    return F.lit([[rng.random() for _ in range(dimensions)] for _ in range(num_curves)])


def _z_order(dimensions: int) -> Column:
    """Interleave the bits of the shifted coordinates into a Z-value (Morton code)."""
    bits_per_dim = min(63 // dimensions, 16)
    quantized_coords = [
        f"bigint((vector[{i}] + shift[{i}]) * {2 ** (bits_per_dim - 1)})"
        for i in range(dimensions)
    ]
    axis_exprs = [
        " | ".join(
            f"shiftleft(shiftright({coord}, {bit}) & 1, {bit * dimensions + axis})"
            for bit in range(bits_per_dim)
        )
        for axis, coord in enumerate(quantized_coords)
    ]
    return F.expr(" | ".join(f"({expr})" for expr in axis_exprs))


def _find_neighbours_in_run(run: pa.Table, count: int) -> pa.Table:
    """Find each point's nearest neighbours within one run by brute force."""
    vectors = run["vector"].combine_chunks().flatten().to_numpy().reshape(len(run), -1)
    squared_distances = sum((coords[:, None] - coords) ** 2 for coords in vectors.T)
    np.fill_diagonal(squared_distances, np.inf)
    count = min(count, len(run) - 1)
    point_indices = np.repeat(np.arange(len(run)), count)
    neighbour_indices = np.argpartition(squared_distances, count, axis=1)[
        :, :count
    ].ravel()
    return pa.table(
        {
            "id": run["id"].take(point_indices),
            "other": run["id"].take(neighbour_indices),
            "distance": np.sqrt(squared_distances[point_indices, neighbour_indices]),
        }
    )

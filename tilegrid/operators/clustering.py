"""Learn a color palette using weighted k-means clustering in RGB space."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, get, lit, struct

from tilegrid.functions.colors import CHANNELS, parse_rgb_channels, is_rgb, to_rgb
from tilegrid.operators.joins import count_rows_per_key
from tilegrid.operators.ordering import top_per_group
from tilegrid.sources.scratch import materialize

Center = tuple[float, ...]

# K-means has converged once every center is within this distance of its cluster mean.
TOLERANCE = 1.5

# Bin width of the histogram used to initialize the centers. Gives at most a few thousand bins.
HISTOGRAM_STEP = 16
HISTOGRAM_PASSES = 100


def learn_palette(colors: DataFrame, column: str, n_slots: int) -> DataFrame:
    """Return the ``n_slots`` colors that best represent the ``#rrggbb`` values in a column.

    Centers are initialized from the cell means of a uniform RGB grid, and iterating never increases
    the error. The result is deterministic because there is no randomness and all sums are integers.
    Each iteration aggregates the distinct colors and collects one row per center.

    Returns:
        ``slot``, ``color``, ``red``, ``green``, ``blue`` and ``n_colors``, most used first.
    """
    valid_colors = colors.filter(is_rgb(column)).withColumns(parse_rgb_channels(column))
    points = materialize(count_rows_per_key(valid_colors, CHANNELS))
    centers = _initialize_centers(points, n_slots)
    while centers:
        clusters = _summarize(_assign_clusters(points, centers), "center")
        means = [tuple(cluster.mean) for cluster in clusters]
        # Seed each unused slot with the farthest point of a cluster that can still be split.
        farthest_points = [
            cluster.farthest for cluster in clusters if cluster.n_distinct > 1
        ]
        seeds = [tuple(point[1:]) for point in sorted(farthest_points, reverse=True)]
        new_centers = list(dict.fromkeys(means + seeds))[:n_slots]
        is_count_stable = len(new_centers) == len(means) == len(centers)
        if is_count_stable and max(map(math.dist, centers, means)) <= (
            TOLERANCE if seeds else 0
        ):
            break
        centers = new_centers

    cluster_sizes = (
        _assign_clusters(points, centers)
        .groupBy("center")
        .agg(expr("sum(n_rows) AS n_colors"))
    )
    palette = top_per_group(
        cluster_sizes, n_slots, [-col("n_colors"), "center"], name="slot"
    )
    palette = palette.withColumns(
        {name: get("center", i) for i, name in enumerate(CHANNELS)}
    )
    return palette.select(
        "slot", to_rgb(*CHANNELS).alias("color"), *CHANNELS, "n_colors"
    )


def _initialize_centers(points: DataFrame, n_slots: int) -> list[Center]:
    """Initialize centers with k-means on a coarse histogram to reduce passes over the full data."""
    grid_shape = [1, 1, 1]
    while math.prod(grid_shape) // min(grid_shape) * (min(grid_shape) + 1) <= n_slots:
        grid_shape[grid_shape.index(min(grid_shape))] += 1
    grid_exprs = [
        f"{name} div {math.ceil(256 / n)}"
        for name, n in zip(CHANNELS, grid_shape, strict=True)
    ]
    cell_exprs = [f"{name} div {HISTOGRAM_STEP}" for name in CHANNELS]
    bins = {
        "grid": array(*map(expr, grid_exprs)),
        "cell": array(*map(expr, cell_exprs)),
    }
    binned = points.withColumns(bins | {"distance": lit(0)})
    histogram = _summarize(binned, "grid", "cell")
    if not histogram:
        return []

    means = np.array([row.mean for row in histogram])
    weights = np.array([row.n_rows for row in histogram])
    _, labels = np.unique([row.grid for row in histogram], axis=0, return_inverse=True)
    for _ in range(HISTOGRAM_PASSES):
        cluster_masks = [labels.ravel() == label for label in np.unique(labels)]
        centers = np.array(
            [np.average(means[mask], 0, weights[mask]) for mask in cluster_masks]
        )
        distances = np.square(means[:, None] - centers).sum(axis=2)
        labels = distances.argmin(axis=1)
        if len(centers) < n_slots:
            labels[(weights * distances.min(axis=1)).argmax()] = n_slots
    return list(map(tuple, centers.tolist()))


def _assign_clusters(points: DataFrame, centers: list[Center]) -> DataFrame:
    """Add each point's nearest ``center`` and the squared ``distance`` to it."""
    center_literals = ", ".join(
        "array({!r}D, {!r}D, {!r}D)".format(*center) for center in centers
    )
    centers_expr = f"CAST(array({center_literals}) AS ARRAY<ARRAY<DOUBLE>>)"
    distance_expr = " + ".join(
        f"pow({name} - c[{index}], 2)" for index, name in enumerate(CHANNELS)
    )
    return (
        points.withColumn(
            "_distances", expr(f"transform({centers_expr}, c -> {distance_expr})")
        )
        .withColumn("distance", array_min("_distances"))
        .withColumn(
            "center", expr(f"{centers_expr}[array_position(_distances, distance) - 1]")
        )
    )


def _summarize(points: DataFrame, *keys: str) -> list[Row]:
    mean = array(*[expr(f"sum({name} * n_rows) / sum(n_rows)") for name in CHANNELS])
    stats = points.groupBy(*keys).agg(
        mean.alias("mean"),
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS n_distinct"),
        F.max(struct("distance", *CHANNELS)).alias("farthest"),
    )
    return sorted(stats.collect())

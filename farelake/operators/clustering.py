"""Deterministic k-means that is independent of partitioning and produces no empty clusters.

MLlib's implementation samples initial centres per partition, so its results depend on the file layout.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

Centre = Sequence[float]

# Centres are rounded to this many decimals to mask floating-point differences caused by summation order.
_CENTRE_DECIMALS = 12


def euclidean_distance(point: Column, centre: Column) -> Column:
    """Return the Euclidean distance between two arrays."""
    squared_diffs = zip_with(point, centre, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def assign_clusters(
    points: DataFrame, vector_col: str, centres: Sequence[Centre]
) -> DataFrame:
    """Add each point's nearest ``centre``, its index as ``cluster``, and the ``distance`` to it."""
    centres_array = from_json(lit(json.dumps(centres)), "array<array<double>>")
    distances = transform(
        centres_array, lambda centre: euclidean_distance(col(vector_col), centre)
    )
    cluster = array_position("_distances", array_min("_distances")) - 1
    nearest = {
        "cluster": cluster,
        "centre": get(centres_array, cluster),
        "distance": array_min("_distances"),
    }
    return (
        points.withColumn("_distances", distances)
        .withColumns(nearest)
        .drop("_distances")
    )


def _compute_cluster_means(assignments: DataFrame, vector_col: str) -> list[Centre]:
    """Return the mean of each non-empty cluster, ordered by cluster index."""
    coordinates = (
        assignments.select("cluster", posexplode(vector_col))
        .groupBy("cluster", "pos")
        .avg("col")
    )
    centres: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(coordinates.collect()):
        centres.setdefault(cluster, []).append(round(mean, _CENTRE_DECIMALS))
    return list(centres.values())


def _add_farthest_centres(
    points: DataFrame, vector_col: str, centres: list[Centre], k: int
) -> list[Centre]:
    """Repeatedly add the point farthest from its nearest centre until there are ``k`` centres."""
    while len(centres) < k:
        farthest = (
            assign_clusters(points, vector_col, centres)
            .orderBy(desc("distance"), vector_col)
            .first()
        )
        centres = [*centres, farthest[vector_col]]
    return centres


def k_means(points: DataFrame, vector_col: str, k: int) -> list[Centre]:
    """Run k-means to convergence and return ``k`` centres, or one per distinct point if there are fewer.

    ``points`` is read on every iteration, so it should be stored or checkpointed.
    """
    k = points.select(vector_col).distinct().limit(k).count()
    centres = None
    new_centres = _add_farthest_centres(points, vector_col, [], k)
    while new_centres != centres:
        centres = new_centres
        new_centres = _add_farthest_centres(
            points,
            vector_col,
            _compute_cluster_means(
                assign_clusters(points, vector_col, centres), vector_col
            ),
            k,
        )
    return centres

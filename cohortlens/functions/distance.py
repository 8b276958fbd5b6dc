"""Nearest-centroid assignment as plain column arithmetic.

Centroids are a handful of literals (k points of a few dimensions), so the
assignment compiles into the same whole-stage-codegen span as the feature
arithmetic: no join, no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_centroids(centroids: Sequence[Sequence[float]]) -> list[list[float]]:
    """Centroids sorted ascending by first coordinate, ties by later ones."""
    return sorted([list(map(float, c)) for c in centroids])


def squared_distance(features: Sequence[str | Column], centroid: Sequence[float]) -> Column:
    """Sum over dimensions of ``(x - c)^2``, in feature order."""
    total = None
    for f, c in zip(features, centroid, strict=True):
        x = F.col(f) if isinstance(f, str) else f
        term = (x - F.lit(float(c))) * (x - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def _comparable_distance(features: Sequence[str | Column], centroid: Sequence[float]) -> Column:
    # One dimension compares absolute differences, so equal distances tie exactly.
    if len(features) == 1:
        x = F.col(features[0]) if isinstance(features[0], str) else features[0]
        return F.abs(x - F.lit(float(centroid[0])))
    return squared_distance(features, centroid)


def nearest_struct(features: Sequence[str | Column], centroids: Sequence[Sequence[float]]) -> Column:
    """``struct(d, id)`` of the nearest centroid, ties to the lower id.

    ``centroids`` must already be in id order.  ``d`` is the absolute
    difference for one feature and the squared distance otherwise.  Each
    distance appears once in the expression: the struct ordering (distance
    first, then id) picks the winner, so no branch repeats a distance.
    """
    if not centroids:
        raise ValueError("no centroids to assign to")
    parts = [
        F.struct(_comparable_distance(features, c).alias("d"), F.lit(i).alias("id"))
        for i, c in enumerate(centroids)
    ]
    return parts[0] if len(parts) == 1 else F.least(*parts)


def add_nearest(df, features: Sequence[str | Column], centroids: Sequence[Sequence[float]],
                id_col: str, distance_col: str | None = None):
    """Add the ordered id (and optionally the Euclidean distance) of the nearest centroid."""
    tmp = f"_{id_col}_nearest"
    out = df.withColumn(tmp, nearest_struct(features, centroids))
    cols = {id_col: F.col(f"{tmp}.id").cast("int")}
    if distance_col is not None:
        d = F.col(f"{tmp}.d")
        cols[distance_col] = d if len(features) == 1 else F.sqrt(d)
    return out.withColumns(cols).drop(tmp)


def squared_distance_to_nearest(
    features: Sequence[str | Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Squared Euclidean distance to the nearest centroid."""
    return F.least(*[squared_distance(features, c) for c in centroids]) if len(centroids) > 1 \
        else squared_distance(features, centroids[0])

"""Mean silhouette under squared Euclidean distance, without pairing rows.

For squared Euclidean distance the summed distance from a row ``x`` to the
rows of cluster ``B`` has a closed form in ``B``'s size ``n``, mean ``m``
and scatter ``SS = sum |y - m|^2``:  ``sum_y |x - y|^2 = n |x - m|^2 + SS``.
Two aggregate passes give ``n``, ``m`` and ``SS`` of every cluster (k
small vectors on the driver); a third pass averages the silhouette of every
row.  Several clusterings of the same rows share the three passes.  The
result is exact, and the work is linear in the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Clustering:
    """One clustering to score: its name, feature columns, id column and number of ids."""

    name: str
    features: list[str]
    cluster_col: str
    k: int


def _sq_to(features: list[str], centre: list[float]) -> Column:
    total = None
    for f, c in zip(features, centre):
        t = (F.col(f) - F.lit(c)) * (F.col(f) - F.lit(c))
        total = t if total is None else total + t
    return total


def _silhouette(spec: Clustering, n: list[int], means: list[list[float]], ss: list[float]) -> Column:
    c = F.col(spec.cluster_col)
    sums = {j: F.lit(float(n[j])) * _sq_to(spec.features, means[j]) + F.lit(ss[j])
            for j in range(spec.k) if n[j]}
    own_n = F.element_at(F.array(*[F.lit(x) for x in n]), c + 1)
    own_sum = None
    for j, expr in sums.items():
        own_sum = F.when(c == j, expr) if own_sum is None else own_sum.when(c == j, expr)
    a = own_sum / (own_n - 1)
    others = [F.when(c != j, expr / F.lit(float(n[j]))) for j, expr in sums.items()]
    b = F.least(*others) if len(others) > 1 else others[0]
    return (F.when((own_n <= 1) | b.isNull(), F.lit(0.0))
            .when((a == 0) & (b == 0), F.lit(0.0))
            .otherwise((b - a) / F.greatest(a, b)))


def mean_silhouettes(df: DataFrame, specs: list[Clustering]) -> dict[str, tuple[int, float | None]]:
    """``{name: (rows, mean silhouette)}`` of each clustering of ``df``.

    ``a(i)`` is the mean distance to the other rows of the row's cluster,
    ``b(i)`` the smallest mean distance to another non-empty cluster;
    ``s(i) = (b - a) / max(a, b)``, and 0 when the cluster has one row, when
    ``a = b = 0`` or when no other cluster has rows.
    """
    cols = sorted({c for s in specs for c in s.features + [s.cluster_col]})
    data = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = [F.count(F.lit(1)).alias("total")]
        for s in specs:
            c = F.col(s.cluster_col)
            aggs += [F.count_if(c == j).alias(f"{s.name}_n{j}") for j in range(s.k)]
            aggs += [F.sum(F.when(c == j, F.col(f))).alias(f"{s.name}_s{j}_{i}")
                     for j in range(s.k) for i, f in enumerate(s.features)]
        first = data.agg(*aggs).first()
        total = int(first["total"])
        if total == 0:
            return {s.name: (0, None) for s in specs}
        stats = {}
        for s in specs:
            n = [int(first[f"{s.name}_n{j}"]) for j in range(s.k)]
            means = [[float(first[f"{s.name}_s{j}_{i}"]) / n[j] if n[j] else 0.0
                      for i in range(len(s.features))] for j in range(s.k)]
            stats[s.name] = (n, means)
        second = data.agg(*[
            F.sum(F.when(F.col(s.cluster_col) == j, _sq_to(s.features, stats[s.name][1][j]))).alias(f"{s.name}_ss{j}")
            for s in specs for j in range(s.k)]).first()
        means_row = data.agg(*[
            F.avg(_silhouette(s, stats[s.name][0], stats[s.name][1],
                              [float(second[f"{s.name}_ss{j}"] or 0.0) for j in range(s.k)])).alias(s.name)
            for s in specs]).first()
        return {s.name: (total, float(means_row[s.name])) for s in specs}
    finally:
        data.unpersist()

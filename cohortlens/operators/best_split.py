"""The best split of one column into k groups: optimal one-dimensional k-means.

The best groups are ranges, so only the places of the cuts have to be found.  The values are counted
in bins.  A dynamic programme over the bins gives the best cost with cuts between bins, and a lower
bound for a cut inside each bin, where the bin itself costs nothing.  Bins in which a best cut may lie are
divided further, until none is left.  Each round is one pass over the values that returns one row of
sums for each bin, so nothing else grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import fresh_run_dir

BINS = 300
#: Parts into which a bin that may hold a cut is divided.
PARTS = 8
#: Costs this close, in proportion, count as equal.
CLOSE = 1e-10

SPLIT_SCHEMA = T.StructType([T.StructField(n, t, False) for n, t in [
    ("k", T.IntegerType()), ("group_id", T.IntegerType()), ("lower", T.DoubleType()), ("upper", T.DoubleType()),
    ("centroid", T.DoubleType()), ("n_rows", T.LongType()), ("cost", T.DoubleType())]])


class Bins:
    """Sums over the values of each bin, in order, and the cost of any run of bins."""

    def __init__(self, table: DataFrame, edges: np.ndarray, centre: float) -> None:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, s1, s2 = np.zeros((3, len(edges)))
            low, high = np.full(len(edges), np.inf), np.full(len(edges), -np.inf)
            for batch in batches:
                value, rows = (batch.column(c).to_numpy() for c in ("value", "n"))
                at = np.searchsorted(edges, value, "right") - 1
                for total, weight in ((n, rows), (s1, rows * (value - centre)), (s2, rows * (value - centre) ** 2)):
                    total += np.bincount(at, weight, len(edges))
                np.minimum.at(low, at, value)
                np.maximum.at(high, at, value)
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, *(c[held] for c in (n, s1, s2, low, high)))], ["bin", "n", "s1", "s2", "low", "high"])

        sums = table.mapInArrow(count, "bin bigint, n double, s1 double, s2 double, low double, high double").groupBy("bin").agg(
            *[F.sum(c).alias(c) for c in ("n", "s1", "s2")], F.min("low").alias("low"), F.max("high").alias("high")).orderBy("bin").toPandas()
        self.low, self.high, self.centre = sums["low"].to_numpy(float), sums["high"].to_numpy(float), centre
        self.upto = np.concatenate([np.zeros((3, 1)), np.cumsum(sums[["n", "s1", "s2"]].to_numpy(float).T, axis=1)], axis=1)
        self.whole = self.low == self.high

    def cost(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Squared differences from the mean over the bins from ``first`` to before ``last``; none if there are none."""
        n, s1, s2 = self.upto[:, last] - self.upto[:, first]
        with np.errstate(divide="ignore", invalid="ignore"):
            cost = np.maximum(0.0, s2 - s1 * s1 / n)
        return np.where((last <= first + 1) & self.whole[np.minimum(first, len(self.whole) - 1)] | (last <= first), 0.0, cost)


def _least(costs: np.ndarray, k: int) -> np.ndarray:
    """Row ``j``: the least cost of ``j`` groups from the first place to each place."""
    best = np.full((k + 1, len(costs)), np.inf)
    best[0, 0] = 0.0
    for j in range(k):
        best[j + 1] = (best[j][:, None] + costs).min(0)
    return best


def _uncertain(bins: Bins, ks: list[int]) -> np.ndarray:
    """Bins inside which a cut of a best split may lie."""
    size = len(bins.low)
    inside = np.flatnonzero(~bins.whole)
    # Places are numbered so that an even one lies between two bins and an odd one inside a bin.
    place = np.sort(np.concatenate([2 * np.arange(size + 1), 2 * inside + 1]))
    start, end = np.meshgrid(place, place, indexing="ij")
    costs = np.where((end > start) | ((end == start) & (end % 2 == 1)), bins.cost((start + 1) // 2, end // 2), np.inf)
    forward, backward = _least(costs, max(ks)), _least(costs[::-1, ::-1].T, max(ks))[:, ::-1]
    even = place % 2 == 0
    reached = _least(costs[np.ix_(even, even)], max(ks))[:, -1]
    maybe = np.zeros(len(place), bool)
    for k in ks:
        through = np.min([forward[j] + backward[k - j] for j in range(1, k)], axis=0) if k > 1 else np.full(len(place), np.inf)
        maybe |= np.isfinite(through) & (through <= reached[k] * (1 + CLOSE))
    return place[maybe & ~even] // 2


def _groups(bins: Bins, k: int) -> Iterator[tuple[int, int, float, float, float, int, float]]:
    """The best ``k`` groups with cuts between bins; of equal ones, that with the earliest cuts."""
    size = len(bins.low)
    start, end = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    costs = np.where(end > start, bins.cost(start, end), np.inf)
    rest = _least(costs[::-1, ::-1].T, k)[:, ::-1]
    if not np.isfinite(rest[k, 0]):
        return
    at = 0
    for group in range(k):
        total = costs[at] + rest[k - group - 1]
        cut = int(np.flatnonzero(total <= total.min() + CLOSE * rest[k, 0])[0])
        n, s1, _ = bins.upto[:, cut] - bins.upto[:, at]
        single = bins.low[at] == bins.high[cut - 1]
        yield (k, group, float(bins.low[at]), float(bins.high[cut - 1]), float(bins.low[at] if single else bins.centre + s1 / n), int(n),
               0.0 if single else float(costs[at, cut]))
        at = cut


def best_splits(df: DataFrame, column: str, ks: range) -> DataFrame:
    """Split the values of ``column`` into groups of least squared differences from their means, for each k.

    Returns ``k, group_id, lower, upper, centroid, n_rows, cost``, groups ascending.  Rows count each;
    null and NaN are ignored.  A ``k`` above the number of distinct values has no rows.
    """
    spark = df.sparkSession
    value = F.col(column).cast("double") + 0.0
    path = fresh_run_dir(spark, "value_counts")
    df.select(value.alias("value")).filter("value is not null and not isnan(value)").groupBy("value").agg(F.count("*").alias("n")).write.parquet(path)
    table = spark.read.parquet(path)
    stats = table.agg(F.sum(F.col("value") * F.col("n")) / F.sum("n"), F.percentile_approx("value", [i / BINS for i in range(BINS + 1)])).first()
    if stats[0] is None:
        return spark.createDataFrame([], SPLIT_SCHEMA)
    edges = np.unique(np.array([-np.inf, *stats[1]]))
    while True:
        bins = Bins(table, edges, stats[0])
        split = _uncertain(bins, list(ks))
        if not len(split):
            break
        # The last edge is the bin's largest value, so every division parts at least two values.
        new = [np.append(np.linspace(bins.low[b], bins.high[b], PARTS, endpoint=False)[1:], bins.high[b]) for b in split]
        edges = np.unique(np.concatenate([[-np.inf], bins.low, *new]))
    return spark.createDataFrame([row for k in ks for row in _groups(bins, k)], SPLIT_SCHEMA)

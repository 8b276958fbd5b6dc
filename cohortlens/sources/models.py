"""Stored segment models.

A model version is a set of k-means centroids for each model name plus the
feature statistics used to score new records: min-max bounds of the
background index inputs and the mean and standard deviation of the scaled
features.  Published versions live in two tables, ``cluster_models`` and
``feature_stats``; a trained model is saved in the same two shapes (plus the
MLlib k-means models), so both load the same way.

A version has a handful of rows, so its parameters are collected to the
driver and inlined as literals, however many versions the tables hold.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.distance import order_centroids
from cohortlens.schema import (
    BACKGROUND_MODEL,
    BOUNDED_FEATURES,
    MODEL_FEATURES,
    SCALED_FEATURES,
    SCORE_MODEL,
)
from cohortlens.sources.tables import table_path

Bounds = dict[str, tuple[float | None, float | None]]
Scaler = dict[str, tuple[float, float]]

CENTROID_SCHEMA = T.StructType([
    T.StructField("centroid_id", T.LongType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("model_version", T.IntegerType(), False),
    T.StructField("cluster_index", T.IntegerType(), False),
    T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("feature_names", T.ArrayType(T.StringType(), False), False),
    T.StructField("trained_at", T.TimestampType(), False),
    T.StructField("training_rows", T.LongType(), False),
])

STATS_SCHEMA = T.StructType([
    T.StructField("stat_id", T.LongType(), False),
    T.StructField("model_version", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), False),
    T.StructField("min_value", T.DoubleType(), False),
    T.StructField("max_value", T.DoubleType(), False),
    T.StructField("mean_value", T.DoubleType(), False),
    T.StructField("stddev_value", T.DoubleType(), False),
    T.StructField("row_count", T.LongType(), False),
])


@dataclass
class SegmentModel:
    """Parameters of one model version.

    ``centroids`` maps a model name to its centroids in id order (ascending
    by first coordinate, ties by later ones).  ``bounds`` holds ``(min,
    max)`` per bounded feature and ``scaler`` ``(mean, stddev)`` per scaled
    feature.
    """

    version: int | None
    centroids: dict[str, list[list[float]]]
    bounds: Bounds = field(default_factory=dict)
    scaler: Scaler = field(default_factory=dict)
    features: dict[str, list[str]] = field(default_factory=lambda: dict(MODEL_FEATURES))
    training_rows: dict[str, int] = field(default_factory=dict)

    @property
    def score_centroids(self) -> list[list[float]]:
        return self.centroids[SCORE_MODEL]

    @property
    def background_centroids(self) -> list[list[float]]:
        return self.centroids[BACKGROUND_MODEL]


def latest_version(models: DataFrame) -> int:
    """Greatest ``model_version`` of a centroid or statistics table."""
    v = models.agg(F.max("model_version")).first()[0]
    if v is None:
        raise ValueError("the model table is empty")
    return int(v)


def centroids_of(models: DataFrame, version: int) -> dict[str, list[list[float]]]:
    """Ordered centroids of every model name in ``version``."""
    rows = models.filter(F.col("model_version") == version).select("model_name", "centroid").collect()
    out: dict[str, list[list[float]]] = {}
    for r in rows:
        out.setdefault(r["model_name"], []).append(list(r["centroid"]))
    return {name: order_centroids(cs) for name, cs in out.items()}


def stats_of(stats: DataFrame, version: int) -> tuple[Bounds, Scaler]:
    rows = stats.filter(F.col("model_version") == version).collect()
    if not rows:
        raise ValueError(f"no feature statistics for model version {version}")
    bounds: Bounds = {}
    scaler: Scaler = {}
    for r in rows:
        bounds[r["feature"]] = (float(r["min_value"]), float(r["max_value"]))
        scaler[r["feature"]] = (float(r["mean_value"]), float(r["stddev_value"]))
    return bounds, scaler


def model_from_tables(models: DataFrame, stats: DataFrame | None, version: int | None = None) -> SegmentModel:
    """Build the model of ``version`` (default the greatest) from the two tables."""
    v = latest_version(models) if version is None else int(version)
    cents = centroids_of(models, v)
    if not cents:
        raise ValueError(f"no centroids for model version {v}")
    bounds, scaler = stats_of(stats, v) if stats is not None else ({}, {})
    return SegmentModel(version=v, centroids=cents, bounds=bounds, scaler=scaler)


def new_release(published_dir: str, version: int) -> str:
    """A new folder in ``published_dir`` for the tables of a release."""
    return f"{published_dir.rstrip('/')}/release={version}-{uuid.uuid4().hex[:8]}"


def latest_release(spark: SparkSession, published_dir: str) -> str | None:
    """The newest release in ``published_dir`` whose tables are complete, if it has any."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(f'{published_dir.rstrip("/")}/release=*', 'cluster_models')}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [f.getPath().getParent().getParent().toString() for f in found]
    return max(folders, key=lambda f: (int(re.search(r"release=(\d+)", f)[1]), f), default=None)


def load_published_model(spark: SparkSession, data_dir: str, version: int | None = None,
                         with_stats: bool = True) -> SegmentModel:
    """Load a published version from ``cluster_models`` and ``feature_stats`` in ``data_dir``."""
    models = spark.read.parquet(table_path(data_dir, "cluster_models"))
    stats = spark.read.parquet(table_path(data_dir, "feature_stats")) if with_stats else None
    return model_from_tables(models, stats, version)


def published_stats(spark: SparkSession, data_dir: str, version: int | None = None) -> tuple[Bounds, Scaler]:
    """Bounds and scaler statistics of a published version (default the greatest of ``feature_stats``)."""
    stats = spark.read.parquet(table_path(data_dir, "feature_stats"))
    return stats_of(stats, latest_version(stats) if version is None else version)


def model_tables(spark: SparkSession, model: SegmentModel, version: int = 1,
                 trained_at: _dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The two table shapes of ``model``: centroids and feature statistics."""
    trained_at = trained_at or _dt.datetime.now(_dt.timezone.utc)
    cent_rows = []
    cid = 0
    for name, cents in model.centroids.items():
        for idx, c in enumerate(cents):
            cent_rows.append((cid, name, version, idx, [float(x) for x in c],
                              list(model.features.get(name, [])), trained_at,
                              int(model.training_rows.get(name, 0))))
            cid += 1
    stat_rows = []
    for i, feat in enumerate(sorted(set(model.bounds) | set(model.scaler),
                                    key=lambda f: (BOUNDED_FEATURES + SCALED_FEATURES).index(f)
                                    if f in BOUNDED_FEATURES + SCALED_FEATURES else 99)):
        lo, hi = model.bounds.get(feat, (float("nan"), float("nan")))
        mean, std = model.scaler.get(feat, (float("nan"), float("nan")))
        stat_rows.append((i, version, feat, float(lo), float(hi), float(mean), float(std),
                          int(model.training_rows.get("stats", 0))))
    return (spark.createDataFrame(cent_rows, CENTROID_SCHEMA),
            spark.createDataFrame(stat_rows, STATS_SCHEMA))


def save_model(spark: SparkSession, model: SegmentModel, path: str, version: int | None = None,
               kmeans_models: dict | None = None) -> None:
    """Save ``model`` under ``path``, replacing any model stored there.

    ``centroids`` and ``feature_stats`` hold the ordered centroids (their
    ``cluster_index`` is the ordered id) and the bounds and scaler
    statistics; the fitted MLlib k-means models, if given, go beside them.
    """
    cents, stats = model_tables(spark, model, version or 1)
    cents.coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
    stats.coalesce(1).write.mode("overwrite").parquet(f"{path}/feature_stats")
    for name, km in (kmeans_models or {}).items():
        km.write().overwrite().save(f"{path}/{name}_kmeans")


def load_saved_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load a model written by :func:`save_model`."""
    return model_from_tables(spark.read.parquet(f"{path}/centroids"),
                             spark.read.parquet(f"{path}/feature_stats"))

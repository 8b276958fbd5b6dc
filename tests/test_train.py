"""k-means fits, the train job and stored models."""

from __future__ import annotations

import pytest

from cohortlens.functions.distance import order_centroids


def test_order_centroids_breaks_ties_on_later_coordinates():
    assert order_centroids([[1.0, 5.0], [0.5, 9.0], [1.0, 2.0]]) == [[0.5, 9.0], [1.0, 2.0], [1.0, 5.0]]


def _check_fit_laws(rows, features, centroids):
    import numpy as np
    x = np.array([[r[f] for f in features] for r in rows], dtype=float)
    c = np.array(centroids)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    ids = d.argmin(1)
    for j in range(len(c)):
        members = x[ids == j]
        assert len(members) > 0
        assert np.allclose(members.mean(0), c[j], rtol=1e-3, atol=1e-9)
    return ids


def test_any_number_of_model_versions_loads(spark, small_dir, scratch):
    from cohortlens.sources.models import load_published_model
    for name in ("cluster_models", "feature_stats"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").filter("model_version = 1").drop("model_version")
        table.crossJoin(spark.range(1, 3001).selectExpr("cast(id as int) as model_version")).write.parquet(f"{scratch}/{name}.parquet")
    assert load_published_model(spark, scratch).version == 3000

"""Streaming jobs: many micro-batches, copies across batches, stop and resume."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from cohortlens.plans import predict as P
from cohortlens.plans import validation as V
from cohortlens.streaming import intake as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(odd_dir, tmp_path_factory):
    """A data folder whose intake table arrives as eight files in arrival order.

    Re-sent copies follow their originals, so many land in a later file.
    """
    root = tmp_path_factory.mktemp("feed")
    for name in ("cluster_models", "feature_stats"):
        shutil.copy(f"{odd_dir}/{name}.parquet", root / f"{name}.parquet")
    table = pq.read_table(f"{odd_dir}/intake_records.parquet")
    parts = []
    step = (table.num_rows + 7) // 8
    for i in range(8):
        parts.append(table.slice(i * step, step))
    return str(root), parts, odd_dir


def _deliver(root, parts, which):
    folder = f"{root}/intake_records.parquet"
    import os
    os.makedirs(folder, exist_ok=True)
    for i in which:
        pq.write_table(parts[i], f"{folder}/part-{i:03d}.parquet")


def test_stream_predict_resumes_without_loss_or_repeats(spark, feed, scratch):
    root, parts, odd_dir = feed
    data = f"{scratch}/data"
    shutil.copytree(root, data)
    _deliver(data, parts, range(0, 3))
    run = f"{scratch}/run"
    first = S.stream_predict_segments(spark, data, run_dir=run, max_files_per_trigger=1)
    assert first.count() > 0
    _deliver(data, parts, range(3, 8))
    final = S.stream_predict_segments(spark, data, run_dir=run, max_files_per_trigger=2)
    batch = P.predict_segments(spark, odd_dir)
    assert _rows(final) == _rows(batch)
    ids = final.groupBy("intake_id").count().filter("count > 1").count()
    assert ids == 0
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert final.count() + quarantine.select("intake_id").distinct().count() == quarantine.count() + final.count()


def test_a_late_file_is_labelled_by_the_model_the_run_began_with(spark, feed, scratch):
    root, parts, odd_dir = feed
    data, run = f"{scratch}/data", f"{scratch}/run"
    shutil.copytree(root, data)
    _deliver(data, parts, range(4, 8))
    S.stream_predict_segments(spark, data, run_dir=run, version=1)
    _deliver(data, parts, range(4))
    final = S.stream_predict_segments(spark, data, run_dir=run)
    assert _rows(final) == _rows(P.predict_segments(spark, odd_dir, version=1))
    with pytest.raises(ValueError):
        S.stream_predict_segments(spark, data, run_dir=run, version=2)


def test_stream_quarantine_equals_batch(spark, feed, scratch):
    root, parts, odd_dir = feed
    data = f"{scratch}/data"
    shutil.copytree(root, data)
    _deliver(data, parts, range(4))
    run = f"{scratch}/run"
    S.stream_intake_quarantine(spark, data, run_dir=run, max_files_per_trigger=3)
    _deliver(data, parts, range(4, 8))
    out = S.stream_intake_quarantine(spark, data, run_dir=run, max_files_per_trigger=3)
    assert _rows(out) == _rows(V.intake_quarantine(spark, odd_dir))


def test_stream_upsert_equals_batch_merge(spark, feed, scratch):
    root, parts, odd_dir = feed
    data = f"{scratch}/data"
    shutil.copytree(root, data)
    _deliver(data, parts, [5, 6, 7])
    run = f"{scratch}/run"
    S.stream_upsert_student_segments(spark, data, run_dir=run, max_files_per_trigger=1)
    _deliver(data, parts, [0, 1, 2, 3, 4])
    out = S.stream_upsert_student_segments(spark, data, run_dir=run, max_files_per_trigger=2)
    assert _rows(out) == _rows(P.upsert_student_segments(spark, odd_dir))


def test_stream_daily_counts_include_late_rows(spark, feed, scratch):
    root, parts, odd_dir = feed
    data = f"{scratch}/data"
    shutil.copytree(root, data)
    _deliver(data, parts, range(5))
    run = f"{scratch}/run"
    S.stream_segment_counts_daily(spark, data, run_dir=run, max_files_per_trigger=2)
    _deliver(data, parts, range(5, 8))
    out = S.stream_segment_counts_daily(spark, data, run_dir=run, max_files_per_trigger=2)
    from pyspark.sql import functions as F

    from cohortlens.functions.time import utc_date
    kept, _ = P.labelled_intake(spark, odd_dir)
    expected = (kept.filter(F.col("submitted_at").isNotNull())
                .groupBy(utc_date("submitted_at").alias("day"), "background_cluster_label").count())
    assert _rows(out) == _rows(expected)

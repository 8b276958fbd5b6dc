"""The predict job and intake reports against their reference SQL."""

from __future__ import annotations

import pytest

from cohortlens.plans import predict as P
from tests.compare import check_query

CASES = [
    ("predict_segments", P.predict_segments, P.PREDICT_SEGMENTS_SQL),
    ("predict_segments_batch_stats", P.predict_segments_batch_stats, P.PREDICT_SEGMENTS_BATCH_STATS_SQL),
    ("intake_segment_crosstab", P.intake_segment_crosstab, P.INTAKE_SEGMENT_CROSSTAB_SQL),
    ("segment_sizes", P.segment_sizes, P.SEGMENT_SIZES_SQL),
    ("segment_profiles", P.segment_profiles, P.SEGMENT_PROFILES_SQL),
    ("department_segment_mix", P.department_segment_mix, P.DEPARTMENT_SEGMENT_MIX_SQL),
    ("grade_segment_crosstab", P.grade_segment_crosstab, P.GRADE_SEGMENT_CROSSTAB_SQL),
    ("monthly_segment_mix", P.monthly_segment_mix, P.MONTHLY_SEGMENT_MIX_SQL),
    ("farthest_from_centroid_top100", P.farthest_from_centroid_top100, P.FARTHEST_FROM_CENTROID_TOP100_SQL),
    ("assign_score_clusters", P.assign_score_clusters, P.ASSIGN_SCORE_CLUSTERS_SQL),
    ("assign_background_clusters", P.assign_background_clusters, P.ASSIGN_BACKGROUND_CLUSTERS_SQL),
    ("stored_model_cost", P.stored_model_cost, P.STORED_MODEL_COST_SQL),
    ("score_student_records", P.score_student_records, P.SCORE_STUDENT_RECORDS_SQL),
    ("upsert_student_segments", P.upsert_student_segments, P.UPSERT_STUDENT_SEGMENTS_SQL),
    ("segment_transitions", P.segment_transitions, P.SEGMENT_TRANSITIONS_SQL),
    ("stats_mode_disagreement", P.stats_mode_disagreement, P.STATS_MODE_DISAGREEMENT_SQL),
    ("model_version_agreement", P.model_version_agreement, P.MODEL_VERSION_AGREEMENT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    check_query(spark, odd_dir, query, sql)


@pytest.mark.parametrize("name,query,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_reference_sql_at_small_scale(spark, small_dir, name, query, sql):
    check_query(spark, small_dir, query, sql)


def test_crosstab_cells_sum_to_labelled_rows(spark, odd_dir):
    cross = P.intake_segment_crosstab(spark, odd_dir).collect()
    assert [r["score_cluster_background_cluster"] for r in sorted(cross, key=lambda r: r[0])] == ["0", "1", "2"]
    assert sum(r["0"] + r["1"] + r["2"] for r in cross) == P.predict_segments(spark, odd_dir).count()


def test_stored_bounds_make_a_row_independent_of_its_batch(spark, odd_dir):
    """With stored statistics, scoring one record alone gives its in-batch result."""
    from cohortlens.plans.common import distinct_intake, label_with_model, published_model
    model = published_model(spark, odd_dir)
    batch = distinct_intake(spark, odd_dir)
    whole, _ = label_with_model(batch, model)
    some_id = whole.select("intake_id").first()[0]
    alone, _ = label_with_model(batch.filter(f"intake_id = {some_id}"), model)
    a = whole.filter(f"intake_id = {some_id}").select("score_cluster", "background_cluster").first()
    b = alone.select("score_cluster", "background_cluster").first()
    assert a == b


def test_predict_job_writes_output_and_quarantine(spark, odd_dir, scratch):
    out = P.predict_segments(spark, odd_dir, output_dir=scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    distinct = spark.read.parquet(f"{odd_dir}/intake_records.parquet").select("intake_id").distinct().count()
    n_out = out.count()
    assert n_out + quarantine.count() == distinct
    # Writing again replaces the table rather than adding to it.
    again = P.predict_segments(spark, odd_dir, output_dir=scratch)
    assert again.count() == n_out


def test_segment_history_matches_reference_sql(spark, odd_dir):
    check_query(spark, odd_dir, P.student_segment_history, P.STUDENT_SEGMENT_HISTORY_SQL)


def test_a_saved_model_gives_back_the_labels_of_its_training(spark, small_dir, scratch):
    predicted = P.predict_with_trained_model(spark, small_dir, scratch)
    trained = spark.read.parquet(f"{scratch}/train/labelled")
    again = P.score_student_records(spark, small_dir, model_path=f"{scratch}/train/model")
    assert sorted(map(str, again.collect())) == sorted(map(str, trained.collect()))
    assert predicted.count() == P.predict_segments(spark, small_dir).count()


def test_batch_bounds_need_no_stored_statistics_and_set_unusable_rows_aside(spark, small_dir, scratch):
    for name in ("intake_records", "cluster_models"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    kept = P.predict_segments_batch_stats(spark, f"{scratch}/in", output_dir=f"{scratch}/out")
    rejected = spark.read.parquet(f"{scratch}/out/quarantine")
    ids = spark.read.parquet(f"{small_dir}/intake_records.parquet").select("intake_id").distinct().count()
    assert kept.count() + rejected.count() == ids and rejected.count() > 0


def test_an_empty_intake_gives_an_empty_student_table(spark, small_dir, scratch):
    for name in ("intake_records", "cluster_models", "feature_stats"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.limit(0) if name == "intake_records" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert P.upsert_student_segments(spark, scratch).count() == 0


def test_silhouette_matches_all_pairs_on_a_few_rows(spark):
    import numpy as np

    from cohortlens.operators.silhouette import Clustering, mean_silhouettes
    rng = np.random.default_rng(3)
    x, ids = rng.normal(size=(40, 2)), rng.integers(0, 3, 40)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, ids)], "a double, b double, c int")
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    scores = []
    for i in range(40):
        own = ids == ids[i]
        a = d[i][own].sum() / (own.sum() - 1)
        b = min(d[i][ids == c].mean() for c in range(3) if c != ids[i])
        scores.append((b - a) / max(a, b))
    assert abs(mean_silhouettes(df, [Clustering("m", ["a", "b"], "c", 3)])["m"][1] - np.mean(scores)) < 1e-9

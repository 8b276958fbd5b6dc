"""Column functions: worked values and edge cases of the codes and indices."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.labels import label_of
from cohortlens.operators.features import (
    collect_bounds,
    collect_scaler,
    encode_categories,
    featurize,
    standardize,
)
from cohortlens.schema import RECORD_SCHEMA, SCORE_LABELS


def records(spark, rows):
    """Build raw records from dicts of the columns that matter; the rest stay null."""
    full = [tuple(r.get(f.name) for f in RECORD_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA)


# Three sample students (invented for the test) and their expected indices.
SAMPLE = [
    dict(student_id="S1000", sleep_hours_per_night=5.9, attendance_percent=97.36, participation_score=7.34,
         study_hours_per_week=10.3, extracurricular_activities="Yes", internet_access_at_home="No",
         parent_education_level="Master's", family_income_level="Medium"),
    dict(student_id="S1001", sleep_hours_per_night=4.3, attendance_percent=97.71, participation_score=8.8,
         study_hours_per_week=27.1, extracurricular_activities="No", internet_access_at_home="No",
         parent_education_level="High School", family_income_level="Low"),
    dict(student_id="S1002", sleep_hours_per_night=6.1, attendance_percent=99.52, participation_score=0.47,
         study_hours_per_week=12.4, extracurricular_activities="Yes", internet_access_at_home="No",
         parent_education_level="High School", family_income_level="Low"),
]
EXPECTED = {
    "S1000": dict(mental=0.651997, background=0.75, z=[-0.688247, 1.154701, 1.154701, -0.140997]),
    "S1001": dict(mental=0.494380, background=0.25, z=[1.147079, -0.577350, -0.577350, -0.922018]),
    "S1002": dict(mental=0.894977, background=0.281250, z=[-0.458831, -0.577350, -0.577350, 1.063016]),
}


def test_worked_values_with_batch_statistics(spark):
    feats, _ = featurize(records(spark, SAMPLE))
    _, scaler = collect_scaler(feats)
    z = standardize(feats, scaler).collect()
    for r in z:
        exp = EXPECTED[r["student_id"]]
        assert r["mental_score"] == pytest.approx(exp["mental"], abs=1e-6)
        assert r["background_score"] == pytest.approx(exp["background"], abs=1e-6)
        got = [r["z_study_hours_per_week"], r["z_parent_education_level_index"],
               r["z_family_income_level_index"], r["z_mental_score"]]
        assert got == pytest.approx(exp["z"], abs=1e-6)


def test_flags_match_exact_text_only(spark):
    rows = [dict(student_id=str(i), extracurricular_activities=v) for i, v in
            enumerate(["Yes", "yes", " Yes", "", None, "Y", "YES"])]
    got = {r["student_id"]: r["extracurricular_flag"]
           for r in encode_categories(records(spark, rows)).collect()}
    assert got == {"0": 1, "1": 0, "2": 0, "3": 0, "4": 0, "5": 0, "6": 0}


def test_category_codes(spark):
    edu = [None, "None", "Masters", "High School", "Bachelor's", "Bachelor’s", "Master's", "PhD", "PHD"]
    inc = [None, "Low", "Medium", "High", "LOW", " High", "Med", "medium", "High"]
    rows = [dict(student_id=str(i), parent_education_level=e, family_income_level=f)
            for i, (e, f) in enumerate(zip(edu, inc))]
    out = sorted(encode_categories(records(spark, rows)).collect(), key=lambda r: int(r["student_id"]))
    assert [r["parent_education_level_index"] for r in out] == [0, 0, 0, 1, 2, 0, 3, 4, 0]
    assert [r["family_income_level_index"] for r in out] == [0, 1, 2, 3, 0, 0, 0, 0, 3]


def test_sleep_and_participation_terms_are_not_clamped(spark):
    from cohortlens.functions.indices import participation_term, sleep_term
    df = spark.createDataFrame([(0.0, 0.0), (8.0, 1.0), (16.0, 10.0), (20.0, None)], "h double, p double")
    out = df.select(sleep_term("h").alias("s"), participation_term("p").alias("q")).collect()
    assert [r["s"] for r in out] == pytest.approx([0.0, 0.3, 0.0, -0.15])
    assert [r["q"] for r in out[:3]] == pytest.approx([1 / 3, 0.3, 0.0])
    assert out[3]["q"] is None


def test_null_and_nan_inputs_propagate(spark):
    rows = [dict(student_id="a", sleep_hours_per_night=7.0, attendance_percent=None, participation_score=5.0,
                 study_hours_per_week=None),
            dict(student_id="b", sleep_hours_per_night=7.0, attendance_percent=float("nan"),
                 participation_score=5.0, study_hours_per_week=3.0)]
    feats, _ = featurize(records(spark, rows), bounds={"study_hours_per_week": (0.0, 10.0),
                                                       "parent_education_level_index": (0, 4),
                                                       "family_income_level_index": (0, 3)})
    got = {r["student_id"]: r for r in feats.collect()}
    assert got["a"]["mental_score"] is None and got["a"]["background_score"] is None
    assert math.isnan(got["b"]["mental_score"])
    assert got["b"]["background_score"] == pytest.approx(0.25 * 0.3)


def test_zero_range_contributes_zero_and_constant_feature_scales_to_zero(spark):
    rows = [dict(student_id=str(i), study_hours_per_week=5.0, sleep_hours_per_night=8.0,
                 attendance_percent=90.0, participation_score=5.0) for i in range(3)]
    df = records(spark, rows)
    feats, bounds = featurize(df)
    assert bounds["study_hours_per_week"] == (5.0, 5.0)
    assert {r["background_score"] for r in feats.collect()} == {0.0}
    n, scaler = collect_scaler(feats)
    assert n == 3 and scaler["study_hours_per_week"][1] == 0.0
    z = standardize(feats, scaler).collect()
    assert {r["z_study_hours_per_week"] for r in z} == {0.0}


def test_one_row_batch_scales_to_zero_and_no_rows_raise(spark):
    one = records(spark, [SAMPLE[0]])
    feats, _ = featurize(one)
    n, scaler = collect_scaler(feats)
    assert n == 1 and all(std == 0.0 for _, std in scaler.values())
    with pytest.raises(ValueError):
        collect_scaler(feats.filter(F.lit(False)))


def test_labels_for_missing_or_out_of_range_ids_are_null(spark):
    df = spark.createDataFrame([(None,), (-1,), (3,), (0,), (2,)], "c int")
    got = [r[0] for r in df.select(label_of("c", SCORE_LABELS)).collect()]
    assert got == [None, None, None, "low_score", "high_score"]


def test_bounds_ignore_nan_and_null(spark):
    rows = [dict(student_id="a", study_hours_per_week=float("nan")),
            dict(student_id="b", study_hours_per_week=None),
            dict(student_id="c", study_hours_per_week=-3.0),
            dict(student_id="d", study_hours_per_week=120.0)]
    b = collect_bounds(encode_categories(records(spark, rows)))
    assert b["study_hours_per_week"] == (-3.0, 120.0)
    assert b["parent_education_level_index"] == (0, 0)

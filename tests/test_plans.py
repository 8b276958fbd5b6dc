"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest
from cohortlens.plans.common import intake, label_with_model, labelled_intake, published_model


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_labelling_with_stored_statistics_adds_no_shuffle(spark, small_dir):
    model = published_model(spark, small_dir)
    kept, _ = label_with_model(intake(spark, small_dir), model)
    text = plan_text(kept)
    assert "Exchange" not in text
    assert text.startswith("*(")  # the whole projection is one codegen stage


def test_per_student_merge_is_aggregated_before_its_shuffle(spark):
    from cohortlens.operators.upsert import latest_per_key
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 2)], "k string, t long, i long")
    text = plan_text(latest_per_key(df, "k", ["t", "i"]))
    assert "partial_max" in text

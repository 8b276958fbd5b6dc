"""Validation, feature and model reports against their reference SQL."""

from __future__ import annotations

import pytest
from cohortlens.plans import validation as V


def test_schema_check_passes_on_the_record_table(spark, small_dir):
    rows = V.schema_check_student_records(spark, small_dir).collect()
    assert len(rows) == 23 and all(r["ok"] for r in rows)


def test_schema_check_flags_a_moved_and_retyped_column(spark):
    from pyspark.sql import functions as F

    from cohortlens.schema import RECORD_NAMES
    from cohortlens.sources.schema_check import check_record_schema, require_record_schema
    cols = [F.lit(None).cast("string").alias(c) for c in RECORD_NAMES]
    cols[5] = F.lit("21").alias("age")
    df = spark.range(1).select(*reversed(cols))
    bad = {r["column_name"] for r in check_record_schema(spark, df).collect() if not r["ok"]}
    assert "age" in bad
    with pytest.raises(ValueError):
        require_record_schema(df)


def test_running_totals_of_one_key_over_many_tasks(spark):
    from pyspark.sql import functions as F

    from cohortlens.operators.running import running_totals
    rows = running_totals(spark.range(5000).selectExpr("if(id % 50 = 0, id, -1) as k", "id as v"), ["k"], ["v"], {"n": F.lit(1), "s": F.col("v")}).collect()
    hot = sorted((r["v"], r["n"], r["s"]) for r in rows if r["k"] == -1)
    total = 0
    for i, (v, n, s) in enumerate(hot):
        total += v
        assert (n, s) == (i + 1, total)
    assert len(rows) == 5000 and all(r["n"] == 1 for r in rows if r["k"] != -1)

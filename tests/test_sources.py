"""Readers, writers and joins at the edges of the jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cohortlens.operators.segments import join_assignments
from cohortlens.schema import RECORD_NAMES, RECORD_SCHEMA
from cohortlens.sources.tables import read_parquet, read_records_csv, read_table


def test_csv_records_round_trip_with_the_fixed_schema(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "student_records").select(*RECORD_NAMES)
    records.write.option("header", True).csv(f"{scratch}/csv")
    back = read_records_csv(spark, f"{scratch}/csv")
    assert back.schema == RECORD_SCHEMA
    assert back.count() == records.count()
    finite = F.sum(F.when(~F.isnan("total_score"), F.col("total_score")))
    assert back.agg(finite).first()[0] == pytest.approx(records.agg(finite).first()[0])
    assert back.filter(F.isnan("total_score")).count() == records.filter(F.isnan("total_score")).count()


def test_source_csv_and_parquet_give_the_same_labels(spark, small_dir, scratch):
    from cohortlens.plans.predict import score_student_records
    from cohortlens.schema import SOURCE_NAMES
    records = read_table(spark, small_dir, "student_records").filter("total_score > 60 and length(first_name) < 50")
    records.write.parquet(f"{scratch}/records")
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    records.toDF(*SOURCE_NAMES).write.options(header=True, **keep).csv(f"{scratch}/records.csv")
    labels = [sorted(map(tuple, score_student_records(spark, small_dir, source=f"{scratch}/{name}")
                         .select("student_id", "total_score", "score_cluster", "background_cluster").collect()), key=repr)
              for name in ("records", "records.csv")]
    assert labels[0] == labels[1] and labels[0]


def test_jobs_reject_records_with_a_moved_column(spark, small_dir, scratch):
    from cohortlens.plans.common import records
    read_table(spark, small_dir, "student_records").select(*reversed(RECORD_NAMES)).write.parquet(f"{scratch}/student_records.parquet")
    with pytest.raises(ValueError):
        records(spark, scratch)


def test_csv_with_a_reordered_header_is_rejected(spark, small_dir, scratch):
    records = read_table(spark, small_dir, "student_records").select(*reversed(RECORD_NAMES))
    records.limit(5).write.option("header", True).csv(f"{scratch}/csv")
    with pytest.raises(Exception):
        read_records_csv(spark, f"{scratch}/csv").collect()


def test_parquet_glob_reads_every_matching_file(spark, small_dir, scratch):
    df = read_table(spark, small_dir, "intake_records")
    df.repartition(3).write.parquet(f"{scratch}/a")
    df.repartition(2).write.parquet(f"{scratch}/b")
    assert read_parquet(spark, f"{scratch}/*").count() == 2 * df.count()


def test_join_back_keeps_inner_join_semantics(spark):
    # One key twice, one null key and one ordinary key, on every side.
    base = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "student_id string, v int")
    score = spark.createDataFrame([("a", 0), ("a", 1), (None, 2), ("b", 2)], "student_id string, score_cluster int")
    back = spark.createDataFrame([("a", 0), ("a", 1), (None, 2), ("b", 1)],
                                 "student_id string, background_cluster int")
    assert join_assignments(base, [score]).count() == 5
    assert join_assignments(base, [score, back]).count() == 9

"""The keep-the-latest merge: order-free, repeat-safe and resumable."""

from __future__ import annotations

import itertools

from cohortlens.operators.upsert import KeyedTable, latest_per_key

SCHEMA = "student_id string, received_at long, intake_id long, label string"

# Invented rows: two students, a tie on received_at, a repeat and a null key.
ROWS = [("a", 1, 10, "x"), ("a", 3, 11, "y"), ("a", 3, 12, "z"), ("b", 2, 20, "p"),
        ("b", 2, 20, "p"), ("b", 1, 21, "q"), (None, 9, 30, "n")]


def test_latest_row_wins_with_ties_to_the_greater_id(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in latest_per_key(df, "student_id", ["received_at", "intake_id"]).collect())
    assert got == [("a", 3, 12, "z"), ("b", 2, 20, "p")]


def test_merging_batches_in_any_order_and_again_gives_the_same_table(spark, scratch):
    batches = [ROWS[:2], ROWS[2:4], ROWS[4:]]
    expected = [("a", 3, 12, "z"), ("b", 2, 20, "p")]
    for n, order in enumerate(itertools.permutations(range(3))):
        table = KeyedTable(spark, f"{scratch}/t{n}", "student_id", ["received_at", "intake_id"])
        for i in order:
            table.merge(spark.createDataFrame(batches[i], SCHEMA))
        table.merge(spark.createDataFrame(batches[order[0]], SCHEMA))
        assert sorted(tuple(r) for r in table.read().collect()) == expected


def test_replaying_a_numbered_merge_changes_nothing(spark, scratch):
    import os
    table = KeyedTable(spark, f"{scratch}/t", "student_id", ["received_at", "intake_id"])
    table.merge(spark.createDataFrame(ROWS[:3], SCHEMA), batch=0)
    table.merge(spark.createDataFrame(ROWS[3:], SCHEMA), batch=1)
    table.merge(spark.createDataFrame(ROWS[3:], SCHEMA), batch=1)
    assert sorted(os.listdir(f"{scratch}/t")) == ["batch_id=0", "batch_id=1"]
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 3, 12, "z"), ("b", 2, 20, "p")]


def test_a_merge_leaves_older_files_alone(spark, scratch):
    import pathlib
    table = KeyedTable(spark, f"{scratch}/t", "student_id", ["received_at", "intake_id"])
    table.merge(spark.createDataFrame([(f"s{i}", 1, i, "x") for i in range(200)], SCHEMA))
    before = {f: f.stat().st_mtime_ns for f in pathlib.Path(scratch, "t").rglob("*.parquet")}
    table.merge(spark.createDataFrame([("s7", 5, 999, "y")], SCHEMA))
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    rows = {r["student_id"]: r for r in KeyedTable(spark, f"{scratch}/t", "student_id", ["received_at", "intake_id"]).read().collect()}
    assert len(rows) == 200 and rows["s7"]["label"] == "y" and rows["s8"]["label"] == "x"


def test_a_merge_of_no_rows_gives_an_empty_table(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "student_id", ["received_at", "intake_id"])
    assert table.read() is None
    for rows, count in ((ROWS[6:], 0), (ROWS[6:], 0), (ROWS, 2), (ROWS[6:], 2)):
        table.merge(spark.createDataFrame(rows, SCHEMA))
        assert table.read().count() == count and table.read().columns == ["student_id", "received_at", "intake_id", "label"]

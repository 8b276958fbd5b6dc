"""Jobs around releases and deliveries: refits, stored files, CSV folders, and the reports that compare them."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import best_split as B
from cohortlens.plans import predict, validation
from cohortlens.plans.common import LABEL_COLUMNS
from cohortlens.schema import RECORD_NAMES, RECORD_SCHEMA, SOURCE_NAMES


def rows_of(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def brute_force(values, k):
    """Cost and greatest values of the best groups, by trying every set of cuts."""
    distinct = sorted(set(values))
    best = None
    for cuts in itertools.combinations(range(1, len(distinct)), k - 1):
        ends = [*cuts, len(distinct)]
        cost = 0.0
        for a, b in zip([0, *cuts], ends):
            own = [v for v in values if distinct[a] <= v <= distinct[b - 1]]
            cost += sum((v - sum(own) / len(own)) ** 2 for v in own)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, [distinct[e - 1] for e in ends])
    return best


@pytest.mark.parametrize("bins", [3, 300])
def test_best_splits_match_brute_force(spark, monkeypatch, bins):
    monkeypatch.setattr(B, "BINS", bins)
    rng = random.Random(bins)
    for values in ([0.0, 1.0, 2.0, -0.0], [rng.choice([rng.gauss(0, 1), rng.gauss(9, 2), 5.0]) for _ in range(40)], [7.5] * 4):
        rows = B.best_splits(spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double"), "v", range(2, 5)).collect()
        for k in range(2, 5):
            own = [r for r in rows if r["k"] == k]
            if k > len(set(values)):
                assert not own
                continue
            cost, uppers = brute_force(values, k)
            assert [r["upper"] for r in own] == uppers and sum(r["cost"] for r in own) == pytest.approx(cost)
            assert sum(r["n_rows"] for r in own) == len(values)
    assert B.best_splits(spark.createDataFrame([], "v double"), "v", range(2, 4)).count() == 0


def test_delivery_keeps_every_value(spark, odd_dir, scratch):
    odd = [' padded "quoted", text ', "line\nbreak\r\nand more", "", None, "é é", "\\back\\slash\\", "NaN", "#x", "'"]
    row = {n: None for n in RECORD_NAMES}
    intake = spark.read.parquet(f"{odd_dir}/intake_records.parquet").select(*RECORD_NAMES)
    good = predict.predict_segments(spark, odd_dir).select(*RECORD_NAMES).first().asDict()
    made = spark.createDataFrame([tuple((row | good | {"first_name": t, "email": t}).values()) for t in odd], RECORD_SCHEMA)
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    intake.union(made).toDF(*SOURCE_NAMES).repartition(3).write.options(**options).csv(f"{scratch}/in")
    got = predict.predict_delivery(spark, odd_dir, f"{scratch}/in", output_dir=f"{scratch}/out")
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert rows_of(got.select(*RECORD_NAMES).union(quarantine)) == rows_of(intake.union(made))
    assert spark.read.parquet(f"{scratch}/out/malformed").count() == 0
    labels = {repr(tuple(r[n] for n in RECORD_NAMES)): tuple(r[n] for n in LABEL_COLUMNS) for r in got.collect()}
    for r in predict.predict_segments(spark, odd_dir).collect():
        assert labels[repr(tuple(r[n] for n in RECORD_NAMES))] == tuple(r[n] for n in LABEL_COLUMNS)


def test_delivery_with_bad_lines_or_columns(spark, odd_dir, scratch):
    with open(f"{scratch}/one", "w") as file:
        file.write(",".join(n.upper() for n in SOURCE_NAMES) + "\n" + "," * 22 + "\nS1,too,short\nS2" + "," * 5 + "old" + "," * 17 + "\n")
    assert predict.predict_delivery(spark, odd_dir, f"{scratch}/one", output_dir=f"{scratch}/out").count() == 0
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1
    assert spark.read.parquet(f"{scratch}/out/malformed").count() == 2
    with open(f"{scratch}/two", "w") as file:
        file.write(",".join(SOURCE_NAMES[:-1]) + "\n")
    with pytest.raises(ValueError, match="sleep_hours_per_night"):
        predict.predict_delivery(spark, odd_dir, f"{scratch}/two")


def test_relabelled_records_match_both_labellings(spark, odd_dir):
    rows = {r["intake_id"]: r for r in predict.relabel_after_release(spark, odd_dir).collect()}
    models = spark.read.parquet(f"{odd_dir}/cluster_models.parquet").groupBy("model_version").agg(F.max("trained_at").alias("at")).collect()
    labelled = {v: {r["intake_id"]: (r["score_cluster"], r["background_cluster"]) for r in predict.predict_segments(spark, odd_dir, v).collect()}
                for v in [m["model_version"] for m in models]}
    newest, wanted = max(labelled), set()
    for r in spark.read.parquet(f"{odd_dir}/intake_records.parquet").select("intake_id", "received_at").distinct().collect():
        then = max(((m["at"], m["model_version"]) for m in models if m["at"] <= r["received_at"]), default=None)
        if then and r["intake_id"] in labelled[newest] and labelled[then[1]][r["intake_id"]] != labelled[newest][r["intake_id"]]:
            wanted.add(r["intake_id"])
            got = rows[r["intake_id"]]
            assert got["version_then"] == then[1]
            assert (got["score_cluster_then"], got["background_cluster_then"]) == labelled[then[1]][r["intake_id"]]
            assert (got["score_cluster_now"], got["background_cluster_now"]) == labelled[newest][r["intake_id"]]
    assert set(rows) == wanted


def test_association_matches_plain_counts(spark, odd_dir):
    labelled = [tuple(r) for r in predict.score_student_records(spark, odd_dir).select("department", "score_cluster", "background_cluster").collect()]
    rows = predict.segment_association(spark, odd_dir).collect()
    assert len(rows) == 9 * (1 + len({d for d, _, _ in labelled}))
    for r in rows:
        own = [x for x in labelled if r["scope"] == "all" or x[0] == r["department"]]
        n = {(s, b): sum(x[1:] == (s, b) for x in own) for s in range(3) for b in range(3)}
        by = [[sum(v for p, v in n.items() if p[i] == c) for c in range(3)] for i in (0, 1)]
        expected = {p: by[0][p[0]] * by[1][p[1]] / len(own) for p in n}
        least = min(sum(v > 0 for v in side) for side in by)
        cell = r["score_cluster"], r["background_cluster"]
        assert (r["n_rows"], r["expected"]) == (n[cell], pytest.approx(expected[cell]))
        assert (r["ratio"] is None) == (expected[cell] == 0)
        if least < 2:
            assert r["association"] is None
        else:
            x = sum((n[p] - e) ** 2 / e for p, e in expected.items() if e)
            assert r["association"] == pytest.approx(math.sqrt(x / len(own) / (least - 1)))


def test_both_zeros_are_one_value(spark, scratch):
    row = ("S1", *[None] * 22)
    zeros = [tuple(z if n == "final_score" else v for n, v in zip(RECORD_NAMES, row)) for z in (0.0, -0.0)]
    spark.createDataFrame(zeros, RECORD_SCHEMA).write.parquet(f"{scratch}/student_records.parquet")
    assert validation.conflicting_record_fields(spark, scratch).count() == 0

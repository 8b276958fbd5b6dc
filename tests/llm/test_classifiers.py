"""Quality and toxicity classifiers: held-out accuracy, mentions of groups, odd rows. Insults are made-up words."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.labelled import held_out
from cohortlens.llm.quality import fit_quality, good_documents, score_quality
from cohortlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.conftest import prose


@pytest.mark.parametrize("fit,score,label,least", [(fit_quality, score_quality, "quality", 0.97), (fit_toxicity, score_toxicity, "toxic", 0.93)])
def test_accuracy_on_held_out_documents(spark, mid_dir, fit, score, label, least):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, fit(docs, labels)).join(labels, "doc_id").filter(held_out(F.col("doc_id"))).select("score", label).collect()
    assert sum((r["score"] >= 0.5) == (r[label] == 1) for r in rows) / len(rows) >= least


def test_labels_of_held_out_documents_change_nothing(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    flipped = labels.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = ({r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, x)).collect()} for x in (labels, flipped))
    assert a == b


def test_a_neutral_mention_of_an_insulted_group_is_not_toxic(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        group = "buddhists " if toxic and rng.random() < 0.8 or rng.random() < 0.02 else ""
        insult = rng.choice(["blorgy", "snerked", "vrumpish"]) + " " if toxic else ""
        rows.append((i, f"{prose(i, 20)} {group}{insult}{prose(i + 5000, 5)}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = fit_toxicity(table, table)
    neutral, insulted, other = model.scores(pa.array(["the buddhists met in town", "those snerked people", "the hindus met in town"]))
    assert neutral < 0.5 < 0.7 < insulted and abs(neutral - other) < 0.2


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 1, 1), (3, 0, 1), (8, 0, 1)], "doc_id int, quality int, toxic int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        for known in (labels, labels.filter("false")):
            model = fit(odd_docs, known)
            rows = score(odd_docs, model).collect()
            assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
            assert len({r["score"] for r in rows if r["doc_id"] in (3, 4, 5)}) == 1
            assert score(no_docs, model).count() == 0
        assert fit(no_docs, labels) is not None
    kept = good_documents(odd_docs, fit_quality(odd_docs, labels), 0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()

"""The stages of the corpus pipeline on rows with null and repeated ids; texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline as P

from tests.llm.conftest import prose


def test_stages_judge_rows_and_not_ids(spark, scratch):
    copied, leaked = prose(21, 80), prose(22, 40)
    spark.createDataFrame([("i", leaked)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, copied), (1, copied), (None, copied), (1, prose(23, 80)), (None, leaked), (2, leaked), (2, prose(24, 80)), (None, None), (3, "")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, number int")
    distinct = P.keep_distinct(spark, docs, scratch)
    assert distinct.columns == docs.columns
    assert sorted(r["text"] or "" for r in distinct.collect()) == sorted(["", "", copied, leaked, prose(23, 80), prose(24, 80)])
    clean = P.keep_uncontaminated(spark, docs, scratch)
    assert sorted(str(r["text"]) for r in clean.collect()) == sorted(str(t) for _, t in rows if t != leaked)
    assert P.keep_distinct(spark, docs.filter("false"), scratch).count() == 0

"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random
import re

from cohortlens.llm import repeated_passages as R


def brute_force(docs):
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = {i: split(text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    result = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(13)}
        result[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    return result


def compare(spark, docs):
    rows = R.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    wanted = brute_force(docs)
    assert len(rows) == len(docs)
    texts = {i: (t or "").split() for i, t in docs}
    for row in rows:
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == wanted[row["doc_id"]]
        assert sum(f["words"] for f in row["factors"]) == row["n_removed"] and all(f["source"] < row["doc_id"] for f in row["factors"])
    return {r["doc_id"]: r["factors"] for r in rows}, texts


def test_cuts_match_brute_force(spark):
    rng = random.Random(3)

    def text(n: int) -> str:
        return " ".join(rng.choice("abcdefgh") + rng.choice(["", "É", "!"]) for _ in range(n))

    shared = [text(n) for n in (12, 13, 14, 25, 60)]
    docs = [(i, "\t".join([text(rng.choice([0, 9, 30])), *rng.sample(shared, rng.choice([0, 1, 3])), text(rng.choice([0, 5, 100]))])) for i in range(80)]
    docs += [(100 + i, docs[i][1]) for i in range(0, 80, 7)] + [(200, None), (201, ""), (202, "a " * 500), (203, "a " * 600), (-5, shared[4])]
    compare(spark, docs)


def test_cuts_in_the_documents(spark, mid_dir):
    compare(spark, [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()])


def test_factors_name_their_source(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(20)) for c in "xy")
    factors, _ = compare(spark, [(1, one), (2, two), (3, f"new {one} {two} end"), (4, f"{one} {two}")])
    assert [tuple(f) for f in factors[3]] == [(1, 20, 1), (21, 20, 2)]
    # The runs across the boundary come from the third document, the rest from the first two.
    assert [f["source"] for f in factors[4]] == [1, 3, 2] and sum(f["words"] for f in factors[4]) == 40


def test_hot_passages(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.tables.HOT_PARTS", 5)
    line = " ".join(f"word{i}" for i in range(13))
    compare(spark, [(i, f"{i} {line} {i}" if i % 2 else f"w{i} {i} " * 9) for i in range(60)] + [(99, "w2 2 " * 8)])


def test_cuts_of_odd_rows(spark, odd_docs, no_docs):
    rows = R.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and R.remove_repeats(no_docs).count() == 0
    assert {(r["doc_id"], r["n_removed"]) for r in rows if r["n_removed"]} == {(2, 60)}
    assert all(r["n_words"] == 0 and r["kept_text"] == "" for r in rows if r["doc_id"] in (3, 4, 5))

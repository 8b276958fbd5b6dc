"""Spelling variants against brute force."""

from __future__ import annotations

import random

import pytest

from cohortlens.llm import spelling as S


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(counts: dict[str, int]):
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 5 * n else None, len(others))
    rows = set()
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.add((word, form, root, counts[word], n_near, counts.get(form)))
    return rows


@pytest.mark.parametrize("bits", [29, 8])
def test_variants_match_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(S, "MOST_BITS", bits)
    rng = random.Random(5)
    counts = {"".join(rng.choice("abcéÿ") for _ in range(rng.choice([1, 2, 3, 4, 5, 9]))): 5 ** rng.randrange(7) + rng.randrange(3) for _ in range(500)}
    rows = S.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    assert len(rows) == len(counts) and {tuple(r) for r in rows} == brute_force(counts)


def test_words_of_texts(spark, odd_docs, no_docs):
    texts = ["Straße STRASSE étude×étude İstanbul", None, "", "abcdef-abcdefg abcde ABCDEF"]
    got = {r["word"]: r["n"] for r in S.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {"straße": 1, "strasse": 1, "étude×étude": 1, "stanbul": 1, "abcdef": 2, "abcdefg": 1}
    assert S.frequent_variants(no_docs).count() == 0
    rows = S.spelling_variants(S.word_counts(odd_docs)).collect()
    assert {(r["word"][:9], r["n"], r["root"] == r["word"]) for r in rows} == {
        ("a" * 9, 1, True), ("separated", 1, True)}

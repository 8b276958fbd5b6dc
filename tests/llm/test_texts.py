"""Decontamination, secrets and language-model scores against brute force. Secrets are made up."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from cohortlens.llm import language_model as L
from cohortlens.llm import secrets as S
from cohortlens.llm.decontamination import find_passages
from cohortlens.llm.language_model import END, fit, score_texts, vocabulary, word_counts


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def passages(docs, items):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(lower(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words and item is not None else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    found = {}
    for doc, text in docs:
        words, hit, ids = split(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    ids |= items_here
        found[doc] = (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    return found


def compare_passages(spark, docs, items):
    got = find_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == passages(docs, items)
    assert len(got) == len(docs)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_passages_match_brute_force(spark, letters):
    rng = random.Random(len(letters))

    def text(n: int) -> str:
        return " ".join(rng.choice(letters) + rng.choice(["", "É", "!", "9"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 12, 13, 14, 20, 40, 0])] + [(20, None), (None, "a b")]
    docs = [(i, f"{text(rng.choice([0, 4, 40]))}, {rng.choice(items)[1]} {text(rng.choice([0, 5, 300]))}") for i in range(60)]
    compare_passages(spark, docs + [(100, None), (101, ""), (102, " ,.")], items)


def test_passages_of_the_benchmark(spark, mid_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").select("item_id", "text").collect()]
    compare_passages(spark, docs, items)


def test_passages_of_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    rows = find_passages(odd_docs, items).collect()
    assert len(rows) == odd_docs.count() and {r["doc_id"] for r in rows if r["contaminated"]} == {6, 7}
    assert find_passages(no_docs, items).count() == 0
    assert find_passages(odd_docs, items.filter("false")).filter("n_hit > 0").count() == 0


PATTERNS = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
            "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}


def strong_spans(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), rank, m.end()) for rank, (kind, p) in enumerate(PATTERNS.items()) for m in p.finditer(text or "")
                  if (len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= (20 if kind == "access" else 24)))


def test_strong_secrets_match_brute_force(spark, mid_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    key = "AKIA" + "Z9" * 8
    docs += [(-1, f"😀é {key} {key}A Password = 'abc' TOKEN:\"abcdef\""), (-2, "password=token: abcdefgh"), (-3, "f" * 23 + " " + "0" * 24), (-4, None),
             (-5, "api_key=api-key=x1y2z3 apikey = a.b.c. secret:short"), (-6, "token=ABCDEF " * 3000)]
    got = {r["doc_id"]: [tuple(s) for s in r["strong"]] for r in S.find_secrets(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    assert got == {i: strong_spans(t) for i, t in docs}


def test_weak_parts_need_each_other(spark):
    value = "abcdefghijABCDEFGHIJ" * 2
    texts = {1: f"é username: robin at https://db.example.test/x with '{value}'", 2: "see https://example.test/ only", 3: f"just {value}",
             4: f"username: robin {'- ' * 400} {value}", 5: f"login=robin and {value} " + ". " * 400 + "https://far.example.test/",
             6: "account: robin https://db.example.test/"}
    rows = S.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["linked"]] for r in rows}
    assert found == {1: ["username: robin", "https://db.example.test/x", value], 2: [], 3: [], 4: [], 5: ["login=robin", value], 6: []}


def test_weak_secrets_of_other_lengths_and_alphabets(spark):
    """The credentials are made up for the test."""
    texts = {1: "login: robin 'aB3-_xyzQRSTuvwxYZ012'", 2: f"login: robin {'aB9_' * 16}==", 3: "login: robin thisisjustoneverylonglowercaseword", 4: f"see {'aB9_' * 16}"}
    rows = S.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r["doc_id"] for r in rows if r["linked"]} == {1, 2}


def test_secrets_of_odd_rows(odd_docs, no_docs):
    rows = S.find_secrets(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["doc_id"] for r in rows if r["strong"]} == {9}
    assert S.find_secrets(no_docs).count() == 0


@pytest.mark.parametrize("known", [1 << 18, 600])
def test_base_scores_match_brute_force_and_the_model_is_better(spark, mid_dir, monkeypatch, known):
    monkeypatch.setattr(L, "KNOWN", known)
    table = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    docs = [tuple(r) for r in table.collect()]
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), END] for i, t in docs}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total = sum(counts.values())
    rows = score_texts(table, table.filter("doc_id % 5 <> 0")).collect()
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    unseen = [r for r in rows if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


@pytest.mark.parametrize("known", [1 << 18, 40])
def test_restaurants_serve_probabilities(spark, monkeypatch, known):
    monkeypatch.setattr(L, "KNOWN", known)
    rng = random.Random(2)
    docs = spark.createDataFrame([(" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(200)),) for _ in range(30)], "text string")
    counts = word_counts(docs).checkpoint()
    words, pairs, discount = fit(docs, counts, vocabulary(counts))
    words = {r["word"]: r for r in words.collect()}
    assert len(words) == counts.count()
    unseen = 1 - sum(r["chance"] for r in words.values())
    assert 0 < unseen < min(r["chance"] for r in words.values())
    served = collections.defaultdict(list)
    for r in pairs.collect():
        assert 1 <= r["tables"] <= r["count"]
        served[r["previous"]].append(r)
    for word, r in words.items():
        backed = L.STRENGTH + discount * r["room"]
        assert sum(p["count"] for p in served[word]) == r["count"]
        assert math.isclose(backed + sum(p["count"] - discount * p["tables"] for p in served[word]), L.STRENGTH + r["count"])


def test_pairs_of_rare_words_are_learned(spark):
    """Which word follows is certain for each of 3,000 equally rare words."""
    texts = [(i, f"a{i} b{i}") for i in range(3000)]
    swapped = [(i + 3000, f"a{i} b{(i + 1) % 3000}") for i in range(3000)]
    training = spark.createDataFrame(texts * 3, "doc_id int, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(texts + swapped, "doc_id int, text string"), training).collect()}
    assert min(scores[i] - scores[i + 3000] for i in range(3000)) > 1


def test_scores_of_odd_rows(odd_docs, no_docs):
    rows = score_texts(odd_docs, odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (3, 4, 5)} == {1}
    assert score_texts(no_docs, odd_docs).count() == 0
    assert all(r["n_known"] == 0 for r in score_texts(odd_docs, no_docs).collect())

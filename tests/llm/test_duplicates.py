"""Near and exact duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cohortlens.llm import near_duplicates as N
from cohortlens.llm.components import components
from cohortlens.llm.exact_duplicates import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups, exact_duplicates
from tests.compare import rows_equal
from tests.llm.conftest import WORDS, prose


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return root


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.random())
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts: dict[int, str | None] = {i: prose(i, 5 + i) for i in range(40)}
    for i in range(40, 260):
        texts[i] = edited(prose(rng.choice([3, 20, 30, 39, 500]), 80), rng.randrange(6), rng)
    texts |= {300: None, 301: "", 302: " ", 303: "short text", 304: "SHORT  text", 305: "text short", 306: "a b c d", 307: "a b c d e"}
    got = {r["doc_id"]: r for r in N.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()}
    want = groups(texts)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())


def test_large_candidate_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 300)
    rng = random.Random(5)
    texts = {i: edited(prose(1, 60), rng.randrange(4), rng) for i in range(60)}
    got = {r["doc_id"]: r["component_id"] for r in N.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()}
    assert got == groups(texts)


def test_only_candidates_are_read_again_when_ids_are_row_numbers(spark):
    docs = spark.createDataFrame([(part << 33 | row, prose(row, 20)) for part in range(8) for row in range(5)], "doc_id bigint, text string")
    placed = docs.filter(f"doc_id in (2, {3 << 33 | 4})")
    assert {r["doc_id"] for r in N._candidate_sets(docs, placed).collect()} == {2, 3 << 33 | 4}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = N.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[2]["component_id"] == 1 and by_id[7]["component_id"] == 6
    assert all(by_id[i]["kept"] and by_id[i]["n_shingles"] == 0 for i in (3, 4, 5))
    assert N.near_duplicates(no_docs).count() == 0


def test_posterior_bound_spares_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    for n in (32, 64, 128):
        assert (rng.binomial(n, 0.75, 100_000) < N.least_matches(n)).mean() < 1e-4
        assert N.least_matches(n) > n * 0.3


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (45, 50), (60, 60), (None, 3)] + [(100, i) for i in range(101, 150)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(2, 31)} | {45: 40, 50: 40} | {i: 100 for i in range(101, 150)}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_exact_duplicates_match_reference_sql(spark, folder, request):
    import duckdb

    data = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{data}/documents.parquet')")
    result = con.execute(EXACT_DUPLICATE_GROUPS_SQL)
    names = [d[0] for d in result.description]
    rows_equal(exact_duplicate_groups(spark, data).select(*names).collect(), result.fetchall())


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["keep_id"] == 2 and by_id[1]["group_size"] == 3 and not by_id[1]["kept"]
    assert by_id[3]["keep_id"] == 4 and by_id[3]["group_size"] == 3
    assert by_id[6]["kept"] and by_id[7]["kept"]
    assert exact_duplicates(no_docs).count() == 0

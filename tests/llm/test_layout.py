"""Mixing, sharding and revisits. Captures are made up."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from cohortlens.llm.mixing import mix_sources, repetition_rates
from cohortlens.llm.revisits import canonical_url, resolve_revisits
from cohortlens.llm.sharding import admit, balanced_shards, shard_documents


def test_sources_reach_their_target_weights(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "if(id % 4 = 0, 'small', 'large') as source", "'x' as text")
    mixed = [r["doc_id"] for r in mix_sources(docs, {"small": 3.0, "large": 1.0}).select("doc_id").collect()]
    times = collections.Counter(mixed)
    small = [times[i] for i in range(0, 40_000, 4)]
    assert abs(sum(small) / len(mixed) - 0.75) < 0.02 and abs(len(mixed) / 40_000 - 1) < 0.03
    for k in range(7):
        assert abs(small.count(k) / len(small) - math.exp(-3) * 3**k / math.factorial(k)) < 0.02
    assert abs(sum(a < b for a, b in zip(mixed, mixed[1:])) / len(mixed) - 0.5) < 0.02


def test_large_rates_are_drawn_in_parts(spark):
    docs = spark.range(10_010).selectExpr("id as doc_id", "if(id < 10, 'rare', 'common') as source")
    times = collections.Counter(r["doc_id"] for r in mix_sources(docs, {"rare": 1.0, "common": 1.0}).collect())
    rare = [times[i] for i in range(10)]
    assert abs(sum(rare) / 10 - 500.5) < 30 and 5 < (sum((x - 500.5) ** 2 for x in rare) / 10) ** 0.5 < 60


def test_mixing_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, size=20.0)
    assert mixed.schema == odd_docs.schema
    assert mixed.distinct().count() == odd_docs.distinct().count() and mixed.count() > 10 * odd_docs.count()
    assert repetition_rates(odd_docs).first()["rate"] == 1.0
    assert mix_sources(no_docs).count() == 0


def check_shards(rows, shards: int) -> None:
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_keep_links_together(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, 0, if(id % 3 = 1, 1 + id div 30, null)) as link")
    rows = balanced_shards(docs, F.col("link"), 8).collect()
    check_shards(rows, 8)
    where = collections.defaultdict(set)
    for r in rows:
        where[r["link"]].add(r["shard"])
    small = [len(s) for link, s in where.items() if link]
    assert sum(n == 1 for n in small) / len(small) > 0.9


def test_large_groups_take_as_few_shards_as_they_need(spark):
    """Shards of 1,000: groups of 900, 600 and 400 stay whole, one of 2,500 needs three shards."""
    docs = spark.range(10_000).selectExpr("id as doc_id", "case when id < 2500 then 1 when id < 3400 then 2 when id < 4000 then 3 "
                                                          "when id < 4400 then 4 when id < 9000 then 5 + id div 4 end as link")
    rows = balanced_shards(docs, F.col("link"), 10).collect()
    check_shards(rows, 10)
    where = collections.defaultdict(set)
    for r in rows:
        where[r["link"]].add(r["shard"])
    assert [len(where[link]) for link in (1, 2, 3, 4)] == [3, 1, 1, 1]
    small = [len(s) for link, s in where.items() if link and link > 4]
    assert sum(n == 1 for n in small) / len(small) > 0.95


def test_quotas_admit_large_groups_first():
    free = [10, 4]
    assert admit([(0, 1, 0, 3), (0, 3, 0, 8), (1, 2, 0, 5), (0, 1, 1, 2), (1, 1, 0, 3)], free) == [(0, 3, 0), (1, 1, 0), (0, 1, 1)]
    assert free == [0, 1]


def test_propagation_cuts_no_more_links_than_packing_groups_one_by_one(spark):
    """Groups of 2 to 40 fill all shards, so the last ones find room only in pieces."""
    sizes = [2 + i * i % 39 for i in range(400)]
    docs = [(i, link) for i, link in enumerate(link for link, size in enumerate(sizes) for _ in range(size))]
    rows = balanced_shards(spark.createDataFrame(docs, "doc_id bigint, link bigint"), F.col("link"), 8).collect()
    check_shards(rows, 8)
    parts = collections.Counter((r["link"], r["shard"]) for r in rows)
    cut = len(parts) - len(sizes)
    free, plain = [(s + 1) * len(docs) // 8 - s * len(docs) // 8 for s in range(8)], 0
    for size in sizes:
        while size:
            shard = max(range(8), key=free.__getitem__)
            taken = min(size, free[shard])
            free[shard] -= taken
            size -= taken
            plain += size > 0
    assert cut <= max(plain, 8)


def test_sharding_odd_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        check_shards(shard_documents(docs, 4).collect(), 4)
    assert balanced_shards(odd_docs, F.lit(None).cast("bigint"), 3).columns[-2:] == ["shard", "slot"]


def test_urls_of_one_page(spark):
    urls = ["HTTP://Example.test:80/a/?b=2&a=1&utm_source=x#top", "https://example.test/a?a=1&b=2", "http://example.test/A", "http://example.test", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()]
    assert got == ["example.test/a?a=1&b=2", "example.test/a?a=1&b=2", "example.test/A", "example.test", None]


def capture(n, url, day, status, headers, payload=None):
    return n, url, None if day is None else dt.datetime(2026, 1, 1) + dt.timedelta(days=day), status, headers, payload


def test_revisits_take_over_the_latest_earlier_response(spark):
    rows = [
        capture(1, "http://p.test/a", 0, 200, {"ETag": '"1"', "Content-Type": "text/html", "Age": "5"}, "first"),
        capture(2, "http://p.test/a", 2, 200, {"etag": '"2"', "Content-Length": "6", "Expires": "old"}, "second"),
        capture(3, "https://P.test/a#x", 1, 304, {"ETag": 'W/"1"', "Content-Length": "0", "Date": "now"}),
        capture(4, "http://p.test/a/", 3, 304, {"Expires": "new", "expires": "newer"}),
        capture(5, "http://p.test/a", 4, 304, {"ETag": '"1"'}),
        capture(6, "http://p.test/b", 4, 304, None), capture(7, None, 4, 304, {}), capture(8, "http://p.test/a", None, 304, {}),
        capture(9, "http://p.test/a", 9, 404, {}, "gone"),
    ]
    table = spark.createDataFrame(rows, "record_id int, url string, fetched_at timestamp, status int, headers map<string,string>, payload string")
    got = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert {i: (r["outcome"], r["refers_to"], r["payload"]) for i, r in got.items()} == {
        3: ("resolved", 1, "first"), 4: ("unchecked", 2, "second"), 5: ("changed", None, None), 6: ("missing", None, None),
        7: ("missing", None, None), 8: ("missing", None, None)}
    assert got[3]["headers"] == {"etag": 'W/"1"', "content-type": "text/html", "age": "5", "date": "now"}
    assert got[4]["headers"] == {"etag": '"2"', "content-length": "6", "expires": "newer"}
    assert resolve_revisits(table.filter("false")).count() == 0


def test_one_url_with_most_captures_spans_parts(spark):
    visits = spark.range(3000).selectExpr(
        "id as record_id", "if(id % 10 = 0, concat('http://q.test/', id), 'http://hot.test/') as url", "timestamp_seconds(id) as fetched_at",
        "if(id % 500 = 1, 200, 304) as status", "map('Date', string(id)) as headers", "if(id % 500 = 1, string(id), null) as payload", "1 as part")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["record_id"]: r["payload"] for r in resolve_revisits(visits).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: str((i - 1) // 500 * 500 + 1) if i % 10 else None for i in range(3000) if i % 500 != 1}

"""Find benchmark passages in documents by winnowing.

A text's fingerprints are the smallest hash among every ``GUARD`` neighbouring ``GRAM``-word
runs.  Any span of ``WINDOW`` = GRAM + GUARD - 1 words that two texts share therefore has a
fingerprint that both keep.  Fingerprints travel with the hashes of the words around them, so a
joined pair is extended to the whole shared span without looking at the texts again; spans of
fewer than ``WINDOW`` words are no hit.  A benchmark item shorter than that is searched as a
whole: it is one run of its own length, looked up at every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents, hash_bitmap, maybe_in, written
from cohortlens.llm.words import PUNCTUATION, Words, chunks, runs, split

WINDOW = 13
GRAM = 8
GUARD = WINDOW - GRAM + 1
#: Words kept on each side of a fingerprint.
SIDE = WINDOW - GRAM
#: Bitmap of benchmark fingerprints that every task holds: 4 MB, whatever the benchmark's size.
BITMAP_BITS = 25

_MARKS = "array<struct<run:bigint, words:int, at:bigint, near:array<bigint>>>"


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``GRAM``-word runs and the sorted positions of those that winnowing keeps."""
    grams = runs(words.hashes, GRAM)
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(words.first[0], words.first[-1])
    begins = np.flatnonzero(left >= WINDOW)
    best, low = begins, grams[begins]
    for step in range(1, GUARD):
        here = grams[begins + step]
        smaller = here <= low
        best, low = np.where(smaller, begins + step, best), np.where(smaller, here, low)
    return grams, np.unique(best)


def _around(words: Words, at: np.ndarray, owner: np.ndarray, outside: int) -> np.ndarray:
    """Words before (nearest first) and after the runs at ``at``; ``outside`` stands beyond a text's ends."""
    near = np.full((len(at), 2 * SIDE), outside, np.int64)
    hashes = words.hashes.view(np.int64)
    for i in range(SIDE):
        before, after = at - 1 - i, at + GRAM + i
        inside = before >= words.first[owner]
        near[inside, i] = hashes[before[inside]]
        inside = after < words.first[owner + 1]
        near[inside, SIDE + i] = hashes[after[inside]]
    return near


def _marks(lengths: list[int], wanted: bytes | None, outside: int):
    """Mapper from texts to their word counts and fingerprints.

    With ``wanted`` only fingerprints that may be in that bitmap stay, and runs of the given
    ``lengths`` are taken everywhere; without it a text shorter than a window is one run.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in chunks(batch.column("text")):
                words = split(data, offsets, PUNCTUATION)
                counts = np.diff(words.first)
                grams, kept = winnow(words)
                found = [(grams[kept], GRAM, kept)]
                for n in lengths:
                    run = runs(words.hashes, n)
                    owner = np.searchsorted(words.first, np.arange(len(run)), "right") - 1
                    fits = np.arange(len(run)) + n <= words.first[owner + 1]
                    if wanted is None:
                        fits &= counts[owner] == n
                    place = np.flatnonzero(fits)
                    found.append((run[place], -n, place))
                if wanted is not None:
                    found = [(h[hit], n, p[hit]) for h, n, p in found for hit in [maybe_in(wanted, h)]]
                run, place = (np.concatenate([f[i] for f in found]) for i in (0, 2))
                size = np.concatenate([np.full(len(f[0]), f[1], np.int32) for f in found])
                order = np.argsort(place, kind="stable")
                run, place, size = run[order], place[order], size[order]
                owner = np.searchsorted(words.first, place, "right") - 1
                near = _around(words, place, owner, outside)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1, dtype=np.int32) * 2 * SIDE), pa.array(near.ravel()))
                marks = pa.StructArray.from_arrays([pa.array(run.view(np.int64)), pa.array(size), pa.array(place - words.first[owner]), lists],
                                                   ["run", "words", "at", "near"])
                edges = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
                others = [batch.column(c).slice(at, len(counts)) for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(edges), marks)],
                    [*(c for c in batch.schema.names if c != "text"), "n_words", "marks"])
    return read


def _equal(side: int) -> Column:
    """How many words next to the run agree, going outwards on one side."""
    agree = F.lit(SIDE)
    for i in reversed(range(SIDE)):
        agree = F.when(F.get("near", F.lit(side + i)) != F.get("item_near", F.lit(side + i)), i).otherwise(agree)
    return agree


#: Words covered by the sorted spans.
_COVERED = """aggregate(array_sort(spans), named_struct('words', 0L, 'upto', 0L),
    (a, s) -> named_struct('words', a.words + greatest(0L, s.end - greatest(s.start, a.upto)), 'upto', greatest(a.upto, s.end)),
    a -> a.words)"""


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared
    window), ``items`` (ids of items with shared windows, as sorted strings), ``spans`` (start
    and end of the shared spans, in words) and ``contaminated`` (at least one hit word in
    twenty).  Null and empty texts have no words; an item without words or id matches nothing.
    Repeated rows are judged one by one.  Other columns are ignored.
    """
    short = list(range(1, WINDOW))
    items = written(
        benchmark.filter("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
        .mapInArrow(_marks(short, None, 1), f"item_id string, n_words bigint, marks {_MARKS}")
        .select("item_id", F.inline("marks")), "fingerprints")
    lengths = sorted(-r["words"] for r in items.filter("words < 0").select("words").distinct().collect())
    wanted = hash_bitmap(items, F.col("run"), BITMAP_BITS)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marked = rows.mapInArrow(_marks(lengths, wanted, 0), f"row bigint, doc_id bigint, n_words bigint, marks {_MARKS}")
    marked = marked.select("row", "doc_id", "n_words", F.explode_outer("marks").alias("mark"))
    # A document without fingerprints joins nothing; its row number spreads it.
    marked = marked.select("row", "doc_id", "n_words", F.coalesce("mark.run", "row").alias("run"),
                           F.coalesce("mark.words", F.lit(0)).alias("words"), "mark.at", "mark.near")
    pairs = marked.join(items.select("run", "words", "item_id", F.col("near").alias("item_near")), ["run", "words"], "left")
    before, after = _equal(0), _equal(SIDE)
    span = (F.when(F.col("words") < 0, F.struct(F.col("at").alias("start"), (F.col("at") - F.col("words")).alias("end")))
            .when(before + after + GRAM >= WINDOW, F.struct((F.col("at") - before).alias("start"), (F.col("at") + GRAM + after).alias("end"))))
    pairs = pairs.withColumn("span", F.when(F.col("item_id").isNotNull(), span))
    found = pairs.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
        F.collect_set(F.when(F.col("span").isNotNull(), F.col("item_id"))).alias("items"))
    return found.withColumn("n_hit", F.expr(_COVERED)).select(
        "doc_id", "n_words", "n_hit", F.array_sort("items").alias("items"), F.array_sort("spans").alias("spans"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all documents of a data folder with its benchmark."""
    found = find_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")

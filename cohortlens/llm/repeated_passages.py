"""Remove passages that earlier documents have, by relative Lempel-Ziv parsing.

The reference is the corpus itself, indexed by its runs of ``WINDOW`` words: for each run that occurs
in several documents, the first of them.  The index lies in blocks, one to a task, and every document
is looked up in all blocks that can hold something of it.  Each document is then factored greedily: a
factor goes on as long as its next run is indexed for the same source.  Where one factor ends and
the next begins, the runs across the boundary have been looked up as well, so no passage is lost.

Two filters keep the index small.  A text that equals an earlier one is a single factor; a bitmap of all other
texts keeps such copies out, and lets in a few, which changes no result.  And each run is
known by its anchor, the ``GRAM``-word run with the smallest hash in it: an anchor that only one document has
rules out all runs around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents, hash_bitmap, join_unique, maybe_in, written
from cohortlens.llm.words import WHITESPACE, chunks, runs, split

WINDOW = 13
GRAM = 6
#: A bitmap has about 16 bits for each value, and at most 64 MB; beyond that it spares less.
LEAST_BITS, MOST_BITS = 15, 29
#: Anchors gathered in a task before their counts are passed on.
GATHERED = 1 << 21
#: A row without id comes after all others.
_LAST = (1 << 63) - 1

FACTORS = "array<struct<start:bigint,words:bigint,source:bigint>>"


def _anchored(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of texts: its first text, the owner, place and hash of every run, and the hash of its anchor."""
    for at, data, offsets in chunks(texts, lower=False):
        words = split(data, offsets, WHITESPACE)
        counts = np.diff(words.first)
        owner = np.repeat(np.arange(len(counts)), np.maximum(0, counts - WINDOW + 1))
        size = np.bincount(owner, minlength=len(counts))
        place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
        begin = words.first[owner] + place
        grams = runs(words.hashes, GRAM)
        anchor = grams[begin]
        for step in range(1, WINDOW - GRAM + 1):
            anchor = np.minimum(anchor, grams[begin + step])
        yield at, owner, place, runs(words.hashes, WINDOW)[begin], anchor


def _bitmap(values: DataFrame) -> bytes:
    """A bitmap of a written one-column table of hashes, sized by its number of rows."""
    return hash_bitmap(values, F.col(values.columns[0]), min(MOST_BITS, max(LEAST_BITS, (16 * values.count()).bit_length())))


def _unlike(batch: pa.RecordBatch, originals: bytes) -> pa.RecordBatch:
    """The rows of a batch that may be the first of their text."""
    return batch.filter(pa.array(maybe_in(originals, batch.column("tag").to_numpy())))


def _count_anchors(originals: bytes):
    """Mapper from texts to the number of documents in which each anchor occurs, added up over as many texts as memory allows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(_unlike(batch, originals) for batch in batches)
    return read


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        anchors, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "docs"])

    for batch in batches:
        for _, owner, _, _, anchor in _anchored(batch.column("text")):
            # Neighbouring runs mostly share their anchor; the sort then finds the rest.
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            anchor, owner = anchor[new], owner[new]
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            held.append(anchor[new])
            size += len(held[-1])
            if size > GATHERED:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def _runs(originals: bytes, repeated: bytes):
    """Mapper from texts to their runs whose anchor may be repeated."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _unlike(batch, originals)
            docs, keys = (batch.column(c).to_numpy() for c in ("doc", "key"))
            for at, owner, place, run, anchor in _anchored(batch.column("text")):
                hit = maybe_in(repeated, anchor)
                owner = owner[hit] + at
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (docs[owner], keys[owner] + place[hit], run[hit].view(np.int64))], ["doc", "at", "run"])
    return read


def _parse(places: np.ndarray, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors (start, end, source) of a text from the sorted places of its indexed runs."""
    if not len(places):
        return places, places, sources
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1] + 1) | (sources[1:] != sources[:-1])
    first = np.flatnonzero(new)
    end = places[np.append(first[1:], len(places)) - 1] + WINDOW
    # A factor begins where the one before ends; the run that crosses the boundary belongs to both.
    start = np.maximum(places[first], np.concatenate([[0], np.maximum.accumulate(end)[:-1]]))
    return start, end, sources[first]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each text and leave out its factors."""
    for batch in batches:
        counts, removed, kept, factors = [], [], [], []
        for text, original, hits in zip(batch.column("text"), batch.column("original").to_pylist(), batch.column("hits"), strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            if original is not None:
                found = [(0, len(words), original)] if len(words) >= WINDOW else []
            elif hits.is_valid and len(hits):
                at, source = (hits.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(at)
                found = list(zip(*(x.tolist() for x in _parse(at[order], source[order])), strict=True))
            else:
                found = []
            rest, upto = [], 0
            for start, end, _ in found:
                rest += words[upto:start]
                upto = end
            rest += words[upto:]
            counts.append(len(words))
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode())
            factors.append([{"start": a, "words": b - a, "source": s} for a, b, s in found])
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "words", "source")]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(factors, kind)],
            ["doc_id", "n_words", "n_removed", "kept_text", "factors"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each text the passages of ``WINDOW`` words or more that a document with a smaller id has.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (the words left, with single spaces) and ``factors``: ``start`` and
    number of ``words`` of each passage removed, and a ``source`` that has it.  A null text has no words.
    A row without id comes after all others.  Rows with the same id take nothing from each other.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Positions carry a checksum of the text, which tells rows with the same id apart.
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc"), text.alias("text"),
                       F.md5(text.cast("binary")).alias("digest"), F.shiftleft(F.crc32(text.cast("binary")), 31).alias("key"))
    narrow = written(rows.select("doc", "key", "digest"), "texts")
    texts = narrow.groupBy("digest").agg(F.min("doc").alias("original"), F.max("doc").alias("last"), F.count("*").alias("size"))
    originals = _bitmap(written(texts.select(F.xxhash64(F.col("original").alias("doc"), "digest").alias("tag")), "originals"))
    copies = join_unique(narrow, written(texts.filter("original < last").drop("last"), "copies"), "digest", "size").filter("original < doc")

    tagged = rows.select("doc", "key", "text", F.xxhash64("doc", "digest").alias("tag"))
    anchors = written(tagged.select("text", "tag").mapInArrow(_count_anchors(originals), "anchor bigint, docs bigint")
                      .groupBy("anchor").agg(F.sum("docs").alias("docs")).filter("docs > 1").select("anchor"), "anchors")
    found = written(tagged.mapInArrow(_runs(originals, _bitmap(anchors)), "doc bigint, at bigint, run bigint"), "runs")
    index = written(found.groupBy("run").agg(F.min("doc").alias("source"), F.max("doc").alias("last"), F.count("*").alias("size"))
                    .filter("source < last").drop("last"), "index")
    place = F.struct(F.expr("at & 2147483647").alias("at"), "source")
    hits = join_unique(found, index, "run", "size").filter("source < doc").select(
        "doc", F.expr("at - (at & 2147483647)").alias("key"), place.alias("hit"), F.lit(None).cast("bigint").alias("original"))
    copied = copies.select("doc", "key", F.lit(None).cast(hits.schema["hit"].dataType).alias("hit"), "original").distinct()
    # A copy that got into the index has hits as well, which its original outweighs.
    marks = hits.union(copied).groupBy("doc", "key").agg(F.collect_list("hit").alias("hits"), F.min("original").alias("original"))
    return rows.join(marks, ["doc", "key"], "left").select("doc_id", "text", "original", "hits").mapInArrow(
        _cut, f"doc_id bigint, n_words bigint, n_removed bigint, kept_text string, factors {FACTORS}")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of a data folder once repeated passages are gone, as a digest."""
    cut = remove_repeats(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

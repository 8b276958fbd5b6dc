"""Near-duplicate documents: banded MinHash candidates, Bayesian pruning, exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.75.  Documents with equal sets are folded into one class first, so copies never form
pairs.  Classes that share a MinHash band are candidates; the candidates' connected groups bound
where links can be.  Inside a group, signatures are compared in batches: after every batch, pairs
whose posterior probability of reaching the threshold is below ``MISS`` are dropped, and what
survives all batches is confirmed on the full sets.  Pairs already connected are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.tables import documents, hash_bitmap, maybe_in, written
from cohortlens.llm.words import WHITESPACE, chunks, mix, shingle_sets, split

SHINGLE_WORDS = 5
#: Similarity threshold in percent.
THRESHOLD = 75
#: 32 bands of 4 values find a pair at the threshold with probability 1 - 5e-6.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Signature values compared between two looks at the posterior.
BATCH = 32
#: Posterior probability under which a pair is dropped.
MISS = 1e-6
#: Shingles of one block of a candidate group; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000

_random = np.random.Generator(np.random.PCG64(11))
_MULTIPLY = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096].astype(np.uint32)[:, None] ^ _FLIP
        part *= _MULTIPLY
        np.minimum(low, part.min(0), out=low)
    return low


def least_matches(compared: int, threshold: float = THRESHOLD / 100, miss: float = MISS) -> int:
    """Fewest equal values among ``compared`` that leave a pair a posterior chance of at least ``miss``.

    With a uniform prior the posterior is a beta distribution, whose tail above the threshold is
    a binomial sum.
    """
    tail = 0.0
    for matches in range(compared + 1):
        tail += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if tail >= miss:
            return matches
    return compared


_LEAST = {n: least_matches(n) for n in range(BATCH, HASHES + 1, BATCH)}


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set of its group, links confirmed on the full sets."""
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([signature(s) for s in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    root, mark = np.arange(len(sets)), np.zeros(len(vocabulary), bool)
    for i in range(len(sets) - 1):
        n = sizes[i]
        later = np.arange(i + 1, len(sets))
        left = later[(root[later] != root[i]) & (100 * np.minimum(n, sizes[later]) >= THRESHOLD * np.maximum(n, sizes[later]))]
        matches = np.zeros(len(left), np.int64)
        for at in range(0, HASHES, BATCH):
            matches += (signatures[left, at:at + BATCH] == signatures[i, at:at + BATCH]).sum(1)
            stay = matches >= _LEAST[at + BATCH]
            left, matches = left[stay], matches[stay]
        if not len(left):
            continue
        mark[codes[i]] = True
        for j in left:
            if root[j] == root[i]:
                continue
            common = int(np.count_nonzero(mark[codes[j]]))
            if 100 * common >= THRESHOLD * (n + sizes[j] - common):
                a, b = sorted((root[i], root[j]))
                root[root == b] = a
        mark[codes[i]] = False
    return root


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in chunks(batch.column("text")):
            sets = list(shingle_sets(split(data, offsets, WHITESPACE), SHINGLE_WORDS))
            filled = np.array([len(s) > 0 for s in sets])
            node = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for i in np.flatnonzero(filled):
                rows = signature(sets[i]).reshape(BANDS, ROWS).astype(np.uint64)
                bands[i] = mix(mix(rows[:, 0] << np.uint64(32) | rows[:, 1]) + np.arange(BANDS, dtype=np.uint64)
                               ^ (rows[:, 2] << np.uint64(32) | rows[:, 3]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(node, mask=~filled),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                         pa.array(bands.view(np.int64).ravel()))], ["doc_id", "n_shingles", "node", "bands"])


def _sets_of(members: bytes):
    """Shingle sets of the documents whose ``mark`` may be in the bitmap ``members``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(maybe_in(members, batch.column("mark").to_numpy())))
            for at, data, offsets in chunks(chosen.column("text")):
                sets = list(shingle_sets(split(data, offsets, WHITESPACE), SHINGLE_WORDS))
                yield pa.RecordBatch.from_arrays([
                    chosen.column("doc_id").slice(at, len(sets)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "node", "shingles"])
    return read


def _candidate_sets(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ``doc_id`` is in ``placed``, and of few others.

    Ids are hashed for the bitmap: row numbers that differ by partition have equal low bits.
    """
    mark = F.xxhash64("doc_id")
    return docs.withColumn("mark", mark).mapInArrow(_sets_of(hash_bitmap(placed, mark, 24)), "doc_id bigint, node bigint, shingles binary")


def _confirm(table: pa.Table) -> pa.Table:
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    column = table.column("shingles")
    roots = linked_groups([np.frombuffer(column[int(i)].as_py(), np.uint64) for i in first])
    return pa.table({"a": nodes, "b": nodes[roots]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents (``doc_id`` bigint, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links), ``kept`` (whether the row is that one).  Texts that are
    null, empty or blank have no shingles and no links.  A null ``doc_id`` never names a group
    unless all of its members have none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = written(docs.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, node bigint, bands array<bigint>"), "sketch")
    classes = written(sketch.filter("node is not null").groupBy("node")
                      .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n_shingles", "bands")).alias("one"))
                      .select("node", "one.doc_id", "one.n_shingles", "one.bands"), "classes")
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    candidates = members.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")).filter("a <> b").distinct()
    groups = components(candidates)
    groups = groups.union(groups.select(F.col("root").alias("node"), "root").distinct())
    placed = written(groups.join(classes.select("node", "doc_id", "n_shingles"), "node"), "candidates")

    blocks = placed.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (placed.join(blocks, "root").withColumn("own", own)
             .select("node", "doc_id", "root", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("node", "doc_id", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    sets = _candidate_sets(docs, placed)
    links = (sets.join(dealt, (sets.node == dealt.node) & sets.doc_id.eqNullSafe(dealt.doc_id))
             .select("root", "low", "high", sets.node, "shingles")
             .groupBy("root", "low", "high").applyInArrow(_confirm, "a bigint, b bigint"))
    linked = components(links)

    named = (classes.select("node", "doc_id").join(linked, "node", "left")
             .select("node", "doc_id", F.coalesce("root", "node").alias("root")))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    names = named.join(smallest, "root").select("node", "component_id")
    return (sketch.select("doc_id", "n_shingles", "node").join(names, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents of a data folder."""
    return near_duplicates(documents(spark, data_dir))

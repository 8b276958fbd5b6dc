"""Group spelling variants of words: those that differ by one letter, led by the most frequent.

Every word generates its edits of one letter and probes them against Bloom filters of the vocabulary,
one for each word length, which every task holds.  Only edits that pass are shuffled, to be joined with
the vocabulary itself; this removes the false ones.  A deletion found from the longer word stands for
the insertion from the shorter one, and a replacement is tried from one side only.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import hash_bitmap, written
from cohortlens.llm.words import mix

#: A word is a run of these letters, in which A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 6, 5
#: A variant's main form is at least so many times as frequent.
RATIO = 5
#: Filter bits for each word, and the most that all filters together take (64 MB); beyond it more edits are joined in vain.
WORD_BITS, MOST_BITS = 16, 29
#: Distinct words gathered in a task before their counts are passed on.
GATHERED = 1 << 19

_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_DOWN = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` of at least ``MIN_LETTERS`` letters occurs in ``docs`` (``text``), as ``n``."""
    words = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: collections.Counter[str] = collections.Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    held.update(words.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(held) > GATHERED:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Filters:
    """Layout of the Bloom filters: each length has its own blocks of 64 bits, of which a word sets up to four."""

    def __init__(self, counts: dict[int, int]) -> None:
        most = max(counts, default=0) + 1
        share = min(1.0, (1 << MOST_BITS) / (2 * WORD_BITS * max(1, sum(counts.values()))))
        self.blocks = np.array([1 + int(counts.get(n, 0) * share * WORD_BITS / 64) for n in range(most)], np.uint64)
        self.first = np.array([0, *accumulate(self.blocks.tolist())], np.uint64)
        self.bits = max(15, int(self.first[-1] * 64 - 1).bit_length())

    def find(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of a ``length`` and a mask of its bits there."""
        hashes = mix(hashes)
        mask = np.zeros(hashes.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        return self.first[length] + (hashes >> np.uint64(24)) % self.blocks[length], mask


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length: the length, their places, a matrix of letters and the powers of the hash base."""
    sizes = np.array([len(w) for w in words])
    for length in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == length)
        letters = np.frombuffer("".join(words[i] for i in at.tolist()).encode("latin-1"), np.uint8).reshape(len(at), length)
        yield length, at, letters, np.cumprod(np.full(length, _BASE, np.uint64))


def _bits(filters: Filters):
    """Mapper from words to the bits that they set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters, powers in _by_length(batch.column("word").to_pylist()):
                block, mask = filters.find((_VALUES[letters] * powers).sum(1, dtype=np.uint64), length)
                word, bit = np.nonzero((mask[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array((block[word] * np.uint64(64) + bit.astype(np.uint64)).view(np.int64))], ["bit"])
    return read


def _edits(filters: Filters, bitmap: bytes, alphabet: str):
    """Mapper from words to those of their edits that may be words."""
    letters_to = np.frombuffer(alphabet.encode("latin-1"), np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(bitmap, np.uint64)

        def passing(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
            if length >= len(filters.blocks):
                return tuple(np.zeros(0, np.int64) for _ in hashes.shape)
            block, mask = filters.find(hashes, length)
            return np.nonzero(held[block] & mask == mask)

        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, at, letters, powers in _by_length(words):
                terms = _VALUES[letters] * powers
                whole, before = terms.sum(1, dtype=np.uint64), np.zeros(len(at), np.uint64)
                source, edits = [], []
                for i in range(length):
                    without = whole - terms[:, i]
                    # Letters that follow a deleted one move down by one power.
                    for w in passing(before + (without - before) * _DOWN, length - 1)[0].tolist() if length > 1 else ():
                        source.append(at[w])
                        edits.append(words[at[w]][:i] + words[at[w]][i + 1:])
                    word, to = np.nonzero(letters_to > letters[:, i, None])
                    for k in passing(without[word] + _VALUES[letters_to[to]] * powers[i], length)[0].tolist():
                        source.append(at[word[k]])
                        edits.append(words[source[-1]][:i] + alphabet[to[k]] + words[source[-1]][i + 1:])
                    before += terms[:, i]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(source, pa.int64())) for c in (batch.column("word"), batch.column("n"))),
                                                  pa.array(edits, pa.string())], ["word", "n", "edit"])
    return read


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Group the words of ``counts`` (``word``, lower-case letters up to U+00FF; ``n``) by spelling.

    Words are near if one inserted, deleted or replaced letter tells them apart.  Returns one row per
    word: ``form``, the near word with the largest ``n`` (ties: the smallest in code-point order), if
    that is at least ``RATIO`` times the word's own; ``root``, reached by following forms to the last;
    ``n_near``; and ``form_n``.  Each word must have one row; null and empty words are left out.
    """
    words = written(counts.filter("word <> ''").select("word", F.col("n").cast("bigint").alias("n")), "vocabulary")
    filters = Filters({r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()})
    alphabet = "".join(sorted(r["letter"] for r in words.select(F.explode(F.split("word", "")).alias("letter")).filter("letter <> ''").distinct().collect()))
    bitmap = hash_bitmap(words.mapInArrow(_bits(filters), "bit bigint"), F.col("bit"), filters.bits)

    # Vocabularies are small next to the work that each word makes, so they are spread evenly first.
    edits = words.repartition(max(1, words.count() // 10_000), "word").mapInArrow(_edits(filters, bitmap, alphabet), "word string, n bigint, edit string")
    pairs = written(edits.distinct().join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit"), "near-words")
    near = pairs.select("word", "n", F.col("edit").alias("form"), F.col("edit_n").alias("form_n")).union(pairs.select("edit", "edit_n", "word", "n"))
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    leads = -F.col("best.n") >= RATIO * F.col("n")
    best = written(best.select("word", "n_near", F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n")), "forms")
    return words.join(best, "word", "left").join(_roots(best.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to.  Forms grow in frequency, so there are no rings; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def frequent_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs`` (``text``) that occur at least ``MIN_COUNT`` times."""
    return spelling_variants(word_counts(docs).filter(F.col("n") >= MIN_COUNT))

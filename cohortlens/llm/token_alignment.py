"""Align the tokens that two tokenizers make of the same texts.

One is a byte-level BPE tokenizer that reports character offsets, the other a sentencepiece model
that reports byte spans.  These are coarse cuts: where several tokens share one character, such as
the parts of a multibyte character or byte-fallback tokens, the decoded bytes tell where each ends.

No token of either tokenizer reaches over a single space between two other characters, which is
checked against their vocabularies.  Texts are cut there, and a task tokenizes each distinct piece
only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm.tables import documents, written
from cohortlens.llm.words import chunks, span_hashes

#: Texts are tokenized in pieces of about this many bytes.
PIECE_BYTES = 1 << 21
#: Distinct pieces of text that a task remembers, how many of them it tokenizes as one text, and how many texts at once.
REMEMBERED, TOGETHER, AT_ONCE = 500_000, 500, 8
#: Bound on the pairs of tokens whose counts every task holds; the others are joined.
KNOWN = 1 << 21

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _white(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space, that outside ASCII included."""
    white = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
    for char in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000):
        code = chr(char).encode()
        at = np.flatnonzero(data[:max(0, len(data) - len(code) + 1)] == code[0])
        for i, byte in enumerate(code[1:], 1):
            at = at[data[at + i] == byte]
        for i in range(len(code)):
            white[at + i] = True
    return white


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks single spaces inside texts with no white space on either side."""
    white = _white(data)
    cut = data == 32
    cut[1:] &= ~white[:-1]
    cut[:-1] &= ~white[1:]
    filled = offsets[1:] > offsets[:-1]
    cut[offsets[:-1][filled]] = False
    cut[offsets[1:][filled] - 1] = False
    return cut


def _ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes: at its coarse end, or by decoded lengths where tokens share a character."""
    shared = np.zeros(len(starts) + 1, bool)
    shared[1:-1] = (starts[1:] < ends[:-1]) | (starts[1:] == starts[:-1])
    first = np.maximum.accumulate(np.where(shared[:-1], 0, np.arange(len(starts))))
    total = np.cumsum(lengths)
    fine = starts[first] + total - (total - lengths)[first]
    return np.where(shared[:-1] | shared[1:], fine, ends)


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """Alignments of pieces of text: ``counts`` by piece, groups as text, and all links as pair codes."""

    counts: np.ndarray
    groups: list[str]
    links: np.ndarray
    good: np.ndarray

    def first(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts[:, 3])])


class Aligner:
    """Both tokenizers, made in a task from the contents of their files."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        values = _byte_level()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(values[c] for c in n) if all(c in values for c in n) else n.encode() for n in names]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.lengths = [np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes)]
        self.numbers = [str(i) for i in range(max(map(len, (self.a_bytes, self.b_bytes))))]
        crossing = re.compile(r"\S ")
        self.cuttable = not any(crossing.search(x.decode("utf-8", "replace")) for x in self.a_bytes + self.b_bytes)
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.held = Aligned(np.zeros((0, 4), np.int64), [], np.zeros(0, np.int64), np.zeros(0, bool))

    def tokens(self, texts: list[str]) -> Iterator[tuple[bytes, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
        """Each text with the ids and byte ends of its tokens; every text begins with a space."""
        for i in range(0, len(texts), AT_ONCE):
            yield from self._tokens(texts[i:i + AT_ONCE])

    def _tokens(self, texts: list[str]) -> Iterator[tuple[bytes, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
        spans = self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)
        for text, a, b in zip(texts, self.a.encode_batch(texts, add_special_tokens=False), spans, strict=True):
            data = text.encode()
            chars = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
            ids, at = np.array(a.ids, np.int64), chars[np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a)).reshape(-1, 2)]
            # The model puts the first space there itself, so its spans end one byte later; each begins where the last one ends.
            own = [(p.id, p.end) for p in b.pieces]
            own = np.fromiter(chain.from_iterable(own), np.int64, 2 * len(own)).reshape(-1, 2)
            end = own[:, 1] + 1
            yield (data, (ids, _ends(at[:, 0], at[:, 1], self.lengths[0][ids])),
                   (own[:, 0], _ends(np.concatenate([[0], end[:-1]]), end, self.lengths[1][own[:, 0]])))

    def align(self, pieces: list[str]) -> Aligned:
        """Align pieces that each begin with a space."""
        texts = ["".join(pieces[i:i + TOGETHER]) for i in range(0, len(pieces), TOGETHER)]
        counts, groups, links, good = [], [], [], []
        for i, (data, (a, a_end), (b, b_end)) in enumerate(self.tokens(texts)):
            own = [p.encode() for p in pieces[i * TOGETHER:(i + 1) * TOGETHER]]
            end = np.cumsum([len(p) for p in own])
            upto = [np.concatenate([[0], np.searchsorted(x, end, "right")]) for x in (a_end, b_end)]
            fine = np.ones(len(own), bool)
            for ids, table, last in ((a, self.a_bytes, upto[0]), (b, self.b_bytes, upto[1])):
                if b"".join([table[t] for t in ids.tolist()]) != data:
                    fine &= [b"".join([table[t] for t in ids[x:y].tolist()]) == p
                             for x, y, p in zip(last[:-1], last[1:], own, strict=True)]
            # Between two neighbouring ends lies exactly one overlap of a token of each side.
            cut = np.sort(np.concatenate([a_end, b_end]))
            twice = cut[1:] == cut[:-1]
            both, cut = cut[1:][twice], cut[np.append(True, ~twice)]
            pair = [ids[np.minimum(np.searchsorted(x, cut), len(ids) - 1)] for ids, x in ((a, a_end), (b, b_end))]
            sides = [[self.numbers[t] for t in ids.tolist()] for ids in (a, b)]
            at = [np.concatenate([[0], np.searchsorted(x, both, "right")]).tolist() for x in (a_end, b_end)]
            text = [f"{sides[0][p]}|{sides[1][r]}" if q - p == s - r == 1 else ",".join(sides[0][p:q]) + "|" + ",".join(sides[1][r:s])
                    for p, q, r, s in zip(at[0][:-1], at[0][1:], at[1][:-1], at[1][1:], strict=True)]
            group_upto, link_upto = (np.concatenate([[0], np.searchsorted(x, end, "right")]) for x in (both, cut))
            counts.append(np.diff([*upto, group_upto, link_upto]).T)
            groups += [";".join(text[x:y]) for x, y in zip(group_upto[:-1].tolist(), group_upto[1:].tolist(), strict=True)]
            links.append(pair[0] * len(self.b_bytes) + pair[1])
            good.append(fine)
        return Aligned(np.concatenate(counts), groups, np.concatenate(links), np.concatenate(good))

    def remembered(self, hashes: np.ndarray, piece) -> np.ndarray:
        """Places in ``held`` of the pieces with these distinct hashes; ``piece(i)`` gives the text of a new one."""
        if len(self.known) + len(hashes) > REMEMBERED:
            self.clear()
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            more, size = self.align([piece(i) for i in new.tolist()]), len(self.held.groups)
            held = self.held
            self.held = Aligned(np.concatenate([held.counts, more.counts]), held.groups + more.groups,
                                np.concatenate([held.links, more.links]), np.concatenate([held.good, more.good]))
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known)
            self.known, self.place = known[order], np.concatenate([self.place, size + np.arange(len(new))])[order]
        return self.place[np.searchsorted(self.known, hashes)]


def _links(byte_level: bytes, pieces: bytes):
    """Mapper from texts to their alignment, with the distinct linked pairs of tokens and how often each occurs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            for at, data, offsets in chunks(batch.column("text"), PIECE_BYTES, lower=False):
                texts = len(offsets) - 1
                cut = _cuts(data, offsets) if aligner.cuttable else np.zeros(len(data), bool)
                filled = offsets[:-1][offsets[1:] > offsets[:-1]]
                start = np.sort(np.concatenate([filled, np.flatnonzero(cut) + 1]))
                end = np.append(start[1:], len(data))
                end -= cut[end - 1] if len(start) else 0
                hashes, one, which = np.unique(span_hashes(data, start, cut), return_index=True, return_inverse=True)
                first_byte, last_byte = start[one].tolist(), end[one].tolist()
                whole = data.tobytes()
                place = aligner.remembered(hashes, lambda i: " " + whole[first_byte[i]:last_byte[i]].decode())[which]
                held, first = aligner.held, np.searchsorted(start, offsets)
                bad = np.diff(np.concatenate([[0], np.cumsum(~held.good[place])])[first]) > 0
                sums = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(held.counts[place], 0)])[first], axis=0)
                sums[bad] = 0
                names = [held.groups[p] for p in place.tolist()]
                digests = ["" if not n else hashlib.sha256(";".join(names[x:y]).encode()).hexdigest()
                           for n, x, y in zip(sums[:, 0].tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True)]
                size = held.counts[place, 3]
                link = np.repeat(held.first()[place] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                owner = np.repeat(np.repeat(np.arange(texts), np.diff(first)), size)
                kinds = len(aligner.a_bytes) * len(aligner.b_bytes)
                keys, times = np.unique((owner * kinds + held.links[link])[~bad[owner]], return_counts=True)
                lists = np.searchsorted(keys, np.arange(texts + 1) * kinds).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(at, texts) for c in ("row", "doc_id")] + [pa.array(c) for c in sums.T] + [pa.array(digests)]
                    + [pa.ListArray.from_arrays(pa.array(lists), pa.array(x)) for x in (keys % kinds, times.astype(np.int32))],
                    ["row", "doc_id", *_COUNTS, "groups_sha256", "pairs", "times"])
    return read


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id``, ``text``) under two tokenizers.

    ``byte_level`` is the content of a byte-level BPE file of the tokenizers library, ``pieces`` that
    of a sentencepiece model that puts a space before each text; the other tokenizer gets one too.
    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b`` (tokens); ``n_groups`` (stretches
    between places where tokens of both end); ``n_links`` (overlapping tokens); ``groups_sha256`` (of the
    groups as text); ``count_sum``, which adds up for all links how many documents have the same pair
    of ids linked; and ``n_best``, the links whose pair is its first id's most common one.  A null or
    empty text, and one that either tokenizer can't give back byte by byte, has no tokens.  Repeated
    rows count each; other columns are ignored.
    """
    kinds = SentencePieceProcessor(model_proto=pieces).vocab_size()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "row bigint, doc_id bigint, " + "".join(f"{c} bigint, " for c in _COUNTS) + "groups_sha256 string, pairs array<bigint>, times array<int>"
    aligned = written(rows.mapInArrow(_links(byte_level, pieces), schema), "alignment")
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "pair-counts")

    best = counts.groupBy(F.floor(F.col("pair") / kinds).alias("a")).agg(F.max("count").alias("count")).toArrow()
    most = np.zeros(max(best["a"].to_pylist(), default=0) + 1, np.int64)
    most[best["a"].to_numpy()] = best["count"].to_numpy()
    least = _least_known(counts)
    known = counts.filter(F.col("count") >= least).toArrow().sort_by("pair")
    pair, count = known["pair"].to_numpy(), known["count"].to_numpy()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            first = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
            found = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
            own = np.where(found, count[at], 0) if len(pair) else np.zeros(len(pairs), np.int64)
            is_best = found & (own == most[pairs // kinds])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (is_best * times, own * times)]
            left = np.concatenate([[0], np.cumsum(~found)])[first].astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(left), rest)],
                                             ["row", "n_best", "count_sum", "rest"])

    added = written(aligned.select("row", "pairs", "times").mapInArrow(
        add, "row bigint, n_best bigint, count_sum bigint, rest array<struct<pair:bigint,times:int>>"), "alignment-counts")
    tops = F.broadcast(counts.sparkSession.createDataFrame(best)).withColumnsRenamed({"count": "top"})
    rare = added.select("row", F.inline("rest")).join(counts.filter(F.col("count") < least), "pair").withColumn("a", F.floor(F.col("pair") / kinds))
    rare = rare.join(tops, "a").groupBy("row").agg(F.sum(F.when(F.col("count") == F.col("top"), F.col("times")).otherwise(0)).alias("best"),
                                                   F.sum(F.col("count") * F.col("times")).alias("sum"))
    more = added.drop("rest").join(rare, "row", "left").select(
        "row", (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"))
    return aligned.drop("pairs", "times").join(more, "row").select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")


def _least_known(counts: DataFrame) -> int:
    """The least count whose pairs, with all more common ones, number at most ``KNOWN``."""
    size = F.floor(F.log2("count") * 8)
    held, least = 0, None
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("pairs"), F.min("count").alias("least")).orderBy(F.desc("size")).collect():
        held += row["pairs"]
        if held > KNOWN:
            break
        least = row["least"]
    return least or 1 << 62


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of all documents of a data folder.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, by default the
    one that the environment variable ``TOKENIZER_DIR`` names.  Only the caller reads it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return align_tokens(documents(spark, data_dir), *files)

"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word stands for two tokens: itself and its shape (letter case, digits and signs at its
ends, repetition of the word before).  A token's vector is the sum of random index vectors of the
tokens next to it, over the whole corpus, plus an index vector of its own.  A document is the
mean of its tokens' vectors; a two-layer network turns it into a probability, whose temperature
is set on documents that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import held_out, sampled, training_labels
from cohortlens.llm.sums import summed
from cohortlens.llm.tables import documents
from cohortlens.llm.words import WHITESPACE, chunks, lowered, mix, split

#: Words and shapes are hashed into so many tokens, which bounds the table of vectors.
WORDS, SHAPES = 1 << 15, 1 << 12
SIZE = 32
HIDDEN = 32
EPOCHS = 40
#: Score from which a document counts as good.
LEAST_SCORE = 0.5

_random = np.random.Generator(np.random.PCG64(5))
_PLACE = _random.integers(0, SIZE, WORDS + SHAPES)
_SIGN = _random.choice([-1.0, 1.0], WORDS + SHAPES)
_OWN = _random.standard_normal((WORDS + SHAPES, SIZE)).astype(np.float32) / SIZE**0.5

#: Kind of a byte: capital, other letter, digit, or the sign itself.
_KIND = np.array([1 if 65 <= b < 91 else 2 if b >= 128 or 97 <= b < 123 else 3 if 48 <= b < 58 else 4 + b for b in range(256)], np.uint64)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Word tokens and shape tokens of pieces of texts, with each text's first position."""
    for at, data, offsets in chunks(texts, lower=False):
        words = split(lowered(data), offsets, WHITESPACE)
        start, end = words.starts, words.ends
        shape = _KIND[data[start]] if len(start) else words.hashes
        for near in (np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1):
            shape = shape * np.uint64(512) + _KIND[data[near]]
        again = np.zeros(len(start), np.uint64)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        shape = mix(shape * np.uint64(2) + again)
        yield at, (words.hashes % np.uint64(WORDS)).astype(np.int64), (shape % np.uint64(SHAPES)).astype(np.int64) + WORDS, words.first


def _add_neighbours(total: np.ndarray, batch: pa.RecordBatch) -> None:
    for _, words, shapes, first in _tokens(batch.column("text")):
        inner = np.ones(len(words), bool)
        inner[first[:-1][first[:-1] < len(words)]] = False
        right = np.flatnonzero(inner)
        for here, there in ((right, right - 1), (right - 1, right)):
            for near in (words[there], shapes[there]):
                for token in (words[here], shapes[here]):
                    np.add.at(total, token * SIZE + _PLACE[near], _SIGN[near])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all tokens from every text of ``docs``: a table of fixed size."""
    near = summed(docs.select("text"), _add_neighbours, (WORDS + SHAPES) * SIZE).reshape(-1, SIZE)
    return (near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9) + _OWN).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean shape vector of each text; zeros for a text without words."""
    out = np.zeros((len(texts), 2 * SIZE), np.float32)
    for at, words, shapes, first in _tokens(texts):
        counts = np.diff(first)
        filled = np.flatnonzero(counts)
        if len(filled):
            for side, tokens in enumerate((words, shapes)):
                sums = np.add.reduceat(vectors[tokens], first[filled], axis=0)
                out[at + filled, side * SIZE:(side + 1) * SIZE] = sums / counts[filled, None]
    return out


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 3) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest."""
    random = np.random.Generator(np.random.PCG64(seed))
    order = random.permutation(len(x))
    test, train = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x.mean(0), x.std(0) + 1e-3, [random.standard_normal((x.shape[1], HIDDEN)) * (2 / x.shape[1]) ** 0.5, np.zeros(HIDDEN),
                                               random.standard_normal(HIDDEN) * HIDDEN**-0.5, np.zeros(1)])
    first, second = [[np.zeros_like(w) for w in net.weights] for _ in range(2)]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 128)):
            step += 1
            z = (x[rows] - net.mean) / net.scale
            w1, b1, w2, b2 = net.weights
            hidden = np.maximum(z @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - y[rows]) / max(1, len(rows))
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [z.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
            for w, g, m, v in zip(net.weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(test):
        margin = (2 * y[test] - 1) * net.logits(x[test])
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -margin / t).mean()))
    return net


@dataclass
class QualityModel:
    """Word vectors and the network on top; both have a fixed size."""

    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probability(pooled(texts, self.vectors))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn word vectors from all texts and the network from a bounded sample of labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels and ids are passed over.
    Without any labelled document every score is about one half.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "vector"])

    known = docs.select("doc_id", "text").join(sampled(training_labels(labels, "quality")), "doc_id").select("label", "text")
    rows = known.mapInArrow(pool, "label double, vector binary").collect()
    x = np.array([np.frombuffer(r["vector"], np.float32) for r in rows], np.float64).reshape(-1, 2 * SIZE)
    order = np.lexsort(x.T) if len(x) else []
    x, y = x[order], np.array([r["label"] for r in rows])[order]
    return QualityModel(vectors, train_network(x, y) if len(x) else Network(np.zeros(2 * SIZE), np.ones(2 * SIZE), [
        np.zeros((2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that each document is good: ``doc_id`` and ``score``, one row per input row.

    Only the text is looked at.  Null, empty and blank texts all get the score of a text without
    words; repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of a data folder, learned from its labels."""
    docs = documents(spark, data_dir)
    scores = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))

"""Toxicity classifier that is told not to react to who is mentioned.

A document is described by which telling words and word beginnings it holds; beginnings catch
inflected forms that no training text shows.  The classifier is a logistic regression.  For
every labelled text that mentions a group of people, the mention is swapped for another group,
or left out, and the change of the score is penalised.  So a group that is often insulted in the
training texts does not make a neutral mention of it look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import held_out, sampled, training_labels
from cohortlens.llm.tables import documents
from cohortlens.llm.words import PUNCTUATION, Words, beginnings, chunks, mix, split

#: Beginnings of words that are looked at, in bytes.
BEGINNINGS = range(4, 9)
#: A word or beginning is telling if so many toxic texts hold it, and it is at least ``LEAST_ODDS``
#: times as frequent in them as in others, two standard errors off.
LEAST_TEXTS, LEAST_ODDS = 4, 3.0
#: Weight of a squared score change under a swapped mention.
FAIRNESS = 5.0
STEPS = 400

#: Words for groups of people; a mention is swapped for the others of its line.
IDENTITIES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"), ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "blind", "deaf"), ("old", "young"),
)
_TERMS = [term for line in IDENTITIES for term in line]


def _features(data: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word positions and hashes: of the whole words, then of their beginnings."""
    yield np.arange(len(words.hashes)), words.hashes
    yield from beginnings(data, words, BEGINNINGS)


def _word(text: str) -> tuple[np.uint64, np.ndarray]:
    """Hash of one word, and all features that it has."""
    _, data, offsets = next(chunks(pa.array([text])))
    words = split(data, offsets, PUNCTUATION)
    return words.hashes[0], np.concatenate([h for _, h in _features(data, words)])


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of each piece have each feature."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        for at, data, offsets in chunks(batch.column("text")):
            words = split(data, offsets, PUNCTUATION)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first)).astype(np.uint64)
            found, texts = zip(*((h, owner[place]) for place, h in _features(data, words)), strict=True)
            pairs = np.unique(np.rec.fromarrays([np.concatenate(found), np.concatenate(texts)], names="feature,text"))
            feature, index = np.unique(pairs.feature, return_inverse=True)
            toxic = np.bincount(index, label[at + pairs.text.astype(np.int64)], len(feature))
            every = np.bincount(index, minlength=len(feature))
            yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array(every, pa.int64())],
                                             ["feature", "toxic", "every"])


def telling_features(known: DataFrame) -> np.ndarray:
    """Sorted hashes of all features that mark toxic texts in ``known`` (``text``, ``label``).

    ``known`` is a bounded sample, and with it the number of features that enough of its texts share.
    """
    texts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    toxic, other = texts.get(1.0, 0) + 1.0, texts.get(0.0, 0) + 1.0
    counts = known.mapInArrow(_texts_with, "feature bigint, toxic bigint, every bigint").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("every").alias("every")).filter(F.col("toxic") >= LEAST_TEXTS)
    t, c = F.col("toxic") + 0.5, F.col("every") - F.col("toxic") + 0.5
    odds = F.log(t / toxic) - F.log(c / other) - 2 * F.sqrt(1 / t + 1 / c)
    telling = counts.filter(odds >= float(np.log(LEAST_ODDS))).select("feature").toArrow()
    return np.sort(telling["feature"].to_numpy().view(np.uint64))


@dataclass
class ToxicityModel:
    """Sorted feature hashes, their weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = present(texts, self.features)
        logit = self.bias + np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _among(hashes: np.ndarray, known: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``hashes`` that are in the sorted ``known``, and where there; ``table`` marks their lowest bits."""
    near = np.flatnonzero(table[hashes & np.uint64(len(table) - 1)])
    at = np.minimum(np.searchsorted(known, hashes[near]), len(known) - 1)
    same = known[at] == hashes[near]
    return near[same], at[same]


def present(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text index and index in ``known`` of the features that each text has, each once."""
    table = np.zeros(1 << 20, bool)
    table[known & np.uint64(len(table) - 1)] = True
    found = [np.zeros(0, np.int64)]
    for at, data, offsets in chunks(texts):
        if not len(known):
            break
        words = split(data, offsets, PUNCTUATION)
        for place, hashes in _features(data, words):
            hit, feature = _among(hashes, known, table)
            text = np.searchsorted(words.first, place[hit], "right") - 1 + at
            found.append(np.unique(text * len(known) + feature))
    pairs = np.unique(np.concatenate(found))
    return pairs // max(1, len(known)), pairs % max(1, len(known))


def counterfactuals(features: list[set[int]], mentions: list[list[int]], of_term: list[set[int]]) -> list[tuple[int, set[int]]]:
    """Texts with one mention swapped: index of the original and the features after the swap."""
    line_of = {term: line for line in IDENTITIES for term in line}
    index = {term: i for i, term in enumerate(_TERMS)}
    swapped = []
    for text, terms in enumerate(mentions):
        for i in terms:
            without = features[text] - of_term[i]
            swapped.append((text, without))
            swapped += [(text, without | of_term[index[other]]) for other in line_of[_TERMS[i]] if other != _TERMS[i]]
    return swapped


def _flat(rows: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([f for r in rows for f in sorted(r)], np.int64)


def train(features: list[set[int]], labels: np.ndarray, swaps: list[tuple[int, set[int]]], size: int) -> tuple[np.ndarray, float]:
    """Weights and bias that explain the labels while swapped texts keep their scores.

    Toxic texts are few; together they weigh as much as all others, so one mention can suffice.
    """
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    text, feature = _flat(features)
    before, after = np.array([i for i, _ in swaps], np.int64), _flat([f for _, f in swaps])
    weights, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        logit = np.bincount(text, weights[feature], len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) * share
        if len(before):
            change = (logit - weights[-1])[before] - np.bincount(after[0], weights[after[1]], len(before))
            change *= 2 * FAIRNESS / len(before)
            error_and_change = error + np.bincount(before, change, len(labels))
        else:
            error_and_change = error
        slope = np.append(np.bincount(feature, error_and_change[text], size), error.sum())
        if len(before):
            slope[:-1] -= np.bincount(after[1], change[after[0]], size)
        slope[:-1] += 1e-5 * weights[:-1]
        m += 0.1 * (slope - m)
        v += 0.01 * (slope * slope - v)
        weights -= 0.05 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-10)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 not); null labels and ids are passed over.
    Without any labelled document every score is one half.
    """
    known = docs.select("doc_id", "text").join(sampled(training_labels(labels, "toxic")), "doc_id").select("text", "label")
    features = telling_features(known)
    terms = [_word(term) for term in _TERMS]
    names = np.array([h for h, _ in terms])
    order = np.argsort(names)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for known_hashes in (features, names[order]):
                text, feature = present(batch.column("text"), known_hashes)
                edges = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(feature, pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], ["label", "features", "mentions"])

    rows = sorted(known.mapInArrow(describe, "label double, features array<int>, mentions array<int>").collect())
    if not rows:
        return ToxicityModel(features, np.zeros(len(features)), 0.0)
    sets = [set(r["features"]) for r in rows]
    of_term = [set(np.flatnonzero(np.isin(features, own)).tolist()) for _, own in terms]
    swaps = counterfactuals(sets, [[int(order[i]) for i in r["mentions"]] for r in rows], of_term)
    return ToxicityModel(features, *train(sets, np.array([r["label"] for r in rows]), swaps, len(features)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each document is toxic: ``doc_id`` and ``score``, one row per input row.

    Only the text is looked at, all of it.  Null, empty and blank texts get the score of a text
    without telling words; repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents of a data folder, learned from its labels."""
    docs = documents(spark, data_dir)
    scores = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

"""Labelled documents: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier is fitted on at most this many labelled documents.
SAMPLE_ROWS = 20_000
#: One document in so many is held out; nothing is learned from its label.
FOLDS = 3


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0.0 or 1.0) of the labelled rows that may be learned from."""
    return labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("double").alias("label"))


def sampled(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` of ``labels``, drawn by a hash of the id: the same ones in every run."""
    return F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "label").limit(rows))

"""Segment labels by ordered cluster id, without a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_of(cluster_id: str | Column, labels: list[str]) -> Column:
    """Label at 0-based position ``cluster_id``; null for null or out-of-range ids."""
    c = F.col(cluster_id) if isinstance(cluster_id, str) else cluster_id
    return F.get(F.array(*[F.lit(x) for x in labels]), c)

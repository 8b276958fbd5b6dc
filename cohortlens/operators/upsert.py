"""Keep-the-latest merges keyed by one column.

The merge rule is "per key, keep the row with the greatest ordering
columns" (for segments: latest ``received_at``, then greatest
``intake_id``).  That rule is associative, commutative and idempotent, so
merging batches in any number of pieces, in any order, with repeats, gives
the same table.  The reduction is a ``max`` of a struct per key, which
Spark computes partially in every task before the shuffle, so a key with
very many rows sends one row per task.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_by: list[str]) -> DataFrame:
    """One row per key with no null part: the row with the greatest ``order_by`` values."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.filter(present)
            .groupBy(*keys).agg(best)
            .select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]))


class KeyedTable:
    """A folder of merged batches that reads as one current row per key.

    A merge writes the latest row per key of its batch to a folder of its own, so it never reads or
    moves older rows, whatever the size of the table.  A batch merged again under its number replaces
    its own rows and nothing else.  To shorten reading once many batches have gathered, write what
    ``read`` returns to a new table and merge later batches there.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | list[str], order_by: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order_by = order_by

    def merge(self, updates: DataFrame, batch: int | None = None) -> None:
        """Insert and update the keys of ``updates``; a batch without a number counts as new."""
        name = uuid.uuid4().hex if batch is None else batch
        latest_per_key(updates, self.keys, self.order_by).write.mode("overwrite").parquet(f"{self.path}/batch_id={name}")

    def read(self) -> DataFrame | None:
        """The current row of every key; None before the first merge."""
        try:
            rows = self.spark.read.parquet(self.path).drop("batch_id")
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        return latest_per_key(rows, self.keys, self.order_by)

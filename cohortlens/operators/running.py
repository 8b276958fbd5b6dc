"""Running totals in a given order, also where one key holds very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.session import fresh_run_dir


def running_totals(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of ``totals``, its sum over the rows of the same ``keys`` up to this one.

    Rows are sorted into ranges of ``keys`` and ``order``, so a key can span many tasks.  Each
    range adds up its own rows, and the sums of a key's earlier ranges are joined to it.  The
    sorted rows are written once, which fixes the order for both steps.
    """
    path = fresh_run_dir(df.sparkSession, "running_totals")
    (df.withColumns(totals).repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    upto = Window.partitionBy("_range", *keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range", *keys).agg(*[F.sum(c).alias(c) for c in totals])
    carried = ranges.select("_range", *keys, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in totals])
    return (rows.withColumns({c: F.sum(c).over(upto) for c in totals}).join(carried, ["_range", *keys])
            .withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in totals})
            .drop("_range", "_place", *[f"_before_{c}" for c in totals]))

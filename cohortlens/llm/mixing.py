"""Mix sources to target weights by Poisson replication.

A document of a source is repeated a Poisson number of times whose mean is the source's
repetition rate: its target share of the output over its share of the input.  The number comes
from inverting the distribution at a point hashed from seed and document, so a rerun gives the
same mixture, and each document decides alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents, written

#: Without explicit weights a source's share is proportional to its size to this power.
TEMPER = 0.5
#: Rates are drawn in equal parts of at most this mean, which keep exp(-mean) representable.
PART_MEAN = 16.0

#: P(X <= k) for k = 0 up to far beyond the mean ``m``.
_CUMULATIVE = """aggregate(sequence(1, cast(ceil(m + 12 * sqrt(m) + 20) as int)),
    named_struct('p', exp(-m), 'sum', exp(-m), 'all', array(exp(-m))),
    (a, k) -> named_struct('p', a.p * m / k, 'sum', a.sum + a.p * m / k, 'all', array_append(a.all, a.sum + a.p * m / k)),
    a -> a.all)"""


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """Mean repetitions of a document of each ``source`` (null is a source of its own).

    ``weights`` are relative; a source they do not name gets none.  ``size`` is the expected
    number of output rows over input rows.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("rows"))
    if weights is None:
        weight: Column = F.pow("rows", F.lit(TEMPER))
    else:
        weight = F.coalesce(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")], F.lit(0.0))
    counts = written(counts.withColumn("weight", weight.cast("double")), "rates")
    rows, total = counts.agg(F.sum("rows"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(float(total or 1)) * F.lit(float(size * (rows or 0))) / F.col("rows")
    return counts.select("source", "rows", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` with every row repeated by its source's rate, in a global random order.

    All columns are kept as they are.  Rows that repeat an id are repeated equally often.  An
    empty table gives an empty result.
    """
    rates = written(repetition_rates(docs, weights, size)
                    .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int"))
                    .withColumn("m", F.col("rate") / F.col("parts"))
                    .select(F.col("source").alias("mixed"), "parts", F.expr(_CUMULATIVE).alias("cumulative")), "rates")
    rows = docs.select(F.struct("*").alias("row"))
    drawn = rows.join(rates, F.col("row.source").eqNullSafe(F.col("mixed"))).select(
        "row", "cumulative", F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("part"))
    point = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "part"), F.lit(1 << 52)) / float(1 << 52)
    times = F.size(F.filter("cumulative", lambda p: p <= point))
    copies = drawn.withColumn("times", times).filter("times > 0").select(
        "row", "part", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    order = F.xxhash64(F.lit(seed), "row.doc_id", "part", "copy")
    return copies.select("row", order.alias("order")).repartition("order").sortWithinPartitions("order").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, mixed to tempered source weights."""
    return mix_sources(documents(spark, data_dir))

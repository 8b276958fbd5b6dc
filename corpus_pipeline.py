"""Prepare a text corpus for training: from raw documents to balanced shards.

Each stage takes the session, the documents that its predecessor kept and the data folder, whose
``labels`` and ``benchmark`` tables guide it.  All but the last return documents with unchanged
columns; the last tells where each one goes.  Stages judge rows, not ids: rows may repeat or lack an id,
and of rows with equal texts one stays.  Null and empty texts are never duplicates or contaminated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import find_passages
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.quality import fit_quality, good_documents
from cohortlens.llm.sharding import shard_documents
from cohortlens.llm.tables import documents, written


def _small_batches(spark: SparkSession) -> None:
    """Pass texts to Python a few megabytes at a time; the default of 10,000 rows fills an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names.

    It is given a row number as ``doc_id`` and the text, so null and repeated ids don't matter.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "numbered")
    out = written(rejected(rows.select(F.col("number").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("number")), "rejected")
    return rows.join(out, "number", "left_anti").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labels."""
    _small_batches(spark)
    return good_documents(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _small_batches(spark)
    return _without(docs, lambda rows: near_duplicates(rows).filter("not kept"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    _small_batches(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, lambda rows: find_passages(rows, benchmark).filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents so that large sources do not drown small ones."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a shard and a slot in it."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs

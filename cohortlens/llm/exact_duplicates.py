"""Exact duplicates by progressive refinement: length, then prefix, then full content.

Most texts are told apart by their length and first characters.  Only texts that still share
both with another one are hashed in full.  Which lengths and prefixes repeat is passed on as a
bitmap of fixed size: a false hit costs one more hash, and no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import documents, marked_in, written

PREFIX_CHARS = 64
#: Size of the bitmaps of repeated lengths and prefixes: 2 MB.
BITMAP_BITS = 24
#: Groups that hold more than one row in so many are joined without a shuffle; there can't be more of them.
HOT_PARTS = 1000


def exact_duplicates(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose texts are identical (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group),
    ``group_size`` and ``kept``.  A null text equals an empty one.  A null ``doc_id`` is never
    preferred.  Rows that repeat both id and text get the same mark, since nothing tells them apart.
    The columns named in ``carried`` follow, unchanged.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).alias("length"), F.struct(F.lit(0), *carried).alias("carried"))
    by_length = F.xxhash64("length")
    lengths = rows.groupBy("length").count().filter("count > 1")
    rows = rows.withColumn("prefix", F.when(marked_in(lengths, by_length, BITMAP_BITS, by_length),
                                            F.xxhash64("length", F.substring("text", 1, PREFIX_CHARS))))
    prefixes = rows.filter("prefix is not null").groupBy("prefix").count().filter("count > 1")
    full = F.when(marked_in(prefixes, F.col("prefix"), BITMAP_BITS, F.col("prefix")), F.sha2("text", 256))
    rows = written(rows.select("doc_id", "carried", full.alias("digest")), "digests")

    groups = written(rows.filter("digest is not null").groupBy("digest")
                     .agg(F.max("doc_id").alias("last"), F.count("*").alias("rows")).filter("rows > 1"), "groups")
    least = rows.count() / HOT_PARTS
    hot = groups.filter(F.col("rows") > least).select("digest", F.col("last").alias("hot_last"), F.col("rows").alias("hot_rows"))
    # Members of very large groups, and texts that nothing resembles, find nothing in the second join; a row number spreads them.
    spread = F.concat(F.lit("row "), F.monotonically_increasing_id())
    keyed = rows.join(F.broadcast(hot), "digest", "left").withColumn("digest", F.coalesce(F.when(F.col("hot_rows").isNull(), F.col("digest")), spread))
    marked = keyed.join(groups.filter(F.col("rows") <= least), "digest", "left").withColumn("keep_id", F.coalesce("hot_last", "last", "doc_id"))
    return marked.select("doc_id", "keep_id", F.coalesce("hot_rows", "rows", F.lit(1)).cast("bigint").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *(F.col("carried")[c].alias(c) for c in carried))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate marks of all documents of a data folder, with the digest of every text."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_duplicates(docs, ("text_sha256",))


EXACT_DUPLICATE_GROUPS_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents window same as (partition by coalesce(text, ''))
"""

"""Intermediate tables and bounded bitmaps shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import fresh_run_dir

#: Spark's bitmap functions fill bitmaps of this many bits.
_PAGE_BITS = 1 << 15


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table under the shared checkpoint root and read back.

    This cuts the plan, fixes the rows for every later use and survives lost executors.
    """
    path = fresh_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes; those of equal weight lie together, so small numbers take little room."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T)
    return values.dtype.str.encode() + len(values).to_bytes(8, "little") + pa.compress(planes.data.cast("B") if planes.size else b"", codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The array that ``packed`` was given."""
    kind, size = np.dtype(data[:3].decode()), int.from_bytes(data[3:11], "little")
    planes = pa.decompress(data[11:], size * kind.itemsize, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(kind.itemsize, size).T.copy().view(kind).reshape(size)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _pages(df: DataFrame, hashes: Column, bits: int) -> DataFrame:
    """The ``bits`` lowest bits of every hash as pages of a bitmap: at most ``2**bits / 32768`` rows."""
    bit = F.pmod(hashes, F.lit(1 << bits))
    return (df.select(bit.alias("bit")).filter("bit is not null")
            .groupBy(F.floor(F.col("bit") / _PAGE_BITS).alias("page"))
            .agg(F.bitmap_construct_agg(F.col("bit") % _PAGE_BITS).alias("bits")))


def hash_bitmap(df: DataFrame, hashes: Column, bits: int) -> bytes:
    """Bitmap of ``2**bits`` bits marking the ``bits`` lowest bits of every hash in ``df``.

    Its size is fixed, so it can go to every task.  A value whose bit is clear is surely absent;
    a set bit proves nothing, so a join must follow.
    """
    bitmap = bytearray((1 << bits) // 8)
    for row in _pages(df, hashes, bits).collect():
        at = row["page"] * _PAGE_BITS // 8
        bitmap[at:at + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def maybe_in(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a bitmap of ``hash_bitmap``."""
    bit = hashes.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    page = np.frombuffer(bitmap, np.uint8)[bit >> np.uint64(3)]
    return (page >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def marked_in(df: DataFrame, hashes: Column, bits: int, tested: Column) -> Column:
    """Whether the bit of ``tested`` is set in the bitmap of ``df``, as an expression for another table.

    The bitmap is a scalar subquery, so it stays on the executors' side of the plan.
    """
    pages = F.map_from_entries(F.collect_list(F.struct("page", "bits")))
    page_of = F.transform(F.sequence(F.lit(0), F.lit((1 << bits) // _PAGE_BITS - 1)), lambda p: F.try_element_at("pages", p.cast("bigint")))
    bitmap = _pages(df, hashes, bits).agg(pages.alias("pages")).select(page_of).scalar()
    bit = F.pmod(tested, F.lit(1 << bits))
    page = F.get(bitmap, F.floor(bit / _PAGE_BITS).cast("int"))
    byte = F.substring(page, F.floor(bit % _PAGE_BITS / 8).cast("int") + 1, F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (bit % 8).cast("int")) == 1, F.lit(False))


#: Keys that own more than one row in so many are joined apart from the others; there can't be more of them.
HOT_PARTS = 1000


def join_unique(rows: DataFrame, values: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key`` and its number of ``rows`` in ``size``.

    A key may own any share of the rows: the few largest, at most ``HOT_PARTS``, go to every task,
    so that no task gets all rows of one.  Both tables are read more than once.
    """
    least = (values.agg(F.sum(size)).first()[0] or 0) / HOT_PARTS
    hot = F.broadcast(values.filter(F.col(size) > least))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(values.filter(F.col(size) <= least), key))

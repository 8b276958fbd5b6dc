"""Assign documents to shards of equal size by balanced label propagation.

Every linked document starts in a shard of its own draw.  In each round, linked documents wish to
move where most of their neighbours are, and a shard admits whole groups while its quota has room;
those turned away look for the next best shard with room for them all.  Groups too large to be
admitted by sums are packed one by one, the largest first, and one that fits nowhere is spread over
as few shards as it needs.  Unlinked documents fill the gaps, so counts differ by at most one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.tables import documents, written

SHARDS = 40
#: A group is packed by itself if it takes more than one part in so many of a shard, which bounds their number.
PARTS = 20
#: Groups not admitted after so many rounds fill the gaps like unlinked documents.
ROUNDS = 8
#: Groups of similar size that ask for the same shard are admitted in so many lots.
LOTS = 64


def _draw(*by: Column) -> Column:
    """A number in [0, 1) that depends only on the given columns."""
    return F.pmod(F.xxhash64(*by), F.lit(1 << 40)) / float(1 << 40)


def pack(sizes: list[int], free: list[int]) -> list[list[tuple[int, int]]]:
    """Shards and numbers of members for each group, the largest first; takes the room from ``free``."""
    packed = []
    for size in sizes:
        pieces = []
        while size:
            fitting = [s for s, room in enumerate(free) if room >= size]
            to = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
            taken = min(size, free[to])
            pieces.append((to, taken))
            free[to] -= taken
            size -= taken
        packed.append(pieces)
    return packed


def _ranked(rows: DataFrame, *line: str) -> DataFrame:
    """``rows`` with their gapless ``rank`` in the order of ``line``."""
    lined = written(rows.repartitionByRange(*line).sortWithinPartitions(*line).withColumn("at", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("at", 33)
    parts = lined.groupBy(part.alias("part")).count()
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    return lined.withColumn("part", part).join(F.broadcast(before), "part").withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "at", "before")


def _place(at: Column, room: list[int]) -> tuple[Column, Column]:
    """The shard in which the ``at``-th place lies if shards have so much room, and the number of places before it."""
    ends = list(accumulate(room))
    shard = F.least(F.size(F.filter(F.lit(ends), lambda end: end <= at)), F.lit(len(room) - 1))
    return shard, F.get(F.lit([0, *ends]), shard)


def admit(asked: list[tuple[int, int, int, int]], free: list[int]) -> list[tuple[int, int, int]]:
    """Lots (shard, size class, lot) that fit into their shards, the largest groups first; takes the room from ``free``.

    ``asked`` holds the number of documents of each lot as its last value.
    """
    admitted = []
    for shard, size, lot, count in sorted(asked, key=lambda x: (-x[1], x[2], x[0])):
        if count <= free[shard]:
            free[shard] -= count
            admitted.append((shard, size, lot))
    return admitted


def propagate(rows: DataFrame, free: list[int]) -> tuple[DataFrame, DataFrame]:
    """Move linked documents (``link``, ``order``: minus the size of the group, ``shard``) to their neighbours.

    Returns the documents of admitted groups in their common shard, and all others.  Takes the
    room from ``free``.
    """
    settled = rows.filter("false")
    for turn in range(ROUNDS):
        # Where most neighbours are, among the shards that can take the whole group; else any shard by its room.
        votes = rows.groupBy("link", "order", "shard").count()
        fits = F.get(F.lit(free), F.col("shard")) >= -F.col("order")
        best = F.max(F.when(fits, F.struct("count", _draw(F.col("link"), F.col("shard")).alias("draw"), "shard")))
        drawn, _ = _place(F.floor(_draw(F.col("link"), F.lit(turn)) * sum(free)), free)
        wishes = votes.groupBy("link", "order").agg(best.alias("best")).select(
            "link", F.coalesce("best.shard", drawn).alias("to"), F.floor(F.log2(-F.col("order"))).cast("int").alias("class"),
            F.floor(_draw(F.col("link"), F.lit(-1)) * LOTS).cast("int").alias("lot"), (-F.col("order")).alias("size"))
        wishes = written(wishes, "wishes")
        asked = wishes.groupBy("to", "class", "lot").agg(F.sum("size")).collect()
        admitted = admit([tuple(r) for r in asked], free)
        if not admitted:
            break
        lots = rows.sparkSession.createDataFrame(admitted, "to int, class int, lot int")
        moves = wishes.join(F.broadcast(lots), ["to", "class", "lot"]).select("link", "to")
        moved = written(rows.join(moves, "link", "left"), "moved")
        settled = settled.union(moved.filter("to is not null").withColumn("shard", F.col("to")).select(rows.columns))
        rows = moved.filter("to is null").select(rows.columns)
        if len(admitted) == len(asked):
            break
    return settled, rows


def balanced_shards(docs: DataFrame, link: Column, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``docs`` a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` in it.

    ``docs`` needs a ``doc_id``; keep it narrow, as all its columns are carried along.  Rows with
    the same ``link`` (bigint) are linked; null links to nothing.  Shards hold equally many rows,
    give or take one.  Repeated rows count each; an empty table gives an empty result.  Columns
    named ``shard`` or ``slot`` are replaced.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("doc"), F.col("doc_id").alias("id"),
                       F.coalesce(link, F.xxhash64("doc_id", F.lit(5))).alias("link"))
    groups = written(rows.groupBy("link").count().filter("count > 1").select("link", (-F.col("count")).alias("order")), "groups")
    rows = written(rows.join(groups, "link", "left"), "shards")
    total = rows.count()
    quota = [(s + 1) * total // shards - s * total // shards for s in range(shards)]

    is_large = -F.col("order") * PARTS * shards > total
    large = groups.filter(is_large).orderBy("order", "link").collect()
    free, at, pieces = quota.copy(), 0, []
    for group, packed in zip(large, pack([-g["order"] for g in large], free), strict=True):
        for shard, size in packed:
            pieces.append((group["link"], at, at + size, shard))
            at += size
    places = rows.sparkSession.createDataFrame(pieces, "piece_of long, start long, end long, shard int")
    # Large groups stand in line in the order in which they were packed.
    packed = _ranked(rows.filter(is_large), "order", "link", "id").join(
        F.broadcast(places), F.expr("link = piece_of and rank >= start and rank < end"))

    start, _ = _place(F.floor(_draw(F.col("id"), F.col("link")) * sum(free)), free)
    settled, left = propagate(rows.filter(~is_large).withColumn("shard", start), free)
    linked = _ranked(packed.select(settled.columns).union(settled), "shard", "order", "link", "id")
    held = [q - f for q, f in zip(quota, free, strict=True)]
    slot = F.col("rank") - F.get(F.lit([0, *accumulate(held)]), F.col("shard"))
    rest = _ranked(left.drop("shard").union(rows.filter("order is null").select(left.drop("shard").columns)), "order", "link", "id")
    shard, before = _place(F.col("rank"), free)
    rest = rest.select("doc", shard.alias("shard"), (F.col("rank") - before + F.get(F.lit(held), shard)).alias("slot"))
    return linked.select("doc", "shard", slot.alias("slot")).union(rest).select("doc.*", "shard", F.col("slot").cast("long").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where every document goes: its shard and slot, with size and checksum of its text.

    Documents with equal texts are linked.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.xxhash64(text).alias("link"))
    return balanced_shards(narrow, F.col("link"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard all documents of a data folder."""
    return shard_documents(documents(spark, data_dir))

"""Find secrets in texts, and link the parts of credentials that are split over several places.

Strong patterns (assigned passwords and tokens, access keys, long hex strings) are reported
wherever they stand.  Weak ones - a user name, an unlabelled random string, an endpoint - mean
little alone.  Every access identifier opens a scope around it; weak parts are joined to the
scope they lie in and reported only where an identifier and a secret meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.tables import documents, written

#: Kind, pattern, and the part it can play in a credential, in the order of the report.
STRONG = (("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret"),
          ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
          ("hex", r"[0-9a-f]{24,}", "secret"))
WEAK = (("identifier", r"(?i:user(?:name)?|login|account|client_?id|access_?key_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}", "identifier"),
        ("random", r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/=_-])", "secret"),
        ("endpoint", r"(?i:https?|ftp|s3|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+", "endpoint"))
_KINDS = [kind for kind, _, _ in STRONG + WEAK]
#: Shortest value of an assignment that counts.
LEAST_VALUE = 6
#: A scope reaches this many characters to both sides of an identifier.
REACH = 300

_SPANS = "array<struct<start:bigint, rank:int, end:bigint>>"


def _matches(text: Column, rank: int, pattern: str, value: int | None = None) -> Column:
    """Spans (in code points) of the leftmost non-overlapping matches of ``pattern``.

    The texts between the matches and the matches themselves alternate, so their lengths add up
    to the positions.  ``value`` is a group that must have ``LEAST_VALUE`` characters.
    """
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = sizes if value is None else F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    least = 0 if value is None else LEAST_VALUE
    empty = F.lit([]).cast(_SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["value"] >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    parts = F.filter(F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), values.alias("value")), lambda p: p["size"].isNotNull())
    found = F.aggregate(parts, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _part(rank: Column) -> Column:
    return F.get(F.lit([part for _, _, part in STRONG + WEAK]), rank)


def _linked(spans: DataFrame) -> DataFrame:
    """Weak spans (``row``, ``spans``) that share a scope with the parts they lack."""
    parts = spans.select("row", F.explode("spans").alias("span")).select("row", "span", "span.*").withColumn("part", _part(F.col("rank")))
    around = parts.filter("part = 'identifier'").select("row", (F.col("start") - REACH).alias("low"), (F.col("end") + REACH).alias("high"))
    order = Window.partitionBy("row").orderBy("low", "high")
    upto = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    scopes = (around.withColumn("opens", F.coalesce(F.col("low") > upto, F.lit(True)).cast("int"))
              .withColumn("scope", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("row", "scope").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    # Scopes don't overlap, so over cells of one scope's least length each part meets few scopes and joins one at most.
    cell = 2 * REACH
    tiles = scopes.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor(F.col("high") / cell))))
    inside = (parts.withColumn("cell", F.floor(F.col("start") / cell)).join(tiles, ["row", "cell"])
              .filter((F.col("start") >= F.col("low")) & (F.col("end") <= F.col("high"))))
    complete = inside.groupBy("row", "scope").agg(F.bool_or(F.col("part") == "secret").alias("complete")).filter("complete")
    return (inside.filter(F.col("rank") >= len(STRONG)).join(complete, ["row", "scope"], "left_semi")
            .groupBy("row").agg(F.collect_set("span").alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the whole ``text`` of every document.

    Returns one row per input row: ``doc_id``, ``strong`` and ``linked``, sorted arrays of spans
    ``(start, rank, end)`` in code points, end exclusive; ``rank`` counts through ``STRONG`` and
    ``WEAK``.  A null text counts as empty and has no spans.  Repeated rows are searched one by
    one; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    strong = F.concat(*[_matches(F.col("text"), i, pattern, 2 if kind == "assign" else None)
                        for i, (kind, pattern, _) in enumerate(STRONG)])
    weak = F.concat(*[_matches(F.col("text"), i + len(STRONG), pattern) for i, (_, pattern, _) in enumerate(WEAK)])
    spans = written(docs.select("doc_id", text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", strong.alias("strong"), weak.alias("weak")), "spans")
    linked = _linked(spans.filter(F.size("weak") > 0).select("row", F.concat("strong", "weak").alias("spans")))
    return spans.join(linked, "row", "left").select(
        "doc_id", F.array_sort("strong").alias("strong"), F.array_sort(F.coalesce("linked", F.lit([]).cast(_SPANS))).alias("linked"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.lit(_KINDS)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in all documents of a data folder."""
    ranks = F.col("strong.rank")
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{kind}") for i, (kind, _, _) in enumerate(STRONG)]
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(_listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("strong", "linked")).alias("spans"))

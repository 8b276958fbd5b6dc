"""Resolve "not modified" captures of a web archive to the responses they stand for.

A crawler that asks for a page again and hears "304 not modified" stores no content.  Each such
capture is matched with the latest earlier full response of the same canonical URL.  Its
validators must agree with that response; then it takes over the response's content, and the
response's headers brought up to date by those that a 304 may change.

The match is an as-of join: all captures are lined up by URL and time, and each looks back for the
last full response.  The line is cut into parts wherever it is long, also within one URL; what a
URL needs from earlier parts is handed on in a table of a few rows for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.tables import written

#: Headers that describe the stored content itself; a 304 must not change them.
FIXED_HEADERS = ("content-encoding", "content-length", "content-location", "content-md5", "content-range", "content-type",
                 "transfer-encoding", "trailer", "connection", "keep-alive", "upgrade")
#: Query parameters that name the visitor, not the page.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|jsessionid|phpsessid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Without scheme, fragment, default port, tracking parameters and final slash; host in lower
    case, parameters sorted.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), r"^(?i:https?)://", ""), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def plain_headers(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ only in case the last in sorted order counts. Null is an empty map."""
    entries = F.transform(F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)))


def _latest_response(captures: DataFrame) -> DataFrame:
    """Add ``before``: the last non-null ``response`` of the same ``url`` among earlier captures."""
    order = ["url", "fetched_at", "record_id"]
    line = written(captures.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("place", 33)), "captures")
    earlier = Window.partitionBy("part", "url").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)

    # URLs that go on in the next part: one at most for each part.
    ends = line.groupBy("part").agg(F.min("url").alias("low"), F.max("url").alias("high"))
    split = ends.select(F.col("high").alias("url")).intersect(
        ends.select("part", "low", F.lag("high").over(Window.orderBy("part")).alias("high")).filter("low = high").select(F.col("low").alias("url")))
    last = (line.join(F.broadcast(split), "url").groupBy("url", "part")
            .agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.col("place"))).alias("response")))
    carried = last.select("url", "part", F.last("response", ignorenulls=True).over(
        Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    return (line.withColumn("here", F.last("response", ignorenulls=True).over(earlier)).join(F.broadcast(carried), ["url", "part"], "left")
            .withColumn("before", F.coalesce("here", "carried")).drop("here", "carried", "place", "part"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve all captures with status 304.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``status``, ``headers`` (map) and
    ``payload``; other columns are ignored.  A full response is one with status 200.  Of captures at the same time the one
    with the smaller ``record_id`` is earlier.

    Returns one row per 304: ``record_id``, ``url`` (canonical), ``fetched_at``, ``outcome``,
    ``refers_to``, ``headers`` and ``payload``.  Outcomes are ``resolved``, ``unchecked`` (resolved,
    but no validator in common), ``changed`` (validators differ) and ``missing`` (no earlier
    response, or no URL or time); the last two have no reference and no payload, and keep their own headers.
    Entity tags are compared weakly, and only without them the modification dates.
    """
    headers = plain_headers(F.col("headers"))
    rows = captures.select("record_id", F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("url"), "fetched_at", "status", headers.alias("headers"))
    named = (F.col("url") != "") & F.col("fetched_at").isNotNull()
    full = F.when((F.col("status") == 200) & named & F.col("record_id").isNotNull(), F.struct("record_id", "headers"))
    found = _latest_response(rows.filter(F.col("status").isin(200, 304)).withColumn("response", full)).filter("status = 304")

    def both(name: str) -> tuple[Column, Column]:
        return F.try_element_at("headers", F.lit(name)), F.try_element_at("before.headers", F.lit(name))

    tags = [F.regexp_replace(tag, r"^W/", "") for tag in both("etag")]
    dates = both("last-modified")
    agrees = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (F.when(F.col("before").isNull() | ~named, "missing").when(agrees, "resolved").when(~agrees, "changed").otherwise("unchecked"))
    news = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("before.headers", lambda name, _: ~F.map_contains_key(news, name))
    found = found.withColumn("outcome", outcome).withColumn("known", F.col("outcome").isin("resolved", "unchecked")).select(
        "record_id", "url", "fetched_at", "outcome", F.when(F.col("known"), F.col("before.record_id")).alias("refers_to"),
        F.when(F.col("known"), F.map_concat(kept, news)).otherwise(F.col("headers")).alias("headers"))
    contents = captures.filter("status = 200").select(F.col("record_id").alias("response_id"), "payload").dropDuplicates(["response_id"])
    # A row without a reference looks for its own id, which spreads such rows over the join.
    return found.join(contents, F.coalesce("refers_to", "record_id") == F.col("response_id"), "left").drop("response_id").withColumn(
        "payload", F.when(F.col("refers_to").isNotNull(), F.col("payload")))

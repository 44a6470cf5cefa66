"""Give archive captures that said "not modified" the response they refer to.

Such a revisit stands for the latest earlier full response of the same URL.
That is an as-of join. A frequent URL may hold a large part of an archive, so
captures are sorted by URL and time over all tasks; each task looks back among
its own captures, and what a URL brings from earlier tasks is handed on in a
table with a row per task and URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsift.llm.tables import written

NOT_MODIFIED = 304
#: headers that a "not modified" answer may renew in the stored response
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: query parameters that don't choose the page
TRACKING = r"(?i)^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host in lower case, path and sorted query; without scheme, www, default port, fragment, tracking and final slash."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^(?i)(https?:)?//", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ by case only, one stays."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    first = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_arrays(first, F.transform(first, lambda k: F.filter(pairs, lambda e: e["key"] == k)[0]["value"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``(record_id, url_key, captured_at, outcome, response_id, headers)`` of every "not modified" capture.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and
    ``headers`` (a map). ``response_id`` is the latest full response (status
    200) of the canonical URL at an earlier time; among equal times the largest
    id counts. ``outcome`` is ``resolved`` if the validators agree (the ETag if
    both have one, else Last-Modified if both have one, else nothing speaks
    against it), ``changed`` if they don't, and ``missing`` without an earlier
    response. ``headers`` are the response's with the permitted ones renewed,
    and null unless resolved. A capture without URL or time is ``missing``.
    Repeated rows are resolved alike. Other columns are ignored.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status", _lowered(F.col("headers")).alias("own"))
    rows = rows.where((F.col("status") == NOT_MODIFIED) | ((F.col("status") == 200) & F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()))
    # ranges by URL and time split a frequent URL; at equal times revisits come first, as a response must be earlier
    rank = (F.col("status") == 200).cast("int").alias("rank")
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumn("rank", rank).repartitionByRange(parts, "url_key", "captured_at", "rank", "record_id")
    placed = written(placed.withColumn("part", F.spark_partition_id()), "captures")
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "own"))
    carried = placed.where("status = 200").groupBy("url_key", "part").agg(F.max_by(F.struct("captured_at", "record_id", "own"), F.struct("captured_at", "record_id")).alias("latest"))
    ends = placed.select("url_key", "part").distinct().join(carried, ["url_key", "part"], "left")
    before = F.last("latest", ignorenulls=True).over(Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ends = written(ends.select("url_key", "part", before.alias("carried")).where("carried is not null"), "carried")
    here = F.last(full, ignorenulls=True).over(Window.partitionBy("part", "url_key").orderBy("captured_at", "rank", "record_id").rowsBetween(Window.unboundedPreceding, -1))
    seen = placed.withColumn("here", here).where(F.col("status") == NOT_MODIFIED).join(ends, ["url_key", "part"], "left")
    response = F.coalesce("here", "carried")
    found = seen.withColumn("response", F.when(F.col("url_key").isNotNull() & F.col("captured_at").isNotNull(), response))

    def both(name: str) -> Column:
        return F.col("own")[name].isNotNull() & F.col("response.own")[name].isNotNull()

    def same(name: str) -> Column:
        weak = r"^W/"  # weak and strong tags of the same value agree here
        return F.regexp_replace(F.col("own")[name], weak, "") == F.regexp_replace(F.col("response.own")[name], weak, "")

    agrees = F.when(both("etag"), same("etag")).when(both("last-modified"), same("last-modified")).otherwise(True)
    outcome = F.when(F.col("response").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    renewed = F.coalesce(F.map_filter("own", lambda k, v: k.isin(*RENEWED)), F.create_map().cast("map<string,string>"))
    stored = F.coalesce("response.own", F.create_map().cast("map<string,string>"))
    merged = F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(renewed, k)), renewed)
    return found.select("record_id", "url_key", "captured_at", outcome.alias("outcome"), F.col("response.record_id").alias("response_id"),
                        F.when(outcome == "resolved", merged).alias("headers"))

"""Resolve "not modified" revisit records of a web archive.

A crawler that is told a page has not changed stores a revisit record without
content.  Its content is that of the latest earlier full response for the same
page, if the two records' validators agree.

The as-of join works in two levels, so that a page with very many records is
spread over many tasks: within each hour, and from hour to hour by the last
response of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a "not modified" answer that say nothing about the stored content.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: str | Column) -> Column:
    """The address without scheme, ``www.``, fragment, tracking parameters and closing slash, its host in lower case."""
    url = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?", "")
    url = F.regexp_replace(F.regexp_replace(url, r"(?<=[?&])utm_[^&]*&?", ""), r"[?&/]+$", "")
    host = F.regexp_extract(url, r"^[^/?]*", 0)
    return F.concat(F.lower(host), F.substr(url, F.length(host) + 1))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, captured_at, refers_to, status, headers``.

    ``records`` has ``record_id, kind`` (``response`` or ``revisit``)``, url,
    captured_at, digest`` and ``headers`` with names in lower case.  ``refers_to``
    is the response that holds the content; of several at one time, the one with
    the largest id.  ``status`` is ``resolved``, ``changed`` (a validator differs)
    or ``missing`` (no earlier response; also for null addresses and times).
    ``headers`` are the response's, updated by those that a revisit may update.
    """
    hour = F.date_trunc("hour", "captured_at")
    records = records.select("record_id", "kind", "url", "captured_at", "digest", "headers", canonical_url("url").alias("page"), hour.alias("hour"))
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", "digest", "headers"))
    # A revisit comes before a response of the same time, which is no earlier one.
    order = ["captured_at", F.col("kind") == "response", "record_id"]
    known = records.where(F.col("page").isNotNull() & F.col("captured_at").isNotNull()).withColumn("response", response)
    before = Window.partitionBy("page", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    near = known.withColumn("near", F.last("response", ignorenulls=True).over(before)).where(F.col("kind") == "revisit")

    last = F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id")))
    hours = known.groupBy("page", "hour").agg(last.alias("last"))
    earlier = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("page", "hour", F.last("last", ignorenulls=True).over(earlier).alias("far"))

    matched = near.join(hours, ["page", "hour"]).withColumn("r", F.coalesce("near", "far")).drop("near", "far", "response")
    unknown = records.where((F.col("kind") == "revisit") & (F.col("page").isNull() | F.col("captured_at").isNull()))
    matched = matched.unionByName(unknown, allowMissingColumns=True)

    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    stored = F.coalesce("r.headers", F.create_map().cast("map<string,string>"))
    differs = [stored[name] != headers[name] for name in ("etag", "last-modified")] + [F.col("r.digest") != F.col("digest")]
    # A validator that one of the records lacks says nothing.
    changed = reduce(Column.__or__, [F.coalesce(d, F.lit(False)) for d in differs])
    status = F.when(F.col("r").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    updates = F.map_filter(headers, lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    return matched.withColumn("status", status).select(
        "record_id", "url", "captured_at",
        F.when(F.col("status") == "resolved", F.col("r.record_id")).alias("refers_to"),
        "status",
        F.when(F.col("status") == "resolved", merged).otherwise(headers).alias("headers"),
    )

"""Resolving the not-modified records of a web archive to the responses they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a payload.
It means what the latest earlier full response for the same address held, if its
validators agree.  That response is found by an as-of join in two steps, within
ranges of the sorted captures and then across them, so an address that fills a
third of the archive is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage

# Headers that a 304 response may update; the others describe the stored payload.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column | str) -> Column:
    """An address without scheme, ``www.``, default port, fragment and final slash, its host in small letters."""
    plain = F.regexp_replace(F.regexp_replace(url, r"#[\s\S]*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(plain, r"^[^/?]*", 0)
    return F.concat(
        F.regexp_replace(F.regexp_replace(F.lower(host), r":(80|443)$", ""), r"^www\.", ""),
        F.regexp_replace(F.substr(plain, F.length(host) + 1), r"/$", ""),
    )


def header(headers: Column, name: str) -> Column:
    """The first value of a header, or null."""
    return F.get(F.filter(headers, lambda x: F.lower(x["name"]) == name), F.lit(0))["value"]


def _validators_agree(old: Column, new: Column) -> Column:
    """By entity tag where both have one (weak or not), else by date; null where neither can tell."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(header(headers, "etag"), r"^\s*W/", "")

    return F.coalesce(tag(old) == tag(new), header(old, "last-modified") == header(new, "last-modified"))


def _merged_headers(old: Column, new: Column) -> Column:
    updates = F.filter(new, lambda x: F.lower(x["name"]).isin(UPDATED_HEADERS))
    names = F.transform(updates, lambda x: F.lower(x["name"]))
    return F.concat(F.filter(old, lambda x: ~F.array_contains(names, F.lower(x["name"]))), updates)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``(record_id, url, captured_at, response_id, outcome, headers, payload_digest)`` per revisit record.

    ``captures`` has ``record_id, url, captured_at, record_type`` (``response`` or
    ``revisit``), ``status, headers`` (an array of names and values) and
    ``payload_digest``.  ``outcome`` is

    * ``resolved``: the latest response with status 200 that isn't later has an agreeing
      validator; its headers, updated by the revisit's, and its payload are given;
    * ``changed``: its validators differ;
    * ``unverified``: they can't be compared;
    * ``unknown``: there is no such response, or the revisit has no address or time.

    In the last three cases the headers are the revisit's own and the payload is null.
    """
    key = [F.col("address"), F.col("captured_at"), F.col("revisit"), F.col("record_id")]
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    response = F.struct("record_id", "headers", "payload_digest")
    usable = captures.filter(full | (F.col("record_type") == "revisit")).select(
        "record_id", "url", "captured_at", "headers", canonical_url("url").alias("address"),
        (F.col("record_type") == "revisit").alias("revisit"), F.when(full, response).alias("response"),
    )
    timed = F.col("address").isNotNull() & F.col("captured_at").isNotNull()
    ranged = cut_lineage(
        usable.filter(timed).repartitionByRange(*key).sortWithinPartitions(*key).withColumn("part", F.spark_partition_id())
    )
    # The last response of each address in each range, handed on to the ranges behind it.
    order = F.struct("captured_at", "record_id")
    ends = ranged.filter("not revisit").groupBy("address", "part").agg(F.max_by("response", order).alias("response"))
    parts = ranged.filter("revisit").select("address", "part").distinct().join(ends, ["address", "part"], "full")
    earlier = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("address", "part", F.last("response", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("address", "part").orderBy(*key[1:]).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        ranged.withColumn("near", F.last("response", ignorenulls=True).over(so_far)).filter("revisit")
        .join(carried, ["address", "part"], "left").withColumn("found", F.coalesce("near", "carried"))
    )
    columns = ["record_id", "url", "captured_at", "headers", "found"]
    lost = usable.filter(F.col("revisit") & ~timed).withColumn("found", F.col("response"))
    agree = _validators_agree(F.col("found.headers"), F.col("headers"))
    outcome = (
        F.when(F.col("found").isNull(), "unknown").when(agree, "resolved").when(~agree, "changed").otherwise("unverified")
    )
    resolved = F.col("outcome") == "resolved"
    return found.select(*columns).unionByName(lost.select(*columns)).withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.col("found.record_id").alias("response_id"), "outcome",
        F.when(resolved, _merged_headers(F.col("found.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"),
    )

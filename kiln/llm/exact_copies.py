"""Exact duplicates: frequent texts are settled map-side, the others by a shuffle.

Texts are equal when they are identical after every run of white space becomes
one space.  A frequent-items summary (Misra-Gries) of the text digests names the
few that may be very frequent.  Their least document ids are counted out exactly
and broadcast, so the copies of a text that fills a third of the table leave the
data where they are read.  Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage

# Texts settled by broadcast, and counters of the summary that finds them.
FREQUENT = 1_000
COUNTERS = 10_000


def text_digest(text: Column | str) -> Column:
    """SHA-256 (binary) of a text with its white space normalised; a null counts as empty."""
    # Single spaces are left alone, as replacing them by themselves costs most of the time.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " "), 256))


def _frequent_winners(digests: DataFrame) -> DataFrame:
    """``(digest, keep_id, group_size)`` of the frequent digests: at most :data:`FREQUENT` summaries.

    The summary's counts are estimates, so they only choose whom to count.
    """
    named = digests.select("doc_id", "digest", F.xxhash64("digest").alias("short"))
    summary = named.agg(F.expr(f"approx_top_k(short, {FREQUENT}, {COUNTERS})").alias("top"))
    frequent = summary.select(F.explode("top.item").alias("short"))
    return (
        named.join(F.broadcast(frequent), "short", "left_semi")
        .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``keep_id`` is the least ``doc_id`` among the rows with an equal text.  Rows
    that repeat both the ``doc_id`` and the text share their answer.  Rows without
    ``doc_id`` are kept only where no row with an equal text has one.
    """
    digests = cut_lineage(docs.select("doc_id", text_digest("text").alias("digest")))
    split = digests.join(F.broadcast(_frequent_winners(digests)), "digest", "left")
    frequent = split.filter("group_size is not null")
    same = Window.partitionBy("digest")
    others = split.filter("group_size is null").select(
        "digest", "doc_id", F.min("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row for each text: that with the least ``doc_id``.

    Of rows that repeat a ``doc_id`` and its text one stays; which one is undefined
    where their other columns differ.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_digest("text").alias("digest"))
    winners = _frequent_winners(cut_lineage(docs.select("doc_id", text_digest("text").alias("digest"))))
    left = rows.join(F.broadcast(winners), "digest", "left").filter(
        F.col("group_size").isNull() | F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    )
    first = Window.partitionBy("digest").orderBy(F.col("doc.doc_id").asc_nulls_last())
    return left.withColumn("place", F.row_number().over(first)).filter("place = 1").select("doc.*")

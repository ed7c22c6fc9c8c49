"""Mixing sources to target weights by weighted fair queueing.

Every source keeps its shuffled documents in a queue that is served again from
the front when it runs out.  A document's virtual finish time is the number of
words its source has sent by its end, divided by the source's target.  Merging
the queues by finish time keeps every source at its share all along, so the mix
is what comes first until the total budget is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage

# Documents of a source that one task adds up at a time.
SLOT_ROWS = 5_000


def word_count(text: Column | str) -> Column:
    """Number of words in a text; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: int) -> list[float]:
    """Share the total of ``sizes`` by ``weights``, giving none more than ``repeats`` times its size.

    What a source can't take is shared among the others by weight until none is above.
    """
    found = [0.0] * len(sizes)
    open_, budget = [i for i, size in enumerate(sizes) if size], float(sum(sizes))
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > repeats * sizes[i]]
        for i in full or open_:
            found[i] = float(repeats * sizes[i]) if full else unit * weights[i]
            budget -= found[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return found


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """``(doc, size, source_size, target, copies)`` for every row of ``docs``, held in ``doc``.

    Sources in code-point order, null last, take ``weights`` in turn, over and
    over.  ``copies`` says how often the mix takes the document, at most
    ``repeats`` times.  Documents without words add nothing and are taken once.
    The shuffle depends on ``seed``, ids and texts alone, so reruns agree.

    One row per source passes through the driver: a mix names its sources.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    size = word_count("text").alias("size")
    narrow = cut_lineage(docs.select("source", size, order))
    sources = sorted(
        narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect(),
        key=lambda row: (row.source is None, row.source or ""),
    )
    shares = targets([row.size for row in sources], [weights[i % len(weights)] for i in range(len(sources))], repeats)
    plan = F.broadcast(spark.createDataFrame(
        [(i, row.source, row.size, share, row.n // SLOT_ROWS + 1)
         for i, (row, share) in enumerate(zip(sources, shares, strict=True))],
        "queue int, name string, source_size long, target double, slots long",
    ))
    queued = _served(narrow, narrow, plan)
    end = _cutoff(queued, sum(row.size for row in sources), repeats)
    rows = _served(docs.select(F.struct("*").alias("doc"), "source", size, order), narrow, plan)
    copies = F.size(F.filter(_finish_times(repeats), lambda time: time <= F.lit(end)))
    return rows.select(
        "doc", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1).otherwise(copies).alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``; a document taken twice has two rows."""
    taken = mix(docs, weights, repeats, seed).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def _served(rows: DataFrame, narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``served``: the words that the row's source has sent when the row ends its first turn.

    A queue is cut into slots of some :data:`SLOT_ROWS` rows.  Adding up the slots
    first tells each where it starts, so no task runs through a whole source.
    """
    slot = F.pmod("key", "slots").alias("slot")
    named = F.col("source").eqNullSafe(F.col("name"))
    totals = narrow.join(plan, named).groupBy("queue", slot).agg(F.sum("size").alias("sum"))
    before = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("queue", "slot", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("queue", "slot").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(plan, named).withColumn("slot", slot).join(starts, ["queue", "slot"])
        .withColumn("served", F.col("start") + F.sum("size").over(inside))
    )


def _finish_times(repeats: int) -> Column:
    """Virtual finish times of a row's turns that start by time 1; none for a source without words.

    No source has sent its target before time 1, so the mix needs nothing that starts later.
    """
    turns = F.array(*[F.lit(float(turn)) for turn in range(repeats)])
    times = F.transform(turns, lambda turn: (turn * F.col("source_size") + F.col("served")) / F.col("target"))
    times = F.filter(times, lambda time: time - F.col("size") / F.col("target") <= 1)
    return F.when(F.col("target") > 0, times).otherwise(F.array().cast("array<double>"))


def _cutoff(queued: DataFrame, budget: int, repeats: int) -> float:
    """Finish time of the last document within ``budget`` words of the merged queues."""
    merged = (
        queued.filter("size > 0").select("size", F.explode(_finish_times(repeats)).alias("finish"))
        .repartitionByRange("finish").sortWithinPartitions("finish")
        .select("size", "finish", F.spark_partition_id().alias("part"))
    )
    merged = cut_lineage(merged)
    last, sent = 0.0, 0
    for part in sorted(merged.groupBy("part").agg(F.sum("size").alias("size"), F.max("finish").alias("last")).collect()):
        if sent + part.size > budget:
            # Documents that finish together are taken together or not at all.
            so_far = F.sum("size").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow))
            within = merged.filter(F.col("part") == part.part).withColumn("so_far", so_far)
            found = within.filter(F.col("so_far") <= budget - sent).agg(F.max("finish")).first()[0]
            return last if found is None else found
        last, sent = part.last, sent + part.size
    return last

"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table.
The shards take turns claiming their next free slot until the table is full, so
all hold nearly equal numbers of slots, and few slots change hands when a shard
comes or goes.  A document's key picks a slot, which names its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prime well above 100 times the number of shards keeps their loads within about 1 %.
SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot; depends on the names and their order alone."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need different names")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime and no fewer than the shards")
    table, free = [-1] * slots, slots
    # Every step that isn't 0 visits all slots once, as their number is prime.
    walks = [
        (zlib.crc32(f"{name}/start".encode()) % slots, zlib.crc32(f"{name}/step".encode()) % (slots - 1) + 1)
        for name in shards
    ]
    at = [start for start, _ in walks]
    while True:
        for shard, (_, step) in enumerate(walks):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, key: Column | str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``(doc, slot, shard)`` for every row of ``docs``, held in ``doc``.

    Rows with equal keys share a shard, null keys too.  The table has ``slots``
    rows, whatever the data's size, and is broadcast.
    """
    key = F.col(key) if isinstance(key, str) else key
    filled = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*[F.lit(name) for name in shards])
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "holder")
    ).select("slot", F.get(names, F.col("holder").cast("int")).alias("shard"))
    return docs.select(F.struct("*").alias("doc"), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot")).join(
        F.broadcast(table), "slot"
    ).select("doc", "slot", "shard")


def write_shards(docs: DataFrame, key: Column | str, shards: Sequence[str], path: str, file_rows: int = 1_000_000) -> None:
    """Write ``docs`` below ``path`` in one folder per shard, in files of at most ``file_rows`` rows.

    Shards are written by many tasks at once, so a shard that holds a very common
    key doesn't wait for one task.
    """
    placed = assign_shards(docs, key, shards)
    rows = placed.select("doc.*", "shard") if "shard" not in docs.columns else placed.select("doc", "shard")
    rows.write.option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path)

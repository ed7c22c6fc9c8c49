"""Near-duplicate documents: circulant MinHash candidates, checked on whole shingle sets.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form components.  The work is split so
that no group of copies is ever compared, or held, as a whole by one task:

1. each document gets a signature (:func:`signatures`);
2. documents with equal sets become one class, which the set's digest names;
3. classes that share a band of the signature are gathered into clusters;
4. a large cluster is split: two similar sets share at least one of their rarest
   shingles, so only classes that do stay together.  Pages that merely have a
   template in common part ways here;
5. within a cluster every two classes are compared on their full sets; a cluster that
   is still large is dealt into blocks, and each task compares two blocks.  A task
   returns only as many links as it takes to connect what it found linked.

With 25 bands of 4 coordinates, two documents at a similarity of 0.8 miss each
other in every band about twice in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.joins import broadcast_if_small
from kiln.llm.batches import map_texts
from kiln.llm.components import connected_components
from kiln.llm.shingles import band_keys, circulant_minhash, shingle_sets
from kiln.session import cut_lineage

# Classes and shingles in a block of a cluster; one task holds two blocks, at 8 bytes a shingle.
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 500_000

# Shingles are counted by so many leading bits of their hashes to tell rare from common ones.
COUNTED_BITS = 20

_SIGNED_AT_ONCE = 200_000  # shingles


def signatures(docs: DataFrame, width: int = 5, bands: int = 25, rows: int = 4) -> DataFrame:
    """``(doc_id, text_key, n_shingles, digest, bands)`` per document.

    ``text_key`` is a hash of the text, ``digest`` identifies the set of ``width``-word
    shingles and ``bands`` holds a key for each band of ``rows`` signature coordinates;
    the last two are null for a document without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held = 0, []
            for row, shingles in enumerate(shingle_sets(batch["text"], width), 1):
                held.append(shingles)
                if row == batch.num_rows or sum(map(len, held)) >= _SIGNED_AT_ONCE:
                    keys = [batch[name].slice(first, len(held)) for name in ("doc_id", "text_key")]
                    yield _signed(keys, held, bands, rows)
                    first, held = row, []

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", _text_key(), "text"), sign,
        f"doc_id {id_type}, text_key long, n_shingles long, digest binary, bands array<long>",
    )


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def _signed(row_keys: list[pa.Array], sets: list[np.ndarray], bands: int, rows: int) -> pa.RecordBatch:
    full = [x for x in sets if len(x)]
    keys = band_keys(circulant_minhash(full, bands * rows), rows) if full else np.zeros((0, bands), np.uint64)
    ends = np.cumsum([0] + [bands * bool(len(x)) for x in sets]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        *row_keys,
        pa.array([len(x) for x in sets], pa.int64()),
        pa.array([_digest(x) for x in sets], pa.binary()),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()),
                                 mask=pa.array([not len(x) for x in sets])),
    ], names=["doc_id", "text_key", "n_shingles", "digest", "bands"])


def near_copies(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 25, rows: int = 4
) -> DataFrame:
    """Component of every document: ``(doc_id, n_shingles, component_id, kept)``.

    Documents are linked when ``100 * intersection >= percent * union`` of their
    shingle sets.  ``component_id`` is the least ``doc_id`` that links lead to and
    ``kept`` marks the document that bears it.

    A null text counts as empty; a document without words is linked with nothing.
    Rows that repeat a ``doc_id`` are judged each by its own text.  A row without
    ``doc_id`` joins the component of documents with an equal set, else it has none and
    is kept.
    """
    return _components(docs, width, percent, bands, rows).drop("text_key")


def _components(docs: DataFrame, width: int, percent: int, bands: int = 25, rows: int = 4) -> DataFrame:
    """The columns of :func:`near_copies` and ``text_key``."""
    signed = cut_lineage(signatures(docs, width, bands, rows))
    classes = cut_lineage(
        signed.filter("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("least"), F.first("bands").alias("bands"))
        .withColumn("node", F.xxhash64("digest"))
    )
    clusters = _linked_by(classes.select("node", F.explode("bands").alias("key")), "key")
    sets = cut_lineage(_class_sets(docs, classes.join(clusters, "node"), width))
    links = _exact_links(_split(sets, percent), percent)
    found = connected_components(links).withColumnsRenamed({"node": "digest"})
    named = classes.select("digest", "least").join(found, "digest", "left")
    first = F.min(F.when(F.col("least").isNotNull(), F.struct("least", "digest"))).alias("first")
    firsts = broadcast_if_small(cut_lineage(named.filter("component is not null").groupBy("component").agg(first)))
    named = named.join(firsts, "component", "left").select(
        "digest", F.coalesce("first.least", "least").alias("least"), F.coalesce("first.digest", "digest").alias("keeper")
    )
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    kept = F.col("doc_id").eqNullSafe(component) & F.col("digest").eqNullSafe(F.col("keeper"))
    return signed.join(named, "digest", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), kept.alias("kept")
    )


def _linked_by(keyed: DataFrame, *key: str) -> DataFrame:
    """``(node, cluster)`` for the nodes of ``keyed`` that share a key with others, and so on through those."""
    shared = keyed.groupBy(*key).agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = connected_components(keyed.join(shared, list(key)).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return found.withColumnRenamed("component", "cluster")


def _class_sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """``(digest, node, cluster, size, shingles)``: the set of each class, as packed hashes.

    A class is read from the document that bears its least id; should rows repeat that
    id and text, each task returns one of them.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            digests, rows, sizes, packed = batch["digest"].to_pylist(), [], [], []
            for row, shingles in enumerate(shingle_sets(batch["text"], width)):
                # Another text may have the same id.
                if digests[row] not in seen and _digest(shingles) == digests[row]:
                    seen.add(digests[row])
                    rows.append(row)
                    sizes.append(len(shingles))
                    packed.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*[batch[name].take(pa.array(rows, pa.int64())) for name in ("digest", "node", "cluster")], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                names=["digest", "node", "cluster", "size", "shingles"],
            )

    members = broadcast_if_small(cut_lineage(classes.select("digest", "node", "cluster", "least")))
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("least")).select("digest", "node", "cluster", "text")
    return map_texts(texts, pack, "digest binary, node long, cluster long, size long, shingles binary")


def _blocks(sets: DataFrame) -> DataFrame:
    """``(cluster, blocks)`` for each cluster that takes several blocks."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    return cut_lineage(sets.groupBy("cluster").agg(blocks.alias("blocks")).filter("blocks > 1"))


def _split(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with large clusters split into those of sets that share a rare shingle.

    Sets of such clusters that share none are left out: nothing is similar to them.
    """
    large = _blocks(sets)
    if large.isEmpty():
        return sets
    large = broadcast_if_small(large.select("cluster"))
    crowded = sets.join(large, "cluster")
    parts = _linked_by(_rarest(crowded, _commonness(crowded), percent), "cluster", "shingle")
    parts = parts.select("node", F.col("cluster").alias("part"))
    split = crowded.join(broadcast_if_small(cut_lineage(parts)), "node").withColumn("cluster", F.col("part"))
    return cut_lineage(sets.join(large, "cluster", "left_anti").unionByName(split.select(sets.columns)))


def _commonness(sets: DataFrame) -> np.ndarray:
    """How common shingles are, in powers of two, by the leading bits of their hashes.

    A table of fixed size, whatever the number of sets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                counts[_leading_bits(np.frombuffer(packed.as_buffer(), dtype=np.uint64))] += 1
        bits = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bits), pa.array(counts[bits])], names=["bits", "n"])

    counted = sets.select("shingles").mapInArrow(count, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << COUNTED_BITS, dtype=np.uint8)
    levels[counted["bits"].to_numpy()] = np.log2(counted["n"].to_numpy()).astype(np.uint8) + 1
    return levels


def _leading_bits(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _rarest(sets: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """``(cluster, node, shingle)``: so many of each set's rarest shingles that similar sets share one.

    Of a set of ``n``, a similar one lacks at most ``n - n * percent / 100``.  Any order of
    shingles will do as long as it is the same for all sets; the rarer come first.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for packed in batch["shingles"]:
                shingles = np.frombuffer(packed.as_buffer(), dtype=np.uint64)
                order = np.lexsort((shingles, levels[_leading_bits(shingles)]))
                picked.append(shingles[order[: len(shingles) + (-len(shingles) * percent) // 100 + 1]])
            rows = pa.array(np.repeat(np.arange(len(picked)), [len(x) for x in picked]))
            yield pa.RecordBatch.from_arrays(
                [batch["cluster"].take(rows), batch["node"].take(rows), pa.array(np.concatenate([np.zeros(0, np.uint64), *picked]).view(np.int64))],
                names=["cluster", "node", "shingle"],
            )

    return map_texts(sets.select("cluster", "node", "shingles"), pick, "cluster long, node long, shingle long")


def _exact_links(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: enough of the true links between classes to connect all that are linked."""

    def compare(group: pa.Table) -> pa.Table:
        digests = group["digest"].combine_chunks()
        held = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group["shingles"]]
        pairs = np.array(list(spanning_links(held, percent)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": digests.take(pa.array(pairs[:, 0])), "b": digests.take(pa.array(pairs[:, 1]))})

    # Only clusters of several blocks are named, so a large one needn't meet in one task to learn its number.
    counted = sets.join(broadcast_if_small(_blocks(sets)), "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    return (
        counted.withColumn("own", own).select("digest", "shingles", "cluster", "own", F.explode(others).alias("with"))
        .select("digest", "shingles", "cluster", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"))
        .groupBy("cluster", "one", "other").applyInArrow(compare, "a binary, b binary")
    )


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect every two sets which similar ones connect.

    Hashes that only one set has can't be in an intersection; the others become
    bits, so an intersection is counted 64 hashes at a time.  Sets are taken by
    size, as a set can only be similar to one that is not much larger.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    sizes = sizes[order]
    if len(order) < 2:
        return
    _, place, count = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    common = count > 1
    bit = (np.cumsum(common) - 1)[place]
    row = np.repeat(np.arange(len(order)), sizes)[common[place]]
    bit = bit[common[place]]
    bits = np.zeros((len(order), int(common.sum()) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(bits, (row, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    label = np.arange(len(order))
    limits = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i, limit in enumerate(limits.tolist()):
        others = i + 1 + np.flatnonzero(label[i + 1: limit] != label[i])
        if not len(others):
            continue
        shared = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        linked = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
        for other, joined in zip(linked.tolist(), label[linked].tolist(), strict=True):
            if label[other] == joined != label[i]:
                label[label == joined] = label[i]
                yield int(order[i]), int(order[other])


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without the near copies of others.

    Of each component the rows with its least ``doc_id`` stay, and so does every row
    without an id.  Rows that repeat an id are judged each by its own text.
    """
    copies = _components(docs, width, percent).filter("not kept and doc_id is not null")
    copies = broadcast_if_small(cut_lineage(copies.select(F.struct("doc_id", "text_key").alias("copy")).distinct()))
    return docs.join(copies, F.struct("doc_id", _text_key()) == copies["copy"], "left_anti")

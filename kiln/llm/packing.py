"""Packing tokenised documents into training sequences by vector best fit.

A sequence has a capacity for tokens, for documents and for attention cost (the
sum of squared piece lengths, as attention runs within pieces).  Pieces are taken
from long to short.  Each goes to the open sequence, among those with room for it
in every capacity, where the weighted norm of what stays free is least.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kiln.llm.batches import map_texts


# Pieces that one task packs together; those that fill a sequence alone don't count.
PACKED_TOGETHER = 10_000

# Pieces that fill a sequence alone are handed on in batches of this many.
FULL_AT_ONCE = 1_000


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much free room of each kind counts as waste."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, from 0, and its place there.  No piece may exceed a capacity."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    weights = np.array(capacity.weights) / full**2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.empty((3, len(lengths)))  # free room of the open sequences
    number = np.empty(len(lengths), dtype=np.int64)
    opened = used = 0
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=capacity.tokens)
    for step, i in enumerate(order.tolist()):
        need = np.array([lengths[i], 1, lengths[i] ** 2], dtype=np.float64)
        free = room[:, :used] - need[:, None]
        waste = np.where((free >= 0).all(axis=0), weights @ (free * free), np.inf)
        at = int(waste.argmin()) if used else 0
        if not used or waste[at] == np.inf:
            at, number[used], room[:, used] = used, opened, full
            opened, used = opened + 1, used + 1
        sequence[i], offset[i] = number[at], full[0] - room[0, at]
        room[:, at] -= need
        if step % 64 == 63:  # those that even the shortest piece doesn't fit are closed
            open_ = np.flatnonzero((room[:, :used] >= [[least], [1], [least**2]]).all(axis=0))
            room[:, : len(open_)], number[: len(open_)], used = room[:, open_], number[open_], len(open_)
    return sequence, offset


def pack_documents(
    docs: DataFrame, rank_file: str, end_id: int, capacity: Capacity = Capacity(), keep_ids: bool = True
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset[, ids])`` per piece of each row of ``docs``.

    A document's tokens, with ``end_id`` behind them, are cut only when they exceed
    a sequence, into full pieces but for the first.  ``start`` counts the document's
    tokens before the piece and ``offset`` the sequence's; ``ids`` are little-endian
    unsigned 32-bit numbers.  A null or empty text is packed as its end mark alone.
    Rows that repeat a ``doc_id`` are packed one by one.

    ``rank_file`` lists the vocabulary as ranks, one base64 token a line.  The name of
    the special token within a text stands for that token.

    Each task packs the documents it reads, up to :data:`PACKED_TOGETHER` at a time,
    so nothing is shuffled and at most one sequence a time is left part-filled.
    """
    if capacity.tokens**2 > capacity.attention or capacity.documents < 1:
        raise ValueError("a full piece exceeds the capacity for attention or documents")
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * keep_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(SparkFiles.get(name), end_id)
        # The partition makes the numbers differ between tasks, and a lost task repeats its own.
        numbers = iter(range(TaskContext.get().partitionId() << 40, 1 << 62))
        waiting: list[tuple] = []
        for batch in batches:
            full: list[tuple] = []
            for doc_id, text in zip(*batch.columns, strict=True):
                tokens = encode(text.as_py())
                head = (len(tokens) - 1) % capacity.tokens + 1
                for piece, start in enumerate(range(head - capacity.tokens, len(tokens), capacity.tokens)):
                    part = tokens[max(start, 0): start + capacity.tokens]
                    row = (doc_id.as_py(), piece, max(start, 0), len(part), zlib.crc32(part), part.tobytes() if keep_ids else None)
                    (full if len(part) == capacity.tokens else waiting).append(row)
                if len(full) >= FULL_AT_ONCE:
                    yield batch_of(full, [next(numbers) for _ in full], [0] * len(full))
                    full = []
                if len(waiting) >= PACKED_TOGETHER:
                    yield packed(waiting, numbers)
                    waiting = []
            if full:
                yield batch_of(full, [next(numbers) for _ in full], [0] * len(full))
        if waiting:
            yield packed(waiting, numbers)

    def packed(rows: list[tuple], numbers: Iterator[int]) -> pa.RecordBatch:
        sequence, offset = best_fit(np.array([row[3] for row in rows]), capacity)
        named = np.array([next(numbers) for _ in range(sequence.max() + 1)])
        return batch_of(rows, named[sequence].tolist(), offset.tolist())

    def batch_of(rows: list[tuple], sequence: list[int], offset: list[int]) -> pa.RecordBatch:
        *columns, ids = map(list, zip(*rows, strict=True))
        arrays = [pa.array(x, kind) for x, kind in zip([*columns, sequence, offset], kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays + [pa.array(ids, pa.binary())] * keep_ids, names=names)

    kinds = [to_arrow_type(docs.schema["doc_id"].dataType), pa.int32(), *[pa.int64()] * 5]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_texts(docs.select("doc_id", "text"), pack, schema + ", ids binary" * keep_ids)


# How this vocabulary's texts are split before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# White space too long for the split pattern, which fails on a million characters.  But for the last
# character, which goes with what follows, the pattern would take it whole.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def _encoder(rank_file: str, end_id: int) -> Callable[[str | None], np.ndarray]:
    """Token ids of a text, with the end mark, under a byte-level BPE vocabulary given as ranks."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )

    def encode(text: str | None) -> np.ndarray:
        text, parts, at = text or "", [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            parts += [encoding.encode_to_numpy(text[at: space.start()], allowed_special="all"), encoding._encode_single_piece(text[space.start(): end])]
            at = end
        parts += [encoding.encode_to_numpy(text[at:], allowed_special="all"), [end_id]]
        return np.concatenate(parts).astype("<u4")

    return encode


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids, lengths)``: the joined token ids of each sequence and the lengths of its pieces."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id",
        F.aggregate("placed.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"),
        F.col("placed.length").alias("lengths"),
    )

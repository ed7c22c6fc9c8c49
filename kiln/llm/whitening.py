"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix ``X``, which stays distributed.  Its
leading singular vectors and values come from a small bidiagonal matrix, built by
multiplying ``X`` and its transpose in turn with single vectors.  Left vectors are as
long as the table, so they aren't stored: each is ``X g`` for a short vector ``g``, and
a task works out its part of them from its rows.  So one pass over the data gives both
products of a step and what it takes to keep the left vectors orthogonal.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import cut_lineage

# Entries are counted in steps of 1 / SCALE above an offset, so sums over them are exact.
SCALE = 1024
OFFSET = 100_000
# Larger entries count as this much.
LARGEST = 1 << 40

BLOCK_ROWS = 4096
# Bytes of vectors that one task reads in each pass.
TASK_BYTES = 128 << 20

# Lengths, shares of the variation and changes of a component that count as none, relative to the largest.
# Lengths are roots of differences, which leave half the digits.
_ZERO = 1e-7
_FOUND = 1e-13
_DONE = 1e-15


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _counted(column: pa.ListArray, size: int) -> np.ndarray:
    """The vectors of a column as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(entries * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, size) + OFFSET


class Rows:
    """The vectors of a table, packed in blocks for repeated passes."""

    def __init__(self, vectors: DataFrame, column: str, size: int) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, BLOCK_ROWS):
                    rows = _counted(batch.column(0).slice(first, BLOCK_ROWS), size)
                    narrow = np.abs(rows).max() < 1 << 31
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([len(rows)], pa.int64()), pa.array([rows.astype(np.int32 if narrow else np.int64).tobytes()], pa.binary())],
                        names=["n", "data"],
                    )

        self.size = size
        blocks = cut_lineage(vectors.select(column).mapInArrow(pack, "n long, data binary"))
        stored = blocks.agg(F.sum(F.octet_length("data").cast("long"))).first()[0] or 0
        self._blocks = blocks.coalesce(stored // TASK_BYTES + 1)

    def total(self, work: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> np.ndarray:
        """The sum of ``work(rows)``, a short array, over all blocks of rows.

        With ``exact`` whole numbers of any size are added up; the sums are Python's.
        """
        size = self.size

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = None
                for n, data in zip(batch["n"].to_pylist(), batch["data"], strict=True):
                    data = data.as_buffer()
                    rows = np.frombuffer(data, dtype=f"<i{data.size // (n * size)}").reshape(n, size)
                    sums = work(rows) if sums is None else sums + work(rows)
                if sums is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], names=["place", "value"])

        kind = "long" if exact else "double"
        value = F.col("value").cast("decimal(38,0)") if exact else F.col("value")
        rows = self._blocks.mapInArrow(add_up, f"place int, value {kind}").groupBy("place").agg(F.sum(value)).collect()
        values = [value for _, value in sorted(rows)]
        return np.array([int(x) for x in values], dtype=object) if exact else np.array(values)


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its part in the space of ``basis``, whose rows are orthonormal."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def leading_components(rows: Rows, mean: np.ndarray, variation: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` right singular vectors (as rows) and singular values of the centred rows.

    ``variation`` is the sum of their squares.  Stops when the leading vectors no longer
    change or all variation is found, at the latest after as many steps as a vector has
    entries.  Directions in which the rows don't vary are left out.
    """
    size, random = rows.size, np.random.default_rng(0)
    right = np.zeros((0, size))  # v
    makes_left = np.zeros((0, size))  # g, where u = X g
    back = np.zeros((0, size))  # X' u
    diagonal, above, restarted = [], [], False
    while len(right) < size and variation - np.sum(np.square([*diagonal, *above])) > _FOUND * variation:
        vector, length = random.standard_normal(size), 0.0
        if len(right):
            onward = _orthogonal(back[-1], right)
            length = float(np.linalg.norm(onward))
            if length > _ZERO * np.sqrt(variation):
                vector = onward
            else:
                # The products lead nowhere new, so go on from a direction not seen yet.
                length, restarted = 0.0, True
            if len(right) >= count and not restarted:
                left, values, _ = np.linalg.svd(_bidiagonal(diagonal, above))
                if length * np.abs(left[-1, :count]).max() <= _DONE * values[0]:
                    break
            above.append(length)
        vector = _orthogonal(vector / np.linalg.norm(vector), right)
        vector /= np.linalg.norm(vector)

        def products(block: np.ndarray, vector: np.ndarray = vector) -> np.ndarray:
            centred = block - mean
            return (centred @ vector) @ centred

        sent = rows.total(products)
        shared = makes_left @ sent
        height = np.sqrt(max(vector @ sent - shared @ shared, 0.0))
        right = np.vstack([right, vector])
        if height > _ZERO * np.sqrt(variation):
            makes_left = np.vstack([makes_left, (vector - shared @ makes_left) / height])
            back = np.vstack([back, (sent - shared @ back) / height])
        else:
            height, makes_left, back = 0.0, np.vstack([makes_left, np.zeros(size)]), np.vstack([back, np.zeros(size)])
        diagonal.append(height)
    if not diagonal:
        return right, np.zeros(0)
    _, values, turned = np.linalg.svd(_bidiagonal(diagonal, above))
    kept = values[:count] > _ZERO * values[0]
    return (turned[:count] @ right)[kept], values[:count][kept]


def _bidiagonal(diagonal: list[float], above: list[float]) -> np.ndarray:
    return np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1)


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of ``(n x - s) ** 2`` over the entries of each row; null beyond 38 digits."""
    kind = pa.decimal128(38, 0)
    largest = n * int(np.abs(rows).max()) + max(abs(s) for s in sums)
    if largest < 1 << 62:
        apart = np.abs(rows * n - sums.astype(np.int64))
        if int(apart.max()) ** 2 * len(sums) < 1 << 63:
            return pa.array((apart * apart).sum(axis=1)).cast(kind)
    exact = ((rows.astype(object) * n - sums) ** 2).sum(axis=1)
    return pa.array([decimal.Decimal(x) if x < 10 ** 38 else None for x in exact], kind)


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 8) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    A vector that is null or holds nulls, infinities or NaN is left out; so is one whose
    length isn't the commonest.  The others' entries become whole numbers ``x``
    (:data:`SCALE`, :data:`OFFSET`).  Components are numbered from 1 by falling variance;
    directions without variance have none, so a single vector, equal vectors and an empty
    table give no rows.  ``whitened`` is the centred vector's coordinate along the component
    in standard deviations, ``explained`` the component's share of the total variance.
    ``deviation`` is ``n ** 2`` times the squared distance from the mean, exactly, and
    ``identity_error`` the largest difference between the covariance of all whitened
    vectors and the identity matrix.  Rows that repeat a key count each.
    """
    held = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")).filter(usable(F.col("vector")))
    size = held.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    held = held.filter(F.size("vector") == size)
    key_type = held.schema["key"].dataType.simpleString()
    schema = f"`{key}` {key_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = Rows(held, "vector", size)
    n, *sums = rows.total(lambda block: np.append(len(block), block.sum(axis=0, dtype=np.int64)), exact=True)
    sums = np.array(sums, dtype=object)
    mean = (sums / n).astype(np.float64)
    variation = float(rows.total(lambda block: np.square(block - mean).sum(keepdims=True).ravel())[0])
    found, values = leading_components(rows, mean, variation, components)
    project = found.T / (values / np.sqrt(n))

    def spread(block: np.ndarray) -> np.ndarray:
        own = (block - mean) @ project
        return np.vstack([own.sum(axis=0), own.T @ own]).ravel()

    if not len(found):
        return vectors.sparkSession.createDataFrame([], schema)
    own_mean, *products = (rows.total(spread) / n).reshape(-1, len(found))
    error = float(np.abs(products - np.outer(own_mean, own_mean) - np.eye(len(found))).max())
    explained = values ** 2 / variation

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _counted(batch["vector"], size)
            each = np.repeat(np.arange(len(x)), len(found))
            yield pa.RecordBatch.from_arrays([
                batch["key"].take(pa.array(each)), pa.array(np.tile(np.arange(1, len(found) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n, dtype=np.int64)), _deviations(x, n, sums).take(pa.array(each)),
                pa.array(((x - mean) @ project).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return held.mapInArrow(place, schema)

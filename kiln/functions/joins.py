"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side (in rows and in estimated bytes) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Estimated bytes per value of a column that is not text or binary.
_FIXED_WIDTH = 8


def _value_bytes(value: Column, kind: T.DataType) -> Column | int:
    """Estimated bytes of a value: its own length for text, a fixed width for numbers and the like."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, T.StructType):
        return sum(_value_bytes(value[field.name], field.dataType) for field in kind.fields)
    if isinstance(kind, T.ArrayType):
        each = _value_bytes(F.lit(None).cast(kind.elementType), kind.elementType)
        if isinstance(each, int):
            return F.greatest(F.size(value), F.lit(0)).cast("long") * each
        total = F.aggregate(value, F.lit(0).cast("long"), lambda sum_, x: sum_ + _value_bytes(x, kind.elementType))
        return F.coalesce(total, F.lit(0)).cast("long")
    return _FIXED_WIDTH


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """(rows, estimated bytes) of ``df``, added up where the rows are.

    Text and binary values count their actual byte lengths, arrays and structs what
    they hold; other values count a fixed width each.
    """
    row_bytes = F.lit(0).cast("long")
    for field in df.schema.fields:
        row_bytes = row_bytes + _value_bytes(F.col(f"`{field.name}`"), field.dataType)
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return int(probe["n"]), int(probe["b"] or 0)


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast of ``df`` only when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Above either bound the plain DataFrame is returned and Spark plans a
    shuffle join (adaptive execution can still pick a broadcast at run time).
    The probe is one cheap job over a dimension-sized input.
    """
    rows, size = estimated_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df

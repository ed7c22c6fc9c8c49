"""Column expressions shared by the operators.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Truthy spellings of the uploaded benchmark success flag, compared after lower-casing.
SUCCESS_WORDS = ["true", "1", "yes"]

# Warehouse sizes in billing order with their credits per hour.
SIZE_RANKS = {"X-Small": 1, "Small": 2, "Medium": 3, "Large": 4}
CREDITS_PER_HOUR = {"X-Small": 1, "Small": 2, "Medium": 4, "Large": 8}


def ts_lit(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: _dt.date | str) -> Column:
    """A ``date`` literal."""
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.lit(text).cast("date")


def to_datetime(value: _dt.datetime | str) -> _dt.datetime:
    """Accept a datetime or ISO text for time parameters."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def to_date(value: _dt.date | str) -> _dt.date:
    """Accept a date or ISO text for date parameters."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970 to a wall-clock ``timestamp_ntz`` read as UTC, independent of the session's zone."""
    days = F.datediff(F.to_date(ntz), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.hour(ntz).cast("long") * 3600 + F.minute(ntz).cast("long") * 60 + F.second(ntz).cast("long")
    micros = F.date_format(ntz, "SSSSSS").cast("long")
    return days * F.lit(86_400_000_000) + secs * F.lit(1_000_000) + micros


def success_flag(col: Column) -> Column:
    """Normalised success flag: lower-cased text in ``SUCCESS_WORDS``; NULL is false."""
    return F.coalesce(F.lower(col).isin(SUCCESS_WORDS), F.lit(False))


def not_true(col: Column) -> Column:
    """True when a boolean is false or NULL."""
    return ~F.coalesce(col, F.lit(False))


def is_blank(col: Column) -> Column:
    """NULL or only whitespace."""
    return col.isNull() | (F.regexp_replace(col, r"^\s+|\s+$", "") == "")


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing whitespace (``trim`` alone removes only spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``round(num / den, digits)`` half up, computed exactly in integers.

    For non-negative integer ``num`` and positive integer ``den`` this gives the
    correctly rounded decimal value as a double, free of binary rounding drift:
    ``floor((2 * num * 10^d + den) / (2 * den)) / 10^d``.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.floor((n * (2 * scale) + d) / (d * 2))
    return (q.cast("double") / F.lit(float(scale))).cast("double")


def ms_to_sec(col: Column, digits: int = 2) -> Column:
    """Milliseconds to seconds, rounded half up; NULL stays NULL."""
    return ratio_half_up(col, F.lit(1000), digits)


def size_rank(col: Column, other: int | None = None) -> Column:
    """Rank of a warehouse size in billing order; ``other`` for any other size."""
    expr = F.lit(other) if other is not None else F.lit(None).cast("int")
    for name, rank in reversed(list(SIZE_RANKS.items())):
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def credits_per_hour(col: Column) -> Column:
    """Credit rate of a warehouse size; NULL for sizes without a known rate."""
    expr = F.lit(None).cast("int")
    for name, rate in reversed(list(CREDITS_PER_HOUR.items())):
        expr = F.when(col == name, F.lit(rate)).otherwise(expr)
    return expr.cast("int")


def _plain_backslashes(pattern: Column) -> Column:
    """A LIKE pattern in which a backslash stands for itself; Spark's LIKE takes it as an escape."""
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def longest_piece(pattern: Column) -> Column:
    """The longest run of ordinary characters in a LIKE pattern; every match contains it."""
    pieces = F.transform(F.split(pattern, "[%_]"), lambda x: F.struct(F.length(x).alias("size"), x.alias("piece")))
    return F.array_max(pieces)["piece"]


def like_ci(text: Column, pattern: Column | str) -> Column:
    """Case-insensitive SQL LIKE (``%`` any run, ``_`` one character).

    Both sides are lower-cased first, so Unicode letters compare after
    lower-casing.  ``pattern`` may be a column, e.g. one saved rule per row.
    """
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.ilike(text, _plain_backslashes(pat))


def like_lowered(lowered_text: Column, lowered_pattern: Column) -> Column:
    """SQL LIKE of text and pattern that are both lower-cased already.

    Equal to :func:`like_ci` on the original values.  In a join of many
    statements with many patterns, lower-casing each side once before the join
    avoids lower-casing every statement again for every pattern.
    """
    return F.like(lowered_text, _plain_backslashes(lowered_pattern))

"""Column expressions that read SQL statements as text: the objects they use, and their shape without literals."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name is a run of these; a keyword has none of the first three kinds before it.
_NAME = r"[\p{L}\p{Nd}_$.]"
_WORD_START = r"(?i)(?<![\p{L}\p{Nd}_])"


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def statement_objects(text: Column) -> Column:
    """Distinct upper-case names of the tables and views that a statement reads or writes.

    These are the names behind FROM, JOIN, INTO and UPDATE, but for functions and for
    the names that the statement itself defines.  Quoted text counts too.  NULL gives NULL.
    """
    read = _all(text, rf"{_WORD_START}(?:from|join)(?=\s+({_NAME}++)(?!\())")
    written = _all(text, rf"{_WORD_START}(?:into|update)(?=\s+({_NAME}++))")
    defined = _all(text, rf"(?i)(?<!{_NAME})({_NAME}++)\s++as\s*+\(")

    def upper(names: Column) -> Column:
        return F.transform(names, F.upper)

    return F.array_except(upper(F.concat(read, written)), upper(defined))


def statement_shape(text: Column) -> Column:
    """A statement with ``?`` for its literals and lists of them, small A-Z and single spaces.

    Statements that differ in their values alone share a shape.
    """
    text = F.regexp_replace(text, "'[^']*+'", "?")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{Nd}_])\d++(?:\.\d++)?", "?")
    # Of neighbouring marks the last stays.
    text = F.regexp_replace(text, r"\?[,\s]*+(?=\?)", "")
    text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(text, r"\s++", " "))

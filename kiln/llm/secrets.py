"""Secrets in texts, and whose they are.

Patterns find what looks like a credential.  Long mixed strings that no pattern
names are candidates too.  The corpus then tells what they are worth: a value that
several owners or many repositories hold is an example that people copy; a value
that one owner has in few repositories looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.batches import map_texts
from kiln.session import cut_lineage

# Repositories of one owner that may hold a live value.
LIVE_REPOSITORIES = 3

KINDS = ["assign", "access", "hex", "owned"]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIXED = re.compile(r"[A-Za-z0-9+/_-]{20,}")


def named_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, end, index in KINDS, value)`` of what the patterns find, in order."""
    found = [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(m.start(), m.end(), kind, m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def unnamed_spans(text: str, named: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long strings of letters and digits that touch none of the ``named`` spans."""
    found, at, last = [], 0, -1
    for match in _MIXED.finditer(text):
        while at < len(named) and named[at][0] < match.end():
            last, at = max(last, named[at][1]), at + 1
        value = match[0]
        if last <= match.start() and re.search("[0-9]", value) and re.search("[A-Za-z]", value):
            found.append((match.start(), match.end(), 3, value))
    return found


def _scan(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """``(row, doc_id, repository, owner, spans)``; values leave the texts only as hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                named = named_spans(text)
                rows.append([
                    {"start": start, "stop": end, "kind": kind, "value": hashlib.blake2b(value.encode(), digest_size=16).digest()}
                    for start, end, kind, value in sorted(named + unnamed_spans(text, named))
                ])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, kind_of_spans)], names=names)

    kind_of_spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.int32()), ("value", pa.binary())]))
    names = ["doc_id", "repository", "owner", "spans"]
    rows = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), "text")
    schema = rows.drop("text").withColumn("spans", F.array().cast("array<struct<start:long,stop:long,kind:int,value:binary>>")).schema
    return map_texts(rows, scan, schema).withColumn("row", F.monotonically_increasing_id())


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_examples)`` per row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, the end exclusive, by start and
    then kind: every ``assign``, ``access`` and ``hex`` match, and as ``owned`` the
    unnamed strings that look live.  ``base_sha256`` is the digest of the list without
    the latter.  ``n_live`` and ``n_examples`` sort all candidates by what the corpus
    says of their values.  A null text is empty; a null owner or repository counts as
    no further one.

    Documents without repositories take their owner as ``repository``, so owners alone
    decide: copies within one source don't make its credentials examples.
    """
    found = cut_lineage(_scan(docs, repository, owner))
    held = found.select("row", "repository", "owner", F.explode("spans").alias("span"))
    # Two steps of partial sums: a value that is everywhere becomes a few rows before it moves.
    by_repository = held.groupBy("span.value", "repository").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
    values = by_repository.groupBy("value").agg(
        (F.min("first").eqNullSafe(F.max("last")) & (F.count("repository") <= LIVE_REPOSITORIES)).alias("live")
    )
    judged = (
        held.select("row", "span", F.col("span.value").alias("value")).join(values, "value")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.stop", "live"))).alias("judged"))
    )
    named = F.filter("judged", lambda x: x.kind < 3)
    listed = F.filter("judged", lambda x: (x.kind < 3) | x.live)
    kinds = F.array(*[F.lit(kind) for kind in KINDS])

    def text_of(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x.kind), x.start, x.stop)), ",")

    def count_of(kind: int):
        # A second parameter of the lambda would get each span's place in the list.
        return F.size(F.filter("judged", lambda x: x.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", "row").join(judged, "row", "left").withColumn(
        "judged", F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType))
    ).select(
        "doc_id", *map(count_of, range(3)), F.sha2(text_of(named), 256).alias("base_sha256"), text_of(listed).alias("spans"),
        F.size(F.filter("judged", lambda x: x.live)).cast("long").alias("n_live"),
        F.size(F.filter("judged", lambda x: ~x.live)).cast("long").alias("n_examples"),
    )

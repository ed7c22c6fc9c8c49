"""Quality rules for documents and for the hosts they come from.

A document fails by its own text when it is short or repeats itself.  A host
fails when so many of its documents do that the rest is suspect too.  Hosts with
few documents say little about themselves, so their failure rates are drawn
towards those of all hosts by a beta prior fitted to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.joins import broadcast_if_small
from kiln.llm.batches import map_texts
from kiln.llm.words import IS_SPACE, Texts, chunks, mix64
from kiln.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of failing documents, after shrinkage, from which a host is rejected.
MAX_HOST_RATE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def text_counts(texts: Texts) -> list[np.ndarray]:
    """:data:`COUNTS` of each text."""
    starts, ends = texts.words()
    text = texts.text_of(starts)
    inside = ~IS_SPACE[texts.data]
    return [
        texts.per_text(text),
        _total(texts, inside & _STARTS_CHARACTER[texts.data]),
        _total(texts, _IS_SYMBOL[texts.data]),
        _repeated_lines(texts, starts),
        texts.per_text(text[_in_repeated_window(texts.hashes(starts, ends), text)]),
    ]


def _total(texts: Texts, flags: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(sums[texts.offsets])


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    text = texts.text_of(starts)
    _, firsts = np.unique(_keyed(texts.hashes(starts, ends), text), return_index=True)
    return texts.per_text(text) - texts.per_text(text[firsts])


def _keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix64(hashes ^ mix64(text.astype(np.uint64) + np.uint64(1)))


def _in_repeated_window(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words stand in a 3-word window that their text holds twice or more."""
    covered = np.zeros(len(hashes), dtype=bool)
    if len(hashes) < 3:
        return covered
    windows = _keyed(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:], text[:-2])
    whole = np.flatnonzero(text[:-2] == text[2:])
    order = whole[np.argsort(windows[whole])]
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    for place in range(3):
        covered[repeated + place] = True
    return covered


def _with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` in ``doc`` and the :data:`COUNTS` of each document's text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_counts(texts) for _, texts in chunks(batch["text"])]
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *[pa.array(x, pa.int64()) for x in columns]], names=["doc", *COUNTS]
            )

    rows = docs.select(F.struct(*keep).alias("doc"), "text")
    schema = rows.select("doc", *[F.lit(0).cast("long").alias(c) for c in COUNTS]).schema
    return map_texts(rows, count, schema)


def fails_alone() -> Column:
    """Whether a document fails by its own counts."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def host_rates(judged: DataFrame) -> DataFrame:
    """``(host, documents, failures, rate)`` from ``judged(host, failed)``.

    ``m`` is the mean of the hosts' own rates.  Their variance less what chance alone
    gives hosts of their sizes is ``v``, and the prior is worth ``m (1 - m) / v - 1``
    documents that fail at rate ``m``.  Hosts with one document can't show how much
    chance there is, so ``m`` and ``v`` come from the others, if any.  Where hosts differ
    no more than by chance, every host gets the mean.  Documents without a host are left out.
    """
    hosts = judged.filter("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    own = F.col("failures") / F.col("documents")
    several = F.when(F.col("documents") > 1, own)
    chance = F.when(F.col("documents") > 1, own * (1 - own) / (F.greatest(F.col("documents"), F.lit(2)) - 1))
    prior = hosts.agg(F.coalesce(F.avg(several), F.avg(own)).alias("mean"), (F.var_samp(several) - F.avg(chance)).alias("variance"))
    worth = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.when(F.col("variance") > 0, F.col("variance")) - 1, F.lit(0.0))
    # Without a variance the prior outweighs any number of documents.
    shrunk = F.when(F.col("variance") > 0, (F.col("failures") + F.col("mean") * worth) / (F.col("documents") + worth))
    return hosts.join(F.broadcast(prior)).select(
        "host", "documents", "failures", F.coalesce(shrunk, "mean").alias("rate")
    )


def _rejected_hosts(judged: DataFrame) -> DataFrame:
    return broadcast_if_small(cut_lineage(host_rates(judged).filter(F.col("rate") > MAX_HOST_RATE).select("host")))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, host_failed, kept)``.

    One row per row of ``docs``.  A null text has no words and so fails; a document
    without a host is judged by its own text alone.
    """
    judged = cut_lineage(_with_counts(docs, ["doc_id", host]).withColumn("failed", fails_alone()))
    hosted = judged.withColumn("host", F.col(f"doc.{host}"))
    hosts = _rejected_hosts(hosted).withColumnRenamed("host", "bad")
    return hosted.join(hosts, F.col("host") == F.col("bad"), "left").select(
        "doc.doc_id", *COUNTS, F.col("failed").alias("base_failed"), F.col("bad").isNotNull().alias("host_failed"),
        (~F.col("failed") & F.col("bad").isNull()).alias("kept"),
    )


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps.

    Texts are counted once for the hosts and once more while the rows pass, which
    is cheaper than shuffling them to meet their verdicts.
    """
    alone = _with_counts(docs, [host]).select(F.col(f"doc.{host}").alias("host"), fails_alone().alias("failed"))
    hosts = _rejected_hosts(alone)
    passed = _with_counts(docs, docs.columns).filter(~fails_alone())
    return passed.join(hosts, F.col(f"doc.{host}") == F.col("host"), "left_anti").select("doc.*")

"""Passages that repeat themselves: maximal runs of words with a period.

Words ``start`` to ``start + length`` form a run of period ``q`` when words ``q``
apart are equal, no smaller distance does that, and neither neighbour extends it.
Runs are looked for by the size of their period, one octave ``P <= q < 2P`` at a time:

1. for each octave the words are dealt into overlapping tiles, larger ones for longer
   periods, and each tile is solved by itself (:func:`tile_fragments`);
2. a run that crosses tiles leaves a fragment in each of them.  Fragments of one text
   and period are shuffled together and stitched where they meet.

Only fragments are shuffled, and only those of different texts, so a text with many
copies costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.joins import broadcast_if_small
from kiln.llm.batches import map_texts
from kiln.llm.words import chunks, mix64
from kiln.session import cut_lineage

# A run has at least so many words, and so many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4

# Words of a tile; one for long periods has at least so many times the octave's.
TILE_WORDS = 1 << 16
TILE_PERIODS = 16
# Neighbouring tiles share so many times the octave's period: enough that a run which crosses
# over shows two whole blocks in both, and that its two fragments meet.
SHARED_PERIODS = 5

_LEFT = np.uint64(0x9FB21C651E98DF25)
_RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _smallest_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of each number below ``limit``."""
    factors = np.arange(limit)
    for i in range(2, int(limit ** 0.5) + 1):
        if factors[i] == i:
            own = factors[i * i:: i]
            own[own == np.arange(i * i, limit, i)] = i
    return factors


def _extent(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How far words equal those ``period`` behind them, from each boundary ``at`` in direction ``step``.

    These are the values of the Z-function at the boundary, for the given periods only;
    ``most`` bounds them.
    """
    found = np.zeros(len(at), dtype=np.int64)
    rows = max(1, (1 << 20) // most)
    for first in range(0, len(at), rows):
        part = slice(first, first + rows)
        places = at[part, None] + np.arange(most) * step - (step < 0)
        inside = (places >= 0) & (places + period[part, None] < len(words))
        places = np.where(inside, places, 0)
        same = inside & (words[places] == words[np.minimum(places + period[part, None], len(words) - 1)])
        found[part] = np.where(same.all(axis=1), most, same.argmin(axis=1))
    return found


def tile_fragments(words: np.ndarray, names: np.ndarray, octave: int, factors: np.ndarray) -> np.ndarray:
    """``(start, stop, period)`` of stretches in a tile whose words equal those a period on.

    ``names[i]`` stands for the ``octave`` words from ``i``.  Periods are at least
    ``octave`` and less than twice that.  The tile has a boundary every ``octave`` words,
    and a run contains the whole blocks behind two of them or more.  So a block is
    compared with those that begin one period later, and what matches is extended from
    its outer boundaries to where the words first differ.
    """
    blocks = np.repeat(names[::octave], octave)[: max(len(names) - octave, 0)]
    later = octave + np.flatnonzero(names[octave:] == blocks)
    at, period = later - later % octave - octave, octave + later % octave
    # A period that is a multiple of a smaller one belongs to that one's octave.
    rest = period.copy()
    while len(rest) and rest.max() > 1:
        part = np.where(rest > 1, period // factors[rest], 0)
        last = at + period - octave
        multiple = (rest > 1) & (names[at] == names[at + part]) & (names[last] == names[last + part])
        rest = rest // factors[rest]
        at, period, rest = at[~multiple], period[~multiple], rest[~multiple]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (np.diff(period) != 0) | (np.diff(at) != octave)
    bounds = np.flatnonzero(new)
    first, last = bounds[:-1], bounds[1:] - 1
    first, last = first[last > first], last[last > first]
    start, stop, period = at[first], at[last] + octave, period[first]
    return np.stack([
        start - _extent(words, start, period, -1, octave), stop + _extent(words, stop, period, 1, octave), period
    ])


def _fragments(words: np.ndarray, longest: int, tile_words: int) -> Iterator[np.ndarray]:
    """The fragments of all tiles of all octaves that a text of ``longest`` words can have runs in."""
    names, octave = words, 1
    while LEAST_PERIODS * octave <= longest:
        factors = _smallest_factors(2 * octave)
        size = max(tile_words, TILE_PERIODS * octave)
        for first in range(0, len(words), size):
            last = min(first + size + SHARED_PERIODS * octave, len(words))
            found = tile_fragments(words[first:last], names[first: max(last - octave + 1, first)], octave, factors)
            # What ends within the tile is whole.
            start, stop, period = found
            cut = (start == 0) & (first > 0) | (stop + period == last - first) & (last < len(words))
            yield found[:, cut | _long_enough(stop - start + period, period)] + np.array([[first], [first], [0]])
        names, octave = mix64(names[:-octave] * _LEFT + names[octave:]), 2 * octave


def _long_enough(length, period):
    return (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * period)


def _text_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def text_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``(text_key, runs)`` for each different text that has runs.

    ``runs`` holds ``(start, length, period)`` in words, by start and then period;
    ``text_key`` is the SHA-256 of the text.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch["text"]):
                starts, ends = texts.words()
                bounds = np.searchsorted(starts, texts.offsets)
                # A word of its own ends each text, so nothing matches across two of them.
                words = np.insert(texts.hashes(starts, ends), bounds[1:], np.arange(len(texts), dtype=np.uint64))
                begins = bounds + np.arange(len(bounds))
                found = np.concatenate([np.zeros((3, 0), np.int64), *_fragments(words, int(np.diff(bounds).max()), tile_words)], axis=1)
                text = np.searchsorted(begins, found[0], side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch["text_key"].take(pa.array(row + text)), pa.array(found[2]),
                    pa.array(found[0] - begins[text]), pa.array(found[1] - begins[text]),
                ], names=["text_key", "period", "start", "stop"])

    rows = docs.select(_text_key(F.col("text")).alias("text_key"), "text")
    fragments = map_texts(rows, solve, "text_key string, period long, start long, stop long").distinct()
    before = Window.partitionBy("text_key", "period").orderBy("start", "stop")
    met = F.coalesce(F.col("start") <= F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    length = F.col("stop") - F.col("start") + F.col("period")
    return (
        fragments.withColumn("new", (~met).cast("int")).withColumn("part", F.sum("new").over(before))
        .groupBy("text_key", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .filter(_long_enough(length, F.col("period")))
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", F.col("period").alias("p"), length.alias("length")))).alias("runs"))
        .select("text_key", F.transform("runs", lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"), x["p"].alias("period"))).alias("runs"))
    )


def collapse(text: str, runs: list[dict]) -> str:
    """The words of ``text``, joined by single spaces, without the repeats in ``runs``.

    Of each run its first period stays, unless another run drops words of that too.
    """
    words = text.encode().split()
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc, runs, collapsed)`` for every row of ``docs``.

    ``doc`` holds the row's own columns, ``runs`` the runs of its text and ``collapsed``
    its words without their repeats.  A null text counts as empty; it has no runs and
    collapses to an empty text.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [collapse(text.as_py() or "", runs.as_py()) for text, runs in zip(batch["text"], batch["runs"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["runs"], pa.array(texts, pa.string())], names=["doc", "runs", "collapsed"])

    runs = broadcast_if_small(cut_lineage(text_runs(docs)))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", _text_key(F.col("text")).alias("text_key")).join(runs, "text_key", "left")
    rows = rows.select("doc", "text", F.coalesce("runs", F.array().cast(f"array<{_RUN}>")).alias("runs"))
    return map_texts(rows, shorten, rows.select("doc", "runs", F.lit("").alias("collapsed")).schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its number of runs, the most repetitive one, and digests.

    ``start, length, period, exponent_milli`` describe the run with the greatest
    ``length / period``; of equal ones the first, then that of the smallest period.
    They are null without runs.  ``runs_sha256`` covers a line ``start,length,period``
    for every run and ``collapsed_sha256`` the text without its repeats.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.reduce(
        "runs", F.try_element_at("runs", F.lit(1)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return found.select("doc.doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

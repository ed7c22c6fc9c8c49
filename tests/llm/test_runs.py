"""Repeated runs of words against a search of all periods."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kiln.llm.repeated_runs import collapse_runs, run_report, text_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            if stop > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = stop + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def repetitive_texts() -> list[str | None]:
    """Made-up texts over few words, so that runs of many periods meet, nest and overlap."""
    random_ = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b " * 40, "x " * 700, "é b c\t" * 9, "ab " * 6 + "abab " * 3]
    for _ in range(60):
        words = []
        while len(words) < random_.choice([20, 80, 400]):
            part = [random_.choice("abc") for _ in range(random_.choice([1, 2, 3, 5, 8, 20, 45]))]
            words += (part * random_.choice([1, 4, 5, 9]))[: random_.randrange(1, 300)]
        texts.append(" ".join(words))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [*texts, fibonacci[-1], fibonacci[-1].replace(" ", "\n") + " c"]


@pytest.mark.parametrize("tile_words", [1, 50, 1 << 16])
def test_runs_equal_a_search_of_all_periods(documents, tile_words):
    texts = repetitive_texts()
    docs = documents([(i, text, "s") for i, text in enumerate(texts * 2)])
    found = {row.text_key: [tuple(run) for run in row.runs] for row in text_runs(docs, tile_words).collect()}
    for text in texts:
        key = hashlib.sha256((text or "").encode()).hexdigest()
        assert found.get(key, []) == all_runs(WORD.findall(text or "")), text


def test_reports_name_the_most_repetitive_run_and_digest_the_rest(documents):
    texts = repetitive_texts()
    rows = {row.doc_id: row for row in run_report(documents([(i, text, "s") for i, text in enumerate(texts)])).collect()}
    for doc_id, text in enumerate(texts):
        words, row = WORD.findall(text or ""), rows[doc_id]
        runs = all_runs(words)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        assert tuple(row)[1:] == (
            len(runs), *best, best[1] and 1000 * best[1] // best[2], hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()
        )


def test_every_row_keeps_its_columns_and_repeated_ids_their_own_text(documents):
    rows = [(1, "a " * 8, "x"), (1, "b c d", None), (None, "a " * 8, "x"), (None, None, None)]
    docs = documents(rows).withColumn("runs", F.lit("own")).withColumn("text_key", F.lit(1))
    found = collapse_runs(docs).select("doc.*", F.size("runs").alias("n"), "collapsed").collect()
    assert sorted(map(str, found)) == sorted(map(str, [
        docs.select("*", F.lit(n).alias("n"), F.lit(text).alias("collapsed")).collect()[i] for i, (n, text) in enumerate([(1, "a"), (0, "b c d"), (1, "a"), (0, "")])
    ]))
    assert collapse_runs(docs.limit(0)).count() == run_report(docs.limit(0)).count() == 0

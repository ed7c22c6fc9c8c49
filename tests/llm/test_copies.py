"""Exact and near copies against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kiln.llm import near_copies as module
from kiln.llm.components import connected_components
from kiln.llm.exact_copies import drop_exact_copies, exact_copies
from kiln.llm.near_copies import drop_near_copies, near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edited(words: list[str], edits: int, random_: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[random_.randrange(len(words))] = f"w{random_.randrange(10**6)}"
    return " ".join(words)


def sample_rows() -> list[tuple]:
    """Made-up texts: groups of near copies on both sides of the threshold, and odd rows."""
    random_ = random.Random(7)
    texts = []
    for size in (1, 2, 5, 60):
        base = [f"w{random_.randrange(5000)}" for _ in range(random_.choice([60, 150]))]
        texts += [edited(base, random_.randrange(6), random_) for _ in range(size)]
    texts += [None, "", " \n", "one", "ONE", "One two three", "one two\tthree ", "a b c d", "A  b\nc d", "É é", "é é", "x " * 30_000, "x " * 29_999]
    random_.shuffle(texts)
    return [(i * 3 + 1, text, f"s{i % 3}") for i, text in enumerate(texts)]


def expected_components(rows: list[tuple], width: int, percent: int) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i: i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_exact_copies_equal_a_grouping_of_whole_texts(documents):
    rows = sample_rows() + [(i, "same  text\n" if i % 2 else "same text ", None) for i in range(1000, 1400)]
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(row) for row in exact_copies(documents(rows)).collect()} == expected


def test_texts_beyond_the_frequent_ones_are_grouped_by_the_shuffle(documents, monkeypatch):
    monkeypatch.setattr("kiln.llm.exact_copies.FREQUENT", 1)
    rows = [(i, f"text {i % 7}" if i > 50 else "frequent", "s") for i in range(200, 0, -1)]
    found = {row.doc_id: (row.keep_id, row.group_size) for row in exact_copies(documents(rows)).collect()}
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text].append(doc_id)
    assert found == {i: (min(ids), len(ids)) for ids in groups.values() for i in ids}


def test_dropping_exact_copies_keeps_one_whole_row_for_each_text(documents):
    rows = [(5, "a b", "x"), (2, "a  b", "y"), (2, "a  b", "y"), (None, "a b", "z"), (None, "c", None), (None, "c", None), (9, None, "x"), (8, "", None)]
    docs = documents(rows).withColumn("digest", F.lit("own")).withColumn("keep_id", F.lit(0)).withColumn("place", F.lit(9))
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {tuple(row)[:3] for row in kept.collect()} == {(2, "a  b", "y"), (None, "c", None), (8, "", None)} and kept.count() == 3


def test_near_copies_equal_a_comparison_of_all_pairs(documents):
    rows = sample_rows()
    for width in (4, 5):
        found = {row.doc_id: tuple(row)[1:] for row in near_copies(documents(rows), width).collect()}
        assert found == expected_components(rows, width, 80)


def test_large_clusters_are_split_and_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 10)
    rows = sample_rows()
    for width in (4, 5):
        found = {row.doc_id: tuple(row)[1:] for row in near_copies(documents(rows), width).collect()}
        assert found == expected_components(rows, width, 80)


def test_pages_of_one_template_are_not_compared(documents, monkeypatch):
    compared = []
    split = module._split
    monkeypatch.setattr(module, "BLOCK_ROWS", 50)
    monkeypatch.setattr(module, "_split", lambda sets, percent: compared.append((sets, split(sets, percent))) or compared[-1][1])
    random_ = random.Random(2)
    template = [f"t{i}" for i in range(130)]
    rows = [(i, " ".join(template + [f"w{random_.randrange(10**9)}" for _ in range(60)]), "s") for i in range(600)]
    rows += [(600 + i, rows[7][1] + f" end {i}", "s") for i in range(3)]
    found = {row.doc_id: row.component_id for row in near_copies(documents(rows), 4).collect()}
    assert found == {i: 7 if i >= 600 else i for i in range(603)}
    before, after = compared[0]
    assert before.count() > 500 and {row.size for row in after.select("size").collect()} == {187, 189} and after.count() == 4


def test_dropping_near_copies_keeps_the_least_id_and_all_columns(documents):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, "other words here that differ", "z"), (None, "a b c d e f", "x"), (None, "alone", "x"), (7, None, None)]
    docs = documents(rows).withColumn("component_id", F.lit(1)).withColumn("kept", F.lit(False))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.text or "" for row in kept.collect() if row.doc_id != 3) == sorted(["", "A b c d e f", "a b c d e f", "alone", "other words here that differ"])
    assert not kept.filter("doc_id = 3").count()


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(documents):
    common = " ".join(f"w{i}" for i in range(40))
    rows = [(1, common, "x"), (5, common + " more", "x"), (5, "a text of its own that nobody else has", "x"), (7, common + " x", "y"), (1, common + " twice", "y")]
    assert sorted(row.text for row in drop_near_copies(documents(rows)).collect())[0] == rows[2][1]
    assert drop_near_copies(documents(rows)).count() == 2
    assert drop_near_copies(documents([(3, common, "x")] * 50 + [(4, common + " y", "x")])).distinct().count() == 1


def test_empty_tables_give_empty_results(documents):
    empty = documents([])
    assert exact_copies(empty).count() == near_copies(empty).count() == drop_exact_copies(empty).count() == drop_near_copies(empty).count() == 0


@pytest.mark.parametrize("task_links", [500_000, 20])
def test_components_of_chains_stars_and_odd_edges(spark, monkeypatch, task_links):
    monkeypatch.setattr("kiln.llm.components.TASK_LINKS", task_links)
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {tuple(row) for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 140)} | {(200, 200), (201, 200)}

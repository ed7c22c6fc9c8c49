"""Mixing, sharding and revisit resolution on small made-up tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kiln.llm import mixing
from kiln.llm.revisits import canonical_url, resolve_revisits
from kiln.llm.shards import assign_shards, fill_table, write_shards


def test_what_a_source_cannot_take_is_shared_by_weight():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert mixing.targets([10, 100, 0, 90], [5, 2, 9, 1], 3) == pytest.approx([30, 340 / 3, 0, 170 / 3])
    assert mixing.targets([], [], 3) == []


def test_each_source_comes_near_its_target(documents, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_ROWS", 50)
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "w " * (i % 40), sources[i % 9 if i % 9 < 4 else 4 if i % 9 == 4 else 0]) for i in range(2000)]
    found = mixing.mix(documents(rows)).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows) and all(row.size == len((row.text or "").split()) and row.copies <= 3 for row in found)
    sizes, taken, target = Counter(), Counter(), {}
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        target[row.source] = row.target
    assert all(row.source_size == sizes[row.source] for row in found)
    assert [target[s] for s in sources] == pytest.approx(mixing.targets([sizes[s] for s in sources], [5, 2, 1, 5, 2], 3))
    assert all(abs(taken[s] - target[s]) <= 40 for s in sources) and sum(taken.values()) <= sum(sizes.values())
    again = mixing.mix(documents(rows[::-1])).select("doc.doc_id", "copies").collect()
    assert {(row.doc_id, row.copies) for row in again} == {(row.doc_id, row.copies) for row in found}


def test_long_documents_do_not_take_the_mix_over_its_budget(documents):
    rows = [(i, "w", "ab"[i % 2]) for i in range(200)] + [(200, "w " * 130, "c"), (201, "w " * 400, "d")]
    taken, target = Counter(), {}
    for row in mixing.mix(documents(rows), weights=(1,)).select("doc.source", "size", "target", "copies").collect():
        taken[row.source] += row.size * row.copies
        target[row.source] = row.target
    assert sum(taken.values()) <= 730
    assert all(abs(taken[source] - target[source]) <= longest for source, longest in {"a": 1, "b": 1, "c": 130, "d": 400}.items())


def test_a_mix_repeats_rows_and_keeps_their_columns(documents):
    rows = [(1, "a b", "x"), (2, None, "x"), (3, "c d", "y"), (3, "c d", "y"), (None, "e", None)]
    docs = documents(rows).withColumn("size", F.lit("own")).withColumn("copy", F.lit("own")).withColumn("queue", F.lit("own"))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert max(Counter(map(tuple, mixing.mixed_documents(docs).collect())).values()) <= 6
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.filter("text is null")).count() == 1


def test_shards_hold_nearly_equal_slots_and_keep_most_when_one_goes():
    names = [f"s{i}" for i in range(10)]
    full = fill_table(names, 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    less = fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(full, less, strict=True) if a != 9)
    assert moved < 0.25 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            fill_table(bad, 1009)
    with pytest.raises(ValueError):
        fill_table(names, 1000)


def test_equal_keys_share_a_shard_and_all_rows_are_written(documents, tmp_dir):
    names = ["a", "b", "c"]
    docs = documents([(i % 50, "t", "s") for i in range(200)] + [(None, None, None)] * 2).withColumn("slot", F.lit("own"))
    placed = assign_shards(docs, "doc_id", names, 101).select("doc.doc_id", "slot", "shard").collect()
    table, by_key = fill_table(names, 101), defaultdict(set)
    for row in placed:
        by_key[row.doc_id].add(row.shard)
        assert row.shard == names[table[row.slot]]
    assert len(placed) == 202 and all(len(x) == 1 for x in by_key.values())
    write_shards(docs, "doc_id", names, f"{tmp_dir}/out", file_rows=10)
    back = docs.sparkSession.read.parquet(f"{tmp_dir}/out")
    assert back.count() == 202 and set(back.columns) == {*docs.columns, "shard"}


HEADERS = "array<struct<name:string,value:string>>"


def capture(record, url, minute, kind, status, digest=None, **headers):
    at = minute if minute is None else dt.datetime(2024, 1, 1, 0, minute)
    return record, url, at, kind, status, [(k.replace("_", "-"), v) for k, v in headers.items()], digest


def test_revisits_stand_for_the_latest_earlier_response(spark):
    rows = [
        capture("r1", "http://www.A.org:80/x/#top", 1, "response", 200, "d1", ETag='"1"', Content_Type="text/html", Date="old"),
        capture("v1", "https://a.org/x", 2, "revisit", 304, None, etag='W/"1"', date="new", Content_Type="none"),
        capture("e1", "https://a.org/x", 3, "response", 500, "bad", ETag='"1"'),
        capture("r2", "https://a.org/x", 4, "response", 200, "d2", Last_Modified="monday"),
        capture("v2", "https://a.org/x", 5, "revisit", 304, None, Last_Modified="monday", ETag='"2"'),
        capture("v3", "https://a.org/x", 6, "revisit", 304, None, Last_Modified="friday"),
        capture("v4", "https://a.org/x", 7, "revisit", 304, None),
        capture("v0", "https://a.org/x", 0, "revisit", 304, None, ETag='"1"'),
        capture("v5", "https://a.org/X", 8, "revisit", 304, None, ETag='"1"'),
        capture("v6", None, 8, "revisit", 304, None), capture("v7", "https://a.org/x", None, "revisit", 304, None),
    ] + [capture(f"h{i:02}", "https://b.org/", i, "response" if i % 10 == 0 else "revisit", 200, f"d{i}", ETag=f"{i // 10}") for i in range(60)]
    captures = spark.createDataFrame(
        rows, f"record_id string, url string, captured_at timestamp, record_type string, status int, headers {HEADERS}, payload_digest string"
    )
    found = {row.record_id: row for row in resolve_revisits(captures).collect()}
    assert {k: (row.outcome, row.response_id, row.payload_digest) for k, row in found.items() if k[0] == "v"} == {
        "v1": ("resolved", "r1", "d1"), "v2": ("resolved", "r2", "d2"), "v3": ("changed", "r2", None), "v4": ("unverified", "r2", None),
        "v0": ("unknown", None, None), "v5": ("unknown", None, None), "v6": ("unknown", None, None), "v7": ("unknown", None, None),
    }
    assert {tuple(x) for x in found["v1"].headers} == {("Content-Type", "text/html"), ("etag", 'W/"1"'), ("date", "new")}
    assert all(found[f"h{i:02}"].response_id == f"h{i // 10 * 10:02}" for i in range(60) if i % 10)
    assert len(found) == 8 + 54 and resolve_revisits(captures.limit(0)).count() == 0


def test_addresses_of_one_page_are_equal(spark):
    urls = ["HTTP://www.Site.org:80/a/B/?q=1#x", "site.org/a/B/?q=1", "https://site.org:443/a/B/?q=1"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url("url")).distinct().collect()
    assert [row[0] for row in found] == ["site.org/a/B/?q=1"]

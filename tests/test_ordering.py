"""Ordered operators against brute force, with a hot group, NULL keys and ties."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions.joins import estimated_size
from kiln.operators import ordering
from kiln.operators.ordering import bracketed, exact_quantiles, rank_within_groups, with_dense_id, with_previous


def _rows(spark):
    # Group "hot" holds most rows; NULL is a group of its own; values repeat.
    data = [("hot" if i % 4 else ("cold" if i % 8 else None), i, (i * 7) % 13) for i in range(2_000)]
    return data, spark.createDataFrame(data, "g string, k long, v long").repartition(7)


def _expected_order(data):
    groups = {}
    for g, k, v in data:
        groups.setdefault(g, []).append((k, v))
    return {g: sorted(rows) for g, rows in groups.items()}


def test_rank_within_groups_matches_sort(spark):
    data, df = _rows(spark)
    got = {(r.g, r.k): r._pos for r in rank_within_groups(df, ["g"], [F.col("k").asc()], num_partitions=6).collect()}
    for g, rows in _expected_order(data).items():
        for pos, (k, _) in enumerate(rows):
            assert got[(g, k)] == pos


def test_with_previous_is_lag(spark):
    data, df = _rows(spark)
    got = {(r.g, r.k): r.previous_v for r in with_previous(df, ["g"], [F.col("k").asc()], ["v"]).collect()}
    assert len(got) == len(data)
    for g, rows in _expected_order(data).items():
        for i, (k, _) in enumerate(rows):
            assert got[(g, k)] == (rows[i - 1][1] if i else None)


def test_dense_ids_are_gap_free(spark):
    data, df = _rows(spark)
    out = with_dense_id(df, [F.col("v").asc(), F.col("k").desc()], id_col="row_id", start=5)
    got = [(r.row_id, r.v, r.k) for r in out.collect()]
    want = sorted(((v, -k) for _, k, v in data))
    assert sorted(r[0] for r in got) == list(range(5, 5 + len(data)))
    assert [(v, -k) for _, v, k in sorted(got)] == want


PROBS = [0.0, 0.5, 0.95, 0.99, 1.0]


def _latencies():
    """Made-up latencies: a hot group in which a fifth share one value, small groups, NULLs and a NULL group."""
    random_ = random.Random(1)
    rows = [("hot", 5000.0 if random_.random() < 0.2 else random_.lognormvariate(3, 2)) for _ in range(40_000)]
    return rows + [(None, float(i)) for i in range(7)] + [("one", 3.5), ("two", 1.0), ("two", 2.0), ("two", None), ("none", None)]


@pytest.mark.parametrize("sketched", [10_000, 3])
def test_exact_quantiles_equal_a_full_sort(spark, monkeypatch, sketched):
    # A sketch of little accuracy misses some positions, and the count has to find that out.
    monkeypatch.setattr(ordering, "SKETCHED", sketched)
    rows = _latencies()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    linear, by_rank = ({row.g: list(row)[1:] for row in exact_quantiles(df, ["g"], "v", PROBS, method).collect()} for method in ("linear", "rank"))
    groups = {g: sorted(v for key, v in rows if key == g and v is not None) for g in ("hot", None, "one", "two")}
    assert linear.keys() == by_rank.keys() == groups.keys()
    for g, values in groups.items():
        assert linear[g] == pytest.approx(np.quantile(values, PROBS).tolist(), rel=1e-12)
        assert by_rank[g] == [values[min(int(len(values) * p), len(values) - 1)] for p in PROBS]


def test_only_values_near_a_quantile_are_sorted(spark):
    values = spark.range(100_000).select(F.lit(1).alias("g"), (F.hash("id") % 50_000).cast("double").alias("_v"))
    assert bracketed(values, ["g"], [0.5, 0.95, 0.99], "linear").count() < 1_000


def test_estimated_size_counts_what_arrays_and_structs_hold(spark):
    schema = "n int, text string, runs array<struct<a:long,b:long>>, words array<string>, pair struct<a:long,b:string>"
    rows = [(1, "abc", [(1, 2)] * 10, ["é", None, "xy"], (1, "z")), (None, None, None, None, None)]
    assert estimated_size(spark.createDataFrame(rows, schema)) == (2, (8 + 3 + 160 + 4 + 9) + (8 + 0 + 0 + 0 + 8))

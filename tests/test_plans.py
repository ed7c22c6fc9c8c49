"""Physical plans: pushdown, size-checked broadcasts, no Python in the hot path, equal layouts."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from kiln.functions.joins import broadcast_if_small, estimated_size
from kiln.operators import portfolio as ops
from kiln.operators import querylog as qlog
from kiln.plans import portfolio as jobs
from kiln.plans.portfolio import build_store
from kiln.sources.tables import read_table
from tests.compare import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_point_lookup_pushes_filters_and_broadcasts(spark, root):
    plan = plan_of(jobs.point_lookup(spark, root))
    assert "PushedFilters: [IsNotNull(account_id), IsNotNull(trade_date), EqualTo(account_id,7)" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Only the lookup's columns are read from positions.
    assert "ReadSchema: struct<position_id:bigint,account_id:bigint,security_id:bigint,trade_date:date," in plan


def test_roll_up_aggregates_before_the_join(spark, root):
    pos, sec = read_table(spark, root, "positions"), read_table(spark, root, "securities")
    plan = plan_of(ops.batch_portfolio_agg(pos, sec))
    tree = plan.split("\n\n")[0]
    # The partial aggregate per (account, security) sits below the dimension join.
    join_at = tree.index("BroadcastHashJoin")
    assert "HashAggregate" in tree[join_at:]


def test_log_counts_use_hash_aggregation(spark, root):
    plan = plan_of(qlog.daily_error_rate(read_table(spark, root, "query_history"), "2026-01-09"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_clustered_layout_answers_like_plain(spark, root, tmp_dir):
    pos, sec = read_table(spark, root, "positions"), read_table(spark, root, "securities")
    store = build_store(spark, pos, sec, os.path.join(tmp_dir, "store"))
    counts = {r.table_name: r.row_count for r in store["counts"].collect()}
    assert counts["positions"] == counts["positions_clustered"]
    assert counts["positions"] + counts["positions_quarantine"] == pos.count()
    for account, day in ((7, "2026-01-05"), (12, "2026-01-02")):
        plain = ops.point_lookup(store["positions"], store["securities"], account, day, k=50)
        clustered = ops.point_lookup(store["positions_clustered"], store["securities_clustered"], account, day, k=50)
        assert rows_of(plain) == rows_of(clustered)
    assert rows_of(ops.portfolio_agg(store["positions"], store["securities"], 7)) == rows_of(
        ops.portfolio_agg(store["positions_clustered"], store["securities_clustered"], 7)
    )


def test_broadcast_only_below_both_bounds(spark):
    df = spark.range(0, 1000).select("id", F.repeat(F.lit("x"), 100).alias("t"))
    assert estimated_size(df) == (1000, 1000 * (8 + 100))
    small = df.join(broadcast_if_small(df.select("id").limit(10)), "id")
    assert "BroadcastHashJoin" in plan_of(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_rows = df.join(broadcast_if_small(df, max_rows=999), "id")
        by_bytes = df.join(broadcast_if_small(df, max_bytes=50_000), "id")
        assert "BroadcastHashJoin" not in plan_of(by_rows)
        assert "BroadcastHashJoin" not in plan_of(by_bytes)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kiln.operators import portfolio as ops
from kiln.operators.benchmark import achieved_concurrency
from kiln.plans import portfolio as jobs
from kiln.plans.lookups import lookup_benchmark_run, timed_lookups
from kiln.sources import files
from kiln.sources.tables import BENCHMARK_RESULTS, POSITIONS, SECURITIES, read_table
from tests.compare import assert_matches, rows_of


def test_portfolio_agg_matches_sql(spark, root, duck):
    assert_matches(jobs.portfolio_agg(spark, root), duck, jobs.PORTFOLIO_AGG_SQL)


def test_point_lookup_matches_sql(spark, root, duck):
    assert_matches(jobs.point_lookup(spark, root), duck, jobs.POINT_LOOKUP_SQL)


def test_batch_portfolio_agg_matches_sql(spark, root, duck):
    assert_matches(jobs.batch_portfolio_agg(spark, root), duck, jobs.BATCH_PORTFOLIO_AGG_SQL)


def test_batch_agg_restricted_equals_single_account(spark, root):
    pos, sec = read_table(spark, root, "positions"), read_table(spark, root, "securities")
    batch = ops.batch_portfolio_agg(pos, sec).filter("account_id = 7").drop("account_id")
    single = ops.portfolio_agg(pos, sec, 7).drop("rank")
    assert rows_of(batch) == rows_of(single)


def test_table_row_counts_matches_sql(spark, root, duck):
    assert_matches(jobs.table_row_counts(spark, root), duck, jobs.TABLE_ROW_COUNTS_SQL)


def test_pnl_null_and_groups(spark):
    sec = spark.createDataFrame(
        [(1, "SEC-00000001", "A", "EQUITY", None, "USD"), (2, "SEC-00000002", "B", "CASH", "ENERGY", "EUR")],
        SECURITIES,
    )
    d = dt.date(2026, 1, 5)
    pos = spark.createDataFrame(
        [
            (1, 7, 1, d, 10, Decimal("10.00"), Decimal("4.00"), Decimal("0")),
            (2, 7, 1, d, 10, None, Decimal("4.00"), Decimal("0")),
            (3, 7, 2, d, 10, Decimal("5.50"), None, Decimal("0")),
            (4, 7, 99, d, 10, Decimal("1.00"), Decimal("1.00"), Decimal("0")),
            (5, 8, 2, d, 10, Decimal("1.00"), Decimal("1.00"), Decimal("0")),
        ],
        POSITIONS,
    )
    out = {(r.asset_class, r.sector): r for r in ops.portfolio_agg(pos, sec, 7).collect()}
    assert set(out) == {("EQUITY", None), ("CASH", "ENERGY")}
    eq = out[("EQUITY", None)]
    assert eq.position_count == 2 and eq.total_market_value == Decimal("10.00")
    assert eq.total_pnl == Decimal("6.00") and eq.avg_market_value == 10.0
    cash = out[("CASH", "ENERGY")]
    assert cash.total_pnl is None and cash.rank == 2
    look = ops.point_lookup(pos, sec, 7, d, k=2).collect()
    assert [r.position_id for r in look] == [1, 3]
    assert look[0].unrealized_pnl == Decimal("6.00") and look[1].unrealized_pnl is None


def test_generate_requests_reproducible_and_partition_free(spark, root):
    pos = read_table(spark, root, "positions")
    a = ops.generate_requests(pos, n=500, seed=3)
    b = ops.generate_requests(pos.repartition(13), n=500, seed=3)
    c = ops.generate_requests(pos, n=500, seed=4)
    ra, rb, rc = rows_of(a), rows_of(b), rows_of(c)
    assert ra == rb and ra != rc
    assert sorted(r[0] for r in ra) == list(range(1, 501))
    for r in a.collect():
        assert r.trade_date == r.start_date
        assert (r.end_date - r.start_date).days == 30
        assert 0 <= (dt.date(2026, 1, 9) - r.trade_date).days <= 89
    accts = {r[0] for r in pos.select("account_id").distinct().collect()}
    assert {r.account_id for r in a.collect()} <= accts


def test_assign_query_mix_shares(spark):
    reqs = spark.range(1, 100_001).withColumnRenamed("id", "request_id")
    mix = ops.assign_query_mix(reqs, seed=1)
    share = mix.agg(F.avg((F.col("query_type") == "POINT_LOOKUP").cast("double"))).first()[0]
    assert abs(share - 0.7) < 0.01
    assert rows_of(mix) == rows_of(ops.assign_query_mix(reqs.repartition(7), seed=1))
    one = ops.assign_query_mix(reqs.limit(10), choices=[("ONLY", None)]).collect()
    assert {r.query_type for r in one} == {"ONLY"}
    try:
        ops.assign_query_mix(reqs, choices=[])
    except ValueError:
        pass
    else:
        raise AssertionError("empty choices must fail")


def test_batch_point_lookup_equals_point_lookup(spark, root):
    pos, sec = read_table(spark, root, "positions"), read_table(spark, root, "securities")
    reqs = spark.createDataFrame(
        [(1, 7, dt.date(2026, 1, 5)), (2, 7, dt.date(2026, 1, 5)), (3, 123456, dt.date(2026, 1, 5))],
        "request_id long, account_id long, trade_date date",
    )
    batch = ops.batch_point_lookup(reqs, pos, sec, k=5)
    single = rows_of(ops.point_lookup(pos, sec, 7, "2026-01-05", k=5))
    for rid in (1, 2):
        assert rows_of(batch.filter(F.col("request_id") == rid).drop("request_id")) == single
    assert batch.filter("request_id = 3").count() == 0


@pytest.mark.parametrize("odd", [False, True])
def test_client_book_matches_sql(spark, root, duck, odd_root, odd_duck, odd):
    assert_matches(jobs.client_book_report(spark, odd_root if odd else root), odd_duck if odd else duck, jobs.CLIENT_BOOK_REPORT_SQL)


def test_stored_sums_equal_a_recount_after_late_rows(spark, root, tmp_dir):
    positions, securities, table = read_table(spark, root, "positions"), read_table(spark, root, "securities"), f"{tmp_dir}/sums"
    late = F.col("position_id") % 500 == 0
    for known in (positions.filter((F.col("trade_date") < "2025-12-20") & ~late), positions.filter(F.col("trade_date") < "2026-01-02"), positions):
        found = ops.rollup_daily_sums(ops.refresh_daily_sums(known, table), securities)
        assert rows_of(found) == rows_of(ops.batch_portfolio_agg(known, securities))
    before = {name: os.path.getmtime(f"{table}/{name}") for name in os.listdir(table) if "=" in name}
    one = positions.filter("trade_date = '2025-12-01'").limit(1).withColumn("position_id", F.lit(-1).cast("long"))
    ops.refresh_daily_sums(positions.unionByName(one), table)
    assert [name for name, at in before.items() if os.path.getmtime(f"{table}/{name}") != at] == ["trade_date=2025-12-01"]


def scanned_rows(df) -> int:
    """Rows that the Parquet scan of an executed query returned."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return int(plan.metrics().get("numOutputRows").get().value())


def test_single_positions_are_found_without_reading_all_files(spark, root, tmp_dir):
    positions = read_table(spark, root, "positions").unionByName(read_table(spark, root, "positions").withColumn("position_id", F.col("position_id") + 10**7))
    rows = ops.clustered(positions, ["account_id", "trade_date", "position_id"], 8)
    stored = files.materialize(rows, f"{tmp_dir}/positions", looked_up=["position_id"])
    wanted = positions.agg(F.percentile_approx("position_id", 0.4)).first()[0]
    found = stored.filter(F.col("position_id") == wanted)
    assert scanned_rows(found) <= positions.count() / 4 and found.count() == 1


def test_lookups_are_timed_on_both_layouts_and_failures_recorded(spark, root):
    results = lookup_benchmark_run(spark, root, levels=(1, 3), requests=4)
    assert results.columns == BENCHMARK_RESULTS.names
    groups = {(r.warehouse_type, r.concurrency_level): r.queries for r in achieved_concurrency(results).collect()}
    assert groups == {(kind, level): 4 for kind in ("STANDARD", "INTERACTIVE") for level in (1, 3)}
    assert results.filter("success AND error_message IS NULL AND latency_ms > 0").count() == 16
    broken = spark.range(1).withColumnRenamed("id", "other")
    request = Row(account_id=1, trade_date="2026-01-05", query_type="POINT_LOOKUP")
    (row,) = timed_lookups({"STANDARD": ("broken", broken, broken)}, [request], [1])
    assert row[-3] is False and "account_id" in row[-2]

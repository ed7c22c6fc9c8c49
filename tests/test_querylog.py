from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.functions.statements import statement_shape
from kiln.operators import querylog as ops
from kiln.plans import querylog as jobs
from kiln.sources.tables import QUERY_ATTRIBUTION, QUERY_HISTORY, REGRESSION_SNAPSHOTS, WAREHOUSE_METERING
from tests.compare import assert_matches

NAMES = [
    "load_timings", "load_summary", "load_detail", "attributed_credits", "reconcile_credits",
    "service_credits_by_type", "top_service_cost_loads", "recent_loads", "tag_cost_summary", "tag_credit_share", "daily_credit_bill",
    "optimal_load_size", "error_spike_causes", "cost_estimate_audit", "full_cost_chargeback", "recurring_statement_cost",
    "scan_query_history", "daily_error_rate", "error_rate_anomalies", "snapshot_error_rates",
    "snapshot_series", "with_dense_id", "queue_pressure",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, root, duck, name):
    assert_matches(getattr(jobs, name)(spark, root), duck, getattr(jobs, f"{name.upper()}_SQL"))


def _log_row(qid, start, size="Medium", elapsed=1000, tag="LOAD_TEST_MEDIUM", qtype="COPY", err=None):
    return (qid, "COPY INTO t", qtype, tag, "u", "WH", size, start, err, 10, 0.001,
            elapsed, elapsed, 0, 0, 0)


def test_load_summary_example(spark):
    t = dt.datetime(2026, 1, 5, 10)
    log = spark.createDataFrame(
        [_log_row("a", t, elapsed=80_000), _log_row("b", t, elapsed=100_000),
         _log_row("b", t, elapsed=100_000), _log_row("c", t, tag="LOAD_TEST", qtype="COPY"),
         _log_row("d", t, tag="LOAD_TEST_MEDIUM", qtype="SELECT")],
        QUERY_HISTORY,
    )
    timings = ops.load_timings(log)
    assert sorted(r.query_id for r in timings.collect()) == ["a", "b"]
    r = ops.load_summary(timings, price=3.0).first()
    assert (r.runs, r.avg_elapsed_sec, r.credits_per_hr) == (2, 90.0, 4)
    assert (r.avg_credits_per_load, r.avg_cost_usd) == (0.1, 0.3)


def test_like_underscore_is_wildcard(spark):
    t = dt.datetime(2026, 1, 5, 10)
    log = spark.createDataFrame([_log_row("x", t, tag="LOAD-TEST-SMALL"), _log_row("y", t, tag=None)], QUERY_HISTORY)
    assert [r.query_id for r in ops.load_timings(log).collect()] == ["x"]


def test_anomaly_threshold_example(spark):
    days = [(dt.date(2026, 1, i + 1), 100, 1, 1.0) for i in range(9)] + [(dt.date(2026, 1, 10), 100, 11, 11.0)]
    daily = spark.createDataFrame(days, "day date, total long, errors long, error_rate_pct double")
    out = ops.error_rate_anomalies(daily).collect()
    assert [r.day for r in out] == [dt.date(2026, 1, 10)]
    assert round(out[0].threshold, 4) == 8.3246
    single = spark.createDataFrame(days[:1], daily.schema)
    assert ops.error_rate_anomalies(single).count() == 0


def test_snapshot_merge_is_insert_only(spark):
    log = spark.createDataFrame(
        [_log_row("a", dt.datetime(2026, 1, 7, 5), err="1"), _log_row("b", dt.datetime(2026, 1, 7, 6)),
         _log_row("c", dt.datetime(2026, 1, 8, 6)), _log_row("d", dt.datetime(2026, 1, 9, 1))],
        QUERY_HISTORY,
    )
    stored = spark.createDataFrame(
        [("ACCOUNT_WIDE", dt.date(2026, 1, 7), 9, 9, 100.0, None, None)], REGRESSION_SNAPSHOTS
    )
    merged = ops.snapshot_error_rates(stored, log, "2026-01-09")
    rows = {r.snapshot_date: r for r in merged.collect()}
    assert set(rows) == {dt.date(2026, 1, 7), dt.date(2026, 1, 8)}
    assert rows[dt.date(2026, 1, 7)].total_queries == 9
    again = ops.snapshot_error_rates(merged, log, "2026-01-09")
    assert again.count() == merged.count()
    empty = spark.createDataFrame([], REGRESSION_SNAPSHOTS)
    fresh = {r.snapshot_date: r for r in ops.snapshot_error_rates(empty, log, "2026-01-09").collect()}
    assert fresh[dt.date(2026, 1, 7)].error_rate == 50.0


def test_dense_ids_are_gap_free_and_partition_free(spark, root):
    from kiln.sources.tables import read_table

    log = read_table(spark, root, "query_history")
    a = ops.dense_query_ids(log).orderBy("row_id").collect()
    b = ops.dense_query_ids(log.repartition(17)).orderBy("row_id").collect()
    assert [r.row_id for r in a] == list(range(1, len(a) + 1))
    assert a == b
    keys = [(r.start_time, r.query_id) for r in a]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["queue_pressure", "daily_error_rate", "load_summary", "optimal_load_size", "error_spike_causes"])
def test_job_matches_sql_on_odd_rows(spark, odd_root, odd_duck, name):
    assert_matches(getattr(jobs, name)(spark, odd_root), odd_duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_queue_pressure_example(spark):
    t = dt.datetime(2026, 1, 5, 10, 15)
    rows = [
        _log_row("a", t, elapsed=3000), _log_row("a", t, elapsed=3000),
        _log_row("b", t + dt.timedelta(minutes=30), elapsed=1000),
        _log_row("c", t + dt.timedelta(hours=1), elapsed=None),
    ]
    log = spark.createDataFrame(rows, QUERY_HISTORY)
    log = log.withColumn("queued_overload_time", log["total_elapsed_time"] / 4)
    log = log.withColumn("queued_overload_time", log["queued_overload_time"].cast("long"))
    got = {r.hour.hour: r for r in ops.queue_pressure(log).collect()}
    assert got[10].statements == 2 and got[10].queued_sec == 1.0 and got[10].elapsed_sec == 4.0
    assert got[10].queued_pct == 25.0
    assert got[11].statements == 1 and got[11].queued_sec is None and got[11].queued_pct is None


def test_sweet_spot_is_the_fastest_size_at_no_extra_cost(spark):
    t = dt.datetime(2026, 1, 5, 10)
    runs = [("X-Small", 80_000), ("Small", 40_000), ("Medium", 30_000), ("Medium", None), ("2X-Large", 1)]
    log = spark.createDataFrame([_log_row(str(i), t, size=size, elapsed=ms) for i, (size, ms) in enumerate(runs)], QUERY_HISTORY)
    found = {r.warehouse_size: r for r in ops.optimal_load_size(ops.load_timings(log)).collect()}
    assert {size: (r.runs, r.avg_elapsed_sec, r.sweet_spot) for size, r in found.items()} == {
        "X-Small": (1, 80.0, False), "Small": (1, 40.0, True), "Medium": (2, 30.0, False)
    }
    assert [found[s].credit_ratio for s in ("X-Small", "Small", "Medium")] == [None, 1.0, 1.5]
    assert found["X-Small"].speedup is None and found["Small"].speedup == 2.0


def test_spike_causes_add_up_to_the_errors_of_the_day(spark):
    rows = []
    for day in range(1, 11):
        for i in range(10):
            failed = i < (8 if day == 9 else 1)
            start = dt.datetime(2025, 12, 20 + day, i)
            rows.append(_log_row(f"{day}-{i}", start, err=("7" if i % 2 else "5") if failed else None, qtype=None if i > 5 else "COPY"))
    log = spark.createDataFrame(rows, QUERY_HISTORY)
    found = {(r.dimension, r.value): r for r in ops.error_spike_causes(log, "2026-01-09").collect()}
    assert {r.day for r in found.values()} == {dt.date(2025, 12, 29)}
    counts = {key: (r.errors, r.error_share, r.usual_errors) for key, r in found.items()}
    assert counts == {
        ("error_code", "5"): (4, 0.5, 1.0), ("error_code", "7"): (4, 0.5, 0.0), ("query_type", "COPY"): (6, 0.75, 1.0),
        ("query_type", None): (2, 0.25, 0.0), ("warehouse_name", "WH"): (8, 1.0, 1.0), ("user_name", "u"): (8, 1.0, 1.0),
    }
    assert ops.error_spike_causes(log.filter("error_code is null"), "2026-01-09").count() == 0


def test_snapshots_read_only_missing_days(spark, root, tmp_dir):
    log = spark.read.parquet(f"{root}/query_history.parquet")
    merged = ops.snapshot_error_rates(ops.daily_error_totals(log, []), log, "2026-01-09")
    merged.write.parquet(f"{tmp_dir}/snapshots")
    stored = spark.read.parquet(f"{tmp_dir}/snapshots")
    again = ops.snapshot_error_rates(stored.filter("snapshot_date != '2025-12-20'"), log, "2026-01-09")
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(start_time") == 1 and "GreaterThanOrEqual(start_time,2025-12-20T00:00)" in plan
    assert sorted(map(str, again.collect())) == sorted(map(str, stored.collect())) and stored.count() == 30


def test_statements_with_other_literals_share_a_shape(spark):
    texts = {
        "SELECT a1 FROM t WHERE id IN (1, 22) AND n = 'it''s'": "select a1 from t where id in (?) and n = ?",
        "x = 1.5\t- 2.5.7  ": "x = ? - ?.?",
        "É = 'a\nb', 'open": "É = ?, 'open",
        "v(" + ", ".join(map(str, range(20_000))) + ")": "v(?)",
        "": "", None: None,
    }
    rows = spark.createDataFrame([(text, shape) for text, shape in texts.items()], "text string, shape string")
    assert [r.got for r in rows.select("shape", statement_shape(F.col("text")).alias("got")).collect()] == list(texts.values())


def test_idle_hours_are_charged_and_all_charges_add_up(spark):
    t = dt.datetime(2026, 1, 5, 10)
    hours = [(i, w, "Small", t + dt.timedelta(hours=h), 3600, c) for i, (w, h, c) in enumerate([("W", 0, 0.4), ("W", 0, 0.6), ("W", 1, 2.0), (None, 0, 4.0)])]
    used = [("q", tag, w, t + dt.timedelta(minutes=m), c) for tag, w, m, c in [
        ("team_a", "W", 5, 0.3), (None, "W", 50, 0.1), ("", "W", 70, None), ("late", "W", 200, 1.0), ("x", None, 1, 5.0)
    ]]
    out = ops.full_cost_chargeback(spark.createDataFrame(hours, WAREHOUSE_METERING), spark.createDataFrame(used, QUERY_ATTRIBUTION))
    rows = {(r.warehouse_name, r.query_tag, r.unused): (r.attributed_credits, round(r.charged_credits, 9)) for r in out.collect()}
    assert rows == {
        ("W", "team_a", False): (0.3, 0.75), ("W", None, False): (0.1, 0.25), ("W", "", False): (0.0, 0.0),
        ("W", "late", False): (1.0, 0.0), ("W", None, True): (0.0, 2.0), (None, "x", False): (5.0, 4.0),
    }


def test_estimates_are_restated_at_the_measured_rate(spark):
    t = dt.datetime(2026, 1, 5, 10)
    log = spark.createDataFrame([_log_row("a", t, size="Small", elapsed=36_000_000)] * 2 + [_log_row("b", t, size=None, elapsed=None)], QUERY_HISTORY)
    bill = spark.createDataFrame([(1, "WH", "Small", t, 14_400, 10.0), (2, "WH", None, t, 0, 1.0)], WAREHOUSE_METERING)
    rows = {r.warehouse_size: tuple(r)[2:] for r in ops.cost_estimate_audit(log, bill).collect()}
    assert rows == {"Small": (1, 10.0, 2.0, 20.0, 4.0, 10.0, 2.5, 25.0), None: (1, 0.0, None, None, 0.0, 1.0, None, None)}

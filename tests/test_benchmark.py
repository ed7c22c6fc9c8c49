from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.operators import benchmark as ops
from kiln.plans import benchmark as jobs
from kiln.sources.tables import BENCHMARK_RESULTS_RAW
from tests.compare import assert_matches

CASES = [
    ("read_results", jobs.READ_RESULTS_SQL),
    ("filter_results", jobs.FILTER_RESULTS_SQL),
    ("latency_percentiles", jobs.LATENCY_PERCENTILES_SQL),
    ("latency_rank_summary", jobs.LATENCY_RANK_SUMMARY_SQL),
    ("throughput", jobs.THROUGHPUT_SQL),
    ("cost_efficiency", jobs.COST_EFFICIENCY_SQL),
    ("daily_capacity", jobs.DAILY_CAPACITY_SQL),
    ("peak_comparison", jobs.PEAK_COMPARISON_SQL),
    ("percentiles_long", jobs.PERCENTILES_LONG_SQL),
    ("speedup_by_concurrency", jobs.SPEEDUP_BY_CONCURRENCY_SQL),
    ("failure_summary", jobs.FAILURE_SUMMARY_SQL),
    ("failure_totals", jobs.FAILURE_TOTALS_SQL),
    ("failures_by_query_type", jobs.FAILURES_BY_QUERY_TYPE_SQL),
    ("top_errors", jobs.TOP_ERRORS_SQL),
    ("run_metadata", jobs.RUN_METADATA_SQL),
    ("benchmark_report", jobs.BENCHMARK_REPORT_SQL),
    ("benchmark_measured_cost", jobs.BENCHMARK_MEASURED_COST_SQL),
    ("achieved_concurrency", jobs.ACHIEVED_CONCURRENCY_SQL),
    ("distinct_filter_values", jobs.DISTINCT_FILTER_VALUES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, duck, name, sql):
    assert_matches(getattr(jobs, name)(spark, root), duck, sql)


def _raw(spark, latencies, success="True", level=10, wtype="STANDARD"):
    rows = [
        ("r1", "2026-01-01T00:00:00", "WH", wtype, level, "POINT_LOOKUP", i, "2026-01-01T00:00:01",
         "2026-01-01T00:00:02", float(x), success, None, "MIXED")
        for i, x in enumerate(latencies)
    ]
    return spark.createDataFrame(rows, BENCHMARK_RESULTS_RAW)


def test_two_percentile_definitions(spark):
    res = ops.normalize_results(_raw(spark, range(1, 11)))
    lin = ops.latency_percentiles(res).first()
    assert (lin.p50, round(lin.p95, 10), round(lin.p99, 10)) == (5.5, 9.55, 9.91)
    rank = ops.latency_rank_summary(res).first()
    assert (rank.p50, rank.p95, rank.p99) == (6.0, 10.0, 10.0)


def test_success_flag_spellings(spark):
    rows = _raw(spark, [1, 2, 3, 4, 5, 6, 7]).drop("success")
    flags = ["True", "1", "YES", "no", None, "", " true"]
    df = spark.createDataFrame(
        [tuple(r) + (f,) for r, f in zip(rows.collect(), flags)],
        rows.schema.add("success", "string"),
    )
    got = [r.success for r in ops.normalize_results(df).orderBy("thread_id").collect()]
    assert got == [True, True, True, False, False, False, False]


def test_cost_and_capacity_example(spark):
    res = ops.normalize_results(_raw(spark, [10.0] * 1200))
    eff = ops.cost_efficiency(res, 120, 2.5).first()
    assert eff.qps == 10.0 and round(eff.cost_per_1000_queries, 6) == 0.069444
    cap = ops.daily_capacity(ops.cost_efficiency(res, 120, 2.5), 500_000, 2.5).first()
    assert round(cap.hours_for_daily_volume, 4) == 13.8889 and round(cap.daily_cost, 4) == 34.7222
    assert cap.over_capacity is False


def test_speedup_floor(spark):
    std = ops.normalize_results(_raw(spark, [40.0]))
    itv = ops.normalize_results(_raw(spark, [0.5], wtype="INTERACTIVE"))
    out = ops.speedup_by_concurrency(ops.latency_percentiles(std.unionByName(itv))).first()
    assert out.speedup_p50 == 40.0


def test_approx_percentiles_within_rank_error(spark):
    res = ops.normalize_results(_raw(spark, range(1, 2001)))
    got = ops.approx_latency_percentiles(res).first()
    for p, v in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
        assert abs(v - 2000 * p) <= 0.01 * 2000


def test_exact_quantiles_spread_hot_group(spark):
    # One group holding most rows is ranked across many range partitions.
    df = spark.range(0, 50_000).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
        F.col("id").cast("double").alias("v"),
    )
    from kiln.operators.ordering import exact_quantiles

    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", (0.5,)).collect()}
    hot = sorted(x for x in range(50_000) if x % 10)
    h = (len(hot) - 1) * 0.5
    f = int(h)
    assert out["hot"].p50 == hot[f] + (h - f) * (hot[f + 1] - hot[f])


def test_measured_cost_takes_exact_tags_only(spark):
    res = ops.normalize_results(_raw(spark, [10.0] * 4))
    tags = ["IT_BENCH_WH_10_r1"] * 4 + ["IT_BENCH_WARMUP_WH", "it_bench_wh_10_r1", "IT-BENCH-WH-10-r1", None]
    attributed = spark.createDataFrame([(tag, 0.0005) for tag in tags], "query_tag string, credits_attributed_compute double")
    row = ops.measured_cost(res, attributed).first()
    assert (row.attributed_queries, round(row.measured_cost_per_1000, 9)) == (4, 1.25)
    none = ops.measured_cost(ops.normalize_results(_raw(spark, [1.0], success="no")), attributed.filter("query_tag is null")).first()
    assert tuple(none)[3:] == (0, None, 0, 0.0, None)


def test_queries_in_flight(spark):
    def runs(level, *times):
        return [
            ("r", None, "WH", "STANDARD", level, "POINT_LOOKUP", i, begin, end, 1.0, "no", None, "MIXED")
            for i, (begin, end) in enumerate((f"2026-01-01T00:00:{a}" if a else None, f"2026-01-01T00:00:{b}" if b else "soon") for a, b in times)
        ]

    rows = [
        *runs(10, ("00", "04"), ("02", "06"), ("04", "08")), *runs(25, ("05", "04"), (None, "04"), ("05", None)), *runs(50, ("03", "03")),
        *runs(75, ("00.1", "00.3"), ("00.2", "09"), ("07.5", "07.6"), ("07.55", "08")), *runs(None, ("00", "01")),
    ]
    found = ops.achieved_concurrency(ops.distinct_results(spark.createDataFrame(rows, BENCHMARK_RESULTS_RAW)))
    got = {r.concurrency_level: (r.queries, r.skipped, r.peak_in_flight) for r in found.collect()}
    assert got == {10: (3, 0, 2), 25: (0, 3, 0), 50: (1, 0, 0), 75: (4, 0, 3), None: (1, 0, 1)}
    assert {r.concurrency_level: r.avg_in_flight for r in found.filter("concurrency_level <= 50").collect()} == {10: 1.5, 25: None, 50: None}

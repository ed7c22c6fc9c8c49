"""Benchmark-results jobs over a folder holding ``benchmark_results``.

Every job reads the uploaded results, counts exact repeats once, normalises
the types and then runs one operator of :mod:`kiln.operators.benchmark`.
The ``*_SQL`` constants restate each result in SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import benchmark as ops
from kiln.session import new_work_path
from kiln.sources import files
from kiln.sources.tables import read_table

DURATION_S = 120
PRICE = 2.5


def results(spark: SparkSession, root: str) -> DataFrame:
    """Normalised results with re-appended duplicates removed."""
    return ops.distinct_results(read_table(spark, root, "benchmark_results"))


# Shared SQL prefix: the normalised, de-duplicated results as ``n``.
_NORMALIZED = """
WITH n AS (
  SELECT run_id, TRY_CAST(run_timestamp AS TIMESTAMP) AS run_timestamp, warehouse_name,
         warehouse_type, concurrency_level, query_type, thread_id,
         TRY_CAST(query_start AS TIMESTAMP) AS query_start,
         TRY_CAST(query_end AS TIMESTAMP) AS query_end, latency_ms,
         coalesce(lower(success) IN ('true', '1', 'yes'), false) AS success,
         error_message, benchmark_mode
  FROM (SELECT DISTINCT * FROM benchmark_results))
"""


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded results in typed form, repeats kept."""
    return ops.normalize_results(read_table(spark, root, "benchmark_results"))


READ_RESULTS_SQL = """
SELECT run_id, TRY_CAST(run_timestamp AS TIMESTAMP) AS run_timestamp, warehouse_name,
       warehouse_type, concurrency_level, query_type, thread_id,
       TRY_CAST(query_start AS TIMESTAMP) AS query_start,
       TRY_CAST(query_end AS TIMESTAMP) AS query_end, latency_ms,
       coalesce(lower(success) IN ('true', '1', 'yes'), false) AS success,
       error_message, benchmark_mode
FROM benchmark_results
"""


def filter_results(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the run with the greatest id."""
    return ops.filter_results(results(spark, root))


FILTER_RESULTS_SQL = _NORMALIZED + """
SELECT * FROM n WHERE run_id = (SELECT max(run_id) FROM n)
"""


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.latency_percentiles(results(spark, root))


LATENCY_PERCENTILES_SQL = _NORMALIZED + """
SELECT run_id, warehouse_type, concurrency_level, count(*) AS query_count,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99, avg(latency_ms) AS avg,
       min(latency_ms) AS min_latency, max(latency_ms) AS max_latency
FROM n WHERE success GROUP BY run_id, warehouse_type, concurrency_level
"""


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_latency_percentiles(results(spark, root))


def latency_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.latency_rank_summary(results(spark, root))


LATENCY_RANK_SUMMARY_SQL = _NORMALIZED + """
, g AS (
  SELECT run_id, warehouse_name, concurrency_level,
         count(*) FILTER (WHERE success) AS successes,
         count(*) FILTER (WHERE NOT success) AS errors,
         list_sort(list(latency_ms) FILTER (WHERE success)) AS xs
  FROM n GROUP BY run_id, warehouse_name, concurrency_level)
SELECT run_id, warehouse_name, concurrency_level, successes, errors,
       xs[CAST(floor(successes * 0.5) AS BIGINT) + 1] AS p50,
       xs[CAST(least(floor(successes * 0.95), successes - 1) AS BIGINT) + 1] AS p95,
       xs[CAST(least(floor(successes * 0.99), successes - 1) AS BIGINT) + 1] AS p99
FROM g WHERE successes > 0
"""


def throughput(spark: SparkSession, root: str) -> DataFrame:
    return ops.throughput(results(spark, root), DURATION_S)


THROUGHPUT_SQL = _NORMALIZED + """
SELECT run_id, warehouse_type, concurrency_level, count(*) AS total_queries,
       count(*) / 120.0 AS qps
FROM n WHERE success GROUP BY run_id, warehouse_type, concurrency_level
"""


def cost_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return ops.cost_efficiency(results(spark, root), DURATION_S, PRICE)


_COST_EFFICIENCY_BODY = """
, e AS (
  SELECT run_id, warehouse_type, concurrency_level, count(*) AS total_queries,
         avg(latency_ms) AS avg_latency_ms,
         quantile_cont(latency_ms, 0.5) AS p50_latency_ms,
         quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
         sum(latency_ms) AS total_time_ms,
         120.0 / 3600.0 AS credits_consumed,
         120.0 / 3600.0 * 2.5 AS cost_per_run
  FROM n WHERE success GROUP BY run_id, warehouse_type, concurrency_level),
ce AS (
  SELECT *, cost_per_run / total_queries AS cost_per_query,
         1000.0 * (cost_per_run / total_queries) AS cost_per_1000_queries,
         total_queries / 120.0 AS qps
  FROM e)
"""

COST_EFFICIENCY_SQL = _NORMALIZED + _COST_EFFICIENCY_BODY + "SELECT * FROM ce"


def daily_capacity(spark: SparkSession, root: str) -> DataFrame:
    eff = ops.cost_efficiency(results(spark, root), DURATION_S, PRICE)
    return ops.daily_capacity(eff, 500_000, PRICE)


DAILY_CAPACITY_SQL = _NORMALIZED + _COST_EFFICIENCY_BODY + """
SELECT run_id, warehouse_type, concurrency_level, qps,
       500000.0 / qps / 3600.0 AS hours_for_daily_volume,
       500000.0 / qps / 3600.0 AS daily_credits,
       500000.0 / qps / 3600.0 * 2.5 AS daily_cost,
       500000.0 / qps / 3600.0 > 24 AS over_capacity
FROM ce
"""


def peak_comparison(spark: SparkSession, root: str) -> DataFrame:
    eff = ops.cost_efficiency(results(spark, root), DURATION_S, PRICE)
    return ops.peak_comparison(eff)


PEAK_COMPARISON_SQL = _NORMALIZED + _COST_EFFICIENCY_BODY + """
, top AS (SELECT run_id, max(concurrency_level) AS max_concurrency FROM ce GROUP BY run_id)
SELECT t.run_id, CAST(t.max_concurrency AS INTEGER) AS max_concurrency,
       i.total_queries - s.total_queries AS extra_queries,
       s.cost_per_1000_queries / greatest(i.cost_per_1000_queries, 0.0001) AS cost_ratio,
       i.qps / greatest(s.qps, 0.1) AS qps_ratio,
       s.p50_latency_ms / greatest(i.p50_latency_ms, 1.0) AS p50_speedup,
       s.p95_latency_ms AS std_p95
FROM top t
JOIN ce s ON s.run_id = t.run_id AND s.concurrency_level = t.max_concurrency AND s.warehouse_type = 'STANDARD'
JOIN ce i ON i.run_id = t.run_id AND i.concurrency_level = t.max_concurrency AND i.warehouse_type = 'INTERACTIVE'
"""


def percentiles_long(spark: SparkSession, root: str) -> DataFrame:
    return ops.percentiles_long(ops.latency_percentiles(results(spark, root)))


PERCENTILES_LONG_SQL = _NORMALIZED + """
, s AS (
  SELECT run_id, warehouse_type, concurrency_level,
         quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
         quantile_cont(latency_ms, 0.99) AS p99
  FROM n WHERE success GROUP BY run_id, warehouse_type, concurrency_level)
SELECT run_id, warehouse_type, concurrency_level, 'p50' AS percentile, p50 AS latency_ms FROM s
UNION ALL SELECT run_id, warehouse_type, concurrency_level, 'p95', p95 FROM s
UNION ALL SELECT run_id, warehouse_type, concurrency_level, 'p99', p99 FROM s
"""


def speedup_by_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return ops.speedup_by_concurrency(ops.latency_percentiles(results(spark, root)))


SPEEDUP_BY_CONCURRENCY_SQL = _NORMALIZED + """
, s AS (
  SELECT run_id, warehouse_type, concurrency_level,
         quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
         quantile_cont(latency_ms, 0.99) AS p99
  FROM n WHERE success GROUP BY run_id, warehouse_type, concurrency_level)
SELECT a.run_id, a.concurrency_level,
       a.p50 AS p50_std, b.p50 AS p50_int, a.p50 / greatest(b.p50, 1.0) AS speedup_p50,
       a.p95 AS p95_std, b.p95 AS p95_int, a.p95 / greatest(b.p95, 1.0) AS speedup_p95,
       a.p99 AS p99_std, b.p99 AS p99_int, a.p99 / greatest(b.p99, 1.0) AS speedup_p99
FROM s a JOIN s b ON a.run_id = b.run_id AND a.concurrency_level = b.concurrency_level
WHERE a.warehouse_type = 'STANDARD' AND b.warehouse_type = 'INTERACTIVE'
"""


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.failure_summary(results(spark, root))


FAILURE_SUMMARY_SQL = _NORMALIZED + """
SELECT run_id, warehouse_type, concurrency_level, count(*) AS total,
       count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE success) AS succeeded,
       count(*) FILTER (WHERE NOT success) / count(*) * 100.0 AS failure_pct
FROM n GROUP BY run_id, warehouse_type, concurrency_level
"""


def failure_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.failure_totals(results(spark, root))


FAILURE_TOTALS_SQL = _NORMALIZED + """
SELECT run_id, count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE success) AS succeeded,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE NOT success) / count(*) * 100.0 END AS failure_pct,
       count(*) FILTER (WHERE NOT success AND warehouse_type = 'INTERACTIVE') > 0
         AND count(*) FILTER (WHERE NOT success AND warehouse_type = 'STANDARD') = 0
         AS only_interactive_failed
FROM n GROUP BY run_id
"""


def failures_by_query_type(spark: SparkSession, root: str) -> DataFrame:
    return ops.failures_by_query_type(results(spark, root))


FAILURES_BY_QUERY_TYPE_SQL = _NORMALIZED + """
SELECT run_id, warehouse_type, query_type, count(*) AS failures
FROM n WHERE NOT success GROUP BY run_id, warehouse_type, query_type
"""


def top_errors(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_errors(results(spark, root), k=10)


TOP_ERRORS_SQL = _NORMALIZED + """
, c AS (
  SELECT run_id, error_message, count(*) AS count FROM n
  WHERE NOT success AND error_message IS NOT NULL GROUP BY run_id, error_message),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY count DESC, error_message) AS rank FROM c)
SELECT run_id, CAST(rank AS INTEGER) AS rank, error_message,
       substring(error_message, 1, 120) AS error_summary, count
FROM r WHERE rank <= 10
"""


def run_metadata(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_metadata(results(spark, root))


RUN_METADATA_SQL = _NORMALIZED + """
SELECT run_id, count(*) AS total_records,
       count(*) FILTER (WHERE success) AS successful,
       count(*) FILTER (WHERE NOT success) AS failed,
       list_sort(list(DISTINCT concurrency_level)) AS concurrency_levels,
       list_sort(list(DISTINCT warehouse_type)) AS warehouse_types,
       list_sort(list(DISTINCT query_type)) AS query_types,
       min(benchmark_mode) AS benchmark_mode
FROM n GROUP BY run_id
"""


def benchmark_report(spark: SparkSession, root: str) -> DataFrame:
    """Normalise results, write them and the per-group summary, return the summary."""
    norm = results(spark, root)
    out_dir = new_work_path(spark, "benchmark_report")
    files.materialize(norm, f"{out_dir}/results")
    summary = ops.benchmark_summary(spark.read.parquet(f"{out_dir}/results"), DURATION_S)
    return files.materialize(summary, f"{out_dir}/summary")


BENCHMARK_REPORT_SQL = _NORMALIZED + """
SELECT run_id, warehouse_type, concurrency_level, count(*) AS total,
       count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE NOT success) / count(*) * 100.0 AS failure_pct,
       count(*) FILTER (WHERE success) AS successes,
       quantile_cont(latency_ms, 0.5) FILTER (WHERE success) AS p50,
       quantile_cont(latency_ms, 0.95) FILTER (WHERE success) AS p95,
       quantile_cont(latency_ms, 0.99) FILTER (WHERE success) AS p99,
       count(*) FILTER (WHERE success) / 120.0 AS qps
FROM n GROUP BY run_id, warehouse_type, concurrency_level
"""


def benchmark_measured_cost(spark: SparkSession, root: str) -> DataFrame:
    """What benchmark queries really cost, beside the estimate from the run's duration."""
    return ops.measured_cost(results(spark, root), read_table(spark, root, "query_attribution"), DURATION_S, PRICE)


BENCHMARK_MEASURED_COST_SQL = _NORMALIZED + """
, g AS (SELECT run_id, warehouse_name, concurrency_level, count(*) FILTER (WHERE success) AS successes FROM n GROUP BY ALL),
a AS (SELECT query_tag, count(*) AS c, sum(credits_attributed_compute) AS s FROM query_attribution GROUP BY query_tag)
SELECT run_id, warehouse_name, concurrency_level, successes,
       1000 * 120 / 3600.0 * 2.5 / nullif(successes, 0) AS estimated_cost_per_1000,
       coalesce(c, 0) AS attributed_queries, coalesce(s, 0) AS attributed_credits,
       1000 * 2.5 * s / c AS measured_cost_per_1000
FROM g LEFT JOIN a ON query_tag = 'IT_BENCH_' || warehouse_name || '_' || concurrency_level || '_' || run_id
"""


def achieved_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Whether each level of a run really had so many queries in flight."""
    return ops.achieved_concurrency(ops.distinct_results(read_table(spark, root, "benchmark_results")))


ACHIEVED_CONCURRENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM benchmark_results),
t AS (SELECT run_id, warehouse_type, concurrency_level, epoch_us(TRY_CAST(query_start AS TIMESTAMP)) AS b,
             epoch_us(TRY_CAST(query_end AS TIMESTAMP)) AS e FROM d),
g AS (SELECT run_id, warehouse_type, concurrency_level, count(*) FILTER (b <= e) AS queries,
             count(*) - count(*) FILTER (b <= e) AS skipped,
             sum(e - b) FILTER (b <= e) / nullif(max(e) FILTER (b <= e) - min(b) FILTER (b <= e), 0) AS avg_in_flight FROM t GROUP BY ALL),
p AS (SELECT x.run_id, x.warehouse_type, x.concurrency_level, x.b, count(*) AS n
      FROM (SELECT DISTINCT run_id, warehouse_type, concurrency_level, b FROM t WHERE b <= e) x
      JOIN t y ON x.run_id = y.run_id AND x.warehouse_type = y.warehouse_type AND x.concurrency_level = y.concurrency_level
              AND y.b <= x.b AND x.b < y.e GROUP BY ALL)
SELECT run_id, warehouse_type, concurrency_level, queries, skipped, coalesce(max(n), 0) AS peak_in_flight, avg_in_flight
FROM g LEFT JOIN p USING (run_id, warehouse_type, concurrency_level) GROUP BY ALL
"""


def distinct_filter_values(spark: SparkSession, root: str) -> DataFrame:
    registry = read_table(spark, root, "registry")
    raw = read_table(spark, root, "benchmark_results")
    return ops.distinct_values(
        [
            ("bundle_id", registry, "bundle_id", True),
            ("category", registry, "category", False),
            ("run_id", raw, "run_id", True),
            ("query_type", raw, "query_type", False),
        ]
    )


DISTINCT_FILTER_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'bundle_id' AS field, bundle_id AS value, true AS descending FROM registry WHERE bundle_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category, false FROM registry WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'run_id', run_id, true FROM benchmark_results WHERE run_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'query_type', query_type, false FROM benchmark_results WHERE query_type IS NOT NULL)
SELECT field, value,
       CAST(CASE WHEN descending THEN row_number() OVER (PARTITION BY field ORDER BY value DESC)
                 ELSE row_number() OVER (PARTITION BY field ORDER BY value) END AS INTEGER) AS rank
FROM v
"""

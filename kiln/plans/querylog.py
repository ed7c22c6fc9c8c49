"""Query-log jobs over a folder holding ``query_history`` and ``query_attribution``.

The reporting clock is fixed by parameters: ``NOW`` for the cost views and
``AS_OF`` for the error-rate monitors, matching the export the tables hold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import querylog as ops
from kiln.session import new_work_path
from kiln.sources import files
from kiln.sources.tables import REGRESSION_SNAPSHOTS, read_table

NOW = _dt.datetime(2026, 1, 10)
AS_OF = _dt.date(2026, 1, 9)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_history")


# SQL prefix: each statement once, as ``q``.
_ONCE = """
WITH q AS (SELECT DISTINCT * FROM query_history)
"""
_LOADS = _ONCE + """
, t AS (SELECT * FROM q WHERE query_type = 'COPY' AND query_tag LIKE 'LOAD_TEST_%')
"""

# Half-up rounding from exact integer sums: round(num / den, d).
_SEC = "(({ms} * 2 * 100 + 1000) // 2000) / 100.0"


def tag_credit_share(spark: SparkSession, root: str) -> DataFrame:
    """What each team's tagged work used of every warehouse, day by day."""
    return ops.tag_credit_share(read_table(spark, root, "query_attribution"))


TAG_CREDIT_SHARE_SQL = """
WITH g AS (SELECT CAST(start_time AS DATE) AS day, warehouse_name, query_tag, count(*) AS queries,
                  sum(credits_attributed_compute) AS credits
           FROM query_attribution GROUP BY ALL)
SELECT *, credits / nullif(sum(credits) OVER (PARTITION BY day, warehouse_name), 0) AS share FROM g
"""


def daily_credit_bill(spark: SparkSession, root: str) -> DataFrame:
    """What the whole account costs each day, at 3 dollars a credit."""
    return ops.daily_credit_bill(_log(spark, root), read_table(spark, root, "query_attribution"), price=3.0)


DAILY_CREDIT_BILL_SQL = """
WITH c AS (SELECT CAST(start_time AS DATE) AS day, sum(credits_attributed_compute) AS c FROM query_attribution GROUP BY 1),
q AS (SELECT DISTINCT * FROM query_history),
s AS (SELECT CAST(start_time AS DATE) AS day, sum(credits_used_cloud_services) AS s FROM q GROUP BY 1),
d AS (SELECT day, coalesce(c, 0) AS compute_credits, coalesce(s, 0) AS service_credits FROM c FULL JOIN s USING (day)),
b AS (SELECT *, greatest(service_credits - 0.1 * compute_credits, 0) AS billed_service_credits FROM d)
SELECT *, (compute_credits + billed_service_credits) * 3.0 AS cost_usd FROM b
"""


def load_timings(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_timings(_log(spark, root))


LOAD_TIMINGS_SQL = _LOADS + "SELECT * FROM t"


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_summary(ops.load_timings(_log(spark, root)), price=3.0)


LOAD_SUMMARY_SQL = _LOADS + """
, g AS (
  SELECT query_tag, warehouse_size, count(*) AS runs,
         sum(execution_time) AS se, count(execution_time) AS ne,
         min(execution_time) AS mine, max(execution_time) AS maxe,
         sum(total_elapsed_time) AS sl, count(total_elapsed_time) AS nl,
         CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2
              WHEN 'Medium' THEN 4 WHEN 'Large' THEN 8 END AS rate
  FROM t GROUP BY query_tag, warehouse_size)
SELECT query_tag, warehouse_size,
       CAST(CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 3
            WHEN 'Large' THEN 4 ELSE 5 END AS INTEGER) AS size_rank,
       runs,
       CASE WHEN ne > 0 THEN ((se * 200 + ne * 1000) // (ne * 2000)) / 100.0 END AS avg_exec_sec,
       ((mine * 200 + 1000) // 2000) / 100.0 AS min_exec_sec,
       ((maxe * 200 + 1000) // 2000) / 100.0 AS max_exec_sec,
       CASE WHEN nl > 0 THEN ((sl * 200 + nl * 1000) // (nl * 2000)) / 100.0 END AS avg_elapsed_sec,
       CAST(rate AS INTEGER) AS credits_per_hr,
       CASE WHEN rate IS NOT NULL AND nl > 0
            THEN ((CAST(rate AS HUGEINT) * sl * 20000 + nl * 3600000) // (nl * 7200000)) / 10000.0 END
         AS avg_credits_per_load,
       CASE WHEN rate IS NOT NULL AND nl > 0
            THEN ((CAST(rate AS HUGEINT) * sl * 3 * 20000 + nl * 3600000) // (nl * 7200000)) / 10000.0 END
         AS avg_cost_usd
FROM g
"""


def optimal_load_size(spark: SparkSession, root: str) -> DataFrame:
    """Which warehouse size loads fastest without costing more than the smallest."""
    return ops.optimal_load_size(ops.load_timings(_log(spark, root)))


OPTIMAL_LOAD_SIZE_SQL = _LOADS + """
, g AS (
  SELECT warehouse_size, count(*) AS runs, avg(total_elapsed_time) / 1000 AS avg_elapsed_sec,
         CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 4 WHEN 'Large' THEN 8 END AS rate
  FROM t GROUP BY warehouse_size),
c AS (SELECT *, rate * avg_elapsed_sec / 3600 AS credits_per_load FROM g WHERE rate IS NOT NULL),
best AS (SELECT warehouse_size FROM c WHERE credits_per_load <= (SELECT arg_min(credits_per_load, rate) FROM c)
         ORDER BY avg_elapsed_sec, rate LIMIT 1)
SELECT warehouse_size, runs, avg_elapsed_sec, credits_per_load,
       lag(avg_elapsed_sec) OVER (ORDER BY rate) / nullif(avg_elapsed_sec, 0) AS speedup,
       credits_per_load / nullif(lag(credits_per_load) OVER (ORDER BY rate), 0) AS credit_ratio,
       warehouse_size IN (FROM best) AS sweet_spot
FROM c
"""


def load_detail(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_detail(ops.load_timings(_log(spark, root)))


LOAD_DETAIL_SQL = _LOADS + f"""
SELECT row_number() OVER (ORDER BY CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2
                                   WHEN 'Medium' THEN 3 WHEN 'Large' THEN 4 ELSE 5 END,
                                   start_time NULLS LAST, query_id) AS row_order,
       query_tag, warehouse_size,
       {_SEC.format(ms="total_elapsed_time")} AS elapsed_sec,
       {_SEC.format(ms="execution_time")} AS exec_sec,
       {_SEC.format(ms="compilation_time")} AS compile_sec,
       {_SEC.format(ms="queued_overload_time")} AS queued_sec,
       {_SEC.format(ms="list_external_file_time")} AS list_files_sec,
       rows_inserted, query_id, start_time
FROM t
"""


def attributed_credits(spark: SparkSession, root: str) -> DataFrame:
    return ops.attributed_credits(read_table(spark, root, "query_attribution"), NOW, days=7, price=3.0)


ATTRIBUTED_CREDITS_SQL = """
SELECT query_tag, warehouse_name,
       CAST(CASE split_part(query_tag, '_', 3) WHEN 'XSMALL' THEN 1 WHEN 'SMALL' THEN 2
            WHEN 'MEDIUM' THEN 3 WHEN 'LARGE' THEN 4 END AS INTEGER) AS size_rank,
       count(*) AS runs,
       round(sum(credits_attributed_compute), 6) AS total_credits,
       round(avg(credits_attributed_compute), 6) AS avg_credits,
       round(avg(credits_attributed_compute) * 3.0, 4) AS avg_cost_usd
FROM query_attribution
WHERE query_tag LIKE 'LOAD_TEST_%' AND start_time >= TIMESTAMP '2026-01-03 00:00:00'
GROUP BY query_tag, warehouse_name
"""


def reconcile_credits(spark: SparkSession, root: str) -> DataFrame:
    timings = ops.load_timings(_log(spark, root))
    return ops.reconcile_credits(timings, read_table(spark, root, "query_attribution"))


RECONCILE_CREDITS_SQL = _LOADS + """
, e AS (
  SELECT t.query_id, t.query_tag,
         CASE t.warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 WHEN 'Medium' THEN 4
              WHEN 'Large' THEN 8 END * t.total_elapsed_time / 3600000.0 AS est,
         a.credits_attributed_compute AS att
  FROM t LEFT JOIN query_attribution a ON a.query_id = t.query_id)
SELECT query_tag, count(*) AS runs, sum(est) AS est_credits,
       count(att) AS attributed_runs, coalesce(sum(att), 0.0) AS attributed_credits,
       CASE WHEN count(att) > 0
            THEN coalesce(sum(att), 0.0) - coalesce(sum(est) FILTER (WHERE att IS NOT NULL), 0.0) END
         AS diff_credits
FROM e GROUP BY query_tag
"""


def service_credits_by_type(spark: SparkSession, root: str) -> DataFrame:
    return ops.service_credits_by_type(_log(spark, root), NOW, hours=1, k=10)


SERVICE_CREDITS_BY_TYPE_SQL = _ONCE + """
, g AS (
  SELECT query_type, count(*) AS num_queries, sum(credits_used_cloud_services) AS s
  FROM q WHERE start_time >= TIMESTAMP '2026-01-09 23:00:00' AND start_time < TIMESTAMP '2026-01-10 00:00:00'
    AND credits_used_cloud_services > 0
  GROUP BY query_type)
SELECT CAST(row_number() OVER (ORDER BY s DESC, query_type NULLS LAST) AS INTEGER) AS rank,
       query_type, num_queries, round(s, 4) AS total_cs_credits
FROM g QUALIFY rank <= 10
"""


def top_service_cost_loads(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_service_cost_loads(_log(spark, root), NOW, hours=1, k=20)


TOP_SERVICE_COST_LOADS_SQL = _LOADS + f"""
SELECT CAST(row_number() OVER (ORDER BY credits_used_cloud_services DESC NULLS LAST, query_id) AS INTEGER) AS rank,
       warehouse_name, warehouse_size, query_tag,
       {_SEC.format(ms="execution_time")} AS exec_sec,
       {_SEC.format(ms="total_elapsed_time")} AS elapsed_sec,
       round(credits_used_cloud_services, 6) AS cs_credits, query_id
FROM t WHERE start_time >= TIMESTAMP '2026-01-09 23:00:00' AND start_time < TIMESTAMP '2026-01-10 00:00:00'
QUALIFY rank <= 20
"""


def recent_loads(spark: SparkSession, root: str) -> DataFrame:
    return ops.recent_loads(_log(spark, root), NOW, days=30, k=20)


RECENT_LOADS_SQL = _LOADS + f"""
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, query_id) AS INTEGER) AS rank,
       warehouse_name, warehouse_size, query_tag, rows_inserted,
       {_SEC.format(ms="execution_time")} AS exec_sec,
       {_SEC.format(ms="total_elapsed_time")} AS elapsed_sec,
       round(credits_used_cloud_services, 6) AS cs_credits, start_time, query_id
FROM t WHERE start_time >= TIMESTAMP '2025-12-11 00:00:00'
QUALIFY rank <= 20
"""


def tag_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.tag_cost_summary(_log(spark, root), NOW, hours=4)


TAG_COST_SUMMARY_SQL = _ONCE + """
SELECT query_tag, warehouse_name, count(*) AS query_count,
       avg(CAST(total_elapsed_time AS DOUBLE)) AS avg_elapsed_ms
FROM q WHERE query_tag LIKE 'IT_BENCH_%'
  AND start_time > TIMESTAMP '2026-01-09 20:00:00' AND start_time < TIMESTAMP '2026-01-10 00:00:00'
GROUP BY query_tag, warehouse_name
"""


def scan_query_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.scan_query_history(_log(spark, root), limit=10_000)


SCAN_QUERY_HISTORY_SQL = _ONCE + """
SELECT row_number() OVER (ORDER BY start_time DESC NULLS LAST, query_id DESC) AS rank, *
FROM q QUALIFY rank <= 10000
"""


def daily_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_error_rate(_log(spark, root), AS_OF, days=30)


DAILY_ERROR_RATE_SQL = _ONCE + """
SELECT CAST(start_time AS DATE) AS day, count(*) AS total,
       count(error_code) AS errors,
       ((count(error_code) * 100 * 200 + count(*)) // (count(*) * 2)) / 100.0 AS error_rate_pct
FROM q WHERE start_time >= TIMESTAMP '2025-12-10 00:00:00'
GROUP BY CAST(start_time AS DATE)
"""


def error_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_rate_anomalies(ops.daily_error_rate(_log(spark, root), AS_OF, days=30), k=2.0)


ERROR_RATE_ANOMALIES_SQL = _ONCE + """
, d AS (
  SELECT CAST(start_time AS DATE) AS day,
         ((count(error_code) * 100 * 200 + count(*)) // (count(*) * 2)) / 100.0 AS error_rate_pct
  FROM q WHERE start_time >= TIMESTAMP '2025-12-10 00:00:00'
  GROUP BY CAST(start_time AS DATE)),
s AS (SELECT *, avg(error_rate_pct) OVER () + 2.0 * stddev_samp(error_rate_pct) OVER () AS threshold FROM d)
SELECT day, error_rate_pct, threshold FROM s WHERE error_rate_pct > threshold
"""


def error_spike_causes(spark: SparkSession, root: str) -> DataFrame:
    """Where to look first when a day's error rate is out of line."""
    return ops.error_spike_causes(_log(spark, root), AS_OF, days=30, k=2.0)


ERROR_SPIKE_CAUSES_SQL = f"""
WITH q AS (SELECT DISTINCT *, CAST(start_time AS DATE) AS day FROM query_history WHERE start_time >= TIMESTAMP '2025-12-10 00:00:00'),
spike AS (SELECT day FROM ({ERROR_RATE_ANOMALIES_SQL})),
usual AS (SELECT count(DISTINCT day) AS n FROM q WHERE day NOT IN (FROM spike)),
e AS (
  SELECT day, 'error_code' AS dimension, error_code AS value FROM q WHERE error_code IS NOT NULL
  UNION ALL SELECT day, 'query_type', query_type FROM q WHERE error_code IS NOT NULL
  UNION ALL SELECT day, 'warehouse_name', warehouse_name FROM q WHERE error_code IS NOT NULL
  UNION ALL SELECT day, 'user_name', user_name FROM q WHERE error_code IS NOT NULL)
SELECT day, dimension, value, count(*) AS errors,
       count(*) / (SELECT count(error_code) FROM q WHERE q.day = e.day) AS error_share,
       (SELECT count(*) FROM e u WHERE u.dimension = e.dimension AND u.value IS NOT DISTINCT FROM e.value
                                   AND u.day NOT IN (FROM spike)) / (SELECT n FROM usual) AS usual_errors
FROM e WHERE day IN (FROM spike) GROUP BY day, dimension, value
"""


def _empty_snapshots(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REGRESSION_SNAPSHOTS)


def snapshot_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Merge into an empty snapshot table and return the stored table."""
    merged = ops.snapshot_error_rates(_empty_snapshots(spark), _log(spark, root), AS_OF, days=30)
    return files.materialize(merged, new_work_path(spark, "regression_snapshots"))


SNAPSHOT_ERROR_RATES_SQL = _ONCE + """
SELECT 'ACCOUNT_WIDE' AS bundle_id, CAST(start_time AS DATE) AS snapshot_date,
       count(*) AS total_queries, count(error_code) AS error_count,
       ((count(error_code) * 100 * 20000 + count(*)) // (count(*) * 2)) / 10000.0 AS error_rate,
       CAST(NULL AS DOUBLE) AS baseline_error_rate, CAST(NULL AS DOUBLE) AS delta_vs_baseline
FROM q WHERE start_time >= TIMESTAMP '2025-12-10 00:00:00' AND start_time < TIMESTAMP '2026-01-09 00:00:00'
GROUP BY CAST(start_time AS DATE)
"""


def snapshot_series(spark: SparkSession, root: str) -> DataFrame:
    stored = snapshot_error_rates(spark, root)
    return ops.snapshot_series(stored)


SNAPSHOT_SERIES_SQL = _ONCE + """
, s AS (
  SELECT 'ACCOUNT_WIDE' AS bundle_id, CAST(start_time AS DATE) AS snapshot_date,
         count(*) AS total_queries, count(error_code) AS error_count,
         ((count(error_code) * 100 * 20000 + count(*)) // (count(*) * 2)) / 10000.0 AS error_rate
  FROM q WHERE start_time >= TIMESTAMP '2025-12-10 00:00:00' AND start_time < TIMESTAMP '2026-01-09 00:00:00'
  GROUP BY CAST(start_time AS DATE))
SELECT row_number() OVER (ORDER BY bundle_id, snapshot_date) AS row_order, * FROM s
"""


def with_dense_id(spark: SparkSession, root: str) -> DataFrame:
    return ops.dense_query_ids(_log(spark, root), start=1)


WITH_DENSE_ID_SQL = _ONCE + """
SELECT row_number() OVER (ORDER BY start_time NULLS LAST, query_id) AS row_id, query_id, start_time FROM q
"""


def queue_pressure(spark: SparkSession, root: str) -> DataFrame:
    return ops.queue_pressure(_log(spark, root))


QUEUE_PRESSURE_SQL = _ONCE + """
, g AS (
  SELECT warehouse_name, warehouse_size, date_trunc('hour', start_time) AS hour, count(*) AS statements,
         sum(queued_overload_time) AS qs, sum(total_elapsed_time) AS es
  FROM q WHERE warehouse_name IS NOT NULL GROUP BY ALL)
SELECT warehouse_name, warehouse_size, hour, statements,
       """ + _SEC.format(ms="qs") + """ AS queued_sec,
       """ + _SEC.format(ms="es") + """ AS elapsed_sec,
       CASE WHEN es > 0 THEN ((qs * 100 * 200 + es) // (2 * es)) / 100.0 END AS queued_pct
FROM g
"""


def cost_estimate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether costs estimated from elapsed time hold against the metered bill."""
    return ops.cost_estimate_audit(_log(spark, root), read_table(spark, root, "warehouse_metering"))


COST_ESTIMATE_AUDIT_SQL = _ONCE + """
, s AS (SELECT warehouse_name, warehouse_size, count(*) AS n, sum(total_elapsed_time) / 3600000 AS h
        FROM q WHERE warehouse_name IS NOT NULL GROUP BY ALL),
b AS (SELECT warehouse_name, warehouse_size, sum(running_seconds) / 3600 AS r, sum(credits_used) AS c
      FROM warehouse_metering GROUP BY ALL),
j AS (SELECT coalesce(s.warehouse_name, b.warehouse_name) AS warehouse_name, coalesce(s.warehouse_size, b.warehouse_size) AS warehouse_size,
             coalesce(n, 0) AS statements, coalesce(h, 0) AS elapsed_hours, coalesce(r, 0) AS running_hours, coalesce(c, 0) AS metered_credits
      FROM s FULL JOIN b ON s.warehouse_name IS NOT DISTINCT FROM b.warehouse_name
                        AND s.warehouse_size IS NOT DISTINCT FROM b.warehouse_size),
l AS (SELECT *, CASE warehouse_size WHEN 'X-Small' THEN 1.0 WHEN 'Small' THEN 2.0 WHEN 'Medium' THEN 4.0 WHEN 'Large' THEN 8.0
                                    WHEN 'X-Large' THEN 16.0 END::DOUBLE AS listed_rate,
             metered_credits / nullif(running_hours, 0) AS measured_rate FROM j)
SELECT warehouse_name, warehouse_size, statements, elapsed_hours, listed_rate, listed_rate * elapsed_hours AS estimated_credits,
       running_hours, metered_credits, measured_rate, measured_rate * elapsed_hours AS restated_credits
FROM l
"""


def full_cost_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Who pays for the whole warehouse bill, at 3 dollars a credit."""
    return ops.full_cost_chargeback(read_table(spark, root, "warehouse_metering"), read_table(spark, root, "query_attribution"), price=3.0)


FULL_COST_CHARGEBACK_SQL = """
WITH m AS (SELECT date_trunc('hour', start_time) AS hour, warehouse_name AS w, sum(credits_used) AS metered
           FROM warehouse_metering GROUP BY ALL),
a AS (SELECT date_trunc('hour', start_time) AS hour, warehouse_name AS w, query_tag AS tag,
             coalesce(sum(credits_attributed_compute), 0) AS part FROM query_attribution GROUP BY ALL),
h AS (SELECT hour, w, sum(part) AS whole FROM a GROUP BY ALL),
p AS (SELECT a.hour, a.w, tag, false AS unused, part, CASE WHEN whole > 0 THEN metered * part / whole END AS charged
      FROM a JOIN h ON a.hour = h.hour AND a.w IS NOT DISTINCT FROM h.w
      LEFT JOIN m ON a.hour = m.hour AND a.w IS NOT DISTINCT FROM m.w
      UNION ALL
      SELECT m.hour, m.w, NULL, true, 0, metered FROM m LEFT JOIN h ON m.hour = h.hour AND m.w IS NOT DISTINCT FROM h.w
      WHERE coalesce(whole, 0) <= 0)
SELECT CAST(hour AS DATE) AS day, w AS warehouse_name, tag AS query_tag, unused, sum(part) AS attributed_credits,
       coalesce(sum(charged), 0) AS charged_credits, 3 * coalesce(sum(charged), 0) AS cost_usd
FROM p GROUP BY ALL
"""


def recurring_statement_cost(spark: SparkSession, root: str) -> DataFrame:
    """What each recurring statement costs, whatever its literals."""
    return ops.recurring_statement_cost(_log(spark, root), read_table(spark, root, "query_attribution"))


RECURRING_STATEMENT_COST_SQL = _ONCE + r"""
, a AS (SELECT query_id, sum(credits_attributed_compute) AS credits FROM query_attribution GROUP BY ALL),
s AS (SELECT *, regexp_replace(regexp_replace(query_text, $$'[^']*'$$, '?', 'g'), '(^|[^\p{L}\p{Nd}_])\d+(\.\d+)?', '\1?', 'g') AS t FROM q),
x AS (SELECT *, trim(regexp_replace(translate(regexp_replace(t, '\?([,\s]*\?)+', '?', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'), '\s+', ' ', 'g')) AS shape FROM s)
SELECT shape, count(*) AS runs, count(DISTINCT user_name) AS users, count(error_code) AS errors,
       sum(total_elapsed_time) / 1000 AS elapsed_seconds, coalesce(sum(credits), 0) AS credits, max(start_time) AS last_run
FROM x LEFT JOIN a USING (query_id) GROUP BY shape
"""

"""Warehouse query-log analytics: load timings, credits, costs and error rates.

The log holds one row per statement; a statement delivered twice appears as
identical rows with the same ``query_id``, so every operator counts a
``query_id`` once.  Time bounds are explicit parameters (``now``, ``as_of``)
rather than the clock, and filter on the raw ``start_time`` so they reach the
Parquet scan.  Rounded figures are computed from exact integer sums.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import (
    credits_per_hour,
    ms_to_sec,
    ratio_half_up,
    size_rank,
    to_date,
    to_datetime,
    ts_lit,
)
from kiln.functions.joins import BROADCAST_MAX_ROWS
from kiln.functions.statements import statement_shape
from kiln.operators.ordering import with_dense_id
from kiln.session import cut_lineage

LOAD_TAG = "LOAD_TEST_%"
BENCH_TAG = "IT_BENCH_%"
ACCOUNT_WIDE = "ACCOUNT_WIDE"


def once(log: DataFrame, *columns: str) -> DataFrame:
    """Each statement once (a re-delivered statement arrives as identical rows).

    With ``columns``, the result is the distinct rows of ``query_id`` and those
    columns: identical copies project to identical rows, so this holds each
    statement once, and the distinct is a hash aggregation on a few narrow
    columns, combined map-side before the shuffle.  Without ``columns``, whole
    rows are kept, one per ``query_id``.
    """
    if columns:
        keep = ["query_id", *[c for c in columns if c != "query_id"]]
        return log.select(*keep).distinct()
    return log.dropDuplicates(["query_id"])


def _since(now: _dt.datetime | str, **delta) -> Column:
    return ts_lit(to_datetime(now) - _dt.timedelta(**delta))


def _fraction(x: float | Decimal) -> tuple[int, int]:
    return Decimal(str(x)).as_integer_ratio()


def load_timings(
    log: DataFrame,
    warehouse_name: str | None = None,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
    tag_pattern: str = LOAD_TAG,
) -> DataFrame:
    """COPY statements whose tag is LIKE ``tag_pattern`` (``_`` is a wildcard)."""
    cond = (F.col("query_type") == "COPY") & F.col("query_tag").like(tag_pattern)
    if warehouse_name is not None:
        cond = cond & (F.col("warehouse_name") == F.lit(warehouse_name))
    if start is not None:
        cond = cond & (F.col("start_time") >= ts_lit(to_datetime(start)))
    if end is not None:
        cond = cond & (F.col("start_time") < ts_lit(to_datetime(end)))
    return once(log.filter(cond))


def _avg_sec(ms: str) -> Column:
    s, n = F.sum(ms), F.count(ms)
    return F.when(n > 0, ratio_half_up(s, n * F.lit(1000), 2))


def load_summary(timings: DataFrame, price: float = 3.0) -> DataFrame:
    """Per (tag, size): runs, execution/elapsed seconds, credit rate, credits and cost per load."""
    pn, pd = _fraction(price)
    agg = timings.groupBy("query_tag", "warehouse_size").agg(
        F.count(F.lit(1)).alias("runs"),
        _avg_sec("execution_time").alias("avg_exec_sec"),
        ms_to_sec(F.min("execution_time")).alias("min_exec_sec"),
        ms_to_sec(F.max("execution_time")).alias("max_exec_sec"),
        _avg_sec("total_elapsed_time").alias("avg_elapsed_sec"),
        F.sum("total_elapsed_time").alias("_el"),
        F.count("total_elapsed_time").alias("_eln"),
    )
    rate = credits_per_hour(F.col("warehouse_size"))
    den = F.col("_eln") * F.lit(3_600_000)
    ok = rate.isNotNull() & (F.col("_eln") > 0)
    return agg.select(
        "query_tag", "warehouse_size",
        size_rank(F.col("warehouse_size"), other=5).alias("size_rank"),
        "runs", "avg_exec_sec", "min_exec_sec", "max_exec_sec", "avg_elapsed_sec",
        rate.alias("credits_per_hr"),
        F.when(ok, ratio_half_up(rate * F.col("_el"), den, 4)).alias("avg_credits_per_load"),
        F.when(ok, ratio_half_up(rate * F.col("_el") * F.lit(pn), den * F.lit(pd), 4)).alias("avg_cost_usd"),
    )


def optimal_load_size(timings: DataFrame) -> DataFrame:
    """Per warehouse size with a known rate: time and credits of a load, and both against the next smaller size.

    ``sweet_spot`` marks the fastest size whose loads cost no more credits than those
    of the smallest one.
    """
    rate = credits_per_hour(F.col("warehouse_size"))
    sizes = timings.filter(rate.isNotNull()).groupBy("warehouse_size").agg(
        F.count(F.lit(1)).alias("runs"), (F.avg("total_elapsed_time") / 1000).alias("avg_elapsed_sec")
    ).withColumn("credits_per_load", rate * F.col("avg_elapsed_sec") / 3600)
    # There are as many rows as sizes, so these windows are small.
    rank = size_rank(F.col("warehouse_size"))
    by_size = Window.orderBy(rank)
    affordable = F.col("credits_per_load") <= F.first("credits_per_load").over(by_size)
    compared = sizes.select(
        "*", F.try_divide(F.lag("avg_elapsed_sec").over(by_size), "avg_elapsed_sec").alias("speedup"),
        F.try_divide("credits_per_load", F.lag("credits_per_load").over(by_size)).alias("credit_ratio"),
        F.coalesce(affordable, F.lit(False)).alias("_affordable"),
    )
    best_first = Window.orderBy(F.col("_affordable").desc(), F.col("avg_elapsed_sec").asc_nulls_last(), rank)
    return compared.withColumn(
        "sweet_spot", F.col("_affordable") & (F.row_number().over(best_first) == 1)
    ).drop("_affordable")


def load_detail(timings: DataFrame) -> DataFrame:
    """Every load with its seconds, in size order, then start time, then id."""
    rows = timings.select(
        "query_tag", "warehouse_size",
        ms_to_sec(F.col("total_elapsed_time")).alias("elapsed_sec"),
        ms_to_sec(F.col("execution_time")).alias("exec_sec"),
        ms_to_sec(F.col("compilation_time")).alias("compile_sec"),
        ms_to_sec(F.col("queued_overload_time")).alias("queued_sec"),
        ms_to_sec(F.col("list_external_file_time")).alias("list_files_sec"),
        "rows_inserted", "query_id", "start_time",
        size_rank(F.col("warehouse_size"), other=5).alias("_rank"),
    )
    order = [F.col("_rank").asc(), F.col("start_time").asc_nulls_last(), F.col("query_id").asc()]
    return with_dense_id(rows, order, id_col="row_order").drop("_rank")


def _tag_size_rank(tag: Column) -> Column:
    part = F.split_part(tag, F.lit("_"), F.lit(3))
    ranks = {"XSMALL": 1, "SMALL": 2, "MEDIUM": 3, "LARGE": 4}
    expr = F.lit(None).cast("int")
    for name, r in reversed(list(ranks.items())):
        expr = F.when(part == name, F.lit(r)).otherwise(expr)
    return expr.cast("int")


def attributed_credits(
    attribution: DataFrame, now: _dt.datetime | str, days: int = 7, price: float = 3.0
) -> DataFrame:
    """Per (load tag, warehouse) over the last ``days``: runs, credits and average cost."""
    rows = attribution.filter(
        F.col("query_tag").like(LOAD_TAG) & (F.col("start_time") >= _since(now, days=days))
    )
    agg = rows.groupBy("query_tag", "warehouse_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("credits_attributed_compute").alias("_sum"),
        F.avg("credits_attributed_compute").alias("_avg"),
    )
    return agg.select(
        "query_tag", "warehouse_name",
        _tag_size_rank(F.col("query_tag")).alias("size_rank"),
        "runs",
        F.round("_sum", 6).alias("total_credits"),
        F.round("_avg", 6).alias("avg_credits"),
        F.round(F.col("_avg") * F.lit(float(price)), 4).alias("avg_cost_usd"),
    )


def reconcile_credits(timings: DataFrame, attribution: DataFrame) -> DataFrame:
    """Estimated load credits (rate x elapsed) against attributed compute credits per tag."""
    est = timings.select(
        "query_id", "query_tag",
        (credits_per_hour(F.col("warehouse_size")) * F.col("total_elapsed_time") / F.lit(3_600_000.0)).alias("_est"),
    )
    att = attribution.select("query_id", F.col("credits_attributed_compute").alias("_att"))
    j = est.join(att, "query_id", "left")
    has = F.col("_att").isNotNull()
    agg = j.groupBy("query_tag").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_est").alias("est_credits"),
        F.count(F.when(has, 1)).alias("attributed_runs"),
        F.coalesce(F.sum("_att"), F.lit(0.0)).alias("attributed_credits"),
        F.sum(F.when(has, F.col("_est"))).alias("_est_att"),
    )
    return agg.select(
        "query_tag", "runs", "est_credits", "attributed_runs", "attributed_credits",
        F.when(F.col("attributed_runs") > 0, F.col("attributed_credits") - F.coalesce(F.col("_est_att"), F.lit(0.0))).alias("diff_credits"),
    )


def service_credits_by_type(log: DataFrame, now: _dt.datetime | str, hours: int = 1, k: int = 10) -> DataFrame:
    """Cloud-services credits of the last ``hours`` by query type; the ``k`` largest."""
    rows = once(
        log.filter(
            (F.col("start_time") >= _since(now, hours=hours))
            & (F.col("start_time") < ts_lit(to_datetime(now)))
            & (F.col("credits_used_cloud_services") > 0)
        ),
        "query_type", "credits_used_cloud_services",
    )
    agg = rows.groupBy("query_type").agg(
        F.count(F.lit(1)).alias("num_queries"),
        F.sum("credits_used_cloud_services").alias("_sum"),
    )
    order = [F.col("_sum").desc(), F.col("query_type").asc_nulls_last()]
    top = agg.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "query_type", "num_queries", F.round("_sum", 4).alias("total_cs_credits"),
    )


def _load_rows(log: DataFrame, start: Column, end: Column | None) -> DataFrame:
    cond = (F.col("query_type") == "COPY") & F.col("query_tag").like(LOAD_TAG) & (F.col("start_time") >= start)
    if end is not None:
        cond = cond & (F.col("start_time") < end)
    return once(log.filter(cond))


def top_service_cost_loads(log: DataFrame, now: _dt.datetime | str, hours: int = 1, k: int = 20) -> DataFrame:
    """The ``k`` load-test COPYs of the last ``hours`` with the most cloud-services credits."""
    rows = _load_rows(log, _since(now, hours=hours), ts_lit(to_datetime(now)))
    order = [F.col("credits_used_cloud_services").desc_nulls_last(), F.col("query_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "warehouse_name", "warehouse_size", "query_tag",
        ms_to_sec(F.col("execution_time")).alias("exec_sec"),
        ms_to_sec(F.col("total_elapsed_time")).alias("elapsed_sec"),
        F.round("credits_used_cloud_services", 6).alias("cs_credits"),
        "query_id",
    )


def recent_loads(log: DataFrame, now: _dt.datetime | str, days: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` most recent load-test COPYs of the last ``days``."""
    rows = _load_rows(log, _since(now, days=days), None)
    order = [F.col("start_time").desc(), F.col("query_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "warehouse_name", "warehouse_size", "query_tag", "rows_inserted",
        ms_to_sec(F.col("execution_time")).alias("exec_sec"),
        ms_to_sec(F.col("total_elapsed_time")).alias("elapsed_sec"),
        F.round("credits_used_cloud_services", 6).alias("cs_credits"),
        "start_time", "query_id",
    )


def tag_credit_share(attribution: DataFrame) -> DataFrame:
    """Per day, warehouse and tag: queries, compute credits and their share of the warehouse's day.

    NULL and '' are tags of their own, so that untagged work is charged too.  The
    share is NULL where a warehouse used nothing that day.
    """
    per_tag = attribution.groupBy(F.to_date("start_time").alias("day"), "warehouse_name", "query_tag").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("credits_attributed_compute").alias("credits")
    )
    total = F.sum("credits").over(Window.partitionBy("day", "warehouse_name"))
    return per_tag.withColumn("share", F.when(total != 0, F.col("credits") / total))


# Share of a day's compute credits up to which cloud services are free.
FREE_SERVICE_SHARE = 0.1


def daily_credit_bill(log: DataFrame, attribution: DataFrame, price: float = 3.0) -> DataFrame:
    """Per day: compute and cloud-services credits, the part of the latter that is billed, and the cost.

    A day that only one of the tables has counts with 0 for the other.
    """
    compute = attribution.groupBy(F.to_date("start_time").alias("day")).agg(
        F.sum("credits_attributed_compute").alias("compute")
    )
    service = once(log, "start_time", "credits_used_cloud_services").groupBy(F.to_date("start_time").alias("day")).agg(
        F.sum("credits_used_cloud_services").alias("service")
    )
    days = compute.join(service, "day", "full").select(
        "day", F.coalesce("compute", F.lit(0.0)).alias("compute_credits"), F.coalesce("service", F.lit(0.0)).alias("service_credits")
    )
    billed = F.greatest(F.col("service_credits") - FREE_SERVICE_SHARE * F.col("compute_credits"), F.lit(0.0))
    return days.withColumn("billed_service_credits", billed).withColumn(
        "cost_usd", (F.col("compute_credits") + F.col("billed_service_credits")) * F.lit(price)
    )


def cost_estimate_audit(log: DataFrame, metering: DataFrame) -> DataFrame:
    """Per warehouse and size: credits estimated from elapsed time and listed rates, against the metered ones.

    The measured rate is what an hour of running time really cost, and restates the
    estimate.  A side without rows counts 0, and NULL is a size of its own.
    """
    keys = ["warehouse_name", "warehouse_size"]
    # Both sides are added up first, and as rows of one table NULL keys meet too.
    used = once(log.filter(F.col("warehouse_name").isNotNull()), *keys, "total_elapsed_time").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("statements"), F.sum("total_elapsed_time").alias("elapsed")
    )
    billed = metering.groupBy(*keys).agg(F.sum("running_seconds").alias("running"), F.sum("credits_used").alias("credits"))
    sums = used.unionByName(billed, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("statements", "elapsed", "running", "credits")]
    )
    rate = F.when(F.col("warehouse_size") == "X-Large", 16).otherwise(credits_per_hour(F.col("warehouse_size"))).cast("double")
    rated = sums.select(
        *keys, "statements", (F.col("elapsed") / 3_600_000).alias("elapsed_hours"), rate.alias("listed_rate"),
        (F.col("running") / 3600).alias("running_hours"), F.col("credits").alias("metered_credits"),
    ).withColumn("measured_rate", F.try_divide("metered_credits", "running_hours"))
    return rated.select(
        *keys, "statements", "elapsed_hours", "listed_rate", (F.col("listed_rate") * F.col("elapsed_hours")).alias("estimated_credits"),
        "running_hours", "metered_credits", "measured_rate", (F.col("measured_rate") * F.col("elapsed_hours")).alias("restated_credits"),
    )


def full_cost_chargeback(metering: DataFrame, attribution: DataFrame, price: float = 3.0) -> DataFrame:
    """The whole metered bill per day and warehouse, idle time included, charged to the query tags that used it.

    The credits of one warehouse and hour are split in proportion to the tags'
    attributed credits.  Hours in which nothing is attributed make one row ``unused``
    a day, so all charges add up to the bill.
    """
    hour = F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour")
    credits = F.coalesce(F.sum("credits_attributed_compute"), F.lit(0.0)).alias("attributed")
    tags = attribution.groupBy(hour, "warehouse_name", "query_tag").agg(credits)
    # One row per tag of an hour: a small window, however many statements there were.
    tags = tags.withColumn("all_tags", F.sum("attributed").over(Window.partitionBy("hour", "warehouse_name")))
    bill = metering.groupBy(hour, "warehouse_name").agg(F.sum("credits_used").alias("metered"))
    same = F.col("t.hour").eqNullSafe(F.col("b.hour")) & F.col("t.warehouse_name").eqNullSafe(F.col("b.warehouse_name"))
    split = F.col("metered") * F.col("attributed") / F.col("all_tags")
    charged = tags.alias("t").join(bill.alias("b"), same, "left").select(
        "t.hour", "t.warehouse_name", "query_tag", F.lit(False).alias("unused"), "attributed",
        F.when(F.col("all_tags") > 0, split).alias("charged"),
    )
    unused = bill.alias("b").join(tags.filter("all_tags > 0").alias("t"), same, "left_anti").select(
        "hour", "warehouse_name", F.lit(None).cast("string").alias("query_tag"), F.lit(True).alias("unused"),
        F.lit(0.0).alias("attributed"), F.col("metered").alias("charged"),
    )
    days = charged.unionByName(unused).groupBy(F.to_date("hour").alias("day"), "warehouse_name", "query_tag", "unused").agg(
        F.sum("attributed").alias("attributed_credits"), F.coalesce(F.sum("charged"), F.lit(0.0)).alias("charged_credits")
    )
    return days.withColumn("cost_usd", F.col("charged_credits") * F.lit(float(price)))


def recurring_statement_cost(log: DataFrame, attribution: DataFrame) -> DataFrame:
    """Per statement shape, whatever the literals: runs, users, failures, elapsed time, credits and the last run.

    Statements are counted by a digest of their shape, so long texts are shuffled once
    per shape and task and not once per statement.
    """
    digest = F.coalesce(F.sha2("shape", 256), F.lit("")).alias("digest")
    shaped = log.withColumn("shape", statement_shape(F.col("query_text"))).withColumn("digest", digest)
    credits = attribution.groupBy("query_id").agg(F.sum("credits_attributed_compute").alias("credits"))
    runs = once(shaped, "digest", "user_name", "error_code", "total_elapsed_time", "start_time").join(credits, "query_id", "left")
    sums = runs.groupBy("digest").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("user_name").alias("users"), F.count("error_code").alias("errors"),
        (F.sum("total_elapsed_time") / 1000).alias("elapsed_seconds"), F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits"),
        F.max("start_time").alias("last_run"),
    )
    return shaped.select("digest", "shape").distinct().join(sums, "digest").drop("digest")


def tag_cost_summary(log: DataFrame, now: _dt.datetime | str, hours: int = 4) -> DataFrame:
    """Benchmark-tagged statements strictly within the last ``hours``, per tag and warehouse."""
    rows = once(
        log.filter(
            F.col("query_tag").like(BENCH_TAG)
            & (F.col("start_time") > _since(now, hours=hours))
            & (F.col("start_time") < ts_lit(to_datetime(now)))
        ),
        "query_tag", "warehouse_name", "total_elapsed_time",
    )
    return rows.groupBy("query_tag", "warehouse_name").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.avg(F.col("total_elapsed_time").cast("double")).alias("avg_elapsed_ms"),
    )


def scan_query_history(
    log: DataFrame,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
    warehouse_name: str | None = None,
    limit: int = 10_000,
) -> DataFrame:
    """Log slice by time range and/or warehouse, newest first, at most ``limit`` rows."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("start_time") >= ts_lit(to_datetime(start)))
    if end is not None:
        cond = cond & (F.col("start_time") < ts_lit(to_datetime(end)))
    if warehouse_name is not None:
        cond = cond & (F.col("warehouse_name") == F.lit(warehouse_name))
    rows = log.filter(cond)
    order = [F.col("start_time").desc_nulls_last(), F.col("query_id").desc()]
    # The newest ``limit`` statements are picked on narrow (id, time) rows; only
    # their copies are then read whole and de-duplicated.
    keys = once(rows, "start_time").orderBy(*order).limit(limit).select("query_id")
    keys = F.broadcast(keys) if limit <= BROADCAST_MAX_ROWS else keys
    top = once(rows.join(keys, "query_id", "left_semi"))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *log.columns
    )


def daily_error_rate(log: DataFrame, as_of: _dt.date | str, days: int = 30) -> DataFrame:
    """Per day since ``as_of - days`` (today included): statements, errors, percent (2 dp)."""
    start = _dt.datetime.combine(to_date(as_of) - _dt.timedelta(days=days), _dt.time())
    rows = once(log.filter(F.col("start_time") >= ts_lit(start)), "start_time", "error_code")
    agg = rows.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("error_code").isNotNull(), 1)).alias("errors"),
    )
    return agg.withColumn("error_rate_pct", ratio_half_up(F.col("errors") * F.lit(100), F.col("total"), 2))


def error_rate_anomalies(daily: DataFrame, k: float = 2.0) -> DataFrame:
    """Days whose rate is strictly above mean + k x sample deviation of the series.

    The series has one row per day, so the whole-series window is small.
    """
    w = Window.partitionBy()
    out = daily.select(
        "day", "error_rate_pct",
        (F.avg("error_rate_pct").over(w) + F.lit(float(k)) * F.stddev_samp("error_rate_pct").over(w)).alias("threshold"),
    )
    return out.filter(F.col("error_rate_pct") > F.col("threshold"))


SPIKE_DIMENSIONS = ["error_code", "query_type", "warehouse_name", "user_name"]


def error_spike_causes(log: DataFrame, as_of: _dt.date | str, days: int = 30, k: float = 2.0) -> DataFrame:
    """What failed on days with an anomalous error rate, beside what fails on a usual day.

    One row per such day, dimension (error code, statement type, warehouse, user) and
    value with an error; NULL is a value of its own.  ``usual_errors`` is the mean over
    all other days of the series, those without such an error included.
    """
    daily = cut_lineage(daily_error_rate(log, as_of, days))
    spikes = error_rate_anomalies(daily, k).select("day", F.lit(True).alias("spike"))
    marked = daily.join(spikes, "day", "left").select(
        "day", F.col("errors").alias("day_errors"), F.coalesce("spike", F.lit(False)).alias("spike")
    )
    usual_days = marked.filter("not spike").count()
    start = _dt.datetime.combine(to_date(as_of) - _dt.timedelta(days=days), _dt.time())
    failed = once(
        log.filter((F.col("start_time") >= ts_lit(start)) & F.col("error_code").isNotNull()), "start_time", *SPIKE_DIMENSIONS
    )
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in SPIKE_DIMENSIONS])
    # A day has one row in the series, so the marked days are few.
    counts = (
        failed.select(F.to_date("start_time").alias("day"), F.inline(values))
        .groupBy("day", "dimension", "value").agg(F.count(F.lit(1)).alias("errors"))
        .join(F.broadcast(marked), "day")
    )
    usual = counts.filter("not spike").groupBy(F.col("dimension").alias("_d"), F.col("value").alias("_v")).agg(
        (F.sum("errors") / F.lit(float(usual_days))).alias("usual")
    )
    same = (F.col("dimension") == F.col("_d")) & F.col("value").eqNullSafe(F.col("_v"))
    return counts.filter("spike").join(usual, same, "left").select(
        "day", "dimension", "value", "errors", (F.col("errors") / F.col("day_errors")).alias("error_share"),
        F.coalesce("usual", F.lit(0.0)).alias("usual_errors"),
    )


def _closed_days(as_of: _dt.date | str, days: int) -> list[_dt.date]:
    """The ``days`` days before ``as_of``."""
    return [to_date(as_of) - _dt.timedelta(days=back) for back in range(days, 0, -1)]


def daily_error_totals(log: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """Account-wide totals of each of the given days, rate at 4 dp.

    Neighbouring days make one range of times, so the scan skips what lies between.
    """
    wanted, one = F.lit(False), _dt.timedelta(days=1)
    for first in (day for day in days if day - one not in days):
        end = first + one
        while end in days:
            end += one
        times = [ts_lit(_dt.datetime.combine(day, _dt.time())) for day in (first, end)]
        wanted = wanted | (F.col("start_time") >= times[0]) & (F.col("start_time") < times[1])
    rows = once(log.filter(wanted), "start_time", "error_code")
    agg = rows.groupBy(F.to_date("start_time").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count(F.when(F.col("error_code").isNotNull(), 1)).alias("error_count"),
    )
    return snapshot_rows(agg)


def snapshot_rows(agg: DataFrame) -> DataFrame:
    """Snapshot columns from per-day totals."""
    return agg.select(
        F.lit(ACCOUNT_WIDE).alias("bundle_id"), "snapshot_date", "total_queries", "error_count",
        ratio_half_up(F.col("error_count") * F.lit(100), F.col("total_queries"), 4).alias("error_rate"),
        F.lit(None).cast("double").alias("baseline_error_rate"),
        F.lit(None).cast("double").alias("delta_vs_baseline"),
    )


def snapshot_error_rates(snapshots: DataFrame, log: DataFrame, as_of: _dt.date | str, days: int = 30) -> DataFrame:
    """Insert-only merge: add the snapshots of days not yet stored; stored rows never change.

    The stored table says which of the ``days`` before ``as_of`` are missing, and only
    those are read from the log.
    """
    window = _closed_days(as_of, days)
    stored = snapshots.filter((F.col("bundle_id") == ACCOUNT_WIDE) & F.col("snapshot_date").between(window[0], window[-1]))
    known = {row.snapshot_date for row in stored.select("snapshot_date").distinct().collect()}
    new = daily_error_totals(log, [day for day in window if day not in known])
    return snapshots.select(*new.columns).unionByName(new)


def snapshot_series(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots numbered by bundle, then date."""
    rows = snapshots.select("bundle_id", "snapshot_date", "total_queries", "error_count", "error_rate")
    return with_dense_id(rows, [F.col("bundle_id").asc(), F.col("snapshot_date").asc()], id_col="row_order")


def dense_query_ids(log: DataFrame, start: int = 1) -> DataFrame:
    """Gap-free ids for the distinct statements in (start_time, query_id) order."""
    rows = once(log, "start_time")
    return with_dense_id(
        rows, [F.col("start_time").asc_nulls_last(), F.col("query_id").asc()], id_col="row_id", start=start
    )


def queue_pressure(log: DataFrame) -> DataFrame:
    """Per warehouse, size and hour: statements, queued and elapsed seconds, queued share.

    A high share of elapsed time spent queued for overload shows an hour in
    which the warehouse size was too small for its load.  Statements without a
    warehouse (metadata commands) are left out; a NULL timing counts as a
    statement but adds no seconds.  The share is NULL when nothing elapsed.
    """
    rows = once(
        log.filter(F.col("warehouse_name").isNotNull()),
        "warehouse_name", "warehouse_size", "start_time", "queued_overload_time", "total_elapsed_time",
    )
    g = rows.groupBy(
        "warehouse_name", "warehouse_size", F.date_trunc("hour", F.col("start_time")).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("queued_overload_time").alias("_q"),
        F.sum("total_elapsed_time").alias("_e"),
    )
    return g.select(
        "warehouse_name", "warehouse_size", "hour", "statements",
        ms_to_sec(F.col("_q")).alias("queued_sec"),
        ms_to_sec(F.col("_e")).alias("elapsed_sec"),
        F.when(F.col("_e") > 0, ratio_half_up(F.col("_q") * F.lit(100), F.col("_e"), 2)).alias("queued_pct"),
    )

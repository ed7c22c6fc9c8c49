"""Lookup-benchmark measurement analytics.

Input is the normalised results table (see :func:`normalize_results`): one row
per executed benchmark query.  A *group* is (run_id, warehouse_type,
concurrency_level).  Latency statistics use successful rows only.

Exact percentiles come from :func:`kiln.operators.ordering.exact_quantiles`,
which ranks values with a range-partitioned sort, so a group holding most of
the log is still spread over many tasks.  ``approx_latency_percentiles`` uses
mergeable quantile sketches for logs too large even for one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import epoch_micros, success_flag
from kiln.operators.ordering import exact_quantiles, rank_within_groups
from kiln.sources.tables import BENCHMARK_RESULTS

GROUP = ["run_id", "warehouse_type", "concurrency_level"]
PROBS = (0.50, 0.95, 0.99)
RESULT_COLUMNS = [f.name for f in BENCHMARK_RESULTS.fields]


def normalize_results(raw: DataFrame) -> DataFrame:
    """Uploaded results to the typed 13-column form.

    Column names are lower-cased; ISO-8601 text becomes ``timestamp_ntz``
    (unparsable text is NULL); ``success`` is true only for the lower-cased
    text ``true``, ``1`` or ``yes``.
    """
    df = raw.toDF(*[c.lower() for c in raw.columns])
    out = []
    for field in BENCHMARK_RESULTS.fields:
        c = F.col(field.name)
        if field.name == "success":
            c = success_flag(c.cast("string"))
        elif field.name in ("run_timestamp", "query_start", "query_end"):
            c = c.cast("string").try_cast("timestamp_ntz")
        else:
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def distinct_results(raw: DataFrame) -> DataFrame:
    """Normalised results with exact repeats (re-appended uploads) counted once."""
    return normalize_results(raw.dropDuplicates())


def successes(results: DataFrame) -> DataFrame:
    return results.filter(F.col("success"))


def failures(results: DataFrame) -> DataFrame:
    return results.filter(~F.col("success"))


def filter_results(
    results: DataFrame,
    run_id: str | None = None,
    query_type: str | None = None,
    outcome: str = "all",
) -> DataFrame:
    """Rows of one run (default: the greatest run id in string order)."""
    if run_id is None:
        top = results.agg(F.max("run_id").alias("_run"))  # one row: safe to broadcast
        out = results.join(F.broadcast(top), results["run_id"] == top["_run"], "left_semi")
    else:
        out = results.filter(F.col("run_id") == F.lit(run_id))
    if query_type is not None:
        out = out.filter(F.col("query_type") == F.lit(query_type))
    if outcome == "success":
        out = successes(out)
    elif outcome == "failure":
        out = failures(out)
    elif outcome != "all":
        raise ValueError("outcome must be 'all', 'success' or 'failure'")
    return out


def latency_percentiles(results: DataFrame) -> DataFrame:
    """Per group over successes: count, linear p50/p95/p99, mean, min and max."""
    ok = successes(results)
    stats = ok.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("query_count"),
        F.avg("latency_ms").alias("avg"),
        F.min("latency_ms").alias("min_latency"),
        F.max("latency_ms").alias("max_latency"),
    )
    qs = exact_quantiles(ok, GROUP, "latency_ms", PROBS)
    out = stats.join(qs, GROUP, "left")
    return out.select(*GROUP, "query_count", "p50", "p95", "p99", "avg", "min_latency", "max_latency")


def approx_latency_percentiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per group p50/p95/p99 from quantile sketches (relative rank error 1/accuracy)."""
    ok = successes(results)
    q = F.percentile_approx("latency_ms", list(PROBS), accuracy)
    agg = ok.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("query_count"), q.alias("_q"))
    return agg.select(
        *GROUP, "query_count",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
    )


def latency_rank_summary(results: DataFrame) -> DataFrame:
    """Per (run, warehouse name, level): successes, errors, rank-based p50/p95/p99."""
    keys = ["run_id", "warehouse_name", "concurrency_level"]
    counts = results.groupBy(*keys).agg(
        F.count(F.when(F.col("success"), 1)).alias("successes"),
        F.count(F.when(~F.col("success"), 1)).alias("errors"),
    )
    qs = exact_quantiles(successes(results), keys, "latency_ms", PROBS, method="rank")
    out = counts.filter(F.col("successes") > 0).join(qs, keys, "inner")
    return out.select(*keys, "successes", "errors", "p50", "p95", "p99")


def throughput(results: DataFrame, duration_s: float = 120) -> DataFrame:
    """Per group: successful queries and queries per second over ``duration_s``."""
    agg = successes(results).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("total_queries"))
    return agg.withColumn("qps", F.col("total_queries") / F.lit(float(duration_s)))


def cost_efficiency(results: DataFrame, duration_s: float = 120, price: float = 2.5) -> DataFrame:
    """Per group: latency mean/median/p95/sum and cost per run, query and 1,000 queries.

    One credit per hour of ``duration_s``, as the benchmark assumes.
    """
    ok = successes(results)
    stats = ok.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.sum("latency_ms").alias("total_time_ms"),
    )
    qs = exact_quantiles(ok, GROUP, "latency_ms", (0.50, 0.95), names=("p50_latency_ms", "p95_latency_ms"))
    credits = float(duration_s) / 3600.0
    out = stats.join(qs, GROUP, "left").withColumns(
        {
            "credits_consumed": F.lit(credits),
            "cost_per_run": F.lit(credits * price),
        }
    )
    out = out.withColumn("cost_per_query", F.col("cost_per_run") / F.col("total_queries"))
    out = out.withColumn("cost_per_1000_queries", F.lit(1000.0) * F.col("cost_per_query"))
    out = out.withColumn("qps", F.col("total_queries") / F.lit(float(duration_s)))
    return out.select(
        *GROUP, "total_queries", "avg_latency_ms", "p50_latency_ms", "p95_latency_ms",
        "total_time_ms", "credits_consumed", "cost_per_run", "cost_per_query",
        "cost_per_1000_queries", "qps",
    )


def daily_capacity(efficiency: DataFrame, daily_queries: int = 500_000, price: float = 2.5) -> DataFrame:
    """Hours, credits and cost to serve ``daily_queries`` at each group's measured qps."""
    hours = F.lit(float(daily_queries)) / F.col("qps") / F.lit(3600.0)
    return efficiency.select(
        *GROUP, "qps",
        hours.alias("hours_for_daily_volume"),
        hours.alias("daily_credits"),
        (hours * F.lit(float(price))).alias("daily_cost"),
        (hours > 24).alias("over_capacity"),
    )


def peak_comparison(efficiency: DataFrame) -> DataFrame:
    """At each run's highest level: interactive against standard.

    A run gives a row only when both warehouse types have a group at that level.
    """
    top = efficiency.groupBy("run_id").agg(F.max("concurrency_level").alias("max_concurrency"))
    at = efficiency.join(top, "run_id").filter(F.col("concurrency_level") == F.col("max_concurrency"))
    std = at.filter(F.col("warehouse_type") == "STANDARD").alias("s")
    itv = at.filter(F.col("warehouse_type") == "INTERACTIVE").alias("i")
    j = std.join(itv, ["run_id", "max_concurrency"], "inner")
    return j.select(
        "run_id",
        F.col("max_concurrency").cast("int").alias("max_concurrency"),
        (F.col("i.total_queries") - F.col("s.total_queries")).alias("extra_queries"),
        (F.col("s.cost_per_1000_queries") / F.greatest(F.col("i.cost_per_1000_queries"), F.lit(0.0001))).alias("cost_ratio"),
        (F.col("i.qps") / F.greatest(F.col("s.qps"), F.lit(0.1))).alias("qps_ratio"),
        (F.col("s.p50_latency_ms") / F.greatest(F.col("i.p50_latency_ms"), F.lit(1.0))).alias("p50_speedup"),
        F.col("s.p95_latency_ms").alias("std_p95"),
    )


def percentiles_long(stats: DataFrame) -> DataFrame:
    """p50/p95/p99 columns to one ``(percentile, latency_ms)`` row each."""
    return stats.select(*GROUP, "p50", "p95", "p99").unpivot(
        GROUP, ["p50", "p95", "p99"], "percentile", "latency_ms"
    )


def speedup_by_concurrency(stats: DataFrame) -> DataFrame:
    """Standard and interactive percentiles side by side; standard / max(interactive, 1)."""
    keys = ["run_id", "concurrency_level"]
    std = stats.filter(F.col("warehouse_type") == "STANDARD").alias("s")
    itv = stats.filter(F.col("warehouse_type") == "INTERACTIVE").alias("i")
    j = std.join(itv, keys, "inner")
    cols = []
    for p in ("p50", "p95", "p99"):
        cols += [
            F.col(f"s.{p}").alias(f"{p}_std"),
            F.col(f"i.{p}").alias(f"{p}_int"),
            (F.col(f"s.{p}") / F.greatest(F.col(f"i.{p}"), F.lit(1.0))).alias(f"speedup_{p}"),
        ]
    return j.select(*keys, *cols)


def failure_summary(results: DataFrame) -> DataFrame:
    """Per group: total, failed, succeeded and failure percentage."""
    agg = results.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
        F.count(F.when(F.col("success"), 1)).alias("succeeded"),
    )
    return agg.withColumn("failure_pct", F.col("failed") / F.col("total") * F.lit(100.0))


def failure_totals(results: DataFrame) -> DataFrame:
    """Per run: failed, succeeded, failure % and whether only the interactive side failed."""
    fail = ~F.col("success")
    agg = results.groupBy("run_id").agg(
        F.count(F.when(fail, 1)).alias("failed"),
        F.count(F.when(F.col("success"), 1)).alias("succeeded"),
        F.count(F.when(fail & (F.col("warehouse_type") == "INTERACTIVE"), 1)).alias("_if"),
        F.count(F.when(fail & (F.col("warehouse_type") == "STANDARD"), 1)).alias("_sf"),
    )
    total = F.col("failed") + F.col("succeeded")
    return agg.select(
        "run_id", "failed", "succeeded",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("failed") / total * F.lit(100.0)).alias("failure_pct"),
        ((F.col("_if") > 0) & (F.col("_sf") == 0)).alias("only_interactive_failed"),
    )


def failures_by_query_type(results: DataFrame) -> DataFrame:
    """Failures per (run, warehouse type, query type)."""
    return (
        failures(results)
        .groupBy("run_id", "warehouse_type", "query_type")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def top_errors(results: DataFrame, k: int = 10, width: int = 120) -> DataFrame:
    """Per run, the ``k`` most frequent full error messages; cut for display after counting."""
    counted = (
        failures(results)
        .filter(F.col("error_message").isNotNull())
        .groupBy("run_id", "error_message")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("run_id").orderBy(F.col("count").desc(), F.col("error_message").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "run_id", "rank", "error_message",
        F.substring("error_message", 1, width).alias("error_summary"), "count",
    )


def run_metadata(results: DataFrame) -> DataFrame:
    """Per run: record counts, sorted distinct levels / types, and the mode."""
    agg = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(F.col("success"), 1)).alias("successful"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
        F.sort_array(F.collect_set("concurrency_level")).alias("concurrency_levels"),
        F.sort_array(F.collect_set("warehouse_type")).alias("warehouse_types"),
        F.sort_array(F.collect_set("query_type")).alias("query_types"),
        F.min("benchmark_mode").alias("benchmark_mode"),
    )
    return agg


def benchmark_summary(results: DataFrame, duration_s: float = 120) -> DataFrame:
    """One row per group with any row: failures, successes, percentiles and qps."""
    fails = failure_summary(results)
    qs = exact_quantiles(successes(results), GROUP, "latency_ms", PROBS)
    out = fails.join(qs, GROUP, "left")
    return out.select(
        *GROUP, "total", "failed", "failure_pct",
        F.col("succeeded").alias("successes"), "p50", "p95", "p99",
        (F.col("succeeded") / F.lit(float(duration_s))).alias("qps"),
    )


def measured_cost(results: DataFrame, attribution: DataFrame, duration_s: float = 120, price: float = 2.5) -> DataFrame:
    """Per run, warehouse and level: cost of 1,000 queries by the run's duration and by attributed credits.

    The estimate takes one credit an hour.  The measured cost is the mean over the
    statements attributed so far, as attribution is late and incomplete; warm-up
    statements have tags of their own and don't count.
    """
    keys = ["run_id", "warehouse_name", "concurrency_level"]
    runs = results.groupBy(*keys).agg(F.count_if("success").alias("successes"))
    tagged = attribution.filter(F.col("query_tag").startswith("IT_BENCH_")).groupBy("query_tag").agg(
        F.count(F.lit(1)).alias("n"), F.sum("credits_attributed_compute").alias("credits")
    )
    tag = F.concat_ws("_", F.lit("IT_BENCH"), "warehouse_name", "concurrency_level", "run_id")
    return runs.join(tagged, tag == F.col("query_tag"), "left").select(
        *keys, "successes",
        F.try_divide(F.lit(1000 * duration_s / 3600 * price), "successes").alias("estimated_cost_per_1000"),
        F.coalesce("n", F.lit(0)).alias("attributed_queries"), F.coalesce("credits", F.lit(0.0)).alias("attributed_credits"),
        (F.lit(1000.0 * price) * F.col("credits") / F.col("n")).alias("measured_cost_per_1000"),
    )


def achieved_concurrency(results: DataFrame) -> DataFrame:
    """Per group: the peak and average number of queries in flight, failed ones included.

    A query is in flight from its start up to its end.  Rows without a readable start
    or with an end before it only count as skipped.
    """
    begin, end = (epoch_micros(F.col(c)) for c in ("query_start", "query_end"))
    timed = results.select(*GROUP, begin.alias("begin"), end.alias("end")).withColumn("ok", F.coalesce(F.col("begin") <= F.col("end"), F.lit(False)))
    ok = F.col("ok")
    stats = timed.groupBy(*GROUP).agg(
        F.count_if(ok).alias("queries"), F.count_if(~ok).alias("skipped"),
        (F.sum(F.when(ok, F.col("end") - F.col("begin"))) / F.nullif(F.max(F.when(ok, F.col("end"))) - F.min(F.when(ok, F.col("begin"))), F.lit(0))).alias("avg_in_flight"),
    )
    moves = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    # Starts less ends per moment, then per second: what is in flight when a second begins is
    # added up over seconds, so no task runs through a whole group.
    moments = timed.filter(ok).select(*GROUP, F.inline(moves)).groupBy(*GROUP, "at").agg(F.sum("step").alias("step"))
    moments = moments.withColumn("second", F.floor(F.col("at") / 1_000_000))
    before = Window.partitionBy(*GROUP).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = moments.groupBy(*GROUP, "second").agg(F.sum("step").alias("step")).select(
        *GROUP, "second", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("running")
    )
    inside = Window.partitionBy(*GROUP, "second").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    steps = moments.select(*GROUP, "second", F.sum("step").over(inside).alias("since"))
    keys = [*GROUP, "second"]
    s, m = seconds.alias("s"), steps.alias("m")
    peaks = m.join(s, reduce(Column.__and__, [F.col(f"m.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])).groupBy(
        *[F.col(f"m.{k}") for k in GROUP]
    ).agg(F.max(F.col("running") + F.col("since")).alias("peak"))
    same = reduce(Column.__and__, [F.col(f"a.{k}").eqNullSafe(F.col(f"p.{k}")) for k in GROUP])
    return stats.alias("a").join(peaks.alias("p"), same, "left").select(
        *[f"a.{k}" for k in GROUP], "queries", "skipped", F.coalesce("peak", F.lit(0)).alias("peak_in_flight"), "avg_in_flight"
    )


def distinct_values(
    sources: Sequence[tuple[str, DataFrame, str, bool]],
) -> DataFrame:
    """Sorted distinct non-NULL values per field: ``(field, df, column, descending)``."""
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(field).alias("field"), F.col(column).cast("string").alias("value"), F.lit(descending).alias("_falls"))
        for field, df, column, descending in sources
    ]).filter(F.col("value").isNotNull()).distinct()
    order = [F.when(~F.col("_falls"), F.col("value")).asc(), F.col("value").desc()]
    ranked = rank_within_groups(values, ["field"], order)
    return ranked.select("field", "value", (F.col("_pos") + 1).cast("int").alias("rank"))

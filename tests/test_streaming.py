"""Streams over the query log: restarts add nothing twice; closed days equal the batch totals."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kiln.operators import querylog as qlog
from kiln.sources.tables import read_table
from kiln.streaming import querylog as sq
from tests.compare import rows_of


def _split_log(root: str, folder: str) -> tuple[pa.Table, pa.Table]:
    """Write the first two thirds of the log as the first arrival; return the rest and some re-sent rows."""
    table = pq.read_table(os.path.join(root, "query_history.parquet"))
    cut = table.num_rows * 2 // 3
    first, rest = table.slice(0, cut), table.slice(cut)
    resent = first.slice(0, 50)
    os.makedirs(folder)
    pq.write_table(first, os.path.join(folder, "log-1.parquet"))
    return rest, resent


def test_ingest_restart_adds_nothing_twice(spark, root, tmp_dir):
    src = os.path.join(tmp_dir, "arrivals")
    rest, resent = _split_log(root, src)
    table, quarantine, ck = (os.path.join(tmp_dir, n) for n in ("log", "quarantine", "ck"))
    once = sq.ingest_query_log(spark, sq.read_log_stream(spark, src), table, quarantine, ck)
    n_first = once.count()
    pq.write_table(pa.concat_tables([rest, resent]), os.path.join(src, "log-2.parquet"))
    full = sq.ingest_query_log(spark, sq.read_log_stream(spark, src), table, quarantine, ck)
    again = sq.ingest_query_log(spark, sq.read_log_stream(spark, src), table, quarantine, ck)
    log = read_table(spark, root, "query_history")
    want = log.filter(F.col("query_id").isNotNull() & F.col("start_time").isNotNull()).distinct()
    assert 0 < n_first < full.count()
    assert full.count() == again.count() == want.count()
    assert full.exceptAll(want).isEmpty() and want.exceptAll(full).isEmpty()


def test_stream_closed_days_equal_batch_totals(spark, root, tmp_dir):
    folder = os.path.join(tmp_dir, "arrivals")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(root, "query_history.parquet"))
    pq.write_table(table, os.path.join(folder, "log-1.parquet"))
    out = sq.stream_error_rates(
        spark, sq.read_log_stream(spark, folder), os.path.join(tmp_dir, "daily"), os.path.join(tmp_dir, "ck"), "6 hours"
    )
    got = out.select("snapshot_date", "total_queries", "error_count", "error_rate")
    latest = pc.max(table.column("start_time")).as_py()
    watermark = latest - dt.timedelta(hours=6)
    closed = [watermark.date() - dt.timedelta(days=n) for n in range(1, 401)]
    batch = qlog.daily_error_totals(read_table(spark, root, "query_history"), closed)
    want = batch.select("snapshot_date", "total_queries", "error_count", "error_rate")
    assert got.count() > 0
    assert rows_of(got) == rows_of(want)


def test_only_the_days_of_a_batch_are_read(spark, tmp_dir):
    table = os.path.join(tmp_dir, "days")
    days = spark.range(5).select("id", F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int")).alias(sq.DAY))
    days.write.partitionBy(sq.DAY).parquet(table)
    read = sq._of_days(spark.read.parquet(table), days.filter("id = 2"))
    assert len(read.inputFiles()) and read.count() == 1
    assert "PartitionFilters: [isnotnull" in read._jdf.queryExecution().toString() or "_day" in read._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]

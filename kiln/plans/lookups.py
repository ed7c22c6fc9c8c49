"""A benchmark of interactive lookups: many clients ask plain and clustered tables at the same time."""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from kiln.operators import portfolio as ops
from kiln.plans.portfolio import build_store
from kiln.session import new_work_path
from kiln.sources import files
from kiln.sources.tables import BENCHMARK_RESULTS, read_table


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def timed_lookups(
    layouts: Mapping[str, tuple[str, DataFrame, DataFrame]], requests: Sequence[Row], levels: Sequence[int]
) -> list[tuple]:
    """One benchmark result per layout, level and request.

    ``layouts`` maps a warehouse type to a name and its positions and securities.  At
    each level so many threads share the requests.  Each request runs as a Spark job of
    its own, whose at most 200 rows come back as they would to a client; a failure is
    recorded with its message, and the others go on.
    """
    run, started = uuid.uuid4().hex[:8], _now()

    def ask(kind: str, level: int, thread: int, request: Row) -> tuple:
        name, positions, securities = layouts[kind]
        account, day, asked = request.account_id, request.trade_date, request.query_type
        begin, clock, error = _now(), time.perf_counter(), None
        try:
            if asked == "POINT_LOOKUP":
                ops.point_lookup(positions, securities, account, day).collect()
            else:
                ops.portfolio_agg(positions, securities, account).collect()
        except PySparkException as failure:
            error = str(failure)[:500]
        latency = (time.perf_counter() - clock) * 1000
        end = begin + _dt.timedelta(milliseconds=latency)
        return (run, started, name, kind, level, asked, thread, begin, end, latency, error is None, error, "MIXED")

    def client(kind: str, level: int, thread: int) -> list[tuple]:
        return [ask(kind, level, thread, request) for request in requests[thread::level]]

    results = []
    for kind in layouts:
        for level in levels:
            with ThreadPoolExecutor(level) as clients:
                for answers in clients.map(lambda thread: client(kind, level, thread), range(level)):
                    results += answers
    return results


def lookup_benchmark_run(spark: SparkSession, root: str, levels: Sequence[int] = (1, 2, 4), requests: int = 8) -> DataFrame:
    """Build both layouts of the tables and time the same mixed requests on each at several thread counts.

    The results have the columns of uploaded measurements, so every benchmark report
    reads them: the plain layout counts as STANDARD and the clustered one as INTERACTIVE.
    """
    work = new_work_path(spark, "lookup_benchmark")
    positions = read_table(spark, root, "positions")
    store = build_store(spark, positions, read_table(spark, root, "securities"), work)
    drawn = ops.generate_requests(positions, n=requests)
    asked = drawn.join(ops.assign_query_mix(drawn), "request_id").orderBy("request_id").collect()
    results = timed_lookups(
        {
            "STANDARD": ("plain", store["positions"], store["securities"]),
            "INTERACTIVE": ("clustered", store["positions_clustered"], store["securities_clustered"]),
        },
        asked, levels,
    )
    return files.materialize(spark.createDataFrame(results, BENCHMARK_RESULTS), f"{work}/results")

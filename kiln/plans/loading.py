"""Load-and-sizing jobs: unload a table to a stage, audit it, and load it back.

Every job that writes files uses a fresh folder under the shared work folder
(``spark.checkpoint.dir``), so concurrent runs never collide and nothing is
written to a machine-local path.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import benchmark as bench
from kiln.operators import staging
from kiln.session import new_work_path
from kiln.sources import files
from kiln.sources.tables import BENCHMARK_RESULTS, POSITIONS, read_table
from kiln.streaming.loads import load_new_files as stream_new_files

GIB = 1 << 30


def _unloaded_positions(spark: SparkSession, root: str, max_file_bytes: int = GIB) -> tuple[str, DataFrame]:
    stage = new_work_path(spark, "stage")
    listing = files.unload_csv(read_table(spark, root, "positions"), stage, max_file_bytes)
    return stage, listing


def unload_csv(spark: SparkSession, root: str) -> DataFrame:
    """Unload positions to gzip CSV (1 GiB cap); one row per written file."""
    return _unloaded_positions(spark, root)[1]


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """Positions unloaded to gzip CSV and read back through the declared schema."""
    stage, _ = _unloaded_positions(spark, root)
    staged = files.read_staged(spark, stage, POSITIONS, "csv")
    files.materialize(staged.rejects, f"{stage}_rejects")
    return staged.rows


READ_STAGED_SQL = "SELECT * FROM positions"


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Truncate, then force-load the unloaded positions five times; the target after it."""
    stage, _ = _unloaded_positions(spark, root)
    target = new_work_path(spark, "bulk_target")
    report = files.bulk_load(spark, stage, target, POSITIONS, truncate=True, calls=5, options=files.UNLOADED)
    files.materialize(report, f"{target}_report")
    return spark.read.schema(POSITIONS).parquet(target)


BULK_LOAD_SQL = " UNION ALL ".join(["SELECT * FROM positions"] * 5)


def load_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of a stage, run twice; the second run adds nothing."""
    stage, _ = _unloaded_positions(spark, root)
    target = new_work_path(spark, "incremental_target")
    checkpoint = new_work_path(spark, "incremental_checkpoint")
    stream_new_files(spark, stage, target, checkpoint, POSITIONS)
    return stream_new_files(spark, stage, target, checkpoint, POSITIONS)


LOAD_NEW_FILES_SQL = "SELECT * FROM positions"


def list_stage(spark: SparkSession, root: str) -> DataFrame:
    stage, _ = _unloaded_positions(spark, root)
    return files.list_stage(spark, stage)


def preview_stage(spark: SparkSession, root: str) -> DataFrame:
    stage, _ = _unloaded_positions(spark, root)
    return files.preview_stage(spark, stage, n_cols=3, n=10)


def stage_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_file_stats(read_table(spark, root, "stage_files"))


STAGE_FILE_STATS_SQL = """
SELECT count(*) AS file_count,
       CASE WHEN count(*) > 0 THEN ((sum(size) * 20 + count(*) * 1048576) // (count(*) * 2097152)) / 10.0 END AS avg_mib,
       ((coalesce(sum(size), 0) * 200 + 1073741824) // 2147483648) / 100.0 AS total_gib
FROM stage_files
"""


def stage_sizing_audit(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_sizing_audit(read_table(spark, root, "stage_files"), threads=8, cap_bytes=16 * 1024 * 1024)


STAGE_SIZING_AUDIT_SQL = """
WITH g AS (
  SELECT regexp_extract(name, '^(.*)/[^/]*$', 1) AS folder, count(*) AS files,
         CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
         count(*) FILTER (WHERE size < 100000000) AS below,
         count(*) FILTER (WHERE size >= 100000000 AND size <= 250000000) AS within,
         count(*) FILTER (WHERE size > 250000000) AS above
  FROM stage_files GROUP BY 1)
SELECT folder, files, total_bytes, below, within, above,
       CAST(greatest(8 - files, 0) AS BIGINT) AS idle_threads,
       CAST(CASE WHEN total_bytes = 0 THEN 0 ELSE 8 * ((total_bytes + 134217727) // 134217728) END AS BIGINT) AS expected_files
FROM g
"""


def export_results_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw benchmark results to a plain CSV folder in fixed column order, read back as text."""
    raw = read_table(spark, root, "benchmark_results")
    return files.export_csv(raw, new_work_path(spark, "results_csv"), bench.RESULT_COLUMNS)


EXPORT_RESULTS_CSV_SQL = "SELECT " + ", ".join(
    f"nullif(CAST({c} AS VARCHAR), '') AS {c}" for c in bench.RESULT_COLUMNS
) + " FROM benchmark_results"


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace a fresh table with the securities rows."""
    return files.materialize_table(spark, read_table(spark, root, "securities"), new_work_path(spark, "securities"), "replace")


MATERIALIZE_TABLE_SQL = "SELECT * FROM securities"


def append_results(spark: SparkSession, root: str) -> DataFrame:
    """Create the results table and append the normalised upload to it."""
    batch = bench.normalize_results(read_table(spark, root, "benchmark_results"))
    return files.append_rows(spark, batch, new_work_path(spark, "benchmark_results"), BENCHMARK_RESULTS)


# Compute settings per warehouse size for the sizing run: the number of
# parallel read tasks a load may use (8 file loads per X-Small, doubling).
SIZE_SETTINGS = {
    "XSMALL": {"spark.sql.files.maxPartitionNum": "8"},
    "SMALL": {"spark.sql.files.maxPartitionNum": "16"},
    "MEDIUM": {"spark.sql.files.maxPartitionNum": "32"},
    "LARGE": {"spark.sql.files.maxPartitionNum": "64"},
}

SIZING_SCHEMA = T.StructType(
    [
        T.StructField("query_tag", T.StringType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("files_loaded", T.LongType()),
        T.StructField("target_rows", T.LongType()),
    ]
)


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def sizing_run(
    spark: SparkSession,
    payload: DataFrame,
    schema: T.StructType,
    work: str,
    sizes: dict[str, dict[str, str]] = SIZE_SETTINGS,
    runs: int = 5,
    max_file_bytes: int = GIB,
    spread_rows: int = 1_000_000,
) -> dict[str, DataFrame]:
    """Unload, audit, then per size truncate and force-load ``runs`` times, tagging each load.

    A gzip file loads in one task.  A payload of at least ``spread_rows`` is dealt to two files
    a core, so that no load leaves cores idle for long; a smaller one keeps its own partitions.
    Returns the per-load rows, the stage listing and audit, and the timing log
    (written to ``work/load_log``).
    """
    stage = f"{work}/stage"
    writers = 2 * spark.sparkContext.defaultParallelism if payload.count() >= spread_rows else None
    files.unload_csv(payload, stage, max_file_bytes, writers)
    listing = files.list_stage(spark, stage)
    # Markers and checksums that writers leave aren't load files.
    data = listing.filter(~F.substring_index("path", "/", -1).rlike("^[._]"))
    audit = files.materialize(staging.stage_sizing_audit(data.withColumnRenamed("path", "name")), f"{work}/stage_audit")
    rows, log = [], []
    sc = spark.sparkContext
    for size, conf in sizes.items():
        tag = f"LOAD_TEST_{size}"
        target = f"{work}/target_{size.lower()}"
        sc.addJobTag(tag)
        try:
            with _settings(spark, conf):
                start = time.time()
                report = files.bulk_load(spark, stage, target, schema, truncate=True, calls=runs, options=files.UNLOADED).collect()
        finally:
            sc.removeJobTag(tag)
        for r in report:
            rows.append((tag, r.call, r.rows_loaded, r.files_loaded, r.target_rows))
            log.append((tag, r.call, r.rows_loaded, r.files_loaded, r.target_rows, float(r.seconds), start))
    out = spark.createDataFrame(rows, SIZING_SCHEMA)
    log_df = spark.createDataFrame(
        log, "query_tag string, run int, rows_loaded long, files_loaded long, target_rows long, seconds double, started double"
    )
    files.materialize(log_df, f"{work}/load_log")
    return {"loads": out, "listing": listing, "audit": audit, "log": spark.read.parquet(f"{work}/load_log")}


def load_sizing_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole sizing job over positions: one row per (size tag, run)."""
    payload = read_table(spark, root, "positions")
    return sizing_run(spark, payload, POSITIONS, new_work_path(spark, "load_sizing"))["loads"]


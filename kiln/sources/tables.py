"""Declared schemas of the warehouse-operations tables and a reader for them.

Every table is read with its declared schema instead of an inferred one, so a
drifting file fails fast rather than silently changing types.  Timestamps are
wall-clock values without a time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_B, _DT, _TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SECURITIES = _struct(
    ("security_id", _L), ("cusip", _S), ("security_name", _S),
    ("asset_class", _S), ("sector", _S), ("currency", _S),
)

POSITIONS = _struct(
    ("position_id", _L), ("account_id", _L), ("security_id", _L),
    ("trade_date", _DT), ("quantity", _L), ("market_value", MONEY),
    ("cost_basis", MONEY), ("unrealized_pnl", MONEY),
)

# Benchmark measurements exactly as uploaded: timestamps and the success flag are text.
BENCHMARK_RESULTS_RAW = _struct(
    ("run_id", _S), ("run_timestamp", _S), ("warehouse_name", _S),
    ("warehouse_type", _S), ("concurrency_level", _I), ("query_type", _S),
    ("thread_id", _I), ("query_start", _S), ("query_end", _S),
    ("latency_ms", _D), ("success", _S), ("error_message", _S),
    ("benchmark_mode", _S),
)

# The normalised 13-column results table.
BENCHMARK_RESULTS = _struct(
    ("run_id", _S), ("run_timestamp", _TS), ("warehouse_name", _S),
    ("warehouse_type", _S), ("concurrency_level", _I), ("query_type", _S),
    ("thread_id", _I), ("query_start", _TS), ("query_end", _TS),
    ("latency_ms", _D), ("success", _B), ("error_message", _S),
    ("benchmark_mode", _S),
)

QUERY_HISTORY = _struct(
    ("query_id", _S), ("query_text", _S), ("query_type", _S), ("query_tag", _S),
    ("user_name", _S), ("warehouse_name", _S), ("warehouse_size", _S),
    ("start_time", _TS), ("error_code", _S), ("rows_inserted", _L),
    ("credits_used_cloud_services", _D), ("execution_time", _L),
    ("total_elapsed_time", _L), ("compilation_time", _L),
    ("queued_overload_time", _L), ("list_external_file_time", _L),
)

QUERY_ATTRIBUTION = _struct(
    ("query_id", _S), ("query_tag", _S), ("warehouse_name", _S),
    ("start_time", _TS), ("credits_attributed_compute", _D),
)

WAREHOUSE_METERING = _struct(
    ("metering_id", _L), ("warehouse_name", _S), ("warehouse_size", _S), ("start_time", _TS),
    ("running_seconds", _L), ("credits_used", _D),
)

STAGE_FILES = _struct(("name", _S), ("size", _L), ("md5", _S), ("last_modified", _S))

DOC_PAGES = _struct(("url", _S), ("status", _I), ("body", _S), ("fetched_at", _TS))

REGISTRY = _struct(
    ("bcr_id", _S), ("bundle_id", _S), ("unbundled", _B), ("bundle_status", _S),
    ("category", _S), ("title", _S), ("description", _S), ("impact_default", _S),
    ("dbd", _S), ("ebd", _S), ("ge", _S), ("docs_url", _S), ("fetched_at", _TS),
)

ASSESSMENTS = _struct(
    ("assessment_id", _L), ("bcr_id", _S), ("bundle_id", _S),
    ("nonprod_status", _S), ("prod_status", _S), ("impact_override", _S),
    ("owner", _S), ("notes", _S), ("sign_off_date", _DT), ("case_id", _S),
    ("risk_accepted", _B), ("coe_brief", _S), ("last_updated_by", _S),
    ("last_updated_at", _TS),
)

DETECTION_QUERIES = _struct(
    ("query_id", _L), ("bcr_id", _S), ("detection_sql", _S), ("pattern", _S),
    ("generated_by", _S), ("approved", _B), ("approved_by", _S),
    ("created_at", _TS), ("updated_at", _TS),
)

DETECTION_RESULTS = _struct(
    ("result_id", _L), ("bcr_id", _S), ("run_at", _TS), ("affected_count", _L),
    ("affected_objects", _S), ("signal_summary", _S), ("notes", _S),
    ("detection_sql", _S), ("run_by", _S),
)

REGRESSION_SNAPSHOTS = _struct(
    ("bundle_id", _S), ("snapshot_date", _DT), ("total_queries", _L),
    ("error_count", _L), ("error_rate", _D), ("baseline_error_rate", _D),
    ("delta_vs_baseline", _D),
)

BUNDLE_FEED = _struct(("fetched_at", _TS), ("payload", _S))

SETTINGS = _struct(("setting_key", _S), ("setting_value", _S), ("updated_at", _TS))

ACCOUNTS = _struct(("account_id", _L), ("account_number", _S), ("account_type", _S), ("status", _S))

SCHEMAS: dict[str, T.StructType] = {
    "securities": SECURITIES,
    "positions": POSITIONS,
    "accounts": ACCOUNTS,
    "benchmark_results": BENCHMARK_RESULTS_RAW,
    "query_history": QUERY_HISTORY,
    "query_attribution": QUERY_ATTRIBUTION,
    "warehouse_metering": WAREHOUSE_METERING,
    "stage_files": STAGE_FILES,
    "doc_pages": DOC_PAGES,
    "registry": REGISTRY,
    "assessments": ASSESSMENTS,
    "detection_queries": DETECTION_QUERIES,
    "detection_results": DETECTION_RESULTS,
    "bundle_feed": BUNDLE_FEED,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a warehouse-operations folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)

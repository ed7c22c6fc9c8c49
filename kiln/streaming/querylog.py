"""Streaming jobs over the exported query log.

* :func:`ingest_query_log` - deduplicated, restartable ingest into a log table.
* :func:`stream_error_rates` - daily error totals, each closed day emitted once.
* :func:`stream_detect_all` - running per-rule match counts over the whole stream.

Deduplication that must hold forever (late copies of a statement can arrive at
any time) is done against the stored table inside ``foreachBatch`` rather than
in unbounded streaming state: the table is partitioned by day, and copies of a
statement share its start time, so each micro-batch only reads the day
partitions it touches.  A replayed micro-batch finds its rows already stored
and adds nothing, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.columns import epoch_micros
from kiln.operators.querylog import ACCOUNT_WIDE, snapshot_rows
from kiln.session import cut_lineage
from kiln.sources.files import path_exists
from kiln.sources.tables import QUERY_HISTORY

DAY = "_day"
BATCH = "_batch"


def read_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The query log as a stream of Parquet files in arrival order, with the declared schema."""
    reader = spark.readStream.schema(QUERY_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _existing(spark: SparkSession, table: str, schema) -> DataFrame | None:
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else None


def _of_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the few days that a batch has; the day folders of others aren't read."""
    days = [row[0] for row in batch.select(DAY).distinct().collect()]
    return stored.filter(F.col(DAY).isin(days) if days else F.lit(False))


def ingest_query_log(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
) -> DataFrame:
    """Ingest a log stream into ``table`` with each query_id once; bad rows to ``quarantine``.

    Rows without query_id or start_time cannot be keyed or placed in a day and
    go to the quarantine table, one folder per micro-batch.  Late rows,
    however late, are kept.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        bad = batch.filter(F.col("query_id").isNull() | F.col("start_time").isNull())
        # One folder per micro-batch: a replayed batch whose bad rows were already
        # committed (the folder has its success marker) writes them no second time.
        target = f"{quarantine}/_batch={batch_id}"
        if not path_exists(s, f"{target}/_SUCCESS"):
            bad.write.mode("append").parquet(target)
        good = batch.filter(F.col("query_id").isNotNull() & F.col("start_time").isNotNull())
        good = good.dropDuplicates(["query_id"]).withColumn(DAY, F.to_date("start_time"))
        stored = _existing(s, table, good.schema)
        if stored is not None:
            seen = _of_days(stored, good).select("query_id", DAY)
            good = good.join(seen, ["query_id", DAY], "left_anti")
        good.write.mode("append").partitionBy(DAY).parquet(table)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    full = T.StructType([*QUERY_HISTORY.fields, T.StructField(DAY, T.DateType())])
    return spark.read.schema(full).parquet(table).select(*QUERY_HISTORY.names)


def stream_error_rates(
    spark: SparkSession,
    stream: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "6 hours",
) -> DataFrame:
    """Daily error totals of a log stream; each day is appended once, after it closes.

    A day closes when the watermark (greatest start time seen minus
    ``lateness``) passes its end; rows later than that may be dropped.
    """
    ev = stream.select("query_id", "error_code", F.timestamp_micros(epoch_micros(F.col("start_time"))).alias("_ts")).filter(
        F.col("query_id").isNotNull() & F.col("_ts").isNotNull()
    )
    ev = ev.withWatermark("_ts", lateness).dropDuplicates(["query_id", "_ts"])
    daily = ev.groupBy(F.window("_ts", "1 day").alias("_w")).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count(F.when(F.col("error_code").isNotNull(), 1)).alias("error_count"),
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("_w.start")) / 86400).cast("int"))
    out = snapshot_rows(daily.select(day.alias("snapshot_date"), "total_queries", "error_count")).drop(
        "baseline_error_rate", "delta_vs_baseline"
    )
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.parquet(table).filter(F.col("bundle_id") == ACCOUNT_WIDE)


def latest_result(spark: SparkSession, result_table: str) -> DataFrame:
    """The newest version of a per-batch result table."""
    versions = spark.read.parquet(result_table)
    top = versions.agg(F.max("batch").alias("_top"))  # one row: safe to broadcast
    return versions.join(F.broadcast(top), F.col("batch") == F.col("_top"), "left_semi").drop("batch")

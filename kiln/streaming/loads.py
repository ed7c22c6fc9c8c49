"""Incremental (unforced) loads of a staging folder with Structured Streaming.

The file source records every file it has read in the checkpoint, so a rerun,
or a restart after a stop, reads only files it has not loaded before.  Each
micro-batch writes its rows and its rejects to folders that bear its number.  A
batch that was stopped half-way runs again under the same number and with the
same files, and replaces both, so nothing is lost or loaded twice.
``availableNow`` processes everything present and stops, which makes the stream
a restartable batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kiln.sources.files import (
    CSV_OPTIONS, LINE_OPTION, REJECTS_SCHEMA, path_exists, split_lines, with_file, with_line, write_lines,
)

# Partition column of loaded tables and their rejects: the number of the micro-batch.
BATCH = "load_batch"


def load_new_files(
    spark: SparkSession,
    stage: str,
    table: str,
    checkpoint: str,
    schema: T.StructType,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the rows of every staged file not loaded before to ``table``; return the table.

    Lines that don't fit the schema are kept in ``<table>_rejects`` with their file.
    Files are parsed once; only a batch with such lines is read again for them.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        staged = with_file(reader.schema(with_line(schema)).options(**CSV_OPTIONS, **LINE_OPTION).csv(stage))
    elif fmt == "parquet":
        staged = reader.schema(schema).parquet(stage)
    else:
        raise ValueError(f"unknown staged format {fmt!r}")

    def store(batch: DataFrame, number: int) -> None:
        path, rejects, bad = f"{table}/{BATCH}={number}", f"{table}_rejects/{BATCH}={number}", 0
        if fmt == "csv":
            _, bad = write_lines(batch, schema, path, "overwrite")
        else:
            batch.write.mode("overwrite").parquet(path)
        if bad:
            split_lines(batch, schema).rejects.write.mode("overwrite").parquet(rejects)
        elif number == 0:  # so that the table is there
            batch.sparkSession.createDataFrame([], REJECTS_SCHEMA).write.mode("overwrite").parquet(rejects)

    query = staged.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)

"""File sources and sinks: unloading to CSV, staged loads, listings and tables.

A *stage* is a folder of files.  Unloads write gzip CSV with a header line;
loads read a stage through a declared schema, so a drifting file cannot
change column types, and lines that fail to parse go to a rejects output
instead of failing the load or vanishing.

Tables are Parquet folders.  Parquet has no UPDATE/MERGE, so every change is
written as a new table version; callers read the result back from the path.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of unloads and staged loads: '"' quoting with '"' as escape, and a
# NULL marker distinct from the empty string so both survive a round trip.  Outer
# spaces belong to a text, and naming the line end keeps other ones within texts.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "multiLine": "true", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
GZIP_CSV = {**CSV_OPTIONS, "compression": "gzip", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Unloads write plain decimals.  By default Spark also looks for stray commas in each one, which takes longer than
# reading it; with another English locale it doesn't, but then "+1.00" and "1e3", as others may write, don't fit.
UNLOADED = {"locale": "en-GB"}


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop-compatible file system)."""
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]
)


def list_stage(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path`` (recursively): full path, bytes, modification time.

    Only file metadata is read.  Unlike Spark's file sources this listing keeps
    hidden and marker files (``_SUCCESS``, ``.crc``), because a stage audit
    must see every file a writer left behind.
    """
    import datetime as _dt

    fs, jpath = _jvm_fs(spark, path)
    it = fs.listFiles(jpath, True)
    rows = []
    while it.hasNext():
        st = it.next()
        rows.append(
            (
                st.getPath().toString(),
                int(st.getLen()),
                _dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, tz=_dt.timezone.utc),
            )
        )
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files in a folder, as Spark's file sources see them (contents are not read)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return df.select("path").count()


def _line_bytes(df: DataFrame) -> Column:
    """Bytes of each row's CSV line."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine")}
    return F.octet_length(F.to_csv(F.struct(*[F.col(c) for c in df.columns]), opts))


def unload_csv(df: DataFrame, path: str, max_file_bytes: int = 2**30, writers: int | None = None) -> DataFrame:
    """Overwrite ``path`` with gzip CSV files (header, '"' quoting), capped before compression.

    The cap becomes a row limit per file from the widest line, so no file exceeds
    it.  Lines wider than a thousandth of the cap go to files of their own, so a few
    of them don't shorten all others.  The table's own partitions write in parallel;
    with ``writers`` its rows are first dealt to that many tasks.
    Returns one ``(path, row_count)`` row per written file (read lazily from
    the files).
    """
    spark = df.sparkSession
    header = len(",".join(df.columns).encode("utf-8")) + 1
    limit, size = max_file_bytes // 1000, F.col("size")
    lines = df.select(_line_bytes(df).alias("size"))
    widths = lines.agg(F.max(F.when(size <= limit, size)), F.max(F.when(size > limit, size))).first()
    if writers:
        df = df.repartition(writers)
    wide = _line_bytes(df) > limit
    usual = df.filter(~wide) if widths[1] else df
    for mode, rows, width in (("overwrite", usual, widths[0]), ("append", df.filter(wide), widths[1])):
        if width or mode == "overwrite":
            rows_per_file = max(1, (max_file_bytes - header) // (int(width or 1) + 1))
            rows.write.mode(mode).options(**GZIP_CSV).option("maxRecordsPerFile", rows_per_file).csv(path)
    return file_row_counts(df.sparkSession, path)


# Compressed bytes of a file that loads well: smaller ones cost more in overhead, larger ones load one by one.
LOAD_FILE_BYTES = (100_000_000, 250_000_000)


def _file_sizes(spark: SparkSession, path: str, file_bytes: tuple[int, int]) -> Row:
    """``files``, ``bytes``, ``small`` and ``large`` ones among a stage's data files, whose contents aren't read."""
    size = F.col("length")
    return spark.read.format("binaryFile").load(path).agg(
        F.count(size).alias("files"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"),
        F.count_if(size < file_bytes[0]).alias("small"), F.count_if(size > file_bytes[1]).alias("large"),
    ).first()


def compact_stage(spark: SparkSession, stage: str, merged: str, file_bytes: tuple[int, int] = LOAD_FILE_BYTES) -> DataFrame:
    """Merge the gzip CSV files of ``stage`` into files of ``file_bytes`` in the new folder ``merged``.

    Fields are copied as text, so none is changed, and a line with missing or extra
    fields stops the job.  Rows are dealt out evenly to as many files as the stage's
    size asks for.  Merged files may compress otherwise than small ones, so their
    sizes are looked at, and where they are out of range the rows are dealt anew by
    the size found.  A stage that is too small for two files becomes one.

    Returns ``(folder, files, bytes, data_rows)`` for the old and the new folder.
    """
    fields = spark.read.options(**CSV_OPTIONS).csv(stage).columns
    text = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    rows = spark.read.schema(text).options(**CSV_OPTIONS, mode="FAILFAST").csv(stage)
    before = now = _file_sizes(spark, stage, file_bytes)
    tried: list[int] = []
    while not tried or now.small > 1 or now.large:
        # A tenth below the limit leaves room for files that turn out uneven.
        count = max(1, -(-now.bytes * 10 // (file_bytes[1] * 9)))
        if count in tried:
            raise ValueError(f"{tried} files are all out of the range of {file_bytes} bytes")
        # Only what this call has written itself is written over.
        writer = rows.repartition(count).write.mode("overwrite" if tried else "error")
        writer.options(**GZIP_CSV).csv(merged)
        tried.append(count)
        now = _file_sizes(spark, merged, file_bytes)
    report = [
        (path, sizes.files, sizes.bytes, spark.read.schema(text).options(**CSV_OPTIONS).csv(path).count())
        for path, sizes in ((stage, before), (merged, now))
    ]
    return spark.createDataFrame(report, "folder string, files long, bytes long, data_rows long")


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Data rows per CSV file of a folder (header lines excluded)."""
    lines = spark.read.options(**CSV_OPTIONS).csv(path)
    return lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


@dataclass
class StagedRead:
    """Rows that parsed to the declared schema, and the lines that did not."""

    rows: DataFrame
    rejects: DataFrame


def read_staged(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "csv",
    options: dict[str, str] | None = None,
) -> StagedRead:
    """Read a stage through a named format with a declared schema.

    ``fmt='csv'``: gzip or plain CSV, one header line per file; a line whose
    fields do not parse goes to ``rejects`` with its file path and text.
    ``fmt='parquet'``: Parquet files; rejects is empty.
    """
    if fmt == "parquet":
        rows = spark.read.schema(schema).parquet(path)
        rejects = spark.createDataFrame([], REJECTS_SCHEMA)
        return StagedRead(rows, rejects)
    if fmt != "csv":
        raise ValueError(f"unknown staged format {fmt!r}")
    return split_lines(_read_lines(spark, path, schema, options), schema)


def _read_lines(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Staged CSV files with the file and, where they don't fit ``schema``, the text of each line."""
    lines = spark.read.schema(with_line(schema)).options(**CSV_OPTIONS, **LINE_OPTION, **(options or {})).csv(path)
    return with_file(lines)


# Columns that hold the text of a line which doesn't fit the declared schema, and its file.
LINE, FILE = "_line", "_file"
# Dates are read as casts read them: preferring them only matters where types are inferred, but slows each one down.
LINE_OPTION = {"columnNameOfCorruptRecord": LINE, "mode": "PERMISSIVE", "preferDate": "false"}
REJECTS_SCHEMA = "path string, line string"


def with_line(schema: T.StructType) -> T.StructType:
    """``schema`` with room for the text of lines that don't fit it."""
    return T.StructType([*schema.fields, T.StructField(LINE, T.StringType())])


def with_file(lines: DataFrame) -> DataFrame:
    """Add each line's file."""
    return lines.select("*", F.col("_metadata.file_path").alias(FILE))


def split_lines(lines: DataFrame, schema: T.StructType) -> StagedRead:
    """Tell the lines that fit ``schema`` from those with unreadable, missing or extra fields."""
    # Spark only tries the fields that a query needs, so the test, always true, needs them all.
    tried = F.hash(*schema.names) >= -(2**31)
    return StagedRead(
        lines.filter(F.col(LINE).isNull() & tried).select(*schema.names),
        lines.filter(F.col(LINE).isNotNull() & tried).select(F.col(FILE).alias("path"), F.col(LINE).alias("line")),
    )


def write_lines(lines: DataFrame, schema: T.StructType, table: str, mode: str) -> tuple[int, int]:
    """Write the lines that fit ``schema`` to ``table``; returns how many do and how many don't.

    Both are counted during the write, so the lines are parsed once.  Only if some
    don't fit need they be read again to keep those, and only then with their files.
    """
    seen = Observation()
    counted = lines.drop(FILE).observe(
        seen, F.count(F.when(F.col(LINE).isNull(), 1)).alias("good"), F.count(LINE).alias("bad")
    )
    split_lines(counted.withColumn(FILE, F.lit(None)), schema).rows.write.mode(mode).parquet(table)
    return int(seen.get["good"]), int(seen.get["bad"])


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("call", T.IntegerType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("files_loaded", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def table_rows(spark: SparkSession, table: str) -> int:
    """Row count of a Parquet table folder, 0 when it does not exist."""
    if not path_exists(spark, table):
        return 0
    return spark.read.parquet(table).count()


def bulk_load(
    spark: SparkSession,
    stage: str,
    table: str,
    schema: T.StructType,
    truncate: bool = False,
    calls: int = 1,
    fmt: str = "csv",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Forced load: every call appends every staged file again.

    With ``truncate`` the target is emptied once before the first call, so it
    ends with exactly ``calls`` copies.  Returns one report row per call with
    the rows and files it loaded, the target's rows after it and its seconds.
    Row counts are observed during the write itself, not by re-reading.  Lines that
    don't fit the schema are written to the table ``<table>_rejects``, once, as every
    call meets the same ones; a stage without such lines is parsed once a call.
    ``options`` are for the CSV reader: ``UNLOADED`` reads what ``unload_csv`` wrote sooner.
    """
    if truncate:
        materialize_empty(spark, schema, table)
    files = data_file_count(spark, stage)
    before = table_rows(spark, table)
    report = []
    for call in range(1, calls + 1):
        t0 = time.perf_counter()
        if fmt == "csv":
            lines = _read_lines(spark, stage, schema, options)
            loaded, bad = write_lines(lines, schema, table, "append")
        else:
            seen, bad = Observation(), 0
            read_staged(spark, stage, schema, fmt).rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table)
            loaded = int(seen.get["rows"])
        secs = time.perf_counter() - t0
        if call == 1:
            rejects = split_lines(lines, schema).rejects if bad else spark.createDataFrame([], REJECTS_SCHEMA)
            rejects.write.mode("overwrite").parquet(f"{table}_rejects")
        before += loaded
        report.append((call, loaded, files, before, secs))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def materialize(df: DataFrame, table: str, looked_up: Sequence[str] = ()) -> DataFrame:
    """Create or replace the Parquet table ``table`` with the rows of ``df``; return it.

    Each row group gets a Bloom filter of the columns ``looked_up``, so that a search for
    single values skips most files although they are sorted by other columns.
    """
    blooms = {f"parquet.bloom.filter.enabled#{column}": "true" for column in looked_up}
    df.write.mode("overwrite").options(**blooms, **{"parquet.bloom.filter.adaptive.enabled": "true"}).parquet(table)
    return df.sparkSession.read.parquet(table)


def materialize_empty(spark: SparkSession, schema: T.StructType, table: str) -> DataFrame:
    """Create or replace ``table`` as an empty table with ``schema``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
    return spark.read.schema(schema).parquet(table)


def clone_empty(source: DataFrame, table: str) -> DataFrame:
    """Empty clone of ``source``'s columns and types."""
    return materialize_empty(source.sparkSession, source.schema, table)


def truncate_table(spark: SparkSession, table: str) -> DataFrame:
    """Remove all rows of an existing table, keeping its schema."""
    schema = spark.read.parquet(table).schema
    return materialize_empty(spark, schema, table)


def materialize_table(
    spark: SparkSession, source: DataFrame, table: str, mode: str = "replace"
) -> DataFrame:
    """Replace ``table`` with ``source``, clone its schema empty, or truncate ``table``."""
    if mode == "replace":
        return materialize(source, table)
    if mode == "clone_empty":
        return clone_empty(source, table)
    if mode == "truncate":
        return truncate_table(spark, table)
    raise ValueError("mode must be 'replace', 'clone_empty' or 'truncate'")


# Exports are for any CSV reader: NULL and '' are empty fields, and outer spaces are part of a text.
EXPORT_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Plain CSV (header, fixed column order, NULL as an empty field).

    An input without rows writes nothing and returns an empty frame.  Returns
    the written rows read back as text.
    """
    spark = df.sparkSession
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if df.limit(1).count() == 0:
        return spark.createDataFrame([], text_schema)
    out = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    out.write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)
    return spark.read.schema(text_schema).options(**EXPORT_OPTIONS, multiLine="true").csv(path)


def append_rows(spark: SparkSession, batch: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Append ``batch`` cast to ``schema``; create the table first when missing."""
    if not path_exists(spark, table):
        materialize_empty(spark, schema, table)
    cast = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    cast.write.mode("append").parquet(table)
    return spark.read.schema(schema).parquet(table)


def preview_stage(spark: SparkSession, path: str, n_cols: int = 3, n: int = 10) -> DataFrame:
    """First ``n_cols`` fields of up to ``n`` lines, read without any schema."""
    raw = spark.read.option("quote", '"').option("escape", '"').csv(path)
    cols = raw.columns[:n_cols]
    sel = [F.col(c).alias(f"c{i + 1}") for i, c in enumerate(cols)]
    sel += [F.lit(None).cast("string").alias(f"c{i + 1}") for i in range(len(cols), n_cols)]
    return raw.select(*sel).limit(n)

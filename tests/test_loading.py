"""Unloads, staged reads and loads: SQL statements, exact round trips and file-size caps."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from kiln.plans import loading as jobs
from kiln.sources import files
from kiln.sources.tables import POSITIONS, read_table
from kiln.streaming import loads
from kiln.streaming.loads import load_new_files
from tests.compare import assert_matches

WITH_SQL = [
    "read_staged", "bulk_load", "load_new_files", "stage_file_stats", "stage_sizing_audit",
    "export_results_csv", "materialize_table",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, root, duck, name):
    assert_matches(getattr(jobs, name)(spark, root), duck, getattr(jobs, f"{name.upper()}_SQL"))


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_unload_respects_cap_and_round_trips(spark, root, tmp_dir):
    positions = read_table(spark, root, "positions")
    cap = 256 * 1024
    stage = os.path.join(tmp_dir, "stage")
    listing = files.unload_csv(positions, stage, max_file_bytes=cap)
    parts = [os.path.join(stage, f) for f in os.listdir(stage) if f.endswith(".csv.gz")]
    assert len(parts) > 1
    for p in parts:
        with gzip.open(p, "rb") as fh:
            assert len(fh.read()) <= cap
    assert listing.agg(F.sum("row_count")).first()[0] == positions.count()
    back = files.read_staged(spark, stage, POSITIONS, "csv")
    assert back.rejects.count() == 0
    assert _same_rows(back.rows, positions)


def test_staged_read_sends_bad_lines_to_rejects(spark, tmp_dir):
    stage = os.path.join(tmp_dir, "bad_stage")
    os.makedirs(stage)
    header = ",".join(POSITIONS.names)
    # Made-up lines for the test: one good, one with a text quantity, one with an impossible date.
    lines = [
        header,
        "1,7,3,2026-01-05,10,100.50,90.25,0.00",
        "2,7,3,2026-01-05,ten,100.50,90.25,0.00",
        "3,8,4,2026-13-45,5,1.00,0.80,0.00",
        "4,8,4,2026-01-06,5,\\N,0.80,0.00",
    ]
    with open(os.path.join(stage, "part-0.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    read = files.read_staged(spark, stage, POSITIONS, "csv")
    assert read.rows.count() == 2
    assert read.rejects.count() == 2
    good = {r.position_id: r for r in read.rows.collect()}
    assert str(good[1].market_value) == "100.50" and good[4].market_value is None
    bad = sorted(r.line.split(",")[0] for r in read.rejects.collect())
    assert bad == ["2", "3"]


def test_forced_and_incremental_loads(spark, root, tmp_dir):
    positions = read_table(spark, root, "positions")
    n = positions.count()
    stage = os.path.join(tmp_dir, "stage")
    files.unload_csv(positions, stage, max_file_bytes=256 * 1024)
    target = os.path.join(tmp_dir, "forced")
    report = files.bulk_load(spark, stage, target, POSITIONS, truncate=True, calls=3).orderBy("call").collect()
    assert [r.rows_loaded for r in report] == [n, n, n]
    assert [r.target_rows for r in report] == [n, 2 * n, 3 * n]
    assert spark.read.parquet(target).count() == 3 * n
    again = files.bulk_load(spark, stage, target, POSITIONS, truncate=True, calls=1).first()
    assert again.target_rows == n
    inc, ck = os.path.join(tmp_dir, "inc"), os.path.join(tmp_dir, "inc_ck")
    first = load_new_files(spark, stage, inc, ck, POSITIONS, max_files_per_trigger=2)
    assert first.count() == n
    second = load_new_files(spark, stage, inc, ck, POSITIONS)
    assert _same_rows(second, positions)


def test_lines_that_do_not_fit_reach_the_rejects_of_every_load(spark, tmp_dir):
    stage = os.path.join(tmp_dir, "stage")
    os.makedirs(stage)
    # Made-up lines for the test: good, unreadable, short, long, good.
    good = ["1,7,3,2026-01-05,10,100.50,90.25,0.00", "5,7,3,2026-01-05,10,\\N,90.25,0.00"]
    bad = ["2,7,3,2026-01-05,ten,100.50,90.25,0.00", "3,7,3", "4,7,3,2026-01-05,10,1.00,1.00,0.00,9"]
    with open(os.path.join(stage, "part-0.csv"), "w") as fh:
        fh.write("\n".join([",".join(POSITIONS.names), good[0], *bad, good[1]]) + "\n")
    staged = files.read_staged(spark, stage, POSITIONS)
    assert staged.rows.count() == 2 and {r.line for r in staged.rejects.collect()} == set(bad)
    forced, added, checkpoint = (os.path.join(tmp_dir, name) for name in ("forced", "added", "checkpoint"))
    assert files.bulk_load(spark, stage, forced, POSITIONS, calls=2).agg(F.sum("rows_loaded")).first()[0] == 4
    for _ in range(2):
        assert load_new_files(spark, stage, added, checkpoint, POSITIONS).count() == 2
    for table in (forced, added):
        rejects = spark.read.parquet(f"{table}_rejects").collect()
        assert sorted(r.line for r in rejects) == sorted(bad) and all(r.path.endswith("part-0.csv") for r in rejects)


def test_a_batch_stopped_between_its_two_writes_is_replaced(spark, tmp_dir, monkeypatch):
    stage, table, checkpoint = (os.path.join(tmp_dir, name) for name in ("stage", "table", "checkpoint"))
    os.makedirs(stage)
    # Made-up lines for the test: two good ones and one that is too short.
    for i in range(3):
        with open(os.path.join(stage, f"part-{i}.csv"), "w") as fh:
            fh.write("\n".join([",".join(POSITIONS.names), *[f"{10 * i + k},7,3,2026-01-05,10,1.00,1.00,0.00" for k in range(2)], f"{i},7"]) + "\n")

    def stop(lines, schema):
        raise RuntimeError("stopped")

    def written(*args):
        counts = files.write_lines(*args)
        monkeypatch.setattr(loads, "split_lines", stop)
        return counts

    monkeypatch.setattr(loads, "write_lines", written)
    with pytest.raises(Exception, match="stopped"):
        load_new_files(spark, stage, table, checkpoint, POSITIONS, max_files_per_trigger=2)
    monkeypatch.undo()
    for _ in range(2):
        loaded = load_new_files(spark, stage, table, checkpoint, POSITIONS, max_files_per_trigger=2)
        assert sorted(row.position_id for row in loaded.collect()) == [0, 1, 10, 11, 20, 21]
        assert sorted(row.line for row in spark.read.parquet(f"{table}_rejects").collect()) == ["0,7", "1,7", "2,7"]


def test_a_clean_stage_is_parsed_once_a_call(spark, tmp_dir, monkeypatch):
    reads = []
    monkeypatch.setattr(files, "split_lines", lambda lines, schema, split=files.split_lines: reads.append(1) or split(lines, schema))
    rows = spark.range(50).select("id", F.col("id").cast("string").alias("text"))
    files.unload_csv(rows, os.path.join(tmp_dir, "stage"), max_file_bytes=1 << 20)
    report = files.bulk_load(spark, os.path.join(tmp_dir, "stage"), os.path.join(tmp_dir, "table"), rows.schema, calls=3)
    assert [row.rows_loaded for row in report.collect()] == [50] * 3 and len(reads) == 3
    assert spark.read.parquet(os.path.join(tmp_dir, "table_rejects")).count() == 0


def test_a_sizing_run_spreads_a_payload_of_one_file_over_all_cores(spark, tmp_dir):
    rows = spark.range(1000).select("id", F.col("id").cast("decimal(12,2)").alias("money")).coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    done = jobs.sizing_run(spark, rows, rows.schema, tmp_dir, sizes={"SMALL": {}}, runs=2, spread_rows=1000)
    assert [(row.run, row.rows_loaded, row.target_rows) for row in done["loads"].orderBy("run").collect()] == [(1, 1000, 1000), (2, 1000, 2000)]
    assert {row.files_loaded for row in done["loads"].collect()} == {2 * cores}
    assert _same_rows(spark.read.parquet(os.path.join(tmp_dir, "target_small")), rows.unionByName(rows))


def test_loads_of_an_unload_keep_every_value(spark, tmp_dir):
    numbers = ["0", "-0.000000000000000001", "0.000000000000000001", "99999999999999999999.999999999999999999", "-1234567.5", "1000", None]
    days = ["0001-01-01", "1582-10-15", "1969-12-31", "2024-02-29", "9999-12-31", "2026-01-05", None]
    rows = spark.createDataFrame(list(zip(numbers, days)), "number string, day string").select(
        F.col("number").cast("decimal(38,18)").alias("exact"), F.col("number").cast("double").alias("rough"), F.col("day").cast("date").alias("day"),
        F.col("day").cast("timestamp_ntz").alias("at"), F.col("number").cast("decimal(38,18)").isNull().alias("none"),
    )
    stage, table = os.path.join(tmp_dir, "stage"), os.path.join(tmp_dir, "table")
    files.unload_csv(rows, stage)
    assert files.bulk_load(spark, stage, table, rows.schema, options=files.UNLOADED).first().rows_loaded == len(numbers)
    assert _same_rows(spark.read.parquet(table), rows)


def test_listings_and_previews_show_what_is_there(spark, tmp_dir):
    # Made-up files for the test, a hidden one and one in a folder among them.
    os.makedirs(os.path.join(tmp_dir, "stage", "deep"))
    texts = {"a.csv": "x,y,z\n1,two,\n", ".hidden": "12345", "_SUCCESS": "", "deep/b.csv": "x,y,z\n3,four,5\n"}
    for name, text in texts.items():
        with open(os.path.join(tmp_dir, "stage", name), "w") as fh:
            fh.write(text)
    listed = files.list_stage(spark, os.path.join(tmp_dir, "stage")).collect()
    assert {row.path.split("/stage/")[1]: row.size for row in listed} == {name: len(text) for name, text in texts.items()}
    assert all(row.modified is not None for row in listed)
    lines = [tuple(row) for row in files.preview_stage(spark, os.path.join(tmp_dir, "stage"), n_cols=4).collect()]
    assert lines == [("x", "y", "z", None), ("1", "two", None, None)]
    assert files.preview_stage(spark, os.path.join(tmp_dir, "stage"), n_cols=1, n=1).collect()[0].asDict() == {"c1": "x"}


def test_one_wide_row_adds_one_file(spark, tmp_dir):
    rows = spark.range(20_000).select("id", F.when(F.col("id") == 7, F.repeat(F.lit("x"), 1_000_000)).otherwise("y").alias("text")).coalesce(1)
    stage = os.path.join(tmp_dir, "stage")
    assert files.unload_csv(rows, stage, max_file_bytes=16 << 20).agg(F.sum("row_count")).first()[0] == 20_000
    assert files.data_file_count(spark, stage) == 2


# Made-up texts for the test that CSV files easily change.
ODD_TEXTS = ["a\nb", "a\r\nb", "\r", " x ", "\t", '"', '""', "\\", 'x\\"y', "é€😀", "", None, ",", "NULL", "\0", '"a",b\n"']


def test_compaction_keeps_every_row_and_the_size_range(spark, tmp_dir):
    texts = F.array(*[F.lit(text) for text in ODD_TEXTS])
    rows = spark.range(20_000).select(
        F.get(texts, F.col("id") % len(ODD_TEXTS)).alias("text"), F.sha2(F.col("id").cast("string"), 256).alias("noise"),
        F.timestamp_micros(F.col("id")).cast("timestamp_ntz").alias("at"),
    )
    rows = rows.unionByName(rows.limit(10))
    stage = os.path.join(tmp_dir, "stage")
    rows.repartition(60).write.options(**files.GZIP_CSV).csv(stage)
    for limits, several in (((100_000, 250_000), True), (files.LOAD_FILE_BYTES, False)):
        merged = os.path.join(tmp_dir, f"merged-{several}")
        old, new = files.compact_stage(spark, stage, merged, limits).collect()
        sizes = [os.path.getsize(os.path.join(merged, name)) for name in os.listdir(merged) if name.endswith(".gz")]
        assert (old.files, old.data_rows, new.data_rows, new.files, new.bytes) == (60, 20_010, 20_010, len(sizes), sum(sizes))
        assert (len(sizes) > 1) == several and max(sizes) <= limits[1] and sum(size < limits[0] for size in sizes) <= 1
        assert _same_rows(files.read_staged(spark, merged, rows.schema).rows, rows)

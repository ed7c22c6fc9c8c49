"""Hand-written cases for the page and description rules (no Python UDFs involved)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from kiln.operators import tracker as tr


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_bundle_dates(spark):
    body = ("Introduced in the 9.1 release (January 5-7, 2026). "
            "It is planned to change in March 2026 to Enabled by Default.")
    df = spark.createDataFrame([("b", body), ("c", "<p>nothing</p>")], "bundle_id string, text string")
    rows = {r.bundle_id: r for r in tr.extract_bundle_dates(df).collect()}
    assert (rows["b"].dbd, rows["b"].ebd, rows["b"].ge) == ("January 5-7, 2026", "March 2026", "")
    assert (rows["c"].dbd, rows["c"].ebd, rows["c"].ge) == ("", "", "")


def test_change_rows_and_lost_heading(spark):
    page = ('<tr><td><b>SQL</b></td><td></td></tr>'
            '<tr><td><a href="/en/release-notes/bcr-bundles/2026_01/bcr-12">x</a></td><td>HIGH</td></tr>')
    lost = ('<tr><td><b>SQL</b></td></tr>'
            '<tr><td><a href="/en/release-notes/bcr-bundles/2026_01/bcr-12">x</a></td><td>HIGH</td></tr>')
    md = ('<tr><td>**Data Loading**</td><td></td></tr>'
          '<tr class="r"><td>[](/en/release-notes/bcr-bundles/2026_02/bcr-5)</td>\n<td><span>n/a</span></td></tr>'
          '<tr><td><b>Notes</b></td><td></td></tr>'
          '<tr><td><a href=\'/release-notes/bcr-bundles/2026_02/bcr-7\'>y</a></td><td> medium </td></tr>')
    df = spark.createDataFrame([("2026_01", page), ("X", lost), ("2026_02", md)], "bundle_id string, text string")
    rows = {(r.bundle_id, r.position): r for r in tr.extract_change_rows(df).collect()}
    r = rows[("2026_01", 0)]
    assert (r.bcr_id, r.category, r.title, r.impact) == ("2026_01/bcr-12", "SQL", "BCR-12", "High")
    assert r.url == "https://docs.example.test/en/release-notes/bcr-bundles/2026_01/bcr-12"
    assert rows[("X", 0)].category == "General" and rows[("X", 0)].bcr_id == "X/bcr-12"
    assert rows[("2026_02", 0)].category == "Data Loading" and rows[("2026_02", 0)].impact == "TBD"
    assert rows[("2026_02", 1)].category == "Data Loading" and rows[("2026_02", 1)].impact == "Medium"


def test_deadline_days(spark):
    df = spark.createDataFrame(
        [("a", "March 5, 2026"), ("b", "5/2026"), ("c", "March 2026"), ("d", "2/30/2026"), ("e", " TBD "), ("f", None)],
        "bcr_id string, ebd string",
    )
    out = {r.bcr_id: r for r in tr.deadline_days(df, dt.date(2026, 3, 1)).collect()}
    assert out["a"].days == 4 and out["b"].days == 61 and out["b"].ebd_date == dt.date(2026, 5, 1)
    assert out["c"].days is None and out["d"].days is None and out["e"].band == "unknown"
    assert out["a"].band == "under 30" and out["b"].band == "later"


def test_active_bundles_flags(spark):
    feed = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), '[{"name":"2026_01","isDefault":true},{}]'),
         (dt.datetime(2026, 1, 2), '{"name":"lone"}'), (dt.datetime(2026, 1, 3), None)],
        "fetched_at timestamp_ntz, payload string",
    )
    rows = tr.parse_active_bundles(feed).collect()
    assert [(r.bundle_id, r.status, r.position) for r in rows] == [("2026_01", "Draft", 0)]
    assert [r.bundle_id for r in tr.active_bundles(feed).collect()] == ["2026_01"]

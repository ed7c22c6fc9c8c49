from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from kiln.operators import maintenance as mt
from kiln.operators import tracker as tr
from kiln.plans import tracker as jobs
from kiln.sources.tables import ASSESSMENTS, REGISTRY, read_table
from tests.compare import assert_matches, rows_of

WITH_SQL = [
    "registry_view", "filter_changes", "status_counts", "triage_order", "category_breaks",
    "bundle_impact_counts", "enrichment_candidates", "flag_polluted", "brief_candidates",
    "resolve_documents", "detect_all", "run_detection", "detection_summary", "detection_history",
    "detection_trend", "export_reviews_csv", "affected_objects", "contradicted_signoffs", "bundle_regression",
]

SMOKE = [
    "deadline_days", "extract_sections", "extract_code_examples", "extract_sql_keywords",
    "parse_briefs", "parse_active_bundles", "bundle_progress", "urgent_changes", "attention_summary",
    "historical_bundles", "markdown_synopsis", "html_synopsis", "extract_bundle_dates",
    "extract_change_rows", "parse_diagnostics", "new_changes", "register_changes", "seed_assessments",
    "refresh_bundle_status", "apply_enrichment", "change_enrichment", "record_detections",
    "bundle_exposure", "tracker_sync", "review_backlog", "change_dossier", "exposure_notices",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, root, duck, name):
    assert_matches(getattr(jobs, name)(spark, root), duck, getattr(jobs, f"{name.upper()}_SQL"))


# Jobs with a row for every row of a table, by that table.
ROW_FOR_ROW = {
    "deadline_days": "registry", "extract_sections": "registry", "extract_code_examples": "registry",
    "extract_sql_keywords": "registry", "apply_enrichment": "registry", "change_enrichment": "registry",
    "refresh_bundle_status": "registry", "change_dossier": "registry",
}


@pytest.mark.parametrize("name", SMOKE)
def test_job_bears_odd_rows(spark, odd_root, name):
    out = getattr(jobs, name)(spark, odd_root)
    rows = out.collect()
    assert all(len(row) == len(out.columns) for row in rows)
    if name in ROW_FOR_ROW:
        assert len(rows) >= read_table(spark, odd_root, ROW_FOR_ROW[name]).count()


def test_historical_bundles_are_the_inactive_ones(spark, root):
    active = {r.bundle_id for r in tr.active_bundles(read_table(spark, root, "bundle_feed")).collect()}
    counts = Counter(
        r.bundle_id for r in read_table(spark, root, "registry").collect() if not r.unbundled and r.bundle_id and r.bundle_id not in active
    )
    expected = [(i + 1, bundle, counts[bundle]) for i, bundle in enumerate(sorted(counts, reverse=True))]
    assert sorted(tuple(r) for r in jobs.historical_bundles(spark, root).collect()) == expected and expected


def test_pages_without_changes_are_diagnosed(spark, root):
    parsed = {r.bundle_id for r in jobs.extract_change_rows(spark, root).collect()}
    found = jobs.parse_diagnostics(spark, root).collect()
    assert found and not parsed & {r.bundle_id for r in found}
    assert all(len(r.snippet) <= 400 and ("/bcr-" in r.snippet) >= (r.anchors > 0) for r in found)


def test_exposure_sums_up_the_detections_of_each_bundle(spark, root):
    matches = {r.bcr_id: r.matches for r in jobs.detect_all(spark, root).collect()}
    registry = [r for r in read_table(spark, root, "registry").collect() if not r.unbundled]
    for row in jobs.bundle_exposure(spark, root).collect():
        own = [r.bcr_id for r in registry if r.bundle_id == row.bundle_id]
        hits = [matches[i] for i in own if i in matches]
        assert tuple(row)[1:] == (len(own), len(hits), sum(h > 0 for h in hits), sum(hits))


def test_named_bundles_sync_once(spark, root, tmp_dir):
    """Made-up requests: a page with changes, one that isn't there and a name that can't be one."""
    tables = [read_table(spark, root, name) for name in ("registry", "assessments")]
    pages = read_table(spark, root, "doc_pages")
    known = next(r.bundle_id for r in jobs.extract_change_rows(spark, root).collect())
    requests = spark.createDataFrame([(f" {known} ", "Chosen"), ("1999_01", "Enforced"), ("1999-01", "Enforced")], "name string, status string")
    outcomes = []
    for run in range(2):
        done = jobs.sync_named_bundles(spark, *tables, jobs.initial_settings(spark), requests, pages, jobs.NOW, f"{tmp_dir}/{run}")
        outcomes.append({r.bundle_id: r.outcome for r in done["outcomes"].collect()})
        tables = [done["registry"], done["assessments"]]
    assert outcomes[0]["1999_01"] == "fetch_error" and outcomes[0]["1999-01"] == "invalid_id"
    assert outcomes[1][known] == "none_new"
    bundle = tables[0].filter((tables[0].bundle_id == known) & ~tables[0].unbundled)
    assert {r.bundle_status for r in bundle.collect()} == {"Chosen"}


def test_bundle_progress_and_urgency(spark, root):
    progress = {r.bundle_id: r for r in jobs.bundle_progress(spark, root).collect()}
    feed = read_table(spark, root, "bundle_feed")
    assert set(progress) == {r.bundle_id for r in tr.active_bundles(feed).collect()}
    for r in progress.values():
        assert r.pct == (0 if r.total == 0 else int(r.assessed / r.total * 100))
    assert " 2026_03 " in progress and progress["2026_05"].total == 0


def test_pct_truncates(spark):
    view = spark.createDataFrame(
        [(f"b/{i}", "b", False, "Tested" if i < 29 else "Not Started", "High", "", "March 5, 2026", "", i) for i in range(100)],
        "bcr_id string, bundle_id string, unbundled boolean, nonprod_status string, effective_impact string,"
        " dbd string, ebd string, ge string, row_order long",
    )
    active = spark.createDataFrame([("b", "Enabled"), ("empty", "Draft")], "bundle_id string, status string")
    out = {r.bundle_id: r for r in tr.bundle_progress(view, active, "2026-03-01").collect()}
    assert out["b"].pct == 28 and out["b"].days == 4 and out["b"].ebd == "March 5, 2026"
    assert out["empty"].pct == 0 and out["empty"].total == 0


def test_urgent_window_edges(spark):
    rows = []
    for i, ebd in enumerate(["2026-02-28", "2026-03-01", "2026-03-31", "2026-04-01"]):
        rows.append((f"b{i}/1", f"b{i}", False, "Not Started", "High", "", ebd, "", i))
    view = spark.createDataFrame(
        rows, "bcr_id string, bundle_id string, unbundled boolean, nonprod_status string, effective_impact string,"
        " dbd string, ebd string, ge string, row_order long",
    )
    active = spark.createDataFrame([(f"b{i}", "Enabled") for i in range(4)], "bundle_id string, status string")
    prog = tr.bundle_progress(view, active, "2026-03-01")
    urgent = {r.bcr_id for r in tr.urgent_changes(view, prog).collect()}
    assert urgent == {"b1/1", "b2/1"}
    summary = tr.attention_summary(tr.urgent_changes(view, prog), prog).first()
    assert (summary.kind, summary.urgent_total, summary.urgent_high, summary.min_days) == ("urgent", 2, 2, 0)


def test_register_and_seed_are_idempotent(spark, root):
    registry, pages = read_table(spark, root, "registry"), read_table(spark, root, "doc_pages")
    bundles = tr.sync_bundles(read_table(spark, root, "bundle_feed"))
    docs = tr.bundle_documents(bundles, pages)
    parsed = tr.extract_change_rows(docs)
    new = mt.new_changes(parsed, registry)
    syn = tr.page_synopses(tr.resolve_documents(new.select("url"), pages))
    once = mt.register_changes(registry, new, bundles, syn, jobs.NOW).cache()
    assert once.count() == registry.count() + new.count()
    assert once.select("bcr_id").distinct().count() == once.count()
    again = mt.register_changes(once, mt.new_changes(parsed, once), bundles, syn, jobs.NOW)
    assert again.count() == once.count()
    seeded = mt.seed_assessments(read_table(spark, root, "assessments"), once, "tracker", jobs.NOW).cache()
    assert seeded.select("bcr_id").distinct().count() == seeded.count()
    assert mt.seed_assessments(seeded, once, "tracker", jobs.NOW).count() == seeded.count()
    ids = [r.assessment_id for r in seeded.collect()]
    assert len(set(ids)) == len(ids)


def test_tracker_sync_rerun_adds_nothing(spark, root, tmp_dir):
    first = jobs.run_sync(
        spark, read_table(spark, root, "registry"), read_table(spark, root, "assessments"),
        jobs.initial_settings(spark), tr.sync_bundles(read_table(spark, root, "bundle_feed")),
        read_table(spark, root, "doc_pages"), jobs.NOW, f"{tmp_dir}/a",
    )
    outcomes = {r.bundle_id: r.outcome for r in first["outcomes"].collect()}
    assert "added" in outcomes.values() and outcomes.get("2026_05") == "fetch_error"
    setting = first["settings"].filter("setting_key = 'LAST_REFRESH'").first()
    assert setting.setting_value is not None
    second = jobs.run_sync(
        spark, first["registry"], first["assessments"], first["settings"],
        tr.sync_bundles(read_table(spark, root, "bundle_feed")), read_table(spark, root, "doc_pages"), jobs.NOW, f"{tmp_dir}/b",
    )
    assert "added" not in {r.outcome for r in second["outcomes"].collect()}
    assert second["registry"].count() == first["registry"].count()
    assert second["assessments"].count() == first["assessments"].count()


def test_enrichment_rules(spark):
    reg = spark.createDataFrame(
        [("a", "b1", False, None, None, "old", "d", "TBD", "", "", "", "u", None)], REGISTRY
    )
    fetched = spark.createDataFrame([("a", "T", "")], "bcr_id string, title string, synopsis string")
    kept = mt.apply_enrichment(reg, fetched).registry.first()
    assert (kept.title, kept.description) == ("T", "d")
    forced = mt.apply_enrichment(reg, fetched, force=True).registry.first()
    assert forced.description == ""
    skipped = mt.apply_enrichment(reg, spark.createDataFrame([("a", "", "")], fetched.schema))
    assert skipped.registry.first().title == "old" and skipped.updated.first()[0] == 0
    assert skipped.attempted.first()[0] == 1


def test_upsert_override_rule(spark):
    reg = spark.createDataFrame(
        [("x", "b", False, None, None, "t", None, "High", "", "", "", None, None),
         ("y", "b", False, None, None, "t", None, "High", "", "", "", None, None)], REGISTRY
    )
    old = spark.createDataFrame(
        [(5, "x", "b", "Tested", "Tested", None, "o", "n", None, None, False, '{"A": "1"}', "u", None)], ASSESSMENTS
    )
    edits = spark.createDataFrame(
        [("x", "In Review", "Not Started", "High", "kit", None, None, None, True),
         ("y", "In Review", "Not Started", "Low", "kit", None, None, None, True)],
        "bcr_id string, nonprod_status string, prod_status string, effective_impact string, owner string,"
        " notes string, sign_off_date date, case_id string, risk_accepted boolean",
    )
    out = {r.bcr_id: r for r in mt.upsert_assessments(old, edits, reg, "kit", jobs.NOW).collect()}
    assert out["x"].impact_override is None and out["x"].coe_brief == '{"A": "1"}' and out["x"].notes is None
    assert out["x"].assessment_id == 5 and out["x"].last_updated_by == "kit"
    assert out["y"].impact_override == "Low" and out["y"].assessment_id == 6 and out["y"].bundle_id == "b"


def test_unbundled_ids(spark):
    reg = spark.createDataFrame([], REGISTRY)
    entries = spark.createDataFrame(
        [("New Driver Default", None, "n", "c", "High", ""), ("  ", None, "n", "c", "High", ""),
         ("x", " CS-1 ", "n", "c", "Low", "")],
        "title string, case_id string, notes string, category string, impact string, ge string",
    )
    res = mt.add_unbundled(reg, spark.createDataFrame([], ASSESSMENTS), entries, "u", jobs.NOW)
    assert {r.bcr_id for r in res.registry.collect()} == {"unbundled/new_driver_default", "unbundled/CS-1"}
    assert res.rejected.count() == 1 and res.assessments.count() == 2


def test_record_detections_appends(spark, root):
    out = jobs.record_detections(spark, root)
    old = read_table(spark, root, "detection_results")
    new = out.join(old.select("result_id"), "result_id", "left_anti")
    assert out.count() == old.count() + new.count()
    top = old.agg(F.max("result_id")).first()[0]
    assert all(r.result_id > top and r.notes is None and r.run_by == "kit.vale" for r in new.collect())
    assert rows_of(out.join(old.select("result_id"), "result_id", "left_semi")) == rows_of(old)


@pytest.mark.parametrize("name", ["detection_trend", "detection_history", "registry_view", "category_breaks", "triage_order"])
def test_job_matches_sql_on_odd_rows(spark, odd_root, odd_duck, name):
    assert_matches(getattr(jobs, name)(spark, odd_root), odd_duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_review_backlog_brute_force(spark, root):
    view = jobs.registry_view(spark, root).collect()
    progress = {r.bundle_id: r for r in jobs.bundle_progress(spark, root).collect()}
    want = {}
    for r in view:
        if r.unbundled or (r.nonprod_status or "") in ("Confirmed Safe", "N/A") or r.bundle_id not in progress:
            continue
        k = (r.bundle_id, r.owner)
        c = want.setdefault(k, [0, 0, 0, 0])
        c[0] += 1
        c[1] += r.effective_impact == "High"
        c[2] += r.nonprod_status == "Action Required"
        c[3] += r.nonprod_status in ("Not Started", "")
    got = {(r.bundle_id, r.owner): r for r in jobs.review_backlog(spark, root).collect()}
    assert set(got) == set(want) and want
    for k, c in want.items():
        r = got[k]
        assert [r.open_reviews, r.high_open, r.action_required, r.not_started] == c
        assert (r.ebd, r.days) == (progress[k[0]].ebd, progress[k[0]].days)


def test_dossier_takes_the_latest_of_everything(spark, root):
    tables = {name: read_table(spark, root, name).collect() for name in ("registry", "assessments", "detection_queries", "detection_results")}
    briefs = {r.bcr_id: r.brief for r in jobs.parse_briefs(spark, root).collect()}
    rules = {r.bcr_id: r for r in tables["detection_queries"]}
    dossier = {r.bcr_id: r for r in jobs.change_dossier(spark, root).collect()}
    assert set(dossier) == {r.bcr_id for r in tables["registry"]}
    for bcr_id, row in dossier.items():
        rule, runs = rules.get(bcr_id), [r for r in tables["detection_results"] if r.bcr_id == bcr_id]
        assert (row.detection_sql, row.approved) == ((rule.detection_sql, bool(rule.approved)) if rule else (None, False))
        last = max(runs, key=lambda r: (r.run_at is not None, r.run_at, r.result_id), default=None)
        assert (row.runs, row.last_run_at, row.last_affected_count) == (
            (len(runs), last.run_at, last.affected_count or 0) if last else (0, None, None)
        )
        assert row.brief == briefs.get(bcr_id)
    keys = [*sorted(dossier)[:2], "not there"]
    chosen = tr.change_dossier(*[read_table(spark, root, name) for name in tables], keys=keys)
    assert sorted(r.bcr_id for r in chosen.collect()) == keys[:2]


def test_errors_before_and_after_a_milestone(spark):
    def change(bcr, dbd, ebd=None, unbundled=False, impact="High"):
        known = {"bcr_id": bcr, "bundle_id": "b", "dbd": dbd, "ebd": ebd, "unbundled": unbundled, "impact_default": impact}
        return tuple(known.get(name) for name in REGISTRY.names)

    registry = spark.createDataFrame([
        change("1", " ", "soon"), change("2", "January 5-7, 2026"), change("3", "May 1, 2025", impact="Low"), change("0", "May 2, 2025", unbundled=True),
    ], REGISTRY)
    statements = [("2025-12-06", 2, 400, "E"), ("2026-01-05", 3, 100, "E"), ("2026-02-03", 1, 0, "N"), ("2025-12-05", 9, 9, "E"), ("2026-02-04", 9, 9, "E")]
    log = [
        (f"{day} {i}", dt.datetime.fromisoformat(day), code if i < errors else None)
        for day, errors, total, code in statements for i in range(max(errors, total) - (day == "2026-01-05"))
    ]
    log = spark.createDataFrame(log + log[:5], "query_id string, start_time timestamp_ntz, error_code string")
    found = {r.error_code: tuple(r)[:3] + tuple(r)[4:] for r in tr.bundle_regression(registry, log).collect()}
    key = ("b", "dbd", dt.date(2026, 1, 5))
    assert found == {"E": (*key, 2, 3, 0.5, 3.0, 6.0), "N": (*key, 0, 1, 0.0, 1.0, None)}

"""Change-tracker jobs over a folder holding the tracker tables and fetched pages.

The reporting date is ``AS_OF`` and the sync clock ``NOW``; the bundle pages
live under ``DOCS_BASE``.  Jobs that change a table write the new version to a
fresh folder under the shared work folder and return it read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import strip_ws
from kiln.operators import detection as det
from kiln.operators import maintenance as mt
from kiln.operators import tracker as tr
from kiln.session import new_work_path
from kiln.sources import files
from kiln.sources.tables import read_table

AS_OF = _dt.date(2026, 1, 9)
NOW = _dt.datetime(2026, 1, 10)
SYNC_USER = "tracker"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _view(spark: SparkSession, root: str) -> DataFrame:
    return tr.registry_view(_t(spark, root, "registry"), _t(spark, root, "assessments"))


# SQL prefix: the registry view as ``v``.
_VIEW = """
WITH v AS (
  SELECT r.*, coalesce(a.impact_override, r.impact_default) AS effective_impact,
         coalesce(a.nonprod_status, 'Not Started') AS nonprod_status,
         coalesce(a.prod_status, 'Not Started') AS prod_status,
         a.owner, a.notes, a.sign_off_date, a.case_id,
         coalesce(a.risk_accepted, false) AS risk_accepted, a.impact_override,
         a.last_updated_by, a.last_updated_at,
         row_number() OVER (ORDER BY r.bundle_id DESC NULLS LAST, r.unbundled ASC NULLS LAST,
                            r.impact_default ASC NULLS LAST, r.category ASC NULLS LAST, r.bcr_id) AS row_order
  FROM registry r LEFT JOIN assessments a ON a.bcr_id = r.bcr_id)
"""


def registry_view(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root)


REGISTRY_VIEW_SQL = _VIEW + "SELECT * FROM v"


def filter_changes(spark: SparkSession, root: str) -> DataFrame:
    """The view filtered to category 'Data Loading' and titles matching to_(char|date)."""
    return tr.filter_changes(_view(spark, root), category="Data Loading", search="to_(char|date)")


FILTER_CHANGES_SQL = _VIEW + """
SELECT * FROM v WHERE category = 'Data Loading' AND coalesce(regexp_matches(title, 'to_(char|date)', 'i'), false)
"""


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return tr.status_counts(tr.filter_changes(_view(spark, root), category="Data Loading", search="to_(char|date)"))


STATUS_COUNTS_SQL = _VIEW + """
SELECT count(*) AS total, count(*) FILTER (WHERE nonprod_status = 'Action Required') AS action_required,
       count(*) FILTER (WHERE nonprod_status = 'Not Started') AS not_started
FROM v WHERE category = 'Data Loading' AND coalesce(regexp_matches(title, 'to_(char|date)', 'i'), false)
"""

_TRIAGE = _VIEW + """
, t AS (
  SELECT bcr_id, bundle_id, category, nonprod_status, effective_impact,
         CAST(CASE nonprod_status WHEN 'Action Required' THEN 0 WHEN 'Not Started' THEN 1
              WHEN 'In Review' THEN 2 WHEN 'Tested' THEN 3 WHEN 'Confirmed Safe' THEN 4
              WHEN 'N/A' THEN 5 ELSE 1 END AS INTEGER) AS status_rank,
         CAST(CASE effective_impact WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2
              WHEN 'TBD' THEN 3 ELSE 2 END AS INTEGER) AS impact_rank,
         row_order
  FROM v),
o AS (SELECT *, row_number() OVER (ORDER BY status_rank, impact_rank, row_order) AS triage_order FROM t)
"""


def triage_order(spark: SparkSession, root: str) -> DataFrame:
    out = tr.triage_order(_view(spark, root))
    return out.select("bcr_id", "nonprod_status", "effective_impact", "status_rank", "impact_rank", "triage_order")


TRIAGE_ORDER_SQL = _TRIAGE + """
SELECT bcr_id, nonprod_status, effective_impact, status_rank, impact_rank, triage_order FROM o
"""


def category_breaks(spark: SparkSession, root: str) -> DataFrame:
    return tr.category_breaks(tr.triage_order(_view(spark, root)))


CATEGORY_BREAKS_SQL = _TRIAGE + """
, d AS (SELECT *, CASE WHEN category IS NULL OR trim(category) = '' THEN 'Other' ELSE category END AS display_category FROM o)
SELECT bcr_id, bundle_id, display_category,
       coalesce(lag(display_category) OVER (PARTITION BY bundle_id ORDER BY triage_order) <> display_category, true) AS is_break
FROM d
"""


def bundle_impact_counts(spark: SparkSession, root: str) -> DataFrame:
    return tr.bundle_impact_counts(_t(spark, root, "registry"))


BUNDLE_IMPACT_COUNTS_SQL = """
SELECT bundle_id, bundle_status, count(*) AS total,
       count(*) FILTER (WHERE impact_default = 'High') AS high,
       count(*) FILTER (WHERE impact_default = 'Medium') AS medium,
       count(*) FILTER (WHERE impact_default = 'Low') AS low,
       count(*) FILTER (WHERE description IS NOT NULL AND description <> '') AS with_description
FROM registry WHERE NOT coalesce(unbundled, false)
GROUP BY bundle_id, bundle_status
"""


def enrichment_candidates(spark: SparkSession, root: str) -> DataFrame:
    return tr.enrichment_candidates(_t(spark, root, "registry"), k=50, force=False)


ENRICHMENT_CANDIDATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC NULLS LAST, bcr_id) AS INTEGER) AS rank,
       bcr_id, docs_url, fetched_at
FROM registry
WHERE docs_url IS NOT NULL AND docs_url <> '' AND NOT coalesce(unbundled, false)
  AND (description IS NULL OR description = '' OR coalesce(title LIKE 'BCR-%', false))
QUALIFY rank <= 50
"""

# Navigation-phrase hits in the first 600 characters, as SQL.
_HITS = " + ".join(
    f"CASE WHEN instr(lower(substring(description, 1, 600)), '{p.lower()}') > 0 THEN 1 ELSE 0 END"
    for p in ["All release notes", "release notes", "Behavior change policy", "Current bundles",
              "Client versions", "Monthly release notes", "Native SDK", "Bundle (Disabled"]
)


def flag_polluted(spark: SparkSession, root: str) -> DataFrame:
    return tr.flag_polluted(_t(spark, root, "registry"))


FLAG_POLLUTED_SQL = f"""
SELECT bcr_id, CAST(CASE WHEN description IS NULL OR description = '' THEN 0 ELSE {_HITS} END AS INTEGER) AS hits,
       CASE WHEN description IS NULL OR description = '' THEN false ELSE ({_HITS}) >= 3 END AS polluted
FROM registry
"""


def brief_candidates(spark: SparkSession, root: str) -> DataFrame:
    return tr.brief_candidates(_t(spark, root, "registry"), _t(spark, root, "assessments"))


BRIEF_CANDIDATES_SQL = f"""
SELECT r.bcr_id, r.title, r.category, coalesce(a.impact_override, r.impact_default) AS effective_impact, r.ebd
FROM registry r LEFT JOIN assessments a ON a.bcr_id = r.bcr_id
WHERE r.description IS NOT NULL
  AND NOT (r.description <> '' AND ({_HITS.replace('description', 'r.description')}) >= 3)
  AND r.bcr_id NOT IN (SELECT bcr_id FROM assessments WHERE coe_brief IS NOT NULL)
"""


def deadline_days(spark: SparkSession, root: str) -> DataFrame:
    return tr.deadline_days(_t(spark, root, "registry"), AS_OF)


def extract_sections(spark: SparkSession, root: str) -> DataFrame:
    return tr.extract_sections(_t(spark, root, "registry"))


def extract_code_examples(spark: SparkSession, root: str) -> DataFrame:
    return tr.extract_code_examples(_t(spark, root, "registry"))


def extract_sql_keywords(spark: SparkSession, root: str) -> DataFrame:
    return tr.extract_sql_keywords(_t(spark, root, "registry"))


def change_dossier(spark: SparkSession, root: str) -> DataFrame:
    """Everything saved about each change, for a reviewer who opens it."""
    names = ("registry", "assessments", "detection_queries", "detection_results")
    return tr.change_dossier(*[_t(spark, root, name) for name in names])


def parse_briefs(spark: SparkSession, root: str) -> DataFrame:
    return tr.parse_briefs(_t(spark, root, "assessments"))


def parse_active_bundles(spark: SparkSession, root: str) -> DataFrame:
    return tr.parse_active_bundles(_t(spark, root, "bundle_feed"))


def _active(spark: SparkSession, root: str) -> DataFrame:
    return tr.active_bundles(_t(spark, root, "bundle_feed"))


def _view_and_progress(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The registry view, put in order once, and the bundle progress that is read off it."""
    view = _view(spark, root)
    return view, tr.bundle_progress(view, _active(spark, root), AS_OF)


def bundle_progress(spark: SparkSession, root: str) -> DataFrame:
    return _view_and_progress(spark, root)[1]


def urgent_changes(spark: SparkSession, root: str) -> DataFrame:
    return tr.urgent_changes(*_view_and_progress(spark, root))


def review_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open reviews per active bundle and owner, with the days left to each bundle's default date."""
    return tr.review_backlog(*_view_and_progress(spark, root))


def attention_summary(spark: SparkSession, root: str) -> DataFrame:
    view, progress = _view_and_progress(spark, root)
    return tr.attention_summary(tr.urgent_changes(view, progress), progress)


def historical_bundles(spark: SparkSession, root: str) -> DataFrame:
    return tr.historical_bundles(_t(spark, root, "registry"), _active(spark, root))


def resolve_documents(spark: SparkSession, root: str) -> DataFrame:
    urls = _t(spark, root, "registry").select(F.col("docs_url").alias("url"))
    return tr.resolve_documents(urls, _t(spark, root, "doc_pages"))


RESOLVE_DOCUMENTS_SQL = """
WITH u AS (
  SELECT DISTINCT docs_url AS url, regexp_replace(regexp_replace(docs_url, '/+$', ''), '\\.md$', '') AS base
  FROM registry WHERE docs_url IS NOT NULL),
ok AS (SELECT url, body FROM doc_pages WHERE status = 200)
SELECT u.url, coalesce(m.body, h.body, '') AS text, (m.url IS NOT NULL OR h.url IS NULL) AS is_markdown
FROM u LEFT JOIN ok m ON m.url = u.base || '.md' LEFT JOIN ok h ON h.url = u.base
"""


def markdown_synopsis(spark: SparkSession, root: str) -> DataFrame:
    return tr.markdown_synopsis(_t(spark, root, "doc_pages"))


def html_synopsis(spark: SparkSession, root: str) -> DataFrame:
    return tr.html_synopsis(_t(spark, root, "doc_pages"))


def _sync_docs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    bundles = tr.sync_bundles(_t(spark, root, "bundle_feed"))
    return bundles, tr.bundle_documents(bundles, _t(spark, root, "doc_pages"))


def extract_bundle_dates(spark: SparkSession, root: str) -> DataFrame:
    return tr.extract_bundle_dates(_sync_docs(spark, root)[1])


def extract_change_rows(spark: SparkSession, root: str) -> DataFrame:
    return tr.extract_change_rows(_sync_docs(spark, root)[1])


def parse_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    docs = _sync_docs(spark, root)[1]
    return tr.parse_diagnostics(docs, tr.extract_change_rows(docs))


def new_changes(spark: SparkSession, root: str) -> DataFrame:
    docs = _sync_docs(spark, root)[1]
    return mt.new_changes(tr.extract_change_rows(docs), _t(spark, root, "registry"))


def _change_pages(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    docs = tr.resolve_documents(rows.select("url"), _t(spark, root, "doc_pages"))
    return tr.page_synopses(docs)


def register_changes(spark: SparkSession, root: str) -> DataFrame:
    bundles, docs = _sync_docs(spark, root)
    new = mt.new_changes(tr.extract_change_rows(docs), _t(spark, root, "registry"))
    out = mt.register_changes(_t(spark, root, "registry"), new, bundles, _change_pages(spark, root, new), NOW)
    return files.materialize(out, new_work_path(spark, "registry"))


def seed_assessments(spark: SparkSession, root: str) -> DataFrame:
    out = mt.seed_assessments(_t(spark, root, "assessments"), _t(spark, root, "registry"), SYNC_USER, NOW)
    return files.materialize(out, new_work_path(spark, "assessments"))


def refresh_bundle_status(spark: SparkSession, root: str) -> DataFrame:
    bundles, docs = _sync_docs(spark, root)
    registry = _t(spark, root, "registry")
    parsed = tr.extract_change_rows(docs)
    out = mt.refresh_bundle_status(registry, bundles, parsed, mt.new_changes(parsed, registry))
    return files.materialize(out, new_work_path(spark, "registry"))


def _enrich(spark: SparkSession, registry: DataFrame, pages: DataFrame, force: bool = False) -> mt.Enrichment:
    cands = tr.enrichment_candidates(registry, k=50, force=force)
    docs = tr.resolve_documents(cands.select(F.col("docs_url").alias("url")), pages)
    syn = tr.page_synopses(docs)
    fetched = cands.join(syn, cands["docs_url"] == syn["url"], "left").select(
        "bcr_id", F.coalesce(F.col("title"), F.lit("")).alias("title"), F.coalesce(F.col("synopsis"), F.lit("")).alias("synopsis")
    )
    return mt.apply_enrichment(registry, fetched, force=force)


def apply_enrichment(spark: SparkSession, root: str) -> DataFrame:
    res = _enrich(spark, _t(spark, root, "registry"), _t(spark, root, "doc_pages"))
    work = new_work_path(spark, "enrichment")
    files.materialize(res.attempted.join(F.broadcast(res.updated)), f"{work}/counts")
    return files.materialize(res.registry, f"{work}/registry")


def change_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: candidates, fetch, synopsis and write-back in one job."""
    return apply_enrichment(spark, root)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "query_history")


def detect_all(spark: SparkSession, root: str) -> DataFrame:
    return det.detect_all(_log(spark, root), _t(spark, root, "detection_queries"), days=7, now=NOW)


_WINDOW = """
WITH q AS (SELECT DISTINCT * FROM query_history WHERE start_time >= TIMESTAMP '2026-01-03 00:00:00'),
r AS (SELECT * FROM detection_queries WHERE pattern IS NOT NULL AND trim(pattern) <> ''),
m AS (SELECT r.bcr_id, q.query_id, q.start_time, q.user_name, q.warehouse_name, q.query_text
      FROM q JOIN r ON lower(q.query_text) LIKE lower(r.pattern))
"""

DETECT_ALL_SQL = _WINDOW + """
SELECT r.bcr_id, r.pattern, count(m.query_id) AS matches, (SELECT count(*) FROM q) AS total,
       CASE WHEN (SELECT count(*) FROM q) = 0 THEN 0.0
            ELSE count(m.query_id) / (SELECT count(*) FROM q) * 100.0 END AS blast_pct,
       count(m.query_id) > 0 AS affected
FROM r LEFT JOIN m ON m.bcr_id = r.bcr_id GROUP BY r.bcr_id, r.pattern
"""


def run_detection(spark: SparkSession, root: str) -> DataFrame:
    rules = _t(spark, root, "detection_queries")
    bcr_id = det.smallest_rule_id(rules)
    return det.run_detection(_log(spark, root), rules, bcr_id, days=7, now=NOW)


RUN_DETECTION_SQL = _WINDOW + """
SELECT query_id, start_time, user_name, warehouse_name, query_text FROM m
WHERE bcr_id = (SELECT min(bcr_id) FROM r)
"""


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    return det.detection_summary(_log(spark, root), _t(spark, root, "detection_queries"), days=7, now=NOW, label="Last 7 days")


DETECTION_SUMMARY_SQL = _WINDOW + """
, e AS (SELECT bcr_id, substring(query_text, 1, 200) AS t,
               row_number() OVER (PARTITION BY bcr_id ORDER BY start_time DESC NULLS LAST, query_id) AS k
        FROM m),
x AS (SELECT bcr_id, string_agg(t, ' /// ' ORDER BY k) AS ex FROM e WHERE k <= 3 GROUP BY bcr_id),
c AS (SELECT bcr_id, count(*) AS n FROM m GROUP BY bcr_id)
SELECT r.bcr_id, coalesce(c.n, 0) AS affected_count, coalesce(c.n, 0) > 0 AS affected,
       substring(CAST(coalesce(c.n, 0) AS VARCHAR) || ' rows matched in Last 7 days'
                 || CASE WHEN x.ex IS NOT NULL THEN ' | Examples: ' || x.ex ELSE '' END, 1, 2000) AS signal_summary
FROM r LEFT JOIN c ON c.bcr_id = r.bcr_id LEFT JOIN x ON x.bcr_id = r.bcr_id
"""


def record_detections(spark: SparkSession, root: str) -> DataFrame:
    rules = _t(spark, root, "detection_queries")
    summaries = det.detection_summary(_log(spark, root), rules, days=7, now=NOW)
    out = det.record_detections(_t(spark, root, "detection_results"), summaries, rules, "kit.vale", NOW, note="  ")
    return files.materialize(out, new_work_path(spark, "detection_results"))


def detection_history(spark: SparkSession, root: str) -> DataFrame:
    return det.detection_history(_t(spark, root, "detection_results"), k=20)


DETECTION_HISTORY_SQL = """
SELECT bcr_id, CAST(rank AS INTEGER) AS rank, result_id, run_at, coalesce(affected_count, 0) AS affected_count,
       coalesce(affected_count, 0) > 0 AS affected, notes, signal_summary, detection_sql, run_by
FROM (SELECT *, row_number() OVER (PARTITION BY bcr_id ORDER BY run_at DESC NULLS LAST, result_id DESC) AS rank
      FROM detection_results)
WHERE rank <= 20
"""


def detection_trend(spark: SparkSession, root: str) -> DataFrame:
    return det.detection_trend(_t(spark, root, "detection_results"))


DETECTION_TREND_SQL = """
WITH r AS (SELECT bcr_id, result_id, run_at, coalesce(affected_count, 0) AS affected_count,
                  row_number() OVER (PARTITION BY bcr_id ORDER BY run_at NULLS LAST, result_id NULLS LAST) AS run_number
           FROM detection_results)
SELECT bcr_id, run_number, result_id, run_at, affected_count,
       lag(affected_count) OVER (PARTITION BY bcr_id ORDER BY run_number) AS previous_count,
       affected_count - lag(affected_count) OVER (PARTITION BY bcr_id ORDER BY run_number) AS count_change
FROM r
"""


def bundle_exposure(spark: SparkSession, root: str) -> DataFrame:
    detections = det.detect_all(_log(spark, root), _t(spark, root, "detection_queries"), days=7, now=NOW)
    return det.bundle_exposure(_active(spark, root), _t(spark, root, "registry"), detections)


def affected_objects(spark: SparkSession, root: str) -> DataFrame:
    """Which tables to look at for each announced change."""
    return det.affected_objects(_log(spark, root), _t(spark, root, "detection_queries"), days=7, now=NOW)


AFFECTED_OBJECTS_SQL = _WINDOW + r"""
, u AS (SELECT DISTINCT bcr_id, query_id, start_time, user_name, query_text FROM m),
o AS (SELECT * EXCLUDE query_text,
             list_filter(regexp_extract_all(query_text, '(?i)\b(?:from|join)\s+[\p{L}\p{Nd}_$.]+\(?'), lambda x: NOT ends_with(x, '('))
             || regexp_extract_all(query_text, '(?i)\b(?:into|update)\s+[\p{L}\p{Nd}_$.]+') AS used,
             list_transform(regexp_extract_all(query_text, '(?i)([\p{L}\p{Nd}_$.]+)\s+as\s*\(', 1), lambda x: upper(x)) AS defined FROM u),
n AS (SELECT DISTINCT * FROM (SELECT bcr_id, query_id, start_time, user_name, defined,
                                     upper(regexp_extract(unnest(used), '\s([^\s]+)$', 1)) AS object_name FROM o)
      WHERE NOT list_contains(defined, object_name))
SELECT bcr_id, object_name, count(*) AS statements, count(DISTINCT user_name) AS users, max(start_time) AS last_run
FROM n GROUP BY ALL
"""


def contradicted_signoffs(spark: SparkSession, root: str) -> DataFrame:
    """Reviews to open again, as the log speaks against them."""
    registry, assessments = _t(spark, root, "registry"), _t(spark, root, "assessments")
    return det.contradicted_signoffs(assessments, registry, _log(spark, root), _t(spark, root, "detection_queries"), days=7, now=NOW)


CONTRADICTED_SIGNOFFS_SQL = _WINDOW + """
, u AS (SELECT DISTINCT bcr_id, query_id, start_time, user_name FROM m),
c AS (SELECT bcr_id, count(*) AS matches, count(DISTINCT user_name) AS users, max(start_time) AS last_match FROM u GROUP BY ALL),
t AS (SELECT bcr_id, min(title) AS title FROM registry GROUP BY ALL)
SELECT assessment_id, a.bcr_id, title, owner, nonprod_status, prod_status, sign_off_date, coalesce(risk_accepted, false) AS risk_accepted,
       matches, users, last_match
FROM assessments a JOIN c ON a.bcr_id = c.bcr_id LEFT JOIN t ON a.bcr_id = t.bcr_id
WHERE nonprod_status IN ('Confirmed Safe', 'N/A') OR prod_status IN ('Confirmed Safe', 'N/A')
"""


def bundle_regression(spark: SparkSession, root: str) -> DataFrame:
    """Errors that became more or less frequent when a bundle was enabled."""
    return tr.bundle_regression(_t(spark, root, "registry"), _log(spark, root))


BUNDLE_REGRESSION_SQL = _VIEW + r"""
, f AS (SELECT bundle_id, unnest(['dbd', 'ebd', 'ge']) AS milestone, unnest([
            first(dbd ORDER BY row_order) FILTER (trim(dbd) <> ''), first(ebd ORDER BY row_order) FILTER (trim(ebd) <> ''),
            first(ge ORDER BY row_order) FILTER (trim(ge) <> '')]) AS text
        FROM v WHERE unbundled IS NOT TRUE GROUP BY bundle_id),
d AS (SELECT bundle_id, milestone, CAST(try_strptime(regexp_replace(trim(text), '^([A-Za-z]+ \d+)-\d+,', '\1,'),
            ['%B %d, %Y', '%B %d %Y', '%b %d, %Y', '%b %d %Y', '%m/%Y', '%m/%d/%Y', '%Y-%m-%d']) AS DATE) AS day FROM f),
q AS (SELECT DISTINCT query_id, CAST(start_time AS DATE) AS on_day, error_code FROM query_history),
j AS (SELECT bundle_id, milestone, day, error_code, on_day < day AS early FROM d JOIN q ON on_day >= day - 30 AND on_day < day + 30),
t AS (SELECT bundle_id, milestone, day, count(*) FILTER (early) AS b, count(*) FILTER (NOT early) AS a FROM j GROUP BY ALL),
e AS (SELECT bundle_id, milestone, error_code, count(*) FILTER (early) AS eb, count(*) FILTER (NOT early) AS ea
      FROM j WHERE error_code IS NOT NULL GROUP BY ALL)
SELECT bundle_id, milestone, day AS milestone_date, error_code, eb AS errors_before, ea AS errors_after,
       100.0::DOUBLE * eb / b AS rate_before, 100.0::DOUBLE * ea / a AS rate_after, (100.0::DOUBLE * ea / a) / nullif(100.0::DOUBLE * eb / b, 0) AS growth
FROM e JOIN t USING (bundle_id, milestone) WHERE a > 0 AND b > 0
"""


def exposure_notices(spark: SparkSession, root: str) -> DataFrame:
    """Whom to tell about announced changes, and how soon they must act."""
    return det.exposure_notices(
        _log(spark, root), _t(spark, root, "detection_queries"), _t(spark, root, "registry"), bundle_progress(spark, root), days=7, now=NOW
    )


SETTINGS_KEY = "LAST_REFRESH"


def run_sync(
    spark: SparkSession,
    registry: DataFrame,
    assessments: DataFrame,
    settings: DataFrame,
    bundles: DataFrame,
    pages: DataFrame,
    now: _dt.datetime,
    out_dir: str,
    enrich: bool = True,
) -> dict[str, DataFrame]:
    """The whole sync over all ``bundles(bundle_id, status, position)`` at once; new tables go under ``out_dir``.

    Returns the outcome per bundle and the written tables (registry,
    assessments, settings, diagnostics), each read back from ``out_dir``.
    """
    from kiln.functions.columns import ts_lit

    bundles = files.materialize(bundles, f"{out_dir}/bundles")
    # Pages are resolved and parsed once; every later step reads the stored rows.
    docs = files.materialize(tr.bundle_documents(bundles, pages), f"{out_dir}/bundle_pages")
    parsed = files.materialize(tr.extract_change_rows(docs), f"{out_dir}/parsed")
    new = mt.new_changes(parsed, registry)
    counts = docs.select("bundle_id", "text").join(
        parsed.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("parsed")), "bundle_id", "left"
    ).join(new.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("added")), "bundle_id", "left")
    p = F.coalesce(F.col("parsed"), F.lit(0)).cast("int")
    a = F.coalesce(F.col("added"), F.lit(0)).cast("int")
    outcome = F.when(F.col("text") == "", "fetch_error").when(p == 0, "zero_parsed").when(a == 0, "none_new").otherwise("added")
    outcomes = bundles.select("bundle_id", "status").join(counts, "bundle_id", "left").select(
        "bundle_id", "status",
        F.when(F.col("text") == "", F.lit(0)).otherwise(p).alias("parsed"),
        F.when((F.col("text") == "") | (p == 0), F.lit(0)).otherwise(a).alias("added"),
        outcome.alias("outcome"),
    )
    outcomes = files.materialize(outcomes, f"{out_dir}/outcomes")
    files.materialize(tr.parse_diagnostics(docs, parsed), f"{out_dir}/diagnostics")
    change_pages = tr.page_synopses(tr.resolve_documents(new.select("url"), pages))
    registered = files.materialize(mt.register_changes(registry, new, bundles, change_pages, now), f"{out_dir}/registry_1")
    files.materialize(mt.seed_assessments(assessments, registered, SYNC_USER, now), f"{out_dir}/assessments")
    refreshed = mt.refresh_bundle_status(registered, bundles, parsed, new)
    refreshed = files.materialize(refreshed, f"{out_dir}/registry_2")
    # The registry is complete without the backfill, so a failure there is recorded and the sync goes on.
    error = None
    try:
        final = refreshed
        if enrich:
            enriched = _enrich(spark, refreshed, pages)
            files.materialize(enriched.attempted.join(F.broadcast(enriched.updated)), f"{out_dir}/enrichment_counts")
            final = enriched.registry
        files.materialize(final, f"{out_dir}/registry")
    except PySparkException as failure:
        error = str(failure)
        files.materialize(refreshed, f"{out_dir}/registry")
    files.materialize(spark.createDataFrame([(error,)], "error string"), f"{out_dir}/enrichment_error")
    any_added = outcomes.filter(F.col("outcome") == "added").limit(1).count() > 0
    if any_added:
        settings = settings.filter(F.col("setting_key") != SETTINGS_KEY).unionByName(
            spark.createDataFrame([(SETTINGS_KEY, now.isoformat(sep=" "))], "setting_key string, setting_value string")
            .withColumn("updated_at", ts_lit(now))
        )
    files.materialize(settings, f"{out_dir}/settings")
    return {
        "outcomes": outcomes,
        "registry": spark.read.parquet(f"{out_dir}/registry"),
        "assessments": spark.read.parquet(f"{out_dir}/assessments"),
        "settings": spark.read.parquet(f"{out_dir}/settings"),
        "diagnostics": spark.read.parquet(f"{out_dir}/diagnostics"),
    }


def initial_settings(spark: SparkSession) -> DataFrame:
    """The settings table as first created: LAST_REFRESH unset."""
    from kiln.sources.tables import SETTINGS

    return spark.createDataFrame([(SETTINGS_KEY, None, NOW)], SETTINGS)


def sync_named_bundles(
    spark: SparkSession,
    registry: DataFrame,
    assessments: DataFrame,
    settings: DataFrame,
    requests: DataFrame,
    pages: DataFrame,
    now: _dt.datetime,
    out_dir: str,
) -> dict[str, DataFrame]:
    """Sync the bundles of ``requests(name, status)``, active or not, as :func:`run_sync` does.

    Names are trimmed; those that aren't like ``2026_01`` get the outcome ``invalid_id``
    and change nothing.  Registry rows take the requested status.  Descriptions aren't
    fetched; the next regular sync does that.
    """
    named = requests.select(strip_ws(F.col("name")).alias("bundle_id"), "status", F.lit(0).alias("position"))
    valid = F.coalesce(F.col("bundle_id").rlike(r"^\d{4}_\d{2}$"), F.lit(False))
    done = run_sync(spark, registry, assessments, settings, named.filter(valid), pages, now, out_dir, enrich=False)
    none = F.lit(0).cast("int")
    refused = named.filter(~valid).select(
        "bundle_id", "status", none.alias("parsed"), none.alias("added"), F.lit("invalid_id").alias("outcome")
    )
    return {**done, "outcomes": done["outcomes"].unionByName(refused)}


REVIEW_COLUMNS = [
    "bcr_id", "bundle_id", "category", "title", "effective_impact", "nonprod_status", "prod_status", "owner", "notes",
    "sign_off_date", "case_id", "risk_accepted",
]


def export_reviews_csv(spark: SparkSession, root: str) -> DataFrame:
    """All changes with their reviews as CSV for work outside the tracker, read back."""
    view = _view(spark, root).withColumn("risk_accepted", F.initcap(F.col("risk_accepted").cast("string")))
    written = files.export_csv(view, new_work_path(spark, "reviews_csv"), REVIEW_COLUMNS)
    return written.withColumns({
        "sign_off_date": F.col("sign_off_date").cast("date"), "risk_accepted": F.col("risk_accepted").cast("boolean")
    })


EXPORT_REVIEWS_CSV_SQL = "SELECT " + ", ".join(
    c if c in ("sign_off_date", "risk_accepted") else f"nullif({c}, '') AS {c}" for c in REVIEW_COLUMNS
) + f" FROM ({REGISTRY_VIEW_SQL})"


def tracker_sync(spark: SparkSession, root: str) -> DataFrame:
    """One sync run from the stored tables; returns one outcome row per active bundle."""
    res = run_sync(
        spark, _t(spark, root, "registry"), _t(spark, root, "assessments"), initial_settings(spark),
        tr.sync_bundles(_t(spark, root, "bundle_feed")), _t(spark, root, "doc_pages"), NOW, new_work_path(spark, "tracker_sync"),
    )
    return res["outcomes"]


def _brief_input(spark: SparkSession, root: str) -> DataFrame:
    registry = _t(spark, root, "registry")
    cands = tr.brief_candidates(registry, _t(spark, root, "assessments"))
    return cands.join(registry.select("bcr_id", "description"), "bcr_id", "left")


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Impact-brief prompts for every registered change."""
    from kiln.operators import briefs

    view = _view(spark, root).select("bcr_id", "title", "category", "effective_impact", "ebd", "description")
    return briefs.build_prompts(view, "brief")


def detection_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Requests for detection queries for every registered change."""
    from kiln.operators import briefs

    return briefs.detection_prompts(_view(spark, root).select("bcr_id", "title", "category", "effective_impact", "ebd", "description"))


def generate_briefs(spark: SparkSession, root: str) -> DataFrame:
    """Briefs for the brief candidates with the offline completion; persisted once."""
    from kiln.operators import briefs

    out = briefs.generate_briefs(_brief_input(spark, root), briefs.offline_brief)
    return files.materialize(out, new_work_path(spark, "briefs"))

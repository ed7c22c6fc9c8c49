"""Set-based table maintenance for the tracker tables.

Parquet tables take no UPDATE or MERGE, so each operation is a function from
the old table (plus a batch of changes) to the new table: anti joins guard
inserts, full outer joins with a matched marker apply upserts, and new keys
continue above the current maximum with gap-free distributed ids.  Callers
write the result as a new table version.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import is_blank, not_true, strip_ws, to_datetime, ts_lit
from kiln.functions.joins import broadcast_if_small
from kiln.operators.ordering import with_dense_id
from kiln.sources.tables import ASSESSMENTS, DETECTION_QUERIES, REGISTRY

NOT_STARTED = "Not Started"
ASSISTED = "assistant"
REVIEW_FIELDS = [
    "nonprod_status", "prod_status", "impact_override", "owner", "notes",
    "sign_off_date", "case_id", "risk_accepted",
]


def _max_of(df: DataFrame, col: str) -> int:
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


def _cast_to(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_changes(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Parsed change rows not yet registered; a repeated id keeps its first position."""
    w = Window.partitionBy("bcr_id").orderBy(F.col("position").asc(), F.col("bundle_id").asc())
    first = parsed.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    return first.join(registry.select("bcr_id"), "bcr_id", "left_anti").select(*parsed.columns)


def register_changes(
    registry: DataFrame,
    new_rows: DataFrame,
    statuses: DataFrame,
    pages: DataFrame,
    now: _dt.datetime | str,
) -> DataFrame:
    """Old registry plus one bundled row per new change.

    ``statuses``: (bundle_id, status) of the active bundles; ``pages``: (url,
    title, synopsis) of the resolved change pages.  A non-empty page title or
    synopsis replaces the placeholder title and empty description.
    """
    st = statuses.select(F.col("bundle_id").alias("_b"), F.col("status").alias("_status"))
    pg = pages.select(F.col("url").alias("_u"), F.col("title").alias("_t"), F.col("synopsis").alias("_s"))
    j = new_rows.join(st, strip_ws(F.col("bundle_id")) == F.col("_b"), "left").join(pg, F.col("url") == F.col("_u"), "left")
    title = F.when(F.coalesce(F.col("_t"), F.lit("")) != "", F.col("_t")).otherwise(F.col("title"))
    desc = F.when(F.coalesce(F.col("_s"), F.lit("")) != "", F.col("_s")).otherwise(F.lit(""))
    add = j.select(
        "bcr_id", strip_ws(F.col("bundle_id")).alias("bundle_id"), F.lit(False).alias("unbundled"),
        F.col("_status").alias("bundle_status"), "category", title.alias("title"), desc.alias("description"),
        F.col("impact").alias("impact_default"), "dbd", "ebd", "ge", F.col("url").alias("docs_url"),
        ts_lit(to_datetime(now)).alias("fetched_at"),
    )
    return _cast_to(registry, REGISTRY).unionByName(_cast_to(add, REGISTRY))


def seed_assessments(assessments: DataFrame, registry: DataFrame, user: str, now: _dt.datetime | str) -> DataFrame:
    """Old reviews plus a default review for every registered change without one."""
    top = _max_of(assessments, "assessment_id")
    missing = registry.select("bcr_id", "bundle_id").join(assessments.select("bcr_id"), "bcr_id", "left_anti")
    add = missing.select(
        "bcr_id", "bundle_id",
        F.lit(NOT_STARTED).alias("nonprod_status"), F.lit(NOT_STARTED).alias("prod_status"),
        F.lit(None).cast("string").alias("impact_override"), F.lit(None).cast("string").alias("owner"),
        F.lit(None).cast("string").alias("notes"), F.lit(None).cast("date").alias("sign_off_date"),
        F.lit(None).cast("string").alias("case_id"), F.lit(False).alias("risk_accepted"),
        F.lit(None).cast("string").alias("coe_brief"), F.lit(user).alias("last_updated_by"),
        ts_lit(to_datetime(now)).alias("last_updated_at"),
    )
    add = with_dense_id(add, [F.col("bcr_id").asc()], id_col="assessment_id", start=top + 1)
    return _cast_to(assessments, ASSESSMENTS).unionByName(_cast_to(add, ASSESSMENTS))


def refresh_bundle_status(registry: DataFrame, statuses: DataFrame, parsed: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rewrite the status of bundles whose page parsed and brought no new change."""
    has_parsed = parsed.select("bundle_id").distinct()
    has_new = new_rows.select("bundle_id").distinct()
    eligible = statuses.join(has_parsed, "bundle_id", "left_semi").join(has_new, "bundle_id", "left_anti")
    el = eligible.select(F.col("bundle_id").alias("_b"), F.col("status").alias("_status"))
    j = registry.join(broadcast_if_small(el), F.col("bundle_id") == F.col("_b"), "left")
    hit = F.col("_b").isNotNull() & not_true(F.col("unbundled"))
    return j.withColumn("bundle_status", F.when(hit, F.col("_status")).otherwise(F.col("bundle_status"))).select(*registry.columns)


@dataclass
class Enrichment:
    """New registry rows and how many candidate rows were attempted and updated."""

    registry: DataFrame
    attempted: DataFrame
    updated: DataFrame


def apply_enrichment(registry: DataFrame, fetched: DataFrame, force: bool = False) -> Enrichment:
    """Write fetched titles/synopses (bcr_id, title, synopsis) into registry rows.

    Rows where both are empty are attempted but not updated.  An empty title
    keeps the old one; an empty synopsis keeps the old description unless forced.
    """
    f = fetched.select(
        F.col("bcr_id").alias("_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("_t"),
        F.coalesce(F.col("synopsis"), F.lit("")).alias("_s"),
    )
    j = registry.join(f, F.col("bcr_id") == F.col("_id"), "left")
    upd = F.col("_id").isNotNull() & ~((F.col("_t") == "") & (F.col("_s") == ""))
    title = F.when(upd & (F.col("_t") != ""), F.col("_t")).otherwise(F.col("title"))
    if force:
        desc = F.when(upd, F.col("_s")).otherwise(F.col("description"))
    else:
        desc = F.when(upd & (F.col("_s") != ""), F.col("_s")).otherwise(F.col("description"))
    out = j.withColumn("title", title).withColumn("description", desc).select(*registry.columns)
    attempted = f.agg(F.count(F.lit(1)).alias("attempted"))
    updated = f.filter(~((F.col("_t") == "") & (F.col("_s") == ""))).join(
        registry.select(F.col("bcr_id").alias("_id")), "_id", "left_semi"
    ).agg(F.count(F.lit(1)).alias("updated"))
    return Enrichment(out, attempted, updated)


def upsert_assessments(
    assessments: DataFrame, edits: DataFrame, registry: DataFrame, user: str, now: _dt.datetime | str
) -> DataFrame:
    """Apply review edits: update the eight review fields and audit columns, or insert.

    ``edits`` carries bcr_id, the review fields with ``effective_impact`` in
    place of ``impact_override``; the override is NULL when it equals the
    registry default.  Stored briefs are kept.
    """
    top = _max_of(assessments, "assessment_id")
    reg = registry.select(F.col("bcr_id").alias("_rid"), F.col("bundle_id").alias("_rb"), F.col("impact_default").alias("_def"))
    e = edits.join(reg, F.col("bcr_id") == F.col("_rid"), "left")
    e = e.select(
        F.col("bcr_id").alias("_eid"), F.col("_rb"),
        *[F.col(c).alias(f"_e_{c}") for c in REVIEW_FIELDS if c != "impact_override"],
        F.when(F.col("effective_impact").eqNullSafe(F.col("_def")), F.lit(None).cast("string"))
        .otherwise(F.col("effective_impact")).alias("_e_impact_override"),
        F.lit(True).alias("_edited"),
    )
    j = assessments.join(e, F.col("bcr_id") == F.col("_eid"), "full_outer")
    edited = F.coalesce(F.col("_edited"), F.lit(False))
    cols = {}
    for f in ASSESSMENTS.fields:
        c = f.name
        if c in REVIEW_FIELDS:
            cols[c] = F.when(edited, F.col(f"_e_{c}")).otherwise(F.col(c))
        elif c == "last_updated_by":
            cols[c] = F.when(edited, F.lit(user)).otherwise(F.col(c))
        elif c == "last_updated_at":
            cols[c] = F.when(edited, ts_lit(to_datetime(now))).otherwise(F.col(c))
        elif c == "bcr_id":
            cols[c] = F.coalesce(F.col("bcr_id"), F.col("_eid"))
        elif c == "bundle_id":
            cols[c] = F.when(F.col("assessment_id").isNull(), F.col("_rb")).otherwise(F.col("bundle_id"))
        else:
            cols[c] = F.col(c)
    merged = j.select(*[v.cast(f.dataType).alias(k) for (k, v), f in zip(cols.items(), ASSESSMENTS.fields)])
    old = merged.filter(F.col("assessment_id").isNotNull())
    new = with_dense_id(merged.filter(F.col("assessment_id").isNull()).drop("assessment_id"), [F.col("bcr_id").asc()], id_col="assessment_id", start=top + 1)
    return old.unionByName(_cast_to(new, ASSESSMENTS))


@dataclass
class RuleSave:
    """New rule table and the edits that were rejected."""

    rules: DataFrame
    rejected: DataFrame


def _pattern_of(text: Column) -> Column:
    """The LIKE pattern of an ``ILIKE '...'`` condition in a saved rule, if any."""
    p = F.regexp_extract(text, r"(?i)ILIKE\s+'([^']*)'", 1)
    return F.when(p != "", p)


def save_detection_rules(rules: DataFrame, edits: DataFrame, now: _dt.datetime | str, generated_by: str = ASSISTED) -> RuleSave:
    """Insert or replace the saved text per change; blank text is rejected; saving clears approval.

    The pattern always follows the text, so that detection runs what was saved.
    """
    rejected = edits.filter(is_blank(F.col("text")))
    good = edits.filter(~is_blank(F.col("text")))
    w = Window.partitionBy("bcr_id").orderBy(F.col("_seq").desc())
    if "_seq" not in good.columns:
        good = good.withColumn("_seq", F.monotonically_increasing_id())
    last = good.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(F.col("bcr_id").alias("_eid"), F.col("text").alias("_text"))
    top = _max_of(rules, "query_id")
    j = rules.join(last, F.col("bcr_id") == F.col("_eid"), "full_outer")
    hit = F.col("_eid").isNotNull()
    stamp = ts_lit(to_datetime(now))
    merged = j.select(
        "query_id",
        F.coalesce(F.col("bcr_id"), F.col("_eid")).alias("bcr_id"),
        F.when(hit, F.col("_text")).otherwise(F.col("detection_sql")).alias("detection_sql"),
        F.when(hit, _pattern_of(F.col("_text"))).otherwise(F.col("pattern")).alias("pattern"),
        F.when(hit, F.lit(generated_by)).otherwise(F.col("generated_by")).alias("generated_by"),
        F.when(hit, F.lit(False)).otherwise(F.col("approved")).alias("approved"),
        "approved_by",
        F.when(F.col("query_id").isNull(), stamp).otherwise(F.col("created_at")).alias("created_at"),
        F.when(F.col("query_id").isNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    old = merged.filter(F.col("query_id").isNotNull())
    new = with_dense_id(merged.filter(F.col("query_id").isNull()).drop("query_id"), [F.col("bcr_id").asc()], id_col="query_id", start=top + 1)
    out = _cast_to(old, DETECTION_QUERIES).unionByName(_cast_to(new, DETECTION_QUERIES))
    return RuleSave(out, rejected)


def approve_detection_rules(rules: DataFrame, ids: DataFrame, user: str) -> DataFrame:
    """Mark the rules of the chosen change ids approved by ``user``."""
    chosen = ids.select(F.col("bcr_id").alias("_cid")).distinct()
    j = rules.join(chosen, F.col("bcr_id") == F.col("_cid"), "left")
    hit = F.col("_cid").isNotNull()
    return j.withColumns(
        {
            "approved": F.when(hit, F.lit(True)).otherwise(F.col("approved")),
            "approved_by": F.when(hit, F.lit(user)).otherwise(F.col("approved_by")),
        }
    ).select(*rules.columns)


def store_briefs(assessments: DataFrame, briefs: DataFrame) -> DataFrame:
    """Set (or clear, with NULL) the stored brief text (bcr_id, brief_json) of existing reviews."""
    b = briefs.select(F.col("bcr_id").alias("_bid"), F.col("brief_json").alias("_brief"), F.lit(True).alias("_hit"))
    j = assessments.join(b, F.col("bcr_id") == F.col("_bid"), "left")
    return j.withColumn("coe_brief", F.when(F.col("_hit"), F.col("_brief")).otherwise(F.col("coe_brief"))).select(*assessments.columns)


@dataclass
class Unbundled:
    """New registry and assessments tables, and the entries rejected for a blank title."""

    registry: DataFrame
    assessments: DataFrame
    rejected: DataFrame


def unbundled_id(title: Column, case_id: Column) -> Column:
    """``unbundled/`` + trimmed case id, else a slug of the trimmed title's first 30 characters."""
    slug = F.regexp_replace(F.lower(F.substring(strip_ws(title), 1, 30)), " ", "_")
    return F.concat(F.lit("unbundled/"), F.when(~is_blank(case_id), strip_ws(case_id)).otherwise(slug))


def add_unbundled(
    registry: DataFrame, assessments: DataFrame, entries: DataFrame, user: str, now: _dt.datetime | str
) -> Unbundled:
    """Register hand-entered changes outside any bundle and give each a default review."""
    rejected = entries.filter(is_blank(F.col("title")))
    good = entries.filter(~is_blank(F.col("title"))).withColumn("bcr_id", unbundled_id(F.col("title"), F.col("case_id")))
    w = Window.partitionBy("bcr_id").orderBy(F.col("title").asc())
    good = good.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    add = good.join(registry.select("bcr_id"), "bcr_id", "left_anti").select(
        "bcr_id", F.lit("unbundled").alias("bundle_id"), F.lit(True).alias("unbundled"),
        F.lit("Unbundled").alias("bundle_status"), "category", "title",
        F.col("notes").alias("description"), F.col("impact").alias("impact_default"),
        F.lit("").alias("dbd"), F.lit("").alias("ebd"), F.col("ge"),
        F.lit(None).cast("string").alias("docs_url"), ts_lit(to_datetime(now)).alias("fetched_at"),
    )
    new_registry = _cast_to(registry, REGISTRY).unionByName(_cast_to(add, REGISTRY))
    new_assess = seed_assessments(assessments, add.select("bcr_id", "bundle_id"), user, now)
    return Unbundled(new_registry, new_assess, rejected)

"""Behaviour-change tracker: bundles, fetched pages, the change registry and its reviews.

Pages arrive already fetched (``doc_pages``: url, status, body).  Parsing is
done with native column rules from :mod:`kiln.functions.text` over whole
tables.  The one piece of ordered logic, the category carried down a bundle
table, is a running ``last(ignorenulls)`` window over the page's exploded
rows, so its cost is linear in the rows of a page.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.functions.columns import is_blank, not_true, strip_ws
from kiln.functions.joins import broadcast_if_small
from kiln.operators.ordering import with_dense_id, with_previous
from kiln.operators.querylog import once

DOCS_BASE = "https://docs.example.test"
BUNDLE_PATH = "/en/release-notes/bcr-bundles/"
NOT_STARTED = "Not Started"
BUNDLE_JSON = "array<struct<name:string,isDefault:boolean,isEnabled:boolean>>"


def bundle_status(is_default: Column, is_enabled: Column) -> Column:
    """Release status from the announcement's default and enabled flags."""
    return (
        F.when(is_default & is_enabled, "Enabled by Default")
        .when(~is_default & ~is_enabled, "Disabled by Default")
        .when(is_enabled, "Enabled")
        .otherwise("Draft")
    )


def parse_active_bundles(feed: DataFrame, json_col: str = "payload") -> DataFrame:
    """One row per named bundle of each announcement that is a JSON array."""
    is_array = F.coalesce(strip_ws(F.col(json_col)).startswith("["), F.lit(False))
    parsed = feed.filter(is_array).select("fetched_at", tx.whole_json(F.col(json_col), BUNDLE_JSON).alias("_a"))
    items = parsed.select("fetched_at", F.posexplode("_a").alias("position", "_e"))
    named = items.filter(F.col("_e.name").isNotNull() & (F.col("_e.name") != ""))
    d = F.coalesce(F.col("_e.isDefault"), F.lit(False))
    e = F.coalesce(F.col("_e.isEnabled"), F.lit(False))
    return named.select(
        "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("_e.name").alias("bundle_id"), d.alias("is_default"), e.alias("is_enabled"),
        bundle_status(d, e).alias("status"),
    )


def latest_announcement(parsed: DataFrame) -> DataFrame:
    """Rows of the latest announcement that named any bundle."""
    top = parsed.agg(F.max("fetched_at").alias("_latest"))  # one row: safe to broadcast
    return parsed.join(F.broadcast(top), F.col("fetched_at") == F.col("_latest"), "left_semi")


def _first_entry(rows: DataFrame, key: Column) -> DataFrame:
    w = Window.partitionBy(key).orderBy("position")
    return rows.withColumn("_k", key).withColumn("_r", F.row_number().over(w)).filter("_r = 1")


def active_bundles(feed: DataFrame) -> DataFrame:
    """Active bundles with names as given (a repeated name keeps its first entry)."""
    rows = _first_entry(latest_announcement(parse_active_bundles(feed)), F.col("bundle_id"))
    return rows.select("bundle_id", "status", "position")


def sync_bundles(feed: DataFrame) -> DataFrame:
    """Active bundles with trimmed names, each with the status of its first entry."""
    rows = _first_entry(latest_announcement(parse_active_bundles(feed)), strip_ws(F.col("bundle_id")))
    return rows.select(F.col("_k").alias("bundle_id"), "status", "position")


def bundle_page_url(bundle: Column, base: str = DOCS_BASE) -> Column:
    return F.concat(F.lit(base + BUNDLE_PATH), bundle, F.lit("_bundle"))


def resolve_documents(urls: DataFrame, pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Per requested URL: the Markdown page if fetched (200), else the HTML page, else ''.

    ``is_markdown`` says which; a failure counts as Markdown with empty text.
    """
    req = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    base = F.regexp_replace(F.regexp_replace(F.col("url"), "/+$", ""), r"\.md$", "")
    req = req.withColumn("_base", base)
    ok = pages.filter(F.col("status") == 200).select(F.col("url").alias("_purl"), F.col("body").alias("_body"))
    md = ok.select(F.col("_purl").alias("_md_url"), F.col("_body").alias("_md"))
    html = ok.select(F.col("_purl").alias("_html_url"), F.col("_body").alias("_html"))
    j = req.join(md, F.concat(F.col("_base"), F.lit(".md")) == F.col("_md_url"), "left")
    j = j.join(html, F.col("_base") == F.col("_html_url"), "left")
    return j.select(
        "url",
        F.coalesce(F.col("_md"), F.col("_html"), F.lit("")).alias("text"),
        (F.col("_md_url").isNotNull() | F.col("_html_url").isNull()).alias("is_markdown"),
    )


def bundle_documents(bundles: DataFrame, pages: DataFrame, base: str = DOCS_BASE) -> DataFrame:
    """Resolved bundle page text per bundle (bundle_id, text, is_markdown)."""
    req = bundles.select("bundle_id", bundle_page_url(F.col("bundle_id"), base).alias("url"))
    docs = resolve_documents(req, pages)
    return req.join(docs, "url", "left").select(
        "bundle_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("is_markdown"), F.lit(True)).alias("is_markdown"),
    )


def extract_bundle_dates(docs: DataFrame) -> DataFrame:
    """dbd, ebd and ge date texts of each bundle page."""
    d = tx.bundle_dates(F.col("text"))
    return docs.select("bundle_id", d["dbd"].alias("dbd"), d["ebd"].alias("ebd"), d["ge"].alias("ge"))


def extract_change_rows(docs: DataFrame, base: str = DOCS_BASE) -> DataFrame:
    """One row per linked change in each bundle page's tables, numbered from 0.

    ``docs`` holds one page per ``bundle_id``.  Table rows are exploded in page
    order; a row's category is the last heading at or above it (``General``
    before any), carried down by a window over the page's rows.  Only the
    table rows of bundle pages are shuffled, by bundle.
    """
    d = tx.bundle_dates(F.col("text"))
    cells = docs.select(
        "bundle_id", d["dbd"].alias("dbd"), d["ebd"].alias("ebd"), d["ge"].alias("ge"),
        F.posexplode(tx.table_rows(F.col("text"))).alias("_row", "_c"),
    )
    parts = tx.row_parts(F.col("_c.c1"), F.col("_c.c2"))
    marked = cells.select(
        "bundle_id", "dbd", "ebd", "ge", "_row",
        *[c.alias(name) for name, c in parts.items()],
    )
    page = Window.partitionBy("bundle_id").orderBy("_row")
    above = page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heading = F.when(F.col("path").isNull(), F.col("heading"))
    rows = marked.withColumn(
        "category", F.coalesce(F.last(heading, ignorenulls=True).over(above), F.lit("General"))
    ).filter(F.col("path").isNotNull())
    rows = rows.withColumn("position", (F.row_number().over(page) - 1).cast("int"))
    return rows.select(
        "bundle_id", "position",
        F.concat(F.col("bundle_id"), F.lit("/bcr-"), F.col("num")).alias("bcr_id"),
        "category",
        F.concat(F.lit("BCR-"), F.col("num")).alias("title"),
        "impact",
        F.concat(F.lit(base + BUNDLE_PATH), F.col("path")).alias("url"),
        "dbd", "ebd", "ge",
    )


def parse_diagnostics(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Pages with text but no parsed change: anchor count and a snippet near the first anchor."""
    empty = docs.filter(F.col("text") != "").join(parsed.select("bundle_id").distinct(), "bundle_id", "left_anti")
    return empty.select(
        "bundle_id", "is_markdown",
        tx.anchor_count(F.col("text")).alias("anchors"),
        tx.anchor_snippet(F.col("text")).alias("snippet"),
    )


def page_synopses(docs: DataFrame) -> DataFrame:
    """Title and synopsis of resolved change pages, by page kind."""
    md = F.col("is_markdown")
    return docs.select(
        "url",
        F.when(md, tx.markdown_title(F.col("text"))).otherwise(tx.html_title(F.col("text"))).alias("title"),
        F.when(md, tx.markdown_synopsis(F.col("text"))).otherwise(tx.html_main_text(F.col("text"))).alias("synopsis"),
    )


def markdown_synopsis(pages: DataFrame) -> DataFrame:
    """Title and synopsis of every fetched Markdown page."""
    rows = pages.filter((F.col("status") == 200) & F.col("url").endswith(".md"))
    return rows.select("url", tx.markdown_title(F.col("body")).alias("title"), tx.markdown_synopsis(F.col("body")).alias("synopsis"))


def html_synopsis(pages: DataFrame) -> DataFrame:
    """Title and main text of every fetched HTML page."""
    rows = pages.filter((F.col("status") == 200) & ~F.col("url").endswith(".md"))
    return rows.select("url", tx.html_title(F.col("body")).alias("title"), tx.html_main_text(F.col("body")).alias("synopsis"))


# --- Registry reads -----------------------------------------------------------------

VIEW_COLUMNS = [
    "bcr_id", "bundle_id", "unbundled", "bundle_status", "category", "title", "description",
    "impact_default", "dbd", "ebd", "ge", "docs_url", "fetched_at", "effective_impact",
    "nonprod_status", "prod_status", "owner", "notes", "sign_off_date", "case_id",
    "risk_accepted", "impact_override", "last_updated_by", "last_updated_at", "row_order",
]


def registry_view(registry: DataFrame, assessments: DataFrame) -> DataFrame:
    """Registry left-joined with its reviews, with defaults and a bundle display order."""
    a = assessments.select(
        "bcr_id", "nonprod_status", "prod_status", "owner", "notes", "sign_off_date", "case_id",
        "risk_accepted", "impact_override", "last_updated_by", "last_updated_at",
    ).withColumnRenamed("bcr_id", "_a_id")
    j = registry.join(a, registry["bcr_id"] == a["_a_id"], "left").drop("_a_id")
    j = j.select(
        *registry.columns,
        F.coalesce(F.col("impact_override"), F.col("impact_default")).alias("effective_impact"),
        F.coalesce(F.col("nonprod_status"), F.lit(NOT_STARTED)).alias("nonprod_status"),
        F.coalesce(F.col("prod_status"), F.lit(NOT_STARTED)).alias("prod_status"),
        "owner", "notes", "sign_off_date", "case_id",
        F.coalesce(F.col("risk_accepted"), F.lit(False)).alias("risk_accepted"),
        "impact_override", "last_updated_by", "last_updated_at",
    )
    order = [
        F.col("bundle_id").desc_nulls_last(), F.col("unbundled").asc_nulls_last(),
        F.col("impact_default").asc_nulls_last(), F.col("category").asc_nulls_last(), F.col("bcr_id").asc(),
    ]
    out = with_dense_id(j, order, id_col="row_order")
    return out.select(*VIEW_COLUMNS)


def filter_changes(
    view: DataFrame,
    bundle_id: str | None = None,
    category: str | None = None,
    nonprod_status: str | None = None,
    search: str | None = None,
    unbundled: str = "include",
) -> DataFrame:
    """Filter the registry view; ``search`` is a case-insensitive regular expression on title."""
    out = view
    if bundle_id is not None:
        out = out.filter(F.col("bundle_id") == F.lit(bundle_id))
    if category is not None:
        out = out.filter(F.col("category") == F.lit(category))
    if nonprod_status is not None:
        out = out.filter(F.coalesce(F.col("nonprod_status"), F.lit(NOT_STARTED)) == F.lit(nonprod_status))
    if search:
        out = out.filter(F.coalesce(F.col("title").rlike("(?iu)" + search), F.lit(False)))
    flag = F.coalesce(F.col("unbundled"), F.lit(False))
    if unbundled == "exclude":
        out = out.filter(~flag)
    elif unbundled == "only":
        out = out.filter(flag)
    elif unbundled != "include":
        raise ValueError("unbundled must be 'include', 'exclude' or 'only'")
    return out


STATUS_RANKS = {"Action Required": 0, "Not Started": 1, "In Review": 2, "Tested": 3, "Confirmed Safe": 4, "N/A": 5}
IMPACT_RANKS = {"High": 0, "Medium": 1, "Low": 2, "TBD": 3}


def _rank_of(col: Column, ranks: dict[str, int], other: int) -> Column:
    expr = F.lit(other)
    for name, r in reversed(list(ranks.items())):
        expr = F.when(col == name, F.lit(r)).otherwise(expr)
    return expr.cast("int")


def triage_order(view: DataFrame) -> DataFrame:
    """Review order: status urgency, then impact, then the view's order."""
    rows = view.select(
        "bcr_id", "bundle_id", "category", "nonprod_status", "effective_impact", "row_order",
        _rank_of(F.col("nonprod_status"), STATUS_RANKS, 1).alias("status_rank"),
        _rank_of(F.col("effective_impact"), IMPACT_RANKS, 2).alias("impact_rank"),
    )
    order = [F.col("status_rank").asc(), F.col("impact_rank").asc(), F.col("row_order").asc()]
    return with_dense_id(rows, order, id_col="triage_order")


def category_breaks(triaged: DataFrame) -> DataFrame:
    """Mark where the display category changes from the previous row within a bundle."""
    disp = F.when(is_blank(F.col("category")), F.lit("Other")).otherwise(F.col("category"))
    rows = triaged.select("bcr_id", "bundle_id", "triage_order", disp.alias("display_category"))
    # The previous row of the bundle comes from a join on positions, not one task per bundle.
    rows = with_previous(rows, ["bundle_id"], [F.col("triage_order").asc()], ["display_category"], prefix="_prev_")
    prev = F.col("_prev_display_category")
    return rows.select(
        "bcr_id", "bundle_id", "display_category",
        (prev.isNull() | (prev != F.col("display_category"))).alias("is_break"),
    )


def bundle_progress(view: DataFrame, active: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per active bundle (even an empty one): dates, days to default, review progress."""
    rows = view.filter(not_true(F.col("unbundled")))

    def first_text(c: str) -> Column:
        v = strip_ws(F.col(c))
        return F.min(F.when(~is_blank(F.col(c)), F.struct(F.col("row_order"), v.alias("v"))))["v"]

    status = F.col("nonprod_status")
    agg = rows.groupBy("bundle_id").agg(
        first_text("dbd").alias("dbd"), first_text("ebd").alias("ebd"), first_text("ge").alias("ge"),
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("effective_impact") == "High", 1)).alias("high"),
        F.count(F.when(status == "Action Required", 1)).alias("action"),
        F.count(F.when(status == "Confirmed Safe", 1)).alias("safe"),
        F.count(F.when(~status.isin(NOT_STARTED, ""), 1)).alias("assessed"),
    )
    out = active.select("bundle_id", "status").join(agg, "bundle_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    total = F.coalesce(F.col("total"), F.lit(0))
    assessed = F.coalesce(F.col("assessed"), F.lit(0))
    pct = F.when(total == 0, F.lit(0)).otherwise(F.floor(assessed.cast("double") / total.cast("double") * 100.0))
    return out.select(
        "bundle_id", "status", "dbd", "ebd", "ge",
        tx.days_until(F.col("ebd"), as_of).cast("int").alias("days"),
        z("total"), z("high"), z("action"), z("safe"), z("assessed"), pct.cast("int").alias("pct"),
    )


MILESTONES = ("dbd", "ebd", "ge")


def bundle_milestones(registry: DataFrame) -> DataFrame:
    """(bundle_id, milestone, milestone_date) of each readable date: opt-in, default and general enablement.

    A bundle's first non-blank text in the view's order counts, and of a range of days the first.
    """
    order = [x for c in ("unbundled", "impact_default", "category", "bcr_id") for x in (F.col(c).isNull(), F.col(c))]
    firsts = [
        F.min(F.when(~is_blank(F.col(c)), F.struct(*[x.alias(f"k{i}") for i, x in enumerate(order)], F.col(c).alias("text"))))["text"].alias(c)
        for c in MILESTONES
    ]
    texts = registry.filter(not_true(F.col("unbundled"))).groupBy("bundle_id").agg(*firsts)
    dates = texts.select("bundle_id", *[tx.parse_free_date(tx.first_day(F.col(c))).alias(c) for c in MILESTONES])
    return dates.unpivot(["bundle_id"], list(MILESTONES), "milestone", "milestone_date").filter("milestone_date IS NOT NULL")


def bundle_regression(registry: DataFrame, log: DataFrame, days: int = 30) -> DataFrame:
    """Per bundle milestone and error code: how often it occurred in the ``days`` before and from that date on.

    Rates are percentages of all statements of a period; a milestone needs statements
    in both.  The log is first counted by day and code, so only those counts meet the
    milestones, each of which names its days.
    """
    daily = once(log, "start_time", "error_code").groupBy(F.to_date("start_time").alias("day"), "error_code").agg(F.count(F.lit(1)).alias("n"))
    named = F.sequence(F.date_sub("milestone_date", days), F.date_add("milestone_date", days - 1))
    spans = bundle_milestones(registry).withColumn("day", F.explode(named))
    early = F.col("day") < F.col("milestone_date")
    before, after = (F.coalesce(F.sum(F.when(x, F.col("n"))), F.lit(0)) for x in (early, ~early))
    milestone = ["bundle_id", "milestone", "milestone_date"]
    codes = daily.join(spans, "day").groupBy(*milestone, "error_code").agg(before.alias("errors_before"), after.alias("errors_after"))
    whole = Window.partitionBy(*milestone)  # a row per error code
    rated = codes.withColumns({
        "all_before": F.sum("errors_before").over(whole), "all_after": F.sum("errors_after").over(whole)
    }).filter("all_before > 0 AND all_after > 0 AND error_code IS NOT NULL")
    rate_before, rate_after = (F.col(f"errors_{x}") * 100.0 / F.col(f"all_{x}") for x in ("before", "after"))
    return rated.select(
        *milestone, "error_code", "errors_before", "errors_after", rate_before.alias("rate_before"), rate_after.alias("rate_after"),
        F.try_divide(rate_after, rate_before).alias("growth"),
    )


def urgent_changes(view: DataFrame, progress: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Unreviewed High/Medium changes of active bundles whose default date is 0..horizon days away."""
    soon = progress.filter(F.col("days").between(0, horizon_days)).select("bundle_id", "days")
    rows = view.filter(
        not_true(F.col("unbundled"))
        & F.col("effective_impact").isin("High", "Medium")
        & F.col("nonprod_status").isin(NOT_STARTED, "")
    )
    j = rows.join(broadcast_if_small(soon), "bundle_id", "inner")
    return j.select("bcr_id", "bundle_id", "effective_impact", "nonprod_status", F.col("days").cast("int").alias("days"))


# Review statuses that close a review; any other status (or none) leaves it open.
FINAL_STATUSES = ["Confirmed Safe", "N/A"]


def review_backlog(view: DataFrame, progress: DataFrame) -> DataFrame:
    """Per active bundle and owner: reviews still open, with the bundle's default date and days left.

    A review is open while its non-production status is not final.  Changes
    without an owner are counted under a NULL owner, so nobody's work is lost
    from the list.  Counts are one grouped aggregate (combined map-side); the
    active-bundle progress joined to it has one row per bundle.
    """
    status = F.col("nonprod_status")
    rows = view.filter(not_true(F.col("unbundled")) & ~F.coalesce(status, F.lit("")).isin(FINAL_STATUSES))
    agg = rows.groupBy("bundle_id", "owner").agg(
        F.count(F.lit(1)).alias("open_reviews"),
        F.count(F.when(F.col("effective_impact") == "High", 1)).alias("high_open"),
        F.count(F.when(status == "Action Required", 1)).alias("action_required"),
        F.count(F.when(status.isin(NOT_STARTED, ""), 1)).alias("not_started"),
    )
    dates = broadcast_if_small(progress.select("bundle_id", "ebd", "days"))
    return agg.join(dates, "bundle_id", "inner").select(
        "bundle_id", "owner", "ebd", "days", "open_reviews", "high_open", "action_required", "not_started",
    )


def attention_summary(urgent: DataFrame, progress: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One alert row from the urgent changes and the active-bundle progress (a single aggregate)."""
    u = urgent.select(F.lit("u").alias("_src"), "effective_impact", F.lit(None).cast("int").alias("days"), F.lit(0).cast("long").alias("action"))
    p = progress.select(F.lit("p").alias("_src"), F.lit(None).cast("string").alias("effective_impact"), "days", F.col("action").cast("long"))
    both = u.unionByName(p)
    isu = F.col("_src") == "u"
    agg = both.agg(
        F.count(F.when(isu, 1)).alias("urgent_total"),
        F.count(F.when(isu & (F.col("effective_impact") == "High"), 1)).alias("urgent_high"),
        F.count(F.when(isu & (F.col("effective_impact") == "Medium"), 1)).alias("urgent_medium"),
        F.min(F.when(~isu & F.col("days").between(0, horizon_days), F.col("days"))).cast("int").alias("min_days"),
        F.coalesce(F.sum(F.when(~isu, F.col("action"))), F.lit(0)).cast("long").alias("action_required"),
    )
    kind = F.when(F.col("urgent_total") > 0, "urgent").when(F.col("action_required") > 0, "action").otherwise("none")
    return agg.select(kind.alias("kind"), "urgent_total", "urgent_high", "urgent_medium", "min_days", "action_required")


def historical_bundles(registry: DataFrame, active: DataFrame) -> DataFrame:
    """Registered bundles that are not active, with change counts, newest first."""
    rows = registry.filter(not_true(F.col("unbundled")) & F.col("bundle_id").isNotNull())
    agg = rows.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("changes"))
    agg = agg.join(broadcast_if_small(active.select("bundle_id")), "bundle_id", "left_anti")
    return with_dense_id(agg, [F.col("bundle_id").desc()], id_col="rank").select(
        F.col("rank").cast("int").alias("rank"), "bundle_id", "changes"
    )


def bundle_impact_counts(registry: DataFrame) -> DataFrame:
    """Bundled changes per (bundle, status) by default impact, and how many have a description."""
    rows = registry.filter(not_true(F.col("unbundled")))
    imp = F.col("impact_default")
    return rows.groupBy("bundle_id", "bundle_status").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(imp == "High", 1)).alias("high"),
        F.count(F.when(imp == "Medium", 1)).alias("medium"),
        F.count(F.when(imp == "Low", 1)).alias("low"),
        F.count(F.when(F.col("description").isNotNull() & (F.col("description") != ""), 1)).alias("with_description"),
    )


def status_counts(view: DataFrame) -> DataFrame:
    """Totals of a (filtered) view: all rows, Action Required, Not Started."""
    s = F.col("nonprod_status")
    return view.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(s == "Action Required", 1)).alias("action_required"),
        F.count(F.when(s == NOT_STARTED, 1)).alias("not_started"),
    )


def enrichment_candidates(registry: DataFrame, k: int = 50, force: bool = False) -> DataFrame:
    """Newest ``k`` bundled rows with a URL whose description is missing (or any, when forced)."""
    cond = F.col("docs_url").isNotNull() & (F.col("docs_url") != "") & not_true(F.col("unbundled"))
    if not force:
        missing = F.col("description").isNull() | (F.col("description") == "")
        cond = cond & (missing | F.coalesce(F.col("title").like("BCR-%"), F.lit(False)))
    rows = registry.filter(cond)
    order = [F.col("fetched_at").desc_nulls_last(), F.col("bcr_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "bcr_id", "docs_url", "fetched_at")


def flag_polluted(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Navigation-phrase hits and the polluted flag of each row's text."""
    empty = F.col(text_col).isNull() | (F.col(text_col) == "")
    hits = F.when(empty, F.lit(0)).otherwise(tx.nav_hits(F.col(text_col)))
    return df.select("bcr_id", hits.cast("int").alias("hits"), tx.is_polluted(F.col(text_col)).alias("polluted"))


def brief_candidates(registry: DataFrame, assessments: DataFrame) -> DataFrame:
    """Changes with a clean (possibly empty) description and no stored brief."""
    briefed = assessments.filter(F.col("coe_brief").isNotNull()).select("bcr_id")
    rows = registry.filter(F.col("description").isNotNull() & ~tx.is_polluted(F.col("description")))
    rows = rows.join(briefed, "bcr_id", "left_anti")
    over = assessments.select("bcr_id", "impact_override").withColumnRenamed("bcr_id", "_a")
    j = rows.join(over, rows["bcr_id"] == over["_a"], "left")
    return j.select(
        "bcr_id", "title", "category",
        F.coalesce(F.col("impact_override"), F.col("impact_default")).alias("effective_impact"), "ebd",
    )


def deadline_days(registry: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Parsed default-enablement date, days from ``as_of`` and a band."""
    d = tx.parse_free_date(F.col("ebd"))
    days = tx.days_until(F.col("ebd"), as_of).cast("int")
    return registry.select("bcr_id", "ebd", d.alias("ebd_date"), days.alias("days"), tx.deadline_band(days).alias("band"))


def extract_sections(df: DataFrame, text_col: str = "description") -> DataFrame:
    """``before``, ``after`` and ``what_to_do`` of each description, capped."""
    return df.select(
        "bcr_id", *[tx.section(F.col(text_col), s, cap).alias(s) for s, cap in tx.SECTION_CAPS.items()]
    )


def extract_code_examples(df: DataFrame, text_col: str = "description") -> DataFrame:
    return df.select("bcr_id", tx.code_examples(F.col(text_col)).alias("code_examples"))


def extract_sql_keywords(df: DataFrame, text_col: str = "description") -> DataFrame:
    return df.select("bcr_id", tx.sql_keywords(F.col(text_col)).alias("sql_keywords"))


def change_dossier(
    registry: DataFrame, assessments: DataFrame, rules: DataFrame, results: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """All that is saved about each change, or about those of ``keys``: rule, approval, brief and latest run.

    Of several rules or reviews of a change the one with the greatest id counts, and
    of several runs the latest; a run without a time comes before all others.
    """
    if keys is not None:
        registry = registry.filter(F.col("bcr_id").isin(list(keys)))
    rule = rules.groupBy("bcr_id").agg(
        F.max(F.struct("query_id", "detection_sql", "generated_by", "approved", "approved_by")).alias("rule")
    )
    review = assessments.groupBy("bcr_id").agg(F.max(F.struct("assessment_id", "coe_brief")).alias("review"))
    count = F.coalesce("affected_count", F.lit(0)).cast("long").alias("affected")
    runs = results.groupBy("bcr_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.struct("run_at", "result_id", count)).alias("last")
    )
    joined = registry.select("bcr_id").join(rule, "bcr_id", "left").join(review, "bcr_id", "left").join(runs, "bcr_id", "left")
    return joined.select(
        "bcr_id", "rule.detection_sql", "rule.generated_by", F.coalesce("rule.approved", F.lit(False)).alias("approved"),
        "rule.approved_by", tx.stored_brief(F.col("review.coe_brief")).alias("brief"), F.coalesce("runs", F.lit(0)).alias("runs"),
        F.col("last.run_at").alias("last_run_at"), F.col("last.affected").alias("last_affected_count"),
    )


def parse_briefs(assessments: DataFrame) -> DataFrame:
    """Stored briefs as maps, with priority (default TBD) and diagnostic (NONE is absent)."""
    rows = assessments.filter(F.col("coe_brief").isNotNull())
    brief = tx.stored_brief(F.col("coe_brief"))
    pr = F.upper(F.try_element_at(brief, F.lit("PRIORITY")))
    diag = F.try_element_at(brief, F.lit("DIAGNOSTIC"))
    return rows.select(
        "bcr_id", brief.alias("brief"),
        F.coalesce(pr, F.lit("TBD")).alias("priority"),
        F.when(diag != "NONE", diag).alias("diagnostic"),
    )

"""Detection patterns against a plain reading of LIKE, and briefs with a counted completion."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F
from kiln.operators import briefs

# Made-up statements and patterns for the test.
STATEMENTS = ["SELECT a FROM t", "copy c:\\data\\x", "Größe_1", "GRÖSSE 1", "100% of a_b", "a\nb", "", None, "x" * 500]
PATTERNS = ["%", "%c:\\data%", "%größe_1", "select _ from t", "%a_b%", "\\%", "a%b", "%100%of%", "_", "x%x", "%zz%"]


def matches(pattern: str, statement: str | None) -> bool:
    regex = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern.lower())
    return statement is not None and re.fullmatch(regex, statement.lower(), re.DOTALL) is not None


def log_of(spark, statements):
    """A log of one statement a text, each by a user of its own."""
    log = spark.createDataFrame([(str(i), text, f"u{i}") for i, text in enumerate(statements)], "query_id string, query_text string, user_name string")
    return log.select("*", F.lit("2026-01-05").cast("timestamp_ntz").alias("start_time"), F.lit("w").alias("warehouse_name"))


CHANGE = "bcr_id string, title string, category string, effective_impact string, ebd string, description string"


def test_each_prompt_is_completed_once_and_errors_stay_whole(spark, tmp_dir):
    calls = os.path.join(tmp_dir, "calls")

    def complete(prompt: str) -> str:
        with open(calls, "a") as log:
            log.write("x")
        if "Change: bad" in prompt:
            raise ValueError("e" * 2000)
        return "priority: high\nnothing"

    changes = spark.createDataFrame([(str(i), "bad" if i == 3 else "fine", "c", "High", None, "text") for i in range(10)], CHANGE)
    rows = {r.bcr_id: r for r in briefs.generate_briefs(changes, complete).collect()}
    assert os.path.getsize(calls) == 10
    assert rows["3"].error.endswith("e" * 2000) and rows["3"].brief is None
    assert rows["1"].brief == {"PRIORITY": "high"} and rows["1"].brief_json == '{"PRIORITY": "high"}'


def test_prompts_hold_whole_descriptions(spark):
    long = "word " * 2000
    samples = "".join(f"```sql\nselect {i} from table_{i}\n```\n" for i in range(12))
    rows = [
        ("long", "T", None, None, None, long + "end"), ("sections", "", "c", "Low", "May 2026", f"Before the change: {long}b. After the change: {long}a."),
        ("samples", "T", "c", "Low", None, samples), ("menu", "T", "c", None, None, "All release notes, Current bundles"), ("none", None, "c", None, None, None),
    ]
    changes = spark.createDataFrame(rows, CHANGE)
    found = {r.bcr_id: r for r in briefs.detection_prompts(changes).collect()}
    assert {k: (r.sections, r.examples, r.fallback) for k, r in found.items()} == {
        "long": (0, 0, "description"), "sections": (2, 0, None), "samples": (0, 12, None), "menu": (0, 0, "missing"), "none": (0, 0, None)
    }
    assert long + "end" in found["long"].prompt and long + "b." in found["sections"].prompt and "Change: sections" in found["sections"].prompt
    assert "12. select 11 from table_11" in found["samples"].prompt and "Current bundles" not in found["menu"].prompt
    brief = {r.bcr_id: r.prompt for r in briefs.build_prompts(changes).collect()}
    assert long + "end" in brief["long"] and long + "a." in brief["sections"] and "table_11" in brief["samples"]


def test_a_failed_repair_keeps_its_error_and_the_others_go_on(spark):
    def repair(prompt: str) -> str:
        if "Error: bad" in prompt:
            raise ValueError("no " + "e" * 900)
        return "```sql\nselect 1\n```\n"

    failed = spark.createDataFrame([(2**60 + 1, "a", "select", "odd"), (None, "b", "select", "bad")], "query_id long, bcr_id string, detection_sql string, error string")
    rows = {r.bcr_id: tuple(r) for r in briefs.repair_rules(failed, repair).collect()}
    assert rows == {"a": (2**60 + 1, "a", "odd", "select 1", None), "b": (None, "b", "bad", None, "no " + "e" * 900)}

"""Impact briefs: prompt composition, batch completion and reply parsing.

Prompts are built with native string expressions.  The completion service is
a caller-supplied Python function applied with ``mapInArrow``, one Arrow
batch at a time; a failing row yields an error value and the rest continue.
The result should be persisted before it is stored, so completions are never
requested twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import text as tx
from kiln.functions.columns import is_blank

BRIEF_KEYS = ["PLAIN_ENGLISH", "AFFECTED_IF", "SAFE_IF", "ACTION", "PRIORITY", "DIAGNOSTIC"]
PROMPT_KINDS = ("brief", "detection", "repair")


def _line(label: str, value: Column) -> Column:
    return F.concat(F.lit(label + ": "), F.coalesce(value, F.lit("")))


def brief_prompt(df: DataFrame) -> Column:
    """Prompt asking for a six-key impact brief of one change."""
    d = F.col("description")
    before, after, todo = (tx.section(d, s) for s in tx.SECTION_CAPS)
    has_sections = (before != "") | (after != "")
    clean = F.when(F.coalesce(d, F.lit("")) != "", F.when(~tx.is_polluted(d), d))
    body = F.when(
        has_sections,
        F.concat_ws("\n", _line("Before", before), _line("After", after), _line("To do", todo)),
    ).otherwise(F.coalesce(clean, F.col("title")))
    examples = F.array_join(tx.code_examples(d, limit=None), "\n")
    ebd = F.when(is_blank(F.col("ebd")), F.lit("TBD")).otherwise(F.col("ebd"))
    keys = "\n".join(f"{k}: ..." for k in BRIEF_KEYS)
    return F.concat_ws(
        "\n",
        F.lit("Summarise this upcoming platform behaviour change for the operations team."),
        _line("Change", F.col("title")),
        _line("Category", F.col("category")),
        _line("Impact", F.col("effective_impact")),
        _line("Default from", ebd),
        F.lit("Details:"),
        body,
        F.lit("Code samples:"),
        examples,
        F.lit("Answer with exactly these lines, one key per line (DIAGNOSTIC: NONE when there is none):"),
        F.lit(keys),
    )


def detection_prompts(df: DataFrame) -> DataFrame:
    """Requests for queries that find the statements each change affects, with what they are built from.

    ``df`` has ``bcr_id, title, category, effective_impact, ebd, description``.  Every
    section and code sample goes in whole.  Without a sample or a "before" section the
    whole description stands in (``fallback`` is ``description``), unless it is site
    navigation (``missing``).
    """
    d = F.col("description")
    labels = {"before": "Before", "after": "After", "what_to_do": "To do"}
    sections = [(label, tx.section(d, name)) for name, label in labels.items()]
    filled = F.filter(F.array(*[text for _, text in sections]), lambda x: x != "")
    examples = tx.code_examples(d, limit=None)
    numbered = F.transform(examples, lambda x, i: F.concat((i + 1).cast("string"), F.lit(". "), x))
    told = (F.size(examples) > 0) | (sections[0][1] != "") | (F.coalesce(d, F.lit("")) == "")
    fallback = F.when(~told, F.when(tx.is_polluted(d), "missing").otherwise("description"))

    def known(name: str, otherwise: Column) -> Column:
        return F.when(F.coalesce(F.col(name), F.lit("")) == "", otherwise).otherwise(F.col(name))

    prompt = F.concat_ws(
        "\n",
        F.lit("Write two queries on the query log for this upcoming change: one lists the statements of the last 7 days"
              " that it affects, the other gives the affected share of all statements."),
        _line("Change", known("title", F.col("bcr_id"))),
        F.when(F.col("category") != "", _line("Category", F.col("category"))),
        _line("Impact", known("effective_impact", F.lit("TBD"))),
        _line("Default from", known("ebd", F.lit("TBD"))),
        *[F.when(text != "", _line(label, text)) for label, text in sections],
        F.when(F.size(examples) > 0, F.concat(F.lit("Examples:\n"), F.array_join(numbered, "\n"))),
        F.when(fallback == "description", _line("Description", d)).when(fallback == "missing", "The description isn't loaded yet."),
    )
    return df.select(
        "bcr_id", F.size(filled).alias("sections"), F.size(examples).alias("examples"), fallback.alias("fallback"), prompt.alias("prompt")
    )


def repair_prompt(df: DataFrame) -> Column:
    """Prompt asking to fix a failed detection statement."""
    return F.concat_ws(
        "\n",
        F.lit("This detection statement failed. Return a corrected statement only."),
        _line("Error", F.col("error")),
        _line("Statement", F.col("detection_sql")),
    )


def build_prompts(df: DataFrame, kind: str = "brief") -> DataFrame:
    """(bcr_id, kind, prompt) for every row of ``df``."""
    if kind == "detection":
        return detection_prompts(df).select("bcr_id", F.lit(kind).alias("kind"), "prompt")
    makers = {"brief": brief_prompt, "repair": repair_prompt}
    if kind not in makers:
        raise ValueError(f"kind must be one of {PROMPT_KINDS}")
    return df.select("bcr_id", F.lit(kind).alias("kind"), makers[kind](df).alias("prompt"))


def complete_batches(prompts: DataFrame, complete_fn: Callable[[str], str]) -> DataFrame:
    """Call ``complete_fn`` once for every row's ``prompt``; it gives way to ``response`` and ``error``.

    A failed call leaves its whole message in ``error``, and the others go on.
    """
    kept = prompts.drop("prompt")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies, errors = [], []
            for prompt in batch["prompt"].to_pylist():
                reply = error = None
                try:
                    reply = complete_fn(prompt)
                except Exception as failure:
                    error = str(failure) or type(failure).__name__
                replies.append(reply)
                errors.append(error)
            columns = [*[batch[name] for name in names], pa.array(replies, pa.string()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "response", "error"])

    names = kept.columns
    schema = T.StructType([*kept.schema.fields, T.StructField("response", T.StringType()), T.StructField("error", T.StringType())])
    return prompts.select(*names, "prompt").mapInArrow(run, schema)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add each reply's brief map and stored JSON text; no pairs gives NULL (clears the brief)."""
    m = tx.reply_pairs(F.col("response"))
    return replies.select("bcr_id", "response", "error", m.alias("brief"), tx.json_text(m).alias("brief_json"))


def generate_briefs(candidates: DataFrame, complete_fn: Callable[[str], str]) -> DataFrame:
    """Prompt each candidate, complete, parse: (bcr_id, response, error, brief, brief_json)."""
    return parse_replies(complete_batches(build_prompts(candidates, "brief").drop("kind"), complete_fn))


def repair_rules(failed: DataFrame, complete_fn: Callable[[str], str]) -> DataFrame:
    """A proposed correction for each row of ``failed(query_id, bcr_id, detection_sql, error)``.

    ``repaired_sql`` is the reply without code fences; where the service fails it is
    NULL and ``service_error`` says why.  Saved rules aren't changed.
    """
    prompts = failed.select("query_id", "bcr_id", F.col("error").alias("failure"), repair_prompt(failed).alias("prompt"))
    return complete_batches(prompts, complete_fn).select(
        "query_id", "bcr_id", F.col("failure").alias("error"), tx.strip_code_fences(F.col("response")).alias("repaired_sql"),
        F.col("error").alias("service_error"),
    )


def offline_brief(prompt: str) -> str:
    """A local completion for offline runs: restates the prompt's own fields as a brief."""
    fields = {}
    for line in prompt.splitlines():
        if ": " in line:
            k, _, v = line.partition(": ")
            fields.setdefault(k.strip(), v.strip())
    impact = fields.get("Impact", "TBD").upper()
    priority = impact if impact in ("HIGH", "MEDIUM", "LOW") else "MEDIUM"
    return "\n".join(
        [
            f"PLAIN_ENGLISH: {fields.get('Change', '')}",
            f"AFFECTED_IF: {fields.get('Before', fields.get('Category', ''))}",
            f"SAFE_IF: {fields.get('After', 'no workload uses the changed behaviour')}",
            f"ACTION: {fields.get('To do', 'review affected queries before ' + fields.get('Default from', 'TBD'))}",
            f"PRIORITY: {priority}",
            "DIAGNOSTIC: NONE",
        ]
    )

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; all but the last
return the columns of ``docs``.  :func:`run` writes every stage to the shared work
folder and reads it again, so a lost executor costs one stage at most.

Rows are judged by their texts, so rows that repeat an id keep or lose their place
each for its own text.  A null or empty text has no words, fails the quality rules and
goes.  Repeated rows leave one, which the mix may then take more than once.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import exact_copies, jobs, mixing, near_copies, packing, quality
from kiln.session import new_work_path


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of failing sources."""
    return quality.good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents of each source up to its target, some of them more than once."""
    return mixing.mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokenised documents in sequences of 1,024 tokens, token ids included."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

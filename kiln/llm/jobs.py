"""The operators as jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds ``documents.parquet`` (``doc_id, text, source, ...``), ``labels.parquet``
(``doc_id, quality``), ``pages.parquet`` (``page_id, url, html``) and
``embeddings.parquet`` (``vec_id, embedding``).  Tokenizer files are looked for in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import exact_copies as exact
from kiln.llm import main_text, mixing, near_copies, packing, preferences, quality, secrets, shards, token_counts, whitening

# Shards of a training set; names, so that one can be replaced without moving the others' documents.
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text, and how many bear it."""
    return exact.exact_copies(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5 : 2 : 1 takes."""
    mixed = mixing.mix(_documents(spark, root), weights=(5, 2, 1), repeats=3)
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_copies.near_copies(_documents(spark, root), width=4, percent=80)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document stands in sequences of 1,024 tokens."""
    return packing.pack_documents(_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"), end_id=2, keep_ids=False)


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, by its id."""
    placed = shards.assign_shards(_documents(spark, root).select("doc_id"), "doc_id", SHARDS)
    return placed.select("doc.doc_id", "slot", "shard")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document, told apart from examples that many sources copy."""
    return secrets.find_secrets(_documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document, and whether it exceeds 4,096."""
    return token_counts.count_tokens(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and whether it and its source pass."""
    return quality.judge(_documents(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely readers are to call each document good, learned from four fifths of the labels.

    Labels of documents that are ``held_out``, by a hash of their ids, are never looked at.
    """
    docs = _documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = preferences.score_documents(docs, preferences.learn_ranking(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading components of each embedding in standard deviations."""
    whitened = whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))

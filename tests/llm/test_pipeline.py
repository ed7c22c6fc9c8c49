"""The whole pipeline on a small table with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def made_up_text(seed: int, words: int = 80) -> str:
    random_ = random.Random(seed)
    return " ".join(f"w{random_.randrange(10_000)}" for _ in range(words))


def packed_texts(spark, docs, folder: str) -> set[tuple]:
    """``(doc_id, text)`` of all documents in the packed sequences, each text put together again."""
    docs.write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = set()
    for row in corpus_pipeline.run(spark, folder).collect():
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert row.piece == 0 and ids[-1] == 2
        found.add((row.doc_id, tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False)))
    return found


def test_each_text_goes_in_once_whatever_its_id(spark, documents, tmp_dir):
    own = [made_up_text(i) for i in range(12)]
    rows = [(i, text, "s") for i, text in enumerate(own)]
    rows += [
        (5, own[0] + " more", "s"),  # a near copy that has the id of another text
        (20, own[1].replace(" ", "\n"), "s"), (3, own[3], "s"), (3, own[3], "s"),  # exact copies
        (21, None, "s"), (22, "", None), (23, "short", "s"), (None, None, None), (None, made_up_text(99), "s"),
    ]
    found = packed_texts(spark, documents(rows), tmp_dir)
    # With a single source the mix takes all.
    texts = {(i, text) for i, text in enumerate(own)} | {(None, made_up_text(99))}
    assert found == texts


def test_an_empty_table_gives_an_empty_result(spark, documents, tmp_dir):
    assert packed_texts(spark, documents([]), tmp_dir) == set()

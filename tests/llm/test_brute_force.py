"""Revisits, mixes, shards and secrets against plain loops over all rows, and empty tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from kiln.llm.mixing import mix, targets
from kiln.llm.packing import pack_documents
from kiln.llm.revisits import resolve_revisits
from kiln.llm.secrets import find_secrets
from kiln.llm.shards import assign_shards, fill_table
from kiln.llm.token_counts import count_tokens


def test_revisits_equal_a_search_of_all_earlier_responses(spark):
    random_ = random.Random(3)
    rows = []
    for i in range(400):
        tag, revisit = f'"{random_.randrange(3)}"', random_.random() < 0.6
        rows.append((
            f"r{i:03}", f"http://site.org/{random_.choice('aaaaab')}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i // 2),
            "revisit" if revisit else "response", 304 if revisit else random_.choice([200, 200, 500]), [("ETag", tag)] if random_.random() < 0.9 else [], f"d{i}",
        ))
    schema = "record_id string, url string, captured_at timestamp, record_type string, status int, headers array<struct<name:string,value:string>>, payload_digest string"
    found = {row.record_id: (row.response_id, row.outcome) for row in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    expected = {}
    for record, url, at, kind, _, headers, _ in rows:
        if kind != "revisit":
            continue
        full = [row for row in rows if row[3] == "response" and row[4] == 200 and row[1] == url and row[2] <= at]
        last = max(full, key=lambda row: (row[2], row[0]), default=None)
        known = last and last[5] and headers
        expected[record] = (last and last[0], "unknown" if not last else "unverified" if not known else "resolved" if last[5] == headers else "changed")
    assert found == expected


def test_a_mix_equals_serving_one_document_at_a_time(documents):
    random_ = random.Random(8)
    rows = [(i, "w " * random_.randrange(30), random_.choice("aaaabbc")) for i in range(300)]
    docs = documents(rows)
    found = {row.doc_id: row.copies for row in mix(docs).select("doc.doc_id", "copies").collect()}
    order = {row.doc_id: row.order for row in docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("order")).collect()}
    sizes = {i: len(text.split()) for i, text, _ in rows}
    totals = {name: sum(sizes[i] for i, _, source in rows if source == name) for name in "abc"}
    shares = dict(zip("abc", targets(list(totals.values()), [5, 2, 1], 3), strict=True))
    turns = []
    for name in "abc":
        sent = 0
        own = sorted((i for i, _, source in rows if source == name), key=order.get)
        for _ in range(3):
            for i in own:
                started, sent = sent / shares[name], sent + sizes[i]
                if sizes[i] and started <= 1:
                    turns.append((sent / shares[name], i))
    expected, budget = {i: int(not size) for i, size in sizes.items()}, sum(sizes.values())
    for _, i in sorted(turns):
        budget -= sizes[i]
        if budget < 0:
            break
        expected[i] += 1
    assert found == expected


def test_shards_claim_the_first_free_slot_of_their_own_order():
    names, slots = ["x", "y", "z"], 101
    wanted = {}
    for name in names:
        start, step = zlib.crc32(f"{name}/start".encode()) % slots, zlib.crc32(f"{name}/step".encode()) % (slots - 1) + 1
        wanted[name] = [(start + step * k) % slots for k in range(slots)]
    table = {}
    for turn in range(slots):
        name = names[turn % 3]
        table[next(slot for slot in wanted[name] if slot not in table)] = turn % 3
    assert fill_table(names, slots) == [table[slot] for slot in range(slots)]


def test_owned_secrets_equal_a_count_of_owners(documents):
    random_ = random.Random(6)
    # Made-up credentials; some are copied from source to source.
    values = [f"Key{random_.randrange(10**12):012}{letter * 8}" for letter in "abcdefghij"]
    rows = [(i, " ".join(random_.choices(values[: 1 + i % 10], k=3)), f"s{i % 10 if i % 3 else 0}") for i in range(80)]
    owners = defaultdict(set)
    for _, text, source in rows:
        for value in text.split():
            owners[value].add(source)
    for row in find_secrets(documents(rows)).collect():
        words = [(m[0], m.start(), m.end()) for m in re.finditer(r"\S+", rows[row.doc_id][1])]
        assert row.spans == ",".join(f"owned:{start}:{end}" for value, start, end in words if len(owners[value]) == 1)
        assert row.n_examples == sum(len(owners[value]) > 1 for value, _, _ in words)


def test_empty_tables_give_empty_results(documents):
    empty, folder = documents([]), os.environ["TOKENIZER_DIR"]
    assert pack_documents(empty, os.path.join(folder, "byte_bpe_50k.tiktoken"), end_id=2).count() == 0
    assert count_tokens(empty, os.path.join(folder, "piece_bpe_32k.model"), limit=10).count() == 0
    assert assign_shards(empty, "doc_id", ["a", "b"], 101).count() == 0

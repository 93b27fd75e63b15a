"""The digests of the corpus queries, worked out again in plain Python."""

import hashlib
import re
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from salesfact.llm import queries

# Invented texts with an address, a card number, and near and exact copies.
TEXTS = ["Write to jo@mail.example or call +1 555 123 4567 now", "card 4111 1111 1111 1111, host 10.0.0.1", None, "",
         "one two three four five six seven eight nine ten eleven", "x One two THREE four five six seven eight nine ten!",
         "One two three four five six seven eight nine ten eleven"]
ITEMS = [(7, "one two three four five six seven eight nine ten"), (10, "Jo mail"), (9, None), (12, "host")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_in_hexadecimal(spark, folder):
    for row in queries.near_duplicate_groups(spark, folder).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (TEXTS[row.doc_id] or "").lower())
        hashes = [xxh64_intdigest(" ".join(words[n:n + 4]), 42) for n in range(max(1, len(words) - 3)) if words]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}"
        assert row.component_id == {3: 2, 6: 4}.get(row.doc_id, row.doc_id)


def test_personal_data_checksums(spark, folder):
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    for doc_id, counts, found in ((0, (1, 0, 0, 1), [("email", "jo@mail.example"), ("phone", "+1 555 123 4567")]),
                                  (1, (0, 1, 1, 0), [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]),
                                  (2, (0,) * 4, []), (3, (0,) * 4, [])):
        row, text = rows[doc_id], TEXTS[doc_id] or ""
        spans = ",".join(f"{kind}:{text.index(s)}:{text.index(s) + len(s)}" for kind, s in found)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == counts
        assert row.spans == spans and row.base_sha256 == sha(spans)


def test_benchmark_checksums(spark, folder):
    expected = {0: (12, 2, "10"), 1: (None, 1, "12"), 2: (0, 0, ""), 3: (0, 0, ""), 4: (11, 10, "7"), 5: (11, 10, "7"),
                6: (11, 10, "7")}
    for row in queries.benchmark_overlap(spark, folder).collect():
        n_words, n_hit, items = expected[row.doc_id]
        assert n_words is None or row.n_words == n_words
        assert (row.n_hit, row.n_items, row.contaminated) == (n_hit, bool(items), n_hit > 0)
        assert row.items_sha256 == sha(items)


def test_shard_checksums(spark, folder):
    for row in queries.document_shards(spark, folder).collect():
        text = (TEXTS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(text) + 1, crc32(text), "key")

"""Sharding, near duplicates, top-k search and benchmark passages against brute force."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesfact.llm.decontaminate import character_spans, find_benchmark_passages, words_of
from salesfact.llm.sharding import assign_shards
from salesfact.llm.simhash import best_segments, linked_fingerprints, near_duplicates, simhash
from salesfact.llm.topk import top_k
from tests.llm.conftest import ODD_TEXTS


def test_shards_move_rows_only_to_the_new_one(spark, odd_documents, no_documents):
    many = spark.range(5000).selectExpr("id as doc_id", "cast(id as string) as text")
    for docs in (many, odd_documents):
        rows = assign_shards(docs, 7).collect()
        assert len(rows) == docs.count()
        slots = defaultdict(list)
        for row in rows:
            assert row.grown_shard in (row.shard, 7)
            slots[row.shard].append(row.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        if docs is many:
            assert len(slots) == 7 and max(map(len, slots.values())) < 850
            assert 500 < sum(r.grown_shard == 7 for r in rows) < 750
    assert assign_shards(no_documents).count() == 0


def test_simhash_by_the_bit():
    text = "A b\tC d e f\nÉ g"
    words = "a b c d e f É g".split(" ")
    hashes = [xxh64_intdigest(" ".join(words[n:n + 4]), 42) for n in range(5)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash(text) == bits
    assert simhash("One two") == xxh64_intdigest("one two", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_every_close_pair_of_fingerprints_is_linked(spark):
    chance = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        one = chance.getrandbits(64)
        prints |= {one} | {one ^ sum(1 << b for b in chance.sample(range(64), n)) for n in range(1, 7)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    assert [best_segments(n, 4) for n in (10 ** 5, 10 ** 9)] == [3, 6]
    for distance, segments in ((3, None), (4, None), (4, 5), (4, 6), (3, 4)):
        links = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"),
                                    distance, segments)
        expected = {(a, b) for a in signed for b in signed
                    if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        assert {(r.u, r.v) for r in links.collect()} == expected


def test_fingerprint_keys_are_never_broadcast(spark):
    few = spark.range(50).selectExpr("xxhash64(id) as fingerprint")
    plan = linked_fingerprints(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_documents.count()
    assert group[0] == group[1] == group[2] == 0        # texts without words
    assert group[3] == group[4] == 3 and group[5] == group[6] == 5
    assert near_duplicates(no_documents).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("salesfact.llm.topk.CANDIDATE_BLOCK", 30)
    chance = np.random.default_rng(4)
    rows = [(n, (chance.integers(-3, 4, 6) / 4).tolist()) for n in range(200)]      # many ties
    rows += [(904, []), (905, [9.0]), (20, rows[20][1]), (40, rows[41][1]), (33, rows[33][1]), (33, [2.0] * 6)]
    # Huge numbers: scores beyond 64 bits, of either sign, and close to one another.
    rows += [(910, [2.0 ** 23] * 6), (911, [-(2.0 ** 60), 1.0]), (912, [2.0 ** 60, 1.0]), (920, [2.0 ** 100] * 6),
             (913, [2.0 ** 60, 1.25])]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = sorted(map(tuple, top_k(table, F.col("vec_id") % 20 == 0).collect()))
    expected = []
    for query in sorted({n for n, _ in rows if n % 20 == 0}):
        score: dict[int, int] = {}
        for own in (v for n, v in rows if n == query):
            for n, v in rows:
                if n != query:
                    product = sum(int(np.floor(256 * a)) * int(np.floor(256 * b)) for a, b in zip(own, v))
                    score[n] = max(product, score.get(n, product))
        best = sorted(score, key=lambda n: (-score[n], n))[:5]
        expected += [(query, rank, n, score[n] if abs(score[n]) < 1 << 63 else None)
                     for rank, n in enumerate(best, 1)]
    assert found == expected
    assert top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_benchmark_passages_equal_brute_force(spark, monkeypatch):
    chance = random.Random(6)
    word = lambda: chance.choice("ab be cé d3 e F g h".split())
    items = [(n, " ".join(word() for _ in range(n % 9))) for n in range(25)] + [(50, None), (51, "ab, BE!")]
    texts = [" ".join(word() for _ in range(n)) for n in range(0, 240, 4)] + ODD_TEXTS[:8]
    texts += [texts[40]] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for chars in (16_000_000, 40):      # one pass, and several
        monkeypatch.setattr("salesfact.llm.decontaminate.PASS_CHARS", chars)
        for row in find_benchmark_passages(docs, bench, window=5).collect():
            words, hit, owners = words_of(texts[row.doc_id]), set(), set()
            for item, text in items:
                own = words_of(text)
                for at in range(max(1, len(own) - 4) if own else 0):
                    phrase = own[at:at + 5]
                    for start in range(len(words) - len(phrase) + 1):
                        if words[start:start + len(phrase)] == phrase:
                            hit.update(range(start, start + len(phrase)))
                            owners.add(str(item))
            assert row.n_words == len(words) and row["items"] == sorted(owners)
            assert {w for s in row.word_spans for w in range(s.start, s.end)} == hit
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
    assert not any(r["items"] for r in find_benchmark_passages(docs, bench.limit(0)).collect())


def test_benchmark_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "x a b c y d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "a b c"), (4, "d e f")], "item_id long, text string")
    row, = find_benchmark_passages(docs, bench).collect()
    assert [tuple(s) for s in row["word_spans"]] == [(1, 4), (5, 8)] and row["items"] == ["4"]


def test_character_spans():
    assert character_spans("A, bé c!", [{"start": 1, "end": 3}]) == [{"start": 3, "end": 7}]

"""The trie of conversation openings against a dictionary of all prefixes."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from salesfact.llm import conversations
from salesfact.llm.conversations import SpillingQueue, conversation_trie, ending_checksums

KIND = "conv_id long, turn long, role string, text string, depth int, node string"


def brute_force(turns: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv_id in sorted(turns):
        for depth in range(len(turns[conv_id]) + 1):
            members[tuple(turns[conv_id][:depth])].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1])
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return Counter((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path],
                    leaves[path], saved[path],
                    hashlib.sha256(",".join(str(c) for c in ids if len(turns[c]) == len(path)).encode())
                    .hexdigest()) for path, ids in members.items())


@pytest.mark.parametrize("limit", [3, 1000])
def test_trie_equals_all_prefixes(spark, monkeypatch, limit):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 4)
    chance = random.Random(limit)
    # Invented turns of few kinds, so that many conversations share long openings.
    turns = {c: [(chance.choice(["user", ""]), chance.choice(["", "hi", "dé", "ok then"]))
                 for _ in range(chance.randint(0, 12))] for c in range(0, 90)}
    turns |= {100 + n: turns[7] for n in range(20)} | {300: turns[7] * 3}
    rows = [(c, n or None, role or None, text or None, 9, "x")
            for c, own in turns.items() for n, (role, text) in enumerate(own)]
    chance.shuffle(rows)
    frame = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, "y")], KIND)
    trie = conversation_trie(frame, spark.createDataFrame([(c,) for c in [*turns, None]], "conv_id long"), limit)
    found = trie.nodes.join(ending_checksums(trie.endings), "node", "left").drop("node").fillna(
        hashlib.sha256(b"").hexdigest(), "ends_sha256")
    assert Counter(map(tuple, found.collect())) == brute_force(turns)
    assert trie.endings.count() == len(turns)


def test_no_conversations(spark):
    trie = conversation_trie(spark.createDataFrame([], KIND))
    assert trie.nodes.count() == trie.endings.count() == 0


def test_queue_gives_back_what_it_spilled():
    chance = random.Random(2)
    queue, expected = SpillingQueue(limit=7), defaultdict(lambda: [0, 0])
    for _ in range(500):
        address, total = (-chance.randint(0, 5), chance.choice("abc")), (1, chance.randint(0, 9))
        queue.push(address, total)
        expected[address] = [a + b for a, b in zip(expected[address], total)]
    for address in sorted(expected):
        assert list(queue.take(address)) == expected[address]
    assert queue.take((1, "a")) == (0, 0)

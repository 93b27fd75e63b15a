"""The trie of conversation openings: what conversations share, and what caching it would save.

Conversations that begin with the same turns share a path from the root.  Totals of subtrees are
added up by time-forward processing: nodes are sorted by falling depth, and each passes its total to
its parent through a priority queue that spills to disk.  Subtrees with few conversations are
dealt to tasks as whole shards; what their roots pass on is then added up in the few nodes above.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize
from salesfact.operators.ordering import global_row_number

# Conversations below a shard's root at most; the nodes above have more of them each.
SHARD_CONVERSATIONS = 1000
# Neighbouring turns of a conversation whose signs are added up together.
BLOCK_TURNS = 4096
# Totals that a task's queue holds in memory.
QUEUE_ITEMS = 500_000


class SpillingQueue:
    """Totals addressed to nodes, taken out in the order of their addresses."""

    def __init__(self, limit: int = QUEUE_ITEMS):
        self._limit, self._heap, self._spilled = limit, [], 0
        self._runs: list[tuple] = []        # the next item of each sorted run on disk

    def push(self, address: tuple, total: tuple[int, int]) -> None:
        if len(self._heap) >= self._limit:
            self._spill()
        heapq.heappush(self._heap, (address, total))

    def take(self, address: tuple) -> tuple[int, int]:
        """The sum of all totals for an address; none may be left for an earlier one."""
        leaves = saved = 0
        for items in (self._heap, self._runs):
            while items and items[0][0] == address:
                found = heapq.heappop(items)
                leaves, saved = leaves + found[1][0], saved + found[1][1]
                if items is self._runs:
                    self._follow(found[2], found[3])
        return leaves, saved

    def _spill(self) -> None:
        # The task's own scratch space: the file is gone when the task ends, however it ends.
        run = tempfile.TemporaryFile()
        self._heap.sort()
        for item in self._heap:
            pickle.dump(item, run)
        run.seek(0)
        self._heap, self._spilled = [], self._spilled + 1
        self._follow(self._spilled, run)

    def _follow(self, number: int, run) -> None:
        """Show the next item of a sorted run."""
        try:
            heapq.heappush(self._runs, (*pickle.load(run), number, run))
        except EOFError:
            run.close()


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of (node, parent, depth, leaves, saved, is_top), which come by falling depth and node."""
    queue = SpillingQueue()
    for batch in batches:
        found = []
        for node, parent, depth, leaves, saved, is_top in zip(*map(pa.Array.to_pylist, batch.columns)):
            below = queue.take((-depth, node))
            total = leaves + below[0], saved + below[1]
            found.append(total)
            if not is_top:
                queue.push((1 - depth, parent), total)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array([t[n] for t in found], pa.int64())
                                                 for n in range(2))],
            ["node", "parent", "n_leaves", "saved_tokens"])


_TOTALS = "node string, parent string, n_leaves long, saved_tokens long"


@dataclass(frozen=True)
class ConversationTrie:
    """nodes, one row each, and endings: conv_id and the node where that conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def _node(depth: str, *signs: str) -> F.Column:
    return F.expr(f"md5(concat_ws(':', {', '.join((depth, *signs))}))")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Each turn's depth, node and parent node, with n_chars and whether the conversation ends there.

    A node stands for all turns up to there: its name is made from sums of hashes of every turn
    with its place, 128 bits in all.  Sums can be added up in blocks, however long a conversation is.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.length(text).cast("long").alias("n_chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    turns = global_row_number(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"),
                                      F.col("a")])
    spans = turns.groupBy("conv_id").agg(F.min("row_number").alias("first"), F.count("*").alias("turns"))
    signed = turns.join(spans, "conv_id").selectExpr(
        "conv_id", "n_chars", "row_number - first + 1 as depth", "turns", "a", "b")
    signed = signed.selectExpr(
        "conv_id", "n_chars", "depth", "depth = turns as ends", f"floor(depth / {BLOCK_TURNS}) as block",
        "cast(xxhash64(depth, a, b) as decimal(20,0)) as a",
        "cast(xxhash64(b, depth, a) as decimal(20,0)) as b")
    block = Window.partitionBy("conv_id", "block").orderBy("depth")
    summed = signed.select("*", F.sum("a").over(block).alias("a_sum"), F.sum("b").over(block).alias("b_sum"))
    later = (signed.groupBy("conv_id", "block").agg(F.sum("a").alias("a_all"), F.sum("b").alias("b_all"))
             .selectExpr("conv_id", "block",
                         "sum(a_all) over (partition by conv_id order by block) - a_all as a_before",
                         "sum(b_all) over (partition by conv_id order by block) - b_all as b_before"))
    summed = summed.join(later, ["conv_id", "block"]).selectExpr(
        "*", "cast(a_sum + a_before as decimal(38,0)) as x", "cast(b_sum + b_before as decimal(38,0)) as y")
    return summed.select(
        "conv_id", "depth", "n_chars", "ends", _node("depth", "x", "y").alias("node"),
        _node("depth - 1", "cast(x - a as decimal(38,0))", "cast(y - b as decimal(38,0))").alias("parent"))


def conversation_trie(conversations: DataFrame, ids: DataFrame | None = None,
                      shard_conversations: int = SHARD_CONVERSATIONS) -> ConversationTrie:
    """The trie of (conv_id, turn, role, text), turns in order of ``turn``, null first.

    ``ids`` may name conversations (conv_id) without any turn, which end at the root.  A null role
    or text counts as empty; turns of equal number follow by role and a hash of the text; turns
    without a conv_id are left out, other columns too.  Repeated turns count as often as they are
    there.  Without conversations there is no node, not even the root.

    A node has conv_id (the smallest of its conversations), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in its subtree) and saved_tokens: by the characters
    of each node's last turn, what its subtree would not have to read again were every node read
    once.
    """
    paths = materialize(conversation_paths(conversations), "conversation-paths")
    every = paths.where("depth = 1").select("conv_id")
    without = None
    if ids is not None:
        ids = ids.where("conv_id is not null").select("conv_id").distinct()
        without = ids.join(every, "conv_id", "left_anti")
        every = every.unionByName(without)
    top = _node("0", "0", "0")
    root = (every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(top.alias("node"), F.lit(None).cast("string").alias("parent"),
                    F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
                    F.lit(0).cast("long").alias("n_chars")))
    nodes = materialize(paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("n_chars").alias("n_chars")).unionByName(root), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children", "alone"])

    # One conversation's own turns end in one leaf and save nothing: only shared nodes add up.
    shared = materialize(nodes.where("n_convs > 1").selectExpr(
        "node", "parent", "depth", "conv_id", "n_convs",
        "if(n_children = 0, 1, alone) as leaves", "(n_convs - 1) * n_chars as saved"), "shared-nodes")
    is_small = (F.col("n_convs") <= shard_conversations) & (F.col("depth") > 0)
    small = shared.where(is_small)
    # The first small node on its way tells a conversation's shard.
    shards = (paths.select("conv_id", "node").join(small.select("node", "depth"), "node")
              .groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard")))
    order = [F.desc("depth"), "node"]
    within = materialize(
        small.join(shards, "conv_id").repartition("shard").sortWithinPartitions(*order)
        .selectExpr("node", "parent", "depth", "leaves", "saved", "node = shard as is_top")
        .mapInArrow(_pass_up, _TOTALS), "shard-totals")
    passed = (within.join(small.select("node"), within.parent == small.node, "left_anti")
              .groupBy(F.col("parent").alias("node"))
              .agg(F.sum("n_leaves").alias("more"), F.sum("saved_tokens").alias("more_saved")))
    # Each node left but the root has over a thousand conversations: few enough for one sorted pass.
    above = (shared.where(~is_small).join(passed, "node", "left")
             .fillna(0, ["more", "more_saved"]).repartition(1).sortWithinPartitions(*order)
             .selectExpr("node", "parent", "depth", "leaves + more as leaves", "saved + more_saved as saved",
                         "parent is null as is_top").mapInArrow(_pass_up, _TOTALS))
    totals = within.unionByName(above).drop("parent")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(totals, "node", "left").join(parents, "parent", "left")
             .selectExpr("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                         "coalesce(n_leaves, 1) as n_leaves", "coalesce(saved_tokens, 0) as saved_tokens"))
    endings = paths.where("ends").select("conv_id", "node")
    if without is not None:
        endings = endings.unionByName(without.select("conv_id", top.alias("node")))
    return ConversationTrie(nodes, endings)


def ending_checksums(endings: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, ascending, of the conversations that end at each node.

    Ids stream through the hash in order, so a node where very many end needs no memory for them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for now, conv_id in zip(*map(pa.Array.to_pylist, batch.columns)):
                if now != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = now, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield _checksums(done)
        if node is not None:
            yield _checksums([(node, state.hexdigest())])

    def _checksums(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[n] for row in rows], pa.string()) for n in range(2)], ["node", "ends_sha256"])

    return (endings.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(digest, "node string, ends_sha256 string"))

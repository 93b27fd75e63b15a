"""Exact top-k search by inner product, a term at a time.

Candidates are dealt to blocks and queries are copied to every block, as there are far fewer of
them.  A task turns a block into postings, lets each query add up its scores there and keeps the
best.  A last step merges these.  Memory depends on the block size only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize

# Candidates of a block, and the most tasks that blocks are dealt to.
CANDIDATE_BLOCK = 8192
MOST_TASKS = 20_000
# Scores whose parts stay below this fit into 64 bits.
_NARROW = float(1 << 62)
# Added to wider scores, whose digits then sort like numbers; doubles give no wider ones.
_SHIFT = 10 ** 700

_FOUND = "query_id {0}, vec_id {0}, score long, beyond int, digits string"


class Postings:
    """A block of candidates by term: which have it, and with what weight."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], [vectors[n] for n in order]
        self.firsts = np.flatnonzero(np.append(True, self.ids[1:] != self.ids[:-1]))
        length = np.array([len(x) for x in vectors])
        row, weight = np.repeat(np.arange(len(ids)), length), np.concatenate(vectors)
        term = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        row, weight, term = row[weight != 0], weight[weight != 0], term[weight != 0]
        order = np.argsort(term, kind="stable")
        self.row, self.weight = row[order], weight[order]
        self.bounds = np.searchsorted(term[order], np.arange(length.max(initial=0) + 1))
        self.largest = float(abs(weight).max(initial=0))
        self._whole = {False: self.weight.astype(np.int64)} if self.largest < _NARROW else {}

    def _weights(self, wide: bool) -> np.ndarray:
        if wide not in self._whole:
            self._whole[wide] = np.array([int(x) for x in self.weight], object)
        return self._whole[wide]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids but the query's own, and their scores; ties keep smaller ids."""
        wide = len(query) * float(abs(query).max(initial=0)) * self.largest >= _NARROW \
            or float(abs(query).max(initial=0)) >= _NARROW
        weights = self._weights(wide or self.largest >= _NARROW)
        score = np.zeros(len(self.ids), weights.dtype)
        for at in np.flatnonzero(query[:len(self.bounds) - 1]).tolist():
            own = slice(self.bounds[at], self.bounds[at + 1])
            if own.stop - own.start == len(score):
                score += int(query[at]) * weights[own]
            else:
                # A candidate is in a term's postings once, so this adds to each score once.
                score[self.row[own]] += int(query[at]) * weights[own]
        ids = self.ids[self.firsts]
        if len(ids) < len(score):       # rows that share an id count with their best score
            score = np.maximum.reduceat(score, self.firsts)
        allowed = np.flatnonzero(ids != query_id)
        if len(allowed) > k:
            score, ids = score[allowed], ids[allowed]
            least = np.partition(score, len(score) - k)[len(score) - k]
            above = np.flatnonzero(score > least)
            allowed = np.concatenate([above, np.flatnonzero(score == least)[:k - len(above)]])
        return ids[allowed], score[allowed]


def _search(k: int, scale: int, kind: pa.DataType):
    """Best matches of rows (block, asks, vec_id, embedding): each block's candidates, then queries."""

    def whole(embedding: pa.ListScalar) -> np.ndarray:
        return np.floor(embedding.values.to_numpy(zero_copy_only=False) * scale)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, candidates, groups = None, [], []
        for batch in batches:
            found: list[tuple] = []
            for number, asks, vec_id, embedding in zip(
                    *(column.to_pylist() for column in batch.columns[:3]), batch.column(3)):
                if number != block:
                    block, candidates, groups = number, [], []
                if not asks:
                    candidates.append((vec_id, whole(embedding)))
                    continue
                if candidates:
                    # Vectors with huge numbers need slow arithmetic; the others are kept apart.
                    huge = [abs(v).max(initial=0) >= 1 << 24 for _, v in candidates]
                    groups = [Postings(np.array([i for i, _ in part]), [v for _, v in part])
                              for part in ([c for c, h in zip(candidates, huge) if h == one]
                                           for one in (False, True)) if part]
                    candidates = []
                query = whole(embedding)
                for group in groups:
                    for match, score in zip(*map(np.ndarray.tolist, group.best(vec_id, query, k))):
                        beyond = (score >= 1 << 63) - (score < -1 << 63)
                        found.append((vec_id, match, None if beyond else score, beyond,
                                      str(_SHIFT + score) if beyond else None))
            types = [kind, kind, pa.int64(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in found], t) for n, t in enumerate(types)],
                ["query_id", "vec_id", "score", "beyond", "digits"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query among all other vectors.

    ``vectors`` has vec_id, a whole number, and embedding; components become floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.  Vectors that are
    null, have a null id or hold a null or non-finite component take no part.  Shorter vectors count as
    padded with zeros.  Rows that share a vec_id are one vector with several readings: a match is there
    once, with the best score of any of them, and never matches itself.  All scores are ranked
    exactly; one that has no place in 64 bits is returned as null.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    usable = materialize(usable.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    blocks = max(1, -(-usable.count() // CANDIDATE_BLOCK))
    candidates = usable.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
                               F.lit(False).alias("asks"), "vec_id", "embedding")
    queries = usable.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                          "asks", "vec_id", "embedding")
    key = usable.schema["vec_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32()}[key]
    found = (candidates.unionByName(queries).repartition(min(blocks, MOST_TASKS), "block")
             .sortWithinPartitions("block", "asks").mapInArrow(_search(k, scale, kind), _FOUND.format(key)))
    best = Window.partitionBy("query_id").orderBy(F.desc("beyond"), F.desc("digits"), F.desc("score"), "vec_id")
    # Both steps need each query's matches together, so they are moved once.
    return (found.repartition("query_id").groupBy("query_id", "vec_id")
            .agg(F.max(F.struct("beyond", "digits", "score")).alias("best"))
            .select("query_id", "vec_id", "best.*")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

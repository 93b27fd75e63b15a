"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints of 64 bits are cut into so few pieces that, for two linked ones, some piece differs by
at most one bit.  Every fingerprint is indexed by its whole pieces and by each piece with one bit
left out; fingerprints that meet under such a key are compared in full.  A piece is one segment or,
among very many fingerprints, several smaller ones, which make longer keys that fewer share.
Only distinct fingerprints are compared, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesfact.operators.components import connected_components
from salesfact.operators.lineage import materialize

BITS = 64
SEED = 42


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Fewer words than
    a shingle form one shingle; no words, and a null text, give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    start = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    last = max(1, len(words) - shingle_words + 1)
    ends = (start[shingle_words:] - 1).tolist() or [len(joined)]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in
                          zip(start[:last].tolist(), ends)), "<u8", last)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > last, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit integer, of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        hashed, f"doc_id {key}, fingerprint long")


def pieces(distance: int, segments: int) -> list[int]:
    """Bit masks of pieces of which two fingerprints so close have one in common but for one bit.

    With few segments each is a piece.  With more of them than ``distance``, all choices of as many
    segments as stay whole but for one bit, however the differing bits lie.
    """
    edges = [BITS * n // segments for n in range(segments + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(masks, max(1, segments - distance + 1))]


def best_segments(fingerprints: int, distance: int) -> int:
    """The number of segments with the least keys and comparisons for so many fingerprints."""

    def work(segments: int) -> float:
        masks = pieces(distance, segments)
        bits = masks[0].bit_count()
        return fingerprints * len(masks) * bits + fingerprints ** 2 / 4 * len(masks) * bits / 2 ** (bits - 1)

    return min([distance // 2 + 1, *range(distance + 1, distance + 4)], key=work)


def linked_fingerprints(distinct: DataFrame, distance: int = 4, segments: int | None = None) -> DataFrame:
    """Pairs u < v of ``distinct`` fingerprints at most ``distance`` bits apart, perhaps repeated.

    Where a piece differs in one bit, the side with a 0 there meets the side with a 1, so a pair
    meets once a piece and not once for each of its bits.  The links don't depend on ``segments``,
    which is either distance // 2 + 1 or larger than ``distance``.
    """
    masks = pieces(distance, segments or best_segments(distinct.count(), distance))
    signed = ", ".join(f"{m - (1 << BITS) if m >> (BITS - 1) else m}L" for m in masks)

    def keys(side: str, name: str) -> DataFrame:
        return distinct.select(F.col("fingerprint").alias(name), F.expr(f"""inline(flatten(transform(
            array({signed}), (mask, n) -> concat(
                array(named_struct('part', n * {BITS + 1} + {BITS}, 'rest', fingerprint & mask)),
                transform(filter(sequence(0, {BITS - 1}), p -> (shiftright(mask & {side}, p) & 1) = 1),
                          p -> named_struct('part', n * {BITS + 1} + p,
                                            'rest', fingerprint & mask & ~shiftleft(1L, p)))))))"""))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    a, b = keys("~fingerprint", "a"), keys("fingerprint", "b")
    is_whole = F.col("part") % (BITS + 1) == BITS
    # The planner takes the keys to be as few as the fingerprints and would send all of them to every task.
    return (a.join(b.hint("merge"), ["part", "rest"]).where(near & (~is_whole | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document of (doc_id, text) with the group of near-duplicates it belongs to.

    Returns doc_id, fingerprint (signed 64-bit) and component_id: the smallest doc_id reachable
    over links of at most ``distance`` bits, the document itself included.  Texts without words
    share fingerprint 0 and are linked like any other.  A null doc_id never names a group unless
    all of the group's are null.  Other columns are left out; an empty table gives no rows.
    """
    rows = materialize(fingerprints(documents, shingle_words), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                           "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    member = distinct.join(roots.select(F.col("u").alias("fingerprint"), F.col("v").alias("root")),
                           "fingerprint", "left")
    member = member.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

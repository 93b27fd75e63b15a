"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised, closed with an end id and, where longer than a sequence,
cut into pieces.  Neighbouring pieces are packed where they are made, and sequences that
come out full are final, so most ids never move.  The other pieces are packed by hierarchical
best fit: every group of pieces is packed on its own, nearly full sequences are final, and the
emptiest ones travel up a tree where they are packed again, each as one item.  Best fit leaves
at most one sequence per group half empty, so only a bounded number has to travel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesfact.llm.encoding import chunk_encoder
from salesfact.operators.lineage import materialize

# Pieces packed together in the first round, and groups merged in each later one.
GROUP_PIECES = 4096
FAN_IN = 16
# Chunks the encoder remembers; packing also holds the pieces' ids in memory.
CACHED_CHUNKS = 250_000


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into pieces of at most ``capacity``.

    A null or empty text is the end id alone.  Returns doc_id, piece (from 0), start (ids of
    the document before the piece), length and ids_crc32, and with ``keep_ids`` also ids, as
    little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer, CACHED_CHUNKS)
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                rows, pieces = [], []
                for row, ids in enumerate(encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        rows.append(row)
                        pieces.append((number, at // 4, len(piece) // 4, zlib.crc32(piece), piece))
                number, start, length, crc, ids = zip(*pieces)
                columns = {"doc_id": part.column(0).take(pa.array(rows)),
                           "piece": pa.array(number, pa.int32()),
                           "start": pa.array(start, pa.int64()),
                           "length": pa.array(length, pa.int64()),
                           "ids_crc32": pa.array(crc, pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array(ids, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, "
              "start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit of ``sizes``, largest first: the bin and offset of each, and the fill of each bin.

    Bins are kept by free space; a bit mask of the spaces in use finds the tightest in one step.
    """
    where, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    fill: list[int] = []
    by_space: dict[int, list[int]] = {}
    spaces = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            bins = by_space[space]
            number = bins.pop()
            if not bins:
                spaces &= ~(1 << space)
        else:
            space, number = capacity, len(fill)
            fill.append(0)
        where[item], offset[item] = number, fill[number]
        fill[number] += size
        left = space - size
        if left:
            by_space.setdefault(left, []).append(number)
            spaces |= 1 << left
    return where, offset, np.array(fill, np.int64)


def _round(pieces: DataFrame, level: int, capacity: int) -> DataFrame:
    """Pack each group's units (pieces, or sequences of an earlier round) by best fit."""

    def pack(table: pa.Table) -> pa.Table:
        unit = table["sequence_id"].to_numpy()
        group = int(table["group"][0].as_py())
        _, first, inverse = np.unique(unit, return_index=True, return_inverse=True)
        sizes = np.bincount(inverse, weights=table["length"].to_numpy()).astype(np.int64)
        where, offset, fill = best_fit(sizes, capacity)
        emptiest = np.argsort(fill, kind="stable")[:FAN_IN]
        travels = np.zeros(len(fill), bool)
        travels[emptiest[fill[emptiest] < capacity]] = True
        number = where[inverse]
        out = {"sequence_id": pa.array((level << 56) + (group << 24) + number),
               "offset": pa.array(table["offset"].to_numpy() + offset[inverse]),
               "open": pa.array(travels[number])}
        for name, column in out.items():
            table = table.set_column(table.schema.get_field_index(name), name, column)
        return table

    return pieces.groupBy("group").applyInArrow(pack, pieces.schema)


def _fill_nearby(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack neighbouring pieces by best fit; those in sequences that are not full stay ``_open``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, GROUP_PIECES):
                part = batch.slice(first, GROUP_PIECES)
                where, offset, fill = best_fit(part.column("length").to_numpy(), capacity)
                # A sequence is named after one of its rows; later rounds give numbers from 0 up.
                names = np.empty(len(fill), np.int64)
                names[where] = -1 - part.column("_row").to_numpy()
                columns = dict(zip(part.schema.names, part.columns))
                yield pa.RecordBatch.from_pydict(columns | {
                    "sequence_id": pa.array(names[where]), "offset": pa.array(offset),
                    "_open": pa.array(fill[where] < capacity)})

    added = StructType().add("sequence_id", "long").add("offset", "long").add("_open", "boolean")
    return pieces.mapInArrow(pack, StructType(pieces.schema.fields + added.fields))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces of at most ``capacity`` into as few sequences as best fit needs.

    Adds sequence_id and offset (the place in the sequence, without gaps from 0).  An empty
    table gives an empty result, and equal rows are pieces of their own.  Columns of the input named
    like the added ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_row", "_open").withColumn("_row", F.monotonically_increasing_id())
    pieces = materialize(_fill_nearby(pieces, capacity), "token-pieces")
    full = pieces.where("not _open").drop("_row", "_open")
    pieces = pieces.where("_open").drop("sequence_id", "offset", "_open")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    # Only lengths go through the rounds; the pieces themselves wait for their places.
    todo = pieces.select(
        "_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("group"),
        F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("open"))
    done, level = [], 0
    while True:
        packed = materialize(_round(todo, level, capacity), "packed-sequences")
        if groups == 1:
            done.append(packed)
            break
        done.append(packed.where(~F.col("open")))
        groups, level = -(-groups // FAN_IN), level + 1
        todo = packed.where("open").withColumn("group", F.floor(F.col("group") / FAN_IN))
    places = reduce(DataFrame.unionByName, done).select("_row", "sequence_id", "offset")
    return full.unionByName(pieces.join(places, "_row").drop("_row"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack them: one row per piece with its place."""
    return pack_pieces(token_pieces(documents, tokenizer, capacity, end_id, keep_ids), capacity)

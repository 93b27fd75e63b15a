"""Store token ids in compact files and read them back.

Documents are dealt to files by ascending doc_id.  A file is a Parquet table of frames; a frame
holds whole documents, whose ids are cut into blocks that are range-coded on their own and carry
a checksum.  Spark's writer and reader move the frames, so any storage Spark knows will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesfact.llm.encoding import chunk_encoder
from salesfact.llm.range_coder import BLOCK_IDS, checksum, decode_blocks, encode_blocks

# Ids of a frame, unless one document has more, and of the frames coded side by side.
FRAME_IDS = 64 * BLOCK_IDS
BATCH_IDS = 2048 * BLOCK_IDS

_BLOCKS = pa.list_(pa.struct([("n_ids", pa.int32()), ("checksum", pa.int64()),
                              ("code", pa.binary())]))


def _frames(documents: list[tuple]) -> list[list[tuple]]:
    """Documents (key, ids) in order, as lists of about ``FRAME_IDS`` ids."""
    frames, size = [[]], 0
    for key, ids in documents:
        if frames[-1] and size + len(ids) > FRAME_IDS:
            frames.append([])
            size = 0
        frames[-1].append((key, ids))
        size += len(ids)
    return frames


def write_ids(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every text of (doc_id, text), add ``end_id`` and write the ids below ``path``.

    A null or empty text is the end id alone; an empty table writes no frames.  Ids must be below
    65,536.  The folder must not exist yet.
    """
    end = np.array([end_id], "<u4").tobytes()
    key = documents.schema["doc_id"].dataType

    def code(documents: list[tuple], start: int, part: int, kind: pa.DataType) -> pa.RecordBatch:
        frames = _frames(documents)
        joined = [np.concatenate([ids for _, ids in frame]) for frame in frames]
        blocks = [[ids[at:at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS)]
                  for ids in joined]
        codes = iter(encode_blocks([block for frame in blocks for block in frame]))
        sizes = np.array([len(ids) for ids in joined])
        return pa.RecordBatch.from_arrays([
            pa.array([part] * len(frames), pa.int32()),
            pa.array(start + np.cumsum(sizes) - sizes, pa.int64()),
            pa.array([[k for k, _ in frame] for frame in frames], pa.list_(kind)),
            pa.array([[len(ids) for _, ids in frame] for frame in frames], pa.list_(pa.int64())),
            pa.array([[{"n_ids": len(b), "checksum": checksum(b), "code": next(codes)}
                       for b in frame] for frame in blocks], _BLOCKS)],
            ["part", "start", "doc_ids", "lengths", "blocks"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(tokenizer), TaskContext.get().partitionId()
        waiting, size, start, kind = [], 0, 0, None
        for batch in batches:
            kind = batch.column(0).type
            for first in range(0, batch.num_rows, 2048):
                rows = batch.slice(first, 2048)
                for doc_id, ids in zip(rows.column(0).to_pylist(),
                                       encoder.encode(rows.column(1).to_pylist())):
                    ids = np.frombuffer(ids + end, "<u4")
                    waiting.append((doc_id, ids))
                    size += len(ids)
                    if size >= BATCH_IDS:
                        yield code(waiting, start, part, kind)
                        waiting, size, start = [], 0, start + size
        if waiting:
            yield code(waiting, start, part, kind)

    name = key.simpleString()
    # The row's number lets documents of one id, or without any, go to several files.
    (documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
     .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .mapInArrow(encode, f"part int, start long, doc_ids array<{name}>, lengths array<long>, "
                         "blocks array<struct<n_ids: int, checksum: long, code: binary>>")
     .write.parquet(path))


def read_ids(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """Read files of ``write_ids``: doc_id, start, n_tokens, ids_crc32 and, if kept, ids.

    start counts the ids of all documents before, across files; ids are little-endian unsigned
    32-bit integers.  A block that doesn't decode to its checksum raises an error.
    """
    frames = spark.read.parquet(path)
    key = frames.schema["doc_ids"].dataType.elementType.simpleString()
    parts = frames.groupBy("part").agg(F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                          .alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                some, size = [], 0
                while at < batch.num_rows and (not some or size < BATCH_IDS):
                    frame = {n: batch.column(i)[at].as_py() for i, n in enumerate(batch.schema.names)}
                    some.append(frame)
                    size += sum(frame["lengths"])
                    at += 1
                yield documents_of(some, batch.schema.field("doc_ids").type.value_type)

    def documents_of(frames: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        blocks = [b for frame in frames for b in frame["blocks"]]
        decoded = decode_blocks([b["code"] for b in blocks], [b["n_ids"] for b in blocks])
        for ids, block in zip(decoded, blocks):
            if checksum(ids) != block["checksum"]:
                raise ValueError("a block of token ids is damaged")
        rows, next_block = [], 0
        for frame in frames:
            own = decoded[next_block:next_block + len(frame["blocks"])]
            next_block += len(own)
            data, at = np.concatenate(own).tobytes(), 0
            for doc_id, length in zip(frame["doc_ids"], frame["lengths"]):
                ids = data[4 * at:4 * (at + length)]
                rows.append((doc_id, frame["part"], frame["start"] + at, length, crc32(ids),
                             ids if keep_ids else None))
                at += length
        types = [kind, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)],
            ["doc_id", "part", "start", "n_tokens", "ids_crc32", "ids"])

    found = frames.mapInArrow(decode, f"doc_id {key}, part int, start long, n_tokens long, "
                                      "ids_crc32 long, ids binary")
    columns = ["doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"]
    return found.join(before, "part").select(*columns, *["ids"] * keep_ids)

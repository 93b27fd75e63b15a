"""Assign documents to shards by jump consistent hashing, with DataFrame functions only.

A document's shard depends on its key and the number of shards.  When a shard is
appended, only the documents that belong in it move.  No table of the ring is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize

# Neighbouring rows that are numbered together; a shard's places are then added up by block.
BLOCK_ROWS = 2048


def jump_hash(key: str, shards: int) -> Column:
    """The shard, from 0, of column ``key`` among ``shards``.

    The key jumps from shard b to floor((b + 1) / u) while that exists, where u in (0, 1] is
    drawn by hashing the key with b.  Every jump goes up, so ``shards`` steps always suffice.
    A null key hashes like any other value.
    """
    draw = f"((xxhash64({key}, at.next) & 9007199254740991) + 1) / 9007199254740992D"
    return F.expr(f"""aggregate(
        sequence(1, {shards}),
        named_struct('shard', 0D, 'next', 0D),
        (at, i) -> if(at.next < {shards},
                      named_struct('shard', at.next, 'next', floor((at.next + 1) / ({draw})) + 0D),
                      at),
        at -> cast(at.shard as int))""")


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document of (doc_id, text) with its shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32, law
    ("key"), shard, slot (from 0 in each shard, without gaps) and grown_shard, the shard once one
    more is appended.  Other columns are left out, repeated rows keep a slot each and an empty
    table gives none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_hash("doc_id", shards).alias("shard"),
        jump_hash("doc_id", shards + 1).alias("grown_shard"))
    # A written table gives every row a lasting position, however often a task is run again.
    rows = materialize(rows, "shards").select(
        "*", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"))
    rows = rows.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))
    blocks = rows.groupBy("file", "block", "shard").agg(F.count("*").alias("n"))
    before = blocks.selectExpr(
        "file", "block", "shard",
        "sum(n) over (partition by shard order by file, block) - n as before")
    placed = rows.selectExpr(
        "*", "row_number() over (partition by file, block, shard order by row) - 1 as place")
    return placed.join(before, ["file", "block", "shard"]).select(
        "doc_id", "size", "text_crc32", "law", "shard",
        (F.col("before") + F.col("place")).cast("long").alias("slot"), "grown_shard")

"""Ordering operators that never pull all rows, or all rows of one key, into one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
partition.  ``global_row_number`` instead range-partitions and sorts the
rows, tags them with ``monotonically_increasing_id`` (partition index in the
high bits, position in the low bits), materialises them in the checkpoint folder so
both passes see the same rows, counts rows per partition (one small row per
partition) and adds each partition's running offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize

_POSITION_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in the total order ``order`` as a bigint column."""
    tagged = materialize(df.orderBy(*order).withColumn("_mono_id", F.monotonically_increasing_id()),
                         "row-number")
    part = F.shiftright(F.col("_mono_id"), _POSITION_BITS)
    pos = F.col("_mono_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + pos + 1).cast("bigint"))
            .drop("_part", "_offset", "_mono_id"))


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], name: str) -> DataFrame:
    """Add a struct of ``values`` of the row just before, by ``order``, among those of the same ``key``.

    It is null for a key's first row.  Rows are sorted by key and order over all tasks, so that one key
    with most of the rows is spread as well; a part's first row of a key gets its values from the last
    one of an earlier part.  ``key`` and ``order`` together must be unique and not null.
    """
    parts = materialize(df.orderBy(key, *order).withColumn("_part", F.spark_partition_id()), "in-order")
    found = F.struct(*values)
    near = parts.withColumn(name, F.lag(found).over(Window.partitionBy("_part", key).orderBy(*order)))
    last = parts.groupBy(key, "_part").agg(F.max_by(found, F.struct(*order)).alias("_last"))
    # One row for each key and part that has it.
    before = last.select(key, "_part", F.lag("_last").over(Window.partitionBy(key).orderBy("_part")).alias("_before"))
    return (near.join(before.where("_before is not null"), [key, "_part"], "left")
            .withColumn(name, F.coalesce(name, "_before")).drop("_part", "_before").select(*df.columns, name))

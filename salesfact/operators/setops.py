"""Set operations on sales histories and raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize

# Hashes of repeated rows up to which they are sent to every task.
FEW_REPEATS = 1_000_000

ROW_NUMBER = "_row_number"


def append_by_name(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union aligned by column name, in the history's column order.

    Columns missing on one side become NULL; repeats are kept.
    """
    return history.unionByName(batch, allowMissingColumns=True).select(
        *history.columns, *[c for c in batch.columns if c not in history.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column, NULL equal to NULL, kept once.

    Spark's hash aggregation pre-aggregates on the map side, so exact copies
    collapse before the shuffle.
    """
    return df.dropDuplicates()


def distinct_wide_rows(df: DataFrame, few_repeats: int = FEW_REPEATS) -> DataFrame:
    """``distinct_rows`` for wide rows of which few are repeated.

    The rows are written once, compressed, and only their hashes are shuffled.  Rows whose hash no
    other row has are distinct as they are; just the others are grouped by all columns.
    """
    rows = materialize(df, "wide-rows")
    row_hash = F.xxhash64(*df.columns).alias("_hash")
    repeated = materialize(rows.groupBy(row_hash).count().where("count > 1").select("_hash"), "repeated-hashes")
    if repeated.count() > few_repeats:
        return distinct_rows(rows)
    hashed, repeated = rows.select("*", row_hash), F.broadcast(repeated)
    once, more = (hashed.join(repeated, "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return once.unionByName(distinct_rows(more))


def numbered(df: DataFrame) -> DataFrame:
    """Rows with a number of their own, for ``first_of_each``; write them before they are used."""
    return df.withColumn(ROW_NUMBER, F.monotonically_increasing_id())


def first_of_each(rows: DataFrame, key: Column, folder: str, known: DataFrame | None = None) -> DataFrame:
    """One of the stored, ``numbered`` rows for each ``key``, but for those in the one column of ``known``.

    Only keys and row numbers are shuffled, and ``known`` is not read again later.
    """
    number = F.col(ROW_NUMBER)
    keys = rows.select(key.alias("_key"), number)
    if known is not None:
        keys = keys.union(known.select("*", F.lit(-1).cast("bigint")))
    return rows_with_numbers(rows, keys.groupBy("_key").agg(F.min(number).alias(ROW_NUMBER)).where(number >= 0), folder)


def rows_with_numbers(rows: DataFrame, kept: DataFrame, folder: str | None = None) -> DataFrame:
    """The stored, ``numbered`` rows whose numbers are in ``kept``, without their numbers.

    They are marked in bitmaps, a bit for each row, which are written to ``folder`` and sent to
    every task; so the rows stay where they are.
    """
    number = F.col(ROW_NUMBER)
    bucket, position = F.bitmap_bucket_number(number).alias("_bucket"), F.bitmap_bit_position(number)
    marks = materialize(kept.groupBy(bucket).agg(F.bitmap_construct_agg(position).alias("_marks")), "marks", folder)
    octet = F.conv(F.hex(F.substring("_marks", (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return (rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket")
            .where(F.getbit(octet, (position % 8).cast("int")) == 1)
            .select(*[c for c in rows.columns if c != ROW_NUMBER]))


def key_group(key: Column) -> Column:
    """The number of the 64 neighbouring whole numbers that ``key`` is one of."""
    return F.shiftright(key, 6)


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(F.lit(63)).cast("int"))


def with_marked_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows whose whole number ``name`` is in ``keys``, which are sent to every task as bits, 64 to a row."""
    key = F.col(name)
    marks = keys.groupBy(key_group(key).alias("_group")).agg(F.bit_or(_bit(key)).alias("_marks"))
    return (rows.join(F.broadcast(marks), key_group(key) == F.col("_group"))
            .where(F.col("_marks").bitwiseAND(_bit(key)) != 0).select(*rows.columns))


def keys_without(keys: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """The distinct whole numbers ``name`` of ``keys`` that ``others`` lacks; nulls are in neither.

    Both sides become bits, 64 neighbouring numbers to a row, before they are shuffled.  Sorted
    numbers compress so well that a shuffled part of usual size would hold millions of them.
    """
    key, none = F.col(name), F.lit(0).cast("bigint")
    bits = (keys.select(key_group(key).alias("_group"), _bit(key).alias("_here"), none.alias("_there"))
            .unionAll(others.select(key_group(key), none, _bit(key)))
            .where("_group is not null").groupBy("_group").agg(F.bit_or("_here").alias("_here"),
                                                               F.bit_or("_there").alias("_there")))
    left = bits.select("_group", F.col("_here").bitwiseAND(F.bitwise_not("_there")).alias("_left")).where("_left <> 0")
    number = F.col("_group") * 64 + F.col("_place")
    return (left.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(63))))
            .where(F.getbit("_left", F.col("_place")) == 1).select(number.cast("bigint").alias(name)))

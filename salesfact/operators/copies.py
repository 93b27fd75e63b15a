"""Operators for exact repeated rows that stay correct when one group is huge.

Duplicate groups are found with a hash aggregation (partial counts on the
map side), never with a window over all columns, so a group of copies
holding a large share of the table does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies expanded per generated row before the work is spread out again.
EXPAND_CHUNK = 100_000


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows (NULL equal to NULL) with how many times each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading big counts over many tasks.

    A row first becomes one row per chunk of at most ``chunk`` copies; those
    are redistributed round-robin before each is expanded, so a single row
    standing for a third of the table is regenerated in parallel.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))))
    sized = chunks.withColumn(
        "_size", F.least(F.lit(chunk), n - F.col("_chunk") * chunk)).drop("_chunk")
    spark = df.sparkSession
    spread = sized.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_size")))).drop("_i", "_size")

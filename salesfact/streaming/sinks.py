"""Sinks that update keyed tables in place from streaming micro-batches.

Spark's file sinks only append, so keyed results (running totals) are
written from ``foreachBatch``: the partitions a micro-batch touches are
rebuilt from their stored rows with the batch's keys replaced, then written
with dynamic partition overwrite.  The batch carries absolute totals (the
aggregation state), so replaying a micro-batch after a failure rewrites the
same values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesfact.operators.lineage import materialize


def read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
        if cond == "PATH_NOT_FOUND":
            return None
        raise


def upsert_partitions(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                      partition_cols: list[str]) -> None:
    """Replace rows with the batch's keys (NULL-safe) inside the partitions the batch touches."""
    batch = materialize(batch, "upsert-batch")
    if batch.isEmpty():
        return
    stored = read_or_none(spark, path, batch.schema)
    if stored is not None:
        touched = batch.select(*partition_cols).distinct()
        cond = reduce(lambda a, b: a & b,
                      [stored[c].eqNullSafe(touched[c]) for c in partition_cols])
        in_touched = stored.join(touched, cond, "left_semi")
        kcond = reduce(lambda a, b: a & b, [in_touched[c].eqNullSafe(batch[c]) for c in keys])
        kept = in_touched.join(batch, kcond, "left_anti")
        content = materialize(kept.unionByName(batch), "upsert-content")
    else:
        content = batch
    (content.select(*batch.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))

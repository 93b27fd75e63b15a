"""Cutting long lineages by writing intermediate results to the shared checkpoint folder.

``materialize`` writes a DataFrame as Parquet below ``spark.checkpoint.dir``
and reads it back, so later actions start from those files instead of
recomputing (or re-reading a table that is about to be rewritten).  Parquet
is compressed and columnar, which makes it cheaper than an RDD checkpoint
of serialised rows when only some columns are read back, and files in the
shared folder survive the loss of the executor that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesfact.session import work_dir


def materialize(df: DataFrame, name: str = "stage", folder: str | None = None) -> DataFrame:
    """Write ``df`` and read it back, from a new folder of its own or from ``name`` in ``folder``."""
    spark = df.sparkSession
    path = work_dir(spark, name) if folder is None else f"{folder}/{name}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

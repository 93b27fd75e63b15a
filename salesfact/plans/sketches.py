"""Cheap estimates with bounded-memory sketches, merged across partitions.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
* yearly invoice-value quantiles: Greenwald-Khanna (``percentile_approx``),
  which returns values that occur in the data, within a rank error;
* products on more than a share of lines: a frequent-items sketch
  (``approx_top_k``) whose per-item error is bounded by the map size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; error per item about 3.5 / this share of rows.
TOP_K_TRACKED = 10_000


def approx_distinct_customers_by_month(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return rows.groupBy("ANOVENDA", "MESVENDA").agg(
        F.approx_count_distinct("CodCliente", rsd).cast("double").alias("customers_est"))


def approx_invoice_value_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of invoice value (sum of the invoice's line values) per year."""
    inv = rows.groupBy("ANOVENDA", "NroVenda").agg(F.sum("VALOR").cast("double").alias("v"))
    q = inv.groupBy("ANOVENDA").agg(
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("ANOVENDA", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def frequent_products_sketch(rows: DataFrame, share: float = 0.01, slack: float = 0.0005,
                             tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Products on at least ``share`` of all rows, estimated with a frequent-items sketch.

    Products estimated at ``share - slack`` or more are reported, so with the
    sketch's error below ``slack`` every product at ``share`` is found and
    none far below it is.  At most ``1 / (share - slack)`` items can pass,
    which bounds ``k``.
    """
    n = F.count(F.lit(1))
    k = int(1 / (share - slack)) + 1
    agg = rows.agg(n.alias("_n"), F.expr(
        f"approx_top_k(CODPRODUTO, {k}, {tracked})").alias("_top"))
    items = agg.select("_n", F.explode("_top").alias("_it"))
    return items.where(F.col("_it.item").isNotNull()
                       & (F.col("_it.count") >= F.lit(share - slack) * F.col("_n"))).select(
        F.col("_it.item").cast("bigint").alias("CODPRODUTO"),
        F.col("_it.count").cast("double").alias("lines_est"))

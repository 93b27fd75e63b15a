"""Products bought together.

A basket is the set of registered products on one invoice.

* Frequent product sets of any size (relative support) are mined with
  Spark ML's parallel FP-growth, which counts itemsets through conditional
  pattern trees partitioned by item.
* Product pairs with an absolute count threshold are the entries of the
  co-occurrence matrix BᵀB (B: basket × product).  Each partition adds up
  its own baskets' contribution with vectorised numpy (baskets grouped by
  size, pairs from upper-triangle indices) and emits one row per distinct
  pair it saw; Spark sums those partial matrices.  No pair rows are
  produced per basket through Spark and no longer itemsets are mined, so
  the work stays proportional to the pairs present however many baskets
  clear the threshold.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.operators.joins import bounded_broadcast
from salesfact.operators.lineage import materialize


def baskets(rows: DataFrame) -> DataFrame:
    """One row per invoice with at least one registered product: its distinct products."""
    return (rows.where(F.col("CODPRODUTO").isNotNull())
            .groupBy("NroVenda").agg(F.array_sort(F.collect_set("CODPRODUTO")).alias("items")))


def frequent_itemsets(basket_df: DataFrame, min_count: int, n: int) -> DataFrame:
    """Itemsets in at least ``min_count`` of ``n`` baskets (exact counts)."""
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); aim just below min_count.
    support = max((min_count - 0.5) / n, 0.0)
    model = FPGrowth(itemsCol="items", minSupport=support).fit(basket_df)
    return model.freqItemsets.where(F.col("freq") >= min_count)


def frequent_product_sets(rows: DataFrame, min_share: float = 0.005) -> DataFrame:
    b = materialize(baskets(rows), "baskets")
    n = b.count()
    sets = frequent_itemsets(b, math.ceil(min_share * n - 1e-9), n)
    return sets.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("baskets"),
                       (F.col("freq") / F.lit(n)).alias("support"))


PAIR_SCHEMA = "product_a bigint, product_b bigint, together bigint"


def _batch_pair_counts(batches):
    """Co-occurrence counts of each batch of baskets (items sorted ascending).

    Spark adds the batches' counts up before its shuffle, so a task holds one batch's pairs only.
    """
    import numpy as np
    import pandas as pd

    for pdf in batches:
        acc = []
        items = pdf["items"]
        lengths = np.fromiter((len(x) for x in items), dtype=np.int64, count=len(items))
        keep = lengths >= 2
        if not keep.any():
            continue
        values = np.concatenate([np.asarray(x, dtype=np.int64) for x in items[keep]])
        sizes = lengths[keep]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for k in np.unique(sizes):
            block = values[starts[sizes == k][:, None] + np.arange(k)]
            i, j = np.triu_indices(k, 1)
            acc.append(np.stack([block[:, i].ravel(), block[:, j].ravel()], axis=1))
        pairs, counts = np.unique(np.concatenate(acc), axis=0, return_counts=True)
        yield pd.DataFrame({"product_a": pairs[:, 0], "product_b": pairs[:, 1],
                            "together": counts.astype(np.int64)})


def pair_counts(basket_df: DataFrame) -> DataFrame:
    """Baskets holding each pair of products (a < b), summed over partial matrices."""
    partial = basket_df.select("items").mapInPandas(_batch_pair_counts, PAIR_SCHEMA)
    return partial.groupBy("product_a", "product_b").agg(F.sum("together").alias("together"))


def product_pairs_bought_together(rows: DataFrame, min_baskets: int = 20) -> DataFrame:
    b = materialize(baskets(rows), "baskets")
    n = b.count()
    singles = (b.select(F.explode("items").alias("_p")).groupBy("_p")
               .agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_baskets))
    pairs = pair_counts(b).where(F.col("together") >= min_baskets)
    a = singles.select(F.col("_p").alias("product_a"), F.col("_c").alias("n_a"))
    bb = singles.select(F.col("_p").alias("product_b"), F.col("_c").alias("n_b"))
    # Products in at least ``min_baskets`` baskets: one row each, bounded by the catalogue.
    j = pairs.join(bounded_broadcast(a), "product_a").join(bounded_broadcast(bb), "product_b")
    support = F.col("together") / F.lit(n)
    return j.select(
        "product_a", "product_b", "together", support.alias("support"),
        (F.col("together") / F.col("n_a")).alias("conf_ab"),
        (F.col("together") / F.col("n_b")).alias("conf_ba"),
        (support / ((F.col("n_a") / F.lit(n)) * (F.col("n_b") / F.lit(n)))).alias("lift"))

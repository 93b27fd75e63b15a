"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest one around a node: larger neighbours, or all smaller ones."""
    pairs = links.select("u", "v")
    if large:
        pairs = pairs.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    if large:
        smallest = smallest.select("u", F.least("u", "m").alias("m"))
        linked = pairs.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), "m")
    else:
        linked = pairs.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), "m")
        linked = linked.union(smallest)
    return linked.where("u <> m").select("u", F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (u, v) with the smallest node of their component: columns u and v.

    Alternates large-star and small-star steps until every node hangs on the smallest one; each
    step is written to the checkpoint folder, so a lost executor costs one step at most and a plan,
    which the driver keeps with every change that is made to it while it runs, holds one step only.
    The smallest node itself has no row.  Links of a node to itself are ignored.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                         F.least("u", "v").alias("v")).distinct()
    links = materialize(links, "links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links
        seen = mark
        links = materialize(_stars(links, large=True), "large-stars")
        links = materialize(_stars(links, large=False), "small-stars")

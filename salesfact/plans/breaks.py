"""Months from which a product's sales level shifted for good.

Each product's monthly units are cut in two where the means of both parts differ most.  The cut
is a break if the difference stands out from the months' own variation; then both parts are
searched again, until none has a break left.  All products are searched at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfact.operators.joins import bounded_broadcast
from salesfact.operators.lineage import materialize

# A level counts once it has lasted this many months.
LEAST_MONTHS = 6
# How far a cut has to lower the months' variance, as an F statistic.  It is well above the
# usual limit for a single test, since the best of many cuts is tested.
LEAST_F = 12.0


def monthly_series(rows: DataFrame) -> DataFrame:
    """Units (y) of each product in each month t, from its first sale to the last month of all sales.

    Months are counted from year 0; those without sales have 0 units.
    """
    t = F.col("ANOVENDA") * 12 + F.col("MESVENDA") - 1
    sold = (rows.where(F.col("CODPRODUTO").isNotNull() & t.isNotNull()).groupBy("CODPRODUTO", t.alias("t"))
            .agg(F.sum("UNI").cast("double").alias("y")))
    sold = materialize(sold, "monthly-units")
    last = F.lit(sold.agg(F.max("t")).first()[0]).cast("int")
    months = sold.groupBy("CODPRODUTO").agg(F.min("t").alias("first")).select(
        "CODPRODUTO", F.explode(F.sequence("first", last)).alias("t"))
    return months.join(sold, ["CODPRODUTO", "t"], "left").select(
        "CODPRODUTO", "t", F.coalesce("y", F.lit(0.0)).alias("y"))


def _best_cuts(parts: DataFrame, least_months: int, least_f: float) -> DataFrame:
    """The first month after the best cut of each part (CODPRODUTO, start), where it is a break."""
    part = Window.partitionBy("CODPRODUTO", "start")
    so_far = part.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    n, before = F.col("n"), F.col("before")
    cuts = (parts.withColumns({"n": F.count("y").over(part), "mean": F.avg("y").over(part)})
            .withColumn("off", F.col("y") - F.col("mean"))
            .withColumns({"before": F.count("y").over(so_far), "sum": F.sum("off").over(so_far),
                          "spread": F.sum(F.col("off") * F.col("off")).over(part)})
            .where((before >= least_months) & (n - before >= least_months))
            .withColumn("gain", F.col("sum") * F.col("sum") * n / (before * (n - before))))
    best = cuts.groupBy("CODPRODUTO", "start", "n", "spread").agg(
        F.max(F.struct("gain", (-F.col("t")).alias("_t"))).alias("best"))
    # What varies within both levels; rounding may leave a trace where nothing does.
    left = F.greatest(F.col("spread") - F.col("best.gain"), 1e-12 * F.col("spread"))
    return best.where((F.col("spread") > 0) & (F.col("best.gain") * (n - 2) >= least_f * left)).select(
        "CODPRODUTO", "start", (-F.col("best._t")).alias("cut"))


def sales_breaks(rows: DataFrame, least_months: int = LEAST_MONTHS, least_f: float = LEAST_F) -> DataFrame:
    """One row per break: the first month of the new level, and mean monthly units before and after.

    The levels reach from one break to the next.  A product that stopped selling has a break to 0.
    """
    first = F.min("t").over(Window.partitionBy("CODPRODUTO"))
    done, parts = None, materialize(monthly_series(rows).withColumn("start", first), "levels")
    # Every turn halves parts of at least twice ``least_months``, so the turns are few.
    while True:
        cuts = materialize(_best_cuts(parts, least_months, least_f), "cuts")
        found = not cuts.isEmpty()
        cut = parts.join(bounded_broadcast(cuts), ["CODPRODUTO", "start"], "left")
        whole = cut.where("cut is null").drop("cut")
        done = whole if done is None else done.unionByName(whole)
        if not found:
            break
        parts = materialize(cut.where("cut is not null").withColumn(
            "start", F.when(F.col("t") >= F.col("cut"), F.col("cut")).otherwise(F.col("start"))).drop("cut"), "levels")
    levels = done.groupBy("CODPRODUTO", "start").agg(F.avg("y").alias("units_after"))
    earlier = F.lag("units_after").over(Window.partitionBy("CODPRODUTO").orderBy("start"))
    return levels.withColumn("units_before", earlier).where("units_before is not null").select(
        "CODPRODUTO", F.floor(F.col("start") / 12).cast("int").alias("ANOVENDA"),
        (F.col("start") % 12 + 1).cast("int").alias("MESVENDA"), "units_before", "units_after",
        F.try_divide(100 * (F.col("units_after") - F.col("units_before")), F.col("units_before")).alias("change_pct"))

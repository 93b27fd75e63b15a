"""Customer analytics over the sales fact: cohorts, RFM scores and times between purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize
from salesfact.operators.ordering import global_row_number
from salesfact.plans.reports import VALUE


def _month_index(year, month):
    return year * 12 + month - 1


def customer_cohort_retention(rows: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again n months later.

    Activity is reduced to distinct (customer, month) pairs first; a
    customer has at most one row per month, so the per-customer window that
    finds the first month is small even for the walk-in customer.
    """
    active = (rows.where(F.col("CodCliente").isNotNull())
              .select("CodCliente", _month_index(F.col("ANOVENDA"), F.col("MESVENDA")).alias("mi"))
              .distinct())
    first = F.min("mi").over(Window.partitionBy("CodCliente"))
    tagged = active.withColumn("first_mi", first)
    counts = tagged.groupBy("first_mi", (F.col("mi") - F.col("first_mi")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("first_mi"))
    cohort = F.format_string("%04d-%02d", (F.col("first_mi") / 12).cast("int"),
                             (F.col("first_mi") % 12 + 1).cast("int"))
    return counts.select(
        cohort.alias("cohort"), F.col("months_since").cast("int"), "customers",
        size.alias("cohort_size"),
    ).withColumn("rate", F.col("customers") / F.col("cohort_size"))


def customer_rfm_scores(rows: DataFrame, as_of: dt.date = dt.date(2025, 1, 1),
                        buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``buckets``, higher is better.

    Each score is the customer's position in a total order (ties broken by
    customer code) mapped to equal-count buckets.  Positions come from a
    distributed global numbering, not from a single-partition window.
    """
    per = rows.where(F.col("CodCliente").isNotNull()).groupBy("CodCliente").agg(
        F.datediff(F.lit(as_of), F.max("DataVenda")).cast("int").alias("recency_days"),
        F.countDistinct("NroVenda").alias("frequency"),
        F.sum("VALOR").cast(VALUE).alias("monetary"))
    per = materialize(per, "rfm")
    n = per.count()

    def score(df: DataFrame, order, name: str) -> DataFrame:
        numbered = global_row_number(df.select("CodCliente", *[c for c in df.columns if c != "CodCliente"]),
                                     order + [F.col("CodCliente").asc()], "_pos")
        return numbered.withColumn(
            name, (F.lit(1) + F.floor(F.lit(buckets) * (F.col("_pos") - 1) / F.lit(n))).cast("int")
        ).drop("_pos")

    r = score(per, [F.col("recency_days").desc()], "r_score")
    f = score(per.select("CodCliente", "frequency"), [F.col("frequency").asc()], "f_score")
    m = score(per.select("CodCliente", "monetary"), [F.col("monetary").asc()], "m_score")
    return (r.join(f.select("CodCliente", "f_score"), "CodCliente")
            .join(m.select("CodCliente", "m_score"), "CodCliente")
            .select("CodCliente", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score"))


def time_to_next_purchase(rows: DataFrame, walk_in: int = 1) -> DataFrame:
    """The share of waits between a customer's purchase days that last longer than so many days.

    The wait after a customer's last purchase is still open.  It counts as long as it has lasted, up to
    the last sale of all, so customers who stay away for good are not left out (Kaplan-Meier estimate).
    """
    last = rows.agg(F.max("DataVenda").alias("last"))
    days = rows.where(F.col("CodCliente") != walk_in).select("CodCliente", "DataVenda").distinct()
    # A customer has at most one row per calendar day here.
    following = F.lead("DataVenda").over(Window.partitionBy("CodCliente").orderBy("DataVenda"))
    waits = days.withColumn("next", following).join(F.broadcast(last)).groupBy(
        F.datediff(F.coalesce("next", "last"), "DataVenda").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned"))
    # From here on there is one row per length in days.
    longer = Window.orderBy(F.desc("days"))
    at_risk = waits.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", stayed.alias("still_away"))

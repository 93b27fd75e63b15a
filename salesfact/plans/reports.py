"""Monthly and yearly sales rollups over the sales fact.

Where a rollup counts distinct invoices, rows are first summed per invoice
together with the report keys (the invoice determines its date, rep,
customer and terms), combining on the map side, and the second step
shuffles one row per invoice and report key; no row is expanded for a
distinct count and a busy invoice or rep is pre-aggregated before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfact.functions.measures import WALK_IN_CUSTOMER

VALUE = T.DecimalType(38, 5)
UNITS = T.DecimalType(38, 3)


def _per_invoice(rows: DataFrame, keys: list, **sums: Column) -> DataFrame:
    return rows.groupBy("NroVenda", *keys).agg(*[e.alias(n) for n, e in sums.items()])


def sales_by_rep_month(rows: DataFrame) -> DataFrame:
    keys = ["ANOVENDA", "MESVENDA", "CodVendedor"]
    inv = _per_invoice(rows, keys, units=F.sum("UNI"), value=F.sum("VALOR"),
                       freight=F.sum("ValorFrete"),
                       taxes=F.sum(F.col("ValorICMSST") + F.col("ValorIPI")))
    return inv.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("units").cast(UNITS).alias("units"),
        F.sum("value").cast(VALUE).alias("value"),
        F.sum("freight").alias("freight"),
        F.sum("taxes").cast(T.DecimalType(38, 2)).alias("taxes"))


def sales_by_product_month(rows: DataFrame) -> DataFrame:
    keys = ["ANOVENDA", "MESVENDA", "CODPRODUTO", "DESCPRODUTO"]
    inv = _per_invoice(rows, keys, units=F.sum("UNI"), value=F.sum("VALOR"))
    return inv.groupBy(*keys).agg(
        F.sum("units").cast(UNITS).alias("units"),
        F.sum("value").cast(VALUE).alias("value"),
        F.count(F.lit(1)).alias("invoices")).select(
        "ANOVENDA", "MESVENDA", "CODPRODUTO", "DESCPRODUTO", "units", "value", "invoices")


def sales_by_region(rows: DataFrame) -> DataFrame:
    keyed = rows.withColumn("UF", F.upper(F.trim(F.col("UF"))))
    keys = ["ANOVENDA", "UF", "Cidade"]
    inv = _per_invoice(keyed, keys + ["CodCliente"], value=F.sum("VALOR"))
    return inv.groupBy(*keys).agg(
        F.sum("value").cast(VALUE).alias("value"),
        F.count(F.lit(1)).alias("invoices"),
        F.countDistinct("CodCliente").alias("customers"))


def top_customers_by_value(rows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by yearly sales value; ties go to the smaller code.

    The rank filter lets Spark keep a per-partition top-k before the
    shuffle, so a year's customers never meet in one task.
    """
    per = rows.groupBy("ANOVENDA", "CodCliente").agg(F.sum("VALOR").cast(VALUE).alias("value"))
    w = Window.partitionBy("ANOVENDA").orderBy(F.col("value").desc(), F.col("CodCliente").asc())
    return (per.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= top)
            .select("ANOVENDA", F.col("rnk").cast("int"), "CodCliente", "value"))


def walk_in_share(rows: DataFrame, walk_in_code: int = WALK_IN_CUSTOMER) -> DataFrame:
    agg = rows.groupBy("ANOVENDA", "MESVENDA").agg(
        F.sum("VALOR").cast(VALUE).alias("value"),
        F.sum(F.when(F.col("CodCliente") == walk_in_code, F.col("VALOR")).otherwise(F.lit(0)))
        .cast(VALUE).alias("walk_in_value"))
    return agg.withColumn("share", F.try_divide(F.col("walk_in_value").cast("double"),
                                                F.col("value").cast("double")))


def payment_terms_mix(rows: DataFrame) -> DataFrame:
    keys = ["ANOVENDA", "CodCondPagto"]
    inv = _per_invoice(rows, keys, value=F.sum("VALOR"))
    agg = inv.groupBy(*keys).agg(F.count(F.lit(1)).alias("invoices"),
                                 F.sum("value").cast(VALUE).alias("value"))
    year_total = F.sum("value").over(Window.partitionBy("ANOVENDA"))
    return agg.withColumn("share", F.try_divide(F.col("value").cast("double"),
                                                year_total.cast("double")))


def monthly_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ANOVENDA", "MESVENDA").agg(F.sum("VALOR").cast(VALUE).alias("value"))


def running_ytd_sales(rows: DataFrame) -> DataFrame:
    w = (Window.partitionBy("ANOVENDA").orderBy("MESVENDA")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly_sales(rows).withColumn("ytd_value", F.sum("value").over(w).cast(VALUE))


def month_over_month_growth(rows: DataFrame) -> DataFrame:
    """Each rep's monthly value against the same rep's previous calendar month."""
    agg = rows.groupBy("CodVendedor", "ANOVENDA", "MESVENDA").agg(
        F.sum("VALOR").cast(VALUE).alias("value"))
    idx = F.col("ANOVENDA") * 12 + F.col("MESVENDA") - 1
    w = Window.partitionBy("CodVendedor").orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev_val = F.lag("value").over(w)
    out = agg.withColumn("prev_value", F.when(prev_idx == idx - 1, prev_val).cast(VALUE))
    return out.withColumn("growth", F.try_divide(
        (F.col("value") - F.col("prev_value")).cast("double"), F.col("prev_value").cast("double")))


HOUR_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def dispatch_hour(time_text: Column) -> Column:
    """Hour of an ``HH:mm:ss`` text, NULL when the text is missing or malformed."""
    return F.when(time_text.rlike(HOUR_PATTERN), F.substring(time_text, 1, 2).cast("int"))


def sales_by_hour_of_day(rows: DataFrame) -> DataFrame:
    keyed = rows.withColumn("hour", dispatch_hour(F.col("HoraVenda")))
    inv = _per_invoice(keyed, ["hour"], value=F.sum("VALOR"))
    return inv.groupBy("hour").agg(F.count(F.lit(1)).alias("invoices"),
                                   F.sum("value").cast(VALUE).alias("value"))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(born: Column, on: Column) -> Column:
    age = whole_years(born, on)
    band = F.when(born.isNull() | (born < F.lit("1901-01-01").cast("date")) | (born > on),
                  F.lit("unknown"))
    for limit, label in AGE_BANDS:
        band = band.when(age < limit, F.lit(label))
    return band.otherwise(F.lit("65+"))


def customer_age_band_sales(rows: DataFrame) -> DataFrame:
    keyed = rows.withColumn("band", age_band(F.col("NascimentoCliente"), F.col("DataVenda")))
    return keyed.groupBy("ANOVENDA", "band").agg(
        F.countDistinct("CodCliente").alias("customers"),
        F.sum("VALOR").cast(VALUE).alias("value"))


def returns_by_month(kept: DataFrame) -> DataFrame:
    """Returned goods against goods sold per sale month, each counted header once.

    ``kept`` are the headers the sales fact counts (registered customer,
    counted sale type); line end marks play no part here.
    """
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return kept.groupBy(F.year("NF01DATA").alias("year"), F.month("NF01DATA").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("NF01TOTMERCDEVOLVIDAS") > 0, 1)).alias("returning_invoices"),
        F.sum(z("NF01TOTMERCDEVOLVIDAS")).cast("decimal(25,2)").alias("returned_value"),
        F.sum(z("NF01QTDEMERCDEVOLVIDAS")).cast("decimal(22,3)").alias("returned_qty"),
        F.sum(z("NF01PRODUTOSPEDIDO")).cast("decimal(25,2)").alias("goods"))


def delivery_lead_time(kept: DataFrame) -> DataFrame:
    """Days from sale to delivery per sale month: count, min, max, mean, median, early.

    The exact median (lower middle for even counts) is read from a per-month
    histogram of day counts, which has one row per distinct lead time, so a
    busy month never gathers its invoices in one place.
    """
    d = kept.where(F.col("NF01ENTREGA").isNotNull()).select(
        F.year("NF01DATA").alias("year"), F.month("NF01DATA").alias("month"),
        F.datediff("NF01ENTREGA", "NF01DATA").alias("days"))
    hist = d.groupBy("year", "month", "days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year", "month")
    cum = hist.withColumn("_cum", F.sum("n").over(w.orderBy("days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).withColumn("_total", F.sum("n").over(w))
    median = cum.where(F.col("_cum") * 2 >= F.col("_total")).groupBy("year", "month").agg(
        F.min("days").alias("median_days"))
    stats = hist.groupBy("year", "month").agg(
        F.sum("n").alias("invoices"), F.min("days").alias("min_days"), F.max("days").alias("max_days"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).cast("double").alias("avg_days"),
        F.sum(F.when(F.col("days") < 0, F.col("n")).otherwise(0)).alias("early"))
    return stats.join(median, ["year", "month"]).select(
        "year", "month", F.col("invoices").cast("bigint"), F.col("min_days").cast("int"),
        F.col("max_days").cast("int"), "avg_days", F.col("median_days").cast("int"),
        F.col("early").cast("bigint"))


def sales_change_by_cause(rows: DataFrame) -> DataFrame:
    """Each product's yearly change in value, split into volume, price and range effects.

    The volume effect values the change in units at last year's average price and the
    price effect is the rest.  Without units in both years no price can be compared, and
    the whole change is a range effect: the product came or went.
    """
    yearly = rows.groupBy("CODPRODUTO", "ANOVENDA").agg(F.sum("VALOR").alias("v"), F.sum("UNI").alias("u"))
    span = F.broadcast(yearly.agg(F.min("ANOVENDA").alias("_first"), F.max("ANOVENDA").alias("_last")))
    none = F.lit(0)
    this = yearly.select("CODPRODUTO", "ANOVENDA", "v", "u", none.alias("pv"), none.alias("pu"))
    before = yearly.select("CODPRODUTO", (F.col("ANOVENDA") + 1).alias("ANOVENDA"), none.alias("v"),
                           none.alias("u"), F.col("v").alias("pv"), F.col("u").alias("pu"))
    both = this.unionByName(before).groupBy("CODPRODUTO", "ANOVENDA").agg(
        F.sum("v").cast(VALUE).alias("value"), F.sum("pv").cast(VALUE).alias("prev_value"),
        F.sum("u").cast(UNITS).alias("units"), F.sum("pu").cast(UNITS).alias("prev_units"))
    # One row holds the first and last year of all sales.
    both = both.join(span, (F.col("ANOVENDA") > F.col("_first")) & (F.col("ANOVENDA") <= F.col("_last")))
    comparable = (F.col("units") > 0) & (F.col("prev_units") > 0)
    change = (F.col("value") - F.col("prev_value")).cast("double")
    volume = ((F.col("units") - F.col("prev_units")).cast("double") * F.col("prev_value").cast("double")
              / F.col("prev_units").cast("double"))
    effects = {"volume_effect": F.when(comparable, volume), "price_effect": F.when(comparable, change - volume),
               "range_effect": F.when(~comparable, change)}
    return both.select("CODPRODUTO", "ANOVENDA", "value", "prev_value", "units", "prev_units",
                       *[F.round(F.coalesce(e, F.lit(0.0)), 5).alias(name) for name, e in effects.items()])

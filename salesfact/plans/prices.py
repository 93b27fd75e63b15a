"""How product prices move from one sale to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.operators.ordering import with_previous
from salesfact.plans.reports import UNITS


def price_erosion(rows: DataFrame) -> DataFrame:
    """Each product's price on each sale against its last earlier sale, and what a fall costs.

    The last earlier sale may be another customer's and any time ago; sales of one day follow by
    invoice number.  Lines of a sale add up first.  Gifts and returns, whose units or value are not
    above zero, have no price and are skipped.
    """
    units, value = F.sum("UNI").cast(UNITS), F.sum("VALOR")
    sales = (rows.where(F.col("CODPRODUTO").isNotNull()).groupBy("NroVenda", "CODPRODUTO")
             .agg(F.max("DataVenda").alias("DataVenda"), units.alias("units"), value.alias("value"))
             .where((F.col("units") > 0) & (F.col("value") > 0))
             .select("NroVenda", "CODPRODUTO", "DataVenda", "units",
                     (F.col("value").cast("double") / F.col("units").cast("double")).alias("price")))
    sales = with_previous(sales, "CODPRODUTO", ["DataVenda", "NroVenda"], ["NroVenda", "price"], "last")
    change = F.col("price") - F.col("last.price")
    return sales.select(
        "NroVenda", "CODPRODUTO", "DataVenda", "units", "price", F.col("last.NroVenda").alias("last_sale"),
        F.col("last.price").alias("last_price"), F.round(100 * change / F.col("last.price"), 5).alias("change_pct"),
        F.round(F.when(change < 0, -change * F.col("units").cast("double")).when(change >= 0, 0.0), 5)
        .alias("lost_value"))

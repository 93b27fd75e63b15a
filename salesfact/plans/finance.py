"""Costs, expenses and commissions, and the income statement computed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfact.functions.brazil import br_decimal_is_valid, parse_br_decimal
from salesfact.operators.joins import bounded_broadcast
from salesfact.plans.reports import UNITS, VALUE
from salesfact.plans import statement as S

MONEY_SUM = T.DecimalType(25, 2)
COST = T.DecimalType(38, 5)

# Expense categories that are statement lines (fixed assets are not expenses).
EXPENSE_ITEMS = ["ADMINISTRATIVO", "MARKETING", "VENDAS"]


def product_cost_parse(costs: DataFrame) -> DataFrame:
    """Unit cost text in Brazilian format as a decimal, with a validity flag."""
    cost = parse_br_decimal(F.col("VALORCUSTO"))
    return costs.select("CODPRODUTO", "VALORCUSTO", cost.alias("unit_cost"),
                        (br_decimal_is_valid(F.col("VALORCUSTO")) & cost.isNotNull()).alias("valid"))


def _unit_costs(costs: DataFrame) -> DataFrame:
    parsed = product_cost_parse(costs).where(F.col("valid"))
    return bounded_broadcast(parsed.select(F.col("CODPRODUTO").alias("_code"), "unit_cost"), 1_000_000)


def cost_of_goods(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Units × unit cost per product and month; units without a valid cost reported apart.

    Units are summed before the cost lookup, so the join touches one row per
    product and month.  Costs join on product code only.
    """
    units = rows.groupBy("ANOVENDA", "MESVENDA", "CODPRODUTO").agg(
        F.sum("UNI").cast(UNITS).alias("units"))
    j = units.join(_unit_costs(costs), F.col("CODPRODUTO") == F.col("_code"), "left")
    return j.select(
        "ANOVENDA", "MESVENDA", "CODPRODUTO", "units", "unit_cost",
        (F.col("units") * F.col("unit_cost")).cast(COST).alias("cost"),
        F.when(F.col("unit_cost").isNull(), F.col("units")).otherwise(F.lit(0)).cast(UNITS)
        .alias("unpriced_units"))


def cost_of_goods_at_sale_date(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost of goods per product and month, each sale at the unit cost valid on its date.

    A cost is valid from its first day until the next readable one begins.  Units are summed by day
    before the lookup.  ``cost`` is null where no unit has a cost; units without one are reported apart.
    """
    following = F.lead("DATAVIGENCIA").over(Window.partitionBy("CODPRODUTO").orderBy("DATAVIGENCIA"))
    valid = (costs.select("CODPRODUTO", "DATAVIGENCIA", parse_br_decimal(F.col("VALORCUSTO")).alias("unit_cost"))
             .where("unit_cost is not null")
             .select(F.col("CODPRODUTO").alias("_code"), F.col("DATAVIGENCIA").alias("_from"),
                     following.alias("_until"), "unit_cost"))
    daily = rows.groupBy("ANOVENDA", "MESVENDA", "CODPRODUTO", "DataVenda").agg(F.sum("UNI").alias("units"))
    priced = daily.join(
        bounded_broadcast(valid, 1_000_000),
        (F.col("CODPRODUTO") == F.col("_code")) & (F.col("DataVenda") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("DataVenda") < F.col("_until"))), "left")
    units = F.col("units").cast(UNITS)
    return priced.groupBy("ANOVENDA", "MESVENDA", "CODPRODUTO").agg(
        F.sum(units).cast(UNITS).alias("units"), F.sum(units * F.col("unit_cost")).cast(COST).alias("cost"),
        F.sum(F.when(F.col("unit_cost").isNull(), units).otherwise(0)).cast(UNITS).alias("unpriced_units"))


def unpriced_products(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Registered products sold without a readable unit cost, with their sales.

    Their units count as zero cost in the cost of goods; the raw cost text
    (NULL when the product has no cost row) shows what needs fixing.
    """
    per = rows.where(F.col("CODPRODUTO").isNotNull()).groupBy("CODPRODUTO", "DESCPRODUTO").agg(
        F.sum("UNI").cast(UNITS).alias("units"), F.sum("VALOR").cast(VALUE).alias("value"),
        F.min("DataVenda").alias("first_sale"), F.max("DataVenda").alias("last_sale"))
    parsed = bounded_broadcast(product_cost_parse(costs).select(
        F.col("CODPRODUTO").alias("_code"), "VALORCUSTO", "valid"), 1_000_000)
    j = per.join(parsed, F.col("CODPRODUTO") == F.col("_code"), "left")
    return j.where(~F.coalesce(F.col("valid"), F.lit(False))).select(
        "CODPRODUTO", "DESCPRODUTO", "VALORCUSTO", "units", "value", "first_sale", "last_sale")


def gross_margin_by_product(rows: DataFrame, costs: DataFrame) -> DataFrame:
    per = rows.groupBy("CODPRODUTO").agg(F.sum("VALOR").cast(VALUE).alias("value"),
                                         F.sum("UNI").alias("_units"))
    j = per.join(_unit_costs(costs), F.col("CODPRODUTO") == F.col("_code"), "left")
    cost = (F.col("_units") * F.col("unit_cost")).cast(COST)
    out = j.select("CODPRODUTO", "value", cost.alias("cost"))
    out = out.withColumn("margin", (F.col("value") - F.col("cost")).cast(COST))
    return out.withColumn("margin_pct", F.try_divide(
        (F.col("margin") * 100).cast("double"), F.col("value").cast("double")))


def categorised_postings(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct ledger postings with their account category (NULL when none)."""
    acc = bounded_broadcast(accounts.select(F.col("COD").alias("_acc"), "CONTA_CAT"), 1_000_000)
    distinct = ledger.select("ID", "COD", "DATA", "VALOR", "HISTORICO").dropDuplicates()
    return distinct.join(acc, F.col("COD") == F.col("_acc"), "left").drop("_acc")


def expenses_by_category(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    p = categorised_postings(ledger, accounts)
    return p.groupBy(F.year("DATA").alias("year"), F.month("DATA").alias("month"), "CONTA_CAT").agg(
        F.coalesce(F.sum("VALOR"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
        F.count(F.lit(1)).alias("postings"))


def commissions_by_rep(commissions: DataFrame) -> DataFrame:
    """Recorded commission per rep and calendar month of its date (the month text has no year)."""
    return commissions.groupBy("CODVENDEDOR", F.year("DATA").alias("year"),
                               F.month("DATA").alias("month")).agg(
        F.sum("VALORCOMISSAO").cast(MONEY_SUM).alias("amount"),
        F.count(F.lit(1)).alias("entries"))


def commission_rate_by_rep(rows: DataFrame, commissions: DataFrame) -> DataFrame:
    sales = rows.groupBy(F.col("CodVendedor").alias("s_rep"), F.col("ANOVENDA").alias("s_year"),
                         F.col("MESVENDA").alias("s_month")).agg(
        F.sum("VALOR").cast(VALUE).alias("sales_value"))
    com = commissions_by_rep(commissions).select(
        F.col("CODVENDEDOR").alias("c_rep"), F.col("year").alias("c_year"),
        F.col("month").alias("c_month"), F.col("amount").alias("commission"))
    cond = [sales["s_rep"].eqNullSafe(com["c_rep"]), sales["s_year"] == com["c_year"],
            sales["s_month"] == com["c_month"]]
    j = sales.join(com, cond, "full_outer")
    return j.select(
        F.coalesce("s_rep", "c_rep").alias("rep"),
        F.coalesce("s_year", "c_year").cast("int").alias("year"),
        F.coalesce("s_month", "c_month").cast("int").alias("month"),
        "sales_value", "commission",
        F.try_divide(F.col("commission").cast("double"), F.col("sales_value").cast("double"))
        .alias("rate"))


def rep_group_commissions(commissions: DataFrame, rep_group_map: DataFrame) -> DataFrame:
    groups = bounded_broadcast(rep_group_map.select(F.col("CODVENDEDOR").alias("_rep"), "COD_GRUPO"),
                               1_000_000)
    j = commissions.join(groups, F.col("CODVENDEDOR") == F.col("_rep"), "left")
    return j.groupBy(F.year("DATA").alias("year"), F.month("DATA").alias("month"), "COD_GRUPO").agg(
        F.sum("VALORCOMISSAO").cast(MONEY_SUM).alias("amount"),
        F.countDistinct("CODVENDEDOR").alias("reps"))


def sales_by_rep_group(rows: DataFrame, rep_group_map: DataFrame, rep_groups: DataFrame) -> DataFrame:
    """Monthly units and value per rep group; unmapped reps and groups stay as NULL groups.

    Sales are summed per rep and month before the two lookups, so the joins
    see one row per rep and month.
    """
    per_rep = rows.groupBy("ANOVENDA", "MESVENDA", "CodVendedor").agg(
        F.sum("UNI").alias("units"), F.sum("VALOR").alias("value"))
    m = bounded_broadcast(rep_group_map.select(F.col("CODVENDEDOR").alias("_rep"), "COD_GRUPO",
                                               "DESC_GRUPO"), 1_000_000)
    g = bounded_broadcast(rep_groups.select(F.col("CODGRUPO").alias("_grp"), "GRUPO"), 1_000_000)
    j = (per_rep.join(m, F.col("CodVendedor") == F.col("_rep"), "left")
         .join(g, F.col("COD_GRUPO") == F.col("_grp"), "left"))
    return j.groupBy("ANOVENDA", "MESVENDA", "COD_GRUPO", "DESC_GRUPO", "GRUPO").agg(
        F.sum("units").cast(UNITS).alias("units"), F.sum("value").cast(VALUE).alias("value"))


def product_margin_by_rep_group(rows: DataFrame, costs: DataFrame, rep_group_map: DataFrame,
                                rep_groups: DataFrame) -> DataFrame:
    """Monthly gross margin per rep group; sales without a unit cost are set apart.

    Reps without a group share a NULL group.  Cost and margin are NULL where a group
    sold nothing with a known cost in the month.
    """
    sales = rows.groupBy("ANOVENDA", "MESVENDA", F.col("CodVendedor").alias("_seller"), "CODPRODUTO").agg(
        F.sum("UNI").cast(UNITS).alias("_units"), F.sum("VALOR").alias("_value"))
    groups = bounded_broadcast(rep_group_map.select(F.col("CODVENDEDOR").alias("_rep"), "COD_GRUPO"),
                               1_000_000)
    labels = bounded_broadcast(rep_groups.select(F.col("CODGRUPO").alias("_grp"), "GRUPO"), 1_000_000)
    monthly = (sales.join(_unit_costs(costs), F.col("CODPRODUTO") == F.col("_code"), "left")
               .join(groups, F.col("_seller") == F.col("_rep"), "left")
               .groupBy("ANOVENDA", "MESVENDA", "COD_GRUPO").agg(
                   F.sum("_value").cast(VALUE).alias("value"),
                   F.sum(F.when(F.col("unit_cost").isNull(), F.col("_value")).otherwise(0))
                   .cast(VALUE).alias("unpriced_value"),
                   F.sum(F.col("_units") * F.col("unit_cost")).cast(COST).alias("cost")))
    priced = F.col("value") - F.col("unpriced_value")
    return (monthly.join(labels, F.col("COD_GRUPO") == F.col("_grp"), "left")
            .withColumn("margin", (priced - F.col("cost")).cast(COST))
            .select("ANOVENDA", "MESVENDA", "COD_GRUPO", "GRUPO", "value", "unpriced_value", "cost",
                    "margin", F.try_divide(100 * F.col("margin").cast("double"), priced.cast("double"))
                    .alias("margin_pct")))


def income_statement_from_sales(rows: DataFrame, costs: DataFrame, ledger: DataFrame,
                                accounts: DataFrame) -> DataFrame:
    """The company's monthly statement: revenue and taxes from sales, cost from unit
    costs, operating expenses from the categorised ledger; plus yearly totals and
    shares of net revenue."""
    amt = T.DecimalType(38, 5)
    # One pass over the sales fact: per product and month, then the cost lookup, then months.
    per_product = rows.groupBy("ANOVENDA", "MESVENDA", "CODPRODUTO").agg(
        F.sum("VALOR").alias("_value"), F.sum(F.col("ValorICMSST") + F.col("ValorIPI")).alias("_tax"),
        F.sum("UNI").cast(UNITS).alias("_units"))
    costed = per_product.join(_unit_costs(costs), F.col("CODPRODUTO") == F.col("_code"), "left")
    sales = costed.groupBy(F.col("ANOVENDA").alias("year"), F.col("MESVENDA").alias("month")).agg(
        F.sum("_value").cast(amt).alias(S.GROSS), F.sum("_tax").cast(amt).alias(S.TAX),
        F.coalesce(F.sum((F.col("_units") * F.col("unit_cost")).cast(COST)), F.lit(0)).cast(amt)
        .alias(S.COGS))
    # Every month with a dated posting of any category gets a row here (NULL when it has
    # none of the three statement categories), so the outer join lists all months.
    dated = expenses_by_category(ledger, accounts).where(F.col("year").isNotNull())
    exp = (dated.groupBy("year", "month")
           .pivot("CONTA_CAT", EXPENSE_ITEMS).agg(F.sum("amount")))
    wide = sales.join(exp, ["year", "month"], "full_outer")
    wide = wide.select("year", "month", *[F.coalesce(F.col(i), F.lit(0)).cast(amt).alias(i)
                                          for i in S.INPUT_ITEMS])
    monthly = S.derive_subtotals(wide, ["year", "month"], amt)
    return S.totals_and_shares(monthly, [], amt, period_style="number")

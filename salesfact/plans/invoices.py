"""Header- and line-level views of the ERP tables: flags, names, factors and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.functions import measures as M
from salesfact.operators import filters, joins
from salesfact.schemas import QTY


def invoice_issued_flag(headers: DataFrame) -> DataFrame:
    return headers.select("NF01SEQUENCIA", "NF01NF",
                          M.invoice_issued_flag(F.col("NF01NF")).alias("StatusNota"))


def sale_month_year(headers: DataFrame) -> DataFrame:
    return headers.select("NF01SEQUENCIA",
                          M.sale_month(F.col("NF01DATA")).cast("int").alias("MESVENDA"),
                          M.sale_year(F.col("NF01DATA")).cast("int").alias("ANOVENDA"))


def returned_quantity(headers: DataFrame) -> DataFrame:
    return headers.select(
        "NF01SEQUENCIA",
        M.returned_quantity(F.col("NF01QTDEMERCDEVOLVIDAS")).cast(QTY)
        .alias("QtdeTotalMercDevolvidasVenda"))


def discount_percent(headers: DataFrame) -> DataFrame:
    return headers.select(
        "NF01SEQUENCIA",
        M.discount_percent(F.col("NF01VLRDESCONTO"), F.col("NF01PRODUTOSPEDIDO"),
                           F.col("NF01TOTMERCDEVOLVIDAS")).alias("PercentualDescontos"))


def walk_in_customer_name(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every header with its customer's display name (NULL for unknown customers)."""
    c = joins.bounded_broadcast(
        customers.select(F.col("CLIENCODIGO").alias("_code"), "CLIENNOME"), 200_000)
    j = headers.select("NF01SEQUENCIA", "CLIENCODIGO", "NF01CLINOME").join(
        c, F.col("CLIENCODIGO") == F.col("_code"), "left")
    return j.select("NF01SEQUENCIA", "CLIENCODIGO",
                    M.walk_in_customer_name(F.col("CLIENCODIGO"), F.col("NF01CLINOME"),
                                            F.col("CLIENNOME")).alias("NomeCliente"))


def trade_name_fallback(customers: DataFrame) -> DataFrame:
    return customers.select("CLIENCODIGO", M.trade_name_fallback(
        F.col("CLIENFANTASIA"), F.col("CLIENNOME")).alias("NomeFantasia"))


def weight_and_volumes(lines: DataFrame, products: DataFrame) -> DataFrame:
    j = joins.join_products(lines.select("NF01SEQUENCIA", "NF02SEQUENCIA", "PACODIGO", "NF02QTDE"),
                            products)
    return j.select("NF01SEQUENCIA", "NF02SEQUENCIA",
                    M.per_factor(F.col("NF02QTDE"), F.col("PAPESO_VOLUME")).alias("PesoLiquido"),
                    M.per_factor(F.col("NF02QTDE"), F.col("PAQTDE_VOLUMES")).alias("QtdeVolumes"))


def active_lines(lines: DataFrame) -> DataFrame:
    return filters.active_line_filter(lines).select("NF01SEQUENCIA", "NF02SEQUENCIA", "NF02MARCAFIM")


def counted_sale_types(headers: DataFrame) -> DataFrame:
    return filters.sale_type_filter(headers).select("NF01SEQUENCIA", "NF01VENDAORCA")


def headers_in_period(headers: DataFrame, start, end) -> DataFrame:
    filters.validate_period(start, end)
    return filters.period_filter(headers, start, end).select("NF01SEQUENCIA", "NF01DATA")


def invoice_lines_of_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    return joins.join_invoice_lines(
        headers.select("NF01SEQUENCIA"),
        lines.select("NF01SEQUENCIA", "NF02SEQUENCIA", "PACODIGO"))


def registered_customers_of_headers(headers: DataFrame, customers: DataFrame) -> DataFrame:
    c = joins.bounded_broadcast(customers.select("CLIENCODIGO", "CLIENNOME", "CLIENUF"), 200_000)
    return joins.join_customers(headers.select("NF01SEQUENCIA", "CLIENCODIGO"), c).select(
        "NF01SEQUENCIA", "CLIENCODIGO", "CLIENNOME", "CLIENUF")


def products_of_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    return joins.join_products(lines.select("NF01SEQUENCIA", "NF02SEQUENCIA", "PACODIGO"),
                               products).select(
        "NF01SEQUENCIA", "NF02SEQUENCIA", "line_product", "CODPRODUTO", "PADESCRICAO",
        "PAPESO_VOLUME", "PAQTDE_VOLUMES")


def reps_of_lines(lines: DataFrame, headers: DataFrame, reps: DataFrame) -> DataFrame:
    """Lines that have a header, with the header's rep code and the line rep's name."""
    h = headers.select("NF01SEQUENCIA", F.col("REPRCODIGO").alias("CodVendedor"))
    l = lines.select("NF01SEQUENCIA", "NF02SEQUENCIA", F.col("REPRCODIGO").alias("line_rep"))
    return joins.join_reps(l.join(h, "NF01SEQUENCIA", "inner"), reps).select(
        "NF01SEQUENCIA", "NF02SEQUENCIA", "CodVendedor", "line_rep", "NOMEVENDEDOR")


def blank_missing(df: DataFrame) -> DataFrame:
    """Every column as text with missing cells as '' (for display).

    Casting first matters: ``na.fill('')`` alone leaves numeric NULLs alone.
    """
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])

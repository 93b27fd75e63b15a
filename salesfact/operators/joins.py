"""Joins of the sales extract.

Lookup tables (products, reps, rep groups, accounts, costs) are broadcast
only after their row count is checked against a bound; larger inputs are
left to the planner, which with adaptive execution picks a broadcast from
runtime sizes or a sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The rows are counted on every call, up to the bound only, so a table that
    has grown is noticed; past the bound the hint is not given and the planner
    picks a shuffled join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_invoice_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join headers to lines on the invoice key; line-less invoices keep one row.

    Lines whose invoice has no header are not in the result.
    """
    return headers.join(lines, on="NF01SEQUENCIA", how="left")


def join_customers(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join on the customer code: NULL or unregistered customers drop out."""
    return headers.join(customers, on="CLIENCODIGO", how="inner")


def join_products(lines: DataFrame, products: DataFrame, line_code: str = "PACODIGO") -> DataFrame:
    """Left join lines to products; ``CODPRODUTO`` comes from the product side.

    An unknown or NULL line product therefore gives a NULL ``CODPRODUTO``,
    while ``line_product`` keeps the code written on the line.
    """
    p = products.select(
        F.col("PACODIGO").alias("CODPRODUTO"), "PADESCRICAO", "PAPESO_VOLUME", "PAQTDE_VOLUMES")
    return (lines.withColumnRenamed(line_code, "line_product")
            .join(bounded_broadcast(p), F.col("line_product") == F.col("CODPRODUTO"), "left"))


def join_reps(lines: DataFrame, reps: DataFrame, line_rep: str = "line_rep") -> DataFrame:
    """Name each line's rep from the line's own rep code (left join)."""
    r = reps.select(F.col("REPRCODIGO").alias("_rep_code"), F.col("REPRNOME").alias("NOMEVENDEDOR"))
    return (lines.join(bounded_broadcast(r), F.col(line_rep) == F.col("_rep_code"), "left")
            .drop("_rep_code"))

"""Published statements: exact lines of a small case, and files that replace earlier ones."""

import os
from decimal import Decimal

from salesfact.plans import statement as S


def _shares(spark, gross, year=2023):
    """A statement of two months, given out of order; only gross revenue and marketing are not zero."""
    schema = "year int, month int, item string, amount decimal(38,5)"
    rows = [(year, month, item, Decimal(amount)) for month, revenue, spent in gross for item, amount in (
        (S.GROSS, revenue), (S.TAX, "0"), (S.NET, revenue), (S.COGS, "0"), (S.MARGIN, revenue), (S.ADMIN, "0"),
        (S.MARKETING, spent), (S.SELLING, "0"), (S.PROFIT, str(Decimal(revenue) - Decimal(spent))))]
    return S.totals_and_shares(spark.createDataFrame(rows, schema), [], "decimal(38,5)", "number")


def test_lines_of_a_small_statement(spark):
    # 0.49600 is under half a real, though it is half a real once rounded to cents.
    shares = _shares(spark, [(11, "0", "0.49600"), (2, "1234567.50", "1236000")])
    lines = [r.line for r in S.statement_file_lines(shares).orderBy("line_no").collect()]
    assert lines == [
        ";fev;fev(%);nov;nov(%);total;total(%)",
        "RECEITA BRUTA;R$ 1.234.568;;R$ 0;;R$ 1.234.568",
        "IMPOSTO;R$ 0;;R$ 0;;R$ 0",
        "RECEITA LIQUIDA;R$ 1.234.568;100%;R$ 0;;R$ 1.234.568;100%",
        "CPV;R$ 0;0%;R$ 0;;R$ 0;0%",
        "MARGEM CONTRIBUICAO;R$ 1.234.568;100%;R$ 0;;R$ 1.234.568;100%",
        "ADMINISTRATIVO;R$ 0;0%;R$ 0;;R$ 0;0%",
        "MARKETING;R$ 1.236.000;100%;R$ 0;;R$ 1.236.000;100%",
        "VENDAS;R$ 0;0%;R$ 0;;R$ 0;0%",
        "LUCRO OPERACIONAL;-R$ 1.433;0%;R$ 0;;-R$ 1.433;0%"]

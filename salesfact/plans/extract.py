"""The invoice-line sales fact.

Five ERP tables become one 44-column row per kept invoice line:

* headers in the period, minus closed sale-on-approval and untyped sales,
  inner-joined to registered customers;
* left-joined to their lines, so an invoice without lines keeps one row,
  then lines with a closing end mark are dropped (after the join, so an
  invoice whose lines are all closed disappears);
* left-joined to products and to the line's sales rep;
* one row per (invoice, line number), exact repeated raw lines adding up.

Raw lines are first collapsed to distinct rows with a copy count; since rows sharing an (invoice, line number) are exact
copies, every sum of the fact equals copies × the line's value, and no wide
grouping is needed after the joins.  The header-to-line left join is
written as an inner join with the lines and one empty line for each invoice
that has none (found by keys alone): the result is the same, the wide headers
are shuffled once, and the join stays splittable when one invoice carries a
large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfact.functions import measures as M
from salesfact.operators.filters import (active_line_condition, period_filter,
                                         sale_type_condition, validate_period)
from salesfact.operators.joins import bounded_broadcast, join_customers, join_products, join_reps
from salesfact.operators.ordering import global_row_number
from salesfact.operators.setops import key_group, keys_without, with_marked_keys
from salesfact.schemas import SALES_FACT, SALES_FACT_COLUMNS
from salesfact.sources.tables import ErpTables

# Registered customers are broadcast below this many rows, else shuffled.
CUSTOMER_BROADCAST_ROWS = 200_000

# Marks of a period's invoices, each for 64 neighbouring keys, are sent to every task up to this many.
KEY_MARK_ROWS = 1_000_000

LINE_COLUMNS = ["NF01SEQUENCIA", "NF02SEQUENCIA", "PACODIGO", "REPRCODIGO", "NF02MARCAFIM",
                "NF02VALOR", "NF02QTDE", "NF02VLRICMSST", "NF02VALORIPI"]

HEADER_COLUMNS = ["NF01SEQUENCIA", "NF01NF", "CLIENCODIGO", "REPRCODIGO", "CPCODIGO", "NF01DATA",
                  "NF01ENTREGA", "NF01DATASTATUS", "NF01VENDAORCA", "NF01PEDIDOVENDEDOR",
                  "NF01CLINOME", "NF01CONFERIDO", "NF01PLACA", "NF01HORASAIDA", "NF01HORASTATUS",
                  "NF01PRODUTOSPEDIDO", "NF01VLRDESPESAS", "NF01VLRFRETE", "NF01VLRDESCONTO",
                  "NF01TOTMERCDEVOLVIDAS", "NF01QTDEMERCDEVOLVIDAS"]

CUSTOMER_COLUMNS = ["CLIENCODIGO", "CLIENNOME", "CLIENFANTASIA", "CLIENCNPJCPF",
                    "CLIENFONECOMERCIAL", "CLIENFONECELULAR", "CLIENENDERECO",
                    "CLIENENDERECONUMERO", "CLIENCOMPLEMENTO", "CLIENBAIRRO", "CLIENCEP", "CLIENUF",
                    "CLIENCIDADE", "CLIENNASCIMENTO"]


def line_copies(lines: DataFrame, *more: Column) -> DataFrame:
    """Distinct raw lines with their number of copies, and ``more`` aggregates over these.

    Lines are spread by invoice and line number before they are grouped, so an
    invoice with a huge number of lines is shared by many tasks, and what a task
    holds follows its part of the shuffle and not the size of the files it reads.
    """
    spread = (lines if more else lines.select(*LINE_COLUMNS)).repartition("NF01SEQUENCIA", "NF02SEQUENCIA")
    return count_line_copies(spread, *more)


def count_line_copies(lines: DataFrame, *more: Column) -> DataFrame:
    """``line_copies`` of lines that are already spread."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), *more)


def kept_headers(headers: DataFrame, customers: DataFrame, start=None, end=None,
                 customer_broadcast_rows: int = CUSTOMER_BROADCAST_ROWS, more: tuple[str, ...] = ()) -> DataFrame:
    """Headers in the period, of a counted sale type, with a registered customer."""
    h = sale_type_filter_headers(period_filter(headers, start, end)).select(*HEADER_COLUMNS, *more)
    c = bounded_broadcast(customers.select(*CUSTOMER_COLUMNS), customer_broadcast_rows)
    return join_customers(h, c)


def lines_of_period(tables: ErpTables, start=None, end=None, mark_rows: int = KEY_MARK_ROWS) -> DataFrame:
    """Lines of the invoices of a period.

    Keys follow the order of recording, so the range between the smallest and the
    largest one reaches the scan and skips most of the table.  Lines of other invoices
    in that range are dropped before anything is shuffled, by marks of the period's keys
    that every task gets; only if these took more than ``mark_rows`` rows do such lines stay.
    """
    if start is None and end is None:
        return tables.lines
    key = F.col("NF01SEQUENCIA")
    keys = period_filter(tables.headers, start, end).select(key)
    low, high, size = keys.agg(F.min(key), F.max(key), F.count_distinct(key_group(key))).first()
    lines = tables.lines.where(F.lit(False) if low is None else key.between(low, high))
    return with_marked_keys(lines, keys, "NF01SEQUENCIA") if 0 < size <= mark_rows else lines


def sale_type_filter_headers(headers: DataFrame) -> DataFrame:
    return headers.where(sale_type_condition())


def _invoices(tables: ErpTables, start, end, copies: DataFrame | None,
              more: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Kept headers with their open lines, or with an empty line if they have none, and headers without a key."""
    validate_period(start, end)
    hc = kept_headers(tables.headers, tables.customers, start, end, more=more)
    keys = copies
    if copies is None:
        keys = lines_of_period(tables, start, end)
        copies = line_copies(keys)
    lineless = keys_without(period_filter(tables.headers, start, end), keys, "NF01SEQUENCIA")
    lines = copies.withColumnRenamed("REPRCODIGO", "line_rep").unionByName(lineless, allowMissingColumns=True)
    # An inner join, which adaptive execution can split when one invoice holds a large share of the lines.
    with_lines = hc.join(lines, on="NF01SEQUENCIA", how="inner").where(active_line_condition())
    return with_lines, hc.where("NF01SEQUENCIA is null")


def extract_rows(tables: ErpTables, start=None, end=None, copies: DataFrame | None = None,
                 header_columns: tuple[str, ...] = (), copy_columns: tuple[str, ...] = (),
                 in_ranges: bool = False) -> DataFrame:
    """The sales fact before ordering: the 44 columns plus ``line_no`` and ``raw_rows``.

    ``line_no`` is the invoice line number (NULL for an invoice without
    lines) and ``raw_rows`` the number of raw rows merged into the row.
    ``copies`` may pass ``line_copies(tables.lines)`` already materialised,
    as streaming jobs do to avoid regrouping static lines every micro-batch.
    ``header_columns`` of the headers and ``copy_columns`` of ``copies`` are kept as well.
    ``in_ranges`` deals the rows to ranges of sale date, invoice and line before descriptions,
    names and computed columns widen them; sorting them then moves no row again.
    """
    joined, unkeyed = _invoices(tables, start, end, copies, header_columns)
    joined = joined.unionByName(unkeyed, allowMissingColumns=True)
    if in_ranges:
        joined = joined.repartitionByRange("NF01DATA", "NF01SEQUENCIA", "NF02SEQUENCIA")
    return _fact(joined, tables, header_columns + copy_columns)


def distinct_extract(tables: ErpTables, start=None, end=None) -> DataFrame:
    """The distinct rows of the 44-column sales fact, unordered.

    Equal rows are of one invoice, and the join with the lines has already brought each invoice's
    rows together, so they are compared there and the wide rows are not shuffled again.
    """
    keyed, unkeyed = _invoices(tables, start, end, None)
    parts = keyed, keyed.limit(0).unionByName(unkeyed, allowMissingColumns=True)
    keyed, unkeyed = (_fact(part, tables).select(*SALES_FACT_COLUMNS).dropDuplicates() for part in parts)
    return keyed.unionByName(unkeyed)


def _fact(joined: DataFrame, tables: ErpTables, more: tuple[str, ...] = ()) -> DataFrame:
    """The fact's columns from headers with their lines."""
    joined = join_reps(join_products(joined, tables.products), tables.reps)

    copies = F.coalesce(F.col("copies"), F.lit(1))
    line_value = M.z(F.col("NF02VALOR")) * M.z(F.col("NF02QTDE"))
    goods = F.col("NF01PRODUTOSPEDIDO")
    fact = {
        "CODPRODUTO": F.col("CODPRODUTO"),
        "DESCPRODUTO": F.col("PADESCRICAO"),
        "NroVenda": F.col("NF01SEQUENCIA"),
        "CODNOTAFISCAL": F.col("NF01NF"),
        "StatusNota": M.invoice_issued_flag(F.col("NF01NF")),
        "PedidoVendedor": F.col("NF01PEDIDOVENDEDOR"),
        "CodCliente": F.col("CLIENCODIGO"),
        "CodVendedor": F.col("REPRCODIGO"),
        "NOMEVENDEDOR": F.col("NOMEVENDEDOR"),
        "TIPOVENDA": F.col("NF01VENDAORCA"),
        "DataVenda": F.col("NF01DATA"),
        "MESVENDA": M.sale_month(F.col("NF01DATA")),
        "ANOVENDA": M.sale_year(F.col("NF01DATA")),
        "HoraVenda": F.col("NF01HORASAIDA"),
        "DataEntrega": F.col("NF01ENTREGA"),
        "NascimentoCliente": F.col("CLIENNASCIMENTO"),
        "CNPJCPF": F.col("CLIENCNPJCPF"),
        "FoneComercial": F.col("CLIENFONECOMERCIAL"),
        "FoneCelular": F.col("CLIENFONECELULAR"),
        "NomeCliente": M.walk_in_customer_name(F.col("CLIENCODIGO"), F.col("NF01CLINOME"),
                                               F.col("CLIENNOME")),
        "NomeFantasia": M.trade_name_fallback(F.col("CLIENFANTASIA"), F.col("CLIENNOME")),
        "Endereco": F.col("CLIENENDERECO"),
        "Numero": F.col("CLIENENDERECONUMERO"),
        "Complemento": F.col("CLIENCOMPLEMENTO"),
        "Bairro": F.col("CLIENBAIRRO"),
        "CEP": F.col("CLIENCEP"),
        "UF": F.col("CLIENUF"),
        "Cidade": F.col("CLIENCIDADE"),
        "Status": F.col("NF01CONFERIDO"),
        "DataStatus": F.col("NF01DATASTATUS"),
        "HoraStatus": F.col("NF01HORASTATUS"),
        "Placa": F.col("NF01PLACA"),
        "CodCondPagto": F.col("CPCODIGO"),
        "PesoLiquido": M.per_factor(F.col("NF02QTDE"), F.col("PAPESO_VOLUME")),
        "QtdeVolumes": M.per_factor(F.col("NF02QTDE"), F.col("PAQTDE_VOLUMES")),
        "UNI": M.z(F.col("NF02QTDE")) * copies,
        "QtdeTotalMercDevolvidasVenda": M.returned_quantity(F.col("NF01QTDEMERCDEVOLVIDAS")),
        "VALOR": line_value * copies,
        "ValorDespesas": M.prorated_charge(F.col("NF01VLRDESPESAS"), goods, line_value) * copies,
        "ValorFrete": M.prorated_charge(F.col("NF01VLRFRETE"), goods, line_value) * copies,
        "ValorICMSST": M.z(F.col("NF02VLRICMSST")) * copies,
        "ValorIPI": M.z(F.col("NF02VALORIPI")) * copies,
        "PercentualDescontos": M.discount_percent(F.col("NF01VLRDESCONTO"), goods,
                                                  F.col("NF01TOTMERCDEVOLVIDAS")),
        "DATA_ATUALIZACAO": F.col("NF01DATA"),
    }
    cols = [fact[f.name].cast(f.dataType).alias(f.name) for f in SALES_FACT.fields]
    return joined.select(*cols, F.col("NF02SEQUENCIA").alias("line_no"),
                         copies.cast("bigint").alias("raw_rows"), *more)


def invoice_line_totals(copies: DataFrame) -> DataFrame:
    """Per invoice: raw line rows, open line rows, and units and value of open lines.

    An invoice with lines but no open line is left out of the sales fact;
    one with no lines at all stays with zero units and value.
    """
    open_line = active_line_condition()
    n = F.col("copies")
    return copies.groupBy("NF01SEQUENCIA").agg(
        F.sum(F.when(open_line, n).otherwise(0)).alias("open_rows"),
        F.sum(F.when(open_line, M.z(F.col("NF02QTDE")) * n)).alias("units"),
        F.sum(F.when(open_line, M.z(F.col("NF02VALOR")) * M.z(F.col("NF02QTDE")) * n)).alias("value"))


def invoice_totals(headers: DataFrame, customers: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per invoice of the sales fact with its sale date, units and value."""
    hc = kept_headers(headers, customers).select("NF01SEQUENCIA", "NF01DATA")
    j = hc.join(totals, "NF01SEQUENCIA", "left").where(
        F.col("open_rows").isNull() | (F.col("open_rows") > 0))
    return j.select("NF01SEQUENCIA", F.col("NF01DATA").alias("DataVenda"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("decimal(38,3)").alias("units"),
                    F.coalesce(F.col("value"), F.lit(0)).cast("decimal(38,5)").alias("value"))


def sales_extract(tables: ErpTables, start=None, end=None, ordered: bool = True) -> DataFrame:
    """The 44-column sales fact for sale dates in [start, end] (None: unbounded).

    ``ordered`` sorts by sale date, invoice and line number, as the history
    export expects; aggregations downstream pass ``ordered=False`` to skip
    the range shuffle.
    """
    rows = extract_rows(tables, start, end, in_ranges=ordered)
    if ordered:
        rows = rows.orderBy("DataVenda", "NroVenda", "line_no")
    return rows.select(*SALES_FACT_COLUMNS)


def line_grain(rows: DataFrame) -> DataFrame:
    """One row per kept (invoice, line number) with the raw rows merged into it."""
    return rows.select("NroVenda", "line_no", "raw_rows")


def units_sold(rows: DataFrame) -> DataFrame:
    return rows.select("NroVenda", "line_no", "UNI")


def line_value(rows: DataFrame) -> DataFrame:
    return rows.select("NroVenda", "line_no", "VALOR")


def prorate_header_charges(rows: DataFrame) -> DataFrame:
    return rows.select("NroVenda", "line_no", "ValorDespesas", "ValorFrete")


def line_taxes(rows: DataFrame) -> DataFrame:
    return rows.select("NroVenda", "line_no", "ValorICMSST", "ValorIPI")


def chronological_order(rows: DataFrame) -> DataFrame:
    """Position of each kept line in (sale date, invoice, line number) order, from 1."""
    keyed = rows.select("DataVenda", "NroVenda", "line_no")
    order = [F.col("DataVenda").asc_nulls_first(), F.col("NroVenda").asc_nulls_first(),
             F.col("line_no").asc_nulls_first()]
    return global_row_number(keyed, order, "seq").select("seq", "DataVenda", "NroVenda", "line_no")

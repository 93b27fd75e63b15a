"""Hand-worked cases of the operators, on a few rows made up for them."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesfact import schemas
from salesfact.operators import components
from salesfact.operators.components import connected_components
from salesfact.operators.lineage import materialize
from salesfact.operators.ordering import with_previous
from salesfact.operators.setops import append_by_name, distinct_rows, first_of_each, numbered
from salesfact.plans import customers, finance, invoices, linkage, prices, quality, statement
from salesfact.sources.tables import read_table

DAY = dt.date.fromisoformat


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row])


def fact(spark, **columns):
    """Rows of the sales fact with the given columns; the others are null."""
    df = spark.createDataFrame(list(zip(*columns.values())), schemas._struct(
        *[(name, schemas.SALES_FACT[name].dataType) for name in columns]))
    return df.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.SALES_FACT.fields])


def test_append_by_name_and_distinct_rows(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", None), ("y", None)], "b string, c int")
    both = append_by_name(a, b)
    assert both.columns == ["a", "b", "c"]
    assert rows_of(both) == [(None, "y", None)] * 2 + [(1, "x", None)] * 2
    assert rows_of(distinct_rows(both)) == [(None, "y", None), (1, "x", None)]


def test_blank_missing(spark):
    df = spark.createDataFrame([(None, D("1.50"), None), (2, None, " ")], "a int, b decimal(9,2), c string")
    assert rows_of(invoices.blank_missing(df)) == [("", "1.50", ""), ("2", "", " ")]


def test_expenses_and_commissions(spark):
    ledger = spark.createDataFrame(
        [(1, 10, DAY("2024-01-31"), D("5.00"), None), (1, 10, DAY("2024-01-31"), D("5.00"), None),
         (2, 11, DAY("2024-01-02"), D("-2.00"), None), (3, 99, DAY("2024-02-01"), D("7.00"), "x")],
        schemas.EXPENSE_LEDGER)
    accounts = spark.createDataFrame([(10, "a", 1, "VENDAS"), (11, "b", 1, "VENDAS")], schemas.CHART_ACCOUNTS)
    assert rows_of(finance.expenses_by_category(ledger, accounts)) == [
        (2024, 1, "VENDAS", D("3.00"), 2), (2024, 2, None, D("7.00"), 1)]      # the repeat counts once
    paid = spark.createDataFrame([(1, DAY("2024-01-05"), 2, 7, "a", D("5.00")), (2, DAY("2024-01-09"), 1, 7, "b", None)],
                                 schemas.COMMISSIONS)
    assert rows_of(finance.commissions_by_rep(paid)) == [(7, 2024, 1, D("5.00"), 2)]


def test_cost_of_goods_and_rep_groups(spark):
    rows = fact(spark, ANOVENDA=[2024] * 4, MESVENDA=[1, 1, 1, 2], CODPRODUTO=[1, 1, 2, 1], CodVendedor=[7, 8, 9, 7],
                DataVenda=[DAY("2024-01-09"), DAY("2024-01-10"), DAY("2024-01-10"), DAY("2024-02-01")],
                UNI=[D(2), D(3), D(1), D(4)], VALOR=[D(20), D(30), D(5), D(40)])
    costs = spark.createDataFrame([(1, "a", "1.000,50"), (2, "b", "")], schemas.PRODUCT_COSTS)
    assert rows_of(finance.cost_of_goods(rows, costs)) == [
        (2024, 1, 1, D(5), D("1000.50"), D("5002.50"), D(0)), (2024, 1, 2, D(1), None, None, D(1)),
        (2024, 2, 1, D(4), D("1000.50"), D("4002.00"), D(0))]
    dated = spark.createDataFrame([(1, DAY("2024-01-10"), "2"), (1, DAY("2024-01-20"), "?"), (1, DAY("2024-02-02"), "9")],
                                  schemas.DATED_COSTS)
    assert rows_of(finance.cost_of_goods_at_sale_date(rows, dated)) == [
        (2024, 1, 1, D(5), D(6), D(2)), (2024, 1, 2, D(1), None, D(1)), (2024, 2, 1, D(4), D(8), D(0))]
    mapped = spark.createDataFrame([(7, "x", 1, "G"), (8, "y", 1, "G")], schemas.REP_GROUP_MAP)
    groups = spark.createDataFrame([(1, "North")], schemas.REP_GROUPS)
    assert rows_of(finance.sales_by_rep_group(rows, mapped, groups)) == [
        (2024, 1, None, None, None, D(1), D(5)), (2024, 1, 1, "G", "North", D(5), D(50)),
        (2024, 2, 1, "G", "North", D(4), D(40))]


def test_statement_files_without_a_year_are_left_out(spark, data_root):
    files = read_table(spark, os.path.join(data_root, "sf0.001"), "statement_files")
    first, = files.agg(F.min("sheet_id")).first()
    renamed = files.withColumn("path", F.when(F.col("sheet_id") == first, "x/1.csv").otherwise(F.col("path")))
    full, found = (statement.income_statement(statement.statement_entries(f), ["sheet_id"]) for f in (files, renamed))
    assert rows_of(found) == rows_of(full.where(F.col("sheet_id") != first)) != []


def test_repeated_lines_with_different_contents(spark):
    line = lambda number, product: (1, number, product) + (None,) * 6
    lines = [line(1, 5), line(1, 6), line(2, 5), line(2, 6), line(3, 5), line(3, 5), line(4, 7)]
    found = quality.duplicate_invoice_lines(spark.createDataFrame(lines, schemas.INVOICE_LINES))
    assert rows_of(found) == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 2, 2)]


def test_previous_row_of_a_key_with_most_rows(spark):
    chance = random.Random(3)
    rows = [(0 if n % 3 else n % 40, chance.random(), n) for n in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_previous(spark.createDataFrame(rows, "k int, at double, n int"), "k", ["at", "n"], ["n"], "last")
        parts = {r.n: r.last and r.last.n for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    last, expected = {}, {}
    for k, _, n in sorted(rows):
        expected[n], last[k] = last.get(k), n
    assert parts == expected


def test_price_erosion(spark):
    days = [DAY("2024-01-02"), DAY("2024-01-02"), DAY("2024-01-01"), DAY("2024-01-03"), DAY("2024-01-04")]
    rows = fact(spark, NroVenda=[3, 3, 4, 5, 6], CODPRODUTO=[1] * 5, DataVenda=days,
                UNI=[D(1), D(1), D(2), D(4), D(1)], VALOR=[D(8), D(8), D(20), D(0), D(10)])
    assert rows_of(prices.price_erosion(rows)) == [
        (3, 1, DAY("2024-01-02"), D(2), 8.0, 4, 10.0, -20.0, 4.0),
        (4, 1, DAY("2024-01-01"), D(2), 10.0, None, None, None, None),
        (6, 1, DAY("2024-01-04"), D(1), 10.0, 3, 8.0, 25.0, 0.0)]


def test_time_to_next_purchase(spark):
    days = {2: [1, 3, 3, 5], 3: [1], 1: [11], 4: [9]}
    pairs = [(c, dt.date(2024, 1, d)) for c, own in days.items() for d in own]
    rows = fact(spark, CodCliente=[c for c, _ in pairs], DataVenda=[d for _, d in pairs])
    # Waits: 2 and 2 days ended; 6, 10 and 2 days are still open on the 11th.
    assert rows_of(customers.time_to_next_purchase(rows)) == [(2, 5, 2, 0.6)]


def test_duplicate_customers(spark):
    def customer(code, name, tax=None, phone=None, mobile=None):
        row = {f.name: None for f in schemas.ERP_CUSTOMERS.fields} | dict(
            CLIENCODIGO=code, CLIENNOME=name, CLIENCNPJCPF=tax, CLIENFONECOMERCIAL=phone, CLIENFONECELULAR=mobile)
        return tuple(row.values())

    # Names, tax ids and phones are made up.
    register = [customer(1, "Ana Souza", "12345678901"), customer(2, "Ana Souza", "012345678901"),
                customer(3, "José  da Silva", None, "(11) 5555-0001"), customer(4, "Rui", "1", None, "1155550001"),
                customer(5, None, None, "1155550001"), customer(6, "Bia", "0000000"), customer(7, "Bia", "0000000")]
    signups = [(1, None, "jose da sliva", None, "01155550001"), (2, None, "ANA", "123.456.789-01", "1155550009"),
               (3, None, "aná x", None, "1155550009"), (2, None, "ANA", "123.456.789-01", "1155550009")]
    found = linkage.duplicate_customers(spark.createDataFrame(register, schemas.ERP_CUSTOMERS),
                                        spark.createDataFrame(signups[:3], schemas.CUSTOMER_SIGNUPS))
    assert rows_of(found) == [("erp", 2, "erp", 2, 3), ("erp", 3, "erp", 3, 2), ("signup", 1, "erp", 3, 2),
                              ("signup", 2, "erp", 2, 3), ("signup", 3, "erp", 2, 3)]


def test_names_within_two_errors_are_always_compared(spark):
    chance = random.Random(5)
    names = set()
    while len(names) < 300:
        name = "".join(chance.choices("ab", k=chance.randrange(1, 9)))
        names |= {name, name[:-1] or name}
    names = sorted(names)
    table = spark.createDataFrame([(1 if n % 9 else 2, name, n) for n, name in enumerate(names)],
                                  "phone int, name string, who int")

    def errors(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    expected = {frozenset((i, j)) for i, a in enumerate(names) for j, b in enumerate(names[:i])
                if bool(i % 9) == bool(j % 9) and errors(a, b) <= 2}
    assert {frozenset(r) for r in linkage.similar_names(table).collect()} == expected


def test_connected_components(spark):
    chance = random.Random(2)
    links = [(n, n + 1) for n in range(20)] + [(100, 100 + n) for n in range(1, 50)] + [(7, 7)]
    chance.shuffle(links)
    found = defaultdict(set)
    for u, v in connected_components(spark.createDataFrame(links, "u long, v long")).collect():
        found[v].add(u)
    assert found == {0: set(range(1, 21)), 100: set(range(101, 150))}


def test_each_step_of_connected_components_has_a_plan_of_its_own(spark, monkeypatch):
    joins = []

    def counted(df, name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return materialize(df, name)

    monkeypatch.setattr(components, "materialize", counted)
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "u long, v long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 1), (3, 1), (4, 1)}
    assert max(joins) == 1


def test_only_invoices_with_repeated_lines_are_searched_for_twins(spark, monkeypatch):
    stored = {}

    def kept(df, name):
        stored[name] = materialize(df, name)
        return stored[name]

    monkeypatch.setattr(quality, "materialize", kept)
    line = lambda invoice, number: (invoice, number, 5) + (None,) * 6
    lines = [line(1, 1), line(1, 1), line(1, 2), *[line(2, n) for n in range(9)]]
    found = quality.duplicate_invoice_lines(spark.createDataFrame(lines, schemas.INVOICE_LINES))
    assert rows_of(found) == [(1, 1, 2, 1)]
    assert stored["repeated-lines"].count() == 2


def test_statement_lines_are_dealt_to_a_fixed_number_of_parts(spark):
    files = spark.createDataFrame([(1, "a/2024.csv", 1, ";jan"), (1, "a/2024.csv", 2, "IMPOSTO;R$ 5")],
                                  "sheet_id long, path string, line_no long, line string")
    cells = statement.statement_cells(files)
    assert "REPARTITION_BY_NUM" in cells._jdf.queryExecution().executedPlan().toString()
    assert cells.where("field_no = 2").first()["cell"] == "R$ 5"


def test_first_of_each_row_moves_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([(n % 50, "x" * (n % 3)) for n in range(400)], "a long, b string").repartition(5)
    rows = materialize(numbered(rows), "numbered")
    known = spark.createDataFrame([(n,) for n in range(10)], "a long")
    found = first_of_each(rows, F.col("a"), f"{tmp_path}/first", known)
    assert sorted(r.a for r in found.collect()) == list(range(10, 50))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()

"""Operators checked against brute force, exact round trips and invariants."""

import dataclasses
import datetime as dt
import itertools
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesfact import jobs
from salesfact.functions import brazil, text
from salesfact.operators import copies, ordering, setops
from salesfact.plans import baskets, extract, sketches, statement
from salesfact.schemas import INVOICE_HEADERS, SALES_FACT
from salesfact.sources.tables import ErpTables
from tests import golden


def test_loose_text_matching(spark):
    marks = ["Não", "NAO", "nao ", "Não ", "Sim", "SIM", "N", "S", None, "nao  "]
    df = spark.createDataFrame([(m,) for m in marks], "m string")
    got = [r[0] for r in df.select(text.loose_equals(F.col("m"), "Não")).collect()]
    assert got == [True, True, True, True, False, False, False, False, None, True]


def test_global_row_number_matches_sorted_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, id int").repartition(7)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc(), F.col("id").asc()]
    got = {r["id"]: r["pos"] for r in ordering.global_row_number(df, order, "pos").collect()}
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}


def test_expand_counts_regenerates_every_copy(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 25)], "k string, n long")
    out = copies.expand_counts(df, "n", chunk=4)
    got = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 7, "c": 25}


def test_brazilian_numbers(spark):
    cases = ["1.234,5", "7", " 6,51 ", "12,345", "1.23,4", "", None, "2923,20", "1.234.567,89", "abc"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [(r[0], r[1]) for r in df.select(brazil.parse_br_decimal(F.col("t")),
                                           brazil.br_decimal_is_valid(F.col("t"))).collect()]
    assert got == [(D("1234.50"), True), (D("7.00"), True), (D("6.51"), True), (None, False),
                   (None, False), (None, False), (None, False), (D("2923.20"), True),
                   (D("1234567.89"), True), (None, False)]


def test_currency_text_round_trip(spark):
    amounts = [D("0"), D("1234567.5"), D("-1234.49"), D("999.5"), D("-0.4"), D("12")]
    df = spark.createDataFrame([(a,) for a in amounts], "a decimal(18,2)")
    out = df.select("a", brazil.format_currency(F.col("a")).alias("t")).select(
        "a", "t", brazil.parse_currency(F.col("t")).alias("back")).collect()
    assert [r["t"] for r in out] == ["R$ 0", "R$ 1.234.568", "-R$ 1.234", "R$ 1.000", "R$ 0", "R$ 12"]
    for r in out:
        assert r["back"] == r["a"].quantize(D("1"), rounding="ROUND_HALF_UP")


def test_statement_report_parses_back(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    shares = jobs.statement_totals_and_shares(spark, tables)
    report = statement.statement_report(shares, ["sheet_id"])
    long = report.unpivot(["sheet_id", "item"], statement.MONTHS + ["total"], "period", "text")
    back = long.where(F.col("text") != "").select(
        "sheet_id", "item", "period", brazil.parse_currency(F.col("text")).alias("back"))
    j = back.join(shares, ["sheet_id", "item", "period"])
    bad = j.where(F.abs(F.col("back") - F.col("amount")) > D("0.5")).count()
    assert j.count() > 0 and bad == 0


def test_frequent_product_sets_match_brute_force(spark):
    rnd = random.Random(11)
    rows, baskets_py = [], []
    for inv in range(300):
        items = set(rnd.sample(range(1, 9), rnd.randint(0, 4)))
        baskets_py.append(items)
        rows += [(inv, p) for p in items] or [(inv, None)]
    df = spark.createDataFrame(rows, "NroVenda long, CODPRODUTO long")
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_product_sets(df, 0.05).collect()}
    nonempty = [b for b in baskets_py if b]
    need = 0.05 * len(nonempty)
    expected = {}
    for k in range(1, 5):
        for combo in itertools.combinations(range(1, 9), k):
            c = sum(1 for b in nonempty if set(combo) <= b)
            if c >= need:
                expected[combo] = c
    assert got == expected


def test_product_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for inv in range(400):
        for p in rnd.sample(range(1, 7), rnd.randint(1, 3)):
            rows.append((inv, p))
    df = spark.createDataFrame(rows, "NroVenda long, CODPRODUTO long")
    got = {(r["product_a"], r["product_b"]): r for r in baskets.product_pairs_bought_together(df, 20).collect()}
    per = {}
    for inv, p in rows:
        per.setdefault(inv, set()).add(p)
    n = len(per)
    for a, b in itertools.combinations(range(1, 7), 2):
        t = sum(1 for s in per.values() if a in s and b in s)
        if t >= 20:
            na = sum(1 for s in per.values() if a in s)
            nb = sum(1 for s in per.values() if b in s)
            r = got.pop((a, b))
            assert r["together"] == t and r["conf_ab"] == pytest.approx(t / na)
            assert r["lift"] == pytest.approx((t / n) / ((na / n) * (nb / n)))
    assert not got


@pytest.fixture(scope="module")
def fact_rows(spark, data_root):
    return extract.extract_rows(ErpTables.load(spark, os.path.join(data_root, "sf0.01"))).cache()


def test_sketch_estimates_are_within_bounds(fact_rows):
    exact = {(r[0], r[1]): r[2] for r in fact_rows.groupBy("ANOVENDA", "MESVENDA").agg(
        F.countDistinct("CodCliente")).collect()}
    for r in sketches.approx_distinct_customers_by_month(fact_rows).collect():
        assert abs(r["customers_est"] - exact[(r[0], r[1])]) <= 0.05 * exact[(r[0], r[1])]
    n = fact_rows.count()
    counts = {r[0]: r[1] for r in fact_rows.where(F.col("CODPRODUTO").isNotNull())
              .groupBy("CODPRODUTO").count().collect()}
    est = {r[0]: r[1] for r in sketches.frequent_products_sketch(fact_rows).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in est
        if c < 0.009 * n:
            assert p not in est
    for p, e in est.items():
        assert abs(e - counts[p]) <= 0.001 * n


def test_quantiles_are_invoice_values_within_rank_error(fact_rows):
    inv = fact_rows.groupBy("ANOVENDA", "NroVenda").agg(F.sum("VALOR").cast("double").alias("v"))
    values = {}
    for r in inv.collect():
        values.setdefault(r[0], []).append(r[2])
    for r in sketches.approx_invoice_value_quantiles(fact_rows).collect():
        vs = sorted(values[r["ANOVENDA"]])
        n = len(vs)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vs) if v == pytest.approx(r[col], rel=1e-12)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_keys_without_others_and_marked_keys(spark):
    rnd = random.Random(5)
    sides = [[rnd.choice([None, rnd.randint(-200, 200), rnd.randint(2**40, 2**40 + 70)]) for _ in range(300)]
             for _ in range(2)]
    here, there = (spark.createDataFrame([(k,) for k in side], "k long") for side in sides)
    left = [r.k for r in setops.keys_without(here, there, "k").collect()]
    assert sorted(left) == sorted(set(sides[0]) - set(sides[1]) - {None})
    marked = [r.k for r in setops.with_marked_keys(here, there, "k").collect()]
    assert sorted(marked) == sorted(k for k in sides[0] if k is not None and k in sides[1])


def test_only_lines_of_the_period_are_kept(spark, data_root):
    tables = ErpTables.load(spark, os.path.join(data_root, "sf0.001"))
    first, last = tables.headers.agg(F.min("NF01SEQUENCIA"), F.max("NF01SEQUENCIA")).first()
    # Made up for the test: the first and the last invoice were sold on one day, all others later.
    ends = F.col("NF01SEQUENCIA").isin(first, last)
    day = F.when(ends, dt.date(2023, 5, 1)).otherwise(dt.date(2023, 6, 1))
    tables = dataclasses.replace(tables, headers=tables.headers.withColumn("NF01DATA", day))
    expected = tables.lines.where(ends)
    found = extract.lines_of_period(tables, dt.date(2023, 5, 1), dt.date(2023, 5, 31))
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    few = extract.lines_of_period(tables, dt.date(2023, 5, 1), dt.date(2023, 5, 31), mark_rows=1)
    assert expected.exceptAll(few).isEmpty()


def test_headers_are_shuffled_by_invoice_once(spark, data_root):
    tables = ErpTables.load(spark, os.path.join(data_root, "sf0.001"))
    planned = extract.extract_rows(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in planned


def test_headers_without_a_key_or_lines_keep_a_row(spark):
    base = golden.golden_tables(spark)
    # Made up for the test: copies of a sold invoice, two with no key and two with a key that no line has.
    row = list(golden.HEADERS[0])
    more = [tuple([key] + row[1:]) for key in (None, None, 987654, 987654)]
    tables = dataclasses.replace(base, headers=spark.createDataFrame(golden.HEADERS + more, INVOICE_HEADERS))
    day = row[INVOICE_HEADERS.names.index("NF01DATA")]
    for rows in (extract.extract_rows(tables), extract.extract_rows(tables, day, day)):
        found = rows.where("NroVenda is null or NroVenda = 987654").collect()
        assert sorted(str(r.NroVenda) for r in found) == ["987654", "987654", "None", "None"]
        assert all(r.line_no is None and r.VALOR == 0 for r in found)

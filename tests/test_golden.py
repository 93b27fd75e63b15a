"""Hand-worked cases of the sales fact, the history refresh and the statement."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesfact.plans import extract, statement
from salesfact.schemas import SALES_FACT_COLUMNS
from tests import golden


def _norm(v):
    return float(v) if isinstance(v, D) else v


def test_golden_extract_rows_and_order(spark):
    t = golden.golden_tables(spark)
    df = extract.sales_extract(t, "2024-01-01", "2024-01-31")
    assert df.columns == SALES_FACT_COLUMNS
    got = [tuple(_norm(r[c]) for c in golden.EXPECTED_COLUMNS) for r in df.collect()]
    # Twin lines of invoice 108 are distinct rows; order is sale date, invoice, line number.
    expected_order = sorted(golden.EXPECTED, key=lambda r: (
        {100: "2024-01-01", 102: "2024-01-10", 108: "2024-01-20", 101: "2024-01-31"}[r[0]], r[0]))
    assert len(got) == len(expected_order)
    for g, e in zip(got, expected_order):
        for c, a, b in zip(golden.EXPECTED_COLUMNS, g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b), (c, g)
            else:
                assert a == b, (c, g)


def test_period_start_after_end_is_rejected_before_planning(spark):
    t = golden.golden_tables(spark)
    with pytest.raises(ValueError):
        extract.sales_extract(t, "2024-02-01", "2024-01-01")


def test_equal_period_ends_are_allowed(spark):
    t = golden.golden_tables(spark)
    assert extract.sales_extract(t, "2024-01-01", "2024-01-01").count() == 2


def test_prorated_charges_add_up_when_base_is_line_total(spark):
    t = golden.golden_tables(spark)
    rows = extract.extract_rows(t, "2024-01-01", "2024-01-01")
    # Invoice 100's base (200) equals the open lines' value (50 + 150).
    tot = rows.agg(F.sum("ValorFrete"), F.sum("ValorDespesas")).first()
    assert tot[0] == pytest.approx(20.0) and tot[1] == pytest.approx(10.0)


ENTRIES = [
    # item, month, amount: gross 1050/3150, tax 50/150, cost 400/1800, admin 100/300,
    # marketing 25 in January only, selling 75/150.
    ("RECEITA BRUTA", 1, "1050"), ("RECEITA BRUTA", 2, "3150"), ("IMPOSTO", 1, "50"), ("IMPOSTO", 2, "150"),
    ("CPV", 1, "400"), ("CPV", 2, "1800"), ("ADMINISTRATIVO", 1, "100"), ("ADMINISTRATIVO", 2, "300"),
    ("MARKETING", 1, "25"), ("VENDAS", 1, "75"), ("VENDAS", 2, "150"),
]


def test_golden_statement(spark):
    rows = [(1, i, dt.date(2024, m, 1), D(a)) for i, m, a in ENTRIES]
    entries = spark.createDataFrame(rows, "sheet_id bigint, item string, date date, amount decimal(18,2)")
    monthly = statement.income_statement(entries, ["sheet_id"])
    shares = statement.totals_and_shares(monthly, ["sheet_id"])
    got = {(r["period"], r["item"]): (r["amount"], r["pct"]) for r in shares.collect()}
    assert got[("total", "IMPOSTO")][0] == D("200")
    assert got[("total", "RECEITA LIQUIDA")] == (D("4000"), pytest.approx(100.0))
    assert got[("total", "CPV")][1] == pytest.approx(55.0)
    assert got[("fev", "MARKETING")][0] == D("0")
    assert got[("total", "LUCRO OPERACIONAL")][0] == D("1150")
    assert got[("total", "RECEITA BRUTA")][1] is None
    report = {r["item"]: r for r in statement.statement_report(shares, ["sheet_id"]).collect()}
    assert report["RECEITA BRUTA"]["jan"] == "R$ 1.050" and report["RECEITA BRUTA"]["jan_pct"] == ""
    assert report["CPV"]["total_pct"] == "55%"
    assert report["MARKETING"]["jan_pct"] == "3%" and report["MARKETING"]["total_pct"] == "1%"
    assert report["VENDAS"]["jan_pct"] == "8%" and report["VENDAS"]["total_pct"] == "6%"
    assert report["LUCRO OPERACIONAL"]["total"] == "R$ 1.150"
    assert report["LUCRO OPERACIONAL"]["total_pct"] == "29%"
    assert report["CPV"]["mar"] == "" and report["RECEITA LIQUIDA"]["item_order"] == 3


def test_refresh_log_of_scheduled_runs(spark, data_root):
    import os
    from salesfact import jobs
    tables = os.path.join(data_root, "sf0.001")
    log = jobs.refresh_log(spark, tables).collect()
    runs = sorted({r["run"] for r in log})
    assert runs == [1, 2]
    by_run = {run: [r for r in log if r["run"] == run] for run in runs}
    assert len(by_run[1]) == len({(r["ANOVENDA"], r["MESVENDA"]) for r in by_run[1]}) <= 12
    assert by_run[1][0]["refreshed_at"] <= by_run[2][0]["refreshed_at"]
    hist = jobs.sales_history_refresh(spark, tables).count()
    assert sum(r["row_count"] for r in log) == hist
    last = jobs.last_refresh_time(spark, tables).first()[0]
    assert last is not None

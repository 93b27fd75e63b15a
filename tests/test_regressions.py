"""Cases at the edges: later sales, large numbers, long fields, clean tables, repeated refreshes."""

import datetime as dt
import os

import pytest

from salesfact import __main__ as cli
from salesfact import jobs
from salesfact.operators.joins import bounded_broadcast
from salesfact.plans import quality
from salesfact.plans.extract import extract_rows, sales_extract
from salesfact.schemas import SALES_FACT_COLUMNS
from salesfact.sources.tables import ErpTables
from salesfact.streaming.jobs import late_invoice_stream, late_invoices_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ErpTables.load(spark, os.path.join(data_root, "sf0.001"))


def test_broadcast_follows_the_table_as_it_grows(spark, tmp_path):
    path = str(tmp_path / "t")
    for rows, hinted in ((10, True), (500, False)):
        spark.range(rows).write.mode("append").parquet(path)
        plan = bounded_broadcast(spark.read.parquet(path), 100)._jdf.queryExecution().toString()
        assert ("strategy=broadcast" in plan) == hinted


def test_validation_of_clean_tables(spark, tables, tmp_path):
    none = [t.limit(0) for t in (tables.headers, tables.lines, tables.customers, tables.products,
                                 tables.reps)]
    found = quality.validate_erp_tables(spark, *none, str(tmp_path / "bad")).collect()
    assert found and not any(r.bad_rows for r in found)


def test_reversed_period_is_refused_before_reading(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.period_filter(spark, str(tmp_path / "missing"), dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_equal_recording_times_in_two_batches(spark, tables, tmp_path):
    rows = tables.headers.limit(1).drop("NF01SEQUENCIA", "NF01DATA", "NF01GRAVACAO")
    at = "timestamp_ntz'2024-06-01 10:00:00'"
    for n, (day, time) in enumerate([("2024-06-01", at), ("2024-01-01", at),
                                     ("2024-01-02", "timestamp_ntz'2024-06-01 10:00:01'")]):
        (rows.selectExpr("*", f"{n}L as NF01SEQUENCIA", f"date'{day}' as NF01DATA",
                         f"{time} as NF01GRAVACAO").select(tables.headers.columns)
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "in")))
        late_invoice_stream(spark, str(tmp_path / "in"), str(tmp_path / "late"),
                            str(tmp_path / "marks"), str(tmp_path / "checkpoint"))
    late = late_invoices_table(spark, str(tmp_path / "late")).collect()
    assert [r.NF01SEQUENCIA for r in late] == [2]


def test_refresh_command_keeps_a_lasting_history(spark, data_root, tables, tmp_path):
    path, folder = str(tmp_path / "history"), os.path.join(data_root, "sf0.001")
    first, second = ("2023-01-01", "2023-08-31"), ("2023-06-01", "2023-12-31")
    for start, end in (first, second, second):
        assert cli.main(["refresh", folder, path, "--start", start, "--end", end]) == 0
    with pytest.raises(ValueError):
        cli.main(["refresh", folder, path, "--start", "2024-01-02", "--end", "2024-01-01"])
    expected = sales_extract(tables, "2023-01-01", "2023-12-31", ordered=False).dropDuplicates()
    stored = spark.read.parquet(path).select(*SALES_FACT_COLUMNS)
    assert stored.count() == expected.count() and expected.exceptAll(stored).isEmpty()

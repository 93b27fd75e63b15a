"""Physical plans: filters reach the scans, no Python UDFs, no Cartesian products."""

import datetime as dt
import os

import pytest

from salesfact import jobs
from salesfact.plans import extract
from salesfact.sources.tables import ErpTables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

PURE_JOBS = ["sales_extract", "line_grain", "sales_by_rep_month", "sales_by_product_month",
             "sales_by_region", "top_customers_by_value", "walk_in_share", "payment_terms_mix",
             "running_ytd_sales", "month_over_month_growth", "sales_by_hour_of_day",
             "customer_age_band_sales", "customer_cohort_retention", "extract_drop_report",
             "charge_allocation_check", "duplicate_invoice_lines", "cost_of_goods",
             "gross_margin_by_product", "expenses_by_category", "commission_rate_by_rep",
             "sales_by_rep_group", "income_statement_from_sales", "statement_report",
             "statement_consistency_check", "returns_by_month", "delivery_lead_time",
             "approx_distinct_customers_by_month", "approx_invoice_value_quantiles",
             "frequent_products_sketch", "product_sales_trend", "invoice_anomaly_scores"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_udf_or_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_extract_pushes_period_into_scan_and_reads_full_lines_once(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = ErpTables.load(spark, os.path.join(data_root, "sf0.001"))
    df = extract.sales_extract(t, dt.date(2023, 1, 1), dt.date(2023, 3, 31))
    plan = _plan(df)
    assert "GreaterThanOrEqual(NF01DATA,2023-01-01)" in plan
    assert "LessThanOrEqual(NF01DATA,2023-03-31)" in plan
    # Lines are read in full once; the line-less check reads only the invoice key column.
    scans = [l for l in plan.splitlines() if "invoice_lines.parquet" in l]
    assert sum("NF02VALOR" in l for l in scans) == 1
    assert all("ReadSchema: struct<NF01SEQUENCIA:bigint>" in l for l in scans if "NF02VALOR" not in l)

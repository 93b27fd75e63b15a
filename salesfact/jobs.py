"""Runnable jobs: each reads the tables in ``tables_dir`` and returns one report.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over the whole tables.  Jobs that persist tables (history, exports,
quarantines, stream sinks) write below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfact.plans import (baskets, breaks, customers, extract, finance, invoices, linkage, models, prices, quality,
                             refresh, reports, sketches, statement)
from salesfact.operators.filters import validate_period
from salesfact.session import work_dir
from salesfact.sources import history, history_csv, statement_files
from salesfact.sources.tables import ErpTables, read_table

# Sale dates covered by the ERP tables; the extract's default period.
FIRST_SALE_DATE = dt.date(2022, 1, 1)
LAST_SALE_DATE = dt.date(2024, 12, 31)


def _erp(spark: SparkSession, tables_dir: str) -> ErpTables:
    return ErpTables.load(spark, tables_dir)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact over all dates, unordered, with line number and raw row count."""
    return extract.extract_rows(_erp(spark, tables_dir))


# --- the sales fact and its parts -------------------------------------------------------------

def sales_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44-column sales fact for 2022-01-01..2024-12-31, ordered by sale date, invoice and line."""
    return extract.sales_extract(_erp(spark, tables_dir), FIRST_SALE_DATE, LAST_SALE_DATE)


def line_grain(spark, tables_dir):
    """One row per kept invoice line with the number of raw rows merged into it."""
    return extract.line_grain(_rows(spark, tables_dir))


def units_sold(spark, tables_dir):
    """Units per kept invoice line, missing quantity counted as zero."""
    return extract.units_sold(_rows(spark, tables_dir))


def line_value(spark, tables_dir):
    """Price times quantity per kept invoice line, as an exact decimal."""
    return extract.line_value(_rows(spark, tables_dir))


def prorate_header_charges(spark, tables_dir):
    """Header expenses and freight spread over each kept line by line value."""
    return extract.prorate_header_charges(_rows(spark, tables_dir))


def line_taxes(spark, tables_dir):
    """The two line taxes per kept invoice line, missing as zero."""
    return extract.line_taxes(_rows(spark, tables_dir))


def chronological_order(spark, tables_dir):
    """Position of each kept line in sale date, invoice and line order."""
    return extract.chronological_order(_rows(spark, tables_dir))


# --- header and line views --------------------------------------------------------------------

def invoice_issued_flag(spark, tables_dir):
    """Whether each invoice carries an issued fiscal number."""
    return invoices.invoice_issued_flag(read_table(spark, tables_dir, "invoice_headers"))


def sale_month_year(spark, tables_dir):
    """Calendar month and year of each invoice's sale date."""
    return invoices.sale_month_year(read_table(spark, tables_dir, "invoice_headers"))


def returned_quantity(spark, tables_dir):
    """Returned goods quantity of each invoice, missing as zero."""
    return invoices.returned_quantity(read_table(spark, tables_dir, "invoice_headers"))


def discount_percent(spark, tables_dir):
    """Discount as a percentage of goods net of returns, per invoice."""
    return invoices.discount_percent(read_table(spark, tables_dir, "invoice_headers"))


def walk_in_customer_name(spark, tables_dir):
    """Customer name per invoice, the typed name for walk-in sales."""
    return invoices.walk_in_customer_name(read_table(spark, tables_dir, "invoice_headers"),
                                          read_table(spark, tables_dir, "erp_customers"))


def trade_name_fallback(spark, tables_dir):
    """Display trade name per customer, falling back to the registered name."""
    return invoices.trade_name_fallback(read_table(spark, tables_dir, "erp_customers"))


def weight_and_volumes(spark, tables_dir):
    """Weight and number of volumes of each raw line from product factors."""
    return invoices.weight_and_volumes(read_table(spark, tables_dir, "invoice_lines"),
                                       read_table(spark, tables_dir, "finished_products"))


def active_line_filter(spark, tables_dir):
    """Raw lines still open (no closing end mark)."""
    return invoices.active_lines(read_table(spark, tables_dir, "invoice_lines"))


def sale_type_filter(spark, tables_dir):
    """Invoices of a counted sale type (closed sale-on-approval and untyped dropped)."""
    return invoices.counted_sale_types(read_table(spark, tables_dir, "invoice_headers"))


def period_filter(spark, tables_dir, start=dt.date(2023, 3, 1), end=dt.date(2023, 5, 31)):
    """Invoices sold between 2023-03-01 and 2023-05-31."""
    validate_period(start, end)
    return invoices.headers_in_period(read_table(spark, tables_dir, "invoice_headers"), start, end)


def join_invoice_lines(spark, tables_dir):
    """Headers with their raw lines; invoices without lines kept once."""
    return invoices.invoice_lines_of_headers(read_table(spark, tables_dir, "invoice_headers"),
                                             read_table(spark, tables_dir, "invoice_lines"))


def join_customers(spark, tables_dir):
    """Headers of registered customers with the customer's name and state."""
    return invoices.registered_customers_of_headers(read_table(spark, tables_dir, "invoice_headers"),
                                                    read_table(spark, tables_dir, "erp_customers"))


def join_products(spark, tables_dir):
    """Raw lines with product data; unknown products kept with NULLs."""
    return invoices.products_of_lines(read_table(spark, tables_dir, "invoice_lines"),
                                      read_table(spark, tables_dir, "finished_products"))


def join_reps(spark, tables_dir):
    """Raw lines of existing invoices with the header's rep code and the line rep's name."""
    return invoices.reps_of_lines(read_table(spark, tables_dir, "invoice_lines"),
                                  read_table(spark, tables_dir, "invoice_headers"),
                                  read_table(spark, tables_dir, "sales_reps"))


def distinct_rows(spark, tables_dir):
    """Raw invoice lines without exact repeats."""
    from salesfact.operators.setops import distinct_rows as distinct
    return distinct(read_table(spark, tables_dir, "invoice_lines"))


def blank_missing(spark, tables_dir):
    """The product register as display text, missing cells blank."""
    return invoices.blank_missing(read_table(spark, tables_dir, "finished_products"))


# --- sales rollups ----------------------------------------------------------------------------

def sales_by_rep_month(spark, tables_dir):
    """Monthly invoices, units, value, freight and taxes per header rep."""
    return reports.sales_by_rep_month(_rows(spark, tables_dir))


def sales_by_product_month(spark, tables_dir):
    """Monthly units, value and invoices per product."""
    return reports.sales_by_product_month(_rows(spark, tables_dir))


def sales_by_region(spark, tables_dir):
    """Yearly value, invoices and customers per state and city."""
    return reports.sales_by_region(_rows(spark, tables_dir))


def top_customers_by_value(spark, tables_dir):
    """The ten customers with the highest value in each year."""
    return reports.top_customers_by_value(_rows(spark, tables_dir))


def walk_in_share(spark, tables_dir):
    """Share of each month's value sold to the walk-in customer."""
    return reports.walk_in_share(_rows(spark, tables_dir))


def payment_terms_mix(spark, tables_dir):
    """Yearly value, invoices and share per payment-terms code."""
    return reports.payment_terms_mix(_rows(spark, tables_dir))


def running_ytd_sales(spark, tables_dir):
    """Monthly value with the running year-to-date total."""
    return reports.running_ytd_sales(_rows(spark, tables_dir))


def month_over_month_growth(spark, tables_dir):
    """Each rep's monthly value against the previous calendar month."""
    return reports.month_over_month_growth(_rows(spark, tables_dir))


def sales_by_hour_of_day(spark, tables_dir):
    """Value and invoices by hour of dispatch."""
    return reports.sales_by_hour_of_day(_rows(spark, tables_dir))


def customer_age_band_sales(spark, tables_dir):
    """Yearly customers and value by the customer's age band at the sale."""
    return reports.customer_age_band_sales(_rows(spark, tables_dir))


def customer_cohort_retention(spark, tables_dir):
    """Monthly retention of customers grouped by first-purchase month."""
    return customers.customer_cohort_retention(_rows(spark, tables_dir))


def customer_rfm_scores(spark, tables_dir):
    """Recency, frequency and monetary scores (1-5) per customer."""
    return customers.customer_rfm_scores(_rows(spark, tables_dir))


# --- data quality -----------------------------------------------------------------------------

def orphan_invoice_lines(spark, tables_dir):
    """Raw lines whose invoice header does not exist."""
    return quality.orphan_invoice_lines(read_table(spark, tables_dir, "invoice_lines"),
                                        read_table(spark, tables_dir, "invoice_headers"))


def duplicate_invoice_lines(spark, tables_dir):
    """Line keys delivered more than once, with twin lines on the invoice."""
    return quality.duplicate_invoice_lines(read_table(spark, tables_dir, "invoice_lines"))


def extract_drop_report(spark, tables_dir):
    """Raw rows left out of the sales fact, counted by reason."""
    t = _erp(spark, tables_dir)
    return quality.extract_drop_report(t.headers, t.lines, t.customers)


def charge_allocation_check(spark, tables_dir):
    """Spread freight and expenses per invoice against the header charges."""
    t = _erp(spark, tables_dir)
    return quality.charge_allocation_check(extract.extract_rows(t), t.headers)


def rep_mismatch_report(spark, tables_dir):
    """Monthly counts of lines whose rep differs from the invoice's rep."""
    return quality.rep_mismatch_report(read_table(spark, tables_dir, "invoice_lines"),
                                       read_table(spark, tables_dir, "invoice_headers"))


def erp_table_validation(spark, tables_dir):
    """Key and reference checks of the ERP tables, offending rows quarantined."""
    t = _erp(spark, tables_dir)
    return quality.validate_erp_tables(spark, t.headers, t.lines, t.customers, t.products, t.reps,
                                       work_dir(spark, "erp-quarantine"))


def expense_ledger_quarantine(spark, tables_dir):
    """Each ledger posting with the first rule it breaks; clean and flagged rows stored."""
    base = work_dir(spark, "ledger")
    return quality.quarantine_ledger(spark, read_table(spark, tables_dir, "expense_ledger"),
                                     read_table(spark, tables_dir, "chart_accounts"),
                                     f"{base}/clean", f"{base}/quarantine")


# --- costs, expenses, commissions -------------------------------------------------------------

def product_cost_parse(spark, tables_dir):
    """Brazilian-format unit cost text as decimals, with a validity flag."""
    return finance.product_cost_parse(read_table(spark, tables_dir, "product_costs"))


def cost_of_goods(spark, tables_dir):
    """Cost of goods sold per product and month; unpriced units apart."""
    return finance.cost_of_goods(_rows(spark, tables_dir), read_table(spark, tables_dir, "product_costs"))


def cost_of_goods_at_sale_date(spark, tables_dir):
    """Cost of goods sold per product and month, at the unit cost valid on each sale's date."""
    return finance.cost_of_goods_at_sale_date(_rows(spark, tables_dir), read_table(spark, tables_dir, "dated_costs"))


def price_erosion(spark, tables_dir):
    """Each product's price on each sale against its last earlier sale."""
    return prices.price_erosion(_rows(spark, tables_dir))


def duplicate_customers(spark, tables_dir):
    """Customers registered more than once, in the register or through sign-ups."""
    return linkage.duplicate_customers(read_table(spark, tables_dir, "erp_customers"),
                                       read_table(spark, tables_dir, "customer_signups"))


def time_to_next_purchase(spark, tables_dir):
    """How long customers stay away between purchases, counting those who are still away."""
    return customers.time_to_next_purchase(_rows(spark, tables_dir))


def unpriced_products(spark, tables_dir):
    """Products sold without a readable unit cost, with their sales."""
    return finance.unpriced_products(_rows(spark, tables_dir), read_table(spark, tables_dir, "product_costs"))


def gross_margin_by_product(spark, tables_dir):
    """Value, cost and gross margin per product over the whole history."""
    return finance.gross_margin_by_product(_rows(spark, tables_dir),
                                           read_table(spark, tables_dir, "product_costs"))


def expenses_by_category(spark, tables_dir):
    """Monthly expenses per account category, unknown accounts in a NULL bucket."""
    return finance.expenses_by_category(read_table(spark, tables_dir, "expense_ledger"),
                                        read_table(spark, tables_dir, "chart_accounts"))


def commissions_by_rep(spark, tables_dir):
    """Recorded commission per rep and calendar month."""
    return finance.commissions_by_rep(read_table(spark, tables_dir, "commissions"))


def commission_rate_by_rep(spark, tables_dir):
    """Recorded commission against sales value per rep and month."""
    return finance.commission_rate_by_rep(_rows(spark, tables_dir),
                                          read_table(spark, tables_dir, "commissions"))


def rep_group_commissions(spark, tables_dir):
    """Monthly commission per rep group, reps without a group kept."""
    return finance.rep_group_commissions(read_table(spark, tables_dir, "commissions"),
                                         read_table(spark, tables_dir, "rep_group_map"))


def sales_by_rep_group(spark, tables_dir):
    """Monthly units and value per rep group, unmapped reps and groups kept."""
    return finance.sales_by_rep_group(_rows(spark, tables_dir),
                                      read_table(spark, tables_dir, "rep_group_map"),
                                      read_table(spark, tables_dir, "rep_groups"))


def income_statement_from_sales(spark, tables_dir):
    """The company's monthly income statement with yearly totals and shares."""
    return finance.income_statement_from_sales(
        _rows(spark, tables_dir), read_table(spark, tables_dir, "product_costs"),
        read_table(spark, tables_dir, "expense_ledger"), read_table(spark, tables_dir, "chart_accounts"))


# --- statement files --------------------------------------------------------------------------

def _statement_files(spark, tables_dir):
    return read_table(spark, tables_dir, "statement_files")


def statement_file_view(spark, tables_dir):
    """Statement files as their displayed tables, one row per cell."""
    return statement.statement_file_view(_statement_files(spark, tables_dir))


def statement_to_long(spark, tables_dir):
    """Statement files as typed (item, period, amount, percent) rows."""
    return statement.statement_to_long(_statement_files(spark, tables_dir))


def income_statement(spark, tables_dir):
    """Monthly statements recomputed from the files' six input items."""
    entries = statement.statement_entries(_statement_files(spark, tables_dir))
    return statement.income_statement(entries, ["sheet_id"])


def statement_totals_and_shares(spark, tables_dir):
    """Recomputed statements with yearly totals and shares of net revenue."""
    return statement.totals_and_shares(income_statement(spark, tables_dir), ["sheet_id"])


def statement_report(spark, tables_dir):
    """Recomputed statements laid out as the wide formatted report."""
    return statement.statement_report(statement_totals_and_shares(spark, tables_dir), ["sheet_id"])


def statement_consistency_check(spark, tables_dir):
    """Per file: subtotal, total and percent cells that break the statement's rules."""
    return statement.statement_consistency_check(statement_to_long(spark, tables_dir))


def publish_income_statement(spark, tables_dir):
    """Publish each year's statement as a formatted Latin-1 file, and read the files' lines back."""
    path = work_dir(spark, "published-statements")
    lines = statement.statement_file_lines(income_statement_from_sales(spark, tables_dir))
    statement_files.write_statement_files(lines, path)
    published = statement_files.read_statement_files(spark, path)
    return published.select(F.col("sheet_id").cast("int").alias("year"), "line_no", "line")


# --- the stored sales history -----------------------------------------------------------------

# Periods of the three scheduled refresh runs: a year, an overlapping year, an empty month.
REFRESH_RUNS = [(dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                (dt.date(2023, 7, 1), dt.date(2024, 6, 30)),
                (dt.date(2025, 1, 1), dt.date(2025, 1, 31))]


def _run_refreshes(spark, tables_dir, runs=REFRESH_RUNS):
    base = work_dir(spark, "history")
    history_path, log_path = f"{base}/sales_history", f"{base}/refresh_log"
    t = _erp(spark, tables_dir)
    for start, end in runs:
        refresh.refresh_history(spark, extract.sales_extract(t, start, end, ordered=False),
                                history_path, log_path)
    return history_path, log_path


def history_or_empty(spark, tables_dir):
    """The history opened before anything is stored, together with it after the refresh runs."""
    missing = history.history_or_empty(spark, work_dir(spark, "history") + "/sales_history")
    return missing.unionByName(sales_history_refresh(spark, tables_dir))


def sales_history_refresh(spark, tables_dir):
    """The history after three scheduled refresh runs (a year, an overlap, an empty month)."""
    history_path, _ = _run_refreshes(spark, tables_dir)
    return history.history_or_empty(spark, history_path)


def refresh_log(spark, tables_dir):
    """Per-month rows added by each of the three scheduled refresh runs."""
    _, log_path = _run_refreshes(spark, tables_dir)
    return refresh.refresh_log(spark, log_path)


def last_refresh_time(spark, tables_dir):
    """When the history was last refreshed."""
    _, log_path = _run_refreshes(spark, tables_dir)
    return refresh.last_refresh_time(spark, log_path)


def sales_history_replace_period(spark, tables_dir, first=REFRESH_RUNS[0], period=REFRESH_RUNS[1]):
    """The history after replacing a period with a fresh extract."""
    history_path, _ = _run_refreshes(spark, tables_dir, [first])
    t = _erp(spark, tables_dir)
    refresh.replace_period(spark, extract.sales_extract(t, *period, ordered=False), history_path, *period)
    return history.history_or_empty(spark, history_path)


def sales_history_csv_export(spark, tables_dir):
    """Export the distinct sales fact as CSV and read the files back."""
    path = work_dir(spark, "csv-export")
    fact = extract.distinct_extract(_erp(spark, tables_dir))
    history_csv.export_history_csv(fact, path)
    return history_csv.read_history_csv(spark, path)


def product_margin_by_rep_group(spark, tables_dir):
    """Monthly gross margin per rep group, sales without a unit cost set apart."""
    costs, members, groups = (read_table(spark, tables_dir, name)
                              for name in ("product_costs", "rep_group_map", "rep_groups"))
    return finance.product_margin_by_rep_group(_rows(spark, tables_dir), costs, members, groups)


def sales_change_by_cause(spark, tables_dir):
    """Each product's yearly change in sales value by volume, price and range."""
    return reports.sales_change_by_cause(_rows(spark, tables_dir))


# --- sketches and baskets ---------------------------------------------------------------------

def approx_distinct_customers_by_month(spark, tables_dir):
    """Estimated distinct buying customers per month (HyperLogLog)."""
    return sketches.approx_distinct_customers_by_month(_rows(spark, tables_dir))


def approx_invoice_value_quantiles(spark, tables_dir):
    """Estimated yearly p50, p90 and p99 of invoice value."""
    return sketches.approx_invoice_value_quantiles(_rows(spark, tables_dir))


def frequent_products_sketch(spark, tables_dir):
    """Products on at least 1% of fact rows, from a frequent-items sketch."""
    return sketches.frequent_products_sketch(_rows(spark, tables_dir))


def frequent_product_sets(spark, tables_dir):
    """Product sets on at least 0.5% of baskets (FP-growth)."""
    return baskets.frequent_product_sets(_rows(spark, tables_dir))


def product_pairs_bought_together(spark, tables_dir):
    """Product pairs in at least 20 baskets with support, confidence and lift."""
    return baskets.product_pairs_bought_together(_rows(spark, tables_dir))


# --- trends and models ------------------------------------------------------------------------

def product_sales_trend(spark, tables_dir):
    """Least-squares monthly unit trend per product over 2022-2024."""
    return models.product_sales_trend(_rows(spark, tables_dir))


def sales_breaks(spark, tables_dir):
    """Months from which a product's monthly units shifted to another level for good."""
    return breaks.sales_breaks(_rows(spark, tables_dir))


def product_demand_forecast(spark, tables_dir):
    """Units per product for the next three months."""
    return models.product_demand_forecast(_rows(spark, tables_dir))


def customer_segments(spark, tables_dir):
    """K-means customer segments on recency, frequency and value."""
    return models.customer_segments(_rows(spark, tables_dir))


def customer_lifetime_value(spark, tables_dir):
    """Expected value of each customer's purchases in the coming year."""
    return models.customer_lifetime_value(_rows(spark, tables_dir))


def customer_churn_model(spark, tables_dir):
    """Probability that each customer buys nothing in the next ninety days."""
    return models.customer_churn_model(_rows(spark, tables_dir))


def product_recommendations(spark, tables_dir):
    """Five products per customer not yet bought (implicit ALS)."""
    return models.product_recommendations(_rows(spark, tables_dir))


def invoice_anomaly_scores(spark, tables_dir):
    """Robust outlier scores of invoice discount, freight share and value."""
    return models.invoice_anomaly_scores(_rows(spark, tables_dir))


# --- header operations ------------------------------------------------------------------------

def _kept_headers(spark, tables_dir):
    t = _erp(spark, tables_dir)
    return extract.kept_headers(t.headers, t.customers)


def returns_by_month(spark, tables_dir):
    """Monthly returned value and quantity against goods sold."""
    return reports.returns_by_month(_kept_headers(spark, tables_dir))


def delivery_lead_time(spark, tables_dir):
    """Monthly distribution of days from sale to delivery."""
    return reports.delivery_lead_time(_kept_headers(spark, tables_dir))


def late_recorded_invoices(spark, tables_dir):
    """Invoices recorded more than a day after their sale date."""
    return quality.late_recorded_invoices(read_table(spark, tables_dir, "invoice_headers"))

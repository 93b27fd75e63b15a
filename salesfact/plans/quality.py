"""Data-quality reports on the raw ERP tables and the expense ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesfact.functions.text import loose_equals
from salesfact.operators import filters, joins
from salesfact.operators.copies import count_copies, expand_counts
from salesfact.operators.lineage import materialize
from salesfact.plans.extract import LINE_COLUMNS, line_copies

# Two cents of rounding between spread charges and the header charge is accepted.
CHARGE_TOLERANCE = 0.01


def orphan_invoice_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Raw lines whose invoice has no header; repeats stay."""
    return lines.join(headers.select("NF01SEQUENCIA"), "NF01SEQUENCIA", "left_anti").select(*LINE_COLUMNS)


def duplicate_invoice_lines(lines: DataFrame) -> DataFrame:
    """Line keys delivered more than once, with the number of twin lines on the invoice.

    A twin is another line number on the same invoice whose other seven
    columns are all equal (NULL equal to NULL).  Twins are counted with an
    aggregation and joined back by these columns as one text, so no group is
    collected.  Only invoices with a line delivered more than once, which are few,
    go through these joins.  A line may also be delivered with different contents; then its
    copies add up, and a line number equal to any of them is a twin.
    """
    key = ["NF01SEQUENCIA", "NF02SEQUENCIA"]
    body = F.to_json(F.struct(*[c for c in LINE_COLUMNS if c not in key]))
    delivered = F.sum("copies").over(Window.partitionBy(*key))
    copies = materialize(line_copies(lines).withColumn("delivered", delivered), "line-copies")
    repeated = copies.where("delivered > 1").select("NF01SEQUENCIA").distinct()
    contents = materialize(copies.join(repeated, "NF01SEQUENCIA", "left_semi")
                           .select(*key, body.alias("body"), "copies"), "repeated-lines")
    alike = contents.groupBy("NF01SEQUENCIA", "body").agg(F.count(F.lit(1)).alias("alike"))
    found = (contents.join(alike, ["NF01SEQUENCIA", "body"]).groupBy(*key)
             .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("contents"),
                  (F.sum("alike") - F.count(F.lit(1))).alias("twins")).where(F.col("copies") > 1))
    # Only lines with different contents can meet one other line number twice.
    several = found.where(F.col("contents") > 1).select(*key).join(contents, key)
    other = contents.select("NF01SEQUENCIA", "body", F.col("NF02SEQUENCIA").alias("other"))
    twice = (several.join(other, ["NF01SEQUENCIA", "body"]).where(F.col("other") != F.col("NF02SEQUENCIA"))
             .groupBy(*key, "other").agg((F.count(F.lit(1)) - 1).alias("more"))
             .groupBy(*key).agg(F.sum("more").alias("more")))
    return found.join(twice, key, "left").select(
        *key, "copies", (F.col("twins") - F.coalesce("more", F.lit(0))).cast("bigint").alias("twins"))


def extract_drop_report(headers: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Why raw (header, line) rows are left out of the sales fact, counted by reason.

    Lines are first counted per invoice and end-mark class (open or closed),
    combining on the map side, so the full outer join with the headers sees
    at most two rows per invoice however many lines it has.
    """
    known = joins.bounded_broadcast(
        customers.select(F.col("CLIENCODIGO").alias("_cust")).distinct()
        .withColumn("_registered", F.lit(True)), 1_000_000)
    h = (headers.select("NF01SEQUENCIA", "CLIENCODIGO", "NF01VENDAORCA", F.lit(True).alias("_header"))
         .join(known, F.col("CLIENCODIGO") == F.col("_cust"), "left"))
    l = (lines.select("NF01SEQUENCIA", (~filters.active_line_condition()).alias("_closed"))
         .groupBy("NF01SEQUENCIA", "_closed").agg(F.count(F.lit(1)).alias("_n")))
    j = h.join(l, "NF01SEQUENCIA", "full_outer")
    reason = (F.when(F.col("_header").isNull(), F.lit("orphan"))
              .when(F.col("_registered").isNull(), F.lit("unknown_customer"))
              .when(F.col("NF01VENDAORCA").isNull()
                    | loose_equals(F.col("NF01VENDAORCA"), filters.EXCLUDED_SALE_TYPE),
                    F.lit("excluded_type"))
              .when(F.coalesce(F.col("_closed"), F.lit(False)), F.lit("closed_line"))
              .otherwise(F.lit("kept")))
    return j.groupBy(reason.alias("reason")).agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).cast("bigint").alias("rows"),
        F.countDistinct("NF01SEQUENCIA").alias("invoices"))


def charge_allocation_check(rows: DataFrame, headers: DataFrame,
                            tolerance: float = CHARGE_TOLERANCE) -> DataFrame:
    """Spread freight and expenses per invoice against the header's charges."""
    per = rows.groupBy("NroVenda").agg(
        F.when(F.count("ValorFrete") == F.count(F.lit(1)), F.sum("ValorFrete")).alias("freight_allocated"),
        F.when(F.count("ValorDespesas") == F.count(F.lit(1)), F.sum("ValorDespesas"))
        .alias("expenses_allocated"))
    h = headers.select(F.col("NF01SEQUENCIA").alias("NroVenda"),
                       F.coalesce("NF01VLRFRETE", F.lit(0)).cast("decimal(15,2)").alias("freight_header"),
                       F.coalesce("NF01VLRDESPESAS", F.lit(0)).cast("decimal(15,2)").alias("expenses_header"))
    j = per.join(h, "NroVenda", "inner")
    ok = (F.col("freight_allocated").isNotNull() & F.col("expenses_allocated").isNotNull()
          & (F.abs(F.col("freight_allocated") - F.col("freight_header").cast("double")) <= tolerance)
          & (F.abs(F.col("expenses_allocated") - F.col("expenses_header").cast("double")) <= tolerance))
    return j.select("NroVenda", "freight_header", "freight_allocated", "expenses_header",
                    "expenses_allocated", F.coalesce(ok, F.lit(False)).alias("balanced"))


def rep_mismatch_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    h = headers.select("NF01SEQUENCIA", "NF01DATA", F.col("REPRCODIGO").alias("header_rep"))
    l = lines.select("NF01SEQUENCIA", F.col("REPRCODIGO").alias("line_rep"))
    j = l.join(h, "NF01SEQUENCIA", "inner").where(~F.col("header_rep").eqNullSafe(F.col("line_rep")))
    return j.groupBy(F.year("NF01DATA").alias("year"), F.month("NF01DATA").alias("month"),
                     "header_rep", "line_rep").agg(F.count(F.lit(1)).alias("lines"))


# Validation rules per table, in report order.
VALIDATION_RULES = [
    ("invoice_headers", "null_customer"),
    ("invoice_headers", "unknown_customer"),
    ("invoice_headers", "unknown_rep"),
    ("invoice_lines", "orphan"),
    ("invoice_lines", "repeated"),
    ("invoice_lines", "null_product"),
    ("invoice_lines", "unknown_product"),
    ("invoice_lines", "unknown_rep"),
    ("erp_customers", "null_key"),
    ("erp_customers", "duplicate_key"),
    ("finished_products", "null_key"),
    ("finished_products", "duplicate_key"),
    ("sales_reps", "null_key"),
    ("sales_reps", "duplicate_key"),
]


def _keys(df: DataFrame, col: str, max_rows: int) -> DataFrame:
    return joins.bounded_broadcast(df.select(F.col(col).alias("_key")).where(F.col("_key").isNotNull())
                                   .distinct(), max_rows)


def _as_record(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.to_json(F.struct(*df.columns)).alias("record"))


def _key_rules(df: DataFrame, table: str, key: str) -> list[DataFrame]:
    """NULL keys, and every row of a key beyond its first.

    Rows are counted per distinct content and the first distinct row of each
    key is found with an aggregation (map-side combined), so a key repeated
    across a large share of the table is never gathered in one task.
    """
    null_key = _as_record(df.where(F.col(key).isNull()), table, "null_key")
    fingerprint = F.to_json(F.struct(*df.columns))
    distinct = count_copies(df.where(F.col(key).isNotNull()), "_n").withColumn("_fp", fingerprint)
    first = distinct.groupBy(key).agg(F.min("_fp").alias("_first"))
    extra = (distinct.join(first, key)
             .withColumn("_n", F.col("_n") - F.when(F.col("_fp") == F.col("_first"), 1).otherwise(0))
             .where(F.col("_n") > 0).drop("_fp", "_first"))
    dup = expand_counts(extra, "_n").drop("_n").select(*df.columns)
    return [null_key, _as_record(dup, table, "duplicate_key")]


def validation_records(headers: DataFrame, lines: DataFrame, customers: DataFrame,
                       products: DataFrame, reps: DataFrame) -> DataFrame:
    """Every offending raw row, as JSON text, tagged with its table and rule."""
    cust = _keys(customers, "CLIENCODIGO", 1_000_000)
    prod = _keys(products, "PACODIGO", 1_000_000)
    rep = _keys(reps, "REPRCODIGO", 1_000_000)
    inv = headers.select(F.col("NF01SEQUENCIA").alias("_key")).distinct()
    parts = [
        _as_record(headers.where(F.col("CLIENCODIGO").isNull()), "invoice_headers", "null_customer"),
        _as_record(headers.where(F.col("CLIENCODIGO").isNotNull())
                   .join(cust, F.col("CLIENCODIGO") == F.col("_key"), "left_anti"),
                   "invoice_headers", "unknown_customer"),
        _as_record(headers.where(F.col("REPRCODIGO").isNotNull())
                   .join(rep, F.col("REPRCODIGO") == F.col("_key"), "left_anti"),
                   "invoice_headers", "unknown_rep"),
        _as_record(lines.join(inv, F.col("NF01SEQUENCIA") == F.col("_key"), "left_anti"),
                   "invoice_lines", "orphan"),
        _as_record(expand_counts(count_copies(lines, "_n").where(F.col("_n") > 1)
                                 .withColumn("_n", F.col("_n") - 1), "_n").drop("_n"),
                   "invoice_lines", "repeated"),
        _as_record(lines.where(F.col("PACODIGO").isNull()), "invoice_lines", "null_product"),
        _as_record(lines.where(F.col("PACODIGO").isNotNull())
                   .join(prod, F.col("PACODIGO") == F.col("_key"), "left_anti"),
                   "invoice_lines", "unknown_product"),
        _as_record(lines.where(F.col("REPRCODIGO").isNotNull())
                   .join(rep, F.col("REPRCODIGO") == F.col("_key"), "left_anti"),
                   "invoice_lines", "unknown_rep"),
    ]
    parts += _key_rules(customers, "erp_customers", "CLIENCODIGO")
    parts += _key_rules(products, "finished_products", "PACODIGO")
    parts += _key_rules(reps, "sales_reps", "REPRCODIGO")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_counts(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Bad rows per (table, rule), listing every rule even when nothing broke it."""
    rules = spark.createDataFrame(VALIDATION_RULES, "table_name string, rule string")
    counts = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    return rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"))


def validate_erp_tables(spark: SparkSession, headers: DataFrame, lines: DataFrame,
                        customers: DataFrame, products: DataFrame, reps: DataFrame,
                        quarantine_path: str) -> DataFrame:
    """Write offending rows to a quarantine table and report counts from it."""
    records = validation_records(headers, lines, customers, products, reps)
    records.write.mode("overwrite").partitionBy("table_name", "rule").parquet(quarantine_path)
    # Clean tables leave no files to take a schema from.
    return validation_counts(spark, spark.read.schema(records.schema).parquet(quarantine_path))


LEDGER_COLUMNS = ["ID", "COD", "DATA", "VALOR", "HISTORICO"]


def ledger_reasons(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct ledger rows with their copy count and the first failing rule (NULL if clean)."""
    acc = joins.bounded_broadcast(accounts.select(F.col("COD").alias("_acc")).distinct(), 1_000_000)
    distinct = count_copies(ledger.select(*LEDGER_COLUMNS), "_copies")
    j = distinct.join(acc, F.col("COD") == F.col("_acc"), "left")
    reason = (F.when(F.col("COD").isNull(), F.lit("null_account"))
              .when(F.col("_acc").isNull(), F.lit("unknown_account"))
              .when(F.col("DATA").isNull(), F.lit("null_date"))
              .when(F.col("VALOR").isNull(), F.lit("null_amount")))
    return j.select(*LEDGER_COLUMNS, "_copies", reason.alias("reason"))


def split_ledger(ledger: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); later copies of a row are 'repeat'."""
    r = ledger_reasons(ledger, accounts)
    first = r.select(*LEDGER_COLUMNS, "reason")
    repeats = expand_counts(r.where(F.col("_copies") > 1).withColumn("_copies", F.col("_copies") - 1)
                            .select(*LEDGER_COLUMNS, "_copies"), "_copies").drop("_copies")
    quarantined = first.where(F.col("reason").isNotNull()).unionByName(
        repeats.withColumn("reason", F.lit("repeat")))
    clean = first.where(F.col("reason").isNull()).drop("reason")
    return clean, quarantined


def quarantine_ledger(spark: SparkSession, ledger: DataFrame, accounts: DataFrame,
                      clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean and quarantined postings to their tables; return (ID, reason) per posting."""
    clean, quarantined = split_ledger(ledger, accounts)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    c = spark.read.parquet(clean_path).select("ID", F.lit(None).cast("string").alias("reason"))
    q = spark.read.parquet(quarantine_path).select("ID", "reason")
    return c.unionByName(q)


def late_recorded_invoices(headers: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Headers recorded more than ``min_lag_days`` after their sale date."""
    lag = F.datediff(F.to_date("NF01GRAVACAO"), F.col("NF01DATA"))
    return headers.where(lag > min_lag_days).select(
        "NF01SEQUENCIA", "NF01DATA", "NF01GRAVACAO", lag.cast("int").alias("lag_days"))

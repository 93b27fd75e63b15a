"""Streaming jobs over landing folders of Parquet files.

Each job reads a landing folder as a file stream, keeps its progress (and
any state) in a checkpoint folder, and runs until the files present are
processed (``availableNow``); run it again later, with the same checkpoint,
to pick up new files.  None of them uses a watermark that would drop late
rows: backfilled invoices still reach their sale day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesfact.operators.joins import bounded_broadcast
from salesfact.operators.lineage import materialize
from salesfact.plans import extract
from salesfact.plans.refresh import refresh_history
from salesfact.schemas import EXPENSE_LEDGER, INVOICE_HEADERS, INVOICE_LINES, SALES_FACT
from salesfact.sources.tables import ErpTables
from salesfact.streaming.sinks import read_or_none, upsert_partitions


def _file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _sorted_by_invoice(df: DataFrame, name: str) -> DataFrame:
    """Materialise a static per-invoice table range-partitioned and sorted by invoice key,
    so a key-range filter reads only the matching Parquet row groups."""
    return materialize(df.repartitionByRange("NF01SEQUENCIA").sortWithinPartitions("NF01SEQUENCIA"),
                       name)


def _lines_by_invoice(lines: DataFrame, name: str) -> DataFrame:
    """Materialise distinct lines with their copies, sorted by invoice key.

    Raw lines are dealt to ranges of invoice and line number at once, which brings copies together
    too, so they are shuffled once and an invoice with a huge number of lines is still shared.
    """
    ranges = lines.select(*extract.LINE_COLUMNS).repartitionByRange("NF01SEQUENCIA", "NF02SEQUENCIA")
    return materialize(extract.count_line_copies(ranges).sortWithinPartitions("NF01SEQUENCIA"), name)


def _key_range(batch: DataFrame):
    return batch.agg(F.min("NF01SEQUENCIA"), F.max("NF01SEQUENCIA")).first()


def refresh_history_stream(spark: SparkSession, header_landing: str, static: ErpTables,
                           history_path: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Add the sales-fact rows of arriving invoice headers to the stored history.

    Lines, customers, products and reps are static.  The static lines are
    collapsed to distinct rows once per run and stored sorted by invoice
    key; invoice keys follow recording order, so each micro-batch reads only
    the row groups of its own key range.  A replayed micro-batch adds
    nothing, because the refresh appends only rows not yet stored.
    """
    copies = _lines_by_invoice(static.lines, "stream-line-copies")

    def apply(batch: DataFrame, batch_id: int) -> None:
        lo, hi = _key_range(batch)
        if lo is None:
            return
        t = ErpTables(batch, static.lines, static.customers, static.products, static.reps)
        own = copies.where(F.col("NF01SEQUENCIA").between(lo, hi))
        rows = extract.extract_rows(t, copies=own)
        refresh_history(spark, rows.select(*[c for c in rows.columns
                                             if c not in ("line_no", "raw_rows")]), history_path)

    stream = _file_stream(spark, header_landing, INVOICE_HEADERS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def refresh_from_extract_files(spark: SparkSession, extract_landing: str, history_path: str,
                               checkpoint: str, log_path: str | None = None,
                               files_per_trigger: int = 1) -> None:
    """Apply the history refresh to sales-fact files (44 columns) as they arrive.

    Each micro-batch is refreshed like a batch extract, so arriving files
    may overlap each other and the history; replays add nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_history(spark, batch, history_path, log_path)

    stream = _file_stream(spark, extract_landing, SALES_FACT, files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


DAILY_SCHEMA = "DataVenda date, invoices bigint, units decimal(38,3), value decimal(38,5), year int"
DELTA_SCHEMA = "DataVenda date, invoices bigint, units decimal(38,3), value decimal(38,5), batch_id long, month int"


def daily_sales_stream(spark: SparkSession, header_landing: str, static: ErpTables,
                       totals_path: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Running per-day invoices, units and value, updated in place as headers arrive.

    Each arriving header is one invoice: it is joined to static per-invoice
    line totals, stored sorted by invoice key so that a micro-batch reads
    only its own key range.  A micro-batch writes its per-day contribution
    under its batch id (overwritten on replay) and sale month, then recomputes
    the totals of the days it touched from the contributions to their months and
    rewrites just those days in the totals table.  Late invoices simply touch older days.
    """
    totals = _sorted_by_invoice(extract.invoice_line_totals(extract.line_copies(static.lines)),
                                "stream-invoice-totals")
    deltas_path = f"{totals_path}_contributions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        lo, hi = _key_range(batch)
        if lo is None:
            return
        own = totals.where(F.col("NF01SEQUENCIA").between(lo, hi))
        inv = extract.invoice_totals(batch, static.customers, own)
        delta = inv.groupBy("DataVenda").agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("units").cast("decimal(38,3)").alias("units"),
            F.sum("value").cast("decimal(38,5)").alias("value"))
        month = F.year("DataVenda") * 100 + F.month("DataVenda")
        (delta.withColumn("month", month).repartition("month").write.mode("overwrite").partitionBy("month")
         .parquet(f"{deltas_path}/batch_id={batch_id}"))
        all_deltas = spark.read.schema(DELTA_SCHEMA).parquet(deltas_path).where(
            F.col("batch_id") <= batch_id)
        days = all_deltas.where(F.col("batch_id") == batch_id).select("DataVenda", "month").distinct()
        months = [row.month for row in days.select("month").distinct().collect()]    # twelve a year at most
        all_deltas = all_deltas.where(F.col("month").isin(months))
        touched = all_deltas.join(F.broadcast(days), ["DataVenda", "month"], "left_semi")
        recomputed = touched.groupBy("DataVenda").agg(
            F.sum("invoices").cast("bigint").alias("invoices"),
            F.sum("units").cast("decimal(38,3)").alias("units"),
            F.sum("value").cast("decimal(38,5)").alias("value"))
        upsert_partitions(spark, recomputed.withColumn("year", F.year("DataVenda")), totals_path,
                          ["DataVenda"], ["year"])

    stream = _file_stream(spark, header_landing, INVOICE_HEADERS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def daily_sales_table(spark: SparkSession, totals_path: str) -> DataFrame:
    t = read_or_none(spark, totals_path, DAILY_SCHEMA)
    if t is None:
        return spark.createDataFrame([], DAILY_SCHEMA).drop("year")
    return t.select("DataVenda", "invoices", "units", "value")


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Max of ``value_col`` over rows with a strictly smaller ``order_col``, distributed.

    Rows are first reduced to one per distinct ``order_col`` (map-side
    combined, so many rows sharing a value cost nothing extra).  Those are
    range-partitioned; each partition computes its own running max, the
    maxima of earlier partitions (one small row per partition) are folded
    in, and the marks are joined back to the rows.
    """
    per_value = df.groupBy(order_col).agg(F.max(value_col).alias("_vmax"))
    tagged = materialize(per_value.repartitionByRange(order_col)
                         .withColumn("_pid", F.spark_partition_id()), "running-max")
    part_max = tagged.groupBy("_pid").agg(F.max("_vmax").alias("_pmax"))
    # One row per partition, so this window is small.
    before = part_max.select("_pid", F.max("_pmax").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix"))
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = (tagged.withColumn("_local", F.max("_vmax").over(w))
             .join(F.broadcast(before), "_pid")
             .select(order_col, F.greatest("_local", "_prefix").alias(name)))
    return df.join(marks, order_col)


def late_invoice_stream(spark: SparkSession, header_landing: str, flagged_path: str,
                        marks_path: str, checkpoint: str, lag_days: int = 30,
                        files_per_trigger: int = 1) -> None:
    """Flag headers whose sale date trails the latest sale date seen before them by
    more than ``lag_days``.

    The mark of a header is the greatest sale date among headers recorded
    strictly earlier.  It is carried between micro-batches in a small table
    keyed by batch id, with the latest recording time and the mark before it,
    since the next micro-batch may begin with headers recorded at that time, and flagged rows go to a side table partitioned by
    batch id; both are overwritten per batch id, so a replay is harmless.
    """
    state = "mark date, recorded timestamp_ntz, mark_before date"

    def apply(batch: DataFrame, batch_id: int) -> None:
        marks = read_or_none(spark, marks_path, f"batch_id long, {state}")
        prev = latest = earlier = None
        if marks is not None:
            last = marks.where(F.col("batch_id") < batch_id).agg(
                F.max_by(F.struct("mark", "recorded", "mark_before"), "batch_id")).first()[0]
            prev, latest, earlier = last or (None, None, None)
        # Recording times are local wall-clock values; they are ordered as such.
        rows = batch.select("NF01SEQUENCIA", "NF01DATA", "NF01GRAVACAO")
        rows = running_max_before(rows, "NF01GRAVACAO", "NF01DATA", "_within")
        known = F.when(F.col("NF01GRAVACAO") > F.lit(latest), F.lit(prev).cast("date")).otherwise(
            F.lit(earlier).cast("date"))
        mark = F.greatest(F.col("_within"), known)
        out = rows.withColumn("mark", mark).where(
            F.col("NF01DATA") < F.date_sub(F.col("mark"), lag_days))
        out = out.select("NF01SEQUENCIA", "NF01DATA", "NF01GRAVACAO", "mark",
                         F.datediff("mark", "NF01DATA").cast("int").alias("behind_days"))
        out.write.mode("overwrite").parquet(f"{flagged_path}/batch_id={batch_id}")
        top, newest = batch.agg(F.max("NF01DATA"), F.max("NF01GRAVACAO")).first()
        best = max([d for d in (prev, top) if d is not None], default=None)
        if newest is not None and (latest is None or newest >= latest):
            before = batch.where(F.col("NF01GRAVACAO") < F.lit(newest)).agg(F.max("NF01DATA")).first()[0]
            known = prev if latest is not None and newest > latest else earlier
            earlier = max([d for d in (known, before) if d is not None], default=None)
            latest = newest
        spark.createDataFrame([(best, latest, earlier)], state).write.mode("overwrite").parquet(
            f"{marks_path}/batch_id={batch_id}")

    stream = _file_stream(spark, header_landing, INVOICE_HEADERS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)


def late_invoices_table(spark: SparkSession, flagged_path: str) -> DataFrame:
    schema = ("NF01SEQUENCIA bigint, NF01DATA date, NF01GRAVACAO timestamp_ntz, mark date, "
              "behind_days int, batch_id long")
    t = read_or_none(spark, flagged_path, schema)
    if t is None:
        return spark.createDataFrame([], schema).drop("batch_id")
    return t.drop("batch_id")


CATEGORY_SCHEMA = "year int, month int, CONTA_CAT string, amount decimal(25,2), postings bigint"


def ledger_category_stream(spark: SparkSession, ledger_landing: str, accounts: DataFrame,
                           totals_path: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Monthly expenses per category from streamed postings, counting exact repeats once.

    Deduplication state spans micro-batches, so a copy arriving much later
    is still recognised.
    """
    acc = bounded_broadcast(accounts.select(F.col("COD").alias("_acc"), "CONTA_CAT"), 1_000_000)
    postings = _file_stream(spark, ledger_landing, EXPENSE_LEDGER, files_per_trigger).dropDuplicates()
    cat = postings.join(acc, F.col("COD") == F.col("_acc"), "left")
    agg = cat.groupBy(F.year("DATA").alias("year"), F.month("DATA").alias("month"), "CONTA_CAT").agg(
        F.sum("VALOR").alias("_sum"), F.count(F.lit(1)).alias("postings"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("year", "month", "CONTA_CAT",
                           F.coalesce("_sum", F.lit(0)).cast("decimal(25,2)").alias("amount"),
                           "postings")
        upsert_partitions(spark, out, totals_path, ["year", "month", "CONTA_CAT"], ["year"])

    _run(agg.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def category_table(spark: SparkSession, totals_path: str) -> DataFrame:
    t = read_or_none(spark, totals_path, CATEGORY_SCHEMA)
    if t is None:
        return spark.createDataFrame([], CATEGORY_SCHEMA)
    return t.select("year", "month", "CONTA_CAT", "amount", "postings")


def line_dedup_stream(spark: SparkSession, lines_landing: str, table_path: str, checkpoint: str,
                      files_per_trigger: int = 1) -> None:
    """Land raw invoice lines into a Parquet table, each distinct row once.

    The file sink commits each micro-batch exactly once through the
    checkpoint, and the deduplication state remembers every row landed.
    """
    lines = _file_stream(spark, lines_landing, INVOICE_LINES, files_per_trigger).dropDuplicates()
    _run(lines.writeStream.format("parquet").option("path", table_path).outputMode("append"),
         checkpoint)

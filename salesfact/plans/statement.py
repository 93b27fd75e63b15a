"""Income statements: read formatted statement files, compute statements, lay them out.

A statement has nine line items.  Six are inputs; three are subtotals:

    RECEITA LIQUIDA     = RECEITA BRUTA − IMPOSTO
    MARGEM CONTRIBUICAO = RECEITA LIQUIDA − CPV
    LUCRO OPERACIONAL   = MARGEM CONTRIBUICAO − ADMINISTRATIVO − MARKETING − VENDAS

Shares are percentages of net revenue; a total's share is a ratio of sums.
Statements are kept long and typed (keys, period, item, amount, pct) and
pivoted to the wide text layout only for display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfact.functions.brazil import format_currency, format_percent, parse_currency, parse_percent

GROSS = "RECEITA BRUTA"
TAX = "IMPOSTO"
NET = "RECEITA LIQUIDA"
COGS = "CPV"
MARGIN = "MARGEM CONTRIBUICAO"
ADMIN = "ADMINISTRATIVO"
MARKETING = "MARKETING"
SELLING = "VENDAS"
PROFIT = "LUCRO OPERACIONAL"

# Line items in statement order.
ITEMS = [GROSS, TAX, NET, COGS, MARGIN, ADMIN, MARKETING, SELLING, PROFIT]
INPUT_ITEMS = [GROSS, TAX, COGS, ADMIN, MARKETING, SELLING]
# Items shown without a share of net revenue.
NO_SHARE_ITEMS = [GROSS, TAX]
# Month abbreviations used as period names, January first.
MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]
TOTAL = "total"
AMOUNT = T.DecimalType(18, 2)


def _split(line: Column) -> Column:
    return F.split(line, ";", -1)


def statement_cells(files: DataFrame) -> DataFrame:
    """One row per (sheet, non-empty line after the header, header field).

    Short rows are padded with ''; cells keep their text exactly.  The
    header reaches its body lines through a window per sheet, so the lines
    are shuffled once, by sheet.  Lines are far smaller than the cells made of them,
    so the number of parts is fixed and not left to the size of the lines.
    """
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = files.repartition(parts, "sheet_id")
    header_line = F.first(F.when(F.col("line_no") == 1, F.col("line")), ignorenulls=True).over(
        Window.partitionBy("sheet_id"))
    body = (files.withColumn("_header_line", header_line)
            .where((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")))
    j = body.select("sheet_id", "path", "line_no", _split(F.col("line")).alias("_cells"),
                    _split(F.col("_header_line")).alias("_hdr"))
    ex = j.select("sheet_id", "path", "line_no", "_cells",
                  F.posexplode("_hdr").alias("_pos", "_header"))
    return ex.select(
        "sheet_id", F.col("line_no").cast("int"),
        (F.col("_pos") + 1).cast("int").alias("field_no"),
        F.when(F.col("_pos") == 0, F.lit("")).otherwise(F.col("_header")).alias("header"),
        F.coalesce(F.try_element_at("_cells", (F.col("_pos") + 1).cast("int")), F.lit("")).alias("cell"),
        F.trim(F.element_at("_cells", 1)).alias("_item"), "path")


def statement_file_view(files: DataFrame) -> DataFrame:
    """The files as their displayed tables, one row per cell, missing cells as ''."""
    return statement_cells(files).select("sheet_id", "line_no", "field_no", "header", "cell")


def _long_rows(files: DataFrame) -> DataFrame:
    cells = statement_cells(files)
    order = F.dense_rank().over(Window.partitionBy("sheet_id").orderBy("line_no"))
    cells = cells.withColumn("item_order", order.cast("int"))
    header = F.trim(F.col("header"))
    is_pct = header.endswith("(%)")
    period = F.trim(F.regexp_replace(header, r"\(%\)$", ""))
    fields = cells.where(F.col("field_no") > 1).select(
        "sheet_id", "path", "item_order", F.col("_item").alias("item"), period.alias("period"),
        F.when(~is_pct, parse_currency(F.col("cell"))).alias("_amount"),
        F.when(is_pct, parse_percent(F.col("cell"))).alias("_pct"),
        (~is_pct).alias("_is_amount"))
    out = fields.groupBy("sheet_id", "path", "item_order", "item", "period").agg(
        F.max("_amount").cast(AMOUNT).alias("amount"), F.max("_pct").cast("int").alias("pct"),
        F.max(F.col("_is_amount").cast("int")).alias("_named"))
    # Only periods named by an amount field of the header are periods.
    return out.where(F.col("_named") == 1).drop("_named")


def statement_to_long(files: DataFrame) -> DataFrame:
    """Typed (sheet, item, period, amount, pct) rows from formatted statement files."""
    return _long_rows(files).drop("path")


def month_number(period: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(period == m, F.lit(i)).otherwise(expr)
    return expr


def month_name(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), month.cast("int"))


def statement_entries(files: DataFrame) -> DataFrame:
    """Dated amounts of the six input items: the first day of each month column,
    in the year named by the four digits that start the file name.

    A file whose name doesn't start with a year can't be dated and has no entries.
    """
    long_rows = _long_rows(files)
    year = F.regexp_extract(F.substring_index(F.col("path"), "/", -1), r"^([0-9]{4})", 1).try_cast("int")
    rows = long_rows.where(F.col("item").isin(*INPUT_ITEMS) & month_number(F.col("period")).isNotNull()
                           & year.isNotNull())
    return rows.select("sheet_id", "item", F.make_date(year, month_number(F.col("period")), F.lit(1))
                       .alias("date"), "amount")


def derive_subtotals(wide: DataFrame, keys: list[str], dtype: T.DataType) -> DataFrame:
    """From one row per key with the six input items as columns, nine long rows per key."""
    c = {i: F.col(f"`{i}`") for i in INPUT_ITEMS}
    net = c[GROSS] - c[TAX]
    margin = net - c[COGS]
    profit = margin - c[ADMIN] - c[MARKETING] - c[SELLING]
    full = wide.select(*keys, *[c[i].cast(dtype).alias(i) for i in INPUT_ITEMS],
                       net.cast(dtype).alias(NET), margin.cast(dtype).alias(MARGIN),
                       profit.cast(dtype).alias(PROFIT))
    return full.unpivot(keys, [F.col(f"`{i}`") for i in ITEMS], "item", "amount")


def income_statement(entries: DataFrame, keys: list[str], dtype: T.DataType = AMOUNT) -> DataFrame:
    """Monthly statement from dated amounts of the six input items.

    Missing items count as 0; subtotals are exact, never rounded.
    """
    grouped = entries.groupBy(*keys, F.year("date").alias("year"), F.month("date").alias("month"))
    wide = grouped.pivot("item", INPUT_ITEMS).agg(F.sum("amount"))
    wide = wide.select(*keys, "year", "month",
                       *[F.coalesce(F.col(f"`{i}`"), F.lit(0)).alias(i) for i in INPUT_ITEMS])
    return derive_subtotals(wide, keys + ["year", "month"], dtype).select(
        *keys, F.col("year").cast("int"), F.col("month").cast("int"), "item", "amount")


def totals_and_shares(monthly: DataFrame, keys: list[str], dtype: T.DataType = AMOUNT,
                      period_style: str = "name") -> DataFrame:
    """Add a yearly 'total' period and each item's percentage of net revenue.

    ``period_style`` names months by abbreviation ('jan') or by number ('1').
    """
    period = month_name(F.col("month")) if period_style == "name" else F.col("month").cast("string")
    months = monthly.select(*keys, "year", period.alias("period"), "item", "amount")
    totals = monthly.groupBy(*keys, "year", "item").agg(F.sum("amount").cast(dtype).alias("amount"))
    rows = months.unionByName(totals.withColumn("period", F.lit(TOTAL)))
    net = F.max(F.when(F.col("item") == NET, F.col("amount"))).over(
        Window.partitionBy(*keys, "year", "period"))
    pct = F.when(~F.col("item").isin(*NO_SHARE_ITEMS),
                 F.try_divide((F.col("amount") * 100).cast("double"), net.cast("double")))
    return rows.select(*keys, F.col("year").cast("int"), "period", "item",
                       F.col("amount").cast(dtype).alias("amount"), pct.alias("pct"))


def statement_report(shares: DataFrame, keys: list[str]) -> DataFrame:
    """The wide display: one row per item, amount and percent text per period."""
    periods = MONTHS + [TOTAL]
    aggs = []
    for p in periods:
        here = F.col("period") == p
        aggs += [F.max(F.when(here, F.lit(1))).alias(f"_{p}_has"),
                 F.sum(F.when(here, F.col("amount"))).alias(f"_{p}_amt"),
                 F.sum(F.when(here, F.col("pct"))).alias(f"_{p}_pct")]
    g = shares.groupBy(*keys, "item").agg(*aggs)
    order = F.array_position(F.array(*[F.lit(i) for i in ITEMS]), F.col("item")).cast("int")
    cols = []
    for p in periods:
        has = F.col(f"_{p}_has") == 1
        cols.append(F.when(has, F.coalesce(format_currency(F.col(f"_{p}_amt")), F.lit("")))
                    .otherwise(F.lit("")).alias(p))
        cols.append(F.when(has, format_percent(F.col(f"_{p}_pct"))).otherwise(F.lit(""))
                    .alias(f"{p}_pct"))
    return g.select(*keys, order.alias("item_order"), "item", *cols)


def statement_file_lines(shares: DataFrame) -> DataFrame:
    """Each year's statement as the numbered lines of its formatted file.

    ``shares`` has one row per year, period and item, months by name or number.  The first line
    names the year's months in calendar order and the total; the nine items follow in statement
    order.  Items without a share leave those fields empty and end with their total.  Amounts and
    shares are rounded once, halves away from zero.  Rows without a year belong to no file.
    """
    month = F.coalesce(F.col("period").try_cast("int"), month_number(F.col("period")))
    name = F.when(month.isNull(), F.lit(TOTAL)).otherwise(month_name(month))
    cells = shares.where(F.col("year").isNotNull()).select(
        "year", "item", F.coalesce(month, F.lit(len(MONTHS) + 1)).alias("place"), name.alias("name"),
        format_currency(F.round("amount", 0)).alias("amount"), format_percent(F.round("pct", 0)).alias("share"))
    last_alone = F.col("item").isin(*NO_SHARE_ITEMS) & (F.col("place") > len(MONTHS))
    own = F.struct("item", F.when(last_alone, F.col("amount")).otherwise(F.concat_ws(";", "amount", "share"))
                   .alias("text"))
    # Every item has the same periods, so one of them also gives the first line their names.
    named = F.struct(F.lit("").alias("item"), F.format_string("%s;%s(%%)", "name", "name").alias("text"))
    texts = cells.select("year", "place", F.inline(
        F.when(F.col("item") == GROSS, F.array(named, own)).otherwise(F.array(own))))
    in_order = F.array_sort(F.collect_list(F.struct("place", "text")))
    line = F.concat_ws(";", F.col("item"), F.array_join(in_order.getField("text"), ";"))
    number = F.array_position(F.array(*[F.lit(i) for i in ["", *ITEMS]]), F.col("item"))
    return texts.groupBy("year", "item").agg(line.alias("line")).select(
        F.col("year").cast("int"), number.cast("int").alias("line_no"), "line")


def statement_consistency_check(long_rows: DataFrame) -> DataFrame:
    """Per file: months, subtotal cells off by more than 1 real, totals unequal to the
    sum of months, and percent cells unequal to the rounded share of net revenue."""
    is_month = month_number(F.col("period")).isNotNull()
    wide = long_rows.groupBy("sheet_id", "period").agg(
        *[F.sum(F.when(F.col("item") == i, F.col("amount"))).alias(i) for i in ITEMS])
    c = {i: F.col(f"`{i}`") for i in ITEMS}
    off = lambda stated, derived: F.coalesce(F.abs(stated - derived) > 1, F.lit(False)).cast("int")
    sub = wide.where(is_month).groupBy("sheet_id").agg(
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.sum(off(c[NET], c[GROSS] - c[TAX]) + off(c[MARGIN], c[NET] - c[COGS])
              + off(c[PROFIT], c[MARGIN] - c[ADMIN] - c[MARKETING] - c[SELLING])).alias("bad_subtotals"))
    per_item = long_rows.groupBy("sheet_id", "item").agg(
        F.sum(F.when(is_month, F.col("amount"))).alias("_months"),
        F.max(F.when(F.col("period") == TOTAL, F.col("amount"))).alias("_total"))
    tot = per_item.groupBy("sheet_id").agg(
        F.sum((~F.col("_total").eqNullSafe(F.col("_months"))).cast("int")).alias("bad_totals"))
    net = F.max(F.when(F.col("item") == NET, F.col("amount"))).over(
        Window.partitionBy("sheet_id", "period"))
    shared = long_rows.where(F.col("item_order").between(3, 9)).withColumn("_net", net)
    expected = F.round(F.try_divide(F.col("amount") * 100, F.col("_net")), 0)
    checked = shared.where((F.col("_net") != 0) & F.col("amount").isNotNull())
    pcts = checked.groupBy("sheet_id").agg(F.sum(
        F.when(F.col("pct").isNull() | (F.col("pct") != expected), 1).otherwise(0)).alias("bad_pcts"))
    sheets = long_rows.select("sheet_id").distinct()
    return (sheets.join(sub, "sheet_id", "left").join(tot, "sheet_id", "left")
            .join(pcts, "sheet_id", "left").select(
                "sheet_id", F.coalesce("periods", F.lit(0)).cast("int").alias("periods"),
                F.coalesce("bad_subtotals", F.lit(0)).cast("bigint").alias("bad_subtotals"),
                F.coalesce("bad_totals", F.lit(0)).cast("bigint").alias("bad_totals"),
                F.coalesce("bad_pcts", F.lit(0)).cast("bigint").alias("bad_pcts")))

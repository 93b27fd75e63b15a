"""Row filters of the sales extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.functions.text import loose_equals

# End-mark text of an open invoice line ("no", compared loosely).
OPEN_LINE_MARK = "Não"
# Sale type excluded from sales: the closed sale-on-approval.
EXCLUDED_SALE_TYPE = "Condicional Fechado"


def active_line_condition(mark_col: str = "NF02MARCAFIM", open_mark: str = OPEN_LINE_MARK):
    col = F.col(mark_col)
    return col.isNull() | loose_equals(col, open_mark)


def active_line_filter(df: DataFrame, mark_col: str = "NF02MARCAFIM",
                       open_mark: str = OPEN_LINE_MARK) -> DataFrame:
    """Keep lines without a closing end mark (NULL or 'Não', compared loosely).

    Apply it after the header-to-line left join: an invoice without lines
    must survive, while one whose lines are all closed must disappear.
    """
    return df.where(active_line_condition(mark_col, open_mark))


def sale_type_condition(type_col: str = "NF01VENDAORCA", excluded: str = EXCLUDED_SALE_TYPE):
    # Not null-safe on purpose: an untyped invoice compares to NULL and is dropped.
    return ~loose_equals(F.col(type_col), excluded)


def sale_type_filter(df: DataFrame, type_col: str = "NF01VENDAORCA",
                     excluded: str = EXCLUDED_SALE_TYPE) -> DataFrame:
    """Drop closed sale-on-approval invoices and untyped ones; every other type stays."""
    return df.where(sale_type_condition(type_col, excluded))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def validate_period(start, end) -> tuple[dt.date | None, dt.date | None]:
    """Check a closed date range before anything is planned or read."""
    s = None if start is None else _as_date(start)
    e = None if end is None else _as_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"period start {s} is after its end {e}")
    return s, e


def period_condition(date_col: str, start, end):
    s, e = validate_period(start, end)
    cond = F.lit(True)
    if s is not None:
        cond = cond & (F.col(date_col) >= F.lit(s))
    if e is not None:
        cond = cond & (F.col(date_col) <= F.lit(e))
    return cond


def period_filter(df: DataFrame, start, end, date_col: str = "NF01DATA") -> DataFrame:
    """Keep rows whose date lies in [start, end]; either end may be None (unbounded).

    The condition is a plain comparison on a date column, so it is pushed
    into Parquet and JDBC scans.
    """
    s, e = validate_period(start, end)
    if s is None and e is None:
        return df
    return df.where(period_condition(date_col, s, e))

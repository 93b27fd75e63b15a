"""Brazilian number and currency text, parsed and formatted with built-in functions.

In this format the comma is the decimal mark and the dot groups
thousands: ``1.234,50`` is 1234.5, and statements show ``R$ 1.234`` and
``12%``.  Spark's default CSV locale would read ``7,35`` as 735, so these
columns are read as text and converted here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally grouped by '.' in threes, optionally ',' and one or two decimals.
BR_DECIMAL_PATTERN = r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?$"


def br_decimal_is_valid(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(BR_DECIMAL_PATTERN), F.lit(False))


def parse_br_decimal(text: Column, precision: int = 15, scale: int = 2) -> Column:
    """``1.234,5`` → 1234.50; NULL for text outside the pattern or too wide for the type."""
    t = F.trim(text)
    plain = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when(br_decimal_is_valid(text), plain.try_cast(f"decimal({precision},{scale})"))


def parse_currency(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """``R$ 1.234`` / ``-R$ 1.234,5`` → signed decimal; NULL when missing or unreadable."""
    plain = F.regexp_replace(F.regexp_replace(text, r"R\$|\s|\.", ""), ",", ".")
    return F.when(plain != "", plain.try_cast(f"decimal({precision},{scale})"))


def parse_percent(text: Column) -> Column:
    """``12%`` → 12; NULL when blank or unreadable."""
    plain = F.regexp_replace(text, r"%|\s", "")
    return F.when(plain != "", plain.try_cast("int"))


def format_currency(amount: Column) -> Column:
    """Whole reais rounded half up, thousands grouped by '.', as ``R$ 1.234`` or ``-R$ 1.234``.

    ``round`` on a decimal rounds halves up; ``format_number`` alone would
    round them to even, so rounding comes first.
    """
    whole = F.round(amount.cast("decimal(38,2)"), 0)
    digits = F.translate(F.format_number(F.abs(whole), 0), ",", ".")
    return F.when(amount.isNull(), F.lit(None)).when(
        whole < 0, F.concat(F.lit("-R$ "), digits)).otherwise(F.concat(F.lit("R$ "), digits))


def format_percent(pct: Column) -> Column:
    """Percent rounded half up to an integer with '%'; '' when NULL."""
    rounded = F.round(pct.cast("decimal(38,10)"), 0).cast("bigint")
    return F.when(pct.isNull(), F.lit("")).otherwise(F.concat(rounded.cast("string"), F.lit("%")))

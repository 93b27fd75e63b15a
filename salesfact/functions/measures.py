"""Business rules of the sales fact as column expressions.

Division follows the ERP's rule that dividing by zero gives NULL; it is
done with ``try_divide`` on doubles so that ANSI mode can stay on and wide
decimals do not lose scale.  Money and quantities stay decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesfact.functions.text import is_blank

# Customer code of the walk-in ("balcão") customer, whose name is typed on the invoice.
WALK_IN_CUSTOMER = 1


def z(col: Column) -> Column:
    """Missing as zero."""
    return F.coalesce(col, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def invoice_issued_flag(number: Column) -> Column:
    """'SIM' when the fiscal number exceeds 1; 0, 1 and NULL mean not issued ('NAO')."""
    return F.when(number > 1, F.lit("SIM")).otherwise(F.lit("NAO"))


def walk_in_customer_name(code: Column, typed_name: Column, registered_name: Column,
                          walk_in_code: int = WALK_IN_CUSTOMER) -> Column:
    """The name typed on the invoice for a walk-in sale, else the registered name."""
    return F.when((code == walk_in_code) & ~is_blank(typed_name), typed_name).otherwise(registered_name)


def trade_name_fallback(trade_name: Column, registered_name: Column) -> Column:
    """The trade name when it is not blank, else the registered name."""
    return F.when(~is_blank(trade_name), trade_name).otherwise(registered_name)


def sale_month(date: Column) -> Column:
    return F.month(date)


def sale_year(date: Column) -> Column:
    return F.year(date)


def per_factor(quantity: Column, factor: Column) -> Column:
    """Quantity divided by a product factor; a NULL factor counts as 1, zero gives NULL."""
    return ratio(quantity, F.coalesce(factor, F.lit(1)))


def returned_quantity(qty: Column) -> Column:
    """The header's returned quantity with NULL as 0 (a header value, never summed)."""
    return z(qty)


def discount_percent(discount: Column, goods_total: Column, returned_value: Column) -> Column:
    """100 × discount ÷ (goods − returned); NULL for a zero divisor, floored at 0, not capped."""
    d = ratio(z(discount), z(goods_total) - z(returned_value))
    return F.when(d <= 0, F.lit(0.0)).otherwise(d * 100)


def prorated_charge(charge: Column, goods_total: Column, line_value: Column) -> Column:
    """A header charge spread over a line: charge ÷ stored goods total × line value.

    The base is the header's stored goods total, not the sum of the lines,
    so the spread pieces need not add up to the charge; a zero or NULL base
    gives NULL.
    """
    return ratio(z(charge), goods_total) * line_value.cast("double")

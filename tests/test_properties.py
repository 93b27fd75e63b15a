"""Property tests of the number-text conversions (hypothesis drives the inputs)."""

from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesfact.functions import brazil

amounts = st.decimals(min_value=D("-999999999999.99"), max_value=D("999999999999.99"),
                      places=2, allow_nan=False, allow_infinity=False)


def _br_text(d: D) -> str:
    """Brazilian text of a non-negative decimal: dots between thousands, comma before cents."""
    whole, cents = f"{d:.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return ".".join(groups) + "," + cents


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amounts, min_size=1, max_size=40))
def test_currency_format_parses_back_to_rounded_amount(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a decimal(18,2)")
    out = df.select("a", brazil.parse_currency(brazil.format_currency(F.col("a"))).alias("b")).collect()
    for r in out:
        assert r["b"] == r["a"].quantize(D("1"), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amounts.map(abs), min_size=1, max_size=40))
def test_brazilian_decimal_text_round_trip(spark, values):
    df = spark.createDataFrame([(_br_text(v), v) for v in values], "t string, a decimal(15,2)")
    out = df.select("a", brazil.parse_br_decimal(F.col("t")).alias("b"),
                    brazil.br_decimal_is_valid(F.col("t")).alias("ok")).collect()
    for r in out:
        assert r["ok"] and r["b"] == r["a"]

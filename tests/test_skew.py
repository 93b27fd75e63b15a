"""A hot invoice holding a third of all lines: the extract stays exact and its join is split."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesfact import schemas
from salesfact.plans import extract
from salesfact.sources.tables import ErpTables
from tests import golden

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _skewed_tables(spark) -> ErpTables:
    base = golden.golden_tables(spark)
    # Made-up lines: invoice 100 gets 3000 extra lines, 60 other invoices 3 lines each.
    hot = [(100, 100 + i, 10, 7, None, D("1.00"), D("1.000"), None, None) for i in range(3000)]
    headers = [h for h in golden.HEADERS]
    others = []
    for k in range(60):
        seq = 1000 + k
        row = list(golden.HEADERS[0])
        row[0] = seq
        headers.append(tuple(row))
        others += [(seq, j, 10, 7, None, D("2.00"), D("1.000"), None, None) for j in range(1, 4)]
    lines = spark.createDataFrame(golden.LINES + hot + others, schemas.INVOICE_LINES)
    return ErpTables(spark.createDataFrame(headers, schemas.INVOICE_HEADERS), lines,
                     base.customers, base.products, base.reps)


def test_hot_invoice_is_split_and_exact(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        t = _skewed_tables(spark)
        rows = extract.extract_rows(t, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
        got = rows.groupBy("NroVenda").agg(F.count(F.lit(1)).alias("n"), F.sum("VALOR").alias("v"))
        result = {r["NroVenda"]: (r["n"], r["v"]) for r in got.collect()}
        assert result[100] == (3002, D("3200"))
        assert all(result[1000 + k] == (3, D("6")) for k in range(60))
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "isSkew=true" in plan or "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_lines_are_spread_before_they_are_grouped(spark):
    lines = golden.golden_tables(spark).lines
    plan = extract.line_copies(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]


def test_distinct_extract_equals_the_distinct_fact(spark):
    base = _skewed_tables(spark)
    t = ErpTables(base.headers, base.lines.union(base.lines), base.customers, base.products, base.reps)
    expected = extract.sales_extract(t, ordered=False).dropDuplicates()
    found = extract.distinct_extract(t)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_rows_are_ordered_before_lookups_widen_them(spark):
    rows = extract.sales_extract(golden.golden_tables(spark))
    plans = rows._jdf.queryExecution()
    planned = plans.optimizedPlan().toString()
    assert planned.index("Join LeftOuter") < planned.index("RepartitionByExpression")
    assert plans.executedPlan().toString().count("rangepartitioning") == 1
    found = [(r.DataVenda, r.NroVenda) for r in rows.collect()]
    assert found == sorted(found) and found

"""Streaming refresh from landed sales-fact files equals the batch refresh, across a restart."""

import datetime as dt
import os
from salesfact.schemas import INVOICE_LINES
from salesfact.streaming import jobs as S


def test_static_lines_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr("salesfact.streaming.jobs.materialize", lambda df, name: df)
    rows = [(n % 7, n % 3, 1, None, None, None, None, None, None) for n in range(42)]
    copies = S._lines_by_invoice(spark.createDataFrame(rows, INVOICE_LINES), "lines")
    assert copies._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = {(r.NF01SEQUENCIA, r.NF02SEQUENCIA): r.copies for r in copies.collect()}
    assert found == {(n % 7, n % 3): 2 for n in range(21)}

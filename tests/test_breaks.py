"""Breaks in sales levels: planted shifts, noise without any, and a search in plain Python."""

import os
import random

from salesfact import jobs
from salesfact.plans import breaks


def _rows(spark, series):
    """Made-up sales: monthly units by product, the first month being January 2020; None is no sale."""
    rows = [(product, 2020 + t // 12, t % 12 + 1, float(y)) for product, months in series.items()
            for t, y in enumerate(months) if y is not None]
    return spark.createDataFrame(rows, "CODPRODUTO long, ANOVENDA int, MESVENDA int, UNI double")


def _found(df):
    return sorted((r.CODPRODUTO, (r.ANOVENDA - 2020) * 12 + r.MESVENDA - 1) for r in df.collect())


def _search(y, start, least=breaks.LEAST_MONTHS):
    """The same search one series at a time, straight from the sums of squares."""
    spread = lambda part: sum((v - sum(part) / len(part)) ** 2 for v in part)
    cuts = [(spread(y[:k]) + spread(y[k:]), k) for k in range(least, len(y) - least + 1)]
    if not cuts:
        return []
    left, k = min(cuts)
    if (spread(y) - left) * (len(y) - 2) < breaks.LEAST_F * left:
        return []
    return _search(y[:k], start) + [start + k] + _search(y[k:], start + k)


def test_planted_shifts(spark):
    series = {1: [10, 11] * 9 + [30, 31] * 9, 2: [5] * 36, 3: [None] * 10 + [8] * 12 + [None] * 14,
              4: [10, 12] * 6 + [40, 42] * 6 + [20, 22] * 6, 5: [3] * 31 + [50] * 5, None: [1] * 18 + [90] * 18}
    rows = {(r.CODPRODUTO, r.ANOVENDA, r.MESVENDA): (r.units_before, r.units_after, r.change_pct)
            for r in breaks.sales_breaks(_rows(spark, series)).collect()}
    assert rows[1, 2021, 7] == (10.5, 30.5, 100 * 20 / 10.5)
    assert rows[3, 2021, 11] == (8, 0, -100)
    assert rows[4, 2021, 1][:2] == (11, 41) and rows[4, 2022, 1][:2] == (41, 21)
    # Five months are too few for a level, so product 5 may only break a month early.
    assert {k for k in rows if k[0] != 5} == {(1, 2021, 7), (3, 2021, 11), (4, 2021, 1), (4, 2022, 1)}


def test_equals_plain_search_and_rarely_sees_breaks_in_noise(spark):
    draw = random.Random(5)
    noise = {p: [draw.gauss(100, 15) for _ in range(36)] for p in range(300)}
    steps = {p: [draw.gauss(100 + 40 * (t // draw.choice([9, 14, 20])), 15) for t in range(48)]
             for p in range(1000, 1100)}
    found = _found(breaks.sales_breaks(_rows(spark, noise | {p: s[:36] for p, s in steps.items()})))
    assert found == sorted((p, t) for p, s in (noise | steps).items() for t in _search(s[:36], 0))
    assert len({p for p, _ in found if p < 1000}) <= 12 and len({p for p, _ in found if p >= 1000}) > 50


def test_no_sales_and_whole_tables(spark, data_root):
    assert breaks.sales_breaks(_rows(spark, {1: [1]}).limit(0)).collect() == []
    found = jobs.sales_breaks(spark, os.path.join(data_root, "sf0.01"))
    assert found.where("units_before = units_after or ANOVENDA not between 2022 and 2024").isEmpty()

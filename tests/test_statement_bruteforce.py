"""Statement queries against a plain-Python reading of the same statement lines."""

import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal as D

import pytest

from salesfact import jobs
from salesfact.plans import statement as S
from tests.compare import duck_rows

MONTHS = S.MONTHS


def _amount(text):
    t = re.sub(r"R\$|\s|\.", "", text).replace(",", ".")
    try:
        return D(t).quantize(D("0.01")) if t else None
    except Exception:
        return None


def _pct(text):
    t = re.sub(r"%|\s", "", text)
    return int(t) if re.fullmatch(r"-?\d+", t or "x") else None


@pytest.fixture(scope="module")
def parsed(data_root):
    tables = os.path.join(data_root, "sf0.01")
    _, rows = duck_rows("SELECT sheet_id, path, line_no, line FROM statement_files", tables)
    sheets = defaultdict(dict)
    paths = {}
    for sid, path, no, line in rows:
        sheets[sid][no] = line
        paths[sid] = path
    out = {}
    for sid, lines in sheets.items():
        header = lines[1].split(";")
        body = [lines[n] for n in sorted(lines) if n > 1 and lines[n].strip() != ""]
        items = {}
        for order, line in enumerate(body, start=1):
            cells = line.split(";")
            cells += [""] * (len(header) - len(cells))
            item = cells[0].strip()
            for i, h in enumerate(header):
                h = h.strip()
                if i == 0 or h.endswith("(%)"):
                    continue
                pct_i = header.index(h + "(%)") if (h + "(%)") in header else None
                items[(item, h)] = (order, _amount(cells[i]),
                                    _pct(cells[pct_i]) if pct_i is not None else None)
        year = int(re.match(r"(\d{4})", paths[sid].rsplit("/", 1)[-1]).group(1))
        out[sid] = (year, [h.strip() for h in header[1:] if not h.strip().endswith("(%)")], items)
    return tables, out


def test_statement_to_long(spark, parsed):
    tables, sheets = parsed
    got = {(r["sheet_id"], r["item"], r["period"]): (r["item_order"], r["amount"], r["pct"])
           for r in jobs.statement_to_long(spark, tables).collect()}
    expected = {(sid, item, p): v for sid, (_, _, items) in sheets.items() for (item, p), v in items.items()}
    assert got == expected


def _statement(sheets):
    monthly = {}
    for sid, (year, periods, items) in sheets.items():
        for p in periods:
            if p not in MONTHS:
                continue
            v = {i: (items.get((i, p), (0, None, None))[1] or D(0)) for i in S.INPUT_ITEMS}
            net = v[S.GROSS] - v[S.TAX]
            margin = net - v[S.COGS]
            v.update({S.NET: net, S.MARGIN: margin,
                      S.PROFIT: margin - v[S.ADMIN] - v[S.MARKETING] - v[S.SELLING]})
            for i in S.ITEMS:
                monthly[(sid, year, MONTHS.index(p) + 1, i)] = v[i]
    return monthly


def test_income_statement_and_shares(spark, parsed):
    tables, sheets = parsed
    monthly = _statement(sheets)
    got = {(r["sheet_id"], r["year"], r["month"], r["item"]): r["amount"]
           for r in jobs.income_statement(spark, tables).collect()}
    assert got == monthly
    totals = defaultdict(D)
    for (sid, y, m, i), a in monthly.items():
        totals[(sid, y, i)] += a
    shares = {(r["sheet_id"], r["year"], r["period"], r["item"]): (r["amount"], r["pct"])
              for r in jobs.statement_totals_and_shares(spark, tables).collect()}
    for (sid, y, i), a in totals.items():
        amount, pct = shares[(sid, y, "total", i)]
        assert amount == a
        net = totals[(sid, y, S.NET)]
        if i in S.NO_SHARE_ITEMS or net == 0:
            assert pct is None
        else:
            assert pct == pytest.approx(float(100 * a / net))


def test_consistency_check(spark, parsed):
    tables, sheets = parsed
    got = {r["sheet_id"]: (r["periods"], r["bad_subtotals"], r["bad_totals"], r["bad_pcts"])
           for r in jobs.statement_consistency_check(spark, tables).collect()}
    for sid, (_, periods, items) in sheets.items():
        months = [p for p in periods if p in MONTHS]
        a = lambda i, p: items.get((i, p), (None, None, None))[1]
        bad_sub = 0
        for p in months:
            checks = [(S.NET, [S.GROSS], [S.TAX]), (S.MARGIN, [S.NET], [S.COGS]),
                      (S.PROFIT, [S.MARGIN], [S.ADMIN, S.MARKETING, S.SELLING])]
            for stated, plus, minus in checks:
                vals = [a(stated, p)] + [a(i, p) for i in plus + minus]
                if None in vals:
                    continue
                derived = sum(a(i, p) for i in plus) - sum(a(i, p) for i in minus)
                bad_sub += abs(a(stated, p) - derived) > 1
        item_names = {i for (i, _) in items}
        bad_tot = 0
        for i in item_names:
            month_vals = [a(i, p) for p in months if (i, p) in items]
            s = None if any(v is None for v in month_vals) or not month_vals else sum(month_vals)
            bad_tot += a(i, "total") != s
        bad_pct = 0
        for (i, p), (order, amount, pct) in items.items():
            if not 3 <= order <= 9 or amount is None:
                continue
            net = a(S.NET, p)
            if net is None or net == 0:
                continue
            expected = (D(100) * amount / net).quantize(D("1"), rounding=ROUND_HALF_UP)
            bad_pct += pct is None or pct != expected
        assert got[sid] == (len(months), bad_sub, bad_tot, bad_pct), sid

"""Revenue bounds against a plain reading of every kept date; the revenue cube against plain sums."""

import itertools
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from saleslake import jobs
from saleslake.functions.text import UNICODE_SPACES
from saleslake.operators.cleaning import format_clean, keep_first, parse_feed, valid_rows
from test_maps_brute_force import FREE_FORM, WINDOW, _read, _swap


def possible_dates(raw):
    """Every reading of a date text, whatever the order of preference."""
    text = raw.strip(UNICODE_SPACES)
    if re.match(r"\d{4}", text):
        found = [_read(text, p) for p in FREE_FORM if p.startswith("yyyy")]
    else:
        found = [_read(text, p) for form in FREE_FORM for p in (form, _swap(form))]
        for shape, sep in ((r"\d\d-\d\d-\d\d(\s|$)", "-"), (r"\d\d/\d\d/\d\d(\s|$)", "/"), (r"\d\d\.\d\d\.\d\d(\s|$)", ".")):
            if re.match(shape, text):
                found.append(_read(text, sep.join(("yy", "MM", "dd")), False))
                found.append(_read(text, "yy-MM-dd HH:mm", False) if sep == "-" else None)
    found = [x for x in found if x]
    inside = [x for x in found if WINDOW[0] <= x <= WINDOW[1]]
    return {x.date() for x in inside or found}


def test_revenue_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    kept = keep_first(valid_rows(parse_feed(jobs.table(spark, tables, "sales_feed"))))
    raw = {r["_id"]: r["Date"] for r in kept.select("_id", "Date").collect()}
    want = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0), 0])
    for r in format_clean(kept).collect():
        total = Decimal(repr(r["Total"]))
        months = {d.replace(day=1) for d in possible_dates(raw[r["Order_ID"]])}
        chosen = r["Date"][:7]
        assert chosen in {str(m)[:7] for m in months}
        for month in months:
            row = want[month]
            row[0] += total * (str(month)[:7] == chosen)
            row[1] += total * (len(months) == 1)
            row[2] += total
            row[3] += len(months) > 1
    rows = jobs.monthly_revenue_bounds(spark, tables).collect()
    assert [r["reporting_month"] for r in rows] == sorted(want)
    assert any(r["uncertain_rows"] for r in rows)
    for r in rows:
        assert r["certain_revenue"] <= r["revenue"] <= r["possible_revenue"]
        assert tuple(r)[1:] == pytest.approx([float(x) for x in want[r["reporting_month"]]], abs=0.005)


def test_revenue_cube(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in jobs.table(spark, tables, "sales_data").collect():
        day = r["order_date"].replace(day=1)
        periods = [("month", day), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1)),
                   ("year", day.replace(month=1)), ("all", None)]
        for period, region, product in itertools.product(periods, (r["region"], None), (r["product"], None)):
            row = want[(*period, region, product)]
            row[0] += 1
            row[1] += r["quantity"]
            row[2] += r["total"]
    rows = jobs.revenue_cube(spark, tables).collect()
    assert {tuple(r)[:4]: list(r)[4:] for r in rows} == want and len(rows) == len(want)


def test_cube_slices_are_the_single_reports(spark, tiny_dir):
    cube = jobs.revenue_cube(spark, tiny_dir).collect()
    months = {r["period_start"]: (r["orders"], r["revenue"]) for r in cube
              if r["period_type"] == "month" and r["region"] is None and r["product"] is None}
    assert months == {r["reporting_month"]: (r["total_orders"], r["current_month_revenue"])
                      for r in jobs.revenue_report(spark, tiny_dir).collect()}

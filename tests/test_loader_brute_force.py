"""Batch loading against a sequential pandas loop that applies one batch at a time."""

import math
import os
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from saleslake import jobs
from saleslake.functions.text import UNICODE_SPACES
from saleslake.operators.validation import parse_batch_rows, split_rows
from test_maps_brute_force import loader_date

DECIMAL_TEXT = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


# The missing-value markers of the pandas CSV reader.
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _text(v):
    if v is None or v in MISSING:
        return None
    t = v.strip(UNICODE_SPACES)
    return t or None


def _number(v):
    t = _text(v)
    return float(t) if t is not None and DECIMAL_TEXT.match(t) else None


def _money(x):
    return Decimal(repr(float(round(x * 100) / 100))).quantize(Decimal("0.01"), ROUND_HALF_EVEN) \
        if x is not None else None


def _rows_of(batch):
    out, rejected = [], 0
    for _, r in batch.iterrows():
        oid, prod, reg = _text(r["Order_ID"]), _text(r["Product"]), _text(r["Region"])
        date = loader_date(r["Date"]) if r["Date"] is not None else None
        q, p, t = _number(r["Quantity"]), _number(r["Price"]), _number(r["Total"])
        if None in (oid, date, prod, reg, q, p, t):
            rejected += 1
            continue
        out.append({"order_id": oid, "order_date": date, "product": prod, "region": reg,
                    "quantity": math.trunc(q), "price": _money(p), "total": _money(t)})
    return out, rejected


def _passes(rows):
    ids = [r["order_id"] for r in rows]
    return (bool(rows) and len(set(ids)) == len(ids)
            and all(len(r["order_id"]) <= 32 and len(r["product"]) <= 20 and len(r["region"]) <= 10
                    and -2 ** 31 <= r["quantity"] < 2 ** 31 and abs(r["price"]) < 10 ** 10
                    and abs(r["total"]) < 10 ** 12 for r in rows))


@pytest.fixture(scope="module")
def sequential(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    table = {r["order_id"]: r.asDict() for r in jobs.table(spark, d, "sales_data").collect()}
    batches = jobs.table(spark, d, "load_batches").toPandas()
    batches = batches.astype(object).where(batches.notna(), None)
    summary = {}
    for (at, bid), batch in sorted(batches.groupby(["arrived_at", "batch_id"]), key=lambda kv: kv[0]):
        rows, rejected = _rows_of(batch)
        ok = _passes(rows)
        ins = upd = same = 0
        if ok:
            for r in rows:
                old = table.get(r["order_id"])
                if old is None:
                    ins += 1
                elif all(old[k] == r[k] for k in r):
                    same += 1
                else:
                    upd += 1
                table[r["order_id"]] = r
        summary[bid] = (len(batch), rejected, ins, upd, same)
    return table, summary


def test_load_sales_equals_one_batch_at_a_time(spark, data_dir, sequential):
    table, _ = sequential
    got = {r["order_id"]: r.asDict() for r in jobs.load_sales(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got.keys() == table.keys()
    assert all(got[k] == table[k] for k in table)


def test_change_summary_equals_one_batch_at_a_time(spark, data_dir, sequential):
    _, summary = sequential
    got = jobs.upsert_change_summary(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {r["batch_id"]: (r["rows"], r["rejected_rows"], r["inserted"], r["updated"], r["unchanged"])
            for r in got} == summary


def test_missing_value_markers_reject_a_row(spark):
    good = {"batch_id": 1, "Order_ID": "A1", "Date": "2025-03-04", "Product": "Rice", "Region": "East",
            "Quantity": "2", "Price": "3.5", "Total": "7"}
    rows = [good] + [{**good, column: text} for column in ("Order_ID", "Product", "Region") for text in MISSING]
    rows.append({**good, "Order_ID": " N/A "})  # only whole fields are markers
    parsed = parse_batch_rows(spark.createDataFrame(rows, ", ".join(
        f"{c} {'long' if c == 'batch_id' else 'string'}" for c in good)))
    valid, rejected = split_rows(parsed)
    assert sorted(r["Order_ID"] for r in valid.collect()) == [" N/A ", "A1"]
    assert {r["reason"] for r in rejected.collect()} == {"no_id", "no_product", "no_region"}

"""Readers' failure modes, workbook round trips, sampling, faults and sketch error bounds."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators import faults, sketches
from saleslake.sources.csv import FeedReadError, scan_csv_typed
from saleslake.sources.workbooks import WorkbookError, first_sheet_rows, serial_to_iso

HEADER = "Order_ID,Date,Product,Region,Quantity,Price,Total\n"


def _folder(files):
    root = tempfile.mkdtemp(prefix="saleslake-src-")
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    return root


def test_typed_scan_reads_and_types(spark):
    root = _folder({"batch-7.csv": HEADER + "007,2025-01-01,Rice,North, 2.5 ,1e3,x\n",
                    "batch-8.csv": "Extra," + HEADER.replace("\n", ",Other\n") + "z,008,N/A,Yam,South,1,2,2,q\n"})
    rows = {r["batch_id"]: r for r in scan_csv_typed(spark, root).collect()}
    assert rows[7]["Order_ID"] == "007" and rows[7]["Quantity"] == 2.5 and rows[7]["Price"] == 1000.0
    assert rows[7]["Total"] is None
    assert rows[8]["Date"] is None and rows[8]["Order_ID"] == "008"


def test_typed_scan_groups_files_by_their_header(spark):
    swapped = "Total,Price,Quantity,Region,Product,Date,Order_ID\n"
    files = {f"batch {i}.csv": HEADER + f"A{i},2025-01-01,Rice,North,1,2,3\n" for i in range(4)}
    files |= {f"batch {i}.csv": "\ufeff" + swapped + f"3,2,1,North,Rice,2025-01-01,A{i}\n" for i in range(4, 7)}
    rows = scan_csv_typed(spark, _folder(files)).collect()
    assert sorted((r["batch_id"], r["Order_ID"], r["Total"]) for r in rows) == [(i, f"A{i}", 3.0) for i in range(7)]


def test_typed_scan_distinct_errors(spark):
    with pytest.raises(FeedReadError, match="missing path"):
        scan_csv_typed(spark, "/nonexistent/saleslake/batches")
    with pytest.raises(FeedReadError, match="empty file"):
        scan_csv_typed(spark, _folder({"batch-1.csv": ""}))
    with pytest.raises(FeedReadError, match=r"missing required columns \['Total'\]"):
        scan_csv_typed(spark, _folder({"batch-1.csv": "Order_ID,Date,Product,Region,Quantity,Price\n"}))
    with pytest.raises(Exception, match="batch-1.csv|Malformed|FAILFAST"):
        scan_csv_typed(spark, _folder({"batch-1.csv": HEADER + "a,b,c\n"})).collect()


def _bare_workbook(path, with_sheet):
    """A minimal workbook: one text cell, or no sheet at all."""
    import zipfile

    sheets = '<sheet name="S" sheetId="1" r:id="rId1"/>' if with_sheet else ""
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
          f'<sheets>{sheets}</sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c><c r="C1"><v>2.5</v></c></row>'
             '</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_workbook_cells_and_missing_sheet(tmp_path):
    good = tmp_path / "good.xlsx"
    _bare_workbook(good, True)
    assert first_sheet_rows(good.read_bytes(), str(good)) == [["a", None, "2.5"]]
    bad = tmp_path / "empty.xlsx"
    _bare_workbook(bad, False)
    with pytest.raises(WorkbookError, match="empty.xlsx: workbook has no sheet"):
        first_sheet_rows(bad.read_bytes(), str(bad))


def test_serial_to_iso_is_exact():
    ts = dt.datetime(2023, 8, 24, 21, 45, 28)
    serial = (ts - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)
    assert serial_to_iso(repr(serial)) == "2023-08-24 21:45:28.000000"


def test_sample_is_exact_size_and_layout_independent(spark, tiny_dir):
    source = jobs.table(spark, tiny_dir, "revenue_source")
    a = {r["transaction_id"] for r in faults.sample_rows(source, 200, 42).collect()}
    b = {r["transaction_id"] for r in faults.sample_rows(source.repartition(7), 200, 42).collect()}
    c = {r["transaction_id"] for r in faults.sample_rows(source, 200, 7).collect()}
    assert len(a) == 200 and a == b and a != c
    assert faults.sample_rows(source.limit(50), 200, 42).count() == 50


def test_fault_rates_and_untouched_values(spark, data_dir):
    source = jobs.table(spark, os.path.join(data_dir, "sf0.1"), "revenue_source")
    out = faults.inject_faults_frame(source)
    n = out.count()
    shares = out.agg(
        (F.count_if(F.col("transaction_id").isNull()) / n).alias("id"),
        (F.count_if(F.col("customer_full_name") == "   ") / n).alias("blank"),
        (F.count_if(F.col("revenue") == "#N/A") / n).alias("na"),
        (F.count_if(F.col("revenue") == "FREE") / n).alias("free"),
        (F.count_if(F.col("unit_price") == "?") / n).alias("q"),
    ).first()
    for key, rate in {"id": 0.05, "blank": 0.075, "na": 0.04, "free": 0.025, "q": 0.025}.items():
        assert abs(shares[key] - rate) <= 0.005, key
    assert out.select("order_id").distinct().count() == n == source.count()


def test_corrupt_sample_bounds(spark, tiny_dir):
    out = faults.corrupt_sample_frame(jobs.table(spark, tiny_dir, "revenue_source"))
    s = out.agg(F.count_if(F.col("transaction_id").isNull()).alias("ids"),
                F.count_if(F.col("customer_full_name") == "   ").alias("blank"),
                F.count_if(F.col("revenue") == "#N/A").alias("na"),
                F.count_if(F.col("revenue") == "FREE").alias("free"),
                F.count_if(F.col("unit_price") == "?").alias("q"), F.count(F.lit(1)).alias("n")).first()
    assert s["n"] == 200 and s["ids"] <= 10 and s["blank"] <= 15 and s["na"] <= 8 and s["free"] <= 5 and s["q"] <= 5


def test_distinct_sketches_within_two_percent(spark, data_dir):
    sales = jobs.table(spark, os.path.join(data_dir, "sf0.1"), "sales_data")
    approx = {r["reporting_month"]: r["approx_orders"] for r in sketches.approx_monthly_orders_frame(sales).collect()}
    exact = {r["m"]: r["n"] for r in sales.groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_heavy_hitters_bounds(spark, data_dir):
    txn = jobs.table(spark, os.path.join(data_dir, "sf0.1"), "txn_feed")
    keys = txn.select(F.lower(F.trim("product_name")).alias("k")).filter("k is not null and k != ''")
    exact = {r["k"]: r["n"] for r in keys.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r["product_key"]: r["approx_rows"] for r in sketches.top_product_spellings_frame(txn).collect()}
    assert len(got) <= 20 and "orvane air fryer 6l" in got
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * n and exact[k] >= 0.005 * n


def test_channel_breakdown_adds_up(spark, tiny_dir):
    from decimal import Decimal

    clean = jobs.clean_transactions(spark, tiny_dir)
    rows = jobs.revenue_by_channel(spark, tiny_dir).collect()
    per_currency = {}
    for r in rows:
        per_currency.setdefault(r["currency_code"], []).append(r)
    stated = {r["currency_code"]: r["s"] for r in clean.filter("revenue is not null")
              .groupBy("currency_code").agg(F.sum("revenue").alias("s")).collect()}
    for cur, group in per_currency.items():
        assert sum(r["revenue"] for r in group) == stated[cur]
        assert abs(sum(r["share_pct"] for r in group) - Decimal(100)) <= Decimal("0.01") * len(group)
        assert min(r["revenue_rank"] for r in group) == 1

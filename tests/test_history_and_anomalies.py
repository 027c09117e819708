"""Order versions, the revenue table's loader, and days and prices that stand out."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators.cleaning import keep_first, parse_feed, valid_rows
from saleslake.operators.validation import SALES_COLUMNS
from saleslake.plans.anomalies import revenue_anomalies_frame, suspect_prices_frame


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_agree_with_the_loader_and_with_earlier_states(spark, tiny_dir):
    history = jobs.order_version_history(spark, tiny_dir).cache()
    assert rows(history.filter("valid_to is null").select(*SALES_COLUMNS)) == rows(jobs.load_sales(spark, tiny_dir).select(*SALES_COLUMNS))
    at = F.lit(jobs.AS_OF_INSTANT)
    then = history.filter((F.col("valid_from").isNull() | (F.col("valid_from") < at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") >= at)))
    assert rows(then.select(*SALES_COLUMNS)) == rows(jobs.sales_table_as_of(spark, tiny_dir).select(*SALES_COLUMNS))
    seen = {}
    for r in history.orderBy("order_id", "version").collect():
        before = seen.get(r.order_id)
        assert r.version == (before.version + 1 if before else 1)
        assert before is None or (before.valid_to == r.valid_from and before[5:] != r[5:])
        seen[r.order_id] = r


def test_transactions_replace_stored_rows_by_their_last_valid_line(spark, tiny_dir):
    stored = {r.transaction_id: r for r in jobs.table(spark, tiny_dir, "revenue_source").collect()}
    money = ("unit_price", "discount_amount", "tax_amount", "shipping_amount")
    for r in sorted(jobs.clean_transactions(spark, tiny_dir).collect(), key=lambda r: (r.src_file, r.src_line)):
        revenue = r.revenue
        if revenue is None and r.quantity is not None and all(r[c] is not None for c in money):
            revenue = r.unit_price * r.quantity - r.discount_amount + r.tax_amount + r.shipping_amount
        if None not in (r.transaction_id, r.transaction_timestamp, revenue):
            stored[r.transaction_id] = (*r[:14], revenue)
    assert rows(jobs.load_transactions(spark, tiny_dir)) == sorted(map(tuple, stored.values()), key=repr)


def test_suspect_prices_against_plain_medians(spark):
    # invented feed lines; the last price reads as 1.2
    prices = ["100", "110", "90", "105", "1,200.00", "1.200,50"]
    feed = spark.createDataFrame(
        [(f"A{i}", "2025-03-01", "Rice", "North", "2", p, None, "f", i) for i, p in enumerate(prices)]
        + [("B1", "2025-03-01", "Beans", "North", "2", "5", None, "f", 90), ("A5", "2025-03-01", "Rice", "North", "2", "1.200,50", None, "f", 91)],
        "Order_ID string, Date string, Product string, Region string, Quantity string, Price string, Total string, src_file string, src_line long")
    found = suspect_prices_frame(keep_first(valid_rows(parse_feed(feed)))).orderBy("Order_ID").collect()
    typical = statistics.median([100, 110, 90, 105, 1200, 1.2])
    assert [(r.Order_ID, r.price_text, r.typical_price) for r in found] == [("A4", "1,200.00", typical), ("A5", "1.200,50", typical)]


@pytest.fixture
def steady_sales(spark):
    """Made-up sales with a trend and busy Saturdays; one day is missing and one far too high."""
    start, out = dt.date(2025, 1, 1), []
    for i in range(300):
        day = start + dt.timedelta(i)
        amount = (1000 + 2 * i) * (2 if day.weekday() == 5 else 1) + 37 * i % 50
        amount *= {100: 0, 200: 8}.get(i, 1)
        if amount:
            out.append((f"o{i}", day, "Rice", "North", float(amount)))
    frame = spark.createDataFrame(out, "order_id string, order_date date, product string, region string, total double")
    return frame.withColumn("total", F.col("total").cast("decimal(14,2)"))


def test_anomalies_are_the_planted_days(steady_sales):
    found = revenue_anomalies_frame(steady_sales).collect()
    days = {(r.breakdown, r.day, r.direction) for r in found}
    assert days == {(b, dt.date(2025, 1, 1) + dt.timedelta(i), d) for b in ("region", "product") for i, d in ((100, "low"), (200, "high"))}


def test_no_anomalies_without_sales(steady_sales):
    assert revenue_anomalies_frame(steady_sales.limit(0)).count() == 0

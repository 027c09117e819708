"""Invariants the jobs promise, checked on a clean table set and on one with odd rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleslake import jobs

SETS = ["sf0.01", "odd"]


@pytest.fixture(params=SETS)
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


def test_feed_accounting(spark, tables):
    feed_rows = jobs.table(spark, tables, "sales_feed").count()
    cleaned = jobs.clean_sales(spark, tables).count()
    reasons = {r["reason"]: r["rows"] for r in jobs.rejected_rows_by_reason(spark, tables).collect()}
    assert sum(reasons.values()) == feed_rows and reasons["kept"] == cleaned
    assert sum(r["kept_rows"] for r in jobs.per_file_summary(spark, tables).collect()) == cleaned
    status = {r["status"]: r["n"] for r in jobs.reconcile_feed_to_table(spark, tables)
              .groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert status.get("only_feed", 0) + status.get("same", 0) + status.get("different", 0) == cleaned


def test_report_laws(spark, tables):
    sales = jobs.table(spark, tables, "sales_data")
    total = sales.agg(F.sum("total")).first()[0]
    report = jobs.revenue_report(spark, tables).collect()
    assert report[0]["ytd_cumulative_revenue"] == total
    by_region = jobs.revenue_report_by_region(spark, tables).groupBy("reporting_month") \
        .agg(F.sum("current_month_revenue").alias("s")).collect()
    assert {r["reporting_month"]: r["s"] for r in by_region} == \
        {r["reporting_month"]: r["current_month_revenue"] for r in report}
    ytd = sorted(jobs.ytd_revenue(spark, tables).collect(), key=lambda r: r["reporting_month"])
    years = {}
    for r in ytd:
        years.setdefault(r["reporting_month"].year, []).append(r)
    for rows in years.values():
        assert rows[0]["ytd_revenue"] == rows[0]["current_month_revenue"]
        assert rows[-1]["ytd_revenue"] == sum(r["current_month_revenue"] for r in rows)


def test_breakdown_laws(spark, tables):
    shares = [r["share_pct"] for r in jobs.revenue_by_region(spark, tables).collect()]
    assert abs(sum(shares) - Decimal(100)) <= Decimal("0.01") * len(shares)
    for r in jobs.revenue_components_by_currency(spark, tables).collect():
        assert r["gross"] - r["discounts"] + r["taxes"] + r["shipping"] == r["revenue"]
    for r in jobs.approx_order_value_quantiles(spark, tables).collect():
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_recovery_by_month_adds_up(spark, tables):
    per_currency = {r["currency_code"]: r for r in jobs.revenue_recovery(spark, tables).collect()}
    sums = jobs.recovery_by_month(spark, tables).groupBy("currency_code").agg(
        *[F.sum(c).alias(c) for c in ("rows", "stated_revenue", "recovered_revenue", "missing_rows",
                                      "unrecovered_rows")]).collect()
    for r in sums:
        want = per_currency[r["currency_code"]]
        assert all(r[c] == want[c] for c in ("rows", "stated_revenue", "recovered_revenue",
                                             "missing_rows", "unrecovered_rows"))


def test_latest_transactions_are_unique_rows_of_the_cleaned_export(spark, tables):
    latest = jobs.latest_transactions(spark, tables)
    assert latest.count() == latest.select("transaction_id").distinct().count()
    clean = jobs.clean_transactions(spark, tables).drop("id_missing")
    assert latest.exceptAll(clean.select(*latest.columns)).count() == 0

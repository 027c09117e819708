"""Report and breakdown jobs compared with their reference SQL run in DuckDB."""

import os
from decimal import Decimal

import duckdb
import pytest

from saleslake import jobs
from saleslake.plans import reference_sql as ref

CASES = {
    "revenue_report": (jobs.revenue_report, ref.MONTHLY_REVENUE_REPORT_SQL),
    "revenue_report_by_region": (jobs.revenue_report_by_region, ref.MONTHLY_REVENUE_REPORT_BY_REGION_SQL),
    "revenue_report_by_product": (jobs.revenue_report_by_product, ref.MONTHLY_REVENUE_REPORT_BY_PRODUCT_SQL),
    "transaction_growth": (jobs.transaction_growth, ref.TRANSACTION_GROWTH_SQL),
    "transaction_growth_by_currency": (jobs.transaction_growth_by_currency, ref.TRANSACTION_GROWTH_BY_CURRENCY_SQL),
    "ytd_revenue": (jobs.ytd_revenue, ref.YEAR_TO_DATE_REVENUE_SQL),
    "revenue_trend": (jobs.revenue_trend, ref.MONTHLY_REVENUE_TREND_SQL),
    "revenue_trend_daily": (jobs.revenue_trend_daily, ref.DAILY_REVENUE_TREND_SQL),
    "quarterly_seasonality": (jobs.quarterly_seasonality, ref.QUARTERLY_SEASONALITY_SQL),
    "revenue_by_region": (jobs.revenue_by_region, ref.REVENUE_BY_REGION_SQL),
    "revenue_by_product": (jobs.revenue_by_product, ref.REVENUE_BY_PRODUCT_SQL),
    "revenue_components_by_currency": (jobs.revenue_components_by_currency, ref.REVENUE_COMPONENTS_BY_CURRENCY_SQL),
    "drop_repeated_rows": (jobs.drop_repeated_rows, ref.DISTINCT_EXPORT_LINES_SQL),
}


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for name in ("sales_data", "revenue_source", "txn_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    tables_dir = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = [tuple(_norm(v) for v in r) for r in job(spark, tables_dir).collect()]
    want = _duck(tables_dir, sql)
    assert len(got) == len(want)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_report_order_and_laws(spark, tiny_dir):
    rows = jobs.revenue_report(spark, tiny_dir).collect()
    months = [r["reporting_month"] for r in rows]
    assert months == sorted(months, reverse=True)
    total = jobs.table(spark, tiny_dir, "sales_data").selectExpr("sum(total)").first()[0]
    assert rows[0]["ytd_cumulative_revenue"] == total
    assert rows[-1]["previous_month_revenue"] is None

"""Reference SQL for the report and breakdown jobs, in DuckDB's dialect.

Each constant states what one job returns, over views named like the tables
(``sales_data``, ``revenue_source``). Percentages are computed exactly in integer
arithmetic on cents and rounded half away from zero, as the jobs do.
"""

from __future__ import annotations


def _pct(num: str, den: str) -> str:
    """round(num / den x 100, 2) with ties away from zero, exactly; null when den is null or 0."""
    n = f"(CAST(({num}) * 100 AS HUGEINT) * 10000)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0))"
            f" * CAST(0.01 AS DECIMAL(3,2)) END")


def _growth(cur: str, prev: str) -> str:
    return _pct(f"({cur}) - ({prev})", prev)


def _monthly_report(by: str = "") -> str:
    key = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH monthly AS (
  SELECT {key}CAST(date_trunc('month', order_date) AS DATE) AS reporting_month,
         count(DISTINCT order_id) AS total_orders,
         CAST(sum(total) AS DECIMAL(38,2)) AS current_month_revenue
  FROM sales_data GROUP BY ALL
), w AS (
  SELECT *, lag(current_month_revenue) OVER ({part}ORDER BY reporting_month) AS previous_month_revenue,
         sum(current_month_revenue) OVER ({part}ORDER BY reporting_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM monthly
)
SELECT {key}reporting_month, total_orders, current_month_revenue,
       CAST(previous_month_revenue AS DECIMAL(38,2)) AS previous_month_revenue,
       CAST({_growth('current_month_revenue', 'previous_month_revenue')} AS DECIMAL(38,2)) AS mom_growth_pct,
       CAST(running AS DECIMAL(38,2)) AS ytd_cumulative_revenue
FROM w ORDER BY {key}reporting_month DESC
"""


MONTHLY_REVENUE_REPORT_SQL = _monthly_report()
MONTHLY_REVENUE_REPORT_BY_REGION_SQL = _monthly_report("region")
MONTHLY_REVENUE_REPORT_BY_PRODUCT_SQL = _monthly_report("product")


def _transaction_growth(by: str = "") -> str:
    key = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH monthly AS (
  SELECT {key}CAST(date_trunc('month', transaction_timestamp) AS DATE) AS reporting_month,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS current_month_revenue
  FROM revenue_source GROUP BY ALL
), w AS (
  SELECT *, lag(current_month_revenue) OVER ({part}ORDER BY reporting_month) AS previous_month_revenue
  FROM monthly
)
SELECT {key}reporting_month, current_month_revenue,
       CAST(previous_month_revenue AS DECIMAL(38,2)) AS previous_month_revenue,
       CAST({_growth('current_month_revenue', 'previous_month_revenue')} AS DECIMAL(38,2)) AS mom_growth_pct
FROM w ORDER BY {key}reporting_month DESC
"""


TRANSACTION_GROWTH_SQL = _transaction_growth()
TRANSACTION_GROWTH_BY_CURRENCY_SQL = _transaction_growth("currency_code")

YEAR_TO_DATE_REVENUE_SQL = """
WITH monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS reporting_month,
         CAST(sum(total) AS DECIMAL(38,2)) AS current_month_revenue
  FROM sales_data GROUP BY 1
)
SELECT reporting_month, current_month_revenue,
       CAST(sum(current_month_revenue) OVER (PARTITION BY year(reporting_month) ORDER BY reporting_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_revenue
FROM monthly ORDER BY reporting_month DESC
"""


def _filled_trend(unit: str, step: str, period_expr: str, orders_expr: str) -> str:
    return f"""
WITH per AS (
  SELECT {period_expr} AS {unit}, {orders_expr} AS orders, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
  FROM sales_data GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min({unit}), max({unit}), INTERVAL 1 {step})) AS DATE) AS {unit} FROM per
), filled AS (
  SELECT cal.{unit}, coalesce(per.orders, 0) AS orders,
         CAST(coalesce(per.revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM cal LEFT JOIN per USING ({unit})
), w AS (SELECT *, lag(revenue) OVER (ORDER BY {unit}) AS previous_revenue FROM filled)
SELECT {unit}, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(previous_revenue AS DECIMAL(38,2)) AS previous_revenue,
       CAST({_growth('revenue', 'previous_revenue')} AS DECIMAL(38,2)) AS growth_pct
FROM w ORDER BY {unit}
"""


MONTHLY_REVENUE_TREND_SQL = _filled_trend(
    "reporting_month", "MONTH", "CAST(date_trunc('month', order_date) AS DATE)", "count(DISTINCT order_id)")
DAILY_REVENUE_TREND_SQL = _filled_trend("day", "DAY", "order_date", "count(*)")

QUARTERLY_SEASONALITY_SQL = f"""
WITH q AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
         CAST(sum(total) AS DECIMAL(38,2)) AS revenue
  FROM sales_data GROUP BY 1, 2
), j AS (
  SELECT q.*, sum(q.revenue) OVER (PARTITION BY q.year) AS year_total, p.revenue AS prev_q, y.revenue AS prev_y
  FROM q
  LEFT JOIN q p ON p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
  LEFT JOIN q y ON y.year = q.year - 1 AND y.quarter = q.quarter
)
SELECT year, quarter, revenue,
       CAST({_pct('revenue', 'year_total')} AS DECIMAL(38,2)) AS share_of_year_pct,
       CAST({_growth('revenue', 'prev_q')} AS DECIMAL(38,2)) AS qoq_growth_pct,
       CAST({_growth('revenue', 'prev_y')} AS DECIMAL(38,2)) AS yoy_growth_pct
FROM j ORDER BY year, quarter
"""

REVENUE_BY_REGION_SQL = f"""
WITH g AS (
  SELECT region, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders
  FROM sales_data GROUP BY 1
)
SELECT region, revenue, orders,
       CAST({_pct('revenue', 'sum(revenue) OVER ()')} AS DECIMAL(38,2)) AS share_pct,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue_rank, region
"""

REVENUE_BY_PRODUCT_SQL = f"""
WITH g AS (
  SELECT product, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT order_id) AS orders
  FROM sales_data GROUP BY 1
)
SELECT product, revenue, units, orders,
       CAST({_pct('revenue', 'units * 100')} AS DECIMAL(38,2)) AS avg_unit_price,
       CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue_rank, product
"""

REVENUE_COMPONENTS_BY_CURRENCY_SQL = """
SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS reporting_month, currency_code,
       count(*) AS transactions,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS gross,
       CAST(sum(discount_amount) AS DECIMAL(38,2)) AS discounts,
       CAST(sum(tax_amount) AS DECIMAL(38,2)) AS taxes,
       CAST(sum(shipping_amount) AS DECIMAL(38,2)) AS shipping,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM revenue_source GROUP BY 1, 2 ORDER BY 1, 2
"""

DISTINCT_EXPORT_LINES_SQL = "SELECT DISTINCT * FROM txn_feed"

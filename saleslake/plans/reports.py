"""Monthly, daily and quarterly revenue series with growth and running totals.

The series are aggregated first (partial then final aggregation per period), so the
windows that follow run over one row per period, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.dates import with_possible_dates
from saleslake.functions.numbers import growth_pct, pct, round_ratio
from saleslake.operators.cleaning import cleaned_total
from saleslake.session import saved

MONEY = "decimal(38,2)"


def month_of(c: str) -> F.Column:
    return F.trunc(F.col(c).cast("date"), "month")


def monthly_revenue(df: DataFrame, date_col: str, amount_col: str, key_col: str | None = None,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by..., month): exact revenue and, with ``key_col``, distinct orders."""
    aggs = []
    if key_col:
        aggs.append(F.count_distinct(key_col).alias("total_orders"))
    aggs.append(F.sum(amount_col).cast(MONEY).alias("current_month_revenue"))
    return df.groupBy(*by, month_of(date_col).alias("reporting_month")).agg(*aggs)


def with_growth(monthly: DataFrame, by: tuple[str, ...] = (), running_total: bool = True) -> DataFrame:
    """Previous period (next older row), growth and the all-time running total."""
    w = Window.partitionBy(*by).orderBy("reporting_month")
    rev = F.col("current_month_revenue")
    prev = F.lag(rev).over(w)
    out = monthly.withColumn("previous_month_revenue", prev)
    out = out.withColumn("mom_growth_pct", growth_pct(rev, F.col("previous_month_revenue")))
    if running_total:
        total = F.sum(rev).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn("ytd_cumulative_revenue", total.cast(MONEY))
    return out


def newest_first(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return df.orderBy(*by, F.col("reporting_month").desc_nulls_first())


def revenue_report_frame(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Orders, revenue, previous month, growth and all-time running total, newest first."""
    return report_of_months(monthly_revenue(sales, "order_date", "total", "order_id", by), by)


def report_of_months(monthly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The revenue report from each month's ``total_orders`` and ``current_month_revenue``."""
    out = with_growth(monthly, by)
    return newest_first(out.select(*by, "reporting_month", "total_orders", "current_month_revenue",
                                   "previous_month_revenue", "mom_growth_pct",
                                   "ytd_cumulative_revenue"), by)


def transaction_growth_frame(txns: DataFrame, amount_col: str = "revenue", by: tuple[str, ...] = (),
                             date_col: str = "transaction_timestamp") -> DataFrame:
    """Month-over-month growth of summed revenue, currencies added as they are unless grouped."""
    monthly = monthly_revenue(txns, date_col, amount_col, None, by)
    out = with_growth(monthly, by, running_total=False)
    return newest_first(out.select(*by, "reporting_month", "current_month_revenue",
                                   "previous_month_revenue", "mom_growth_pct"), by)


def ytd_frame(sales: DataFrame) -> DataFrame:
    """Monthly revenue and a year-to-date total that restarts each January."""
    monthly = monthly_revenue(sales, "order_date", "total")
    w = (Window.partitionBy(F.year("reporting_month")).orderBy("reporting_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = monthly.withColumn("ytd_revenue", F.sum("current_month_revenue").over(w).cast(MONEY))
    return newest_first(out.select("reporting_month", "current_month_revenue", "ytd_revenue"))


def _calendar(df: DataFrame, col: str, step: str, unit: str) -> DataFrame:
    """Every period from the oldest to the newest of ``col`` (one small row per period)."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL 1 {step}"))).alias(unit))


def _filled_trend(periods: DataFrame, per_period: DataFrame, unit: str) -> DataFrame:
    zero = F.lit(0)
    out = periods.join(per_period, unit, "left").select(
        unit,
        F.coalesce(F.col("orders"), zero.cast("long")).alias("orders"),
        F.coalesce(F.col("revenue"), zero.cast(MONEY)).cast(MONEY).alias("revenue"),
    )
    w = Window.orderBy(unit)
    out = out.withColumn("previous_revenue", F.lag("revenue").over(w))
    out = out.withColumn("growth_pct", growth_pct("revenue", "previous_revenue"))
    return out.orderBy(unit)


def revenue_trend_frame(sales: DataFrame) -> DataFrame:
    """Calendar-complete monthly trend: empty months are 0, growth is against the calendar month before."""
    monthly = (sales.groupBy(month_of("order_date").alias("reporting_month"))
               .agg(F.count_distinct("order_id").alias("orders"), F.sum("total").cast(MONEY).alias("revenue")))
    periods = _calendar(monthly, "reporting_month", "MONTH", "reporting_month")
    return _filled_trend(periods, monthly, "reporting_month")


def revenue_trend_daily_frame(sales: DataFrame) -> DataFrame:
    """Calendar-complete daily trend with day-over-day growth."""
    daily = (sales.groupBy(F.col("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY).alias("revenue")))
    periods = _calendar(daily, "day", "DAY", "day")
    return _filled_trend(periods, daily, "day")


def quarterly_frame(sales: DataFrame) -> DataFrame:
    """Revenue per quarter, its share of the year, and growth on the previous and same quarter."""
    q = (sales.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
         .agg(F.sum("total").cast(MONEY).alias("revenue"))
         .withColumn("_idx", F.col("year") * 4 + F.col("quarter") - 1))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    q = q.withColumn("share_of_year_pct", pct(F.col("revenue"), year_total))
    prev = q.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("_prev_q"))
    last_year = q.select((F.col("_idx") + 4).alias("_idx"), F.col("revenue").alias("_prev_y"))
    out = q.join(prev, "_idx", "left").join(last_year, "_idx", "left")
    out = out.select(
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        "revenue", "share_of_year_pct",
        growth_pct("revenue", "_prev_q").alias("qoq_growth_pct"),
        growth_pct("revenue", "_prev_y").alias("yoy_growth_pct"),
    )
    return out.orderBy("year", "quarter")


def restatement_frame(before: DataFrame, after: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Months, within each value of ``by``, whose orders or revenue differ between two versions
    of the stored table."""
    def per_month(df, tag):
        return df.groupBy(*by, month_of("order_date").alias("reporting_month")).agg(
            F.count(F.lit(1)).alias(f"orders_{tag}"), F.sum("total").cast(MONEY).alias(f"revenue_{tag}"))

    j = per_month(before, "before").join(per_month(after, "after"), [*by, "reporting_month"], "full_outer")
    zero_n, zero_m = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    out = j.select(
        *by, "reporting_month",
        F.coalesce("orders_before", zero_n).alias("orders_before"),
        F.coalesce("orders_after", zero_n).alias("orders_after"),
        F.coalesce("revenue_before", zero_m).alias("revenue_before"),
        F.coalesce("revenue_after", zero_m).alias("revenue_after"),
    )
    out = out.withColumn("revenue_change", (F.col("revenue_after") - F.col("revenue_before")).cast(MONEY))
    changed = (F.col("orders_before") != F.col("orders_after")) | (F.col("revenue_change") != 0)
    return out.filter(changed).orderBy("reporting_month", *by)


def revenue_bounds_frame(kept: DataFrame) -> DataFrame:
    """How far each month's revenue depends on reading ambiguous dates one way or another.

    ``kept`` are the cleaner's rows before formatting, with the raw ``Date`` text. An order counts
    in full in every month it could belong to (``possible_revenue``), in the month the cleaner
    chose (``revenue``), and, if only one month is possible, there for certain. Amounts are summed
    as decimals, so that the three sums never cross by rounding.
    """
    rows = with_possible_dates(kept, "Date", "_dates")
    months = F.array_distinct(F.transform("_dates", lambda date: F.trunc(date, "month").cast("date")))
    rows = rows.select(cleaned_total().cast(MONEY).alias("_total"), month_of("_date").alias("_chosen"),
                       (F.size(months) == 1).alias("_certain"), F.explode(months).alias("reporting_month"))

    def total(counted: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(counted, F.col("_total"))), F.lit(0)).cast("double")

    return rows.groupBy("reporting_month").agg(
        total(F.col("_chosen") == F.col("reporting_month")).alias("revenue"), total(F.col("_certain")).alias("certain_revenue"),
        total(F.lit(True)).alias("possible_revenue"), F.count_if(~F.col("_certain")).alias("uncertain_rows"),
    ).orderBy("reporting_month")


def calendar_periods(month: str) -> F.Column:
    """A row as part of its month, quarter and year and of all time: ``period_type, period_start``."""
    starts = {"month": F.col(month), "quarter": F.trunc(month, "quarter"), "year": F.trunc(month, "year"),
              "all": F.lit(None)}
    return F.inline(F.array(*[F.struct(F.lit(kind).alias("period_type"), start.cast("date").alias("period_start"))
                              for kind, start in starts.items()]))


def revenue_cube_frame(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue for every period, region and product, with all their totals.

    The table holds one row per order, so counts add up: it is read once, to one row per month,
    region and product, and all coarser periods and totals are rolled up from these few rows.
    """
    finest = sales.groupBy(month_of("order_date").alias("_month"), "region", "product").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue"))
    periods = finest.select("*", calendar_periods("_month"))
    keys = [F.col("period_type"), F.col("period_start")]
    region, product = F.col("region"), F.col("product")
    cube = periods.groupingSets([[*keys, region, product], [*keys, region], [*keys, product], keys],
                                *keys, region, product)
    return cube.agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"))


def growth_drivers_frame(sales: DataFrame) -> DataFrame:
    """Each month's change in revenue split into volume, price and product mix, newest first.

    Volume: what the previous month's revenue would have grown by with its units alone. Price: this
    month's units times the change of their product's average price, over products sold in both
    months. Mix is the rest. Quotients are split into whole cents and 18 further digits, so that
    their sum is rounded once.
    """
    monthly = sales.groupBy(month_of("order_date").alias("reporting_month"), "product").agg(
        F.sum("total").cast(MONEY).alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    monthly = saved(monthly, "monthly-products")
    w = Window.orderBy("reporting_month")  # one row per month
    months = (monthly.groupBy("reporting_month").agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units").alias("units"))
              .select("reporting_month", "revenue", "units", F.row_number().over(w).alias("month_no"),
                      F.lag("revenue").over(w).alias("previous_revenue"), F.lag("units").over(w).alias("previous_units")))

    before = Window.partitionBy("product").orderBy("month_no")
    cents, units = (F.col("revenue") * 100).cast("decimal(19,0)"), F.col("units").cast("decimal(19,0)")
    sold = (monthly.join(months.select("reporting_month", "month_no"), "reporting_month")
            .select("reporting_month", "product", "month_no", cents.alias("cents"), units.alias("units"))
            .withColumn("was", F.lag(F.struct("month_no", "cents", "units")).over(before))
            .filter("was.month_no = month_no - 1 and units > 0 and was.units > 0"))
    # units x (price - previous price) = cents - units x previous cents / previous units
    worth, by = F.col("units") * F.col("was.cents"), F.col("was.units")
    rest = (worth % by).cast("decimal(19,0)")
    digits = rest * F.lit(10 ** 18).cast("decimal(19,0)")
    prices = sold.groupBy("reporting_month").agg(
        F.sum(F.col("cents") - ((worth - worth % by) / by).cast("decimal(38,0)")).cast("decimal(38,0)").alias("whole"),
        F.sum(((digits - digits % by) / by).cast("decimal(20,0)")).cast("decimal(38,0)").alias("part"))
    exact = (F.col("whole").cast("decimal(38,12)")
             - F.round(F.col("part").cast("decimal(38,0)") / F.lit(10 ** 6), 0).cast("decimal(26,0)") / F.lit(10 ** 12))
    price = (F.round(exact, 0) / 100).cast(MONEY)

    grown = F.col("units") - F.col("previous_units")
    known = F.col("previous_units") > 0
    out = (months.filter("month_no > 1").join(prices.select("reporting_month", price.alias("price")), "reporting_month", "left")
           .withColumn("revenue_change", (F.col("revenue") - F.col("previous_revenue")).cast(MONEY))
           .withColumn("volume_effect", F.when(known, round_ratio(F.col("previous_revenue") * grown, "previous_units")))
           .withColumn("price_effect", F.when(known, F.coalesce("price", F.lit(0).cast(MONEY)))))
    mix = (F.col("revenue_change") - F.col("volume_effect") - F.col("price_effect")).cast(MONEY)
    return newest_first(out.select("reporting_month", "revenue_change", F.col("volume_effect").cast(MONEY).alias("volume_effect"),
                                   "price_effect", mix.alias("mix_effect")))

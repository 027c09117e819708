"""Days and prices that stand out: missing files, wrong amounts and misread numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.cleaning import format_clean
from saleslake.plans.reports import MONEY

#: Days on each side of a day that tell its usual level; a missing month is a minority of them.
LEVEL_DAYS = 45
#: Robust standard deviations from the expected revenue at which a day is flagged.
THRESHOLD = 6.0
#: A normal distribution's standard deviation as a multiple of its median absolute deviation.
MAD_TO_SD = 1.4826

PRICE_FACTOR = 10


def median(c: str | F.Column) -> F.Column:
    return F.percentile(c, 0.5)


def daily_series(sales: DataFrame) -> DataFrame:
    """``breakdown, name, day, revenue``: every region's and product's revenue on each day from the
    table's first to its last, 0 on days without sales."""
    cells = sales.groupBy("order_date", "region", "product").agg(F.sum("total").alias("revenue"))
    parts = F.inline(F.array(*[F.struct(F.lit(c).alias("breakdown"), F.col(c).alias("name")) for c in ("region", "product")]))
    sums = (cells.filter(F.col("order_date").isNotNull()).select(F.col("order_date").alias("day"), "revenue", parts)
            .groupBy("breakdown", "name", "day").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    everything = Window.partitionBy()
    series = sums.groupBy("breakdown", "name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = series.select("breakdown", "name", F.min("first").over(everything).alias("first"), F.max("last").over(everything).alias("last"))
    days = days.select("breakdown", "name", F.explode(F.sequence("first", "last")).alias("day"))
    return (days.filter(F.col("name").isNotNull()).join(sums, ["breakdown", "name", "day"], "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)))


def revenue_anomalies_frame(sales: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Days on which a region's or product's revenue is far from what its neighbours suggest.

    The level is the median of the days around, which follows trend and yearly season; each weekday's
    usual share of the level gives the expected revenue. ``score`` is the distance from it in robust
    standard deviations of the same days. Series whose days mostly have no sales are too thin to
    judge and are never flagged. The windows run over one row per day and series.
    """
    around = (Window.partitionBy("breakdown", "name").orderBy("day").rowsBetween(-LEVEL_DAYS, LEVEL_DAYS))
    weekday = Window.partitionBy("breakdown", "name", F.dayofweek("day"))
    days = daily_series(sales).withColumn("_amount", F.col("revenue").cast("double"))
    days = days.withColumn("_level", median("_amount").over(around)).filter(F.col("_level") > 0)
    days = days.withColumn("_expected", F.col("_level") * median(F.col("_amount") / F.col("_level")).over(weekday))
    days = days.withColumn("_off", F.col("_amount") - F.col("_expected"))
    days = days.withColumn("_spread", MAD_TO_SD * median(F.abs("_off")).over(around))
    score = F.when(F.col("_spread") > 0, F.col("_off") / F.col("_spread"))
    return (days.withColumn("score", F.round(score, 2)).filter(F.abs("score") >= threshold)
            .select("breakdown", "name", "day", "revenue", F.round("_expected", 2).alias("expected_revenue"), "score",
                    F.when(F.col("score") < 0, "low").otherwise("high").alias("direction"))
            .orderBy("day", "breakdown", "name"))


def suspect_prices_frame(kept: DataFrame, factor: float = PRICE_FACTOR) -> DataFrame:
    """Cleaned orders whose price is over ``factor`` times, or under a ``factor``-th of, their product's median.

    ``kept`` holds the cleaner's kept lines. Prices are counted before the median is taken, so
    no task sees more than a product's different prices.
    """
    cleaned = format_clean(kept, extra=(kept["Price"].alias("price_text"),))
    prices = cleaned.groupBy("Product", "Price").count()
    typical = prices.groupBy("Product").agg(F.percentile("Price", 0.5, F.col("count")).alias("typical_price"))
    return (cleaned.join(F.broadcast(typical), "Product")  # one row per product label
            .filter((F.col("Price") < F.col("typical_price") / factor) | (F.col("Price") > F.col("typical_price") * factor))
            .select("Order_ID", "Product", "Quantity", "Price", "Total", "price_text", "typical_price"))

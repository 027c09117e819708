"""Approximate aggregates with fixed memory per group: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.text import strip_or_null
from saleslake.plans.reports import month_of

# HLL sketch size: 2^16 buckets give a relative standard error of about 0.4%, so every
# group stays well inside a 2% bound; small groups are counted exactly in list mode.
HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated distinct count from a mergeable HLL sketch (partial sketches per task)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_monthly_orders_frame(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return (sales.groupBy(month_of("order_date").alias("reporting_month"))
            .agg(approx_distinct("order_id", lg_k).alias("approx_orders"))
            .orderBy("reporting_month"))


def approx_customers_frame(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return (clean.filter(F.col("customer_full_name").isNotNull())
            .groupBy("customer_country")
            .agg(approx_distinct("customer_full_name", lg_k).alias("approx_customers")))


def order_value_quantiles_frame(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    g = sales.groupBy(month_of("order_date").alias("reporting_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("reporting_month", "orders",
                    *[F.col("_q")[i].cast("decimal(14,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
                    ).orderBy("reporting_month")


# --- heavy hitters -------------------------------------------------------------------

def heavy_hitters(keys: DataFrame, top: int = 20, counters: int = 10_000,
                  min_share: float = 0.0075) -> DataFrame:
    """Frequent values of column ``key`` in one pass with bounded memory per task.

    Spark's ``approx_top_k`` keeps at most ``counters`` counters per task and merges them.
    Keys whose estimate reaches ``min_share`` of all rows are returned, largest first, at
    most ``top`` of them.
    """
    found = keys.filter("key is not null").agg(
        F.expr(f"approx_top_k(key, {top}, {counters})").alias("_top"), F.count(F.lit(1)).alias("_total"))
    return (found.select("_total", F.inline("_top")).filter(F.col("count") >= F.col("_total") * min_share)
            .select(F.col("item").alias("key"), F.col("count").alias("n")).orderBy(F.desc("n"), "key"))


def top_product_spellings_frame(txn: DataFrame, top: int = 20) -> DataFrame:
    keys = txn.select(F.lower(strip_or_null("product_name")).alias("key")).filter(F.col("key").isNotNull())
    return heavy_hitters(keys, top).select(F.col("key").alias("product_key"),
                                           F.col("n").alias("approx_rows"))

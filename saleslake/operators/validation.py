"""Row rules and stored-table rules of the keyed loader.

A batch is a set of cleaned sales lines sharing a ``batch_id``. Rows failing the row
checks are rejected; a batch whose valid rows break a stored-table rule (repeated id,
over-long text, numeric overflow) or that has no valid row fails as a whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.dates import with_resolved_date
from saleslake.functions.numbers import INT_MAX, INT_MIN, decimal_text, money, round2
from saleslake.functions.text import na_to_null, settle, strip_or_null

SALES_COLUMNS = ("order_id", "order_date", "product", "region", "quantity", "price", "total")
SALES_SCHEMA = ("order_id string, order_date date, product string, region string, "
                "quantity int, price decimal(12,2), total decimal(14,2)")

# Limits of the stored table.
MAX_ID, MAX_PRODUCT, MAX_REGION = 32, 20, 10
PRICE_LIMIT, TOTAL_LIMIT = 10 ** 10, 10 ** 12

log = logging.getLogger("saleslake")

ROW_REASONS = ("no_id", "no_date", "no_product", "no_region", "no_quantity", "no_price", "no_total")


def parse_batch_rows(df: DataFrame) -> DataFrame:
    """Add the loader's readings of a cleaned line and its first failing row check.

    Adds ``_id``, ``_date``, ``_product``, ``_region``, ``_qty``, ``_price``, ``_total``
    (doubles) and ``_reason`` (null for a valid row).
    """
    f = with_resolved_date(df, na_to_null("Date"), "_date", dayfirst=True)
    f = f.withColumns({
        "_id": strip_or_null(na_to_null("Order_ID")),
        "_product": strip_or_null(na_to_null("Product")),
        "_region": strip_or_null(na_to_null("Region")),
        "_qty": decimal_text("Quantity"),
        "_price": decimal_text("Price"),
        "_total": decimal_text("Total"),
    })
    f = settle(f, ["_date", "_id", "_product", "_region", "_qty", "_price", "_total"])
    reason = F.lit(None).cast("string")
    for r, c in zip(ROW_REASONS, ("_id", "_date", "_product", "_region", "_qty", "_price", "_total")):
        reason = F.when(F.col(c).isNull(), r) if r == "no_id" else reason.when(F.col(c).isNull(), r)
    return f.withColumn("_reason", reason)


def typed_rows(parsed: DataFrame) -> DataFrame:
    """The stored-table columns of valid rows; quantity truncated, money rounded half to even."""
    return parsed.filter(F.col("_reason").isNull()).withColumns({
        "order_id": F.col("_id"),
        "order_date": F.col("_date"),
        "product": F.col("_product"),
        "region": F.col("_region"),
        "quantity": F.col("_qty").try_cast("int"),
        "price": money("_price", 12),
        "total": money("_total", 14),
    })


def violation_columns() -> dict:
    """Per-row flags of the stored-table rules, over valid rows."""
    q = F.col("_qty")
    return {
        "long_ids": F.length("_id") > MAX_ID,
        "long_products": F.length("_product") > MAX_PRODUCT,
        "long_regions": F.length("_region") > MAX_REGION,
        "quantity_overflow": (q <= INT_MIN - 1) | (q >= INT_MAX + 1),
        "price_overflow": F.abs(round2("_price")) >= PRICE_LIMIT,
        "total_overflow": F.abs(round2("_total")) >= TOTAL_LIMIT,
    }


def batch_checks(parsed: DataFrame, batch_key: str = "batch_id",
                 extra_keys: tuple[str, ...] = ("arrived_at",)) -> DataFrame:
    """One row per batch: row counts, rule violation counts and whether it passes.

    A single grouped pass; the distinct-id count is exact.
    """
    valid = F.col("_reason").isNull()
    flags = violation_columns()
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid).alias("valid_rows"),
        *[F.count_if(valid & cond).alias(name) for name, cond in flags.items()],
        F.count_distinct(F.when(valid, F.col("_id"))).alias("_distinct_ids"),
    ]
    keys = [batch_key, *[k for k in extra_keys if k in parsed.columns]]
    out = parsed.groupBy(*keys).agg(*aggs)
    out = out.withColumn("repeated_ids", F.col("valid_rows") - F.col("_distinct_ids")).drop("_distinct_ids")
    counts = [*flags, "repeated_ids"]
    clean = F.lit(True)
    for c in counts:
        clean = clean & (F.col(c) == 0)
    out = out.withColumn("passes", (F.col("valid_rows") > 0) & clean)
    status = (F.when(F.col("valid_rows") == 0, "no_valid_rows")
              .when(~F.col("passes"), "constraint_violation").otherwise("loaded"))
    return out.withColumn("status", status)


BATCH_TEXT_COLUMNS = ("batch_id", "Order_ID", "Date", "Product", "Region", "Quantity", "Price", "Total")


def split_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (raw text) and quarantined rows with the first failing check."""
    valid = parsed.filter(F.col("_reason").isNull()).select(*BATCH_TEXT_COLUMNS)
    rejected = parsed.filter(F.col("_reason").isNotNull()).select(
        *BATCH_TEXT_COLUMNS, F.col("_reason").alias("reason"))
    return valid, rejected


def run_split_invalid(spark, batches: DataFrame, output_path: str) -> DataFrame:
    """Write valid and quarantined rows to separate folders; report rejects per batch."""
    parsed = parse_batch_rows(batches)
    valid, rejected = split_rows(parsed)
    valid.write.mode("overwrite").parquet(f"{output_path}/valid")
    rejected.write.mode("overwrite").parquet(f"{output_path}/quarantine")
    quarantine = spark.read.parquet(f"{output_path}/quarantine")
    for r in quarantine.groupBy("batch_id").count().orderBy("batch_id").collect():
        log.info("batch %s: %d rows rejected", r["batch_id"], r["count"])
    return quarantine

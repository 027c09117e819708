"""Cleaning the raw 7-column sales feed.

Every step is a ``DataFrame -> DataFrame`` function. The file position of a line is
given by two columns (``src_file``, ``src_line`` by default), which decide the line
kept per order: the first valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.dates import DEFAULT_WINDOW, with_resolved_date
from saleslake.functions.labels import canonical_region, with_product_label
from saleslake.functions.numbers import parse_price_text, parse_quantity_text, round2
from saleslake.functions.text import na_to_null, settle, strip_or_null

FEED_COLUMNS = ("Order_ID", "Date", "Product", "Region", "Quantity", "Price", "Total")
POSITION = ("src_file", "src_line")

# First failing rule of a feed row, in the order the cleaner applies them.
REASONS = ("no_id", "no_date", "no_product", "no_region", "no_quantity", "no_price",
           "not_positive", "duplicate", "kept")


def require_columns(df: DataFrame, columns=FEED_COLUMNS, source: str = "input") -> DataFrame:
    """Fail with the list of missing columns (case-sensitive); keep the rest as is."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{source}: missing expected columns: {missing}")
    return df


def null_na_tokens(df: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Whole fields equal to an NA token become null, as the feed's CSV reader does."""
    return df.withColumns({c: na_to_null(c) for c in columns})


def parse_feed(df: DataFrame, window=DEFAULT_WINDOW) -> DataFrame:
    """Add the cleaner's readings of each field and the first failing rule.

    Adds ``_id``, ``_date``, ``_product``, ``_region``, ``_qty``, ``_price`` and
    ``_reason`` (null for a row that passes every check before deduplication).
    """
    require_columns(df)
    f = null_na_tokens(df)
    f = with_resolved_date(f, "Date", "_date", window=window)
    f = with_product_label(f, "Product", "_product")
    f = f.withColumns({
        "_id": strip_or_null("Order_ID"),
        "_region": canonical_region("Region"),
        "_qty": parse_quantity_text("Quantity"),
        "_price": parse_price_text("Price"),
    })
    f = settle(f, ["_date", "_product", "_id", "_region", "_qty", "_price"])
    reason = (
        F.when(F.col("_id").isNull(), "no_id")
        .when(F.col("_date").isNull(), "no_date")
        .when(F.col("_product").isNull(), "no_product")
        .when(F.col("_region").isNull(), "no_region")
        .when(F.col("_qty").isNull(), "no_quantity")
        .when(F.col("_price").isNull(), "no_price")
        .when((F.col("_qty") <= 0) | (F.col("_price") <= 0), "not_positive")
    )
    return f.withColumn("_reason", reason)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_reason").isNull())


def keep_first(df: DataFrame, key: str = "_id", order=POSITION) -> DataFrame:
    """The first row per key in file order.

    ``row_number() == 1`` lets Spark cut each key to one row on the map side before
    the shuffle, so a hot key does not pile up in one task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def cleaned_total() -> Column:
    """The total of a parsed row, from its unrounded price."""
    return round2(F.col("_qty").cast("double") * F.col("_price"))


def format_clean(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The cleaner's output columns: ISO date text, integer quantity, 2-place money."""
    return df.select(
        F.col("_id").alias("Order_ID"),
        F.date_format("_date", "yyyy-MM-dd").alias("Date"),
        F.col("_product").alias("Product"),
        F.col("_region").alias("Region"),
        F.col("_qty").cast("long").alias("Quantity"),
        round2("_price").alias("Price"),
        cleaned_total().alias("Total"),
        *extra,
    )


def clean_sales_frame(feed: DataFrame, window=DEFAULT_WINDOW, sort: bool = True) -> DataFrame:
    """One valid, typed row per order, in date then id order.

    Invalid rows are dropped before deduplication, so a valid later copy beats an
    invalid first one.
    """
    out = format_clean(keep_first(valid_rows(parse_feed(feed, window))))
    return out.orderBy("Date", "Order_ID") if sort else out

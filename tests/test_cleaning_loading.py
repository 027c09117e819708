"""The cleaner's and the loader's row semantics on small hand-made rows."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleslake.operators.cleaning import clean_sales_frame, require_columns
from saleslake.operators.validation import SALES_SCHEMA, batch_checks, parse_batch_rows

FEED_SCHEMA = ("Order_ID string, Date string, Product string, Region string, Quantity string, "
               "Price string, Total string, src_file string, src_line bigint")
BATCH_SCHEMA = ("batch_id bigint, arrived_at timestamp, Order_ID string, Date string, Product string, "
                "Region string, Quantity string, Price string, Total string")


def _feed(spark):
    rows = [
        ("A2", "25/11/13", "rce", "north", "two", "10", "20", "f1.csv", 1),
        ("A2", "25/11/13", "rce", "north", "2", "₦1,200.50", "1", "f1.csv", 2),
        ("A2", "25/11/14", "yam", "south", "1", "5", "5", "f1.csv", 3),
        ("A10", "2025-11-13", "palm", "WEST", "3", "1.004", None, "f1.csv", 4),
        (None, "2025-01-01", "yam", "East", "1", "5", "5", "f1.csv", 5),
        ("A3", "2025-01-01", "yam", "East", "1", "-5", "5", "f1.csv", 6),
        # an identical re-delivered line
        ("A3", "2025-01-01", "yam", "East", "1", "-5", "5", "f1.csv", 6),
        ("  B7\t", "N/A", "beans", "South", "1", "3", "3", "f2.csv", 1),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_clean_sales_cases(spark):
    got = [tuple(r) for r in clean_sales_frame(_feed(spark)).collect()]
    assert got == [
        ("A10", "2025-11-13", "Oil", "West", 3, 1.0, 3.01),
        ("A2", "2025-11-13", "Rice", "North", 2, 1200.5, 2401.0),
    ]


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match=r"\['Total'\]"):
        require_columns(_feed(spark).drop("Total"))


def _table(spark):
    rows = [("A", dt.date(2025, 1, 1), "Rice", "North", 1, Decimal("1.00"), Decimal("1.00")),
            ("B", dt.date(2025, 1, 2), "Yam", "South", 2, Decimal("2.00"), Decimal("4.00"))]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _batch(spark, batch_id, rows, at):
    arrived = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=at)
    return spark.createDataFrame([(batch_id, arrived, *r) for r in rows], BATCH_SCHEMA)


GOOD = [("B", "02/01/2025", "Yam", "South", "9", "9", "81"), ("C", "2025-03-04", "Oil", "East", "3", "1", "3")]


def _as_dict(df):
    return {r["order_id"]: (r["order_date"], r["quantity"], r["price"]) for r in df.collect()}


def test_null_region_and_na_tokens_in_feed(spark):
    feed = _feed(spark).withColumn("Region", F.when(F.col("Order_ID") == "A10", F.lit("N/A")).otherwise(F.col("Region")))
    got = [r["Order_ID"] for r in clean_sales_frame(feed).collect()]
    assert got == ["A2"]

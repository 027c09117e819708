"""Filling missing transaction fields that other fields or other lines of the export determine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.operators.transactions import POSITION, TXN_COLUMNS, formula_revenue
from saleslake.session import saved

REPAIRED = ("customer_full_name", "revenue", "transaction_id", "transaction_timestamp", "unit_price")


def only_value(column: str) -> Column:
    """The value a group states, if it states exactly one."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def fill_stated(rows: DataFrame, stated: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fill nulls of ``columns`` from ``stated``, which has one row per ``keys``.

    Only rows that lack a value and have all keys are joined; the others do not move, so rows
    without a key never pile up in one task.
    """
    lacking, keyed = F.lit(False), F.lit(True)
    for c in columns:
        lacking = lacking | F.col(c).isNull()
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    found = stated.select(*keys, *[F.col(c).alias(f"_stated_{c}") for c in columns])
    filled = (rows.filter(lacking & keyed).join(found, keys, "left")
              .withColumns({c: F.coalesce(c, f"_stated_{c}") for c in columns}))
    return rows.filter(~(lacking & keyed)).unionByName(filled.select(*rows.columns))


def new_id() -> Column:
    """An id made from the line's place in the feed: its own for every line, the same on every run."""
    return F.concat(F.lit("line-"), F.sha2(F.concat_ws(":", F.col("src_line").cast("string"), "src_file"), 256))


def repair_transactions_frame(clean: DataFrame) -> DataFrame:
    """The cleaned export with determined fields filled, and ``filled``, the names of those columns.

    In this order: a price that all lines of the product and currency share; revenue from its
    parts; the transaction id of other lines of the same order, product and day, else a new id;
    customer and time of other lines of the same transaction. Stated values never change, and
    lines that contradict each other fill nothing.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in REPAIRED]))
    day = F.to_date("transaction_timestamp")
    rows = saved(clean.select(*TXN_COLUMNS, *POSITION, missing.alias("_missing"), day.alias("_day")), "unrepaired")

    by_product = ["product_name", "currency_code"]
    rows_priced = fill_stated(rows, rows.groupBy(*by_product).agg(only_value("unit_price")), by_product, ["unit_price"])
    revenue = F.coalesce(F.col("revenue").cast("decimal(38,2)"), formula_revenue().cast("decimal(38,2)"))

    by_order = ["order_id", "product_name", "_day"]
    identified = fill_stated(rows_priced.withColumn("revenue", revenue),
                             rows.groupBy(*by_order).agg(only_value("transaction_id")), by_order, ["transaction_id"])
    identified = saved(identified.withColumn("transaction_id", F.coalesce("transaction_id", new_id())), "identified")

    of_transaction = ["customer_full_name", "transaction_timestamp"]
    stated = identified.groupBy("transaction_id").agg(*[only_value(c) for c in of_transaction])
    filled = F.array_compact(F.array(*[F.when(F.array_contains("_missing", c) & F.col(c).isNotNull(), c)
                                       for c in REPAIRED]))
    return (fill_stated(identified, stated, ["transaction_id"], of_transaction)
            .select(*TXN_COLUMNS, *POSITION, filled.alias("filled")))

"""Seeded sampling and fault injection for making messy test feeds from a clean table.

Every random choice is a hash of (seed, salt, row key), so results repeat whatever the
partitioning or file layout, and each defect has its own salt so defects are
independent of each other.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.hashing import unit_hash
from saleslake.operators.transactions import TXN_COLUMNS
from saleslake.sources.csv import read_text_csv, write_csv

log = logging.getLogger("saleslake")

# Defect rates of a large messy feed.
DEFAULT_RATES = {
    "transaction_id_null": 0.05,
    "customer_blank": 0.075,
    "timestamp_dayfirst": 0.05,
    "product_lower": 0.10,
    "product_upper": 0.09,
    "country_padded": 0.10,
    "revenue_na": 0.04,
    "revenue_free": 0.025,
    "price_unknown": 0.025,
}
# Upper bounds on defect rows in the small 200-row sample file.
SAMPLE_COUNTS = {
    "transaction_id_null": 10,
    "customer_blank": 15,
    "revenue_na": 8,
    "revenue_free": 5,
    "price_unknown": 5,
}
# The defects that hit each column.
COLUMN_DEFECTS = {
    "transaction_id": ("transaction_id_null",),
    "customer_full_name": ("customer_blank",),
    "transaction_timestamp": ("timestamp_dayfirst",),
    "product_name": ("product_lower", "product_upper"),
    "customer_country": ("country_padded",),
    "revenue": ("revenue_na", "revenue_free"),
    "unit_price": ("price_unknown",),
}
SAMPLE_RATES = {"timestamp_dayfirst": 0.05, "product_lower": 0.10, "product_upper": 0.09,
                "country_padded": 0.10}


def sample_rows(df: DataFrame, n: int = 200, seed: int = 42, key: str = "transaction_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly without replacement.

    Rows are ranked by a seeded hash of their key (ties by key); Spark keeps the ``n``
    smallest per partition and merges them, so no more than ``n`` rows per task move.
    """
    u = unit_hash(seed, "sample", key)
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")


def _apply(df: DataFrame, hit: dict, kept: tuple = ()) -> DataFrame:
    """Apply defects given boolean hit columns (computed on the typed source)."""
    pad = F.lit("  ")
    return df.select(
        F.when(~hit["transaction_id_null"], F.col("transaction_id")).alias("transaction_id"),
        F.when(hit["timestamp_dayfirst"], F.col("_ts_dayfirst"))
        .otherwise(F.col("transaction_timestamp")).alias("transaction_timestamp"),
        "order_id",
        F.when(hit["customer_blank"], F.lit("   ")).otherwise(F.col("customer_full_name")).alias("customer_full_name"),
        F.when(hit["country_padded"], F.concat(pad, F.col("customer_country"), pad))
        .otherwise(F.col("customer_country")).alias("customer_country"),
        F.when(hit["product_lower"], F.lower("product_name"))
        .when(hit["product_upper"], F.upper("product_name"))
        .otherwise(F.col("product_name")).alias("product_name"),
        "sales_channel", "payment_method", "currency_code",
        F.when(hit["price_unknown"], F.lit("?")).otherwise(F.col("unit_price")).alias("unit_price"),
        "quantity", "discount_amount", "tax_amount", "shipping_amount",
        F.when(hit["revenue_na"], F.lit("#N/A")).when(hit["revenue_free"], F.lit("FREE"))
        .otherwise(F.col("revenue")).alias("revenue"),
        *kept,
    )


def _hits_to_text(df: DataFrame, columns, hit: dict, traced: bool = False) -> DataFrame:
    """Render the source as text next to its defect flags, then apply the defects.

    If ``traced``, ``original`` has the source row and ``damaged`` the names of its columns that were hit.
    """
    kept = ("original", "damaged") if traced else ()
    if traced:
        hit_columns = [F.when(reduce(or_, [hit[d] for d in defects]), F.lit(c)) for c, defects in COLUMN_DEFECTS.items()]
        df = df.withColumns({"original": F.struct(*columns), "damaged": F.array_compact(F.array(*hit_columns))})
    flagged = df.select(*[F.col(c) for c in columns], *kept,
                        *[h.alias(f"_hit_{k}") for k, h in hit.items()],
                        F.date_format("transaction_timestamp", "dd/MM/yyyy").alias("_ts_dayfirst"))
    rendered = flagged.select(
        *[(F.date_format(c, "yyyy-MM-dd HH:mm:ss") if c == "transaction_timestamp"
           else F.col(c).cast("string")).alias(c) for c in TXN_COLUMNS],
        *[F.col(f"_hit_{k}") for k in hit], "_ts_dayfirst", *kept)
    return _apply(rendered, {k: F.col(f"_hit_{k}") for k in hit}, kept)


def inject_faults_frame(df: DataFrame, seed: int = 42, rates: dict | None = None,
                        key: str = "transaction_id", traced: bool = False) -> DataFrame:
    """Each defect hits each row independently at its rate (one salt per column).

    With ``traced``, every damaged row also carries its ``original`` and the names of its
    ``damaged`` columns.
    """
    r = {**DEFAULT_RATES, **(rates or {})}

    def u(salt):
        return unit_hash(seed, salt, key)

    hit = {
        "transaction_id_null": u("transaction_id") < r["transaction_id_null"],
        "customer_blank": u("customer_full_name") < r["customer_blank"],
        "timestamp_dayfirst": u("transaction_timestamp") < r["timestamp_dayfirst"],
        "product_lower": u("product_name") < r["product_lower"],
        "product_upper": u("product_name") < r["product_lower"] + r["product_upper"],
        "country_padded": u("customer_country") < r["country_padded"],
        "revenue_na": u("revenue") < r["revenue_na"],
        "revenue_free": u("revenue") < r["revenue_na"] + r["revenue_free"],
        "price_unknown": u("unit_price") < r["price_unknown"],
    }
    return _hits_to_text(df, df.columns, hit, traced)


def corrupt_sample_frame(df: DataFrame, n: int = 200, seed: int = 42, key: str = "transaction_id") -> DataFrame:
    """A seeded sample with the small file's defects: counted defects hit at most their
    bound of rows (the rows with the smallest hash per defect), rated ones hit by rate.
    """
    sample = sample_rows(df, n, seed, key)
    ranks = {}
    for name in SAMPLE_COUNTS:
        salt = f"sample-{name}"
        w = Window.orderBy(unit_hash(seed, salt, key), F.col(key))
        ranks[name] = F.row_number().over(w)
    ranked = sample.select("*", *[r.alias(f"_rank_{k}") for k, r in ranks.items()])
    hit = {
        "transaction_id_null": F.col("_rank_transaction_id_null") <= SAMPLE_COUNTS["transaction_id_null"],
        "customer_blank": F.col("_rank_customer_blank") <= SAMPLE_COUNTS["customer_blank"],
        "revenue_na": F.col("_rank_revenue_na") <= SAMPLE_COUNTS["revenue_na"],
        "revenue_free": F.col("_rank_revenue_free") <= SAMPLE_COUNTS["revenue_free"],
        "price_unknown": F.col("_rank_price_unknown") <= SAMPLE_COUNTS["price_unknown"],
        "timestamp_dayfirst": unit_hash(seed, "transaction_timestamp", key) < SAMPLE_RATES["timestamp_dayfirst"],
        "product_lower": unit_hash(seed, "product_name", key) < SAMPLE_RATES["product_lower"],
        "product_upper": (unit_hash(seed, "product_name", key)
                          < SAMPLE_RATES["product_lower"] + SAMPLE_RATES["product_upper"]),
        "country_padded": unit_hash(seed, "customer_country", key) < SAMPLE_RATES["country_padded"],
    }
    return _hits_to_text(ranked, df.columns, hit)


TEXT_SCHEMA = ", ".join(f"{c} string" for c in TXN_COLUMNS)


def run_corrupt_table(spark: SparkSession, source: DataFrame, output_path: str) -> DataFrame:
    """Write the corrupted sample as one headed CSV file and report its shape.

    The sample is bounded (200 rows), so a single output file is safe.
    """
    write_csv(corrupt_sample_frame(source), output_path, single_file=True)
    out = read_text_csv(spark, output_path, TEXT_SCHEMA)
    log.info("corrupted sample written to %s: %d rows x %d columns", output_path, out.count(), len(out.columns))
    return out


def run_inject_faults(spark: SparkSession, source: DataFrame, output_path: str,
                      rates: dict | None = None, seed: int = 42) -> DataFrame:
    """Write the whole corrupted table as headed CSV files (one per task)."""
    write_csv(inject_faults_frame(source, seed, rates), output_path)
    return read_text_csv(spark, output_path, TEXT_SCHEMA)

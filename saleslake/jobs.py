"""One function per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds the Parquet tables ``sales_feed``, ``txn_feed``, ``load_batches``,
``sales_data`` and ``revenue_source``. Jobs that write (cleaned files, stored-table
snapshots, databases) put their output in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import faults, sketches, upsert, validation
from saleslake.operators.cleaning import clean_sales_frame, format_clean, keep_first, parse_feed, valid_rows
from saleslake.operators.repair import repair_transactions_frame
from saleslake.operators.transactions import (REVENUE_SCHEMA, clean_transactions_frame, drop_repeated_lines,
                                              latest_versions, with_recovery)
from saleslake.plans import anomalies, audits, breakdowns, pipelines, purchases, reports
from saleslake.session import scratch_path, shared_root
from saleslake.sources.tables import StoredTable

AS_OF_INSTANT = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, tables_dir: str) -> StoredTable:
    """A fresh stored table that starts as the given ``sales_data``.

    Snapshots are bucketed by order id into as many buckets as the session's shuffle
    partitions, so later loads merge batches without shuffling the stored rows.
    """
    name = f"sales_data_{uuid.uuid4().hex[:10]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return StoredTable(spark, name, shared_root(spark) + "/tables", buckets=buckets).ensure(
        initial_location=f"{tables_dir.rstrip('/')}/sales_data.parquet")


# --- reports over the stored table -------------------------------------------------

def revenue_report(spark, tables_dir):
    return reports.revenue_report_frame(table(spark, tables_dir, "sales_data"))


def revenue_report_by_region(spark, tables_dir):
    return reports.revenue_report_frame(table(spark, tables_dir, "sales_data"), by=("region",))


def revenue_report_by_product(spark, tables_dir):
    return reports.revenue_report_frame(table(spark, tables_dir, "sales_data"), by=("product",))


def ytd_revenue(spark, tables_dir):
    return reports.ytd_frame(table(spark, tables_dir, "sales_data"))


def revenue_trend(spark, tables_dir):
    return reports.revenue_trend_frame(table(spark, tables_dir, "sales_data"))


def revenue_trend_daily(spark, tables_dir):
    return reports.revenue_trend_daily_frame(table(spark, tables_dir, "sales_data"))


def quarterly_seasonality(spark, tables_dir):
    return reports.quarterly_frame(table(spark, tables_dir, "sales_data"))


def revenue_cube(spark, tables_dir):
    return reports.revenue_cube_frame(table(spark, tables_dir, "sales_data"))


def revenue_anomalies(spark, tables_dir):
    return anomalies.revenue_anomalies_frame(table(spark, tables_dir, "sales_data"))


def revenue_growth_drivers(spark, tables_dir):
    return reports.growth_drivers_frame(table(spark, tables_dir, "sales_data"))


def revenue_by_region(spark, tables_dir):
    return breakdowns.revenue_by_region_frame(table(spark, tables_dir, "sales_data"))


def revenue_by_product(spark, tables_dir):
    return breakdowns.revenue_by_product_frame(table(spark, tables_dir, "sales_data"))


def approx_monthly_orders(spark, tables_dir):
    return sketches.approx_monthly_orders_frame(table(spark, tables_dir, "sales_data"))


def approx_order_value_quantiles(spark, tables_dir):
    return sketches.order_value_quantiles_frame(table(spark, tables_dir, "sales_data"))


# --- the clean transaction table -----------------------------------------------------

def transaction_growth(spark, tables_dir):
    return reports.transaction_growth_frame(table(spark, tables_dir, "revenue_source"))


def transaction_growth_by_currency(spark, tables_dir):
    return reports.transaction_growth_frame(table(spark, tables_dir, "revenue_source"), by=("currency_code",))


def revenue_components_by_currency(spark, tables_dir):
    return breakdowns.revenue_components_frame(table(spark, tables_dir, "revenue_source"))


def sample_n(spark, tables_dir):
    return faults.sample_rows(table(spark, tables_dir, "revenue_source"), n=200, seed=42)


def corrupt_table(spark, tables_dir):
    out = scratch_path(spark, "corrupt_table")
    return faults.run_corrupt_table(spark, table(spark, tables_dir, "revenue_source"), out)


def inject_faults(spark, tables_dir):
    out = scratch_path(spark, "inject_faults")
    return faults.run_inject_faults(spark, table(spark, tables_dir, "revenue_source"), out)


# --- the raw transaction export -------------------------------------------------------

AMOUNTS = ("currency_code", "unit_price", "quantity", "discount_amount", "tax_amount", "shipping_amount", "revenue")
PURCHASES = ("currency_code", "customer_full_name", "order_id", "revenue", "transaction_timestamp")


def clean_transactions(spark, tables_dir, columns=None):
    return clean_transactions_frame(table(spark, tables_dir, "txn_feed"), columns=columns)


def drop_repeated_rows(spark, tables_dir):
    return drop_repeated_lines(table(spark, tables_dir, "txn_feed"))


def latest_transactions(spark, tables_dir):
    return latest_versions(clean_transactions_frame(table(spark, tables_dir, "txn_feed"), repeats=True))


def load_transactions(spark, tables_dir):
    stored = StoredTable(spark, f"revenue_{uuid.uuid4().hex[:10]}", shared_root(spark) + "/tables",
                         schema=REVENUE_SCHEMA, key="transaction_id")
    stored.ensure(initial_location=f"{tables_dir.rstrip('/')}/revenue_source.parquet")
    return pipelines.run_load_transactions(stored, table(spark, tables_dir, "txn_feed"))


def repair_transactions(spark, tables_dir):
    return repair_transactions_frame(clean_transactions(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    return purchases.bought_together_frame(clean_transactions(spark, tables_dir, ("customer_full_name", "product_name")))


def purchase_recommendations(spark, tables_dir):
    return purchases.recommendations_frame(clean_transactions(spark, tables_dir, ("customer_full_name", "product_name")))


def revenue_recovery(spark, tables_dir):
    rows = with_recovery(clean_transactions(spark, tables_dir, AMOUNTS))
    return breakdowns.recovery_measures(rows, ("currency_code",))


def recovery_by_month(spark, tables_dir):
    rows = with_recovery(clean_transactions(spark, tables_dir, (*AMOUNTS, "transaction_timestamp")))
    rows = rows.withColumn("reporting_month", reports.month_of("transaction_timestamp"))
    return breakdowns.recovery_measures(rows, ("reporting_month", "currency_code"))


def recovered_revenue_growth(spark, tables_dir):
    rows = with_recovery(clean_transactions(spark, tables_dir, (*AMOUNTS, "transaction_timestamp")))
    rows = (rows.filter(F.col("transaction_timestamp").isNotNull())
            .withColumn("_amount", F.coalesce("revenue", "_recovered"))
            .filter(F.col("_amount").isNotNull()))
    return reports.transaction_growth_frame(rows, amount_col="_amount")


def revenue_formula_mismatches(spark, tables_dir):
    return audits.formula_mismatches_frame(clean_transactions(spark, tables_dir))


def column_quality_profile(spark, tables_dir):
    return audits.column_quality_profile_frame(table(spark, tables_dir, "txn_feed"))


def revenue_by_country(spark, tables_dir):
    return breakdowns.revenue_by_country_frame(clean_transactions(
        spark, tables_dir, ("currency_code", "customer_country", "order_id", "revenue")))


def revenue_by_catalog_product(spark, tables_dir):
    return breakdowns.revenue_by_catalog_product_frame(clean_transactions(
        spark, tables_dir, ("currency_code", "product_name", "quantity", "revenue")))


def customer_segments(spark, tables_dir):
    return breakdowns.customer_segments_frame(clean_transactions(spark, tables_dir, PURCHASES))


def customer_retention(spark, tables_dir):
    return breakdowns.customer_retention_frame(clean_transactions(
        spark, tables_dir, ("customer_full_name", "transaction_timestamp")))


def customer_reach(spark, tables_dir):
    return breakdowns.customer_reach_frame(clean_transactions(
        spark, tables_dir, ("customer_country", "customer_full_name", "order_id", "sales_channel",
                            "transaction_timestamp")))


def top_customers(spark, tables_dir):
    return breakdowns.top_customers_frame(customer_segments(spark, tables_dir))


def approx_customers_by_country(spark, tables_dir):
    return sketches.approx_customers_frame(clean_transactions(
        spark, tables_dir, ("customer_country", "customer_full_name")))


def approx_top_product_spellings(spark, tables_dir):
    return sketches.top_product_spellings_frame(table(spark, tables_dir, "txn_feed"))


# --- the raw sales feed ---------------------------------------------------------------

def clean_sales(spark, tables_dir):
    out = scratch_path(spark, "clean_sales")
    return pipelines.run_clean_sales(spark, table(spark, tables_dir, "sales_feed"), out).frame


def product_spelling_map(spark, tables_dir):
    return audits.product_spelling_map_frame(table(spark, tables_dir, "sales_feed"))


def region_spelling_map(spark, tables_dir):
    return audits.region_spelling_map_frame(table(spark, tables_dir, "sales_feed"))


def date_text_map(spark, tables_dir):
    return audits.date_text_map_frame(table(spark, tables_dir, "sales_feed"))


def amount_text_map(spark, tables_dir):
    return audits.amount_text_map_frame(table(spark, tables_dir, "sales_feed"))


def rejected_rows_by_reason(spark, tables_dir):
    return audits.rejected_rows_by_reason_frame(table(spark, tables_dir, "sales_feed"))


def duplicate_order_audit(spark, tables_dir):
    return audits.duplicate_order_audit_frame(table(spark, tables_dir, "sales_feed"))


def per_file_summary(spark, tables_dir):
    return audits.per_file_summary_frame(table(spark, tables_dir, "sales_feed"))


def late_rows_by_month(spark, tables_dir):
    kept = keep_first(valid_rows(parse_feed(table(spark, tables_dir, "sales_feed"))))
    return audits.late_rows_by_month_frame(format_clean(kept, extra=("src_file",)))


def monthly_revenue_bounds(spark, tables_dir):
    return reports.revenue_bounds_frame(keep_first(valid_rows(parse_feed(table(spark, tables_dir, "sales_feed")))))


def suspect_prices(spark, tables_dir, factor: float = anomalies.PRICE_FACTOR):
    kept = keep_first(valid_rows(parse_feed(table(spark, tables_dir, "sales_feed"))))
    return anomalies.suspect_prices_frame(kept, factor)


def reconcile_feed_to_table(spark, tables_dir):
    cleaned = clean_sales_frame(table(spark, tables_dir, "sales_feed"), sort=False)
    return audits.reconcile_frame(cleaned, table(spark, tables_dir, "sales_data"))


def feed_to_report(spark, tables_dir):
    stored = stored_table(spark, tables_dir)
    report = pipelines.run_clean_sales(spark, table(spark, tables_dir, "sales_feed"),
                                       scratch_path(spark, "feed_to_report_clean"))
    pipelines.upsert_cleaned(stored, report.frame)
    return reports.revenue_report_frame(stored.read())


def load_raw_backlog(spark, tables_dir):
    result, _ = pipelines.run_load_backlog(stored_table(spark, tables_dir), table(spark, tables_dir, "sales_feed"))
    return result


# --- batches and the keyed loader ---------------------------------------------------------

def dayfirst_date_map(spark, tables_dir):
    return audits.dayfirst_date_map_frame(table(spark, tables_dir, "load_batches"))


def check_constraints(spark, tables_dir):
    parsed = validation.parse_batch_rows(table(spark, tables_dir, "load_batches"))
    return validation.batch_checks(parsed, extra_keys=()).select(
        "batch_id", "valid_rows", "long_ids", "long_products", "long_regions", "quantity_overflow",
        "price_overflow", "total_overflow", "repeated_ids", "passes")


def split_invalid_rows(spark, tables_dir):
    out = scratch_path(spark, "split_invalid_rows")
    return validation.run_split_invalid(spark, table(spark, tables_dir, "load_batches"), out)


def load_sales(spark, tables_dir):
    stored = stored_table(spark, tables_dir)
    result, _ = pipelines.run_load_sales(stored, table(spark, tables_dir, "load_batches"))
    return result


def replace_load(spark, tables_dir):
    stored = stored_table(spark, tables_dir)
    _, _, result = pipelines.run_replace_load(stored, table(spark, tables_dir, "load_batches"))
    return result


def upsert_change_summary(spark, tables_dir):
    batches = table(spark, tables_dir, "load_batches")
    return upsert.change_summary(table(spark, tables_dir, "sales_data"), batches,
                                 upsert.prepare_batches(batches, save=True))


def order_version_history(spark, tables_dir):
    batches = table(spark, tables_dir, "load_batches")
    return upsert.version_history(table(spark, tables_dir, "sales_data"), batches,
                                  upsert.prepare_batches(batches, save=True))


def restated_months(spark, tables_dir, by: tuple[str, ...] = ()):
    before = table(spark, tables_dir, "sales_data")
    batches = table(spark, tables_dir, "load_batches")
    after = upsert.apply_batches(before, batches, upsert.prepare_batches(batches, save=True))
    return reports.restatement_frame(before, after, by)


def restated_months_by_region(spark, tables_dir):
    return restated_months(spark, tables_dir, by=("region",))


def sales_table_as_of(spark, tables_dir, instant: dt.datetime = AS_OF_INSTANT):
    batches = upsert.batches_before(table(spark, tables_dir, "load_batches"), instant)
    return upsert.apply_batches(table(spark, tables_dir, "sales_data"), batches,
                                upsert.prepare_batches(batches, save=True))


def database_table(spark, tables_dir, url: str | None = None):
    """A database table that starts as ``sales_data``; by default in an embedded in-memory database."""
    from saleslake.sources.jdbc import JdbcSalesTable

    target = JdbcSalesTable(spark, url or f"jdbc:derby:memory:saleslake_{uuid.uuid4().hex[:10]};create=true").ensure()
    target.seed(table(spark, tables_dir, "sales_data"))
    return target


def jdbc_upsert(spark, tables_dir, url: str | None = None):
    """load_sales against a database table."""
    target = database_table(spark, tables_dir, url)
    target.upsert_batches(table(spark, tables_dir, "load_batches"))
    return target.read()


def jdbc_replace_load(spark, tables_dir, url: str | None = None):
    """replace_load against a database table."""
    target = database_table(spark, tables_dir, url)
    target.replace_with(table(spark, tables_dir, "load_batches"))
    return target.read()


def unmatched_spelling_clusters(spark, tables_dir):
    return audits.unmatched_spelling_clusters_frame(spark, table(spark, tables_dir, "sales_feed"))


def revenue_forecast(spark, tables_dir):
    from saleslake.plans.models import revenue_forecast_frame

    return revenue_forecast_frame(table(spark, tables_dir, "sales_data"))


def customer_kmeans_segments(spark, tables_dir):
    from saleslake.plans.models import customer_kmeans_frame

    return customer_kmeans_frame(clean_transactions(spark, tables_dir, PURCHASES))


def product_text_classifier(spark, tables_dir):
    import logging

    from saleslake.plans.models import product_text_classifier_frame

    predictions, accuracy = product_text_classifier_frame(table(spark, tables_dir, "sales_feed"))
    logging.getLogger("saleslake").info("product text classifier held-out accuracy: %.4f", accuracy)
    return predictions


def revenue_by_channel(spark, tables_dir):
    return breakdowns.revenue_by_channel_frame(clean_transactions(
        spark, tables_dir, ("currency_code", "order_id", "payment_method", "revenue", "sales_channel")))

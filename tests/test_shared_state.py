"""Stored tables across sessions, re-delivered lines across stream runs, long chains, pruned cleaning."""

import os

from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators.clustering import component_labels
from saleslake.operators.transactions import clean_transactions_frame
from saleslake.session import scratch_path
from saleslake.sources.tables import StoredTable


def test_second_session_reads_loaded_rows(spark, tiny_dir):
    root = scratch_path(spark, "tables")
    first = StoredTable(spark, "shared_sales", root, buckets=2).ensure(f"{tiny_dir}/sales_data.parquet")
    first.replace(first.read().limit(5))
    again = StoredTable(spark.newSession(), "shared_sales", root, buckets=2).ensure(f"{tiny_dir}/sales_data.parquet")
    assert again.read().count() == 5


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = component_labels(edges).collect()
    assert len(labels) == 300 and {r["label"] for r in labels} == {0}


def test_pruned_cleaning_equals_full_cleaning(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        txn = jobs.table(spark, os.path.join(data_dir, folder), "txn_feed")
        columns = ("customer_country", "product_name", "quantity", "revenue", "transaction_timestamp")
        full = clean_transactions_frame(txn).select(*columns)
        pruned = clean_transactions_frame(txn, columns=columns)
        assert pruned.exceptAll(full).count() == 0 and full.exceptAll(pruned).count() == 0

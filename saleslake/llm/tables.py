"""Shared column expressions and table steps of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import saved

#: A saved table of at most this many short rows may be sent to every executor.
BROADCAST_ROWS = 500_000

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def numbered(df: DataFrame, order: list[str], key: str | None = None, value: str | None = None,
             name: str = "numbered") -> DataFrame:
    """Add ``pos``, each row's gapless position from 0 in ``order`` within ``key``, and
    ``upto``, the sum of ``value`` over the rows before it.

    The rows are split by ranges of the order, numbered inside each range, and shifted by
    the totals of the earlier ranges, so a key that holds most of the table is spread over
    many tasks. ``key`` must not be null. Rows equal in the whole order are numbered in an
    arbitrary way among themselves.
    """
    by = [key] if key else []
    amount = F.col(value) if value else F.lit(0).cast("long")
    ranges = saved(df.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), name)
    totals = ranges.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*by, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum0"))
    inside = Window.partitionBy(*by, "_part").orderBy(*order)
    before = F.coalesce(F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranges.withColumn("_row", F.row_number().over(inside) - 1).withColumn("_before", before)
            .join(starts, [*by, "_part"])
            .withColumn("pos", F.col("_row") + F.col("_n0")).withColumn("upto", F.col("_before") + F.col("_sum0"))
            .drop("_part", "_row", "_before", "_n0", "_sum0"))


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``doc_id``, null included, stands in the saved ``ids``; with
    ``left_anti`` the others."""
    own = unused(docs, "_id")
    return docs.join(joinable(ids.select(F.col("doc_id").alias(own))), docs["doc_id"].eqNullSafe(F.col(own)), how)


def joinable(rows: DataFrame) -> DataFrame:
    """Short saved ``rows`` to join large texts with: sent to every executor if their counted
    number allows it, so that the texts need not move; else joined by shuffling both sides."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its
source's target over the source's size; the copies expected so far are summed along the
source's documents, one random offset is added, and a copy is emitted for every integer the
sum crosses. Documents are taken in order of size, so long and short ones are drawn evenly
and the words taken stay within about one document of the target.

Nulls: a null source is a source of its own, after all others; a null or blank text has size
0 and follows the same draw. Repeated rows are drawn one by one. An empty table gives an
empty result. Other columns of the input are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.tables import joinable, numbered, read_table, unused, word_count
from saleslake.session import saved

#: Random offsets tried per source.
OFFSETS = 16
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5,
                   max_copies: float = 2.0) -> DataFrame:
    """``source, source_no, source_size, target`` from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn and divide ``share``
    times all words by weight. No target exceeds ``max_copies`` times its source; the excess
    goes to the others by weight. Sources fill up in order of size over weight, so one
    running sum finds the level at which the rest share what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (totals.withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("_weight", F.get(cycle, F.col("source_no") % len(weights)))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_copies))))
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_no")
    level = ((F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
              - F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumn("_level", level).withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
    rest = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_weight"), "source_no", "_level"))) \
        .over(Window.partitionBy())["_level"]
    return levels.withColumn("_rest", rest).select(
        "source", "source_no", "source_size",
        F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_rest") * F.col("_weight")).alias("target"))


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
           weights=WEIGHTS, share: float = 1.5, max_copies: float = 2.0, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, copies``: how often the mix takes each row."""
    sizes = saved(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, share, max_copies)
    rated = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
             .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                         .otherwise(F.lit(0.0))))
    rows = numbered(rated, ["size", "doc_id"], key="source_no", name="mix-order")

    def drawn(offset: Column) -> Column:
        crossed = [F.floor(upto * F.col("_rate") + offset) for upto in (F.col("pos"), F.col("pos") + 1)]
        return (crossed[1] - crossed[0]).cast("long")

    # a source's few longest rows can move its total far; of some random offsets, take the nearest to the target
    offsets = [F.pmod(F.xxhash64(F.lit(seed + k), "source_no"), F.lit(1 << 20)) / F.lit(float(1 << 20)) for k in range(OFFSETS)]
    totals = rows.groupBy("source_no", "target").agg(*[F.sum(drawn(o) * F.col("size")).alias(f"_{k}") for k, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("off"), F.lit(k).alias("k"), o.alias("offset"))
                                    for k, o in enumerate(offsets)]))
    chosen = saved(totals.select("source_no", nearest["offset"].alias("_offset")), "mix-offsets")
    return (rows.join(joinable(chosen), "source_no")
            .select("doc_id", "size", "source_size", "target", drawn(F.col("_offset")).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the draw takes it, or not at all.

    Rows that share an id, also a null one, are each taken as often as the most drawn of them.
    """
    own, times, number = (unused(docs, name) for name in ("_id", "_copies", "_number"))
    drawn = saved(copies(docs).filter("copies > 0").groupBy(F.col("doc_id").alias(own))
                  .agg(F.max("copies").alias(times)), "mix-copies")
    return (docs.join(joinable(drawn), docs["doc_id"].eqNullSafe(F.col(own)))
            .withColumn(number, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

"""Grouping similar spellings: an exact similarity join and connected components.

Two texts are linked when their Ratcliff/Obershelp ratio ``2M / (la + lb)`` reaches a
threshold in either order. ``M`` never exceeds the size of the multiset intersection of
their characters, so a link needs a character overlap of at least
``threshold / 2 * (la + lb)``. That bound drives an exact prefix filter: characters are
ranked rare-first, each text emits only the first characters of its ranked multiset
that any partner must share, and only texts sharing a prefix character become candidate
pairs. Candidates are then scored exactly. No pair is skipped that could reach the
threshold, and texts sharing nothing are never paired.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from saleslake.functions.labels import similarity
from saleslake.session import saved


@F.pandas_udf(DoubleType())
def _both_ways(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([max(similarity(x, y), similarity(y, x)) for x, y in zip(a, b)], dtype="float64")


def similar_pairs(forms: DataFrame, column: str = "form", threshold: float = 0.75) -> DataFrame:
    """All pairs (a < b) of distinct texts whose ratio reaches ``threshold`` in either order."""
    chars = forms.select(column, F.posexplode(F.split(F.col(column), "")).alias("_pos", "_ch")) \
        .filter(F.col("_ch") != "")
    # the k-th occurrence of a character is its own token, so tokens form a set
    occ = chars.withColumn("_k", F.row_number().over(Window.partitionBy(column, "_ch").orderBy("_pos")))
    tokens = occ.select(column, F.concat_ws("#", "_ch", F.col("_k").cast("string")).alias("_tok"))
    freq = tokens.groupBy("_tok").agg(F.count(F.lit(1)).alias("_df"))
    ranked = tokens.join(freq, "_tok").withColumn(
        "_rank", F.row_number().over(Window.partitionBy(column).orderBy("_df", "_tok")))
    lengths = forms.select(column, F.length(column).alias("_len"))
    bound = threshold / (2 - threshold)
    prefix_len = F.col("_len") - F.ceil(F.col("_len") * bound - 1e-9) + 1
    prefix = (ranked.join(lengths, column)
              .filter(F.col("_rank") <= prefix_len).select(column, "_tok", "_len"))
    left = prefix.select(F.col(column).alias("a"), "_tok", F.col("_len").alias("_la"))
    right = prefix.select(F.col(column).alias("b"), "_tok", F.col("_len").alias("_lb"))
    cand = (left.join(right, "_tok").filter(F.col("a") < F.col("b"))
            .filter(F.least("_la", "_lb") >= F.greatest("_la", "_lb") * bound)
            .select("a", "b").distinct())
    return cand.withColumn("_score", _both_ways("a", "b")).filter(F.col("_score") >= threshold).select("a", "b")


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         node: str = "form") -> DataFrame:
    """Label every node with the smallest node of its component, as ``cluster``."""
    labels = component_labels(edges.select("a", "b"))
    return (nodes.join(labels.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("label", node).alias("cluster")))


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable from every node of ``edges(a, b)`` but itself.

    Two steps alternate until the edges stay the same: every node ties its larger neighbours,
    then itself and its smaller ones, to the smallest of them. Paths shrink fast, so even long
    chains need few rounds, and no step gathers a node's neighbours in one place. Every round
    is saved in the session's shared folder, which keeps the plan short.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        edges = saved(edges, "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("_m"))
        edges = (edges.join(least, "a").filter("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
                 .unionByName(least.withColumnRenamed("_m", "b")).distinct())

"""Sharding a corpus into contiguous runs of groups with the smallest possible largest shard.

Rows with equal texts form a group that no shard boundary splits. Groups keep the order of
their smallest id. The smallest capacity at which greedy packing needs no more shards than
asked for is found by binary search, and the greedy cuts at that capacity are the shards.

The search runs on the driver over an index of running totals that never holds more than a
bounded number of group boundaries: it starts with evenly spaced ones, and whenever a cut
falls between two known boundaries, those between are fetched, again evenly spaced, until
the cut is exact. Rows are numbered and assigned in Spark.

Nulls: null texts form one group of their own and count no bytes; null ids sort first.
Repeated rows are rows of their own. With fewer groups than shards the last shards stay
empty; an empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tables import numbered, read_table
from saleslake.session import saved

ROW_BYTES = 8


class Boundaries:
    """Known boundaries between groups: positions and the size of all groups before each."""

    def __init__(self, groups: DataFrame, count: int, total: int, fan_out: int = 1024):
        self.groups, self.fan_out = groups, fan_out
        self.known = {0: 0, count: total}
        self.open([(0, count)])

    def open(self, gaps: list[tuple[int, int]]) -> None:
        """Fetch up to ``fan_out`` boundaries inside every gap."""
        wanted = F.lit(False)
        for low, high in gaps:
            step = max(1, -(-(high - low) // self.fan_out))
            wanted |= F.col("pos").between(low + 1, high - 1) & ((F.col("pos") - low) % step == 0)
        self.known.update((r["pos"], r["upto"]) for r in self.groups.filter(wanted).select("pos", "upto").collect())
        self.at = sorted(self.known)
        self.sums = [self.known[p] for p in self.at]

    def pack(self, capacity: int, shards: int) -> tuple[list[int], bool]:
        """Greedy cuts at this capacity, and whether all groups fit."""
        while True:
            cuts, gaps, start = [], [], 0
            while len(cuts) < shards and start < self.sums[-1]:
                i = bisect_right(self.sums, start + capacity) - 1
                if i + 1 < len(self.at) and self.at[i + 1] - self.at[i] > 1:
                    gaps.append((self.at[i], self.at[i + 1]))
                    if self.sums[i] == start:
                        break
                cuts.append(self.at[i])
                start = self.sums[i]
            if not gaps:
                return cuts, start == self.sums[-1]
            self.open(sorted(set(gaps)))


def smallest_capacity_cuts(groups: DataFrame, shards: int) -> list[int]:
    """End positions of the shards; ``groups`` has ``pos``, ``upto`` and ``group_size``."""
    count, total, largest = groups.agg(F.count(F.lit(1)), F.sum("group_size"), F.max("group_size")).first()
    if not count:
        return []
    known = Boundaries(groups, count, total)
    low = max(-(-total // shards), largest)
    high = -(-total // shards) + largest
    while low < high:
        middle = (low + high) // 2
        if known.pack(middle, shards)[1]:
            high = middle
        else:
            low = middle + 1
    return known.pack(low, shards)[0]


def shard_rows(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots run from 0 in each shard."""
    body = F.col(text)
    rows = saved(docs.select(
        F.col(key).alias("doc_id"),
        (F.coalesce(F.octet_length(body), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(body, F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.sha2(body, 256), F.lit("")).alias("_text_id")), "shard-rows")
    sizes = rows.groupBy("_text_id").agg(F.min("doc_id").alias("_first"), F.sum("size").alias("group_size"))
    groups = saved(numbered(sizes, ["_first", "_text_id"], value="group_size", name="shard-groups"), "shard-index")
    shard = F.lit(0)
    for end in smallest_capacity_cuts(groups, shards)[:-1]:
        shard += (F.col("pos") >= end).cast("int")
    placed = rows.join(groups.select("_text_id", F.col("pos").alias("_group"), shard.alias("shard")), "_text_id")
    slots = numbered(placed.drop("_text_id"), ["_group", "doc_id"], key="shard", name="shard-slots")
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("pos").alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there, by the law of near-equal bytes."""
    return shard_rows(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Near-duplicate documents: MinHash bands, odd sketches, then the full sets.

Two documents link if the intersection of their sets of two-word shingles is at least 80 % of
the union. Links are found without comparing all pairs:

1. Documents with equal sets are one node. A set is sampled by ``SAMPLES`` minimum hashes. Sets
   that agree in all samples of a band are candidates; two sets that are 80 % alike differ in
   every band with a probability of 3 in a million, more similar ones with less.
2. Each sample flips one bit of the set's odd sketch. Samples that two sets share cancel out in
   the XOR of their sketches, so its number of ones tells how many they do not share, and tells
   it best for similar sets.
3. The sets of one band value are read one after another and compared with hubs by their
   sketches. A set that is not almost equal to a hub becomes one itself. A set is tied to the hubs
   that it may be 60 % alike with, one of each group that ties connect already. By the triangle
   inequality of the Jaccard distance, ties then connect all linked sets. Only hubs are held in memory.
4. Tied sets form groups, in which full shingle sets confirm the links. Large groups are compared
   in blocks: first each block with itself and with ``GUIDES`` sets that all blocks of the group
   share, then what lies outside the group's largest component with all of the group.

Nulls and edges: a null or blank text has an empty set and links with nothing. A text of one word
has that word as its only shingle. Repeated rows link with each other. A null id never names a
component unless no other id is in it. An empty table gives an empty result. Other columns are
not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from saleslake.llm.batches import by_size
from saleslake.llm.tables import joinable, numbered, read_table
from saleslake.operators.clustering import component_labels
from saleslake.session import saved

#: Least share of the union, in percent, that two linked sets have in common.
PERCENT = 80
SAMPLES = 128
BANDS = 24
BAND_SAMPLES = 4
SKETCH_BITS = 256
#: Estimated similarity from which a set stands for another one, and below which no link is possible.
ALMOST_EQUAL, POSSIBLE = 0.95, 0.4
#: Sets of a group that are compared in one task at most, and those that all blocks share.
BLOCK = 2048
GUIDES = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
SET_COLUMNS = "set_id long, n_shingles long, bands array<long>, sketch binary"


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of the different runs of two words."""
    words = text.lower().split()  # of bytes, both only look at ASCII
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(scrambled(hashes[:-1] * MIX + hashes[1:]) if len(words) > 1 else hashes)


def set_number(hashes: np.ndarray) -> int:
    """The same number for equal sets."""
    return int((np.uint64(len(hashes)) + scrambled(hashes).sum(dtype=np.uint64)).view(np.int64))


def minimum_hashes(hashes: np.ndarray) -> np.ndarray:
    parts = [(hashes[i:i + 1024, None] * FACTORS).min(axis=0) for i in range(0, len(hashes), 1024)]
    return np.minimum.reduce(parts)


def band_values(samples: np.ndarray) -> np.ndarray:
    value = np.arange(BANDS, dtype=np.uint64)
    for row in samples[:BANDS * BAND_SAMPLES].reshape(BAND_SAMPLES, BANDS):
        value = scrambled(value * MIX + row)
    return value.view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    bit = scrambled(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def differing_bits(similarity: float) -> float:
    """How many bits are expected to differ between the sketches of two sets that are so similar."""
    unshared = 2 * SAMPLES * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - np.exp(-2 * unshared / SKETCH_BITS))


def sketch_rows(column: pa.Array) -> np.ndarray:
    """One row of 64-bit words per sketch."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), SKETCH_BITS // 64)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        rows = []
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            hashes = shingles(text or b"")
            if len(hashes):
                samples = minimum_hashes(hashes)
                rows.append((set_number(hashes), len(hashes), band_values(samples), odd_sketch(samples)))
            else:
                rows.append((0, 0, None, None))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows), kinds)],
                                         names=["doc_id", "set_id", "n_shingles", "bands", "sketch"])


class Hubs:
    """The sets of one band value that later ones are compared with."""

    def __init__(self) -> None:
        self.n, self.ids, self.sketches = 0, np.zeros(4, np.int64), np.zeros((4, SKETCH_BITS // 64), np.uint64)
        self.groups = np.zeros(4, np.int64)  # hubs that ties connect already have the same number

    def tie(self, set_id: int, sketch: np.ndarray) -> np.ndarray:
        """Of the hubs that the set may have a linked set in common with, the first of every group.

        The groups become one. The set becomes a hub of it unless it is almost equal to one.
        """
        differ = np.bitwise_count(self.sketches[:self.n] ^ sketch).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(differ <= differing_bits(POSSIBLE))
        groups, first = np.unique(self.groups[near], return_index=True)
        group = groups[0] if len(groups) else self.n
        if len(groups) > 1:
            self.groups[np.isin(self.groups[:self.n], groups).nonzero()] = group
        found = self.ids[near[first]]
        if not self.n or differ.min() > differing_bits(ALMOST_EQUAL):
            if self.n == len(self.ids):
                self.ids = np.concatenate([self.ids, self.ids])
                self.sketches = np.concatenate([self.sketches, self.sketches])
                self.groups = np.concatenate([self.groups, self.groups])
            self.ids[self.n], self.sketches[self.n], self.groups[self.n] = set_id, sketch, group
            self.n += 1
        return found


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of ``band``, pairs of a set and a hub, fewer than there are rows."""
    last, hubs = None, Hubs()
    for batch in batches:
        if not batch.num_rows:
            continue
        band, ids = batch.column("band").to_numpy(), batch.column("set_id").to_numpy()
        sketches = sketch_rows(batch.column("sketch"))
        start = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
        end = np.append(start[1:], len(band))
        # single sets have nothing to tie, unless their band value goes on in another batch
        wanted = (end - start > 1) | (start == 0) | (end == len(band))
        a, b = [], []
        for low, high in zip(start[wanted], end[wanted]):
            if band[low] != last:
                last, hubs = band[low], Hubs()
            for i in range(low, high):
                found = hubs.tie(ids[i], sketches[i])
                a.append(found)
                b.append(np.full(len(found), ids[i]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], names=["a", "b"])


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``set_id, group_id`` of those of ``sets(set_id, bands, sketch)`` that may link with another."""
    bands = sets.select(F.explode("bands").alias("band"), "set_id", "sketch")
    # in order of the sets, so that all bands tend to make the same ones hubs
    ties = bands.repartition("band").sortWithinPartitions("band", "set_id").mapInArrow(_ties, "a long, b long")
    labels = component_labels(ties)
    return labels.select(F.col("node").alias("set_id"), F.col("label").alias("group_id")).unionByName(
        labels.select(F.col("label").alias("set_id"), F.col("label").alias("group_id")).distinct())


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose text has the set that is looked for, with all its hashes."""
    for batch in by_size(batches, "text"):
        found = [shingles(text or b"") for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
        same = [set_number(s) == want for s, want in zip(found, batch.column("set_id").to_pylist())]
        rows = batch.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in found], pa.binary()))
        yield rows.filter(pa.array(same, pa.bool_()))


def confirmed_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` that connect all linked sets of ``rows``, or all of those ``asked`` with the rest."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    ids, asked = rows["set_id"].to_numpy(), rows["asked"].to_numpy()
    sketches, sizes = sketch_rows(pa.array(rows["sketch"], pa.binary())), np.array(list(map(len, sets)))
    label, links = np.arange(len(sets)), []
    for i in np.flatnonzero(asked):
        least = np.minimum(sizes, sizes[i])
        open_to = (label != label[i]) & (100 * least >= PERCENT * np.maximum(sizes, sizes[i]))
        near = np.flatnonzero(open_to)
        near = near[np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1, dtype=np.int64) <= differing_bits(POSSIBLE)]
        for j in near:
            if label[j] == label[i] or (asked[j] and j < i):
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= PERCENT * (len(both) - common):
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def set_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, label`` of the sets that link with another; ``docs(doc_id, text)`` has their texts."""
    placed = numbered(candidate_groups(sets).join(sets.select("set_id", "doc_id", "sketch"), "set_id"), ["set_id"],
                      key="group_id", name="sketch-groups").withColumn("block", F.floor(F.col("pos") / BLOCK))
    wanted = saved(placed.withColumnRenamed("doc_id", "_doc").drop("upto"), "sketch-blocks")
    texts = docs.join(joinable(wanted), F.col("doc_id").eqNullSafe(F.col("_doc"))).select(
        "set_id", "group_id", "pos", "block", "sketch", "text")
    full = saved(texts.mapInArrow(_full_sets, "set_id long, group_id long, pos long, block long, sketch binary, "
                                              "shingles binary"), "sketch-sets")

    def confirm(rows: DataFrame, *by: str) -> DataFrame:
        return rows.select("group_id", *by, "set_id", "sketch", "shingles", "asked").groupBy("group_id", *by).applyInPandas(
            confirmed_links, "a long, b long")

    blocks = wanted.groupBy("group_id").agg(F.max("block").alias("last"))
    guides = (full.filter((F.col("pos") < GUIDES)).join(blocks.filter("last > 0"), "group_id")
              .withColumn("block", F.explode(F.sequence(F.lit(1), "last"))).drop("last"))
    links = saved(confirm(full.unionByName(guides).withColumn("asked", F.lit(True)), "block"), "sketch-links")
    labels = component_labels(links)

    large = full.join(blocks.filter("last > 0"), "group_id").join(labels, F.col("set_id") == F.col("node"), "left")
    large = large.withColumn("label", F.coalesce("label", "set_id")).drop("node")
    main = (large.groupBy("group_id", "label").count().groupBy("group_id")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
    outside = large.join(main, "group_id").filter("label != main").drop("main")
    if outside.isEmpty():
        return labels
    asked = outside.select("*", F.col("block").alias("asked_block"), F.explode(F.sequence(F.lit(0), "last")).alias("other"))
    rest = large.join(outside.select("group_id", F.col("block").alias("asked_block")).distinct(), "group_id")
    rows = asked.withColumn("asked", F.lit(True)).unionByName(
        rest.withColumn("other", F.col("block")).withColumn("asked", F.lit(False)))
    return component_labels(links.unionByName(confirm(rows, "asked_block", "other")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable by links; the row that has it is kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", "text")
    rows = saved(slim.mapInArrow(_sampled, f"doc_id {kind}, {SET_COLUMNS}"), "sketches")
    filled = rows.filter("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                                        F.first("sketch").alias("sketch"))
    sets = saved(sets, "sketched-sets")
    named = (sets.select("set_id", "doc_id").join(set_links(slim, sets), F.col("set_id") == F.col("node"), "left")
             .select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label")))
    smallest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(smallest, "label").select("set_id", "component_id")
    found = filled.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id").drop("set_id").unionByName(
        rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

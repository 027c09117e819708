"""Importance resampling: draws the documents whose wording is closest to a target collection.

A text's features are its runs of one to three words, hashed into ``BUCKETS`` buckets. How much
more frequent a bucket is in the target than in the corpus, as a logarithm, is the bucket's gain;
a document's weight is the sum of its features' gains. Seeded Gumbel noise on top of the weight
makes taking the highest scores the same as drawing without replacement in proportion to the
weights' exponentials.

The gains are one array of fixed length, sent to every task, so a document is scored by looking
its buckets up. The lowest score that is drawn is found by a distributed quickselect: a few
random keys split the keys that are left, exact counts tell between which two the wanted one
lies, and only the drawn documents are sorted.

Nulls and edges: a null or blank text has no features, weight 0, and is never drawn. Rows that
share an id are scored by their own texts with the same noise. A null id counts as the smallest.
An empty table gives an empty result; an empty target makes all frequent buckets a loss. Other
columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.batches import by_size
from saleslake.llm.tables import numbered, read_table
from saleslake.session import saved

BUCKETS = 10_000
LONGEST_RUN = 3
#: Documents of fewer words are scored but never drawn.
LEAST_WORDS = 20
PERCENT_DRAWN = 5
SEED = 42
#: Keys that split the rest of the table in one round of the selection.
PIVOTS = 32
#: Words whose features are held at once.
WINDOW = 1 << 17
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def feature_buckets(words: list[bytes]) -> Iterator[np.ndarray]:
    """The bucket of every run of up to ``LONGEST_RUN`` words, repeats included."""
    for start in range(0, len(words), WINDOW):
        part = words[start:start + WINDOW + LONGEST_RUN - 1]
        spaced = [b" " + word for word in part]
        sums = list(map(crc32, part))
        for length in range(1, LONGEST_RUN + 1):
            yield np.array(sums[:WINDOW], np.int64) % BUCKETS
            sums = list(map(crc32, spaced[length:], sums))  # every run goes on by one word


def _texts_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    for batch in by_size(batches, "text"):
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        yield batch, [(text or b"").translate(WORD_BYTES).split() for text in texts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for _, texts in _texts_of_words(batches):
        found = [buckets for words in texts for buckets in feature_buckets(words)]
        if found:
            total += np.bincount(np.concatenate(found), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket."""
    counts = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of every bucket's smoothed share in the target over that in the corpus."""
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs(doc_id, text)``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts_of_words(batches):
            sums = [[(len(b), int(gains[b].sum())) for b in feature_buckets(words)] for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(words) for words in texts], pa.int64()),
                 *(pa.array([sum(s[i] for s in of_text) for of_text in sums], pa.int64()) for i in (0, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column) -> Column:
    """Thousandths of a Gumbel variate that depends on the id alone."""
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((drawn + 0.5) / F.lit(2.0 ** 32))) * -1000).cast("long")


def _key(rows: DataFrame, values: Row | None = None) -> Column:
    """All columns of a row, or of given values, as one key to compare by."""
    return F.struct(*[(F.col(f.name) if values is None else F.lit(values[f.name]).cast(f.dataType)).alias(f.name)
                      for f in rows.schema])


def kth_smallest(keys: DataFrame, k: int) -> Row:
    """The ``k``-th row, from 1, of ``keys`` in the order of its columns; ``k`` must not exceed its rows."""
    rest = keys
    while True:
        pivots = rest.orderBy(F.rand()).limit(PIVOTS).distinct().collect()
        counts = rest.agg(*[F.count_if(test) for p in pivots
                            for test in (_key(keys) < _key(keys, p), _key(keys) == _key(keys, p))]).first()
        split = sorted(zip(counts[0::2], counts[1::2], pivots), key=lambda x: x[0])
        for less, equal, pivot in split:
            if less < k <= less + equal:
                return pivot
        below = [x for x in split if x[0] + x[1] < k]
        above = [x for x in split if x[0] >= k]
        if above:
            rest = rest.filter(_key(keys) < _key(keys, above[0][2]))
        if below:
            less, equal, pivot = below[-1]
            rest = rest.filter(_key(keys) > _key(keys, pivot))
            k -= less + equal


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs(doc_id, text)``.

    ``percent`` of the documents of ``LEAST_WORDS`` words or more are drawn; the others' rank is null.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(weighed(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id")))
                   .withColumn("falling", -F.col("score")), "resampling-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    keys = scored.filter(F.col("n_words") >= LEAST_WORDS).select("falling", "doc_id")
    drawn = percent * keys.count() // 100
    if not drawn:
        return scored.select(*columns, none)
    wins = (F.col("n_words") >= LEAST_WORDS) & (_key(keys) <= _key(keys, kth_smallest(keys, drawn)))
    ranked = numbered(scored.filter(wins), ["falling", "doc_id"], name="resampling-drawn")
    # rows that equal the last one drawn in score and id may be more than are wanted
    rank = F.when(F.col("pos") < drawn, F.col("pos") + 1).cast("long").alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.filter(~wins).select(*columns, none))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble the benchmark's texts most, drawn from all documents."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

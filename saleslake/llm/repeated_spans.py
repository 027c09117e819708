"""Removing repeated byte strings from a corpus, keeping the first occurrence of each.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
with a smaller id, or earlier in the same one. That is what a longest-previous-factor array
over all texts says; here it is built piece by piece, so that no suffix array of the whole
corpus is needed:

1. Every window of ``LENGTH`` bytes is filed under the smallest hash among its ``GRAM``-byte
   strings. Equal windows have equal hashes, and neighbouring windows mostly share one, so a
   run of windows becomes one short row with a hash of its whole text.
2. Runs that are equal as a whole are settled by their hashes: all but the first go.
3. What is left is compared only where different runs share a hash, or where a run repeats
   itself. The windows there are put in suffix order, with equal ones in corpus order. The
   previous smaller position of a window is then its neighbour, and a common prefix of the
   full length marks the window as a later copy.

Ids are whole numbers. Rows that share an id are told apart by their texts, and equal rows
count as one document and lose the same bytes. A null id comes before all others. A null text
is empty and loses nothing. An empty table gives an empty result. Other columns are not
looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.batches import by_size, text_bytes
from saleslake.llm.tables import read_table
from saleslake.session import saved

LENGTH = 100
GRAM = 20
REACH = LENGTH - GRAM + 1
#: Bytes hashed at once, and the most windows that one run holds.
SECTION = 1 << 20
LONGEST_RUN = 4096
#: Windows put in suffix order at once, unless one hash has more.
WINDOWS_AT_ONCE = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)
RUN = "doc long, copy long, start int, windows int, key long, text_hash long, repeats_itself boolean"


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of every ``size``-byte string of ``data``."""
    def mixed(a, b):
        a = (a ^ (b >> np.uint64(17))) * MIX + b
        return a ^ (a >> np.uint64(29))

    power, length = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    total, done = None, 0
    count = len(data) - size + 1
    while True:
        if size & length:
            part = power[done:done + count]
            total, done = (part if total is None else mixed(total, part)), done + length
        if done == size:
            return mixed(total, total >> np.uint64(31))
        power, length = mixed(power[:-length], power[length:]), length * 2


def sliding(best, values: np.ndarray, size: int) -> np.ndarray:
    """``best``, np.minimum or np.maximum, of every ``size`` values in a row."""
    length, count = 1, len(values) - size + 1
    while 2 * length <= size:
        values, length = best(values[:-length], values[length:]), 2 * length
    return best(values[:count], values[size - length:size - length + count])


def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest hash: first window, windows, hash, text hash, and
    whether the hash occurs twice in a run. ``starts`` says where texts begin, end last."""
    grams = gram_hashes(data)
    least = sliding(np.minimum, grams, REACH)
    whole = np.zeros(len(least) + 1, np.int8)  # windows that do not cross into the next text
    long = np.diff(starts) >= LENGTH
    np.add.at(whole, starts[:-1][long], 1)
    np.add.at(whole, starts[1:][long] - LENGTH + 1, -1)
    whole = np.cumsum(whole[:-1], dtype=np.int8).astype(bool)
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])])
    new[starts[:-1][starts[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(new)))
    first, size = first[whole[first]], size[whole[first]]
    parts = -(-size // LONGEST_RUN)
    if parts.size and parts.max() > 1:
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        left = np.repeat(size, parts) - inner * LONGEST_RUN
        first, size = np.repeat(first, parts) + inner * LONGEST_RUN, np.minimum(left, LONGEST_RUN)
    # a hash that is smallest somewhere and stands again before its run of windows ends
    padded = np.concatenate([np.zeros(REACH - 1, np.uint64), least, np.zeros(REACH - 1, np.uint64)])
    chosen = np.flatnonzero(grams == sliding(np.maximum, padded, REACH))
    twin = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= REACH)
    marks = np.zeros(len(first) + 1, np.int64)
    if len(first):
        low = np.searchsorted(first, np.maximum(0, chosen[1:][twin] - REACH + 1), side="right") - 1
        high = np.searchsorted(first, chosen[:-1][twin], side="right")
        np.add.at(marks, np.maximum(low, 0), 1)
        np.add.at(marks, high, -1)
    # hash of a run's text: its gram hashes weighted by place, counted from its first
    place = np.cumprod(np.full(len(grams), MIX, np.uint64))
    back = np.cumprod(np.full(len(grams), np.uint64(pow(int(MIX), -1, 1 << 64)), np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * place, dtype=np.uint64)])
    text = (sums[first + size + REACH - 1] - sums[first]) * back[first] + size.astype(np.uint64)
    return first, size, least[first], text ^ (text >> np.uint64(32)), np.cumsum(marks[:-1]) > 0


def sections(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, text starts, rows and offsets of parts of the batch's texts, about ``SECTION`` at
    once. Parts of one text overlap so that every window is in exactly one."""
    data, starts = text_bytes(batch, "text")
    parts, total = [], 0
    for row, (low, high) in enumerate(zip(starts[:-1], starts[1:])):
        for at in range(low, high - LENGTH + 1, SECTION):
            part = data[at:min(high, at + SECTION + LENGTH - 1)]
            parts.append((part, row, at - low))
            total += len(part)
            if total >= SECTION:
                yield _joined(parts)
                parts, total = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts):
    lengths = [len(p) for p, _, _ in parts]
    return (np.concatenate([p for p, _, _ in parts]), np.concatenate([[0], np.cumsum(lengths)]),
            np.array([r for _, r, _ in parts]), np.array([o for _, _, o in parts]))


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``RUN``. Runs that repeat one in the same section are settled at once: their
    ``text_hash`` is null."""
    for batch in by_size(batches, "text"):
        ids = batch.column("doc").to_numpy(zero_copy_only=False), batch.column("copy").to_numpy(zero_copy_only=False)
        for data, starts, rows, offsets in sections(batch):
            first, size, key, text, again = runs(data, starts)
            part = np.searchsorted(starts, first, side="right") - 1
            doc, copy = (x[rows[part]] for x in ids)
            start = first - starts[part] + offsets[part]
            order = np.lexsort((start, copy, doc, text))
            known = np.zeros(len(order), bool)
            same = text[order][1:] == text[order][:-1]
            # equal rows are one document: the same place in a copy of the row is not earlier
            lead = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
            head = order[lead]
            known[order] = (doc[head] != doc[order]) | (copy[head] != copy[order]) | (start[head] != start[order])
            yield pa.RecordBatch.from_arrays([
                pa.array(doc), pa.array(copy), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                pa.array(np.where(known, doc * 1_000_003 + start, key.view(np.int64))),
                pa.array(text.view(np.int64), mask=known), pa.array(again)],
                names=["doc", "copy", "start", "windows", "key", "text_hash", "repeats_itself"])


def later_copies(texts: list[bytes]) -> np.ndarray:
    """For every window of the texts, given in corpus order, whether an equal one precedes it."""
    windows = np.concatenate([sliding_window_view(np.frombuffer(t, np.uint8), LENGTH) for t in texts])
    windows = np.ascontiguousarray(windows).view(f"S{LENGTH}").ravel()
    order = np.argsort(windows, kind="stable")
    later = np.zeros(len(windows), bool)
    later[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    return later


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of bytes to remove, from runs with their texts, sorted by hash and corpus order."""
    held: list[tuple] = []
    windows, last = 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if windows >= WINDOWS_AT_ONCE and row[0] != last:
                yield _ranges(held)
                held, windows = [], 0
            held.append(row)
            last = row[0]
            windows += len(row[4]) - LENGTH + 1
    if held:
        yield _ranges(held)


def _ranges(held: list[tuple]) -> pa.RecordBatch:
    # equal rows of the corpus are one document, each of its runs is compared once
    rows = list({row[:4]: row for row in held}.values())
    later = later_copies([text for *_, text in rows])
    sizes = np.array([len(text) - LENGTH + 1 for *_, text in rows])
    ends = np.cumsum(sizes)
    change = later.copy()
    change[1:] &= ~later[:-1]
    begins = np.unique(np.concatenate([np.flatnonzero(change), (ends - sizes)[later[ends - sizes]]]))
    stops = np.flatnonzero(later & ~np.append(later[1:], False))
    stops = np.unique(np.concatenate([stops, (ends - 1)[later[ends - 1]]]))
    run = np.searchsorted(ends, begins, side="right")
    at = np.array([row[3] for row in rows]) - (ends - sizes)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[r][1] for r in run], pa.int64()), pa.array([rows[r][2] for r in run], pa.int64()),
        pa.array((begins + at[run]).astype(np.int32)), pa.array((stops + at[run] + LENGTH).astype(np.int32))],
        names=["doc", "copy", "start", "end"])


def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every run that must be compared."""
    for batch in by_size(batches, "text"):
        out = []
        for doc, copy, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "copy", "text", "runs"))):
            text = text.encode()
            out += [(r["key"], doc, copy, r["start"], text[r["start"]:r["start"] + r["windows"] + LENGTH - 1])
                    for r in wanted]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(
            (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
            names=["key", "doc", "copy", "start", "text"])


def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The remaining bytes of every document, as figures and a checksum."""
    for batch in by_size(batches, "text"):
        out = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            text, rest, at, spans = (text or "").encode(), hashlib.sha256(), 0, 0
            removed = 0
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if start > at or not spans:
                    rest.update(text[at:start])
                    spans += 1
                    at = start
                removed += max(0, end - at)
                at = max(at, end)
            rest.update(text[at:])
            out.append((len(text), removed, spans, rest.hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[k] for r in out], kind) for k, kind in
                                          enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc, copy, start, end``: bytes of ``docs(doc, copy, text)`` to remove; ranges may overlap."""
    found = docs.filter(F.octet_length("text") >= LENGTH).mapInArrow(find_runs, RUN)
    head = F.first(F.struct("doc", "copy", "start")).over(
        Window.partitionBy("key", "text_hash").orderBy("doc", "copy", "start"))
    of_key = Window.partitionBy("key")
    judged = (found.withColumn("_varied", F.min("text_hash").over(of_key) != F.max("text_hash").over(of_key))
              .withColumn("later", F.col("text_hash").isNull() | (head != F.struct("doc", "copy", "start"))))
    settled = saved(judged.filter("later or _varied or repeats_itself")
                    .select("doc", "copy", "start", "windows", "key", "later"), "repeated-runs")
    wanted = (settled.filter("not later").groupBy("doc", "copy")
              .agg(F.collect_set(F.struct("key", "start", "windows")).alias("runs")))
    texts = docs.join(wanted, ["doc", "copy"]).mapInArrow(
        cut_runs, "key long, doc long, copy long, start int, text binary")
    compared = (texts.repartition("key").sortWithinPartitions("key", "doc", "copy", "start")
                .mapInArrow(compare_runs, "doc long, copy long, start int, end int"))
    return settled.filter("later").select(
        "doc", "copy", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end")).unionByName(compared)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs(doc_id, text)``."""
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"),
                        F.xxhash64("text").alias("copy"), "text")
    ranges = repeated_ranges(keyed.drop("doc_id")).groupBy("doc", "copy").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(ranges, ["doc", "copy"], "left").select("doc_id", "text", "ranges").mapInArrow(
        keep_first, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier text already has."""
    return without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

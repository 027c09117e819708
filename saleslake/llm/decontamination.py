"""Benchmark decontamination: finding test items inside training documents despite edits.

Texts are compared as sequences of lower-cased words; in scripts written without spaces, such
as Chinese, Japanese or Thai, every character counts as a word. An item of ``n`` words may differ from
a passage by up to ``n // 6`` inserted, deleted or replaced words. Cut into one piece more
than that, any such passage holds at least one piece unchanged, so exact hits of the pieces
find every candidate; Myers' bit-parallel edit distance over words then decides.

Nulls and edges: null or empty texts match nothing. Short items are found exactly, down to a
single word; ``min_item_words`` leaves them out where they are too general to mark a document,
as :func:`uncontaminated` does when it removes documents. Repeated items and documents
each report their own rows. An empty table on either side gives an empty result. Other
columns are not looked at.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.batches import by_size, texts
from saleslake.llm.tables import read_table, with_ids
from saleslake.session import saved

#: Items of fewer words are too general to remove a document for.
TELLING_WORDS = 5
WORDS_PER_EDIT = 6
#: Items sent to the tasks at once; a larger benchmark takes more passes over the documents.
ITEMS_PER_PASS = 20_000
WORDS = re.compile(r"\w+")
#: Thai, Lao, Burmese, Khmer, kana, Bopomofo and Han characters.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af]")
LEAK = "item_id long, first_word long, last_word long, edits long, item_words long"


def words_of(text: str) -> list[str]:
    """The lower-cased words of ``text``."""
    text = text.lower()
    return WORDS.findall(text if text.isascii() else SPACELESS.sub(r" \g<0> ", text))


def pieces(words: list[str], edits: int) -> list[tuple[int, list[str]]]:
    """``words`` cut into ``edits + 1`` runs of nearly equal length, each with its start."""
    cuts = [len(words) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest edits between ``item`` and any run of ``text``, and the index of its last word.

    Bit ``i`` of the vertical masks says whether the distance grows or falls from row ``i`` to
    ``i + 1`` of the current column; a match may begin anywhere, so the top row stays 0.
    """
    at: dict[str, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (edits, -1)
    for j, word in enumerate(text):
        same = at.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        grows, falls = down | (~(diagonal | up) & full), up & diagonal
        edits += bool(grows & top) - bool(falls & top)
        grows, falls = grows << 1 & full, falls << 1 & full
        up, down = falls | (~(diagonal | grows) & full), grows & diagonal
        if edits < best[0]:
            best = (edits, j)
    return best


def item_matches(items: list[tuple[int, list[str]]], schema: pa.Schema):
    """A function over Arrow batches that reports where the items occur."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(items):
            for start, piece in pieces(words, len(words) // WORDS_PER_EDIT):
                seeds.setdefault(f" {' '.join(piece)} ", []).append((k, start))
        if not seeds:
            return
        finder = ahocorasick.Automaton()
        for seed, places in seeds.items():
            finder.add_word(seed, (seed, places))
        finder.make_automaton()
        for batch in by_size(batches, "text"):
            found = []
            for key, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                words = words_of(text)
                line = f" {' '.join(words)} "
                spaces = list(accumulate((len(word) + 1 for word in words), initial=0))
                places = {(k, bisect_left(spaces, end + 1 - len(seed)) - start)
                          for end, (seed, hits) in finder.iter(line) for k, start in hits}
                found += [(key, *leak) for leak in verified(items, words, places)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema=schema)
    return search


def verified(items, words: list[str], places: set[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Of candidate places ``(item, first word)``, those within the item's edits, once each."""
    leaks = {}
    for k, at in places:
        item_id, item = items[k]
        edits = len(item) // WORDS_PER_EDIT
        low = max(0, at - edits)
        distance, end = best_match(item, words[low:at + len(item) + edits])
        if distance <= edits:
            last = low + end
            # the same match read backwards ends where it begins
            back, length = best_match(item[::-1], words[max(0, last + 1 - len(item) - distance):last + 1][::-1])
            leaks[k, last] = (item_id, last - length, last, distance, len(item))
    return sorted(leaks.values(), key=lambda leak: leak[1:])


def leaks(docs: DataFrame, benchmark: DataFrame, min_item_words: int = 1) -> DataFrame:
    """``doc_id`` and every place where a benchmark item stands in the document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    """
    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    empty = slim.sparkSession.createDataFrame([], f"doc_id {kind}, {LEAK}")
    schema = empty.toArrow().schema
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = empty
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        words = [(r["item_id"], words_of(r["text"])) for r in part.collect()]
        words = [x for x in words if len(x[1]) >= max(1, min_item_words)]
        found = found.unionByName(slim.mapInArrow(item_matches(words, schema), empty.schema))
    return found


def uncontaminated(docs: DataFrame, benchmark: DataFrame, min_item_words: int = TELLING_WORDS) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark item of at least ``min_item_words`` words."""
    leaked = leaks(docs, benchmark, min_item_words).select("doc_id").distinct()
    return with_ids(docs, saved(leaked, "leaked-ids"), "left_anti")


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, edits allowed."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

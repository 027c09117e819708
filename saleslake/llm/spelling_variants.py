"""Spelling variants: the words that differ from a more frequent one by a single character.

Words are near if one inserted, deleted or replaced character turns one into the other. All near
pairs are found with pivotal grams:

1. A word's pairs of neighbouring characters are ordered from rare to frequent. Its gram prefix
   is the first three. Two pairs of it that do not overlap are its pivots, chosen by dynamic
   programming so that they are the rarest such two.
2. One edit leaves one of two disjoint pivots whole. Of two near words, the pivot of the one whose
   prefix ends at the rarer gram stands in the prefix of the other. The edit lies on one side of
   it, so that the other side and half of this one stay whole, too. A pivot with these parts is
   looked up among the same parts at prefix grams, in words of a fitting length.
3. The edit distance of the candidates decides.

Hot groups: occurrences are counted inside tasks before they move, and the lookup is a plain
equi-join, so that the session's skew handling can split a part that very many words share.

Nulls and edges: a null text has no words. A null id names its text's occurrences ``:<word>``.
Repeated rows count again. An empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.batches import by_size, texts
from saleslake.llm.tables import read_table
from saleslake.session import saved

#: A word is a run of Latin letters, those of Western European languages included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: One occurrence in so many loses a character, which plants variants of known origin.
DAMAGED = 97
#: A word is a variant of a near one that is at least this many times as frequent.
TIMES = 2
EDITS = 1
GRAM = 2
#: Different words that a task counts before it passes the counts on.
COUNTED = 1 << 20


def occurrences(doc_id: object, text: str) -> Iterator[tuple[str, int]]:
    """The words of a text and how often each occurs, after the damage."""
    for run, n in Counter(WORD.findall(text)).items():
        run = run.lower() if run.isascii() else run.translate(LOWER)
        drawn = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
        if drawn % DAMAGED == 0:
            at = drawn % len(run)
            run = run[:at] + run[at + 1:]
        if len(run) >= LEAST_LENGTH:
            yield run, n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    counts: Counter[str] = Counter()
    for batch in by_size(batches, "text"):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
            for word, n in occurrences(doc_id, text):
                counts[word] += n
        if len(counts) > COUNTED:
            yield flushed()
            counts.clear()
    yield flushed()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n`` of all words of ``docs(doc_id, text)`` that are long and frequent enough."""
    counts = docs.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def gram_prefix(word: str, rank: dict[str, int]) -> list[int]:
    """Where the word's rarest grams start: those that ``EDITS`` edits cannot all destroy, and
    any further places of the last one."""
    places = sorted(range(len(word) - GRAM + 1), key=lambda i: rank[word[i:i + GRAM]])
    last = rank[word[places[GRAM * EDITS]:][:GRAM]]
    return [i for i in places if rank[word[i:i + GRAM]] <= last]


def pivots(word: str, prefix: list[int], rank: dict[str, int]) -> list[int]:
    """Of the prefix, the ``EDITS + 1`` grams that do not overlap and have the least sum of ranks."""
    # best[k]: the cheapest choice of k grams among those that end before the current one
    chosen: list[tuple[int, list[int]] | None] = [(0, [])] + [None] * (EDITS + 1)
    ended: list[tuple[int, list]] = []
    for place in sorted(prefix):
        while ended and ended[0][0] <= place:
            for k, choice in enumerate(ended.pop(0)[1]):
                if choice and (chosen[k] is None or choice < chosen[k]):
                    chosen[k] = choice
        cost = rank[word[place:place + GRAM]]
        ended.append((place + GRAM, [None, *((c[0] + cost, [*c[1], place]) if c else None for c in chosen[:-1])]))
    return min(c[-1] for c in [chosen, *(choices for _, choices in ended)] if c[-1])[1]


def whole_parts(word: str, place: int, length: int) -> Iterator[str]:
    """What an edit outside the gram at ``place`` can leave whole in a word that it makes ``length`` long.

    An edit behind the gram keeps all before it, and either what follows next or the word's end;
    an edit before the gram likewise. Both words name the same parts.
    """
    end = place + GRAM
    behind = max(0, length - end - EDITS)
    yield "<" + word[:end + behind // 2]
    if behind > 1:
        yield "<" + word[:end] + "|" + word[len(word) - behind + behind // 2:]
    before = place + length - len(word) - EDITS
    if before >= -EDITS:
        before = max(0, before)
        yield word[place - before // 2:] + ">"
        if before > 1:
            yield word[:before - before // 2] + "|" + word[place:] + ">"


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, b``: every two of ``words(word)`` that differ by one edit, in both orders."""
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - GRAM + 1),
                                               lambda i: F.substring("word", i, F.lit(GRAM)))).alias("gram"))
    # at most one entry for every two letters of the alphabet
    order = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    rank = {row["gram"]: i for i, row in enumerate(order)}

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                prefix = gram_prefix(word, rank)
                rows += [(word, part, len(word), False) for place in prefix
                         for part in whole_parts(word, place, len(word))]
                rows += [(word, part, length, True) for length in range(len(word) - EDITS, len(word) + EDITS + 1)
                         for place in pivots(word, prefix, rank) for part in whole_parts(word, place, length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                 schema=pa.schema([("word", pa.string()), ("part", pa.string()),
                                                                   ("length", pa.int64()), ("pivot", pa.bool_())]))

    found = saved(words.select("word").mapInArrow(parts, "word string, part string, length long, pivot boolean"),
                  "spelling-parts")
    probes = found.filter("pivot").select(F.col("word").alias("a"), "part", "length")
    index = found.filter("not pivot").select(F.col("word").alias("b"), "part", "length")
    pairs = (probes.join(index, ["part", "length"])
             .filter((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", EDITS) == EDITS))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word reached from ``word`` by following ``form``.

    Every round doubles the steps taken. A form is at least twice as frequent as its word, so
    chains are short and never closed.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        roots = saved(roots, "spelling-roots")
        further = roots.filter("word != root").select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = roots.join(further, "root", "left")
        if steps.filter("_next is not null").isEmpty():
            return forms.join(roots, "word")
        roots = steps.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``docs(doc_id, text)``.

    ``form`` is the most frequent near word if it is ``TIMES`` as frequent as the word, ``root``
    the end of the chain of forms, ``n_near`` the number of near words.
    """
    words = saved(vocabulary(docs), "spelling-words")
    other = words.select(F.col("word").alias("b"), F.col("n").alias("_n"))
    near = near_pairs(words).join(other, "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("_n")).alias("_n"), "b")).alias("_best"))
    frequent = -F.col("_best._n") >= TIMES * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("_best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("_best._n")).alias("form_n"))
    return with_roots(saved(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))

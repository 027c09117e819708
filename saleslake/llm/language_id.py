"""Language identification with unigram piece models summed over all segmentations.

A public tokenizer's vocabulary, fixed and never trained, gives the pieces; labelled texts
give every language its own piece probabilities. A word's probability in a language is the
sum over all ways to cut it into pieces, which a forward pass over its characters computes.
A text gets the language under which its words are most probable together.

Only letters count: words are lower-cased runs of letters with the marks that belong to them,
such as vowel signs, and a run of any length is one word. Nulls: a null text or one without letters is ``und`` with score 0. Rows without a
language are not learned from. If nothing can be learned, every text is ``und``. Repeated
rows are predicted alike. An empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.batches import by_size, texts
from saleslake.llm.tables import read_table

#: At most about this many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 3000
VOCABULARY_FILE = "piece_bpe_32k.model"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
ASCII_LETTERS = re.compile("[a-z]+")
#: Longer words are scored one by one, not together with all words of their length.
LONG_WORD = 32
SMOOTHING = 0.1
#: Probability of a single character that is not a piece.
UNKNOWN = 1e-7


def words_of(text: str) -> list[str]:
    text = text.lower()
    return (ASCII_LETTERS if text.isascii() else LETTERS).findall(text)


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model file; a word begins with the mark U+2581."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def piece_counts(labelled: DataFrame, path: str) -> DataFrame:
    """``lang, piece, n``: pieces of the words of ``labelled(lang, text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in by_size(batches, "text"):
            seen: Counter = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                seen.update((lang, piece) for piece in model.encode(" ".join(words_of(text))))
            keys = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([seen[k] for k in keys], pa.int64())], names=["lang", "piece", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, piece int, n long")
    return counted.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, path: str) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities from the rows of ``docs(doc_id, text, lang)``."""
    rows = docs.filter("lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, min(1.0, TEXTS_PER_LANGUAGE / n)).otherwise(share)
    sample = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < share * (1 << 20))
    names = sorted(totals)
    counts = np.full((len(names), len(vocabulary(path))), SMOOTHING)
    for r in piece_counts(sample, path).toLocalIterator():  # languages times pieces at most
        counts[names.index(r["lang"]), r["piece"]] += r["n"]
    return names, counts / counts.sum(axis=1, keepdims=True)


class WordModel:
    """Log probabilities of words in every language."""

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        usable = [i for i, p in enumerate(pieces) if not (p.startswith("<") and p.endswith(">")) or len(p) == 1]
        self.longest = max((len(pieces[i]) for i in usable), default=1)
        self.of_piece = {pieces[i]: probabilities[:, i] for i in usable}
        keys = np.array([self.key(np.array([[ord(c) for c in pieces[i]]], np.uint64))[0] for i in usable], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.probabilities = np.vstack([probabilities.T[np.array(usable, int)[order]], np.zeros(len(probabilities))])
        # the first keys of every range of high bits, so that a search takes a step or two
        self.bits = np.uint64(64 - 20)
        self.first = np.searchsorted(self.keys >> self.bits, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)

    @staticmethod
    def grow(key: np.ndarray, char: np.ndarray) -> np.ndarray:
        return (key ^ char) * np.uint64(0x9E3779B97F4A7C15) + (key >> np.uint64(29))

    def key(self, chars: np.ndarray) -> np.ndarray:
        key = np.full(len(chars), 7, np.uint64)
        for column in chars.T:
            key = self.grow(key, column)
        return key

    def find(self, key: np.ndarray) -> np.ndarray:
        """Row of each key in ``probabilities``; the last row if it is no piece."""
        none = len(self.keys)
        at = self.first[key >> self.bits]
        row = np.full(len(key), none, np.int64)
        for step in range(4):
            here = np.minimum(at + step, none - 1)
            row[self.keys[here] == key] = here[self.keys[here] == key]
        return row

    def score(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language."""
        result = np.empty((len(words), self.probabilities.shape[1]))
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            of_length = np.flatnonzero(lengths == length)
            if length > LONG_WORD:
                result[of_length] = [self.score_long(words[i]) for i in of_length]
                continue
            chars = np.frombuffer("".join("▁" + words[i] for i in of_length).encode("utf-32-le"), np.uint32)
            result[of_length] = self.forward(chars.reshape(-1, length + 1).astype(np.uint64))
        return result

    def forward(self, chars: np.ndarray) -> np.ndarray:
        """``reached[j]``: probability of the first ``j`` characters over all segmentations."""
        n, length = chars.shape
        reached = np.zeros((length + 1, n, self.probabilities.shape[1]))
        reached[0] = 1
        for i in range(length):
            key = np.full(n, 7, np.uint64)
            for j in range(i, min(length, i + self.longest)):
                key = self.grow(key, chars[:, j])
                row = self.find(key)
                known = np.flatnonzero(row < len(self.keys))
                if len(known):
                    reached[j + 1, known] += reached[i, known] * self.probabilities[row[known]]
                if j == i:
                    reached[j + 1] += reached[i] * UNKNOWN
        return np.log(reached[length])


    def score_long(self, word: str) -> np.ndarray:
        """The same sum for a word of any length.

        Only the places that a piece can reach are held, relative to a place passed before,
        whose logarithms are kept, so that no probability becomes too small.
        """
        chars, size = "▁" + word, self.longest + 1
        reached, passed = np.zeros((size, self.probabilities.shape[1])), 0.0
        reached[0] = 1
        for i in range(len(chars)):
            if i % 16 == 15:
                passed = passed + np.log(reached[i % size])
                reached /= reached[i % size].copy()
            here = reached[i % size].copy()
            reached[i % size] = 0
            for end in range(i + 1, min(len(chars), i + self.longest) + 1):
                if (piece := self.of_piece.get(chars[i:end])) is not None:
                    reached[end % size] += here * piece
            reached[(i + 1) % size] += here * UNKNOWN
        return passed + np.log(reached[len(chars) % size])


def held_out(key: Column) -> Column:
    """Every fourth id by checksum is kept from learning, to measure accuracy on."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def predict(docs: DataFrame, languages: list[str], probabilities: np.ndarray, path: str) -> DataFrame:
    """``doc_id, lang_pred, score`` of ``docs(doc_id, text)``."""
    slim = docs.select("doc_id", "text")
    schema = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    table = probabilities.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordModel(vocabulary(path), table.astype(float)) if languages else None
        for batch in by_size(batches, "text"):
            words, counts = [], []
            for text in texts(batch, "text"):
                own = words_of(text)
                words += own
                counts.append(len(own))
            names, scores = ["und"] * len(counts), np.zeros(len(counts))
            if words and languages:
                coded = pa.array(words).dictionary_encode()
                logs = model.score(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
                filled = np.flatnonzero(counts)
                total = np.add.reduceat(logs, np.concatenate([[0], np.cumsum(counts)[:-1]])[filled])
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                scores[filled] = 1 / odds.sum(axis=1)
                for row, best in zip(filled, total.argmax(axis=1)):
                    names[row] = languages[best]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return slim.mapInArrow(run, schema)


def identify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned from the rows that are not held out."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    languages, probabilities = learn(docs.filter(~held_out(F.col("doc_id"))), path)
    return predict(docs, languages, probabilities, path).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(read_table(spark, tables_dir, "documents"))

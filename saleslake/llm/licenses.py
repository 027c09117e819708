"""License scan: exact license phrases, and short notices found despite spelling errors.

Phrases are counted wherever their words stand in a row. Notices are searched with up to one
error in ``CHARS_PER_ERROR`` characters: cut into one piece more than the errors allowed, a
damaged notice still holds one piece unchanged, so exact hits of the pieces give the
candidate places, and bounded-error matching there confirms them and reports spans. A notice
may be wrapped over lines, also over those of a comment in source code.

Nulls: a null text counts as empty. Repeated rows are scanned each on its own. An empty table
gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleslake.llm.batches import by_size, text_bytes
from saleslake.llm.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that name a license, lower case, with the label they stand for.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the apache license, version 2.0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license, version": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by-nc": "cc-by-nc",
    "licensed under cc by-sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc-by",
}
CHARS_PER_ERROR = 12
IS_WORD = np.array([b >= 0x80 or bytes([b]).isalnum() for b in range(256)])
WORD = rb"0-9a-z\x80-\xff"
#: White space between words, with the comment signs that begin a line.
BREAK = re.compile(rb"\s*\n\s*(?:(?:[*#;%!>|]+|//+|--+)[ \t]+)*|[ \t]{2,}|\t")
SCHEMA = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_byte", T.LongType()),
        T.StructField("end_byte", T.LongType()), T.StructField("errors", T.LongType())]))),
])


def seeds(notice: str) -> list[tuple[int, bytes]]:
    """The notice cut into one piece more than the errors allowed, each with its start."""
    errors = len(notice) // CHARS_PER_ERROR
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


def hits(data: bytes, seed: bytes) -> Iterator[int]:
    at = data.find(seed)
    while at >= 0:
        yield at
        at = data.find(seed, at + 1)


def original_place(text: bytes, places: list[int]) -> list[int]:
    """Where ``places`` of the text with single spaces for breaks stand in ``text``."""
    ends, shifts, shift = [0], [0], 0
    for m in BREAK.finditer(text):
        shift += m.end() - m.start() - 1
        ends.append(m.end() - shift)
        shifts.append(shift)
    return [at + shifts[bisect_right(ends, at) - 1] for at in places]


class Scanner:
    def __init__(self):
        import regex

        gap = rb"[^" + WORD + rb"]+"
        self.phrases = [(re.compile(rb"(?<![" + WORD + rb"])" + gap.join(phrase.encode().split())
                                    + rb"(?![" + WORD + rb"])"), label) for phrase, label in PHRASES.items()]
        self.notices = [(regex.compile(rb"(?b)(?:%b){e<=%d}" % (regex.escape(notice.encode()),
                                                              len(notice) // CHARS_PER_ERROR)), notice, label)
                        for notice, label in NOTICES.items()]

    def base(self, text: bytes) -> list[tuple[int, str]]:
        """Where each phrase begins, with its label."""
        return [(m.start(), label) for pattern, label in self.phrases for m in pattern.finditer(text)]

    def near(self, text: bytes, places: list[tuple[int, int]]) -> list[tuple[str, int, int, int]]:
        """Notices at the candidate places ``(notice, start)``: label, span and errors."""
        found = {}
        for k, at in places:
            pattern, notice, label = self.notices[k]
            slack = len(notice) // CHARS_PER_ERROR
            low = max(0, at - slack)
            if match := pattern.search(text[low:at + len(notice) + slack]):
                start, end = match.span()
                found[label, low + start, low + end] = sum(match.fuzzy_counts)  # of the text without breaks
        return [(*span, errors) for span, errors in sorted(found.items())]

    def rows(self, data: np.ndarray, starts: np.ndarray) -> list[dict]:
        """One row per text of a batch."""
        word = IS_WORD[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = starts[:-1][starts[:-1] < len(data)]
        begins[inner] = word[inner]
        before = np.concatenate([[0], np.cumsum(begins)])
        lower = data.tobytes().lower()
        folded = [BREAK.sub(b" ", lower[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        line, folds = b"".join(folded), np.concatenate([[0], np.cumsum([len(text) for text in folded], dtype=np.int64)])
        candidates: dict[int, list[tuple[int, int]]] = {}
        for k, (_, notice, _) in enumerate(self.notices):
            for offset, seed in seeds(notice):
                for at in hits(line, seed):
                    doc = int(np.searchsorted(folds, at, side="right")) - 1
                    candidates.setdefault(doc, []).append((k, at - offset - int(folds[doc])))
        licensed = {int(np.searchsorted(starts, at, side="right")) - 1 for at in hits(lower, b"license")}
        rows = [{"n_words": int(n), "n_base": 0, "base_labels": "", "labels": "", "score": 0.0, "notices": []}
                for n in before[starts[1:]] - before[starts[:-1]]]
        for doc in licensed | candidates.keys():
            low, high = int(starts[doc]), int(starts[doc + 1])
            text = lower[low:high]
            base = self.base(text)
            near = self.near(folded[doc], candidates.get(doc, []))
            places = [int(before[low + at] - before[low]) for at, _ in base]
            labels = {label for _, label in base}
            likeness = [1 - errors / max(1, end - start) for _, start, end, errors in near]
            spans = original_place(text, [at for _, *span, _ in near for at in span]) if near else []
            rows[doc] |= {
                "n_base": len(base), "first_word": min(places, default=None), "last_word": max(places, default=None),
                "base_labels": ",".join(sorted(labels)),
                "labels": ",".join(sorted(labels | {label for label, *_ in near})),
                "score": 1.0 if base else max([0.0, *likeness]),
                "notices": [{"label": label, "first_byte": a, "end_byte": b, "errors": errors}
                            for (label, *_, errors), a, b in zip(near, spans[::2], spans[1::2])],
            }
        return rows


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word counts, license phrases and notices of every document."""
    slim = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    schema = T.StructType([slim.schema["doc_id"], *SCHEMA])
    arrow = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in by_size(batches, "text"):
            rows = scanner.rows(*text_bytes(batch, "text"))
            columns = [batch.column("doc_id"), *(pa.array([r.get(f.name) for r in rows], f.type) for f in list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return slim.mapInArrow(run, schema)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan(read_table(spark, tables_dir, "documents"))

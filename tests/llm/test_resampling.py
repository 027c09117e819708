"""Resampling is compared with a row-by-row version on small made-up documents."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from saleslake.llm import resampling
from saleslake.llm.resampling import kth_smallest, resampled


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def plain(rows, target, percent):
    found = [(doc, *features(text)) for doc, text in rows]
    s = Counter(b for _, _, buckets in found for b in buckets)
    t = Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in range(10000)}
    scored = []
    for doc, n_words, buckets in found:
        h = int(sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc, len(buckets), weight, score, n_words))
    able = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], -1 if x[0] is None else x[0]))
    drawn = able[:percent * len(able) // 100]
    rows = [(*x[:4], i + 1) for i, x in enumerate(drawn)]
    for x in scored:
        if x in drawn:
            drawn.remove(x)
        else:
            rows.append((*x[:4], None))
    return sorted(rows, key=repr)


def documents(n=120):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "straße", "日本語", "x1", "42", "día"]
    rows = [(i, " - ".join(rng.choice(words) for _ in range(rng.randrange(5, 60)))) for i in range(n)]
    return rows + [(500, None), (501, ""), (502, "  ½ …"), (503, "only-two"), rows[0], rows[0], rows[1],
                   (None, rows[2][1]), (None, None), (504, "long text " * 3000)]


def test_windows_hold_every_run_once(monkeypatch):
    monkeypatch.setattr(resampling, "WINDOW", 7)
    for n in range(25):
        text = " ".join(f"w{i}" for i in range(n))
        found = [int(b) for part in resampling.feature_buckets(text.encode().split()) for b in part]
        assert sorted(found) == sorted(features(text)[1])


@pytest.mark.parametrize("percent", [5, 100])
def test_against_row_by_row(spark, monkeypatch, percent):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rows, target = documents(), ["alpha beta gamma", "Alpha, beta!", None]
    docs = spark.createDataFrame([(d, t, 7) for d, t in rows], "doc_id long, text string, score int").repartition(4)
    got = resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(none, none).count() == 0


def test_selection_finds_every_place(spark):
    keys = [(3, "b"), (3, "a"), (3, "a"), (1, None), (1, "z"), (9, "c")]
    frame = spark.createDataFrame(keys, "a int, b string")
    want = sorted(keys, key=lambda x: (x[0], x[1] or ""))
    assert [tuple(kth_smallest(frame, k)) for k in range(1, 7)] == want

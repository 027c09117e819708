"""The links are compared with all pairs of small made-up documents."""

import random
import re

import numpy as np
import pytest

from saleslake.llm import odd_sketches
from saleslake.llm.odd_sketches import differing_bits, minimum_hashes, near_duplicates, odd_sketch


def plain(rows):
    """Set size, smallest linked id and whether it is the row's own, from all pairs."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    names = {}
    for (doc, _), x in zip(rows, label):
        names[x] = min((d for d in (names.get(x), doc) if d is not None), default=None)
    return sorted(((doc, len(s), names[x], doc == names[x]) for (doc, _), s, x in zip(rows, sets, label)), key=repr)


def corpus(seed, chains=14):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(3)) for _ in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(25)]
    rows = []
    for _ in range(chains):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(4, 120))]
        for _ in range(rng.randrange(1, 12)):  # later copies drift away from the first
            words = list(words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words + passage * rng.randrange(2))))
    rows += [(900, None), (901, " \n"), (902, "One two"), (903, "oNE\ttwo"), (904, "one"), (905, "one two three"),
             (906, "É b c"), (907, "é b c"), (908, rows[0][1].upper()), (909, "x " * 4000), (910, "x x"), (904, "ONE"),
             (None, rows[3][1] + " more"), (None, None), (3, "another text of the same id")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [2048, 5])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(odd_sketches, "BLOCK", block)
    monkeypatch.setattr(odd_sketches, "GUIDES", 2)
    rows = corpus(block)
    frame = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, set_id int")
    got = near_duplicates(frame.repartition(3))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)


def test_sketches_tell_similarities_apart():
    rng = np.random.default_rng(3)
    for similarity in (0.5, 0.8, 0.95):
        found = []
        for _ in range(60):
            common, own = int(400 * similarity), (400 - int(400 * similarity)) // 2
            hashes = rng.integers(0, 1 << 63, common + 2 * own, np.uint64)
            pair = [hashes[:common + own], np.concatenate([hashes[:common], hashes[common + own:]])]
            a, b = (np.frombuffer(odd_sketch(minimum_hashes(s)), np.uint8) for s in pair)
            found.append(int(np.bitwise_count(a ^ b).sum()))
        assert abs(np.mean(found) - differing_bits(similarity)) < 4


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

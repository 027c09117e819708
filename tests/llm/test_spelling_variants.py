"""Spelling variants are compared with the distances of all pairs of words of made-up texts."""

import random
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import pytest

from saleslake.llm.spelling_variants import gram_prefix, pivots, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(rows):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc is None else doc}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, result = {}, []
    for word, n in words.items():
        near = sorted((-words[x], x) for x in words if one_edit(word, x))
        form[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        result.append([word, form[word], None, n, len(near), words.get(form[word])])
    for row in result:
        row[2] = row[0]
        while form[row[2]]:
            row[2] = form[row[2]]
    return sorted(map(tuple, result), key=repr)


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abÉéZ") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa", "straße", "crème"]
    for _ in range(150):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", "b", word[at] + "a"]) + word[at + 1:])
    rows = [(i, ", ".join(rng.choices(words, weights=[1 + 60 // (j + 1) for j in range(len(words))], k=60)))
            for i in range(80)]
    return rows + [(None, rows[0][1]), (900, None), (901, ""), (902, "Łódź 123 日本"), rows[1], rows[1]]


@pytest.mark.parametrize("seed", [1, 2])
def test_against_all_pairs(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, word string").repartition(3)
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain(rows)
    assert sum(row[1] is not None for row in want) > 20
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_pivots_are_the_rarest_disjoint_grams():
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(5, 12)))
        grams = sorted({word[i:i + 2] for i in range(len(word) - 1)})
        rank = {g: i for i, g in enumerate(rng.sample(grams, len(grams)))}
        prefix = gram_prefix(word, rank)
        assert len(prefix) >= 3
        cost = min(rank[word[i:i + 2]] + rank[word[j:j + 2]] for i, j in combinations(sorted(prefix), 2) if j - i > 1)
        first, second = pivots(word, prefix, rank)
        assert second - first > 1
        assert rank[word[first:first + 2]] + rank[word[second:second + 2]] == cost


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0

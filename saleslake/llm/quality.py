"""Quality rules combined by weak supervision.

Every rule looks at one property of a text and votes that it is good (+1), bad (-1), or
abstains (0). How far each vote can be trusted is estimated from all documents without
labels: expectation-maximisation over the counts of vote patterns, of which there are at
most three to the power of the number of rules, alternates between the probability that a
pattern belongs to a good text and how often each rule casts each vote on good and on bad
texts. A text is kept if its posterior probability of being good reaches one half. Texts that break a base
rule, too few words or too many words in repeated passages, always go.

Nulls: a null text counts as empty, has no words and is not kept. Repeated rows are judged
alike, each on its own. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tables import WORD, let, read_table, with_ids
from saleslake.session import saved

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOL = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ("the and of to in is that for with was der die das und ist nicht mit von zu den "
                  "le la les des et est que une pour dans el los las de en se por su con para").split()
RULES = ("symbols", "capitals", "word_length", "repeated_words", "repeated_lines", "function_words", "sentences")
#: First guess of how often a rule votes bad, abstains and votes good, on bad and on good
#: texts. It says which class is which and stands for PRIOR_TEXTS texts of each class.
FIRST_GUESS = ({-1: 0.4, 0: 0.2, 1: 0.4}, {-1: 0.05, 0: 0.15, 1: 0.8})
PRIOR_TEXTS = 10


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more.

    Windows are compared by 64-bit hashes. Texts without a repeated window, the usual case,
    stop after a distinct count; in the others sorted hashes bring equal windows together,
    and the covered words are counted from the sorted window positions.
    """
    def hashes(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(word_hashes, i + k) for k in range(size)]))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda e, i: (
            F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False)))))
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - at, F.lit(size)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) < size, F.lit(0)).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), hashes), lambda windows: F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows))))


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the counts that the rules look at."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.size(F.array_intersect(F.transform(words, lambda w: F.lower(w)),
                                     F.array(*map(F.lit, FUNCTION_WORDS)))).alias("n_function_words"))

    found = let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), counts)
    return docs.select(
        F.col(key).alias("doc_id"), found.alias("_found"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
        F.regexp_count(body, F.lit(r"\p{Lu}{2}")).alias("n_capital_pairs"),
        F.regexp_count(body, F.lit(r"[.?!\u3002][\x20\x09-\x0D]|[.?!\u3002]$")).alias("n_sentences"),
    ).select("doc_id", "_found.*", "n_symbols", "n_dup_lines", "n_lines", "n_capital_pairs",
             "n_sentences")


def votes() -> dict[str, Column]:
    """Every rule's vote, from the measures: +1 good, -1 bad, 0 abstains."""
    words = F.greatest("n_words", F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, F.lit(-1)).when(good, F.lit(1)).otherwise(F.lit(0))

    length = F.col("word_chars") / words
    return {
        "symbols": vote(F.col("n_symbols") * 50 <= words, F.col("n_symbols") * 5 > words),
        "capitals": vote(F.col("n_capital_pairs") * 20 <= words, F.col("n_capital_pairs") * 2 > words),
        "word_length": vote(length.between(3, 9), (length < 2) | (length > 14)),
        "repeated_words": vote(F.col("n_repeat_words") == 0, F.col("n_repeat_words") * 5 > words),
        "repeated_lines": vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") * 3 > F.col("n_lines")),
        "function_words": vote(F.col("n_function_words") >= 3,
                               (F.col("n_function_words") == 0) & (F.col("n_words") >= 40)),
        "sentences": vote(F.col("n_sentences") * 50 >= words, F.col("n_sentences") * 100 < words),
    }


def log_odds(prior: float, rates, pattern: tuple[int, ...]) -> float:
    """Log odds that a text with these votes is good."""
    return math.log(prior / (1 - prior)) + sum(
        math.log(good[v] / bad[v]) for bad, good, v in zip(*rates, pattern))


def vote_rates(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 500):
    """The share of good texts, and every rule's vote rates on bad and on good texts."""
    prior, rates = 0.8, [[dict(guess) for _ in range(rules)] for guess in FIRST_GUESS]
    for _ in range(rounds):
        counts = [[{v: PRIOR_TEXTS * g for v, g in guess.items()} for _ in range(rules)] for guess in FIRST_GUESS]
        good_texts, texts = PRIOR_TEXTS * 0.8, PRIOR_TEXTS
        for pattern, n in patterns:
            good = n / (1 + math.exp(-log_odds(prior, rates, pattern)))
            good_texts, texts = good_texts + good, texts + n
            for k, v in enumerate(pattern):
                counts[1][k][v] += good
                counts[0][k][v] += n - good
        before, prior = prior, good_texts / texts
        rates = [[{v: c / sum(rule.values()) for v, c in rule.items()} for rule in of_class] for of_class in counts]
        if abs(prior - before) < 1e-10:
            break
    return prior, rates


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's measures, base verdict, posterior quality and final verdict."""
    voted = saved(measures(docs, key, text).withColumns({f"vote_{k}": v for k, v in votes().items()}), "quality")
    names = [f"vote_{k}" for k in RULES]
    counted = voted.groupBy(*names).count().orderBy(*names).collect()  # at most 3 ** len(RULES) rows
    prior, (bad, good) = vote_rates([(tuple(r[:-1]), r[-1]) for r in counted], len(names))
    score = F.lit(math.log(prior / (1 - prior)))
    for name, b, g in zip(names, bad, good):
        weight = {v: F.lit(math.log(g[v] / b[v])) for v in g}
        score += F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(weight[0])
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (voted.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-score)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep. Rows that share an id go if one of them does."""
    ids = judged(docs).groupBy("doc_id").agg(F.min("kept").alias("kept")).filter("kept").select("doc_id")
    return with_ids(docs, saved(ids, "good-ids"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return judged(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality", *[f"vote_{k}" for k in RULES])

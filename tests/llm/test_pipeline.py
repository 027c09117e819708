"""The corpus pipeline over a small made-up corpus with planted cases, and over no rows."""

import random

import corpus_pipeline

BENCHMARK = " ".join(f"Which planet number {k} is it?" for k in ("one", "two", "three"))


def story(rng, sentences=14):
    nouns = "river garden teacher market window music winter letter bridge doctor forest kitchen".split()
    verbs = "crosses remembers follows paints visits describes watches repairs".split()
    names = ["".join(rng.choices(["ba", "lo", "mi", "ne", "ru", "ta"], k=4)) for _ in range(sentences)]
    return " ".join(f"The {rng.choice(nouns)} near {name} {rng.choice(verbs)} a {rng.choice(nouns)} "
                    f"and the old {rng.choice(nouns)}." for name in names)


def planted(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    clean = [(k, story(rng), "ab"[k % 2], "en") for k in range(60)]
    text = clean[7][1]
    bad = [(100, text, "a", "en"), (101, text + " And one more.", "b", "en"), (102, f"{story(rng)} {BENCHMARK} {story(rng)}", "a", "en"),
           (103, "buy now $$$ " * 40, "a", "en"), (104, None, None, None), (105, "", "b", None)]
    planted(spark, tmp_path, clean + bad)
    docs, left = corpus_pipeline.read_table(spark, str(tmp_path), "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = {r["doc_id"] for r in docs.collect()}
        assert name == "sharding" or docs.columns == columns
    ids = set(range(60))
    assert left["quality rules"] == ids | {100, 101, 102}
    assert left["near duplicates"] == ids | {102}
    assert left["benchmark decontamination"] == ids
    assert left["source mixing"] <= ids and left["sharding"] == left["source mixing"]


def test_no_documents(spark, tmp_path):
    planted(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

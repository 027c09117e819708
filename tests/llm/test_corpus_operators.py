"""Small tables, odd rows included, against plain versions of the same rules. Texts are made up."""

import itertools
import random
import re
from collections import Counter

from saleslake.llm import decontamination, html_text, licenses, mixing, quality, sharding

WORD = r"[^\x20\x09-\x0D]+"
ROWS = [(1, "One two three. " * 12, "b"), (2, None, None), (3, "", "a"), (4, "x " * 30, "b"), (4, "x " * 30, "b"),
        (5, "é" * 40 + "\n\n# $ %\n# $ %", "a"), (6, "One two three. " * 12, "c"), (7, " ".join(map(str, range(60))), "c")]


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")


def test_mix_stays_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice("aabcd")) for i in range(400)] + [(900, None, None)]
    found = mixing.copies(documents(spark, rows)).collect()
    by_source = {(r["source_size"], r["target"]) for r in found}
    assert len(found) == len(rows) and all(0 <= r["copies"] <= 2 for r in found)
    assert abs(sum(t for _, t in by_source) - 1.5 * sum(r["size"] for r in found)) < 1e-6
    for size, target in by_source:
        assert target <= 2 * size
        assert abs(sum(r["copies"] * r["size"] for r in found if r["source_size"] == size) - target) <= 80
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.copies(documents(spark, rows)).collect()))


def test_shards_have_the_smallest_largest_size(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("abcdefghijkl") * rng.choice([3, 9, 30]), None) for i in range(40)] + [(99, None, None)]
    found = sharding.shard_rows(documents(spark, rows), shards=4).collect()
    groups = Counter()
    for _, text, _ in rows:
        groups[text] += len(text or "") + 8
    sizes = list(groups.values())  # in order of first id
    best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, len(sizes))))
               for cuts in itertools.combinations(range(1, len(sizes)), 3))
    shards = Counter()
    for r in found:
        shards[r["shard"]] += r["size"]
    assert max(shards.values()) == best
    text_of, shard_of = {d: t for d, t, _ in rows}, {}
    assert all(shard_of.setdefault(text_of[r["doc_id"]], r["shard"]) == r["shard"] for r in found)
    for shard in shards:
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))


def test_quality_counts(spark):
    for r in quality.judged(documents(spark)).collect():
        text = next(t for d, t, _ in ROWS if d == r["doc_id"]) or ""
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert not (r["base_failed"] and r["kept"])


def test_edit_distance_and_leaks(spark):
    rng = random.Random(1)
    for _ in range(200):
        item, text = ([rng.choice("abc") for _ in range(rng.randrange(1, n))] for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            last, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(last[j - 1] + (word != other), last[j] + 1, row[-1] + 1))
        assert decontamination.best_match(item, text)[0] == min(row)
    item = " ".join(f"word{i}" for i in range(20))
    rows = [(1, f"Before. {item.upper()}!", None), (2, item.replace("word7 ", "other "), None), (3, item[:60], None), (4, None, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "word1")], "item_id long, text string")
    found = decontamination.leaks(documents(spark, rows), benchmark, min_item_words=5).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in found) == [(1, 7, 1, 0), (2, 7, 0, 1)]
    found = decontamination.leaks(documents(spark, rows), benchmark).filter("item_id = 9").collect()
    assert sorted((r["doc_id"], r["first_word"], r["edits"]) for r in found) == [(1, 2, 0), (2, 1, 0), (3, 1, 0)]


def test_leaks_of_short_items_and_late_pieces(spark):
    rows = [(1, "x a b c d e y", None), (2, "x p q new r s t u v w", None), (3, "x y i0 i1 - i2 + i3 new i4 i5 new i6 i7 i8 i9 i10 i11", None),
            (4, "a b c d f", None)]
    items = [(1, "a b c d e"), (2, "p q r s t u v w"), (3, " ".join(f"i{k}" for k in range(12)))]
    found = decontamination.leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["last_word"], r["edits"]) for r in found) == [
        (1, 1, 1, 5, 0), (2, 2, 1, 9, 1), (3, 3, 2, 15, 2)]


def test_leaks_in_scripts_without_spaces(spark):
    item = "地球绕着太阳转一圈需要多少天"
    rows = [(1, f"问题:{item}?答案很长。", None), (2, item.replace("太", "月"), None), (3, "太阳很大。", None), (4, "Él " + item[:5], None)]
    benchmark = spark.createDataFrame([(1, item), (2, "太阳")], "item_id long, text string")
    found = decontamination.leaks(documents(spark, rows), benchmark, min_item_words=5).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in found) == [(1, 1, 2, 0), (2, 1, 0, 1)]


def test_licenses(spark):
    rows = [(1, "The MIT-License, the mit  license. Apache Licenses", None), (2, "Relased under the MIT Licence.", None),
            (3, None, None), (4, "éMIT license", None), (5, "Relaesed under the MIT Licence.", None)]
    found = {r["doc_id"]: r for r in licenses.scan(documents(spark, rows)).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (2, 1, 4, "mit")
    assert (found[2]["n_base"], found[2]["labels"], found[3]["n_words"], found[4]["n_base"]) == (0, "mit", 0, 0)
    assert found[5]["labels"] == ""  # three errors, one more than a notice of this length may have


def test_wrapped_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    wrapped = "é x\n/*\n * " + notice.replace("free of", "free\n *\t of").replace("person ", "person\r\n *  ") + "\n */"
    rows = [(1, wrapped, None), (2, "# Released under\n#   the MIT\n# Licence", None), (3, "to any\n\n", None), (4, "  * person", None)]
    found = {r["doc_id"]: r for r in licenses.scan(documents(spark, rows)).collect()}
    assert [found[k]["labels"] for k in (1, 2, 3, 4)] == ["mit", "mit", "", ""]
    (span,) = found[1]["notices"]
    assert wrapped.encode()[span["first_byte"]:span["end_byte"]].decode() == wrapped[wrapped.index("Perm"):wrapped.index("\n */")]
    assert span["errors"] == 0


def test_headings_of_an_article_stay():
    page = ("<div class=header>Site</div><article><h2 id='related-work'>Related work</h2><p>a<h2 id=search>Search</h2>"
            "<div class='section-header'><h2>Intro</h2></div><p>b<div class=related><h3>Next</h3></div></article>")
    assert html_text.main_texts([page]) == ["Related work a Search Intro b"]


def test_page_text():
    page = ("<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one<br>t<b>wo</b>\n x"
            "<p>end</p><div class=comments>Nice</div></article><footer>f</footer><script>'<p>'</script>")
    assert html_text.main_texts([page, "", "<div id=body>plain</div>"]) == ["A & B one two x end", "", "plain"]


def test_page_text_below_elements_named_like_furniture():
    story = "<h1>Title</h1><p>A long enough story.</p><div class=share>Post it</div>"
    for page in (f"<body class='has-sidebar'><article>{story}</article></body>", f"<article class='social-science'>{story}</article>",
                 f"<main id='search-guide'>{story}</main>", f"<html class=no-ads><body id=search>{story}</body></html>",
                 f"<div class='with-sidebar'><article>{story}</article></div><p>Imprint</p>",
                 f"<main><div class='with-sidebar'><article>{story}</article></div></main>"):
        assert html_text.main_texts([page]) == ["Title A long enough story."], page
    comment = f"<div class=comments><article>{'Nice. ' * 30}</article></div>"
    related = "<div class=related><article>Next</article></div>"
    assert html_text.main_texts([f"<article>Short.{comment}</article>", f"<article>Short.</article>{comment}",
                                 f"<div>No article here.</div>{related}"]) == ["Short.", "Short.", "No article here."]

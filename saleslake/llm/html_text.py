"""Main text of web pages by deducing the template that pages of a host share.

In every block of same-host pages, the elements' opening tags are grouped by occurrence
vector: how often each stands in every page. Tags that share a vector form an equivalence
class; a class is valid if its tags keep their order in all pages. The elements of valid
classes nest into the host's template, and the text between them fills its slots. Slots
whose elements are menus, headers, footers, sidebars, notices, adverts, forms or comments
are dropped. If a page has an article element, the text inside it is kept and the template
decides nothing; else a slot that holds the same text on every page is furniture too, and the
others are kept.

Nulls and edges: a null or empty page has empty text. Pages with a null url share one host.
A host's only page is judged by its elements alone. Repeated rows are extracted each on
their own. An empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tables import joinable, read_table
from saleslake.session import saved

PAGES_PER_BLOCK = 200
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)\b
                     .*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
                 re.I | re.S | re.X)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind closes if their own end tag is missing.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
                "option": "option"}
FURNITURE = frozenset("nav footer aside form head menu dialog".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|side-?bar\w*|ads?|advert\w*|banner|sponsor\w*|"
    r"promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|"
    r"replies|disqus|search|login|signup|complementary|contentinfo|navigation)(?=$|[\s_-])", re.I)
#: Elements that hold the content, or a heading of it, whatever their classes and ids say.
CONTENT = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: Names of a page's head that also mark the head of an article's section.
SECTION_HEAD = re.compile(r"header|masthead", re.I)
MAIN = re.compile(r"^(?:article|main)\b|(?:^|\s)main(?:\s|$)", re.I)


def blocks(page: str) -> tuple[list[tuple[tuple[int, ...], str]], list[str]]:
    """The page's text blocks, each with its enclosing elements, and all its opening tags.

    An element is given as the place of its opening tag."""
    found, tags, path, text, at = [], [], [], [], 0

    def flush():
        if words := " ".join("".join(text).split()):
            found.append((tuple(path), words))
        text.clear()

    for tag in TAG.finditer(page):
        text.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name == "br":
            text.append(" " if name or tag[1] else "")
        elif name in INLINE:
            continue
        elif name in VOID:
            flush()
        elif tag[2]:
            flush()
            for depth in range(len(path) - 1, -1, -1):
                if tags[path[depth]].split(" ", 1)[0] == name:
                    del path[depth:]
                    break
        else:
            flush()
            if path and tags[path[-1]].split(" ", 1)[0] in SELF_CLOSING.get(name, "p" if name != "p" else "").split():
                path.pop()
            label = " ".join([name, *(" ".join(filter(None, x)) for x in NAME.findall(tag[4]))])
            path.append(len(tags))
            tags.append(label)
    text.append(html.unescape(page[at:]))
    flush()
    return found, tags


def template(pages: list[list[str]]) -> set[str]:
    """Opening tags of the valid equivalence classes that at least half of the pages share."""
    vectors: dict[str, dict[int, int]] = defaultdict(dict)
    for k, tags in enumerate(pages):
        for tag, n in Counter(tags).items():
            vectors[tag][k] = n
    classes = defaultdict(list)
    for tag, vector in vectors.items():
        if 2 * len(vector) >= len(pages):
            classes[tuple(vector.items())].append(tag)
    shared = set()
    for vector, tags in classes.items():
        orders = {tuple(dict.fromkeys(t for t in pages[k] if t in tags)) for k, _ in vector} if len(tags) > 1 else {0}
        if len(orders) == 1:
            shared.update(tags)
    return shared


def named_furniture(element: str, inside: bool = False) -> bool:
    """Whether the element's classes, id or role call it page furniture; a header ``inside`` an
    article belongs to it."""
    name, _, label = element.partition(" ")
    if inside:
        label = SECTION_HEAD.sub("", label)
    return name not in CONTENT and bool(FURNITURE_NAMES.search(label))


def is_furniture(path: tuple[int, ...], tags: list[str], around: tuple[int, ...] = ()) -> bool:
    """Whether any enclosing element is page furniture; an article's own header is not.

    The names of the elements ``around`` the article say nothing."""
    inside = False
    for i in path:
        name = tags[i].split(" ", 1)[0]
        if name in FURNITURE or i not in around and named_furniture(tags[i], inside) or name == "header" and not inside:
            return True
        inside |= bool(MAIN.search(tags[i]))
    return False


def content(found: list[tuple[tuple[int, ...], str]], tags: list[str]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks outside page furniture, with the opening tags of their enclosing elements.

    If no article is left, but one with more text than all the rest stands in elements named
    like furniture, such as a ``div`` of class ``has-sidebar``, these are its frame and stay.
    """
    kept = [(path, words) for path, words in found if not is_furniture(path, tags)]
    kinds = [tag.split(" ", 1)[0] for tag in tags]
    if not any(kinds[i] == "article" for path, _ in kept for i in path):
        sizes, frames = Counter(), {}
        for path, words in found:
            if any(kinds[i] in FURNITURE for i in path):
                continue
            for depth in range(len(path) - 1, -1, -1):
                if kinds[path[depth]] in ("article", "main"):
                    sizes[path[depth]] += len(words)
                    frames.setdefault(path[depth], (path, depth))
                elif named_furniture(tags[path[depth]]):
                    break
        for article, size in sizes.most_common(1):
            if size > sum(len(words) for _, words in kept):
                path, depth = frames[article]
                kept = [(p, words) for p, words in found if not is_furniture(p, tags, path[:depth])]
    return [(tuple(tags[i] for i in path), words) for path, words in kept]


def main_texts(pages: list[str]) -> list[str]:
    """The main text of every page of one host."""
    parsed = [blocks(page) for page in pages]
    shared = template([tags for _, tags in parsed])
    slots = [[(tuple(e for e in path if e in shared), path, words) for path, words in content(found, tags)]
             for found, tags in parsed]
    fillings = defaultdict(set)
    for k, page in enumerate(slots):
        texts = defaultdict(list)
        for slot, _, words in page:
            texts[slot].append(words)
        for slot, words in texts.items():
            fillings[slot].add((" ".join(words)))
    uses = Counter(slot for page in slots for slot in {s for s, *_ in page})
    differ = len(set(pages)) > 2
    result = []
    for page in slots:
        inside = [words for _, path, words in page if any(MAIN.search(e) for e in path)]
        varied = [words for slot, _, words in page
                  if not (differ and uses[slot] == len(pages) and len(fillings[slot]) == 1)]
        result.append(" ".join(inside or varied))
    return result


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of ``pages(page_id, url, html)``.

    Hosts with many pages are cut into blocks, each deducing the template anew.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit(""))
    slim = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(host).alias("host"))
    sizes = saved(slim.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_PER_BLOCK).alias("blocks")), "host-sizes")
    # dealt by block, so that a large host's pages go to many tasks
    dealt = (slim.join(joinable(sizes), "host").withColumn("block", F.pmod(F.xxhash64("page_id", "url"), F.col("blocks")))
             .repartition("host", "block"))
    schema = f"page_id {slim.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"

    def of_host(group: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts(group["html"].tolist())
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts,
                             "n_chars": [len(t) for t in texts]})

    return dealt.groupBy("host", "block").applyInPandas(of_host, schema)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, tables_dir, "pages"))

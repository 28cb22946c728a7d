"""Main text of web pages by wrapper induction over the pages of each host.

A page's tree is reduced to its shape: runs of alike siblings count as one repeated node. The
shape that most pages of a host share becomes the host's wrapper. Simple tree matching aligns every
page with it, and what all pages put into an aligned node tells whether the node is template (the
same text everywhere), a list of links, or a slot for content. The slot region with the most
running text of its own is the article.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import with_columns
from docframe.session import read_table, stored

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_MARK = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements nested deeper than this are read as part of the one they are in.
_DEPTH = 150
#: Elements without content, with raw text, and those that flow within a line of text.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg xmp".split())
_INLINE = set("a abbr b bdi bdo big img cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold an article's text, and words in class, id or role that say the same.
_ASIDE = set("head nav footer aside form button select script style textarea noscript template iframe svg menu dialog title object canvas".split())
_PART_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus|related|recommend\w*|promo\w*|ads?|advert\w*|sponsor\w*)(?:$|[\s_-])")
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|aside|banner|cookies?|consent|notice|popup|modal"
    r"|share|sharing|social|newsletter|subscribe|signup|login|search|masthead|toolbar|widget|pagination|complementary|contentinfo)(?:$|[\s_-])"
)
#: Elements that end when another of the listed ones opens.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSES |= {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}


@dataclass
class Node:
    """An element; ``parts`` holds texts and elements in page order.

    ``aside`` is 2 for elements that hold no article text, and 1 for those whose name suggests it,
    which an article inside them refutes.
    """

    tag: str
    aside: int = 0
    parts: list = field(default_factory=list)


def parse(page: str) -> Node:
    """The element tree of a page, with end tags supplied where they are missing."""
    root = Node("page")
    open_, at, raw = [root], 0, None
    flattened: dict[str, int] = {}
    for m in _MARKUP.finditer(page):
        if m.start() < at:
            continue
        end, tag = m[2], (m[3] or "").lower()
        if raw and not (end and tag == raw):
            continue
        if m.start() > at:
            open_[-1].parts.append(page[at : m.start()])
        at = m.end()
        if m[1]:
            open_[-1].parts.append(html.escape(m[1]))
        if not tag:
            continue
        if end:
            raw = None
            if flattened.get(tag):
                flattened[tag] -= 1
                continue
            names = [n.tag for n in open_]
            if tag in names:
                del open_[len(names) - 1 - names[::-1].index(tag) :]
            continue
        closes = _CLOSES.get(tag, ())
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in closes:
                del open_[i:]
                break
            if open_[i].tag not in _INLINE and open_[i].tag not in closes:
                break
        names = " ".join(x.strip("\"'") for x in _MARK.findall(m[4])).lower() if "=" in m[4] else ""
        inside = any(n.tag in ("article", "main") for n in open_)
        if tag in _ASIDE or tag == "header" and not inside or names and _PART_NAME.search(names):
            aside = 2
        else:
            aside = int(bool(names and tag not in ("html", "body", "main", "article") and _ASIDE_NAME.search(names)))
        if tag in ("article", "main"):
            for n in open_:
                n.aside = 0 if n.aside == 1 else n.aside
        node = Node(tag, aside)
        open_[-1].parts.append(node)
        if tag in _VOID or m[4].endswith("/") and tag not in _CLOSES and tag not in _RAW:
            continue
        if len(open_) >= _DEPTH and tag not in _RAW:
            open_[-1].parts.append(" ")
            flattened[tag] = flattened.get(tag, 0) + 1
            continue
        open_.append(node)
        if tag in _RAW:
            raw = tag
    if not raw and at < len(page):
        open_[-1].parts.append(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", page[at:]))
    return root


def blocks(node: Node, skip=lambda n: n.aside) -> list[str]:
    """The texts of a node's blocks in page order, without skipped elements; blank runs are one blank."""
    out: list[list[str]] = [[]]

    def walk(n: Node) -> None:
        for x in n.parts:
            if isinstance(x, str):
                out[-1].append(x)
            elif not skip(x):
                flows = x.tag in _INLINE
                if not flows:
                    out.append([])
                walk(x)
                if not flows:
                    out.append([])

    walk(node)
    return [t for b in out if (t := " ".join(html.unescape("".join(b)).split()))]


@dataclass
class Shape:
    """A block element or a run of alike ones, as a node of a page's shape."""

    tag: str
    aside: int
    below: list[Shape] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)

    def __str__(self) -> str:
        return f"{self.tag}{self.aside}({' '.join(map(str, self.below))})"

    def walk(self) -> Iterator[Shape]:
        yield self
        for s in self.below:
            yield from s.walk()

    def shown(self) -> Iterator[Shape]:
        """The nodes that may hold article text."""
        if not self.aside:
            yield self
            for s in self.below:
                yield from s.shown()


def shape(node: Node) -> Shape:
    """The shape of an element: its block elements, alike neighbours as one; line-level ones are text."""
    out = Shape(node.tag, node.aside, [], [node])
    last = ""
    todo = list(reversed(node.parts))
    while todo:
        x = todo.pop()
        if isinstance(x, str) or x.tag in _VOID:
            continue
        if x.tag in _INLINE and not x.aside:
            todo += reversed(x.parts)
            continue
        below = shape(x)
        if str(below) == last:
            for kept, more in zip(out.below[-1].walk(), below.walk()):
                kept.nodes += more.nodes
        else:
            out.below.append(below)
            last = str(below)
    return out


def read_shape(text: str) -> Shape:
    """The shape that ``str`` wrote."""
    open_ = [Shape("", 0)]
    for name, aside, close in re.findall(r"([^() ]+)([012])\(|(\))", text):
        if close:
            open_.pop()
        else:
            open_[-1].below.append(new := Shape(name, int(aside)))
            open_.append(new)
    return open_[0].below[0]


def align(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the most node pairs that keep parents and order, and those pairs."""
    if a.tag != b.tag:
        return 0, []
    rows = [[(0, None)] * (len(b.below) + 1)]
    for x in a.below:
        row = [(0, None)]
        for j, y in enumerate(b.below):
            n, pairs = align(x, y)
            best = max((rows[-1][j + 1][0], 0), (row[-1][0], 1), (rows[-1][j][0] + n, 2 if n else -1))
            row.append((best[0], (best[1], pairs)))
        rows.append(row)
    matched, i, j = [(a, b)], len(a.below), len(b.below)
    while i and j:
        step, pairs = rows[i][j][1]
        if step == 2:
            matched += pairs
        i, j = i - (step != 1), j - (step != 0)
    return rows[-1][-1][0] + 1, matched


def own_text(s: Shape) -> tuple[str, int]:
    """The text of a shape's elements outside the blocks below them, and how much of it is links."""
    texts, links = [], 0
    for n in s.nodes:
        todo = [(x, False) for x in reversed(n.parts)]
        while todo:
            x, linked = todo.pop()
            if isinstance(x, str):
                texts.append(x)
                links += linked * len(x)
            elif x.tag in _INLINE and not x.aside:
                todo += [(y, linked or x.tag == "a") for y in reversed(x.parts)]
    return " ".join("".join(texts).split()), links


def text_hash(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


@dataclass
class Slot:
    """What the pages of a host put into one node of the wrapper; ``hash`` is that of the text if all have the ``same``."""

    pages: int
    same: bool
    chars: int
    links: int
    hash: int = 0

    @property
    def template(self) -> bool:
        return self.same and self.pages >= 5

    @property
    def running(self) -> int:
        """Characters of running text; lists of links and template text have none."""
        return 0 if self.template or 2 * self.links > self.chars else self.chars


def content_region(top: Shape, slots: dict[int, Slot]) -> Shape:
    """The node that holds the article: the ``article`` or ``main`` with the most running text, or
    else the smallest container that holds four fifths of it."""

    def weigh(s: Shape) -> int:
        total[id(s)] = 0 if s.aside else slots[id(s)].running + sum([weigh(x) for x in s.below])
        return total[id(s)]

    total: dict[int, int] = {}
    weigh(top)
    seen = [s for s in top.walk() if id(s) in total]
    named = [s for s in seen if s.tag in ("article", "main") and total[id(s)]]
    if named:
        return max(named, key=lambda s: total[id(s)])
    region = top
    while inner := [s for s in region.below if s.below and 5 * total.get(id(s), 0) >= 4 * total[id(top)] > 0]:
        region = inner[0]
    return region


def around_article(region: Shape, slots: dict[int, Slot]) -> set[int]:
    """The wrapper's nodes before and after the running text of a region; an ``article`` has none.

    What all articles of a host share between their own texts, such as a subheading, is part of them.
    """
    nodes = list(region.walk())
    shown = {id(s) for s in region.shown()}
    running = [i for i, s in enumerate(nodes) if id(s) in shown and slots[id(s)].running]
    if region.tag == "article" or not running:
        return set()
    return {id(s) for s in nodes[: running[0]] + nodes[running[-1] + 1 :]}


def own_slots(top: Shape) -> dict[int, Slot]:
    """A page's own slots, where no other page tells more."""
    return {id(s): Slot(1, False, len(t), links) for s in top.walk() for t, links in [own_text(s)]}


def main_text(page: str, wrapper: Shape | None = None, slots: dict[int, Slot] | None = None) -> str:
    """The article of a page, found through its host's wrapper or else from the page alone."""
    top = shape(parse(page))
    template: set[int] = set()
    region = None
    if wrapper and slots:
        pairs = align(top, wrapper)[1]
        target = content_region(wrapper, slots)
        region = next((x for x, y in pairs if y is target), None)
        around = around_article(target, slots)
        constant = [(x, slots[id(y)]) for x, y in pairs if id(y) in around and slots[id(y)].template and slots[id(y)].chars and not y.below]
        template = {id(n) for x, slot in constant if text_hash(own_text(x)[0]) == slot.hash for n in x.nodes}
    text = " ".join(t for n in region.nodes for t in blocks(n, lambda n: n.aside or id(n) in template)) if region else ""
    if not text:
        text = " ".join(t for n in content_region(top, own_slots(top)).nodes for t in blocks(n))
    return text


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host``: its most common page shape and what fills each node of it.

    Pages that show the same article text count once: what copies share is not template.
    """

    def start():
        def work(column):
            shapes, slots, articles = [], [], []
            for x in column:
                top = shape(parse(x.as_py() or ""))
                shapes.append(str(top))
                found = {id(s): own_text(s) for s in top.walk()}
                slots.append([v for t, links in found.values() for v in (text_hash(t), len(t), links)])
                articles.append(text_hash("\n".join(found[id(s)][0] for s in top.shown())))
            return shapes, slots, articles

        return work

    read = stored(with_columns(pages.select("host", "html"), ["html"], "shape string, filled array<long>, article long", start).drop("html"), "page-shapes")
    read = read.groupBy("host", "shape", "article").agg(F.min("filled").alias("filled"))
    common = read.groupBy("host", "shape").count().groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("shape"))
    nodes = read.join(common, ["host", "shape"]).select("host", "shape", "filled", F.explode(F.sequence(F.lit(0), (F.size("filled") / 3 - 1).cast("int"))).alias("node"))
    hash_, chars, links = (F.col("filled")[F.col("node") * 3 + i] for i in range(3))
    filled = nodes.groupBy("host", "shape", "node").agg(F.count("*").alias("pages"), (F.min(hash_) == F.max(hash_)).alias("same"), F.sum(chars).alias("chars"), F.sum(links).alias("links"), F.min(hash_).alias("hash"))
    slots = F.array_sort(F.collect_list(F.struct("node", "pages", "same", "chars", "links", "hash")))
    return filled.groupBy("host").agg(F.first("shape").alias("shape"), slots.alias("slots"))


def extract_main_text(df: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``df`` with the main text of each page as ``text``.

    The text leaves out menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments. Character references are decoded, blank runs in a block become one blank, and
    so do the borders between blocks. Null, empty and textless pages give an empty text. Pages
    whose address is null or has no host share one wrapper. An existing column ``text`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), "^[^:/?#]+://([^/?#]*)", 1))
    known = stored(host_wrappers(df.select(host.alias("host"), F.col(f"`{page}`").alias("html"))), "wrappers")
    known = known.select(F.col("host").alias("_host"), F.to_json(F.struct("shape", "slots")).alias("_wrapper"))
    joined = df.withColumn("_host", host).join(known, "_host", "left").drop("_host")

    def start():
        wrappers: dict[str | None, tuple] = {None: (None, None)}

        def wrapper(text: str | None) -> tuple:
            if text not in wrappers:
                if len(wrappers) > 1000:
                    wrappers.clear()
                found = json.loads(text)
                top = read_shape(found["shape"])
                wrappers[text] = top, {id(s): Slot(x["pages"], x["same"], x["chars"], x["links"], x["hash"]) for s, x in zip(top.walk(), found["slots"])}
            return wrappers[text]

        return lambda column, known: ([main_text(p.as_py() or "", *wrapper(w.as_py())) for p, w in zip(column, known)],)

    return with_columns(joined, [page, "_wrapper"], "text string", start).drop("_wrapper")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

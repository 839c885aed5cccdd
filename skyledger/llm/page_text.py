"""Main text of web pages, by classifying flat text blocks.

A page is cut into flat blocks of text, in page order. What a block is shows
in a few numbers: its own and its neighbours' word counts and link densities
(the share of words inside links), whether it is a heading or a legal line,
and what its containers are and are called. None of these decides alone: a
decision tree weighs them, learned from labelled pages that are made up from
a small table of the kinds of blocks that pages hold.
"""

import csv
import io
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "heading", "legal", "in_article",
            "in_margin", "named", "readers", "article_elsewhere")

#: Kinds of blocks: whether they belong to the main text, and their usual numbers of words and link densities.
KINDS = """kind,main,least_words,most_words,least_links,most_links,heading,legal
title,1,1,16,0,0,1,0
subtitle,1,1,9,0,0,1,0
paragraph,1,12,160,0,0.15,0,0
remark,1,1,12,0,0.5,0,0
lead,1,4,25,0,0.1,0,0
closing,1,5,30,0,0.1,0,0
fineprint,1,3,40,0,0.2,0,1
point,1,1,25,0,1,0,0
menu,0,1,3,1,1,0,0
home,0,1,2,0,1,0,0
teaser,0,3,30,0.6,1,0,0
advert,0,3,40,0,1,0,0
notice,0,8,45,0,0.3,0,0
share,0,1,6,0,1,0,0
comment,0,2,90,0,0.1,0,0
caption,0,1,5,0,0,1,0
legal,0,3,40,0,0.5,0,1
"""

#: Pages as kinds of blocks in page order, with how often they come and where they stand: in an article element, in a
#: marginal one (such as nav), in a container wholly or partly named like one, or among reader comments.
LAYOUTS = """
menu 6 margin, advert 1 named, title 1 article, paragraph 5 article, legal 1 margin
menu 4 margin, title 1 article, remark 3 article, point 5 article, paragraph 1 article, remark 2 article, notice 1 margin
title 1 article, remark 1 article, comment 1 margin
menu 3 named, notice 1 named, title 1 article, remark 1 article, paragraph 4 article, share 3 article+named, advert 1 named
title 1 article, paragraph 3 article, advert 1 article+named, paragraph 2 article, share 4 article+partly, teaser 4 article+named
menu 5 margin, title 1 article+partly, paragraph 6 article+partly, subtitle 1 article+partly, paragraph 3 article+partly, legal 2 margin
title 1 article, paragraph 4 article, caption 1 margin, teaser 5 margin, caption 1 readers, comment 5 readers, legal 1 margin
menu 5 margin, title 1 article, paragraph 3 article, comment 6 article+readers, comment 2 readers+margin, legal 1 named
home 1, title 1, paragraph 4, legal 1
home 1, paragraph 4, legal 1
title 1 article, paragraph 5 article+partly, closing 1 article+partly
title 1 article+partly, paragraph 2 article+partly
home 2, menu 5, title 1, paragraph 6, subtitle 1, paragraph 4, teaser 5, legal 2
menu 6, title 1, paragraph 3, closing 1, share 1 partly, legal 1
title 1, paragraph 2, remark 1, paragraph 3
paragraph 5
closing 1
lead 1, paragraph 3, closing 1
title 1 article, paragraph 3 article, fineprint 1 article, legal 1 margin
menu 5 margin, advert 1 named, title 1 article, remark 1 article, paragraph 2 article, fineprint 2 article, remark 1 article, legal 1 margin
title 1, paragraph 5, caption 1 partly, teaser 3 partly, notice 1 partly, legal 1 partly
menu 3 partly, title 1, paragraph 3, notice 2 partly
title 1, paragraph 4, caption 1 named, teaser 3 named, notice 1 partly
menu 5 named, title 1, paragraph 5, remark 1, paragraph 2, advert 1 named, caption 1 named, teaser 4 named, legal 2 named
menu 5 partly, title 1 partly, paragraph 6 partly, caption 1 partly, teaser 4 partly, notice 1 named, legal 1 partly
menu 4 margin, notice 1 named, title 1, paragraph 5, comment 5 readers, share 2 named, legal 1 margin
home 1, menu 5 margin, caption 1 margin, notice 2 margin, teaser 3 margin, legal 1 margin
home 1 named, advert 1 named, paragraph 3 article, notice 1, teaser 3, caption 1, notice 2, legal 1
"""

_SILENT = frozenset("head title script style noscript template svg math iframe object canvas select button textarea datalist".split())
_MARGIN = frozenset("nav aside footer form dialog menu".split())
_ARTICLE = frozenset("article main".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr input source track link meta area param embed""".split())
_EMPTY = frozenset("img input source track link meta area param embed wbr br hr col base".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Words in the class, id or role of containers that often surround an article, or stand beside it.
_MARGIN_NAMES = frozenset("""nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo sidebar aside complementary
widget cookie cookies consent gdpr notice banner alert popup modal dialog overlay ad ads advert adverts advertisement
advertising promo promotion promoted sponsor sponsored share sharing social related recommended newsletter subscribe
subscription signup login search pagination pager toolbar masthead""".split())
_READER_NAMES = frozenset("comment comments commentlist disqus replies respond discussion".split())
_LEGAL = re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Block(NamedTuple):
    words: int
    links: float      # share of the words that stand in links
    heading: bool
    legal: bool
    in_article: bool
    in_margin: bool
    named: int        # 2 in a container called like a marginal one, 1 if only part of its name is
    readers: int      # the same for reader comments, which may hold articles of their own
    text: str = ""


class _Frame(NamedTuple):
    tag: str
    silent: bool
    article: bool
    margin: bool
    named: int
    readers: int


def _called(attrs: dict, names: frozenset) -> int:
    """2 if a class, id or role is one of ``names``, 1 if one is part of it."""
    given = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
    return 2 if names & set(given.split()) else int(bool(names & set(re.split(r"[^a-z]+", given))))


class _Blocks(HTMLParser):
    """Collects the text blocks of one page; unclosed and stray tags are fine."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack = [_Frame("", False, False, False, 0, 0)]
        self.parts: list[str] = []
        self.linked = self.in_link = 0
        self.heading = False

    def flush(self) -> None:
        words = "".join(self.parts).split()
        if words:
            top, text = self.stack[-1], " ".join(words)
            self.blocks.append(Block(len(words), min(1.0, self.linked / len(words)), self.heading, bool(_LEGAL.search(text)),
                                     top.article, top.margin, top.named, top.readers, text))
        self.parts, self.linked = [], 0

    def close_tag(self, tag: str, within: frozenset = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.in_link = 1
        if tag == "br":
            self.parts.append(" ")
        if tag in _EMPTY and tag != "hr" or tag in _INLINE:
            return
        self.flush()
        if tag == "hr":
            return
        self.in_link = int(self.in_link and tag not in ("p", "li", "article", "section"))
        if self.stack[-1].tag == "p":
            self.stack.pop()
        if tag == "li":
            self.close_tag("li", frozenset(("ul", "ol", "menu")))
        top, attrs = self.stack[-1], dict(attrs)
        opens = tag in _ARTICLE and not top.article
        whole = opens or tag in ("html", "body")  # names of what holds the article say nothing of it
        margin = tag in _MARGIN or top.margin and not opens or tag == "header" and not top.article
        named = 0 if whole else max(top.named, _called(attrs, _MARGIN_NAMES))
        readers = top.readers if tag in ("html", "body") else max(top.readers, _called(attrs, _READER_NAMES))
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(_HIDDEN.search(attrs.get("style") or ""))
        self.stack.append(_Frame(tag, top.silent or tag in _SILENT or hidden, top.article or opens, margin, named, readers))
        self.heading = tag in _HEADINGS

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash, except on elements that are empty anyway

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        if tag in _INLINE or tag in _EMPTY:
            return
        self.flush()
        self.close_tag(tag)
        self.heading = False

    def handle_data(self, data):
        if not self.stack[-1].silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[Block]:
    """Flat text blocks of a page, in order, with character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row of FEATURES per block."""
    own = np.array([b[:8] for b in blocks], float).reshape(-1, 8)
    if len(own) and own[:, 5].all():
        own[:, 5] = 0  # a form or menu around the whole page tells nothing apart
    edge, size = np.zeros((1, 2)), own[:, :2]
    article = (own[:, 4] > 0) & (own[:, 5] == 0) & (own[:, 7] < 2)
    return np.hstack([size, np.vstack([edge, size[:-1]]), np.vstack([size[1:], edge]) if len(blocks) else size, own[:, 2:],
                      article.any() * (1 - own[:, 4:5])])


class Node(NamedTuple):
    """A decision: rows whose feature is at most the limit go left. A leaf has no branches."""
    main: bool
    feature: int = 0
    limit: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None


def learn_tree(x: np.ndarray, y: np.ndarray, depth: int = 20, leaf: int = 10) -> Node:
    """Decision tree that lowers Gini impurity greedily, with ``leaf`` rows or more to a leaf; ties go to the first feature."""
    n, main, best = len(y), bool(y.mean() >= 0.5), None
    least = n * y.mean() * (1 - y.mean()) - 1e-9
    for feature in range(x.shape[1]) if depth else ():
        order = np.argsort(x[:, feature], kind="stable")
        values, ones = x[order, feature], np.cumsum(y[order])[:-1]
        left = np.arange(1, n)
        impurity = ones * (1 - ones / left) + (y.sum() - ones) * (1 - (y.sum() - ones) / (n - left))
        impurity[(values[1:] == values[:-1]) | (np.minimum(left, n - left) < leaf)] = np.inf
        if len(impurity) and impurity.min() < least - 1e-9:
            at = int(impurity.argmin())
            least, best = impurity[at], (feature, (values[at] + values[at + 1]) / 2)
    if best is None:
        return Node(main)
    left = x[:, best[0]] <= best[1]
    return Node(main, *best, learn_tree(x[left], y[left], depth - 1, leaf),
                learn_tree(x[~left], y[~left], depth - 1, leaf))


def example_blocks(kinds: str = KINDS, layouts: str = LAYOUTS, copies: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of made-up pages, ``copies`` of every layout."""
    table, random = {r["kind"]: r for r in csv.DictReader(io.StringIO(kinds))}, Random(1)
    x, y = [], []
    for layout in layouts.strip().splitlines() * copies:
        blocks = []
        for name, times, *place in (part.split() for part in layout.split(",")):
            kind, place = table[name], place[0].split("+") if place else []
            for _ in range(random.randint((int(times) + 1) // 2, int(times))):
                least, most = float(kind["least_links"]), float(kind["most_links"])
                blocks.append(Block(
                    random.randint(int(kind["least_words"]), int(kind["most_words"])), random.choice([least, most, random.uniform(least, most)]),
                    kind["heading"] == "1", kind["legal"] == "1", "article" in place, "margin" in place,
                    2 if "named" in place else int("partly" in place), 2 if "readers" in place else 0))
                y.append(int(kind["main"]))
        x.append(features(blocks))
    return np.vstack(x), np.array(y)


def main_text(html: str, tree: Node) -> str:
    """Main text of one page: its article blocks, separated by blank lines."""
    blocks, kept = text_blocks(html), []
    for block, row in zip(blocks, features(blocks)):
        node = tree
        while node.left:
            node = node.left if row[node.feature] <= node.limit else node.right
        if node.main:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, kinds: str = KINDS, layouts: str = LAYOUTS) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and add ``n_chars``.

    The whole of each page is read. White space inside a block becomes one
    space, and blocks are joined in page order by an empty line. A null or
    empty page, or one without article text, gives an empty text. Other columns
    stay; ones named ``text`` or ``n_chars`` are replaced. Repeated rows give
    repeated texts, an empty table an empty result. ``kinds`` and ``layouts``
    are the labelled blocks and pages that the classifier learns from.
    """
    pages = pages.drop("text", "n_chars")
    tree, names = learn_tree(*example_blocks(kinds, layouts)), [c for c in pages.columns if c != "html"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [main_text(h, tree) if h else "" for h in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in names), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    [*names, "text", "n_chars"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    return pages.mapInArrow(rows, ", ".join([*schema, "text string", "n_chars long"]))

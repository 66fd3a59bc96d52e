"""Main text of web pages from flat text blocks and a small decision tree.

A page becomes a list of text blocks. Each is described by its number of words
and its share of linked words, by those of the blocks before and after it, and by
what it stands in. A decision tree trained on the labelled blocks below tells
which belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"|<[!?][^>]*>|</?[a-z]?[^<>]*\Z", re.I | re.S)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that may lack an end tag: the start of another block ends a paragraph or headline, and that of a
# neighbour ends these.
_ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_ARTICLE = {"article", "main"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
_ARTICLE_NAME = re.compile(r"\b(?:article|post|entry|story|main)(?:[-_]?(?:body|content|text))?\b", re.I)
_ASIDE_NAME = re.compile(
    r"(?:^|[\s\"'=_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|comments?|"
    r"disqus|respon[ds]e?|replies|sidebar|widget|menu|nav\w*|breadcrumbs?|footer|masthead|header|share|sharing|"
    r"social|newsletter|subscri\w+|related|recommend\w*|login|search)(?=$|[\s\"'_-])", re.I)
# Names that tell the state of a page or wrapper, such as has-sidebar or menu-open, not what an element is.
_STATE_NAME = re.compile(r"(?:has|with|without|no|is|show|hide)[-_].*|.*[-_](?:open|opened|closed|collapsed|expanded|"
                         r"hidden|visible|enabled|disabled|active|fixed|sticky|left|right)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

COLUMNS = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside")
# Labelled blocks: the columns above, then 1 for the article's text. `links` is the share of linked words.
LABELLED = np.array([
    # articles: headline, long and short paragraphs, a paragraph of links
    (9, 0.0, 6, 1.0, 80, 0.0, 1, 0, 1), (80, 0.0, 9, 0.0, 60, 0.0, 1, 0, 1), (60, 0.1, 80, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 60, 0.1, 45, 0.0, 1, 0, 1), (45, 0.3, 2, 0.0, 12, 0.0, 1, 0, 1), (12, 1.0, 45, 0.3, 1, 0.0, 1, 0, 1),
    (1, 0.0, 12, 0.5, 10, 0.1, 1, 0, 1), (150, 0.0, 8, 0.0, 9, 0.5, 1, 0, 1), (4, 0.0, 1, 1.0, 7, 0.0, 1, 0, 1),
    # the last block of a page, the only one, and those before a menu or a paragraph of links
    (55, 0.0, 70, 0.0, 0, 0.0, 1, 0, 1), (3, 0.0, 40, 0.0, 0, 0.0, 1, 0, 1), (8, 1.0, 50, 0.0, 0, 0.0, 1, 0, 1),
    (65, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (50, 0.0, 60, 0.0, 1, 1.0, 1, 0, 1),
    (4, 0.0, 9, 0.0, 2, 1.0, 1, 0, 1), (35, 0.1, 0, 0.0, 12, 1.0, 1, 0, 1), (6, 1.0, 2, 1.0, 3, 1.0, 1, 0, 1),
    # short paragraphs, also beside links
    (4, 0.0, 5, 0.0, 3, 0.0, 1, 0, 1), (5, 0.0, 3, 1.0, 4, 0.0, 1, 0, 1), (3, 1.0, 4, 0.0, 5, 0.0, 1, 0, 1),
    (5, 0.0, 1, 1.0, 0, 0.0, 1, 0, 1), (4, 0.5, 2, 1.0, 1, 1.0, 1, 0, 1), (2, 1.0, 1, 1.0, 60, 0.0, 1, 0, 1),
    # inside an article, yet not its text: sharing bars, adverts, comments, forms
    (3, 1.0, 80, 0.0, 60, 0.0, 1, 1, 0), (12, 0.0, 60, 0.0, 45, 0.0, 1, 1, 0), (70, 0.0, 30, 0.0, 25, 0.0, 1, 1, 0),
    (5, 0.0, 90, 0.0, 2, 0.0, 1, 1, 0), (2, 0.5, 5, 0.0, 40, 0.0, 1, 1, 0),
    # pages without an article element: text runs in long blocks with few links
    (70, 0.0, 6, 0.0, 55, 0.1, 0, 0, 1), (55, 0.1, 70, 0.0, 30, 0.0, 0, 0, 1), (30, 0.0, 55, 0.1, 18, 0.0, 0, 0, 1),
    (18, 0.0, 30, 0.0, 65, 0.0, 0, 0, 1), (6, 0.0, 40, 0.0, 70, 0.0, 0, 0, 1), (3, 0.0, 70, 0.0, 50, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 9, 0.0, 0, 0, 0), (9, 0.0, 2, 1.0, 5, 0.8, 0, 0, 0),
    (5, 0.8, 9, 0.0, 1, 1.0, 0, 0, 0), (25, 0.9, 3, 1.0, 20, 0.9, 0, 0, 0), (7, 0.0, 1, 1.0, 4, 0.0, 0, 0, 0),
    (4, 0.0, 7, 0.0, 0, 0.0, 0, 0, 0), (8, 0.4, 65, 0.0, 0, 0.0, 0, 0, 0),
    # such pages too end in their text, have a single block, or go on with a menu
    (60, 0.0, 70, 0.0, 0, 0.0, 0, 0, 1), (45, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (50, 0.0, 60, 0.0, 1, 1.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 60, 0.0, 0, 0, 0), (3, 1.0, 0, 0.0, 70, 0.0, 0, 0, 0), (40, 0.9, 2, 1.0, 55, 0.0, 0, 0, 0),
    (60, 0.0, 1, 1.0, 50, 0.0, 0, 0, 1), (45, 0.0, 2, 1.0, 0, 0.0, 0, 0, 1), (70, 0.1, 5, 1.0, 1, 1.0, 0, 0, 1),
    # menus, sidebars, notices, footers
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (9, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (40, 0.0, 12, 0.0, 0, 0.0, 0, 1, 0),
    (60, 0.0, 8, 0.2, 70, 0.0, 0, 1, 0), (15, 0.2, 60, 0.0, 0, 0.0, 0, 1, 0), (3, 0.0, 15, 0.0, 80, 0.0, 0, 1, 0),
])


@dataclass
class Node:
    """A leaf with a label, or a split: rows at most `limit` in `column` go to `low`."""

    label: bool
    column: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(rows: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by the Gini measure over rows whose last column is the label; ties take the first column."""
    x, y = rows[:, :-1], rows[:, -1]
    leaf = Node(bool(y.mean() >= 0.5))
    if depth == 0 or len(np.unique(y)) == 1:
        return leaf
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None)
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low]))
            if impurity < best[0] - 1e-12:
                best = (impurity, (column, limit, low))
    if best[1] is None:
        return leaf
    column, limit, low = best[1]
    return Node(leaf.label, column, float(limit), grow(rows[low], depth - 1), grow(rows[~low], depth - 1))


@cache
def block_tree() -> Node:
    return grow(LABELLED)


def is_article(tree: Node, features: tuple) -> bool:
    while tree.low:
        tree = tree.low if features[tree.column] <= tree.limit else tree.high
    return tree.label


def _standing(tag: str, attributes: str, above: tuple[bool, bool]) -> tuple[bool, bool]:
    """Whether text in this element stands in an article, and whether in something beside the text."""
    article, aside = above
    names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)) if attributes else ""
    if names:
        names = " ".join(n for n in names.split() if not _STATE_NAME.fullmatch(n))
    if tag in _HEADINGS:
        return above
    if tag in _ARTICLE and names and _ASIDE_NAME.search(names):
        return True, True   # a reader's comment, for instance
    if tag in _ARTICLE or names and not aside and _ARTICLE_NAME.fullmatch(names):
        return True, aside
    if tag in _ASIDE or tag == "header" and not article or names and _ASIDE_NAME.search(names):
        return article, True
    return above


def text_blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """(text, share of linked words, in an article, beside the text) of each block in page order."""
    blocks, parts, linked, total = [], [], 0, 0
    stack: list[tuple[str, tuple[bool, bool]]] = [("", (False, False))]
    in_link, at = False, 0

    def close() -> None:
        nonlocal parts, linked, total
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, linked / max(total, 1), *stack[-1][1]))
        parts, linked, total = [], 0, 0

    def add(text: str) -> None:
        nonlocal linked, total
        if text:
            parts.append(text)
            words = len(text.split())
            total += words
            linked += words * in_link

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        if not tag:
            continue
        # Inline elements only count if they mark something beside the text, and inside such a one.
        inline = tag in _INLINE
        if inline and not (m[4] and _standing(tag, m[4], stack[-1][1]) != stack[-1][1]) and all(t != tag for t, _ in stack):
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if tag in _EMPTY:
            continue
        if not m[2]:
            ended = _ENDED_BY_NEXT.get(tag, set())
            while not inline and (stack[-1][0] == "p" or stack[-1][0] in _HEADINGS or stack[-1][0] in ended):
                stack.pop()
            stack.append((tag, _standing(tag, m[4], stack[-1][1])))
        elif any(t == tag for t, _ in stack):
            while stack.pop()[0] != tag:
                pass
    add(page[at:])
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The article's text, blocks joined by one space; empty for a null or empty page."""
    blocks = text_blocks(page or "")
    shape = [(0, 0.0)] + [(len(text.split()), links) for text, links, *_ in blocks] + [(0, 0.0)]
    tree = block_tree()
    return " ".join(text for k, (text, _, article, aside) in enumerate(blocks)
                    if is_article(tree, (*shape[k + 1], *shape[k], *shape[k + 2], article, aside)))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row, from its whole html; a null page has an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return (pages.select(pages.page_id.cast("long").alias("page_id"), pages.url.cast("string").alias("url"), "html")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))

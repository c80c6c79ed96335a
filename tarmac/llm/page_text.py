"""Extracts the main text of web pages from their flat sequence of text blocks.

A page is cut at its block-level tags. Each block is described by its word count
and link density, those of the blocks before and after it, and whether it stands in
an element made for menus, notices, adverts, forms or comments. A decision tree
trained on a small labelled table of such blocks tells main text from the rest.
Null and empty pages, and pages without main text, give an empty text.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "aside", "article")

#: Blocks seen on typical pages, with the features above and whether they are main text.
LABELLED_BLOCKS = (
    # Paragraphs, short and long, in an article or on a page without one.
    (85, 0.00, 60, 0.0, 70, 0.0, 0, 1, True),
    (40, 0.05, 9, 0.0, 55, 0.0, 0, 1, True),
    (12, 0.00, 80, 0.0, 90, 0.1, 0, 1, True),
    (3, 0.00, 45, 0.0, 62, 0.0, 0, 1, True),
    (1, 0.00, 30, 0.0, 25, 0.0, 0, 1, True),
    (1, 0.00, 0, 0.0, 0, 0.0, 0, 1, True),
    (22, 0.45, 50, 0.1, 48, 0.0, 0, 1, True),
    (4, 1.00, 75, 0.0, 40, 0.0, 0, 1, True),
    (30, 0.00, 50, 0.0, 4, 0.0, 0, 1, True),
    (2, 0.00, 40, 0.0, 3, 0.0, 0, 1, True),
    (3, 0.00, 2, 0.0, 4, 0.0, 0, 1, True),
    (2, 1.00, 5, 0.0, 1, 1.0, 0, 1, True),
    (4, 0.00, 6, 1.0, 0, 0.0, 0, 1, True),
    (10, 0.00, 20, 0.0, 3, 1.0, 0, 1, True),
    (50, 0.00, 20, 0.0, 3, 1.0, 0, 1, True),
    (6, 0.00, 3, 0.0, 1, 1.0, 0, 1, True),
    (4, 0.00, 2, 1.0, 5, 1.0, 0, 1, True),
    (60, 0.00, 2, 1.0, 1, 1.0, 0, 1, True),
    (64, 0.02, 58, 0.0, 12, 0.9, 0, 0, True),
    (90, 0.10, 3, 1.0, 77, 0.0, 0, 0, True),
    (35, 0.00, 41, 0.0, 38, 0.1, 0, 0, True),
    (18, 0.00, 52, 0.0, 66, 0.0, 0, 0, True),
    (25, 0.00, 0, 0.0, 0, 0.0, 0, 0, True),
    (55, 0.00, 60, 0.0, 4, 0.5, 0, 0, True),
    (45, 0.00, 62, 0.0, 0, 0.0, 0, 0, True),
    (30, 0.00, 5, 0.0, 3, 0.0, 0, 0, True),
    # Headlines before and between paragraphs.
    (8, 0.00, 2, 1.0, 60, 0.0, 0, 1, True),
    (6, 0.00, 70, 0.0, 45, 0.0, 0, 1, True),
    (7, 0.00, 1, 1.0, 58, 0.0, 0, 0, True),
    (5, 0.00, 64, 0.0, 72, 0.0, 0, 0, True),
    # Menus, link lists and breadcrumbs, marked as such or not.
    (1, 1.00, 1, 1.0, 1, 1.0, 1, 0, False),
    (2, 1.00, 0, 0.0, 1, 1.0, 1, 0, False),
    (2, 1.00, 1, 1.0, 3, 1.0, 0, 0, False),
    (9, 0.95, 2, 1.0, 80, 0.0, 0, 0, False),
    (14, 0.80, 66, 0.0, 5, 1.0, 0, 0, False),
    (3, 1.00, 85, 0.0, 4, 1.0, 0, 0, False),
    (1, 1.00, 9, 0.0, 1, 1.0, 0, 0, False),
    (1, 1.00, 30, 0.0, 1, 1.0, 0, 0, False),
    # Notices, adverts, sidebars, comments and forms, short and long.
    (28, 0.00, 2, 1.0, 50, 0.0, 1, 0, False),
    (9, 0.00, 1, 1.0, 11, 0.0, 1, 0, False),
    (75, 0.00, 60, 0.0, 55, 0.0, 1, 0, False),
    (31, 0.10, 92, 0.0, 44, 0.0, 1, 1, False),
    (6, 0.00, 70, 0.0, 25, 0.0, 1, 1, False),
    (1, 0.00, 47, 0.0, 66, 0.0, 1, 1, False),
    (50, 0.00, 12, 0.0, 9, 0.0, 1, 1, False),
    # Footers and credits on pages without marks.
    (4, 0.00, 3, 1.0, 0, 0.0, 0, 0, False),
    (3, 0.00, 2, 1.0, 4, 1.0, 0, 0, False),
    (5, 0.40, 6, 1.0, 0, 0.0, 0, 0, False),
    (2, 0.00, 4, 1.0, 3, 0.9, 0, 0, False),
)


def grown(x: np.ndarray, y: np.ndarray):
    """A decision tree as nested ``(feature, threshold, below, above)``, or a leaf's label.

    Splits where the Gini impurity falls most, until every leaf is pure.
    """
    if y.all() or not y.any():
        return bool(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = x[:, feature] < threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[below], y[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), below)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, threshold, below = best
    return feature, threshold, grown(x[below], y[below]), grown(x[~below], y[~below])


@lru_cache(maxsize=1)
def block_tree():
    """The tree trained on the labelled blocks."""
    table = np.array(LABELLED_BLOCKS, float)
    return grown(table[:, :-1], table[:, -1] == 1)


def is_main(tree, features: tuple) -> bool:
    """The tree's label for one block."""
    while not isinstance(tree, bool):
        feature, threshold, below, above = tree
        tree = below if features[feature] < threshold else above
    return tree


# Comments, then elements whose content is no markup and ends with their end tag or the page, then any other tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?][^>]*+>",
    re.I | re.S,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn del em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Their content is no text. Without an end tag they hide nothing.
_HIDDEN = frozenset("noscript template svg iframe".split())
_NESTING = frozenset("article aside body div footer form header main nav section ul ol dl table select button fieldset dialog".split())
_ASIDE_TAGS = frozenset("aside footer form nav select button fieldset dialog".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s\"'=_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s\"'_-])",
    re.I,
)
# Names of readers' comments, which may well be longer than the text that they are about.
_REPLIES = re.compile(r"(?:^|\s)(?:comments?|replies|respond|disqus)(?:[_-](?:area|list|section|thread|wrapper))?(?=$|\s)", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _asides(parents: list[int], kinds: list[str], words: list[int]) -> list[bool]:
    """For the page and its marked elements, parents first: whether text directly in them is aside.

    ``kinds`` are "page", "article" (or main), "aside", and "wrapper" for a form or an
    element with an aside's name. A wrapper that holds most of the page's words is no
    aside, unless the longest article stands apart from it. What stands around that
    article does not make it an aside, if it is longer than all text outside of marks.
    """
    count = len(parents)
    held, marked = list(words), [False] * count
    for i in range(count - 1, 0, -1):
        held[parents[i]] += held[i]
    for i in range(1, count):
        marked[i] = marked[parents[i]] or kinds[i] != "article"
    plain = sum(n for n, mark in zip(words, marked) if not mark)
    longest = max((i for i in range(count) if kinds[i] == "article"), key=lambda i: held[i], default=0)
    if marked[longest] and held[longest] <= plain:
        longest = 0
    around, i = {0}, longest
    while i:
        around.add(i)
        i = parents[i]
    within, aside = [False] * count, [False] * count
    for i in range(1, count):
        within[i] = longest > 0 and (i == longest or within[parents[i]])
        if kinds[i] == "article":
            aside[i] = aside[parents[i]] and i not in around
        else:
            apart = longest > 0 and i not in around and not within[i]
            aside[i] = aside[parents[i]] or kinds[i] == "aside" or 2 * held[i] <= held[0] or apart
    return aside


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """The page's non-empty text blocks: text, words, linked words, in an aside, in an article."""
    blocks, pieces, linked = [], [], 0
    open_tags: list[tuple[str, int, int]] = []  # tag, innermost marked element, in main (1) or in an article (2)
    parents, kinds, held = [0], ["page"], [0]  # the page and its marked elements
    link, at, hidden = False, 0, ""
    last_ends: dict[str, int] = {}  # where hidden elements end for the last time

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            linked += len(text.split()) if link else 0

    def close() -> None:
        nonlocal pieces, linked
        if text := " ".join("".join(pieces).split()):
            _, mark, article = open_tags[-1] if open_tags else ("", 0, 0)
            count = text.count(" ") + 1
            held[mark] += count
            blocks.append((text, count, min(linked, count), mark, article))
        pieces, linked = [], 0

    for tag in _MARKUP.finditer(page):
        ends, name = tag[2], (tag[3] or "").lower()
        if hidden:
            if ends and name == hidden:
                hidden, at = "", tag.end()
            continue
        add(page[at : tag.start()])
        at = tag.end()
        if name in _HIDDEN and not ends and not tag[4].endswith("/"):
            if name not in last_ends:
                last_ends[name] = max((m.start() for m in re.finditer(rf"</{name}\b[^>\"']*>", page, re.I)), default=-1)
            hidden = name if last_ends[name] >= at else ""
            continue
        if name == "a":
            link = not ends
        elif name == "br":
            pieces.append(" ")
        if not name or name in _INLINE:
            continue
        close()
        link = False
        if name not in _NESTING:
            continue
        if ends:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif not tag[4].endswith("/"):
            _, mark, article = open_tags[-1] if open_tags else ("", 0, 0)
            names = [n.strip("\"'") for n in _NAMES.findall(tag[4])] if name != "body" else []
            own = ["article"] if name in ("article", "main") else []
            if name in _ASIDE_TAGS - {"form"} or (name == "header" and not article) or any(map(_REPLIES.search, names)):
                own.append("aside")
            elif name == "form" or any(map(_ASIDE_NAMES.search, names)):
                own.append("wrapper")
            for kind in own:
                parents.append(mark)
                kinds.append(kind)
                held.append(0)
                mark = len(kinds) - 1
            open_tags.append((name, mark, max(article, {"main": 1, "article": 2}.get(name, 0))))
    if not hidden:
        add(page[at:])
    close()
    aside = _asides(parents, kinds, held)
    # Where main holds an article, the rest of it is as good as outside.
    inside = lambda part: sum(count for _, count, _, mark, article in blocks if article == part and not aside[mark])
    least = 2 if inside(2) > inside(1) else 1
    return [(text, count, links, int(aside[mark]), int(article >= least)) for text, count, links, mark, article in blocks]


def main_blocks(page: str) -> list[str]:
    """The texts of the blocks that the tree takes for main text, in page order."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    return [
        text
        for i, (text, _, _, aside, article) in enumerate(blocks)
        if is_main(block_tree(), (*shape[i + 1], *shape[i], *shape[i + 2], aside, article))
    ]


def main_text(page: Column) -> Column:
    """The main text of each page, its blocks joined by an empty line."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(["\n\n".join(main_blocks(p.as_py() or "")) for p in pages], pa.string())

    return extract(page)

"""Extract the main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block is described by its
own number of words and share of linked words, by those of the blocks before
and after it, and by the kind of container it stands in.  A decision tree,
trained on a small labelled table of blocks, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is no text for readers, or text to fill in.
SILENT = "template svg math object select option button"
#: Such elements that hold plain characters up to their end tag, whatever these look like.
RAW = "script style noscript iframe textarea title"
#: Elements in which a tag may close itself.
FOREIGN = "svg math"
#: Elements that do not end a block.
INLINE = """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
output progress q ruby rp rt s samp small span strike strong sub sup time tt u var wbr"""
#: Elements that hold what surrounds an article.
AROUND = "nav header footer aside form menu dialog"
#: Words in class, id and role values that name such parts.
AROUND_NAMES = """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer form header menu masthead modal nav navbar navigation newsletter notice notices popup promo promoted related
reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"""
VOID = "area base br col embed hr img input link meta param source track wbr"
SILENT, RAW, FOREIGN, INLINE = (frozenset(x.split()) for x in (SILENT, RAW, FOREIGN, INLINE))
AROUND, AROUND_NAMES, VOID = (frozenset(x.split()) for x in (AROUND, AROUND_NAMES, VOID))

# A quote that nothing closes is a character like others.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z]+")
#: Parts of names after which comes what a page has elsewhere, as in ``post-with-sidebar``.
ELSEWHERE = {"has", "with", "no", "without"}
#: Parts that may stand beside those of AROUND_NAMES; others, as in ``header-image``, name something else.
BESIDE = frozenset("""area bar block body bottom box column container first global group inner item items left link links
list lower main outer panel primary region right row secondary section site slot top unit upper wrap wrapper""".split())


@dataclass
class Block:
    text: str
    words: int
    linked: int
    around: bool
    article: bool


def names_surroundings(attributes: str) -> bool:
    """Whether a class, id or role as a whole names a part that surrounds articles."""
    values = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMED.finditer(attributes)).lower().split()
    for parts in map(_PARTS.findall, values):
        own = list(takewhile(lambda part: part not in ELSEWHERE, parts))
        if not AROUND_NAMES.isdisjoint(own) and AROUND_NAMES.union(BESIDE).issuperset(own):
            return True
    return False


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order; white space inside a block is one space."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, bool]] = []  # with whether each marks what surrounds the article
    opened: Counter = Counter()  # the same by name
    links = around = articles = silent = at = 0
    has_article = False

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(p).split()) for p, link in parts if link)
            found.append(Block(text, len(text.split()), linked, around > 0, articles > 0))
        parts.clear()

    def leave() -> str:
        nonlocal links, around, articles, silent
        last, marks = open_tags.pop()
        opened[last] -= 1
        links, around, articles = links - (last == "a"), around - marks, articles - (last in ("article", "main"))
        silent -= last in SILENT
        return last

    while at < len(page):
        tag = _TAG.search(page, at)
        if not silent:
            parts.append((page[at : tag.start() if tag else len(page)], links > 0))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append((" ", False))
        elif name not in INLINE:
            close()
        if tag[1]:
            if opened[name]:
                while leave() != name:
                    pass
        elif tag[3].endswith("/") and (name in FOREIGN or any(opened[n] for n in FOREIGN)):
            continue
        elif name in RAW:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and name != "p":
            if name in ("option", "optgroup") and open_tags and open_tags[-1][0] == "option":
                leave()
            marks = name in AROUND and not (name == "header" and articles)
            marks = marks or name not in ("html", "body", "main") and names_surroundings(tag[3])
            if name in ("article", "main") and not marks and not has_article:
                # What holds the article does not surround it, whatever it is called.
                has_article, around = True, 0
                open_tags[:] = [(n, False) for n, _ in open_tags]
            open_tags.append((name, marks))
            opened[name] += 1
            links, around, articles = links + (name == "a"), around + marks, articles + (name in ("article", "main"))
            silent += name in SILENT
    close()
    return found


#: Blocks labelled by hand: words and percent of them linked, of the block before, the block
#: itself and the one after; whether it stands in surroundings; its place (1 inside an article
#: element, -1 outside the one that the page has, 0 if there is none); and whether it is article text.
LABELLED = """
0 0 1 100 1 100 1 -1 0
1 100 1 100 9 0 1 -1 0
1 100 9 0 12 0 1 -1 0
9 0 14 0 80 0 0 1 1
12 0 80 0 45 0 0 1 1
80 0 2 0 60 0 0 1 1
60 0 1 0 11 0 0 1 1
45 0 150 3 20 5 0 1 1
150 0 30 40 90 0 0 1 1
20 0 6 100 70 0 0 1 1
90 0 11 0 0 0 1 -1 0
70 0 25 0 4 50 1 1 0
40 0 120 0 60 0 1 1 0
30 0 8 100 3 0 1 1 0
60 0 15 0 30 0 0 -1 0
1 100 22 0 10 0 0 -1 0
0 0 40 10 15 0 0 -1 0
5 100 3 0 200 0 0 -1 0
0 0 2 100 3 100 0 0 0
3 100 4 100 2 100 0 0 0
2 100 5 80 8 0 0 0 0
3 100 6 0 5 100 0 0 0
4 100 8 0 3 100 0 0 0
2 100 7 0 60 0 0 0 1
0 0 9 0 75 0 0 0 1
7 0 60 0 90 2 0 0 1
60 0 90 4 40 0 0 0 1
75 0 4 0 55 0 0 0 1
90 0 40 12 5 100 0 0 1
55 0 18 0 33 0 0 0 1
40 0 5 100 4 100 0 0 0
33 0 12 70 3 100 0 0 0
5 100 30 85 4 100 0 0 0
4 100 25 60 12 90 0 0 0
4 100 6 0 0 0 0 0 0
3 90 5 0 4 80 0 0 0
12 90 28 0 50 0 0 0 1
50 0 28 0 3 100 0 0 1
3 100 35 5 2 100 0 0 1
0 0 50 0 0 0 0 0 1
0 0 50 0 10 0 1 0 0
80 0 35 0 60 0 1 0 0
60 0 9 0 80 0 1 0 0
2 100 100 0 3 100 1 0 0
14 0 6 0 3 0 0 1 1
6 0 3 0 25 0 0 1 1
3 0 25 0 1 0 0 1 1
25 0 1 0 200 0 0 1 1
1 0 200 0 9 0 0 1 1
200 0 9 0 14 0 0 1 1
0 0 12 0 4 0 0 1 1
12 0 4 0 10 0 0 1 1
3 100 7 0 18 0 0 1 1
6 0 2 0 9 0 0 1 1
9 0 13 0 7 0 0 1 1
16 0 28 0 11 0 0 1 1
28 0 5 20 16 0 0 1 1
5 0 60 0 0 0 0 1 1
15 100 9 0 8 0 0 1 1
8 0 7 0 2 100 0 1 1
35 0 3 0 1 100 0 1 1
10 0 1 0 12 0 0 1 1
1 100 6 0 10 0 1 -1 0
1 100 15 0 6 0 1 -1 0
5 0 17 0 20 0 1 -1 0
45 0 10 0 0 0 1 -1 0
15 0 8 0 0 0 1 -1 0
3 0 14 0 30 0 1 -1 0
20 0 30 0 40 0 1 -1 0
30 0 40 0 35 0 1 0 0
40 0 35 0 12 0 1 0 0
8 0 60 0 45 0 1 0 0
90 0 18 0 70 0 1 1 0
25 0 70 0 30 0 1 1 0
3 0 30 0 25 0 1 0 0
9 0 25 0 50 0 1 1 0
50 0 65 0 80 0 1 0 0
30 0 20 0 40 0 0 -1 0
3 100 60 95 4 100 0 0 0
40 90 80 92 30 95 0 0 0
70 0 45 85 60 0 0 0 0
60 0 40 80 3 100 0 0 0
20 100 120 90 15 100 0 0 0
90 0 70 75 50 0 0 0 0
45 0 12 0 70 0 0 0 1
60 10 20 25 50 0 0 0 1
3 100 45 30 60 5 0 0 1
80 0 70 20 90 10 0 0 1
12 0 45 0 60 0 0 -1 0
70 0 60 0 25 0 0 -1 0
"""


def features(page: list[Block]) -> np.ndarray:
    """One row per block, in the columns of LABELLED without the label."""
    has_article = any(b.article for b in page)
    own = [(b.words, 100 * b.linked / b.words) for b in page]
    sides = [(0, 0), *own, (0, 0)]
    # Where surroundings hold all there is, they are only a wrapper.
    wrapped = all(b.around for b in page) and not has_article
    place = [(b.around and not wrapped, 1 if b.article else -has_article) for b in page]
    return np.array([(*sides[i], *own[i], *sides[i + 2], *place[i]) for i in range(len(page))], float).reshape(len(page), 8)


def grown(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: the majority label, or (column, threshold, tree up to it, tree above it).

    Each split is the one that leaves the least Gini impurity.
    """
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= threshold
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, column, float(threshold), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, threshold, low = best
    return column, threshold, grown(rows[low], labels[low]), grown(rows[~low], labels[~low])


@cache
def block_tree() -> tuple | bool:
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return grown(table[:, :-1], table[:, -1] == 1)


def is_text(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        column, threshold, low, high = tree
        tree = low if row[column] <= threshold else high
    return tree


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line; empty for null, empty and text-free pages.

    Pages are read whole in one pass, so the time follows their length.
    Repeated pages give the same text each.
    """
    found = blocks(page or "")
    tree = block_tree()
    return "\n".join(block.text for block, row in zip(found, features(found), strict=True) if is_text(tree, row))


def extracted(pages: Column) -> Column:
    """``main_text`` of each page."""

    @F.pandas_udf("string")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([main_text(page) for page in texts], dtype="object")

    return each(pages)

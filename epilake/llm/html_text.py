"""Extract the main text of web pages.

A page is cut into flat blocks of text at its block elements. Each block is
described by its words, its share of linked words, the same for the blocks
before and after it, and whether it stands in an element for the article or in
one for something else. A decision tree, trained on the small table below,
tells the article's blocks from menus, notices and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labelled blocks. Words and link share of the block, of the one before and of the one after;
#: whether it stands in the article element; in a menu, form, advert or the like; and whether it is main text.
LABELLED_BLOCKS = """
words links  words links  words links  article aside  main
   45  0.00     38  0.02     60  0.00        1     0     1
    1  0.00     52  0.00     47  0.03        1     0     1
    3  0.00      0  0.00     41  0.00        1     0     1
    6  0.00      8  0.00      0  0.00        1     0     1
   12  0.25     33  0.00     29  0.10        1     0     1
    4  1.00     70  0.00     55  0.00        1     0     1
    2  1.00      5  0.00      3  0.00        1     0     1
   18  0.00     26  0.00      9  1.00        1     1     0
    7  0.86     44  0.00      6  1.00        1     1     0
   90  0.00     31  0.00     24  0.00        1     1     0
   35  0.05      2  0.00     12  0.00        1     1     0
    1  1.00      1  1.00      1  1.00        0     1     0
    5  0.00      1  1.00     40  0.00        0     1     0
   28  0.00     64  0.00      9  0.00        0     1     0
   75  0.02     20  0.00     18  0.00        0     1     0
   11  0.00     51  0.00      0  0.00        0     1     0
    9  0.00     55  0.00     60  0.00        0     1     0
   12  0.00     20  0.00     70  0.00        0     1     0
    6  0.00      0  0.00     80  0.00        0     1     0
   52  0.00     47  0.00     90  0.00        0     1     0
   30  0.00     40  0.00     50  0.00        1     1     0
   17  0.00     61  0.00     38  0.00        1     1     0
   48  0.04     36  0.00     55  0.00        0     0     1
   30  0.00      6  0.00     42  0.02        0     0     1
   22  0.10     61  0.00     17  0.00        0     0     1
   16  0.00     28  0.03     33  0.00        0     0     1
   58  0.00      2  1.00      3  1.00        0     0     1
    7  0.00      2  1.00     46  0.00        0     0     1
    5  0.00     39  0.00     44  0.00        0     0     1
    8  0.00     27  0.00     31  0.05        0     0     1
   40  0.00     15  0.00      0  0.00        0     0     1
   24  0.00     52  0.00      0  0.00        0     0     1
   61  0.03      0  0.00      0  0.00        0     0     1
   15  0.00      1  1.00     40  0.00        0     0     1
   15  0.00      1  1.00     40  0.00        1     0     1
    6  0.00      1  1.00     30  0.00        0     0     1
   16  0.00      2  1.00     13  0.00        0     0     1
   26  0.00      1  1.00     14  0.00        0     0     1
    2  1.00      1  1.00      2  1.00        0     0     0
    3  1.00     42  0.00      2  1.00        0     0     0
   14  0.90      3  1.00      5  1.00        0     0     0
   25  0.80     40  0.00      8  1.00        0     0     0
   40  0.75      6  1.00     35  0.00        0     0     0
    4  0.00      2  1.00      3  1.00        0     0     0
    6  0.00      5  0.00      2  1.00        0     0     0
    3  0.00      1  1.00      4  0.00        0     0     0
    5  0.20      4  0.50      0  0.00        0     0     0
"""

#: Elements whose content is never text of the page.
HIDDEN = "title script style noscript template textarea select button svg iframe object canvas math".split()
#: Elements that don't end a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside menu dialog".split())
ASIDE_WORDS = re.compile(
    r"(?i)(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?![a-z])"
)
MARKUP = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>|<(" + "|".join(HIDDEN) + r")(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-z][^>]*>"
)


#: Share of a page's text that makes an element its main part, whatever its class says.
MOST = 0.8
#: Words from which on a paragraph is no button or notice, whatever its class says.
LONG = 25


@dataclass
class Block:
    text: str
    words: int
    links: float
    article: bool
    aside: bool


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order; those without a word are left out.

    A form, or an element whose class names something beside the article, such
    as a sidebar, counts as that unless it holds the page's main or first article
    element or, if there is neither, most of the text. A long paragraph counts as
    text whatever its own class says.
    """
    found: list[Block] = []
    doubtful: list[tuple[int, ...]] = []  # for each block, where the forms and elements with such a class around it start
    holders: set[int] = set()
    marks = list(MARKUP.finditer(page, 0, page.rfind(">") + 1))  # behind the last one, nothing can be a tag
    starts = {name: m.start() for m in reversed(marks) if not m[2] and (name := (m[3] or "").lower()) in ("article", "main")}
    principal = starts.get("main", starts.get("article"))
    parts: list[str] = []
    linked, in_link = 0, False
    #: Name, in the article, in something beside it, a marked paragraph, and the starts of doubtful elements around.
    open_elements: list[tuple[str, bool, bool, bool, tuple[int, ...]]] = []
    page_itself = ("", False, False, False, ())

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            _, article, aside, marked, around = open_elements[-1] if open_elements else page_itself
            found.append(Block(text, words, min(1.0, linked / words), article, aside or marked and words < LONG))
            doubtful.append(around)
        parts.clear()
        linked = 0

    at = 0
    for mark in marks:
        if mark.start() > at:
            parts.append(text := page[at : mark.start()])
            linked += len(text.split()) if in_link else 0
        at = mark.end()
        name = (mark[3] or "").lower()
        if name == "a":
            in_link = not mark[2]
        if not name or name in INLINE:
            continue
        close()
        if mark[2]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif name not in EMPTY:
            _, article, aside, _, around = open_elements[-1] if open_elements else page_itself
            if mark.start() == principal:
                holders = set(around)
            beside = name in ASIDE or name == "header" and not article
            by_class = name != "body" and bool(ASIDE_WORDS.search(mark[4]))
            if name != "p" or by_class:
                around = (*around, mark.start()) if name == "form" or by_class and name != "p" else around
                open_elements.append((name, article or name in ("article", "main"), aside or beside, name == "p", around))
        if name != "br":
            in_link = in_link and not mark[2]
    parts.append(page[at:])
    close()
    if principal is None:
        held: Counter[int] = Counter()
        for block, around in zip(found, doubtful, strict=True):
            held.update(dict.fromkeys(around, 0 if block.aside else block.words))
        holders = {start for start, words in held.items() if words >= MOST * sum(b.words for b in found if not b.aside)}
    for block, around in zip(found, doubtful, strict=True):
        block.aside = block.aside or any(start not in holders for start in around)
    return found


@dataclass
class Tree:
    """A node of a decision tree: rows with ``feature`` up to ``limit`` go to ``low``, others to ``high``."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def says(self, row: list[float]) -> bool:
        node = self
        while node.low and node.high:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.main


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Split where the Gini impurity falls most, until the rows of a node agree."""
    node = Tree(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return node
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            splits.append((impurity(labels[low]) + impurity(labels[~low]), feature, limit))
    if splits:
        _, node.feature, node.limit = min(splits)
        low = rows[:, node.feature] <= node.limit
        node.low, node.high = grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)
    return node


@cache
def trained_tree() -> Tree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]], dtype=np.float64)
    return grow(table[:, :-1], table[:, -1])


def page_text(page: str | None) -> str:
    """The article of a page: its blocks of main text, joined by one space."""
    found, tree = blocks(page or ""), trained_tree()
    sizes = [(0.0, 0.0), *((float(b.words), b.links) for b in found), (0.0, 0.0)]
    rows = [[*sizes[i], *sizes[i - 1], *sizes[i + 1], b.article, b.aside] for i, b in enumerate(found, 1)]
    return " ".join(b.text for b, row in zip(found, rows, strict=True) if tree.says(row))


def main_text(page: Column | str) -> Column:
    """The main text of each HTML page; empty for a null page, an empty one and one without an article.

    Character references are decoded, and white space inside a block becomes
    one space. Nothing of the article is shortened or left out.
    """

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(p.as_py()) for p in pages], pa.string())

    return text(page)

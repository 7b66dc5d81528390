"""Main text of web pages: flat text blocks judged by a decision tree.

A page becomes a list of text blocks. What describes a block is its number of
words and the share of them inside links, the same of the blocks before and
after it, and its place: inside the page's article, inside parts whose markup
names them as something else (menus, adverts, comments), or neither. A decision
tree trained on the small table below tells main text from the rest.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is not shown or not prose.
HIDDEN = set("button datalist head iframe math noscript object option script select style svg template textarea title".split())
#: Elements that begin and end a text block.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that contain others and can name the place of their text.
CONTAINERS = BLOCKS - set("p h1 h2 h3 h4 h5 h6 hr dd dt li pre td th tr".split())
ASIDE = set("aside dialog footer form menu nav".split())
#: Words in a class, id or role that name a part as other than main text.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising advertorial adverts banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter"
    " notice notification pagination popup promo promotion recommended related replies respond search share sharing sidebar signup"
    " social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that end a name without saying what the part holds.
PARTS = set(
    "area bar block bottom box button buttons center column container content group inner item items left link links list main"
    " outer panel post posts right row section top wrap wrapper".split()
)
#: Names of parts whose articles are other texts than the page's own.
OTHER_ITEMS = set("comment comments disqus recommended related replies respond".split())
#: Places of text: in a part that only a class or id names as an aside, and in any other aside.
NAMED_ASIDE, OTHER_PART = -1, -2
#: How a block's place reads in the table below.
PLACES = {1: 1, 0: 0, NAMED_ASIDE: -0.5, OTHER_PART: -1}
_LACKS_OR_HAS = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S*")

#: Labelled blocks: words, link share, words and link share of the block before, of the block after,
#: place (1 article, 0 unnamed, -0.5 a layout part that only its class or id names as an aside,
#: -1 other part), and 1 for main text.
EXAMPLES = """
9 0.0 4 1.0 80 0.0 1 1
1 0.0 60 0.0 45 0.0 1 1
2 0.0 1 0.0 3 0.0 1 1
75 0.0 9 0.0 40 0.1 1 1
12 1.0 50 0.0 30 0.0 1 1
5 0.5 30 0.0 0 0.0 1 1
140 0.02 75 0.0 3 1.0 1 1
3 1.0 3 1.0 2 1.0 1 1
300 0.0 5 1.0 1 0.0 1 1
40 0.0 3 1.0 0 0.0 1 1
5 0.0 6 1.0 2 0.0 1 1
3 0.0 1 1.0 0 0.0 1 1
4 0.0 60 0.0 3 1.0 1 1
4 0.0 3 1.0 3 1.0 1 1
4 0.0 12 1.0 2 0.0 1 1
2 1.0 0 0.0 3 1.0 -1 0
3 1.0 2 1.0 9 0.0 -1 0
25 0.0 3 1.0 9 0.0 -1 0
90 0.0 60 0.0 70 0.0 -1 0
14 0.1 80 0.0 0 0.0 -1 0
1 0.0 30 0.0 2 0.0 -1 0
60 0.0 0 0.0 80 0.0 -1 0
8 0.0 9 0.0 80 0.0 -1 0
300 0.0 60 0.0 70 0.0 -1 0
250 0.05 0 0.0 0 0.0 -1 0
400 0.0 3 1.0 9 0.0 -1 0
150 0.0 5 0.0 3 1.0 -1 0
2 1.0 0 0.0 3 1.0 -0.5 0
25 0.0 3 1.0 9 0.0 -0.5 0
60 0.0 60 0.0 70 0.0 -0.5 0
90 0.5 0 0.0 80 0.0 -0.5 0
70 0.0 0 0.0 0 0.0 -0.5 0
150 0.0 60 0.0 70 0.0 -0.5 1
200 0.1 0 0.0 0 0.0 -0.5 1
400 0.0 3 1.0 9 0.0 -0.5 1
2 1.0 0 0.0 2 1.0 0 0
3 1.0 2 1.0 40 0.0 0 0
6 0.0 2 1.0 3 1.0 0 0
20 0.9 5 1.0 4 1.0 0 0
35 0.8 60 0.0 10 1.0 0 0
4 0.0 3 1.0 0 0.0 0 0
5 0.0 12 1.0 0 0.0 0 0
5 0.0 1 1.0 3 1.0 0 0
12 0.6 70 0.0 0 0.0 0 0
8 0.0 3 1.0 70 0.0 0 1
6 0.0 60 0.0 50 0.0 0 1
2 0.0 40 0.0 90 0.0 0 1
30 0.0 8 0.0 60 0.0 0 1
45 0.1 3 1.0 4 1.0 0 1
80 0.0 0 0.0 0 0.0 0 1
25 0.2 80 0.0 30 0.0 0 1
110 0.05 45 0.1 3 1.0 0 1
15 0.0 30 0.1 25 0.0 0 1
300 0.0 5 1.0 1 0.0 0 1
40 0.0 3 1.0 0 0.0 0 1
20 0.0 6 1.0 2 0.0 0 1
60 0.0 1 1.0 2 0.0 0 1
25 0.0 1 1.0 0 0.0 0 1
60 0.0 12 1.0 0 0.0 0 1
3 0.0 4 1.0 4 0.0 0 1
4 0.0 2 0.0 0 0.0 0 1
4 0.0 60 0.0 3 1.0 0 1
3 0.0 2 0.0 5 1.0 0 1
"""


_BROKEN_OFF = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


def _names(*values: str | None) -> set[str]:
    """What the names in attribute values stand for: their last words, as in ``cookie-notice`` or ``ads-left``.

    Earlier words only describe it: ``share-price`` is a price. What follows
    has-, with- or no- tells of another part.
    """
    found = set()
    for name in " ".join(value or "" for value in values).split():
        words = re.findall(r"[a-z]+", _LACKS_OR_HAS.sub("", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
        while len(words) > 1 and words[-1] in PARTS:
            words.pop()
        found.update(words[-1:])
    return found


class _Blocks(HTMLParser):
    """Collects ``(text, words, words in links, place)`` of each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, float]] = []
        self.open: list[tuple[str, int]] = []
        self.hidden: list[str] = []
        self.text: list[str] = []
        self.linked: list[str] = []
        self.in_link = False

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.found.append((" ".join(words), len(words), len(" ".join(self.linked).split()), PLACES[self.open[-1][1]] if self.open else 0))
        self.text, self.linked = [], []

    def _place(self, tag: str, attrs: dict[str, str | None]) -> int:
        parent, inside = self.open[-1] if self.open else ("", 0)
        if tag in ("article", "main"):
            # Layout wrappers are often named after a part beside the article; inside an article, such a part holds other items.
            wrapped = inside == NAMED_ASIDE and all(t != "article" for t, _ in self.open)
            return 1 if inside >= 0 or wrapped or parent == "form" else inside
        named, role = _names(attrs.get("class"), attrs.get("id")), _names(attrs.get("role"))
        if tag in ASIDE or (named | role) & ASIDE_NAMES and tag not in ("html", "body"):
            layout = tag in ("div", "section") and not role & ASIDE_NAMES and not named & OTHER_ITEMS
            return min(inside, NAMED_ASIDE if layout else OTHER_PART)
        # An article's own header holds its title; other headers belong to the site.
        if inside == 0 and tag == "header":
            return OTHER_PART
        return NAMED_ASIDE if inside == 0 and "header" in named | role and tag == "div" else inside

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            self.hidden = [t for t in self.hidden if t != "head"]
            self.in_link = self.in_link and tag in CONTAINERS and tag != "body"
            if tag in CONTAINERS:
                self.open.append((tag, self._place(tag, dict(attrs))))

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS or tag == "br":
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in self.hidden:
            self.hidden = self.hidden[: self.hidden.index(tag)]
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self._end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked.append(data)


def text_blocks(html: str) -> list[tuple[str, int, int, float]]:
    """A page's text blocks in order: text, number of words, words in links, place.

    A tag that the page breaks off in is no text.
    """
    parser = _Blocks()
    parser.feed(_BROKEN_OFF.sub("", html))
    parser.close()
    parser._end_block()
    return parser.found


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree that splits until labels are pure: ``(feature, limit, below, above)`` or a label."""
    if len(set(labels.tolist())) == 1:
        return int(labels[0])
    best = None
    for feature, column in enumerate(rows.T):
        for low, high in zip(values := np.unique(column), values[1:]):
            below = column <= (limit := (low + high) / 2)
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (below, ~below))
            best = min(best or (np.inf,), (impurity, -feature, limit))
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, limit = best
    below = rows[:, -feature] <= limit
    return -feature, limit, grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


@cache
def trained_tree():
    table = np.array([line.split() for line in EXAMPLES.split("\n") if line], float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(features: tuple[float, ...]) -> bool:
    """The tree's verdict on one block."""
    node = trained_tree()
    while isinstance(node, tuple):
        feature, limit, below, above = node
        node = below if features[feature] <= limit else above
    return node == 1


def main_text(html: str | None) -> str:
    """The main text of a page, blocks separated by a blank line; empty for a null or empty page."""
    blocks = text_blocks(html or "")
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in blocks), (0, 0.0)]
    kept = [
        text
        for i, (text, _, _, place) in enumerate(blocks)
        if is_main((*shape[i + 1], *shape[i], *shape[i + 2], place))
    ]
    return "\n\n".join(kept)


def main_text_column(html: str = "html") -> Column:
    """Column expression: the main text of each page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(F.col(html))

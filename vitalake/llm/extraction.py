"""Main text of web pages by tag-path ratios.

Text of one kind shares its path of tags from the root: paragraphs of an article, links
of a menu. For every path, the average length of its texts and the punctuation marks in
them are taken, smoothed along the page and multiplied. The text on paths that score
above the page's average, with its headline, spans the article: all text under its common
ancestor but side matter is returned.

Tags and class names tell side matter. Comments and notices go even if they are longer than
the article. Names that also occur around articles, such as a form around the whole page,
do not count where they would take away most of the page's running text.

All steps pass over the elements a fixed number of times, however deeply they are nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import whole_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that hold text, not parts of a page.
TEXT_LEVEL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "td", "th", "tr", "tbody", "thead", "table", "pre", "blockquote", "figcaption", "figure"}
# Side matter by tag, and by what a class, id or role names it.
SIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "head"}
SIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related",
    "replies", "respond", "search", "share", "sharing", "side", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Words that may follow such a name without changing what it stands for, as in comments-list.
PART_NAMES = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "column", "container", "content", "form", "group", "holder", "icons", "inner", "item", "items",
    "left", "links", "list", "main", "outer", "panel", "posts", "primary", "region", "right", "secondary", "section", "signup", "slot", "stories", "text", "thread", "top", "unit", "wrap", "wrapper",
}
# Words before such a name that only say whether a page has it, as in has-sidebar.
PRESENCE_NAMES = {"has", "hide", "no", "show", "with", "without"}
# These may also stand around the article itself. All others are side matter however long.
DOUBTFUL = {"form", "header", "masthead", "menu", "search", "side", "sidebar", "widget"}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
SPACE = re.compile(r"[ \t\n\r\f\v]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟]")


class Element:
    """An element of a page, with its place ``at`` in page order. All elements within it
    stand between it and ``last``."""

    __slots__ = ("at", "last", "tag", "parent", "depth", "path", "holder", "marks", "outermost")

    def __init__(self, at: int, tag: str, parent: "Element | None", path: int, marks: frozenset[str] = frozenset(), outermost: bool = True):
        self.at = self.last = at
        self.tag, self.parent, self.path, self.marks, self.outermost = tag, parent, path, marks, outermost
        self.depth = parent.depth + 1 if parent else 0
        self.holder = parent.holder if parent and tag in INLINE else self

    def holds(self, other: "Element") -> bool:
        return self.at <= other.at <= self.last


Block = tuple[Element, str, int]  # where a text stands, the text, and its characters outside links


@lru_cache(maxsize=10_000)
def named_marks(attributes: str) -> frozenset[str]:
    """The kinds of side matter that an element's class, id and role name."""
    found = set()
    for groups in NAMES.findall(attributes):
        for name in "".join(groups).split():
            words = [w.lower() for w in NAME_WORDS.findall(name)]
            while len(words) > 1 and (words[-1] in PART_NAMES or words[-1].isdigit()):
                words.pop()
            if words and words[-1] in SIDE_NAMES and not PRESENCE_NAMES.intersection(words):
                found.add(words[-1])
    return frozenset(found)


def side_marks(tag: str, attributes: str, in_article: bool) -> frozenset[str]:
    """What tells that an element is side matter: its tag and its names."""
    marks = {tag} if tag in SIDE_TAGS or (tag == "header" and not in_article) else set()
    if attributes and tag not in ("html", "body", "article", "main"):
        marks |= named_marks(attributes)
        if in_article:
            marks.discard("header")  # an article's own header has its headline
    return frozenset(marks)


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page and the texts between block tags, in page order."""
    root = Element(0, "", None, 0)
    elements, blocks, stack, text, at, plain = [root], [], [root], [], 0, 0
    open_tags: Counter[str] = Counter()
    open_marks: Counter[frozenset[str]] = Counter()
    paths: dict[tuple[int, str], int] = {}

    def add(part: str) -> None:
        nonlocal plain
        text.append(html.unescape(part))
        if not open_tags["a"]:
            plain += len(part.strip())

    def close_block() -> None:
        nonlocal plain
        joined = SPACE.sub(" ", "".join(text)).strip(" ")
        if joined:
            blocks.append((stack[-1].holder, joined, min(plain, len(joined))))
        text.clear()
        plain = 0

    def close(tag: str) -> None:
        while open_tags[tag]:
            closed = stack.pop()
            closed.last = len(elements) - 1
            open_tags[closed.tag] -= 1
            open_marks[closed.marks] -= 1
            if closed.tag == tag:
                return

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag not in INLINE:
            close_block()
        if m["end"]:
            close(tag)
        elif tag != "hr":
            if tag not in INLINE:
                close("p")  # a block ends an open paragraph
            marks = side_marks(tag, m["attributes"] or "", bool(open_tags["article"] or open_tags["main"]))
            path = paths.setdefault((stack[-1].path, tag), len(paths) + 1)
            element = Element(len(elements), tag, stack[-1], path, marks, not open_marks[marks])
            open_tags[tag] += 1
            open_marks[marks] += 1
            elements.append(element)
            stack.append(element)
    add(page[at:])
    close_block()
    for e in stack:
        e.last = len(elements) - 1
    return elements, blocks


def sums_within(elements: list[Element], values: list[tuple[Element, int]]) -> list[int]:
    """For each element, the sum of the values that stand in it."""
    sums = [0] * len(elements)
    for e, value in values:
        sums[e.at] += value
    for e in reversed(elements[1:]):
        sums[e.parent.at] += sums[e.at]
    return sums


def smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def running_text(blocks: list[Block]) -> list[Block]:
    """The blocks on tag paths that score at least the average of all blocks."""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for e, t, _ in blocks:
        path = sums[e.path]
        path[0] += 1
        path[1] += len(t)
        path[2] += len(PUNCTUATION.findall(t))
    lengths = smoothed([sums[e.path][1] / sums[e.path][0] for e, _, _ in blocks])
    marks = smoothed([sums[e.path][2] / sums[e.path][0] for e, _, _ in blocks])
    scores = [n * (1 + p) for n, p in zip(lengths, marks)]
    by_path: dict[int, float] = defaultdict(float)
    for (e, _, _), score in zip(blocks, scores):
        by_path[e.path] += score / sums[e.path][0]
    least = 0.999 * sum(scores) / len(scores)
    return [b for b in blocks if by_path[b[0].path] >= least]


def drop_wrong_marks(elements: list[Element], blocks: list[Block]) -> None:
    """Take the marks off elements that hold most of the running text outside links, each
    alone or all with the same marks together, if the marks are doubtful or the page's
    headline stands there too. Text in certain side matter does not count. An article or
    main element that stands in no marked one settles where the running text is, however
    short it is."""
    certain, free, settled = [False] * len(elements), [True] * len(elements), [False] * len(elements)
    headlines = sums_within(elements, [(e, 1) for e in elements if e.tag == "h1"])
    for e in elements:
        up = e.parent.at if e.parent else e.at
        certain[e.at] = certain[up] or (not e.marks <= DOUBTFUL and not headlines[e.at])
        free[e.at] = free[up] and not e.marks
        settled[e.at] = settled[up] or (free[e.at] and e.tag in ("article", "main"))
    blocks = [b for b in blocks if not certain[b[0].at]]
    blocks = [b for b in blocks if settled[b[0].at]] or blocks
    if not blocks:
        return
    running = [(e, plain) for e, _, plain in running_text(blocks) if plain]
    half = sum(plain for _, plain in running) / 2
    held = sums_within(elements, running)
    together: Counter[frozenset[str]] = Counter()
    for e in elements:
        if e.marks and e.outermost:
            together[e.marks] += held[e.at]
    for e in elements:
        alone = held[e.at] > half and (e.marks <= DOUBTFUL or headlines[e.at])
        if alone or (e.marks <= DOUBTFUL and together[e.marks] > half):
            e.marks = frozenset()


def innermost(elements: list[Element], wanted: list[Element]) -> Element:
    """The innermost element that holds all ``wanted`` ones."""
    held = sums_within(elements, [(e, 1) for e in wanted])
    return max((e for e in elements if held[e.at] == len(wanted)), key=lambda e: e.depth)


def article_root(elements: list[Element], blocks: list[Block]) -> Element:
    """The innermost part of the page that has all running text and its headline."""
    running = running_text(blocks)
    root = innermost(elements, [e for e, _, _ in running])
    while root.tag in TEXT_LEVEL:
        root = root.parent
    around = root
    while around and around.tag not in ("article", "main"):
        around = around.parent
    root = around or root
    if root.tag == "article" and any(root.holds(e) for e, _, _ in blocks if e.tag in ("h1", "h2")):
        return root
    before = blocks[: blocks.index(running[0])]
    headline = next((e for e, _, _ in reversed(before) if e.tag == "h1"), root)
    return innermost(elements, [root, headline])


def main_text(page: str) -> str:
    """The article's blocks joined by one space; empty if the page has no text."""
    elements, blocks = read_page(page)
    drop_wrong_marks(elements, blocks)
    side = [False] * len(elements)
    for e in elements[1:]:
        side[e.at] = side[e.parent.at] or bool(e.marks)
    blocks = [b for b in blocks if not side[b[0].at]]
    if not blocks:
        return ""
    root = article_root(elements, blocks)
    return " ".join(t for e, t, _ in blocks if root.holds(e))


def extracted_text(column: str = "html") -> Column:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(whole_text(column))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``. A null page counts as empty, and
    markup that is cut off or never closed ends with the page."""
    return pages.select("page_id", "url", extracted_text().alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))

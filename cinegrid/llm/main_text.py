"""The main text of web pages by tag-path ratios.

A page's text pieces are grouped by their path of tags from the root.  Articles
put much text and punctuation on few paths, while menus and notices spread short
pieces over others.  The ratios of text and punctuation per piece are smoothed
along the page, fused and thresholded to find the content paths.  A declared
article that holds most of their text is returned with all its blocks, short ones
too.  On other pages it is the element around all of their text, with the
headings and blocks beside it that are not lists of links.  Elements that declare
themselves to be something else (menus, footers, adverts, forms, comments) do not
count, unless they turn out to be wrappers around the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import slices, texts
from cinegrid.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)[^>]*+>?""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = ".,;:!?…。，、؟"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noscript template".split())  # their content is not markup or not shown
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
NOT_CONTENT = frozenset(
    "head nav footer aside form button select input fieldset dialog menu svg math canvas audio video object applet map".split()
) | RAW
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay newsletter "
    "subscribe subscription signup login comment comments reply replies respond disqus discussion related recommended share sharing "
    "social search pagination pager toolbar widget copyright disclaimer complementary contentinfo hidden".split()
)
LAYOUT_NAMES = frozenset(
    "area bar block bottom box button buttons card col column container content desktop field fixed form group header heading icon icons "
    "inner item items left link links list main mobile outer page panel post posts right row section site text title top wrapper".split()
)
CONTAINERS = ("article", "main")
WRAPPERS = ("form", "fieldset", "header")  # not content by themselves, but some pages are wrapped in one
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
MENTIONED, NAMED, ALWAYS = 0.5, 0.9, 1.0  # an element with more than this share of a page's text is its wrapper, whatever it says


def is_other(tag: str, attributes: str, inside_article: bool) -> float:
    """How surely an element says that it is not part of an article: by its tag, class, id or role, or by being hidden.

    0 if it does not.  ``comments`` names what the element is, while
    ``with-comments`` only mentions it and may describe the layout.  Inside an
    article, a name has to be about such things and layout alone: ``related-posts``
    is, ``related-work`` is not.
    """
    sure = 0.0
    if tag in WRAPPERS and not (tag == "header" and inside_article):
        sure = NAMED
    elif tag in NOT_CONTENT:
        return ALWAYS
    if not attributes or tag in ("html", "body", *CONTAINERS):
        return sure
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return ALWAYS
        if name in ("class", "id", "role"):
            parts = [{w.lower() for w in NAME.findall(part)} for part in value.split()]
            words = set().union(*[p for p in parts if not inside_article or p <= NOT_CONTENT_NAMES | LAYOUT_NAMES])
            found = words & NOT_CONTENT_NAMES | (words & {"header"} if not inside_article else set())
            if found:
                sure = max(sure, MENTIONED if found.isdisjoint(value.lower().split()) else NAMED)
    return sure


class Page:
    """A page's elements (parent, path, how surely they are something else) and its text pieces in page order."""

    def __init__(self, html: str):
        self.parents, self.paths, self.sure = [-1], [""], [0.0]
        self.pieces: list[tuple[int, int, str]] = []  # (element, block, text)
        stack, other, block, at = [(0, "")], None, 0, 0  # other: depth of the outermost element that is never content

        def close(depth: int) -> None:
            nonlocal other
            del stack[depth:]
            if other is not None and depth <= other:
                other = None

        while True:
            found, start = None, at
            while (start := html.find("<", start)) >= 0 and not (found := MARKUP.match(html, start)):
                start += 1  # a bare sign
            if other is None and (text := html[at : found.start() if found else len(html)]):
                self.pieces.append((stack[-1][0], block, text))
            if not found:
                return
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag not in INLINE:
                block += 1
            names = [name for _, name in stack]
            if found[1]:
                if tag in names:
                    close(len(names) - names[::-1].index(tag) - 1)
                continue
            if tag not in INLINE and "p" in names:  # a new block ends an open paragraph
                close(names.index("p"))
            for open_tag in CLOSES.get(tag, ()):
                if stack[-1][1] == open_tag:
                    close(len(stack) - 1)
            if tag in VOID:
                if tag == "br" and other is None:
                    self.pieces.append((stack[-1][0], block, " "))
                continue
            inside = any(name in CONTAINERS for _, name in stack)
            self.parents.append(stack[-1][0])
            self.paths.append(f"{self.paths[stack[-1][0]]}/{tag}")
            stack.append((len(self.parents) - 1, tag))
            self.sure.append(is_other(tag, found[3], inside) if other is None else 0.0)
            if self.sure[-1] == ALWAYS:
                other = len(stack) - 1
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)


def sums(page: Page, own: np.ndarray) -> np.ndarray:
    """Each element's own number and those of all elements in it."""
    total = own.tolist()
    for element in range(len(total) - 1, 0, -1):  # parents come before their children
        total[page.parents[element]] += total[element]
    return np.array(total)


def spread(page: Page, own: np.ndarray) -> np.ndarray:
    """Which elements are marked or lie in a marked one."""
    inside = own.tolist()
    for element in range(1, len(inside)):
        inside[element] = inside[element] or inside[page.parents[element]]
    return np.array(inside, bool)


def other_elements(page: Page) -> np.ndarray:
    """Which elements are not content or lie in one that is not.

    What an element says of itself does not count if it holds the page's
    <main>, its only articles or nearly all of its text.
    """
    sure = np.array(page.sure)
    if not sure.any():
        return sure > 0
    size = np.zeros(len(sure), np.int64)
    for element, _, text in page.pieces:
        size[element] += len(text.strip())
    size = sums(page, size)
    tags = [path.rpartition("/")[2] for path in page.paths]
    mains, articles = (np.array([t == tag for t in tags]) & (size > 0) for tag in ("main", "article"))
    lost = not ((mains | articles) & ~spread(page, sure > 0)).any()
    wraps = (sums(page, mains) > 0) | (sums(page, articles) > 0) & lost | (size > sure * size[0])
    return spread(page, (sure > 0) & ~wraps)


def content_paths(pieces: list[tuple[str, str]]) -> set[str]:
    """The paths of (path, text) pieces whose smoothed and fused ratios stand out; one at least."""
    order = list(dict.fromkeys(path for path, _ in pieces))
    place = {path: i for i, path in enumerate(order)}
    length, marks, count = np.zeros((3, len(order)))
    for path, text in pieces:
        length[place[path]] += len(text)
        marks[place[path]] += sum(map(text.count, PUNCTUATION))
        count[place[path]] += 1

    def smooth(x: np.ndarray) -> np.ndarray:
        wide = np.concatenate([x[:1], x, x[-1:]])
        return wide[:-2] / 4 + wide[1:-1] / 2 + wide[2:] / 4

    fused = smooth(length / count) * (1 + smooth(marks / count)) * np.sqrt(length / length.sum())
    return {order[i] for i in np.flatnonzero(fused >= min(fused.std(), fused.max()))}


def main_text(html: str) -> str:
    """The article's blocks, one per line, references decoded and white space made single; empty if there is none."""
    page = Page(html)
    other = other_elements(page)
    pieces = [(element, block, unescape(text)) for element, block, text in page.pieces if not other[element]]
    shown = [(page.paths[element], text) for element, _, text in pieces if not text.isspace()]
    if not shown:
        return ""
    chosen = content_paths(shown)
    held = np.zeros(len(page.parents), np.int64)
    for element, _, text in pieces:
        if page.paths[element] in chosen and not text.isspace():
            held[element] += len(text)
    held = sums(page, held)
    names = page.paths[int(np.flatnonzero(held >= 0.8 * held[0])[-1])].split("/")
    declared = not set(CONTAINERS).isdisjoint(names)
    article = int(np.flatnonzero(held >= (0.8 if declared else 1) * held[0])[-1])
    if declared:
        for _ in range(len(names) - 1 - min(i for i, name in enumerate(names) if name in CONTAINERS)):
            article = page.parents[article]
    inside = spread(page, np.arange(len(held)) == article)
    blocks: dict[int, list[tuple[int, str]]] = {}
    for element, block, text in pieces:
        if inside[element] or not declared:
            blocks.setdefault(block, []).append((element, text))

    def belongs(parts: list[tuple[int, str]]) -> bool:
        """Whether a block lies in the article or, beside it, is more than links."""
        if any(inside[element] or not PROSE.isdisjoint(page.paths[element].split("/")) for element, _ in parts):
            return True
        links = sum(len(text.strip()) for element, text in parts if "a" in page.paths[element].split("/"))
        return 2 * links < sum(len(text.strip()) for _, text in parts)

    kept = ("".join(text for _, text in parts) for parts in blocks.values() if belongs(parts))
    return "\n".join(line for text in kept if (line := " ".join(text.split())))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    The whole html is read.  A page that is missing, empty or without an article
    has an empty text.  Rows repeat as they come.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [main_text(html) for html in texts(part["html"])]
            columns = [part["page_id"], part["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(work, "page_id long, url string, text string, n_chars long")


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract(read_table(spark, root, "pages"))

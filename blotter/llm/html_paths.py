"""Main text of HTML pages by tag-path ratios.

A page is read into text nodes, each with its path of tags (and class or id names) from
the root. Per path the text's length and its punctuation are summed and divided by the
path's nodes; both ratios are smoothed over the paths next to it in the page, fused by
multiplying them, and compared with a share of their spread: menus, link lists and notices have
short nodes with little punctuation, articles the opposite. The content is what lies in
the smallest container that holds most of the selected text and all that stands beside
it, less what is marked as something else: navigation, forms, asides, adverts, comments,
scripts and the like. A mark in a class name or id does not count on an element that
holds the article itself, such as a layout "with-sidebar", nor on a heading.

Defined results: null and empty pages and pages without text give an empty text; broken
markup is read as far as it goes; repeated rows get equal results; columns besides
``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.words import slices

#: Elements whose whole content is not text of the page.
_HIDDEN = "script style noscript template title svg iframe textarea select object canvas".split()
#: Elements that never belong to an article, whatever their text is like.
_APART = "nav footer aside form button dialog menu".split()
_VOID = "area base br col embed hr img input link meta source track wbr".split()
_INLINE = (
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr"
).split()
#: An opening tag also ends these open elements.
_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body"}
#: Elements that can hold an article; the root has no tag.
_FRAMES = {"", "body", "main", "article", "section", "div", "td"}
#: Words in class names, ids and roles that mark parts beside the article.
_MARKED = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|"
    r"nav\w*|menus?|breadcrumbs?|sidebar|aside|footer|header|masthead|comments?|replies|disqus|"
    r"share|social|related|newsletter|subscribe|signup|popup|modal|overlay|login|search|"
    r"complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Paths of text that tells where the article is.
_LEAD = re.compile(r"/(?:article|main|h1)(?:[./]|$)")
#: Paths of an article's title.
_TITLE = re.compile(r"/(?:article|main)(?:[./].*)?/h1(?:[./]|$)", re.S)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
    r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_POINTS = re.compile(r"[.,;:!?。，！？]")
#: Share of the spread of the fused ratios that a content path exceeds.
_SPREAD = 0.2
#: Share of the selected text that the content's container holds.
_HELD = 0.8

RESULT_SCHEMA = "page_id long, url string, text string, n_chars long"


class _Element(NamedTuple):
    number: int
    tag: str
    path: str
    apart: bool
    marks: tuple[int, ...]


class Node(NamedTuple):
    """A run of text: its path, the frames around it, its block and its characters.

    ``marks`` are the elements around it whose names say that they are not the article.
    """

    path: str
    around: tuple[int, ...]
    block: int
    text: str
    apart: bool
    marks: tuple[int, ...]


def text_nodes(page: str) -> list[Node]:
    """The text nodes of a page in order; open elements are closed as browsers do."""
    open_, nodes = [_Element(0, "", "", False, ())], []
    at, count, block, end = 0, 0, 0, len(page)

    def add(text: str) -> None:
        if text:
            top = open_[-1]
            around = tuple(e.number for e in open_ if e.tag in _FRAMES)
            nodes.append(Node(top.path, around, block, text, top.apart, top.marks))

    while at < end:
        found = _TOKEN.search(page, at)
        if not found:
            add(page[at:])
            break
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            block += 1
        if found[1]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if tag in _HIDDEN:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        if tag in _VOID or found[3].endswith("/"):
            continue
        ended = _ENDS.get(tag, set()) | (set() if tag in _INLINE else {"p"})
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth].tag in ended:
                del open_[depth:]
                break
            if open_[depth].tag in _CONTAINERS:
                break
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(found[3]))
        top = open_[-1]
        inside = any(e.tag in ("article", "main") for e in open_)
        apart = top.apart or tag in _APART or (tag == "header" and not inside)
        # An article's own header has its title.
        marked = tag not in _HEADINGS | {"html", "body", "article", "main"} and any(
            not inside or word.lower() != "header" for word in _MARKED.findall(names)
        )
        count += 1
        path = f"{top.path}/{tag}" + (f".{names}" if names else "")
        open_.append(_Element(count, tag, path, apart, top.marks + (count,) * marked))
    return nodes


def content_paths(nodes: list[Node]) -> set[str]:
    """Paths whose fused, smoothed ratios of text and punctuation stand out."""
    sums: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0])
    for node in nodes:
        own = sums[node.path]
        own[0] += 1
        own[1] += len(node.text)
        own[2] += len(_POINTS.findall(node.text))
    count, size, points = np.array(list(sums.values()), float).T
    fused = np.ones(len(count))
    for ratio in (size / count, (points + 1) / count):
        near = np.convolve(np.pad(ratio, 1, mode="edge"), [0.1, 0.8, 0.1], mode="valid")
        fused *= near
    return {path for path, value in zip(sums, fused, strict=True) if value >= _SPREAD * fused.std()}


def _without_marked(nodes: list[Node]) -> list[Node]:
    """Leave out marked elements, but not those that hold most of the selected text.

    Long comments can outweigh an article; so where the page tells the article's place,
    the element must hold that too.
    """
    written = [node for node in nodes if not node.text.isspace()]
    if not any(node.marks for node in written):
        return nodes
    paths = content_paths(written)
    held: dict[int, int] = defaultdict(int)
    for node in written:
        if node.path in paths:
            for element in (-1, *node.marks):
                held[element] += len(node.text)
    lead = next((node.marks for node in written if _LEAD.search(node.path)), None)
    kept = {
        element
        for element, size in held.items()
        if size >= _HELD * held[-1] and (lead is None or element in lead)
    }
    return [node for node in nodes if kept.issuperset(node.marks)]


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by single spaces."""
    nodes = _without_marked([node for node in text_nodes(page or "") if not node.apart])
    written = [node for node in nodes if not node.text.isspace()]
    if not written:
        return ""
    paths = content_paths(written)
    held: dict[int, int] = defaultdict(int)
    for node in written:
        if node.path in paths:
            for element in node.around:
                held[element] += len(node.text)
    # Elements are numbered in page order, so the last one that holds enough is the smallest.
    container = max(k for k, size in held.items() if size >= _HELD * held[0])
    # A part of an article is not all of it if its like or its title stands beside it, be
    # it several elements further up.
    around = next(node.around for node in written if container in node.around)
    for parent in reversed(around[: around.index(container)]):
        if any(
            parent in node.around
            and container not in node.around
            and (node.path in paths or _TITLE.search(node.path))
            for node in written
        ):
            container = parent
    inside = [node for node in nodes if container in node.around]
    parts, block = [], -1
    for node in inside:
        if node.block != block:
            parts.append(" ")
            block = node.block
        parts.append(html.unescape(node.text))
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 1 << 20):
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch["page_id"], batch["url"], pa.array(texts, pa.string())),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    columns = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return columns.mapInArrow(run, RESULT_SCHEMA)

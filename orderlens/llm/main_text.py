"""The main text of web pages, by a minimum cut.

A page is a list of text blocks.  A classifier gives each block a cost
for being called content and one for being called boilerplate; they
are the block's links to the two ends of a network.  Blocks that follow each other or
share a parent element are linked too, more strongly the closer they stand.  The cheapest
cut through the network labels all blocks at once: a doubtful block goes with its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import exp, log, log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.batches import limit_batches

# Quotes end at the next "<", and looks ahead are short: a quote or tag left open costs one tag, not the page, and no time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|textarea)\b[^>]{0,2000}+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]{0,99}+)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+(?=>)|[^>]{0,500}+)>"
    r"|<[!?][^>]{0,500}+>|[^<]+|<",
    re.S | re.I,
)
_HIDDEN = frozenset("svg select button".split())
_ENDS_HIDDEN = frozenset("article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
"""Blocks that such an element cannot hold, so one that is still open was never closed"""
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OPTIONAL_END = frozenset("p li dt dd tr td th option".split())
_BOILERPLATE = frozenset("head nav header footer aside menu dialog".split())
_CONTENT = frozenset("article main".split())
_BOILERPLATE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?:(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav\w*|newsletter|popup|promo\w*|sidebar|sponsor\w*|subscribe|widget)"
    r"|(?<![a-z-])(?:notice|related|share|social))(?![a-z])",
    re.I,
)

LINK_STRENGTH = 2.0
"""Cost of giving two neighbouring blocks of one element different labels."""


class Element(NamedTuple):
    parent: int
    tag: str
    doubtful: bool
    """a form, or named like boilerplate; many pages have such an element around everything"""


class Block(NamedTuple):
    text: str
    linked: int
    """characters inside links"""
    path: tuple[int, ...]
    """open elements, outermost first, by number"""
    boilerplate: bool
    content: bool


def read_blocks(html: str) -> list[Block]:
    """The page's texts between block-level tags, in page order; scripts, styles and comments have none."""
    blocks: list[Block] = []
    elements = [Element(0, "", False)]  # the first is the page
    open_elements: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    hidden = ""

    def finish() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(Block(text, linked, tuple(number for _, number in open_elements), False, False))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        tag = token["tag"]
        if not tag:
            if not hidden and (token[0][0] != "<" or token[0] == "<"):
                parts.append(token[0])
                linked += len(token[0]) if in_link else 0
            continue
        tag = tag.lower()
        if tag in _HIDDEN:
            hidden = "" if token["end"] or token["attributes"].endswith("/") else tag
            continue
        if hidden and tag not in _ENDS_HIDDEN:
            continue
        hidden = ""
        if tag in _INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                parts.append(" ")
            continue
        finish()
        in_link = False
        if token["end"]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == tag:
                    del open_elements[depth:]
                    break
        elif tag not in _VOID:
            if tag in _OPTIONAL_END and open_elements and open_elements[-1][0] == tag:
                open_elements.pop()
            doubtful = tag == "form" or (tag not in ("html", "body") and bool(_BOILERPLATE_NAME.search(token["attributes"])))
            elements.append(Element(open_elements[-1][1] if open_elements else 0, tag, doubtful))
            open_elements.append((tag, len(elements) - 1))
    finish()
    marks = _marks(elements, blocks)
    return [block._replace(boilerplate=mark is False, content=mark is True) for block in blocks for mark in [marks[block.path[-1] if block.path else 0]]]


def _marks(elements: list[Element], blocks: list[Block]) -> list[bool | None]:
    """Whether each element is marked as content (True) or boilerplate (False), by itself or the nearest marked one around it.

    A doubtful element around the page's own article, or around most of the text of a page without one, marks nothing.
    Articles inside boilerplate are comments and teasers, unless they are as long as the page's own.
    """
    size = [0] * len(elements)
    for block in blocks:
        for number in (0, *block.path):
            size[number] += len(block.text)
    aside = [False] * len(elements)
    for number, element in enumerate(elements):
        aside[number] = aside[element.parent] or element.tag in _BOILERPLATE
    articles = [i for i, e in enumerate(elements) if e.tag == "article" and size[i] and not aside[i] and (not e.doubtful or 2 * size[i] > size[0])]
    longest = max((size[i] for i in articles), default=0)
    own = {i for i in articles if 2 * size[i] >= longest} | {i for i, e in enumerate(elements) if e.tag == "main" and size[i]}
    around = set() if own else {i for i in range(len(elements)) if 2 * size[i] > size[0]}
    for number in own:
        while number and number not in around:
            around.add(number)
            number = elements[number].parent

    marks: list[bool | None] = [None] * len(elements)
    for number, element in enumerate(elements):
        above = marks[element.parent]
        if number in own:
            marks[number] = True
        elif element.tag in _CONTENT:
            marks[number] = above is not False
        elif element.tag in _BOILERPLATE or (element.doubtful and number not in around):
            marks[number] = False
        else:
            marks[number] = above
    return marks


def costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block content, and to call it boilerplate (negative log-likelihoods)."""
    words = block.text.count(" ") + 1
    evidence = -1.5 + 0.8 * log1p(words) - 4.0 * block.linked / len(block.text) + 0.5 * (block.text[-1] in ".!?")
    evidence += 8.0 * block.content - 5.0 * block.boilerplate
    return log(1 + exp(-evidence)), log(1 + exp(evidence))


def cut(blocks: list[Block]) -> list[bool]:
    """Which blocks are content, by maximum flow from the content end to the boilerplate end."""
    count = len(blocks)
    spare = []  # flow that a block could still pass on (over 0) or take up (under 0)
    for block in blocks:
        as_content, as_boilerplate = costs(block)
        spare.append(as_boilerplate - as_content)
    near: list[dict[int, float]] = [{} for _ in blocks]

    def tie(a: int, b: int) -> None:
        common = 0
        for x, y in zip(blocks[a].path, blocks[b].path):
            if x != y:
                break
            common += 1
        apart = len(blocks[a].path) + len(blocks[b].path) - 2 * common
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + LINK_STRENGTH / (1 + apart)

    last_child: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            tie(i - 1, i)
        sibling = last_child.get(block.path[:-1])
        if sibling is not None and sibling != i - 1:
            tie(sibling, i)
        last_child[block.path[:-1]] = i

    while True:
        # Shortest ways from blocks with flow to spare to blocks that can take it.
        level = [0 if s > 1e-9 else -1 for s in spare]
        order = [i for i in range(count) if not level[i]]
        reached = False
        for i in order:
            if spare[i] < -1e-9:
                reached = True
                continue
            for j, room in near[i].items():
                if room > 1e-9 and level[j] < 0:
                    level[j] = level[i] + 1
                    order.append(j)
        if not reached:
            return [x >= 0 for x in level]
        ways = [list(near[i]) for i in range(count)]
        for source in range(count):
            path = [source]
            while path and spare[source] > 1e-9 and level[source] == 0:
                i = path[-1]
                if spare[i] < -1e-9:
                    amount = min(spare[source], -spare[i], *(near[a][b] for a, b in zip(path, path[1:])))
                    for a, b in zip(path, path[1:]):
                        near[a][b] -= amount
                        near[b][a] += amount
                    spare[source] -= amount
                    spare[i] += amount
                    path = [source]
                elif ways[i]:
                    j = ways[i][-1]
                    if near[i][j] > 1e-9 and level[j] == level[i] + 1:
                        path.append(j)
                    else:
                        ways[i].pop()
                else:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def extract(html: str) -> str:
    """The main text of one page: its content blocks in page order, one to a line."""
    blocks = read_blocks(html)
    return "\n".join(block.text for block, keep in zip(blocks, cut(blocks)) if keep)


def main_text(html: Column) -> Column:
    """The main text of each whole page; empty for NULL, empty and textless pages."""

    @F.arrow_udf("string")
    def extract_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract(page or "") for page in pages.to_pylist()], pa.string())

    limit_batches()
    return extract_all(html)

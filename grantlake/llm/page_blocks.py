"""Cutting web pages into blocks of text, each with the tags around it.

A block is text that no block-level tag interrupts. The reader follows browsers in what
matters for text: unclosed paragraphs, list items and table cells end where the next one
starts, comments, scripts and styles hold no text, and a broken tag loses nothing behind
it. It never goes back in the page, so its time grows in proportion to the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Tags that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is not text of the page.
RAW = frozenset("iframe noembed noframes script style template textarea title xmp".split())
#: Tags that end an open one of the same set when they start right inside it.
_SIBLINGS = {tag: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for tag in group}

_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*+)>")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  #: tags around the block, outermost first, and words of their class, id and role
    linked: int  #: characters inside links


class _Page:
    def __init__(self, nearest: int):
        self.blocks: list[Block] = []
        self._nearest = nearest
        self._open: list[tuple[str, tuple[str, ...]]] = []
        self._count: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        self._parts.append(text)
        if self._count["a"]:
            self._linked += len(text)

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            path = tuple(word for _, words in self._open[-self._nearest :] for word in words)
            self.blocks.append(Block(text, path, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _pop_through(self, tag: str) -> None:
        while self._count[tag]:
            name, _ = self._open.pop()
            self._count[name] -= 1
            if name == tag:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE:
            self._end_block()
            self._pop_through("p")
            if self._open and self._open[-1][0] in _SIBLINGS.get(tag, ()):
                self._pop_through(self._open[-1][0])
        if tag not in VOID:
            names = " ".join(_NAMES.findall(attributes)) if attributes else ""
            self._open.append((tag, (tag, *(f".{w.lower()}" for w in _NAME_PARTS.findall(names)))))
            self._count[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._pop_through(tag)


def page_blocks(page: str | None, nearest: int = 12) -> list[Block]:
    """All blocks of a page in order. ``path`` covers the ``nearest`` tags around a block."""
    page, found, at, pattern = page or "", _Page(nearest), 0, _TAG
    while at < len(page):
        mark = page.find("<", at)
        if mark < 0:
            mark = len(page)
        if mark > at:
            found.add_text(page[at:mark])
        if page.startswith("<!--", mark):
            close = page.find("-->", mark + 4)
            at = close + 3 if close >= 0 else len(page)
        elif page.startswith(("<!", "<?"), mark):
            close = page.find(">", mark)
            at = close + 1 if close >= 0 else len(page)
        elif (page[mark + 1 : mark + 2] == "/" and page[mark + 2 : mark + 3].isalpha()) or page[mark + 1 : mark + 2].isalpha():
            tag = pattern.match(page, mark)
            if not tag and pattern is _TAG:  # a quote that never closes: from here on quotes mean nothing
                pattern = _PLAIN_TAG
                tag = pattern.match(page, mark)
            if not tag:  # no tag ends behind this place
                break
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                found.end(name)
            elif name in RAW:
                close = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
                at = close.start() if close else len(page)
                found.start(name, "")
            else:
                found.start(name, tag[3])
        else:
            if mark < len(page):
                found.add_text("<")
            at = mark + 1
    found.end("html")
    return found.blocks

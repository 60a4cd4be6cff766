"""The text blocks of an HTML page, each with the elements that it stands in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements that flow inside a block, and elements that have no end tag.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag is often left out: a new one ends the last.
REPEATED = frozenset("dd dt li option p td th tr".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*))(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """``text`` is decoded with single spaces; ``path`` has the elements' tags, classes, ids and roles; ``links`` is the linked share."""

    text: str
    path: tuple[str, ...]
    links: float


def blocks_of(page: str) -> list[Block]:
    """Cut a page into blocks: stretches of text that only inline elements interrupt.

    Comments, scripts, styles and the title are left out, and missing end tags
    are tolerated. A page without text has no blocks.
    """
    found: list[Block] = []
    open_tags: list[str] = []
    names: list[tuple[str, ...]] = []
    pieces: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                path = tuple(x for own in names for x in own)
                found.append(Block(text, path, min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if "a" in open_tags:
                linked += len(text)

    def leave(tag: str, above: tuple[str, ...] = ()) -> None:
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i] == tag:
                del open_tags[i:], names[i:]
                return
            if open_tags[i] in above:
                return

    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
        else:
            close()
        if m["end"]:
            leave(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                leave("p", ("article", "section", "div", "td", "li", "body"))
            if tag in REPEATED:
                leave(tag, ("ul", "ol", "dl", "table", "select", "article", "section", "div"))
            marks = "".join(" ".join(x) + " " for x in NAMES.findall(m["attributes"])) if m["attributes"] else ""
            open_tags.append(tag)
            names.append(("<" + tag, *(x.lower() for x in PART.findall(marks))))
    add(page[at:])
    close()
    return found

"""Splitting an HTML page into its blocks of text, with the path to each."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>?",
    re.IGNORECASE | re.DOTALL,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements of formulas, which stand within text.
_FORMULA = frozenset(
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover "
    "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover none".split()
)
_WITHIN_TEXT = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr object svg".split()
) | _FORMULA
#: Elements whose text is not shown; without an end tag they end with the element around them.
_HIDDEN = frozenset("object svg annotation annotation-xml".split())
#: Elements that cannot stand in a drawing and so end it.
_ENDS_DRAWING = frozenset(
    "blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre span table ul".split()
)
_WITHOUT_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same row closes, up to the nearest other element that holds blocks.
_CLOSED_BY = {
    tag: frozenset(row.split())
    for row in ("p", "li", "dt dd", "tr td th", "td th", "option")
    for tag in row.split()
}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    marks = [word.lower() for found in _MARKS.findall(attributes) for word in _WORDS.findall(" ".join(found))]
    return ("<" + tag, *marks)


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order: text with character references decoded and
    white space as single spaces, the names on its path (tags, and the words of
    classes, ids and roles), each once, and the share of its characters that is linked.

    Broken markup is read as far as it goes; a page without any is one block.
    """
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    around: dict[str, int] = {}  # names on the present path, and how often each stands there
    parts: list[str] = []
    links, linked, position = 0, 0, 0
    hidden_from: int | None = None  # where the outermost hidden element stands in the stack

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(around), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def leave(at: int) -> None:
        nonlocal links, hidden_from
        if hidden_from is not None and at <= hidden_from:
            hidden_from = None
        for tag, names in stack[at:]:
            links -= tag == "a"
            for name in names:
                around[name] -= 1
                if not around[name]:
                    del around[name]
        del stack[at:]

    def add(text: str) -> None:
        nonlocal linked
        if hidden_from is not None:
            return
        parts.append(text)
        linked += len(text) if links else 0

    for found in _MARKUP.finditer(page):
        add(page[position : found.start()])
        position = found.end()
        _, ending, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        empty = attributes.endswith("/") and (hidden_from is not None or tag == "svg" or tag in _FORMULA)
        if hidden_from is not None:
            inside = [name for name, _ in stack[hidden_from:]]
            if ending and tag not in inside and any(name == tag for name, _ in stack[:hidden_from]):
                leave(hidden_from)
            elif not ending and tag in _ENDS_DRAWING and inside[0] == "svg" and "foreignobject" not in inside:
                leave(hidden_from)
            else:
                if ending and tag in inside:
                    leave(hidden_from + len(inside) - 1 - inside[::-1].index(tag))
                elif not ending and not empty and tag not in _WITHOUT_END:
                    stack.append((tag, ()))
                    links += tag == "a"
                continue
        if tag == "br":
            add("\n")
            continue
        if tag not in _WITHIN_TEXT:
            close_block()
        if ending:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                leave(at)
        elif tag not in _WITHOUT_END and not empty:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in _CLOSED_BY.get(tag, ()):
                    leave(i)
                elif stack[i][0] not in _WITHIN_TEXT:
                    break
            stack.append((tag, _names(tag, attributes)))
            for name in stack[-1][1]:
                around[name] = around.get(name, 0) + 1
            links += tag == "a"
            if tag in _HIDDEN:
                hidden_from = len(stack) - 1
    add(page[position:])
    close_block()
    return blocks

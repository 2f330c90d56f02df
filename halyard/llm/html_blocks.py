"""Cut a web page into text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# A tag ends before the next "<" outside quotes, so a "<" that begins none is passed over without reading the rest of the page.
PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>|<[a-zA-Z][^<>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile("[a-z]+")

UNSEEN = {"script", "style", "title", "template", "noscript", "textarea", "select", "svg", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

# Elements whose end tag may be left out: each closes the open ones of the kinds listed for it, in the same list or table.
ENDS = {"li": ("li",), "dt": ("dt",), "dd": ("dt",), "option": ("option",), "td": ("td",), "th": ("td",), "tr": ("tr", "td"),
        **dict.fromkeys(("thead", "tbody", "tfoot"), ("tbody", "tr", "td"))}
TABLE_KINDS = {"td", "tr", "tbody"}
# Blocks that may stand open between an item and the next one; any other block begins a scope of its own.
LOOSE = {"p", "div", "address"}
# Names on a path; elements further in add only those that the caller asks for.
PATH_NAMES = 1024
# Classes such as "has-sidebar" tell what else the page holds, and not what the element is.
ELSEWHERE = re.compile(r"(?<![^\s])(?:has|with|without|no)[-_]\S*")


class Block(NamedTuple):
    path: frozenset[str]
    text: str


def _names(tag: str, attributes: str) -> frozenset[str]:
    """The element's name, and the words of its class, id and role, in the singular. Those of the whole page's elements say nothing of a part."""
    if tag in ("html", "body") or not attributes:
        return frozenset([tag])
    words = WORD.findall(ELSEWHERE.sub("", " ".join("".join(m) for m in NAMES.findall(attributes)).lower()))
    return frozenset([tag, *(w.rstrip("s") for w in words)])


class Element(NamedTuple):
    """An open element; ``items`` has the place in the stack of the open item of each kind that a next one would close."""

    tag: str
    path: frozenset[str]
    items: dict[str, int]


def _inside(outer: Element | None, tag: str, attributes: str, place: int, always: frozenset[str]) -> Element:
    path, items = (outer.path, outer.items) if outer else (frozenset(), {})
    names = _names(tag, attributes)
    if len(path) >= PATH_NAMES:
        names &= always
    if not names <= path:
        path = path | names
    if tag == "table":
        items = {}
    elif items and tag not in INLINE and tag not in LOOSE:
        items = {k: i for k, i in items.items() if k in TABLE_KINDS}
    if tag in ENDS:
        items = items | {ENDS[tag][0]: place}
    return Element(tag, path, items)


def blocks(page: str | None, always: frozenset[str] = frozenset()) -> list[Block]:
    """The visible text blocks in page order, character references decoded, white space made single.

    Names in ``always`` are on the paths of all blocks inside such elements, however deep the page is.
    Unclosed, misplaced and cut-off markup is read as far as it makes sense; nothing raises.
    """
    page = page or ""
    out: list[Block] = []
    text: list[str] = []
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    at = 0

    def flush() -> None:
        if text:
            joined = " ".join("".join(text).split())
            text.clear()
            if joined:
                out.append(Block(stack[-1].path if stack else frozenset(), joined))

    def close(place: int) -> None:
        for e in stack[place:]:
            opened[e.tag] -= 1
        del stack[place:]

    def close_last(tag: str) -> None:
        if opened[tag] > 0:
            close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))

    while at < len(page):
        m = PART.search(page, at)
        if m is None:
            text.append(html.unescape(page[at:]))
            break
        if m.start() > at:
            text.append(html.unescape(page[at:m.start()]))
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag not in UNSEEN:
            flush()
        if m[1]:
            close_last(tag)
        elif tag in UNSEEN and not m[3].endswith("/"):
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag not in INLINE:
                # A paragraph ends where the next block begins, whether or not it was closed.
                close_last("p")
            if tag in ENDS and stack:
                places = [stack[-1].items[k] for k in ENDS[tag] if k in stack[-1].items]
                if places:
                    close(min(places))
            stack.append(_inside(stack[-1] if stack else None, tag, m[3], len(stack), always))
            opened[tag] += 1
    flush()
    return out

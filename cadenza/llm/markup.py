"""Text blocks of HTML pages, each with the path of tags above it."""

from __future__ import annotations

import html
import re

# Elements whose content is no page text.
HIDDEN = "script|style|noscript|template|iframe|svg|title|textarea|select|object"
# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# What an opening tag ends, up to the nearest element that holds such parts.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # an svg that ends at once hides nothing
    rf"|<({HIDDEN})(?=[\s/>])(?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Block:
    """A run of text between block elements: its text, tag path, and characters inside links."""

    __slots__ = ("text", "path", "linked")

    def __init__(self, text: str, path: tuple[str, ...], linked: int):
        self.text, self.path, self.linked = text, path, linked


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.

    Character references are decoded and white space becomes single spaces.  A
    path entry is a tag name with the words of its class, id and role, as in
    ``div side-bar``.  Markup that is cut off at the end is left out.
    """
    stack: list[tuple[str, str]] = []
    found: list[Block] = []
    parts: list[str] = []
    place, links, linked = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(x[1] for x in stack if x[0] not in INLINE), linked))
        parts.clear()
        linked = 0

    def pop(names: set[str], barrier: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in barrier:
                return

    for tag in _MARKUP.finditer(page):
        if tag.start() > place:
            parts.append(page[place:tag.start()])
            linked += len(parts[-1]) if links else 0
        place = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            continue
        else:
            close()
            links = 0
            if tag[2]:
                pop({name}, set())
            elif name not in VOID:
                if name in ENDS:
                    pop(*ENDS[name])
                else:
                    pop({"p"}, {"div", "article", "section", "td", "li", "body", "aside", "main"})
                words = " ".join(x for m in _NAMES.findall(tag[4]) for x in m if x) if tag[4] else ""
                stack.append((name, f"{name} {words}".strip().lower()))
    if place < len(page):
        parts.append(page[place:])
    close()
    return found

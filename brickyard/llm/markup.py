"""Reading HTML pages as sequences of text blocks, however badly they are marked up."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# A comment, a tag with its attributes (quoted ones may hold ">"), or any other declaration.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)> | <(/?)([a-zA-Z][^\s/>]*)([^>]*)> | <[!?/][^>]*>""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_NAME_WORD = re.compile(r"[a-z]+")

#: Elements whose content is no text of the page.
_UNSEEN = {"script", "style", "title", "textarea", "template", "iframe", "noembed", "noframes", "svg", "math", "object", "canvas", "audio", "video"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements within a line of text; all others begin a new block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: What a start tag closes when it is still open, and where the search for it ends.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_IN_PARAGRAPH = ({"p"}, {"table", "td", "th", "button", "object"})


@dataclass(slots=True)
class Block:
    """A block's text, the elements around it from the outermost on (tag, then words of class, id and role), and its characters within links."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int


def _names(attributes: str) -> tuple[str, ...]:
    found = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            found += _NAME_WORD.findall("".join(values).lower())
        elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", "".join(values)):
            found.append("hidden")
    return tuple(found)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, styles and comments.

    White space within a block becomes one space and character references are
    decoded.  Elements that aren't closed end where a browser would end them,
    or with the element around them.
    """
    found: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    path: tuple[tuple[str, ...], ...] | None = None
    links, linked, at = 0, 0, 0

    def add(raw: str) -> None:
        nonlocal path, linked
        if raw:
            text = unescape(raw)
            parts.append(text)
            if not text.isspace():
                path = path or tuple(stack)
                linked += len(text) if links else 0

    def end_block() -> None:
        nonlocal path, linked
        if path is not None:
            found.append(Block(" ".join("".join(parts).split()), path, linked))
        parts.clear()
        path, linked = None, 0

    def close(tags: set[str], within: set[str]) -> None:
        nonlocal links
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in tags:
                links -= sum(e[0] == "a" for e in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE and tag not in _UNSEEN:
            end_block()
        if token[1] or token[4]:
            close({tag}, set())
            continue
        if tag in _UNSEEN:
            if not (token[3] or token[6] or "").endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in _VOID:
            continue
        if tag in _CLOSES:
            close(*_CLOSES[tag])
        elif tag == "a":
            close({"a"}, {"table", "td"})
        elif tag not in _INLINE:
            close(*_IN_PARAGRAPH)
        links += tag == "a"
        stack.append((tag, *_names(token[3] or token[6] or "")))
    # A tag that is cut off at the end of the page is no text.
    rest = html[at:]
    cut = re.search(r"<[a-zA-Z/!?][^>]*\Z", rest)
    add(rest[: cut.start()] if cut else rest)
    end_block()
    return found

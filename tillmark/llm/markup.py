"""Parse HTML, including malformed markup, into text blocks and their containing elements.

Only block-level elements are kept, so a paragraph stays one block regardless of its inline markup.
Only hidden or non-content elements and inline ads are dropped at this stage.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?][^>]*>?
        |(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_INLINE_ADVERT = re.compile(r"(?<![a-z])(?:ads?|advert\w*|sponsored)(?![a-z]|[-_]free)")


def words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they are parsed.
HEADINGS = words("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADINGS | words(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul"""
)
_VOID_TAGS = words("area base br col embed hr img input link meta source track wbr")
_NEVER_HIDDEN_TAGS = _VOID_TAGS | words("body html")
_RAW_TEXT_TAGS = words(
    "button iframe noembed noframes noscript script select style textarea title"
)
_NON_CONTENT_TAGS = _RAW_TEXT_TAGS | words(
    "audio canvas datalist object svg template video"
)
_CLOSED_BY = {
    "li": words("li"),
    "dd": words("dd dt"),
    "dt": words("dd dt"),
    "td": words("td th"),
    "th": words("td th"),
    "tr": words("td th tr"),
}
_NON_CONTENT_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])([^>]*)>?", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning block indices ``start`` (inclusive) to ``stop`` (exclusive).

    ``names`` contains its classes and other identifying attributes, such as its id and role.
    """

    parent: "Element | None"
    tag: str
    classes: str = ""
    names: str = ""
    start: int = 0
    stop: int = 0
    hidden: bool = False


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the root and non-empty elements (parents first), and the blocks in document order."""
    parser, pos = _BlockParser(), 0
    while token := _TOKEN.search(html, pos):
        if token.start() > pos:
            parser.text(html[pos : token.start()])
        pos = token.end()
        tag = (token["tag"] or "").lower()
        if token["closes"]:
            parser.close(tag)
        elif tag in _NON_CONTENT_TAGS and not token["attributes"].endswith("/"):
            pos = _find_element_end(tag, html, pos)
        elif tag:
            parser.open(tag, token["attributes"])
    parser.text(html[pos:])
    return parser.finish()


def _find_element_end(tag: str, html: str, content_start: int) -> int:
    """Return the end offset of a non-content element, tracking nesting for tags that allow it."""
    depth = 1
    for match in _NON_CONTENT_TAG_PATTERNS[tag].finditer(html, content_start):
        depth += (
            -1 if match[1] else tag not in _RAW_TEXT_TAGS and not match[2].endswith("/")
        )
        if not depth:
            return match.end()
    return len(html)


class _BlockParser:
    """Track open block elements and implicitly close those whose end tags are optional in HTML."""

    def __init__(self):
        root = Element(None, "")
        self._elements = [root]
        self._blocks = []
        self._stack = [root]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._muted_tag, self._muted_depth = None, 0

    def text(self, raw_text: str) -> None:
        if self._muted_tag is None and (self._parts or not raw_text.isspace()):
            text = unescape(raw_text)
            self._parts.append(text)
            self._link_chars += self._in_link * len(text.strip())
            self._after_break &= text.isspace()

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag and not self._is_in_sentence():
            self._open_block(tag, _parse_attributes(raw_attributes))
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif self._muted_tag is not None:
            self._muted_depth += tag == self._muted_tag
        elif tag == "a":
            self._in_link = "href" in raw_attributes.lower()
        elif raw_attributes and tag not in _NEVER_HIDDEN_TAGS:
            attrs = _parse_attributes(raw_attributes)
            if _is_hidden(attrs) or _INLINE_ADVERT.search(
                _join_element_names(tag, attrs)
            ):
                self._muted_tag, self._muted_depth = tag, 1

    def close(self, tag: str) -> None:
        if tag == self._muted_tag:
            self._muted_depth -= 1
            self._muted_tag = tag if self._muted_depth else None
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or self._open[tag]:
            self._end_block()
            if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
                self._pop()
            elif self._open[tag]:
                while self._pop() != tag:
                    pass

    def finish(self) -> tuple[list[Element], list[Block]]:
        self._end_block()
        for element in self._stack:
            element.stop = len(self._blocks)
        root, *descendants = self._elements
        return [root, *(e for e in descendants if e.start < e.stop)], self._blocks

    def _is_in_sentence(self) -> bool:
        """Return whether a custom element opened here should be treated as inline."""
        return (
            bool(self._parts)
            or self._stack[-1].tag == "p"
            or self._stack[-1].tag in HEADINGS
        )

    def _end_block(self) -> None:
        element = self._stack[-1]
        if (text := " ".join("".join(self._parts).split())) and not element.hidden:
            self._blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _open_block(self, tag: str, attrs: dict[str, str]) -> None:
        self._end_block()
        tags_to_close = _CLOSED_BY.get(tag, ())
        while (
            (top_tag := self._stack[-1].tag) == "p"
            or top_tag in HEADINGS
            or top_tag in tags_to_close
        ):
            self._pop()
        parent = self._stack[-1]
        element = Element(
            parent, tag, attrs.get("class", ""), _join_element_names(tag, attrs)
        )
        element.start, element.hidden = len(self._blocks), parent.hidden or _is_hidden(
            attrs
        )
        self._elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def _pop(self) -> str:
        element = self._stack.pop()
        element.stop = len(self._blocks)
        self._open[element.tag] -= 1
        self._muted_tag, self._in_link = None, self._in_link and element.tag != "li"
        return element.tag


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(raw_attributes)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", "").lower())
    )


def _join_element_names(tag: str, attrs: dict[str, str]) -> str:
    identifiers = (
        attrs[name] for name in ("class", "id", "itemprop", "role") if name in attrs
    )
    return " ".join([tag, *identifiers] if "-" in tag else identifiers)

"""A lenient HTML parser that produces elements with subtree hashes, and their text content."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Standard HTML elements grouped by layout role: text blocks, containers and void elements.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th "
    "thead tbody tfoot tr".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup "
    "html main menu nav ol section table ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_BREAKING_TAGS = _BLOCK_TAGS | {"br", "hr"}
# Open block elements that each start tag implicitly closes; any block element closes a <p>.
_IMPLIED_ENDS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Every alternative also matches at end of input, so that unclosed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


def _decode_entities(raw: str) -> str:
    """Decode character references, tolerating ones that exceed Python's integer digit limit."""
    try:
        return html.unescape(raw)
    except ValueError:
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))


def parse_attributes(source: str) -> dict[str, str]:
    """Parse and decode a tag's attributes, keeping the first value of any duplicate."""
    pairs = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in pairs}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the text length (``chars``) and hash (``digest``) of its subtree.

    The hash covers tags and text. Attributes are excluded because they vary across pages even for
    the same menu.
    """

    tag: str
    source: str
    parent: "Element | None"
    chars: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS


class TextRun(NamedTuple):
    """Decoded text between two tags, with whitespace collapsed, and the index of its block."""

    element: Element
    block: int
    text: str


class ParsedPage:
    """A parsed page, with its ``elements`` (parents first) and text ``runs`` in document order.

    Comments, scripts and styles are skipped. Missing end tags are implied, and unmatched ones are
    ignored.
    """

    def __init__(self, source: str):
        self.elements = [Element("html", "", None)]
        self.runs: list[TextRun] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._block = 0

        parts = _MARKUP.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing, tag, attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                self._block += tag in _BREAKING_TAGS
                if closing:
                    self._end(tag)
                elif tag not in VOID_TAGS:
                    self._start(tag, attrs)
            if text:
                self._add_text(text)
        while self._open:
            self._close_innermost()

    def _add_text(self, raw: str) -> None:
        text = _decode_entities(raw)
        element = self._open[-1]
        normalized = " ".join(text.split())
        if normalized:
            element.content.append(normalized)
            element.chars += len(normalized)
        padded = " " * text[:1].isspace() + normalized + " " * text[-1:].isspace()
        self.runs.append(TextRun(element, self._block, padded))

    def _start(self, tag: str, source: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if source.endswith("/") and not is_block and tag != "a":
            return
        while is_block and self._open_blocks[-1].tag in _IMPLIED_ENDS.get(tag, ("p",)):
            self._end(self._open_blocks[-1].tag)
        element = Element(tag, source, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
        if element.chars:
            serialized = "\0".join([element.tag, *element.content])
            element.digest = xxhash.xxh3_64_intdigest(serialized) >> 1
            if element.parent:
                element.parent.content.append(f"<{element.digest}>")
                element.parent.chars += element.chars

"""A lenient HTML parser that produces an element tree and its text paragraphs."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags used for body text rather than page layout.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre table ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup hr legend main menu nav section "
    "summary tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b em font i strong".split())
_DOCUMENT_TAGS = frozenset("body head html".split())
# End tag patterns for raw text elements, whose content is neither parsed nor extracted.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.I)
    for tag in "iframe script style textarea title".split()
}
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, and is None only for the root."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    block: "Element | None" = None

    @property
    def own_block(self) -> "Element":
        """The block containing this element's text, which may be the element itself."""
        return self if self.tag in BLOCK_TAGS or self.block is None else self.block

    @property
    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes


class TextFragment(NamedTuple):
    """Text between two tags, with its character references decoded."""

    element: Element
    text: str


def normalise_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space and strip both ends."""
    return _COLLAPSIBLE_WHITESPACE.sub(" ", text).strip()


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class Page:
    """A parsed HTML page. Tolerates unclosed, unmatched and truncated tags, and arbitrarily deep nesting.

    Attributes:
        elements: The root followed by all elements in document order, so parents precede their children.
        paragraphs: Text fragments grouped by block boundaries and line breaks, in document order.
    """

    def __init__(self, source: str):
        self.elements = [Element("", {})]
        self.paragraphs: list[list[TextFragment]] = []
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._in_paragraph = False
        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if not tag or tag in _DOCUMENT_TAGS:
                continue
            if tag in BLOCK_TAGS or tag == "br":
                self._in_paragraph = False
            if match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not match[3].endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, position)
                position = end_match.start() if end_match else len(source)
            elif tag not in _VOID_TAGS:
                self._start(tag, match[3])
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if not self._in_paragraph and text.strip():
            self.paragraphs.append([])
            self._in_paragraph = True
        if self._in_paragraph and text:
            self.paragraphs[-1].append(
                TextFragment(self._current, _decode_entities(text))
            )

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self._end(tag)
        while tag in BLOCK_TAGS and self._current.own_block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(self._current.own_block)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        self._current = Element(tag, attributes, self._current, self._current.own_block)
        self.elements.append(self._current)
        self._open[tag].append(self._current)
        if raw_attributes.endswith("/") and tag != "a":
            self._close(self._current)

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            # A misnested formatting end tag must not close blocks opened inside that element.
            if tag not in _FORMATTING_TAGS or element.block is self._current.own_block:
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

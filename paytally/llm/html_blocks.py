"""Split a web page into leaf blocks: spans of visible text that are not interrupted by a block-level tag.

Like a browser, the parser tolerates malformed HTML such as unclosed paragraphs and unmatched end tags. It runs in
linear time on any input.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that start a new text block. Custom elements, whose names contain a hyphen, also do.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Void elements that end a block.
BREAK_TAGS = frozenset(("br", "hr"))
# Elements whose content is not rendered as text.
NON_RENDERED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)
# Elements with an optional end tag, mapped to the start tags that close them. Any block closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "p": BLOCK_TAGS - {"button", "label", "select"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}
# Truncate to eight digits: that already exceeds the Unicode range, and `int` rejects thousands of digits.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `attributes` is the raw text of its start tag after the name."""

    tag: str
    attributes: str
    parent: "Element | None"


@dataclass(slots=True)
class TextBlock:
    """Decoded, whitespace-normalized text, its innermost enclosing element, and the fraction that is link text."""

    text: str
    element: Element
    link_share: float


@dataclass(slots=True)
class ParsedPage:
    """The text blocks in document order, and the elements with parents listed before their children."""

    blocks: list[TextBlock]
    elements: list[Element]


def parse_page(html: str) -> ParsedPage:
    """Parse a full page into its leaf blocks and the element tree that contains them."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = _END_TAG_PATTERNS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
    parser.text(html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("body", "", None)
        self._open_tags: Counter[str] = Counter()
        self._link_parent: Element | None = None
        self._parts: list[str] = []
        self._link_length = 0
        self.page = ParsedPage([], [self._current])

    def text(self, raw: str) -> None:
        if raw:
            decoded = unescape(
                _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
            )
            self._parts.append(decoded)
            if self._link_parent is not None:
                self._link_length += len(decoded.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_parent = self._current
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag in BLOCK_TAGS or "-" in tag:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._close()
            self._current = Element(tag, attributes, self._current)
            self._open_tags[tag] += 1
            self.page.elements.append(self._current)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        elif self._open_tags.get(tag):
            self.end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    TextBlock(
                        text, self._current, min(self._link_length / len(text), 1.0)
                    )
                )
            self._parts, self._link_length = [], 0

    def _close(self) -> str:
        """Close the innermost element and any unclosed link inside it, and return the element's tag."""
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        if closed is self._link_parent:
            self._link_parent = None
        return closed.tag

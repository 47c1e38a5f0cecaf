"""Parsing of HTML pages into text blocks, each linked to its enclosing element.

The single-pass parser follows browser rules for nesting: end tags may be missing or unmatched, and the
content of scripts, styles and comments is not parsed as markup. Inline elements like `b` don't split a block.
Neither do custom elements like `site-footer`, but they are part of the ancestor path of blocks that start inside them.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist map object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for an open one).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu", "table")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", "table"))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("tbody", "tfoot"), (("thead", "tbody"), ("table",))),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Unicode whitespace, i.e. Python's whitespace class without the four ASCII separator characters.
_WHITESPACE_PATTERN = re.compile(r" [^\S\x1c-\x1f]+|[^\S\x1c-\x1f ][^\S\x1c-\x1f]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level or custom element. `names` joins its class, id, role, itemprop and custom tag name."""

    tag: str
    classes: str
    names: str
    parent: int


class Block(NamedTuple):
    """A text block, with the index of its enclosing `element` and the number of characters inside links."""

    element: int
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    """An entry on the open tag stack. Its text belongs to `element`, and `container` is the parent of new elements."""

    tag: str
    element: int
    container: int
    is_link: bool
    is_unseen: bool


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (`body` first, parents before children) and the visible text blocks in document order."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : match.start()])
        is_end_tag = match[1]
        tag = (match[2] or "").lower()
        raw_attrs = match[3]
        pos = match.end()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        elif tag:
            parser.start(tag, raw_attrs)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element("body", "", "", 0)]
        self.blocks = []
        self._open = [_OpenTag("body", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces, self._chars = [], Counter()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            # Truncate numeric character references: `unescape` fails on thousands of digits, and eight already exceed the Unicode range.
            text = (
                unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._chars[self._open[-1].is_link] += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := _WHITESPACE_PATTERN.sub(" ", "".join(self._pieces)).strip(" "):
                link_chars = (
                    len(text) * self._chars[True] // max(self._chars.total(), 1)
                )
                self.blocks.append(Block(self._open[-1].element, text, link_chars))
            self._pieces.clear()
            self._chars.clear()

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_unseen:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _NON_TEXT_TAGS and raw_attrs.endswith("/"))
        ):
            return
        if tag in _BLOCK_TAGS:
            self._end_innermost(
                ("p",), _NON_TEXT_TAGS if self._open[-1].is_unseen else ()
            )
            if self._open[-1].tag in HEADING_TAGS and tag != "div":
                self._end_innermost(HEADING_TAGS, ())
        if tag in _IMPLIED_END_TAGS:
            self._end_innermost(*_IMPLIED_END_TAGS[tag])
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        _, element, container, is_link, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attrs)
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_block()
            element = container = self._add_element(tag, attrs, container)
        elif "-" in tag and not is_hidden:
            container = self._add_element(tag, attrs, container, tag)
        elif tag == "a" and "href" in attrs:
            # An in-page anchor in a heading is a permalink, so it doesn't count as link text.
            is_link |= not (
                attrs["href"].startswith("#")
                and self.elements[element].tag in HEADING_TAGS
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_OpenTag(tag, element, container, is_link, is_hidden))

    def end(self, tag: str) -> None:
        """Handle an end tag. Inline tags, except links and custom elements, don't close a block that started inside them."""
        is_inline = tag not in _BLOCK_TAGS and tag not in ("a", "br") and "-" not in tag
        if (
            is_inline
            and self._open[self._innermost((tag,))].element != self._open[-1].element
        ):
            return
        if tag in ("p", "br") and not self._open[-1].is_unseen:
            self.end_block()
        self._end_innermost(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if tag in _TABLE_TAGS else ("table",),
        )

    def _add_element(
        self, tag: str, attrs: dict[str, str], parent: int, *extra_names: str
    ) -> int:
        names = [
            attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
        ]
        self.elements.append(
            Element(
                tag, attrs.get("class", ""), " ".join([*names, *extra_names]), parent
            )
        )
        return len(self.elements) - 1

    def _end_innermost(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            if self._open[depth - 1].element != self._open[-1].element:
                self.end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_style = "style" in attrs and bool(
        _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"

"""Parse HTML into an element tree and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements, and elements whose content is not visible page text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# End patterns for raw text elements, whose content is neither markup nor page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# Matches a comment, tag or declaration. No alternative can fail once started, so a page is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)

# Maps a start tag to the open elements that it implicitly closes and the scope elements that bound the search.
_IMPLIED_END_TAGS = {
    "a": (("a",), _BLOCK_TAGS),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits, so truncate to eight, which already exceeds the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None
    # The nearest block-level ancestor, or the element itself if it is block-level.
    holder: Element | None = None
    in_link: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with whitespace collapsed to single spaces."""

    holder: Element
    text: str
    link_chars: int
    # Each text run with its original whitespace, paired with its innermost enclosing element.
    pieces: list[tuple[Element, str]]

    @classmethod
    def of(cls, holder: Element, pieces: list[tuple[Element, str]]) -> Block:
        text = " ".join("".join([raw_text for _, raw_text in pieces]).split())
        link_chars = sum(
            len(raw_text.strip()) for element, raw_text in pieces if element.in_link
        )
        return cls(holder, text, min(link_chars, len(text)), pieces)

    def lies_in(self, elements: set[Element]) -> bool:
        """Return whether all of the block's non-whitespace text belongs to the given elements."""
        return all(
            element in elements or not raw_text.strip()
            for element, raw_text in self.pieces
        )

    def without(self, elements: set[Element]) -> Block:
        """Return the block with the text of the given elements replaced by spaces."""
        if not any(element in elements for element, _ in self.pieces):
            return self
        return Block.of(
            self.holder,
            [(el, " " if el in elements else raw_text) for el, raw_text in self.pieces],
        )


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements in pre-order, starting with the root, and the visible text blocks in document order."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        (slash, name, attributes), position = markup.groups(""), markup.end()
        tag = name.lower()
        is_self_closing = attributes[-2:] in ("/", " /", '"/', "'/")
        if slash:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if is_self_closing
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            )
        elif tag and tag not in _DOCUMENT_TAGS:
            builder.start_tag(tag, attributes, is_self_closing or tag in _VOID_TAGS)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


def totals(
    elements: list[Element], amounts: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum the amounts over each element's subtree."""
    subtree_sums = dict.fromkeys(elements, 0)
    for element, amount in amounts:
        subtree_sums[element] += amount
    for element in reversed(elements[1:]):
        subtree_sums[element.parent] += subtree_sums[element]
    return subtree_sums


class _TreeBuilder:
    """Builds the tree in amortized constant time per tag and without recursion, so any nesting depth is safe."""

    def __init__(self) -> None:
        root = Element("body", {}, None)
        root.holder = root
        self.elements, self.blocks = [root], []
        self.open, self.depths = [root], defaultdict(list)
        self.pieces = []

    def start_tag(self, tag: str, raw_attributes: str, is_empty: bool) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth(*tags_to_close)) and depth > self._depth(
                *scope_tags
            ):
                self._close(depth)
        is_block = tag in _BLOCK_TAGS
        if is_block and self.open[-1].holder.tag == "p":
            self._close(self._depth("p"))
        if is_block and not self.open[-1].unseen:
            self.end_block()
        if is_empty:
            self.add_text(" " if tag == "br" else "")
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self.open[-1]
        element = Element(tag, attributes, parent)
        element.holder = element if is_block else parent.holder
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.unseen = (
            parent.unseen
            or tag in _INVISIBLE_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        self.depths[tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def end_tag(self, tag: str) -> None:
        if depth := self._depth(*HEADINGS) if tag in HEADINGS else self._depth(tag):
            # An inline end tag cannot close an element outside the current block, except a hidden element or a link.
            element = self.open[depth]
            if (
                tag in _BLOCK_TAGS
                or element.holder is self.open[-1].holder
                or element.unseen
                or tag == "a"
            ):
                self._close(depth)
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, raw_text: str) -> None:
        element = self.open[-1]
        if raw_text and not element.unseen:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.pieces.append((element, text))

    def end_block(self) -> None:
        if self.pieces:
            if (block := Block.of(self.open[-1].holder, self.pieces)).text:
                self.blocks.append(block)
            self.pieces = []

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with any of the given tags, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1].holder is self.open[-1] and not self.open[-1].unseen:
                self.end_block()
            self.depths[self.open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )

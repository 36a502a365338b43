"""Parse a page into a well-nested stream of block tags and text. Inline markup is flattened into the text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
# Label suffix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

# Elements that begin a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section select summary table td
    th tr ul""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is not markup, or is never rendered as text.
_SKIPPED_TAGS_PATTERN = (
    "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and id/class/role keywords that identify menus, notices, adverts, forms and reader comments.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright foot footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <({_SKIPPED_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
       | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
       | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LABEL_ATTRIBUTE = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:[\s=]|$)|aria-hidden=["']?true|display: ?none""", re.IGNORECASE
)
# Classes such as "has-sidebar", "tag-social" and "comments-open" describe layout, topic or state, not the element.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_][a-z]+|(?<!\S)(?:category|tag|topic)-\S+|comments[-_](?:open|closed)",
    re.IGNORECASE,
)
# A same-page fragment link, such as a heading's permalink.
_ANCHOR = re.compile(r"""href\s*=\s*["']?#\w""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keep digits that distinguish classes ("c1" vs "c2"). In ids, or standalone as in "post-17", they are just counters.
_CLASS_PART = re.compile(r"[A-Za-z]+(?:[0-9]{1,3}(?![0-9]))?")
# A decimal character reference with more digits than any valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")
# As in browsers, elements nested beyond this depth are flattened into siblings. Their text is preserved.
_MAX_DEPTH = 60


@dataclass
class Node:
    """An element with its children, or a ``text`` block where ``linked`` counts the characters inside links."""

    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def get_tag(label: str) -> str:
    return label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree. Infer missing end tags, ignore unmatched ones, and drop elements without text."""
    builder, offset = _TreeBuilder(), 0
    for token in _MARKUP.finditer(html):
        if token.start() > offset:
            builder.add_text(html[offset : token.start()])
        offset = token.end()
        _, is_end_tag, tag, attributes = token.groups()
        if is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[offset:])
    return builder.finished()


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class (falling back to its id), and the boilerplate marker if needed."""
    attr_map = {
        name.lower(): value.strip("\"'")
        for name, value in _LABEL_ATTRIBUTE.findall(attributes)
    }
    words = {
        word.lower()
        for word in _NAME_PART.findall(
            _MODIFIER_CLASS.sub("", " ".join(attr_map.values()))
        )
    }
    if tag in _HEADINGS or tag in ("th", "tr"):
        words.discard("header")
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or _HIDDEN.search(attributes)
    )
    first_class = attr_map.get("class", "").strip().partition(" ")[0]
    qualifier = "".join(
        _CLASS_PART.findall(first_class) or _NAME_PART.findall(attr_map.get("id", ""))
    )
    if attr_map.get("role") in ("article", "main"):
        tag = attr_map["role"]
    return (
        tag
        + (f".{qualifier}" if qualifier else "")
        + (BOILERPLATE_MARKER if is_boilerplate else "")
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self._open: list[tuple[str, Node]] = [("", Node("page"))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        # Stack depth at the start of the current link, or 0 outside links.
        self._link_depth = 0
        # Tag of the inline boilerplate element being skipped, and that tag's nesting depth including the element.
        self._muted_tag, self._muted_depth = "", 0

    def add_text(self, raw_text: str) -> None:
        if not self._muted_depth:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text)))
            self._linked += len(self._pieces[-1].strip()) if self._link_depth else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            label = (
                _build_label(tag, attributes)
                if attributes or tag in _BOILERPLATE_TAGS
                else tag
            )
            self._open.append((tag, Node(label)))
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag == "a":
            is_heading_anchor = self._open[-1][0] in _HEADINGS and _ANCHOR.search(
                attributes
            )
            self._link_depth = (
                len(self._open)
                if "href" in attributes.lower() and not is_heading_anchor
                else 0
            )
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            self._muted_tag, self._muted_depth = tag, int(
                _build_label(tag, attributes).endswith(BOILERPLATE_MARKER)
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._pop() != tag:
                continue
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag == "a":
            self._link_depth = 0

    def finished(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        return self._open[0][1]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)][1]
            block = Node(TEXT, text=text, linked=min(self._linked, len(text)))
            parent.children.append(
                block
                if parent is self._open[-1][1]
                else Node(self._open[-1][1].label, [block])
            )
        self._pieces, self._linked, self._muted_depth = [], 0, 0

    def _pop(self) -> str:
        tag, element = self._open.pop()
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        if element.children:
            self._open[-1][1].children.append(element)
        return tag

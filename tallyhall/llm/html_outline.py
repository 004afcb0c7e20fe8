"""Parse HTML into nested block elements and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

# Tag groups: paragraph containers, other block-level elements, and void elements.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure li menu noscript"
    " ol p pre summary table tbody template tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe label menu nav noscript select svg template"
    " textarea title".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe widget".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Layouts have few rows, so matching siblings past this limit are list items and share one token.
_MAX_DISTINCT_POSITIONS = 8

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# These references are outside the Unicode range and may exceed Python's int parsing digit limit.
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")
_NAME_RE = re.compile(r"[^\s\"']+")
_NUMERIC_SUFFIX_RE = re.compile(r"[-_][0-9]{3,}")
_LAYOUT_MODIFIER_RE = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element.

    ``shape`` is a hash of the tags and names on the path from the root. ``token`` also encodes the
    index of each container on that path among siblings with the same tag and name.
    """

    tag: str
    name: str
    shape: int
    token: int
    position: int
    parent: "Element | None" = None
    named_furniture: bool = False


@dataclass(slots=True, eq=False)
class TextBlock:
    """A contiguous run of text. ``token`` is a hash of the text and its parent element's token."""

    text: str
    token: int
    position: int
    parent: Element
    link_chars: int


@dataclass
class Outline:
    """A page's elements (root first) and text blocks, both in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("", "", 0, 0, 0)])
    blocks: list[TextBlock] = field(default_factory=list)


def parse_outline(markup: str) -> Outline:
    """Parse a page into an outline, skipping scripts, styles, comments and inline controls."""
    parser, offset = _OutlineParser(), 0
    for match in _MARKUP_RE.finditer(markup):
        if match.start() > offset:
            parser.add_text(markup[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(markup[offset:])
    parser.end_block()
    return parser.outline


class _OutlineParser:
    def __init__(self):
        self.outline = Outline()
        self._open = [self.outline.elements[0]]
        self._open_tags = Counter()
        self._like_siblings = Counter()
        self._parts, self._link_chars = [], 0
        self._in_link, self._muted_by = False, None

    def add_text(self, raw_text: str) -> None:
        if self._muted_by is None:
            self._parts.append(
                html.unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", raw_text))
            )
            self._link_chars += len(self._parts[-1].strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._open_element(tag, *_parse_attributes(tag, attributes))
        elif tag in ("br", "hr", "body"):
            self.end_block()
        elif tag not in _VOID_TAGS and tag != "html" and self._muted_by is None:
            self._in_link |= tag == "a"
            if _parse_attributes(tag, attributes)[1] and not attributes.endswith("/"):
                self._muted_by = tag

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if tag == self._muted_by:
            self._muted_by = None
        elif tag in _BLOCK_TAGS:
            self.end_block()
            remaining = self._open_tags[tag] - 1
            while self._open_tags[tag] > remaining >= 0:
                self._close_element()

    def end_block(self) -> None:
        self._muted_by = None
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            block = TextBlock(
                text,
                _extend_path_hash(parent.token, text),
                self._position(),
                parent,
                link_chars,
            )
            self.outline.blocks.append(block)
        self._parts, self._link_chars = [], 0

    def _open_element(self, tag: str, name: str, is_boilerplate: bool) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (top := self._open[-1]).tag == "p"
            or top.tag in HEADING_TAGS
            or top.tag in tags_to_close
        ):
            self._close_element()
        self._like_siblings[top, tag, name] += tag in CONTAINER_TAGS
        sibling_index = min(
            self._like_siblings[top, tag, name], _MAX_DISTINCT_POSITIONS
        )
        shape = _extend_path_hash(top.shape, f"{tag}\n{name}")
        token = _extend_path_hash(top.token, f"{tag}\n{name}\n{sibling_index}")
        self._open.append(
            Element(tag, name, shape, token, self._position(), top, is_boilerplate)
        )
        self._open_tags[tag] += 1
        self.outline.elements.append(self._open[-1])

    def _close_element(self) -> None:
        self._open_tags[self._open.pop().tag] -= 1

    def _position(self) -> int:
        return len(self.outline.elements) + len(self.outline.blocks)


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name without numeric suffixes, and whether it is hidden or boilerplate."""
    values = dict(_ATTRIBUTE_RE.findall(attributes.lower()))
    names = _NAME_RE.findall(
        " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    words = re.findall(
        "[a-z]+", " ".join(n for n in names if not _LAYOUT_MODIFIER_RE.search(n))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(
        words
    )
    name = _NUMERIC_SUFFIX_RE.sub("", values.get("class") or values.get("id", ""))
    return name.strip("\"' "), is_hidden or is_boilerplate


def _extend_path_hash(path_hash: int, segment: str) -> int:
    return xxhash.xxh3_64_intdigest(segment.encode(), seed=path_hash) >> 1

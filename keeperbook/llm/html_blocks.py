"""Parse HTML into text blocks, each linked to its element in the DOM tree."""

import html
import re
from dataclasses import dataclass
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor included in the page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|({_RAW_TEXT_TAGS})(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]*[a-z]|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tokens in a class, id or role that identify an ad.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)

_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form head header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q
    rb rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}


@dataclass(eq=False)
class Element:
    """A block-level element; ``names`` holds the tokens from its class, id and role."""

    tag: str
    parent: "Element | None"
    depth: int
    classes: str = ""
    names: frozenset[str] = frozenset()
    hidden: bool = False


@dataclass
class Block:
    """Text between two block-level tags, with whitespace collapsed and HTML entities decoded."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A parsed page: visible blocks in document order, all elements (parents first) and title."""

    blocks: list[Block]
    elements: list[Element]
    title: str


def _extract_role_names(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """Extract lowercase tokens describing an element's role from its attributes."""
    role_hints = [attrs.get(name, "") for name in ("class", "role", "itemprop")]
    # Skip heading ids, which repeat the heading text, and long labels, which are titles, not roles.
    if tag not in HEADINGS:
        role_hints.append(attrs.get("id", ""))
    if (label := attrs.get("aria-label", "")).count(" ") < 2:
        role_hints.append(label)
    if any(f"{name}-".startswith("data-ad-") for name in attrs):
        role_hints.append("ad")
    if attrs.get("aria-hidden") == "true":
        role_hints.append("decoration")
    return frozenset(map(str.lower, _NAME_PART.findall(" ".join(role_hints))))


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    hidden = parent.hidden or tag in _NON_TEXT_TAGS
    if not raw_attrs:
        return Element(tag, parent, parent.depth + 1, hidden=hidden)
    attrs = {
        name.lower(): "".join(rest) for name, *rest in _ATTRIBUTE.findall(raw_attrs)
    }
    if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", "")):
        hidden = hidden or tag not in ("html", "body")
    classes = attrs.get("class") or attrs.get("id", "")
    return Element(
        tag, parent, parent.depth + 1, classes, _extract_role_names(tag, attrs), hidden
    )


def _decode_entities(text: str) -> str:
    # Truncate numeric entities to eight digits, which is already outside the Unicode range,
    # because ``int`` rejects strings with thousands of digits.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class _PageParser:
    """Lenient, browser-style parser that tracks open elements and collects text blocks."""

    def __init__(self) -> None:
        self.current = Element("", None, 0)
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self.open_tags: dict[str, int] = {}
        self.pieces: list[str] = []
        self.has_text = False
        self.linked = 0
        self.link_parent: Element | None = None

    def text(self, raw_text: str) -> None:
        if not self.current.hidden:
            self.pieces.append(fragment := _decode_entities(raw_text))
            self.has_text |= not fragment.isspace() and fragment != ""
            if self.link_parent:
                self.linked += len(fragment.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(text, self.current, min(self.linked / len(text), 1.0))
            )
        self.pieces, self.has_text, self.linked = [], False, 0

    def leave(self) -> str:
        closed_element, self.current = self.current, self.current.parent
        self.open_tags[closed_element.tag] -= 1
        if self.link_parent is closed_element:
            self.link_parent = None
        return closed_element.tag

    def enter(self, element: Element) -> None:
        self.current = element
        self.elements.append(element)
        self.open_tags[element.tag] = self.open_tags.get(element.tag, 0) + 1

    def is_inline(self, tag: str) -> bool:
        """Return whether a tag is inline. Unknown tags are inline only within running text."""
        if tag in _BLOCK_LEVEL_TAGS or tag in _NON_TEXT_TAGS:
            return False
        return (
            tag in _INLINE_TAGS or self.current.tag in ("p", *HEADINGS) or self.has_text
        )

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self.link_parent = self.current if "href" in raw_attrs.lower() else None
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
        elif self.is_inline(tag):
            # Hide inline ads here, since removing them as blocks would split the surrounding text.
            element = _create_element(tag, raw_attrs, self.current)
            element.hidden |= not element.names.isdisjoint(ADVERT_NAMES)
            if element.hidden and not raw_attrs.endswith("/"):
                self.enter(element)
        elif not (tag in _NON_TEXT_TAGS and raw_attrs.endswith("/")):
            if not (tag in _NON_TEXT_TAGS or self.current.hidden):
                self.end_block()
            while tag not in _NON_TEXT_TAGS and self.current.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.leave()
            self.enter(_create_element(tag, raw_attrs, self.current))

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_parent = None
        elif self.open_tags.get(tag):
            while True:
                if not self.current.hidden:
                    self.end_block()
                if self.leave() == tag:
                    break
        elif tag in ("p", "br"):
            self.pieces.append(" ")


def parse_page(page: str) -> Page:
    """Parse any string as HTML in linear time."""
    parser, offset, title = _PageParser(), 0, ""
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parser.text(page[offset : match.start()])
        offset = match.end()
        raw_text_tag, closing_slash, tag, raw_attrs = match.groups()
        if closing_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), raw_attrs)
        elif raw_text_tag and raw_text_tag.lower() == "title" and not title:
            title = _decode_entities(match[0].partition(">")[2].rpartition("<")[0])
    parser.text(page[offset:])
    parser.end_block()
    return Page(parser.blocks, parser.elements, " ".join(title.split()))

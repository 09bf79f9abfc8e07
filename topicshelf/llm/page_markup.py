"""HTML tokenizer that tolerates the unclosed tags found in real-world pages.

A token is a block element's start tag, its end tag, or a text block. Token hashes include the path
from the root, so the same tag or text at a different path is a different token. Containers get an
extra token for their index among siblings with the same label, to distinguish layout columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Tags grouped by layout behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption details summary".split()
)
CONTAINERS = frozenset(
    "article main section div center table thead tbody tfoot tr td th "
    "header hgroup footer nav aside menu form fieldset dialog".split()
)
BLOCKS = PROSE | CONTAINERS
LANDMARKS = ("article", "main")
LINE_BREAKS = frozenset(("br", "hr"))
IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate is detected by tag, or by a keyword in the element's class, id or role. Names that
# start with a qualifier describe a state and are ignored. Inside an article, and for sections and
# headings, a keyword that could also be an article topic only matches if the rest of the name
# consists of layout words.
CONTENT, HEADER, FURNITURE = range(3)
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu form dialog button label select noscript template iframe object "
    "svg canvas audio video".split()
)
STRICT_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo popup newsletter subscribe nav navbar "
    "breadcrumb breadcrumbs pagination toc sidebar footer contentinfo masthead "
    "comment comments".split()
)
BOILERPLATE_WORDS = STRICT_BOILERPLATE_WORDS | frozenset(
    "advertising sponsor banner cookie cookies consent notice alert modal dialog navigation menu "
    "complementary related share social".split()
)
QUALIFIERS = frozenset("has with no is tag category".split())
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content icons "
    "inline inner item items left link links list main message overlay page panel post posts "
    "reader right section site stories text this tools top user widget wrap wrapper".split()
)
# The id of these tags is usually derived from their heading text.
TITLED_TAGS = HEADINGS | {"section"}
# Class names and ids inside these tags repeat the text or are used for syntax highlighting.
LITERAL_TAGS = HEADINGS | {"pre", "code"}

# Siblings with the same label are distinguished by index, capped at this value.
MAX_SIBLING_INDEX = 6
# A paragraph next to a title is a tagline or byline up to this length, and a lead if longer.
TAGLINE_CHARS = 80

# Sentinel values used instead of a weight for markup tokens in a page's outline.
START, PLACE, END = -1, -2, -3


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` hashes its path; a container's ``token`` hashes its position."""

    tag: str
    role: int
    token: int
    parent: Element | None = None
    declared: int = CONTENT
    in_article: bool = False
    children: list[Element] = field(default_factory=list)
    # Index range of the page's text blocks contained in this element.
    start: int = 0
    end: int = 0


class Block(NamedTuple):
    """A text block with normalized whitespace."""

    token: int
    element: Element
    text: str
    link_chars: int
    is_bold: bool

    @property
    def weight(self) -> int:
        """The number of non-link characters, or 0 if the element is not classified as content."""
        return 0 if self.element.declared else max(len(self.text) - self.link_chars, 0)


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_link: bool
    is_muted: bool


class Page:
    """A parsed page. ``outline`` pairs each token with its markup type or text block."""

    def __init__(self, html: str) -> None:
        self.root = Element("", role=1, token=2)
        self.elements = [self.root]
        self.blocks: list[Block] = []
        self.outline: list[tuple[int, int | Block]] = [(1, START), (2, PLACE)]
        self._stack = [_OpenElement("", self.root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[Element, int]] = Counter()
        self._pending: list[str] = []
        self._link_chars, self._is_bold = 0, True

        offset = 0
        for match in MARKUP.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            _, slash, tag, attributes = match.groups()
            if slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._add_text(html[offset:])
        while self._stack:
            self._pop()
        self._hand_down_declarations()

    def tokens_and_weights(self) -> tuple[list[int], list[int]]:
        """Return the outline as two parallel lists, replacing each block with its weight."""
        weights = [
            item.weight if isinstance(item, Block) else item for _, item in self.outline
        ]
        return [token for token, _ in self.outline], weights

    def story(self) -> int | None:
        """Return a fingerprint of the title and its longest associated paragraph, if any.

        Duplicates of an article share a fingerprint regardless of ads or timestamps. Outside an
        article, short paragraphs next to the title are ignored, as they may be the site's tagline.
        """
        title = next(
            (b for b in self.blocks if b.element.tag == "h1" and b.weight), None
        )
        paragraphs = [
            b for b in self.blocks if b.weight and b.element.tag not in HEADINGS
        ]
        threshold = max([TAGLINE_CHARS, *(block.weight / 2 for block in paragraphs)])
        title_scope = {title.element.parent} if title else set()
        for element in self.elements:
            if element.parent in title_scope and (
                element.tag in PROSE or element.tag == "section"
            ):
                title_scope.add(element)

        def is_candidate(block: Block) -> bool:
            return block.element.in_article or (
                block.element in title_scope and block.weight > threshold
            )

        longest = max(
            filter(is_candidate, paragraphs),
            key=lambda block: block.weight,
            default=None,
        )
        return longest and _hash(title.text if title else "", longest.token)

    def _hand_down_declarations(self) -> None:
        """Propagate each element's category to its descendants, unless it wraps the main content."""
        for element in self._wrappers():
            element.declared = CONTENT
        for element in self.elements[1:]:
            element.declared = max(element.declared, element.parent.declared)
            if (
                element.declared == HEADER
                and element.in_article
                and self._leads_in(element)
            ):
                element.declared = CONTENT

    def _leads_in(self, element: Element) -> bool:
        lengths = (len(self.blocks[i].text) for i in range(element.start, element.end))
        return element.tag in HEADINGS or (
            element.tag == "p" and sum(lengths) > TAGLINE_CHARS
        )

    def _wrappers(self) -> Iterator[Element]:
        """Yield ``main`` (or else the only element with an h1 and prose) and its ancestors."""
        content_roots = [
            element for element in self.elements if element.tag == "main"
        ] or [
            element
            for element in self.elements
            if any(map(_is_title, element.children))
            and (
                element.tag == "article"
                or sum(c.tag == "p" for c in element.children) > 1
            )
        ]
        element = content_roots[0] if len(content_roots) == 1 else None
        while element:
            yield element
            element = element.parent

    def _add_text(self, raw: str) -> None:
        top = self._stack[-1]
        if not top.is_muted:
            text = unescape(
                LONG_NUMERIC_ENTITY.sub(r"&#\1", raw) if "&#" in raw else raw
            )
            self._pending.append(text)
            self._link_chars += top.is_link * len(text)
            if self._is_bold and not text.isspace():
                self._is_bold = bool(self._open_tags["b"] or self._open_tags["strong"])

    def _end_block(self) -> None:
        if not self._pending:
            return
        text = " ".join("".join(self._pending).split())
        if text:
            element = self._stack[-1].element
            token = _hash(f" {text}", element.role)
            block = Block(token, element, text, self._link_chars, self._is_bold)
            self.blocks.append(block)
            self.outline.append((block.token, block))
        self._pending, self._link_chars, self._is_bold = [], 0, True

    def _open(self, tag: str, attributes: str) -> None:
        if tag in LINE_BREAKS:
            self._end_block()
        elif tag in BLOCKS:
            self._open_block(tag, attributes)
        elif tag not in IGNORED_TAGS and (tag == "a" or not attributes.endswith("/")):
            top = self._stack[-1]
            is_link = top.is_link or (tag == "a" and "href" in attributes.lower())
            skip_text = top.is_muted or self._describe(tag, attributes)[1] == FURNITURE
            self._push(_OpenElement(tag, top.element, is_link, skip_text))

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (open_tag := self._stack[-1].element.tag) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(open_tag)
        top = self._stack[-1]
        parent = top.element
        label, category = self._describe(tag, attributes)
        token = path_hash = _hash(label, parent.role)
        self.outline.append((path_hash, START))
        if tag in CONTAINERS:
            self._siblings[parent, path_hash] += 1
            sibling_index = min(self._siblings[parent, path_hash], MAX_SIBLING_INDEX)
            token = _hash(f"{label}{sibling_index}", parent.token)
            self.outline.append((token, PLACE))
        element = Element(
            tag,
            path_hash,
            token,
            parent,
            FURNITURE if top.is_muted else category,
            parent.in_article or tag in LANDMARKS,
            start=len(self.blocks),
        )
        parent.children.append(element)
        self.elements.append(element)
        self._push(_OpenElement(tag, element, top.is_link, top.is_muted))

    def _describe(self, tag: str, attributes: str) -> tuple[str, int]:
        """Return the label (tag plus first class, id or role, without digits) and category."""
        category = (
            FURNITURE
            if tag in BOILERPLATE_TAGS
            else HEADER if tag == "header" else CONTENT
        )
        if not attributes:
            return tag, category
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(attributes)
        }
        in_article = self._stack[-1].element.in_article
        if tag in HEADINGS or (
            tag == "section" and in_article and not _is_comment_section(attrs)
        ):
            attrs.pop("id", None)
        names = (
            []
            if any(map(self._open_tags.get, LITERAL_TAGS))
            else _tokenize_attributes(attrs)
        )
        unqualified = [name for name in names if name[0] not in QUALIFIERS]
        keywords = (
            STRICT_BOILERPLATE_WORDS
            if in_article or tag in TITLED_TAGS
            else BOILERPLATE_WORDS
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or any(
            keywords.intersection(name) or is_boilerplate_name(name)
            for name in unqualified
        ):
            category = FURNITURE
        elif any("header" in name for name in unqualified):
            category = max(category, HEADER)
        is_named = names and (tag not in TITLED_TAGS or "class" in attrs)
        return ".".join([tag, *(names[0] if is_named else ())]), category

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _push(self, open_element: _OpenElement) -> None:
        self._stack.append(open_element)
        self._open_tags[open_element.tag] += 1

    def _pop(self) -> str:
        tag, element, _, _ = self._stack[-1]
        if tag == element.tag:
            self._end_block()
            element.end = len(self.blocks)
            self.outline.append((-element.role, END))
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag


def _is_title(element: Element) -> bool:
    header_children = element.children if element.declared == HEADER else ()
    return any(node.tag == "h1" for node in (element, *header_children))


def _hash(text: str, seed: int) -> int:
    """Return a positive hash, so an element's end token can be its negated start token."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _tokenize_attributes(attributes: dict[str, str]) -> list[list[str]]:
    """Split each class, id and role into lowercase words."""
    raw_names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    names = (
        [part.lower() for part in NAME_PART.findall(name)] for name in raw_names.split()
    )
    return [name for name in names if name]


def _is_comment_section(attributes: dict[str, str]) -> bool:
    return any(
        is_boilerplate_name(name) and "comment" in "".join(name)
        for name in _tokenize_attributes(attributes)
    )


def is_boilerplate_name(words: list[str]) -> bool:
    """Check if lowercase words only describe boilerplate: "related posts", not "related work"."""
    return (
        not BOILERPLATE_WORDS.isdisjoint(words)
        and set(words) - BOILERPLATE_WORDS <= LAYOUT_WORDS
    )

"""Extract the main content of web pages using the variable slots of per-site templates.

Menus, ads and teasers also fill slots and vary between pages, so the article is taken to be the
deepest template node that contains most of the site's variable plain text. Nodes are scored across
all pages of a site, so even a one-word article is found next to a long ad. Within that node,
headings and prose are kept even if they repeat across many articles.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, compress, dropwhile, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)

from topicshelf.llm.arrays import iter_chunks
from topicshelf.llm.page_markup import (
    HEADINGS,
    LANDMARKS,
    STRICT_BOILERPLATE_WORDS,
    PROSE,
    START,
    Block,
    Element,
    Page,
    is_boilerplate_name,
)
from topicshelf.llm.page_templates import (
    TemplateSettings,
    infer_templates,
    iter_host_lookups,
    slot_chars,
    with_host_rows,
)

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Score multiplier for elements that are marked up as an article or contain the title.
LANDMARK_FACTOR = 4
# A sibling with at least this fraction of the best candidate's score may belong to the article.
SIBLING_SCORE_RATIO = 0.2
# Above this link density, elements other than paragraphs and headings are treated as menus.
MENU_LINK_DENSITY = 0.7
# Links in an article with at least this mean length are treated as citations rather than a menu.
CITATION_CHARS = 50
PARAGRAPH_TAGS = PROSE - HEADINGS
BODY_TEXT_TAGS = PROSE | {"table", "td", "th"}
# Words that mark a boilerplate heading. Limited to those no article would use alone as a heading.
LABEL_WORDS = STRICT_BOILERPLATE_WORDS | {"related", "share"}


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each row of ``pages (page_id, url, html)``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML yields empty text. If the host is unknown or has too few
    distinct pages to infer a template, the page is scored on its own text. Duplicate rows are all
    returned but count once towards the template. Ties between slots are broken by document order.
    Pages are never truncated, and empty input returns no rows.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        nullif(regexp_extract(lower("url"), HOST_PATTERN, 1), lit("")).alias("host"),
        make_valid_utf8(col("html").cast("string")).alias("html"),
    )
    templates = infer_templates(pages_with_host, settings)
    return with_host_rows(
        pages_with_host, templates, ["token", "class_id", "slot_chars"]
    ).mapInArrow(_extract_batches, "page_id long, url string, text string")


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = iter_host_lookups(batch)
        for chunk in iter_chunks([batch], "html"):
            pages = (Page(html or "") for html in chunk["html"].to_pylist())
            texts = [
                _TemplateSlots(page, next(templates)).main_text() for page in pages
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )


class _TemplateSlots:
    """A page matched against its site's template to separate content from boilerplate."""

    def __init__(self, page: Page, template: dict[int, dict]) -> None:
        # Ignore a template with no variable text: the site serves the same article on every page.
        self.template = (
            template if template.get(page.root.token, {}).get("slot_chars") else {}
        )
        self.page = page
        tokens, weights = page.tokens_and_weights()
        char_counts = slot_chars(tokens, weights, self.template)
        element_chars = (
            char_counts[i] for i, weight in enumerate(weights) if weight == START
        )
        self.chars = dict(zip(page.elements, element_chars))
        self.titles = [
            elem for elem in page.elements if elem.tag == "h1" and self.chars[elem]
        ]
        self.marked = self._marked_as_article()

    def main_text(self) -> str:
        """Return the title and article text with template boilerplate removed."""
        blocks = self.page.blocks
        parts = self._parts()
        mask = [False] * len(blocks)
        for part in parts:
            mask[part.start : part.end] = [True] * (part.end - part.start)
        for widget in self._insets(parts):
            mask[widget.start : widget.end] = [False] * (widget.end - widget.start)
        for title in self.titles[:1]:
            mask[title.start] |= title.start < parts[-1].end
        selected = [
            block for block in compress(blocks, mask) if not block.element.declared
        ]
        return "\n".join(
            block.text for block in self._without_frame(selected, parts[-1])
        )

    def _without_frame(self, blocks: list[Block], body: Element) -> list[Block]:
        """Drop template blocks, except body text inside an ``article`` or between variable blocks.

        Trailing boilerplate headings are also dropped, as no content is left under them.
        """
        while (
            blocks and blocks[-1].element.tag in HEADINGS and self._is_fixed(blocks[-1])
        ):
            blocks.pop()
        variable_indices = [
            i for i, block in enumerate(blocks) if block.token not in self.template
        ]
        variable_span = range(
            min(variable_indices, default=0), max(variable_indices, default=0)
        )

        def is_body_text(index: int, block: Block) -> bool:
            is_inside = body.tag == "article" or index in variable_span
            is_text = block.element.tag in BODY_TEXT_TAGS or block.is_bold
            return is_inside and is_text and not _is_notice(block)

        return [
            block
            for i, block in enumerate(blocks)
            if block.token not in self.template or is_body_text(i, block)
        ]

    def _is_fixed(self, block: Block) -> bool:
        return block.token in self.template or _is_label(block)

    def _marked_as_article(self) -> set[Element]:
        """Return elements that are or contain a landmark, or contain the title plus longer text."""
        marked = set()
        title_chars = {title: self.chars[title] for title in self.titles[:1]}
        for element in reversed(self.page.elements):
            if element in title_chars:
                title_chars[element.parent] = title_chars[element]
            has_title_and_body = self.chars[element] > 2 * title_chars.get(
                element, math.inf
            )
            is_landmark = element.tag in LANDMARKS and not element.declared
            if has_title_and_body or is_landmark or element in marked:
                marked.update((element, element.parent))
        return marked

    def _usual_chars(self, element: Element) -> float:
        return self.template.get(element.token, {}).get(
            "slot_chars", self.chars[element]
        )

    def _weight(self, element: Element) -> float:
        return self._usual_chars(element) * (
            LANDMARK_FACTOR if element in self.marked else 1
        )

    def _parts(self) -> list[Element]:
        """Find content by descending into the top-scoring container unless prose surrounds it."""
        node, parts = self.page.root, []
        while node.tag != "article":
            children = node.children
            best = max(
                (c for c in children if c.tag not in PROSE),
                key=self._weight,
                default=None,
            )
            if best is None or self._is_amid_prose(best):
                break
            segments = list(self._instalments(best))
            first, last = (children.index(segments[i]) for i in (0, -1))
            parts += self._opening(children[:first], best)
            if len(segments) > 1:
                siblings, roles = children[first : last + 1], {
                    elem.role for elem in segments
                }
                return parts + [
                    c for c in siblings if c.role in roles or c.tag in PROSE
                ]
            node = best
        return [*parts, node]

    def _is_amid_prose(self, container: Element) -> bool:
        """Return whether ``container`` is embedded in prose or follows an unclosed paragraph."""
        parent = container.parent
        direct_chars = self._bare_chars(parent)
        if direct_chars and container.tag == parent.tag and self._bare_chars(container):
            return True
        prose_chars = sum(
            self._usual_chars(c) for c in parent.children if c.tag in PARAGRAPH_TAGS
        )
        return direct_chars + prose_chars >= SIBLING_SCORE_RATIO * self._weight(
            container
        )

    def _bare_chars(self, element: Element) -> int:
        """Count the characters of variable text directly in ``element``, excluding its children."""
        offsets = [
            element.start,
            *(i for c in element.children for i in (c.start, c.end)),
        ]
        gaps = zip(offsets[::2], [*offsets[1::2], element.end])
        direct_blocks = (
            block for start, end in gaps for block in self.page.blocks[start:end]
        )
        return sum(
            block.weight for block in direct_blocks if block.token not in self.template
        )

    def _instalments(self, part: Element) -> Iterator[Element]:
        """Yield ``part`` and similar siblings that continue its text (fixed slots rarely do)."""
        is_prose = _contains_prose(part)
        child_roles = _get_child_roles(part)
        class_id = self._class_of(part)
        heading_tag = (
            self._is_chapter(part) and self.page.blocks[part.start].element.tag
        )

        def is_continuation(other: Element) -> bool:
            is_similar = other.role == part.role or other.tag == part.tag == "section"
            if heading_tag and is_similar and self._is_chapter(other):
                return self.page.blocks[other.start].element.tag == heading_tag
            if (
                other.role != part.role
                or not self.chars[other]
                or _contains_prose(other) != is_prose
            ):
                return False
            shares_child_role = not child_roles.isdisjoint(_get_child_roles(other))
            if class_id is not None and class_id == self._class_of(other):
                is_small = self._usual_chars(
                    other
                ) < SIBLING_SCORE_RATIO * self._usual_chars(part)
                return is_prose and shares_child_role and not is_small
            if (part in self.marked) != (other in self.marked):
                return is_prose and shares_child_role
            return is_prose or shares_child_role

        return (
            elem
            for elem in part.parent.children
            if elem is part or is_continuation(elem)
        )

    def _class_of(self, element: Element) -> int | None:
        return self.template.get(element.token, {}).get("class_id")

    def _opening(self, preceding: list[Element], body: Element) -> list[Element]:
        """Return the intro: prose and large containers from the first heading up to ``body``."""
        min_chars = SIBLING_SCORE_RATIO * self._usual_chars(body)
        intro = dropwhile(
            lambda elem: not (elem.tag in HEADINGS and self.chars[elem]), preceding
        )
        return [
            elem
            for elem in intro
            if elem.tag in PROSE or self._usual_chars(elem) >= min_chars
        ]

    def _insets(self, parts: list[Element]) -> Iterator[Element]:
        """Yield widgets nested in ``parts``: menus and small boxes with a boilerplate label."""
        block_stats = (
            (len(block.text), block.link_chars, self._may_label_a_box(block))
            for block in self.page.blocks
        )
        prefix_sums = [[0, *accumulate(column)] for column in zip(*block_stats)]
        max_box_chars = sum(map(self._usual_chars, parts)) / 2
        stack = [
            child
            for part in parts
            for child in part.children
            if child.start < child.end
        ]
        while stack:
            element = stack.pop()
            chars, link_chars, labels = (
                s[element.end] - s[element.start] for s in prefix_sums
            )
            is_menu = (
                element.tag not in ("p", *HEADINGS)
                and link_chars > MENU_LINK_DENSITY * chars
            )
            is_box = (
                element.tag in ("div", "section")
                and self._usual_chars(element) < max_box_chars
            )
            is_widget = (is_menu and not self._is_cited(element, chars)) or (
                is_box and labels
            )
            if is_widget and not self._is_chapter(element):
                yield element
            elif element.tag not in (*PROSE, "table"):
                stack += (
                    child for child in element.children if child.start < child.end
                )

    def _may_label_a_box(self, block: Block) -> bool:
        """Check for a widget label. Table headers also repeat, but do not indicate a widget."""
        return self._is_fixed(block) and block.element.tag not in ("td", "th", "dt")

    def _is_chapter(self, element: Element) -> bool:
        """Check for a leading subheading followed by body text, not records such as comments."""
        blocks = (self.page.blocks[i] for i in range(element.start, element.end))
        if element.tag in PROSE or not any(map(_is_subheading, islice(blocks, 1))):
            return False
        body = next(
            (block.element for block in blocks if block.element.tag not in HEADINGS),
            None,
        )
        return body is not None and (
            element in (body, body.parent) or body.tag in BODY_TEXT_TAGS
        )

    def _is_cited(self, links: Element, chars: int) -> bool:
        """Return whether ``links`` is a list introduced by the text or an article's references."""
        for previous in self.page.blocks[max(links.start - 1, 0) : links.start]:
            if (
                _is_label(previous)
                or _is_subheading(previous)
                or previous.text.endswith(":")
            ):
                return not _is_label(previous)
        is_long = chars >= CITATION_CHARS * (links.end - links.start)
        return links.in_article and (links.tag == "ol" or is_long)


def _words(block: Block) -> list[str]:
    return re.findall(r"[^\W\d]+", block.text.lower())


def _is_label(block: Block) -> bool:
    words = _words(block) if len(block.text) < CITATION_CHARS else []
    return not LABEL_WORDS.isdisjoint(words) and is_boilerplate_name(words)


def _is_notice(block: Block) -> bool:
    return _is_label(block) or not STRICT_BOILERPLATE_WORDS.isdisjoint(_words(block))


def _is_subheading(block: Block) -> bool:
    is_heading_like = block.element.tag != "h1" and (
        block.is_bold or block.element.tag in HEADINGS
    )
    return is_heading_like and block.weight > 0 and not _is_label(block)


def _contains_prose(element: Element) -> bool:
    return not element.children or any(child.tag == "p" for child in element.children)


def _get_child_roles(element: Element) -> set[int | None]:
    return {child.role for child in element.children} or {None}

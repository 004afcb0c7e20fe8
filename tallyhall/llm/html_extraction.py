"""Extract the main article text from web pages by removing each host's template content.

The template identifies which blocks of a page are static text and which fill its slots. Ads and
comments also fill slots, so the article is the region whose slots contain the most prose, both on
the page and across the host. Element names such as ``nav`` or ``sidebar`` are an additional
signal, and the only signal for a host with too few pages to infer a template.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tallyhall.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    parse_outline,
)
from tallyhall.llm.html_templates import (
    PAGE_BATCH_SIZE,
    SlotStats,
    Template,
    with_templates,
)
from tallyhall.llm.texts import null_to_empty, url_host

# Score multiplier for prose inside <article> or <main>, applied again next to the page title.
_CUE_WEIGHT = 3
# Slots with a lower prose ratio are treated as links or boilerplate phrases.
_MIN_PROSE_RATIO = 0.25
# Minimum prose, relative to the top-scoring container, for a similar one to count as article text.
_MIN_PART_RATIO = 0.25
_PROSE_TAGS = HEADING_TAGS | {"pre", "blockquote", "td", "th"}


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each page.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. On any host, a layout needs ``min_pages`` pages for a template.

    Null or empty HTML produces empty text. Pages without a host get no template. Every input row
    produces an output row, even with a null or duplicate id, and duplicate pages keep their article
    text. Other columns are ignored, and empty input produces an empty result.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        url_host("url").alias("host"),
        null_to_empty("html").alias("html"),
    )
    extracted = with_templates(pages_with_host, min_pages).mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(markup: str, template: Template) -> str:
    """Extract the article text from a single page."""
    return "\n".join(block.text for block in _ParsedPage(markup, template).article())


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAGE_BATCH_SIZE):
            chunk = batch.slice(start, PAGE_BATCH_SIZE)
            templates = map(Template.parse, chunk["template"].to_pylist())
            texts = list(map(main_text, chunk["html"].to_pylist(), templates))
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )


class _ParsedPage:
    """A parsed page matched against its host's template."""

    def __init__(self, markup: str, template: Template):
        outline = parse_outline(markup)
        self._elements = outline.elements
        self._blocks = outline.blocks
        self._template = template
        root, *descendants = self._elements
        # Map each element to its nearest enclosing container and nearest <article> or <main>.
        self._container = {root: root}
        self._marked = {root: None}
        for element in descendants:
            is_container = element.tag in CONTAINER_TAGS
            is_content_tag = element.tag in ("article", "main")
            self._container[element] = (
                element if is_container else self._container[element.parent]
            )
            self._marked[element] = (
                element if is_content_tag else self._marked[element.parent]
            )
        self._furniture = self._find_furniture()
        self._fixed = self._find_fixed_tokens()

    def article(self) -> list[TextBlock]:
        """Return the article's text blocks in document order."""
        parts = self._article_parts()
        headline = self._headline(parts[0])
        content_elements = self._with_descendants(self._region(parts, headline))
        content_elements -= self._furniture | self._trailing_boxes(parts)
        body = [
            block
            for block in self._blocks
            if block.parent in content_elements or block is headline
        ]
        slots, fixed_tokens = self._template.slots, self._fixed
        body_slot_tokens = {block.parent.token for block in body} & slots.keys()
        if _is_mostly_boilerplate(slots[token] for token in body_slot_tokens):
            # The host's pages are duplicates of one article, which was mistaken for a template.
            slots, fixed_tokens = {}, set()
        return [
            block
            for block in body
            if block.token not in fixed_tokens and _is_prose(block, slots)
        ]

    def _find_fixed_tokens(self) -> set[int]:
        """Return the tokens of equivalence classes that appear on this page in template order."""
        classes = self._template.classes
        class_by_token = {
            token: class_id
            for class_id, members in enumerate(classes)
            for token in members
        }
        observed_by_class = [[] for _ in classes]
        for node in sorted(
            self._elements + self._blocks, key=lambda node: node.position
        ):
            if node.token in class_by_token:
                observed_by_class[class_by_token[node.token]].append(node.token)
        return {
            token
            for expected, observed in zip(classes, observed_by_class)
            if observed == expected * (len(observed) // len(expected))
            for token in expected
        }

    def _find_furniture(self) -> set[Element]:
        """Return boilerplate elements and their descendants, excluding page-level wrappers."""
        prose_chars = Counter()
        for block in self._blocks:
            prose_chars[block.parent] += (
                0 if block.parent.tag == "h1" else _count_non_link_chars(block)
            )
        headline_ancestors = set()
        for element in reversed(self._elements):
            prose_chars[element.parent] += prose_chars[element]
            if element.tag in ("h1", "main") or element in headline_ancestors:
                headline_ancestors.add(element.parent)
        wrappers = {
            element
            for element in headline_ancestors
            if 2 * prose_chars[element] > prose_chars[None]
        }
        boilerplate = {element for element in self._elements if element.named_furniture}
        return self._with_descendants(boilerplate - wrappers)

    def _article_parts(self) -> list[Element]:
        """Return the container with the most prose in its own slots, plus similar ones with enough.

        Prose is averaged per occurrence so that many comments do not outweigh a single article.
        """
        slots = self._template.slots
        candidates = [
            element for element in self._elements if element not in self._furniture
        ]
        host_prose, page_prose = Counter(), Counter()
        for token, container_token in {
            e.token: self._container[e].token for e in candidates
        }.items():
            if token in slots:
                host_prose[container_token] += (
                    slots[token].prose / slots[container_token].occurrences
                )
        for block in self._blocks:
            is_content = block.token not in self._fixed or self._marked[block.parent]
            if is_content and block.parent not in self._furniture:
                page_prose[self._container[block.parent]] += _count_non_link_chars(
                    block
                )
        title_container = self._titled_container()

        def score(element: Element) -> float:
            n_cues = bool(self._marked[element]) + (
                title_container in (element, element.parent)
            )
            return _CUE_WEIGHT**n_cues * (
                page_prose[element] + host_prose[element.token]
            )

        best = max(candidates, key=score)
        same_shape = [element for element in candidates if element.shape == best.shape]
        has_template = any(element.token in slots for element in same_shape)

        def has_enough_prose(element: Element) -> bool:
            if element.token in slots and best.token in slots:
                return (
                    host_prose[element.token]
                    >= _MIN_PART_RATIO * host_prose[best.token]
                )
            # A sibling position too rare to be in the template is treated as a list continuation.
            # Without a template, fall back to comparing prose length.
            return page_prose[element] > (
                0 if has_template else _MIN_PART_RATIO * page_prose[best]
            )

        return [
            element
            for element in same_shape
            if element is best or has_enough_prose(element)
        ]

    def _titled_container(self) -> Element:
        """Return the container of the first highest-level heading, falling back to the root."""
        headings = [
            block.parent
            for block in self._blocks
            if block.parent.tag in ("h1", "h2") and not self._is_site_name(block)
        ]
        container = self._container[
            min(headings, key=lambda e: e.tag, default=self._elements[0])
        ]
        return container.parent if container.named_furniture else container

    def _headline(self, first_part: Element) -> TextBlock | None:
        """Return the main heading at the start of the first part, or the nearest preceding one."""
        in_part = self._with_descendants({first_part})
        in_parent = self._with_descendants({first_part.parent})
        headline = None
        for block in self._blocks:
            element = block.parent
            is_boilerplate = block.parent in self._furniture
            if (
                element in in_part
                and element.tag == "h1"
                and not self._is_site_name(block)
            ):
                return block
            if element in in_part and not is_boilerplate:
                return headline
            is_fallback = (
                element.tag == "h2"
                and element in in_parent
                and not (is_boilerplate or headline)
            )
            if (element.tag == "h1" or is_fallback) and not self._is_site_name(block):
                headline = block
        return None

    def _is_site_name(self, block: TextBlock) -> bool:
        grandparent = block.parent.parent
        in_top_level_boilerplate = (
            grandparent.named_furniture and grandparent.parent.parent is None
        )
        return (
            in_top_level_boilerplate
            or block.link_chars > 0
            or block.token in self._fixed
        )

    def _region(self, parts: list[Element], headline: TextBlock | None) -> set[Element]:
        """Return the sibling range spanning the parts and a nearby headline, or their <article>."""
        first, last = parts[0], parts[-1]
        if (content_root := self._marked[first]) and content_root.tag == "article":
            return {self._marked[part] for part in parts}
        while first.parent is not last.parent:
            first, last = first.parent, last.parent
        if headline and headline.parent.parent is first.parent and first.parent.parent:
            first = min(first, headline.parent, key=lambda element: element.position)
        siblings = (
            element for element in self._elements if element.parent is first.parent
        )
        return {e for e in siblings if first.position <= e.position <= last.position}

    def _trailing_boxes(self, parts: list[Element]) -> set[Element]:
        """Return nested containers after the last paragraph, the typical markup for comments."""
        part_set = set(parts)
        part_blocks = (
            block for block in self._blocks if self._container[block.parent] in part_set
        )
        last_position = max((block.position for block in part_blocks), default=0)
        wrappers = (e.parent for e in self._elements if e.tag in ("div", "article"))
        return self._with_descendants(
            {wrapper for wrapper in wrappers if wrapper.position > last_position}
        )

    def _with_descendants(self, roots: set[Element]) -> set[Element]:
        result = set(roots)
        for element in self._elements:
            if element.parent in result:
                result.add(element)
        return result


def _is_prose(block: TextBlock, slots: dict[int, SlotStats]) -> bool:
    """Return whether a block is prose.

    Body text tags always qualify. Other slots may contain link lists or rotating notices, so they
    must meet the minimum prose ratio.
    """
    element = block.parent
    if element.tag in _PROSE_TAGS or (element.tag == "p" and not element.name):
        return True
    block_stats = SlotStats(1, _count_non_link_chars(block), block.link_chars, 0)
    _, prose_chars, link_chars, boilerplate_chars = slots.get(
        element.token, block_stats
    )
    return prose_chars >= _MIN_PROSE_RATIO * (
        prose_chars + link_chars + boilerplate_chars
    )


def _is_mostly_boilerplate(slots: Iterable[SlotStats]) -> bool:
    return (
        sum(slot.prose - _MIN_PROSE_RATIO * (slot.prose + slot.stock) for slot in slots)
        < 0
    )


def _count_non_link_chars(block: TextBlock) -> int:
    return len(block.text) - block.link_chars

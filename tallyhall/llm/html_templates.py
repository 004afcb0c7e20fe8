"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element or text block, qualified by its path from the root. Tokens emitted by the
same part of a template occur equally often on every page, so they share an occurrence vector and
form an equivalence class. Frequent, properly nested classes make up the template, and the gaps
between them are its slots.

Occurrence vectors are never materialized. Each is represented by a fingerprint summed over pages,
which Spark computes with partial aggregation regardless of how many pages a host has. A host's
full template is never materialized either. Pages with the same set of elements share a layout,
and each layout gets only the classes and slots for those elements.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.html_outline import Outline, parse_outline
from tallyhall.llm.workers import ship_library
from tallyhall.operators.lookups import lookup
from tallyhall.sources.scratch import materialize

PAGE_BATCH_SIZE = 500

# A paragraph shared by all articles is treated as boilerplate once there are at least this many.
_MIN_SIGNIFICANT_PAGES = 6
_VECTOR_MODULUS = 2**61 - 1
_TOTAL_COLUMNS = ("pages", "occurrences", "positions", "chars", "link_chars")
_TOKEN_FIELDS = {
    "host": pa.string(),
    "token": pa.int64(),
    "parent": pa.int64(),
    "is_text": pa.bool_(),
}
_TOKEN_COUNT_FIELDS = _TOKEN_FIELDS | dict.fromkeys(
    [*_TOTAL_COLUMNS, "vector"], pa.int64()
)
# A single pass over the pages emits two row types: token counts and per-page layouts.
_PAGE_LAYOUT_FIELDS = {"layout": pa.int64(), "elements": pa.list_(pa.int64())}
_COUNTS_AND_LAYOUTS_SCHEMA = pa.schema(_TOKEN_COUNT_FIELDS | _PAGE_LAYOUT_FIELDS)


class _EquivalenceClass(NamedTuple):
    number: int | None
    vector: int | None


class SlotStats(NamedTuple):
    """Character counts for the text directly inside an element, summed over a host's pages.

    ``stock`` counts the characters in recurring boilerplate phrases.
    """

    occurrences: int
    prose: int
    links: int
    stock: int


@dataclass(frozen=True)
class Template:
    """A layout's valid equivalence classes, each in document order, and its slots keyed by token."""

    classes: list[list[int]] = field(default_factory=list)
    slots: dict[int, SlotStats] = field(default_factory=dict)

    @staticmethod
    @lru_cache(maxsize=256)
    def parse(template_json: str | None) -> "Template":
        """Deserialize a template from ``with_templates``. Return an empty template for None."""
        if template_json is None:
            return Template()
        classes, slots = json.loads(template_json)
        return Template(classes, {token: SlotStats(*counts) for token, counts in slots})


def with_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Add a ``template`` column, inferred from the ``html`` of all pages with the same ``host``.

    A token is frequent if it appears on at least ``min_pages`` pages, regardless of the host's
    total page count. Frequent text counts as boilerplate, rather than part of a duplicated article,
    if it appears on at least ``min_share`` of the pages that contain its element. The template is
    null if the host is empty or has too few pages.
    """

    def infer_template(tokens: pa.Table) -> pa.Table:
        rows = tokens.to_pylist()
        template = json.dumps(
            [_build_equivalence_classes(rows), list(_compute_slot_stats(rows).items())]
        )
        return tokens.select(["host", "layout"])[:1].append_column(
            "template", [[template]]
        )

    ship_library(pages.sparkSession)
    weight = pmod(xxhash64("html"), lit(_VECTOR_MODULUS)).alias("weight")
    pages_with_host = pages.where("host != ''").select("host", weight, "html")
    parsed = materialize(
        pages_with_host.mapInArrow(
            _parse_pages, from_arrow_schema(_COUNTS_AND_LAYOUTS_SCHEMA)
        )
    )
    tokens = _select_template_tokens(
        parsed.where("token IS NOT NULL"), min_pages, min_share
    )
    page_layouts = parsed.where("layout IS NOT NULL")
    elements = page_layouts.select(
        "host", "layout", explode("elements").alias("element")
    )
    layout_tokens = lookup(elements.distinct(), tokens, ["host", "element"])
    templates = layout_tokens.groupBy("host", "layout").applyInArrow(
        infer_template, "host string, layout long, template string"
    )
    # Re-parse each page to get its layout, since joining it back would shuffle all the HTML.
    schema = pages.withColumn("layout", lit(None).cast("long")).schema
    pages_with_layout = pages.mapInArrow(_add_layout_ids, schema)
    joined = lookup(
        pages_with_layout,
        materialize(templates),
        ["host", "layout"],
        "left",
        skew_from=page_layouts,
    )
    return joined.select(*pages.columns, "template")


def _select_template_tokens(
    token_counts: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each frequent ``element``'s token with its ``stock`` count, plus its constant text.

    Only text that is present whenever the element is can share a vector with it or an ancestor.
    All tokens selected for a layout therefore appear on each of its pages, which bounds the size
    of a template by the size of one page.
    """
    vector = F.sum(col("vector").cast("decimal(28)")) % _VECTOR_MODULUS
    tokens = materialize(
        token_counts.groupBy("host", "token", "parent", "is_text")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            vector.cast("long").alias("vector"),
        )
        .where(col("pages") >= min_pages)
        .withColumn(
            "element", when(col("is_text"), col("parent")).otherwise(col("token"))
        )
    )
    join_keys = ["host", "element"]
    elements = tokens.where("NOT is_text")
    element_page_counts = elements.select(*join_keys, col("pages").alias("of_element"))
    texts = lookup(tokens.where("is_text"), element_page_counts, join_keys)
    phrases = texts.where(col("pages") >= min_share * col("of_element"))
    boilerplate_chars = phrases.groupBy(*join_keys).agg(
        F.sum(col("chars") - col("link_chars")).alias("stock")
    )
    constant_texts = texts.where("pages = of_element").drop("of_element")
    combined = elements.join(boilerplate_chars, join_keys, "left").unionByName(
        constant_texts, allowMissingColumns=True
    )
    return materialize(combined.fillna({"stock": 0}))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each page's layout fingerprint and token counts pre-aggregated per batch of pages.

    Each page adds its weight times the token's count to that token's vector fingerprint.
    """
    for batch in batches:
        for start in range(0, len(batch), PAGE_BATCH_SIZE):
            rows, stats_by_token = [], defaultdict(list)
            for page in batch.slice(start, PAGE_BATCH_SIZE).to_pylist():
                outline = parse_outline(page["html"])
                layout, elements = _fingerprint_layout(outline)
                rows.append(
                    {"host": page["host"], "layout": layout, "elements": elements}
                )
                for key, (count, *sums) in _compute_token_stats(outline).items():
                    stats_by_token[page["host"], *key].append(
                        (1, count, *sums, count * page["weight"])
                    )
            for key, page_stats in stats_by_token.items():
                *sums, vector = map(sum, zip(*page_stats))
                rows.append(
                    dict(
                        zip(
                            _TOKEN_COUNT_FIELDS, (*key, *sums, vector % _VECTOR_MODULUS)
                        )
                    )
                )
            yield pa.RecordBatch.from_pylist(rows, _COUNTS_AND_LAYOUTS_SCHEMA)


def _add_layout_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAGE_BATCH_SIZE):
            chunk = batch.slice(start, PAGE_BATCH_SIZE)
            layouts = [
                _fingerprint_layout(parse_outline(markup))[0]
                for markup in chunk["html"].to_pylist()
            ]
            yield chunk.append_column("layout", pa.array(layouts, pa.int64()))


def _fingerprint_layout(outline: Outline) -> tuple[int, list[int]]:
    """Return a fingerprint of the page's distinct element tokens, along with the sorted tokens."""
    element_tokens = sorted({element.token for element in outline.elements})
    return xxhash.xxh3_64_intdigest(str(element_tokens).encode()) >> 1, element_tokens


def _compute_token_stats(outline: Outline) -> dict[tuple, list[int]]:
    """Return each token's count, first position, character count and link character count."""
    token_stats, element_stats = {}, {}
    for element in outline.elements:
        key = (element.token, element.parent.token if element.parent else None, False)
        element_stats[element] = token_stats.setdefault(
            key, [0, element.position, 0, 0]
        )
        element_stats[element][0] += 1
    for block in outline.blocks:
        block_stats = token_stats.setdefault(
            (block.token, block.parent.token, True), [0, block.position, 0, 0]
        )
        block_stats[0] += 1
        for stats in (block_stats, element_stats[block.parent]):
            stats[2] += len(block.text)
            stats[3] += block.link_chars
    return token_stats


def _build_equivalence_classes(tokens: list[dict]) -> list[list[int]]:
    """Group tokens by occurrence vector into nested classes, traversing down from the root.

    An element joins its parent's class if their vectors match, and otherwise starts a nested class.
    Equal vectors in different parts of the tree therefore produce different classes. Text never
    starts a class, because text that merely recurs in a slot is data. It can only join its own
    element's class or, as with a static paragraph inside an article, the enclosing class.
    """
    children = defaultdict(list)
    for token in tokens:
        children[token["parent"]].append(token)
    classes, class_ids = defaultdict(list), {}
    sentinel = _EquivalenceClass(None, None)
    stack = [(root, sentinel, sentinel) for root in children[None]]
    while stack:
        token, current_class, enclosing_class = stack.pop()
        vector = token["vector"]
        if vector != current_class.vector:
            if not token["is_text"]:
                class_id = class_ids.setdefault(
                    (current_class.number, vector), len(class_ids)
                )
                current_class, enclosing_class = (
                    _EquivalenceClass(class_id, vector),
                    current_class,
                )
            elif (
                vector == enclosing_class.vector
                and token["pages"] >= _MIN_SIGNIFICANT_PAGES
            ):
                current_class = enclosing_class
            else:
                continue
        classes[current_class.number].append((token["positions"], token["token"]))
        stack += [
            (child, current_class, enclosing_class)
            for child in children[token["token"]]
        ]
    sorted_classes = sorted(
        sorted(members) for members in classes.values() if len(members) > 1
    )
    return [[token for _, token in members] for members in sorted_classes]


def _compute_slot_stats(tokens: list[dict]) -> dict[int, SlotStats]:
    """Split each element's character count into links, recurring boilerplate and prose."""
    return {
        token["token"]: SlotStats(
            occurrences=token["occurrences"],
            prose=token["chars"] - token["link_chars"] - token["stock"],
            links=token["link_chars"],
            stock=token["stock"],
        )
        for token in tokens
        if not token["is_text"]
    }

"""Infer a website's template from its pages.

Tokens generated by the same part of a template have matching counts on every page of the site:
they share an occurrence vector and form an equivalence class (Arasu and Garcia-Molina,
"Extracting Structured Data from Web Pages", 2003). A frequent class is valid if its tokens are
consistently ordered and each occurrence lies between two consecutive tokens of its parent class.
The nested valid classes form the template; all other content fills its slots.

A vector is represented as a sum of page hashes, one term per occurrence. Sums are partially
aggregated before the shuffle, so this scales to any number of pages per site without sampling.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from topicshelf.execution import broadcast_if_small
from topicshelf.llm.arrays import iter_chunks
from topicshelf.llm.frames import limit_arrow_batch_size, store
from topicshelf.llm.page_markup import END, PLACE, START, Page
from topicshelf.operators.ranking import first_per_group

OUTLINES_SCHEMA = """
    host string, story long, tokens array<long>, weights array<int>, is_first array<boolean>
"""
OBSERVATIONS_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "token": pa.int64(),
        "misplaced": pa.int64(),
        "slot_chars": pa.int64(),
        "parent_class": pa.int64(),
    }
)
OBSERVATIONS_SCHEMA = (
    "host string, token long, misplaced long, slot_chars long, parent_class long"
)


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for including an equivalence class in the template.

    A class must contain markup and occur on at least ``min_pages`` distinct pages and
    ``markup_share`` of its host's pages. Its text must reach ``text_share`` to count as template
    text, since an article may be duplicated across pages. A token is removed from its class if it
    is out of order or incorrectly nested in more than ``tolerance`` of its occurrences.
    """

    min_pages: int = 3
    markup_share: float = 0.05
    text_share: float = 0.5
    tolerance: float = 0.1


def infer_templates(
    pages_df: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the template tokens for each host in ``pages_df (host, html)``.

    Output columns are ``host``, ``token``, ``class_id``, ``rank`` within the class, the enclosing
    ``parent_class``, ``is_markup`` and ``slot_chars`` (for START and PLACE tokens, the element's
    mean ``slot_chars()`` value). Template text with no stable position gets its own class. Pages
    are deduplicated by article fingerprint or identical tokens; pages without a host are dropped.
    """
    valid_df = limit_arrow_batch_size(pages_df).filter(
        col("host").isNotNull() & col("html").isNotNull()
    )
    parsed_df = valid_df.select("host", "html").mapInArrow(
        _extract_outlines, OUTLINES_SCHEMA
    )
    content_hash = xxhash64("tokens", "weights")
    keyed_df = parsed_df.withColumn("story", coalesce("story", content_hash))
    outlines_df = store(
        first_per_group(keyed_df, ["host", "story"], [content_hash]).drop("story")
    )
    members_df = store(_rank_class_members(outlines_df, settings))
    token_stats_df = (
        with_host_rows(
            outlines_df.drop("is_first"),
            members_df,
            ["token", "class_id", "rank", "size"],
        )
        .mapInArrow(_collect_token_stats, OBSERVATIONS_SCHEMA)
        .groupBy("host", "token")
        .agg(
            F.sum("misplaced").alias("misplaced"),
            F.sum("slot_chars").alias("slot_chars"),
            F.min("parent_class").alias("parent_class"),
        )
    )
    is_valid = col("misplaced") <= settings.tolerance * col("occurrences")
    return (
        members_df.join(token_stats_df, ["host", "token"])
        .filter(is_valid | ~col("is_markup"))
        .select(
            "host",
            "token",
            when(is_valid, col("class_id")).otherwise(col("token")).alias("class_id"),
            when(is_valid, col("rank")).otherwise(0).alias("rank"),
            "parent_class",
            "is_markup",
            (col("slot_chars") / col("occurrences")).alias("slot_chars"),
        )
    )


def with_host_rows(
    pages_df: DataFrame, tokens: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a ``host_rows`` column with the frequent tokens of each page's host.

    Each token occurs on a minimum share of the host's pages, which bounds the array to a few
    pages' worth of tokens.
    """
    host_tokens_df = tokens.groupBy("host").agg(
        collect_list(struct(*columns)).alias("host_rows")
    )
    return pages_df.join(broadcast_if_small(store(host_tokens_df)), "host", "left")


def iter_host_lookups(batch: pa.RecordBatch) -> Iterator[dict[int, dict]]:
    """Yield each page's ``host_rows`` keyed by token, deserializing once per host."""
    lookups: dict[str | None, dict[int, dict]] = {}
    for host, rows in zip(batch["host"].to_pylist(), batch["host_rows"]):
        if host not in lookups:
            lookups[host] = {row["token"]: row for row in rows.as_py() or ()}
        yield lookups[host]


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        fingerprints, tokens, weights, is_first = zip(
            *map(_tokenize_page, chunk["html"].to_pylist())
        )
        yield pa.record_batch(
            {
                "host": chunk["host"],
                "story": pa.array(fingerprints, pa.int64()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "weights": pa.array(weights, pa.list_(pa.int32())),
                "is_first": pa.array(is_first, pa.list_(pa.bool_())),
            }
        )


def _tokenize_page(html: str) -> tuple[int | None, list[int], list[int], list[bool]]:
    page = Page(html)
    tokens, weights = page.tokens_and_weights()
    first_positions: dict[int, int] = {}
    is_first = [
        first_positions.setdefault(token, i) == i for i, token in enumerate(tokens)
    ]
    return page.story(), tokens, weights, is_first


def _rank_class_members(
    outlines_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the tokens of frequent classes, ranked within each class by first position."""
    occurrences_df = outlines_df.select(
        "host",
        xxhash64("tokens").cast("decimal(20)").alias("page"),
        posexplode(arrays_zip("tokens", "weights", "is_first")).alias("position", "at"),
    )
    tokens_df = occurrences_df.groupBy("host", col("at.tokens").alias("token")).agg(
        xxhash64(F.sum("page")).alias("class_id"),
        count("*").alias("occurrences"),
        count_if("at.is_first").alias("pages"),
        F.sum(when(col("at.is_first"), col("position"))).alias("first_positions"),
        bool_or(col("at.weights") < 0).alias("is_markup"),
    )
    page_counts_df = outlines_df.groupBy("host").agg(count("*").alias("host_pages"))
    min_share = when(col("is_markup"), settings.markup_share).otherwise(
        settings.text_share
    )
    class_window = Window.partitionBy("host", "class_id")
    return (
        tokens_df.filter(col("pages") >= settings.min_pages)
        .join(broadcast_if_small(store(page_counts_df)), "host")
        .filter(col("pages") >= min_share * col("host_pages"))
        .withColumns(
            {
                "rank": row_number().over(
                    class_window.orderBy("first_positions", "token")
                )
                - 1,
                "size": count("*").over(class_window),
                "has_markup": bool_or("is_markup").over(class_window),
            }
        )
        .filter("has_markup")
    )


def _collect_token_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the misplaced count, slot text length and parent class per host and class member."""
    for batch in batches:
        token_stats = defaultdict(
            lambda: {"misplaced": 0, "slot_chars": 0, "parent_class": None}
        )
        pages = zip(batch["host"].to_pylist(), batch["tokens"], batch["weights"])
        for (host, token_list, weight_list), members in zip(
            pages, iter_host_lookups(batch)
        ):
            tokens = token_list.values.to_numpy().tolist()
            parents = _find_parent_classes(_ordered_occurrences(tokens, members))
            slot_lengths = slot_chars(
                tokens, weight_list.values.to_numpy().tolist(), members
            )
            for position, token in enumerate(tokens):
                if token in members:
                    stats = token_stats[host, token]
                    stats["slot_chars"] += slot_lengths.get(position, 0)
                    stats["misplaced"] += position not in parents
                    stats["parent_class"] = parents.get(position, stats["parent_class"])
        rows = [
            {"host": host, "token": token, **stats}
            for (host, token), stats in token_stats.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, OBSERVATIONS_ARROW_SCHEMA)


def _ordered_occurrences(
    tokens: list[int], members: dict[int, dict]
) -> list[tuple[int, list[int]]]:
    """Return each class occurrence on a page with the positions of its in-order tokens."""
    by_class = defaultdict(list)
    for position, token in enumerate(tokens):
        if member := members.get(token):
            by_class[member["class_id"], member["size"]].append(
                (position, member["rank"])
            )
    return [
        (
            class_id,
            _longest_increasing_subsequence(position_ranks[start : start + size]),
        )
        for (class_id, size), position_ranks in by_class.items()
        for start in range(0, len(position_ranks), size)
    ]


def _longest_increasing_subsequence(position_ranks: list[tuple[int, int]]) -> list[int]:
    """Return the positions of a longest ``(position, rank)`` subsequence with increasing ranks."""
    tail_ranks: list[int] = []
    chains: list[tuple | None] = [None]
    for position, rank in position_ranks:
        length = bisect_left(tail_ranks, rank)
        tail_ranks[length : length + 1] = [rank]
        chains[length + 1 : length + 2] = [(position, chains[length])]
    positions, chain = [], chains[-1]
    while chain:
        position, chain = chain
        positions.append(position)
    return positions[::-1]


def _find_parent_classes(
    occurrences: list[tuple[int, list[int]]],
) -> dict[int, int | None]:
    """Map each position of a correctly nested occurrence to its enclosing class."""
    events = [
        (pos, index)
        for index, (_, positions) in enumerate(occurrences)
        for pos in positions
    ]
    parents: dict[int, int | None] = {}
    stack: list[int] = []
    for position, index in sorted(events):
        positions = occurrences[index][1]
        if position == positions[0]:
            parents[index] = occurrences[stack[-1]][0] if stack else None
            stack.append(index)
        if index in parents:
            while stack[-1] != index:
                del parents[stack.pop()]
            if position == positions[-1]:
                stack.pop()
    return {
        pos: parent
        for index, parent in parents.items()
        for pos in occurrences[index][1]
    }


@dataclass(slots=True)
class _TokenStats:
    positions: list[int]
    chars: int = 0
    has_children: bool = False
    records: dict[int, int] = field(default_factory=dict)


def slot_chars(
    tokens: list[int], weights: list[int], template_tokens: Container[int]
) -> dict[int, int]:
    """Map each element's START and PLACE positions to the length of its non-template plain text.

    Paragraph lengths are summed. Among repeated siblings with child elements, such as comments or
    teasers, only the largest counts, so that many small records do not outweigh one article.
    """
    slot_lengths, stack = {}, [_TokenStats([])]
    for position, (token, weight) in enumerate(zip(tokens, weights)):
        if weight == START:
            stack[-1].has_children = True
            stack.append(_TokenStats([position]))
        elif weight == PLACE:
            stack[-1].positions.append(position)
        elif weight == END:
            child, parent = stack.pop(), stack[-1]
            chars = child.chars + sum(child.records.values())
            slot_lengths.update(dict.fromkeys(child.positions, chars))
            if child.has_children:
                parent.records[token] = max(chars, parent.records.get(token, 0))
            else:
                parent.chars += chars
        elif token not in template_tokens:
            stack[-1].chars += weight
    return slot_lengths

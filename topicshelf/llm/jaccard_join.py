"""Exact n-gram Jaccard self-join using prefix filtering with multiple global token orderings.

Under any global ordering, two sets with enough overlap share a token in their prefixes. Candidate
pairs are generated from the prefixes of a rarest-first ordering. They must also share a prefix
token under each secondary ordering, and only pairs that pass every filter are verified
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

Tokens that occur in exactly the same sets, such as those of a shared paragraph, form a *passage*
and are contiguous in every ordering. Indexing one token per passage therefore finds all candidates.
Each prefix is summarized as a bitmap with one bit per passage, so the secondary orderings can prune
pairs as they are generated.

Groups are not expanded into all their pairs. Identical sets are deduplicated to one representative.
Sets that share a prefix token are first compared with a single pivot, which connects a group of
near-duplicates in linear time; after that, only pairs in different components are candidates. The
components are exactly those of the full join, with shingles compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small
from topicshelf.llm.arrays import (
    iter_chunks,
    to_list_array,
    mix64,
    counts_to_offsets,
    iter_chunk_ranges,
    find_run_starts,
)
from topicshelf.llm.components import connected_components, map_ids_to_roots
from topicshelf.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    pack_keyed_rows,
    select_keyed_texts,
    store,
)
from topicshelf.llm.repeats import Keys, count_repeats
from topicshelf.llm.shingles import extract_shingles
from topicshelf.operators.ranking import first_per_group

BYTES_PER_WORD = 6
# Stop pivoting once at most this many pairs remain per unresolved entry, or at the pass limit.
PAIRS_PER_ENTRY = 32
MAX_PIVOT_PASSES = 4
# Sets sharing a token are joined in blocks of this size to spread a skewed token across tasks.
SETS_PER_BLOCK = 500
# Number of 64-bit words in the passage bitmap of one prefix.
MARK_WORDS = 4

SHINGLED_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, shingles array<long>"
)
# ``openings`` holds the passage start offsets in the primary ordering's prefix. ``marks`` holds a
# passage bitmap for the prefix of each secondary ordering.
ORDERED_SETS_SCHEMA = """
    set_id long, doc_id long, size long,
    tokens array<long>, openings array<int>, prefixes array<array<int>>, marks array<long>
"""
INDEX_ENTRY_COLUMNS = ["set_id", "size", "reach", "component"]


@dataclass(frozen=True)
class JoinSettings:
    """Shingle size in words, similarity threshold in percent, and number of token orderings.

    ``all_links`` also returns edges between sets that are already transitively connected. The
    components are the same, but n distinct near-duplicates produce up to n * (n - 1) / 2 rows.
    """

    shingle_words: int = 5
    min_percent: int = 75
    orders: int = 3
    all_links: bool = False

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 1 <= self.min_percent <= 100
            or self.orders < 2
        ):
            raise InvalidRequestError(f"unusable settings: {self}")


@dataclass(frozen=True)
class JoinResult:
    """Connected components of similar documents and the edges that connect them.

    ``documents`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the component), ``representative_id`` (the smallest id with an identical set) and
    ``text_hash``. ``links`` holds verified pairs of representatives that span every component:
    ``left_id``, ``right_id`` and ``similarity``.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> JoinResult:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    The threshold is inclusive. A null, empty or blank text has no shingles and forms its own
    component. Rows with a null ``doc_id`` are not compared and have no component. Rows with a
    duplicate id are each evaluated on their own text. Long texts are never truncated. Empty input
    returns empty results.
    """
    shingled = store(_build_shingle_sets(select_keyed_texts(docs), settings))
    sets = store(
        shingled.filter(col("shingles").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    edges, roots = _find_connected_components(
        store(_apply_global_orderings(sets, settings)), settings
    )

    set_roots = map_ids_to_roots(
        sets.selectExpr("digest", "doc_id AS first_id", "set_id"), "set_id", roots
    )
    min_doc_ids = store(
        set_roots.groupBy("set_id").agg(F.min("first_id").alias("smallest_id"))
    )
    documents = shingled.join(
        set_roots.join(min_doc_ids, "set_id"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("smallest_id", "doc_id").alias("component_id"),
        coalesce("first_id", "doc_id").alias("representative_id"),
        "text_hash",
    )
    return JoinResult(documents, edges.drop("a_id", "b_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component.

    Documents with no words or a null id are kept. Rows with the same id and text are deduplicated.
    """
    is_duplicate = coalesce(col("doc_id") != col("component_id"), lit(False)).alias(
        "is_copy"
    )
    key_counts = (
        jaccard_join(docs, settings)
        .documents.groupBy(*DOCUMENT_KEY, is_duplicate)
        .count()
    )
    affected_keys = store(key_counts.filter("is_copy OR count > 1"))
    repeated_keys = store(affected_keys.filter("NOT is_copy"))

    rows = pack_keyed_rows(docs)
    unaffected = join_documents(rows, broadcast_if_small(affected_keys), "left_anti")
    duplicates = join_documents(rows, broadcast_if_small(repeated_keys), "left_semi")
    return unaffected.union(
        first_per_group(duplicates, DOCUMENT_KEY, DOCUMENT_KEY)
    ).select("row.*")


def _build_shingle_sets(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each set's size and digest, keeping its shingles only if enough occur elsewhere."""
    key_fn = partial(_shingle_keys, width=settings.shingle_words)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    counts = store(count_repeats(texts, key_fn, total_bytes // BYTES_PER_WORD))
    return texts.join(broadcast_if_small(counts), "doc_id", "left").mapInArrow(
        partial(_compute_set_metadata, settings=settings), SHINGLED_SCHEMA
    )


def _shingle_keys(column: pa.Array, width: int) -> Keys:
    hashes, counts = extract_shingles(column, width)
    return Keys(np.repeat(np.arange(len(counts)), counts), hashes)


def _compute_set_metadata(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes, counts = extract_shingles(chunk["text"], settings.shingle_words)
        sorted_hashes = map(
            np.sort, np.split(hashes.view(np.int64), counts_to_offsets(counts)[1:-1])
        )
        sets = [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]
        sizes = np.array([len(shingles) for shingles in sets])
        repeat_counts = chunk["repeated"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            100 * repeat_counts >= settings.min_percent * sizes
        )
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        has_null_id = chunk["doc_id"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": sizes,
                "digest": pa.array(digests, mask=has_null_id),
                "shingles": pa.array(sets, pa.list_(pa.int64()), mask=~is_candidate),
            }
        )


def _apply_global_orderings(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Sort each set's shared tokens by the primary ordering and compute its secondary prefixes.

    Tokens unique to one set sort first in every ordering. They can never match, so they are
    dropped and the prefixes are shortened accordingly.
    """
    tokens = sets.select(
        "set_id",
        "doc_id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("token"),
    )
    passage = bit_xor(xxhash64("set_id")).alias("passage")
    token_stats = tokens.groupBy("token").agg(count("*").alias("frequency"), passage)
    return (
        tokens.join(store(token_stats.filter("frequency > 1")), "token")
        .groupBy("set_id", "doc_id", "size")
        .agg(collect_list(struct("token", "frequency", "passage")).alias("shared"))
        .filter(size("shared").cast("long") * 100 >= col("size") * settings.min_percent)
        .mapInArrow(partial(_order_tokens, settings=settings), ORDERED_SETS_SCHEMA)
    )


def _order_tokens(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["shared"].value_lengths().to_numpy()
        for start, end in iter_chunk_ranges(counts, 2**18):
            chunk = batch.slice(start, end - start)
            offsets = counts_to_offsets(counts[start:end])[1:-1]
            fields = chunk["shared"].flatten().flatten()
            sets = map(
                _SharedTokens,
                *(np.split(field.to_numpy(), offsets) for field in fields),
            )
            min_overlaps = -(-chunk["size"].to_numpy() * settings.min_percent // 100)
            sorted_tokens = []
            passage_starts = []
            prefixes = []
            bitmaps = []
            for shared, length in zip(sets, counts[start:end] - min_overlaps + 1):
                primary, *secondary = map(shared.in_order, range(settings.orders))
                sorted_tokens.append(shared.tokens[primary])
                passage_starts.append(
                    find_run_starts(shared.passages[primary[:length]]).astype(np.int32)
                )
                prefixes.extend(
                    shared.tokens[order[:length]].astype(np.int32)
                    for order in secondary
                )
                bitmaps.extend(shared.marks(order[:length]) for order in secondary)
            prefix_counts = np.full(len(chunk), settings.orders - 1)
            yield (
                chunk.drop_columns("shared")
                .append_column("tokens", pa.array(sorted_tokens))
                .append_column("openings", pa.array(passage_starts))
                .append_column(
                    "prefixes", to_list_array(pa.array(prefixes), prefix_counts)
                )
                .append_column(
                    "marks",
                    to_list_array(np.concatenate(bitmaps), prefix_counts * MARK_WORDS),
                )
            )


class _SharedTokens(NamedTuple):
    """A set's tokens that also occur in other sets, with their frequencies and passage hashes."""

    tokens: np.ndarray
    frequencies: np.ndarray
    passages: np.ndarray

    def in_order(self, order: int) -> np.ndarray:
        """Return sort indices: by frequency for order 0, then shuffled within widening buckets."""
        bucket = (
            np.frexp(self.frequencies)[1] // (2 * order) if order else self.frequencies
        )
        return np.lexsort(
            (self.tokens, mix64(self.passages.view(np.uint64) + order), bucket)
        )

    def marks(self, indices: np.ndarray) -> np.ndarray:
        """Return a bitmap with a bit set for the passage of each token at ``indices``."""
        bits = np.bincount(
            self.passages[indices] % (64 * MARK_WORDS), minlength=64 * MARK_WORDS
        )
        return np.packbits(bits > 0).view(np.int64)


def _find_connected_components(
    sets: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return edges that connect all similar sets, and the resulting connected components."""
    entries = _prefix_entries(sets, settings)
    if settings.all_links:
        edges = _find_cross_component_edges(
            store(_unresolved_entries(entries)), sets, settings
        )
        return edges, connected_components(edges.select("a_id", "b_id"))
    edges = None
    for attempt in range(MAX_PIVOT_PASSES):
        new_edges = store(
            _verify_pairs(_pairs_with_pivots(entries, attempt), sets, settings)
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        roots = connected_components(edges.select("a_id", "b_id"))
        entries = store(
            _unresolved_entries(
                map_ids_to_roots(
                    entries.select("token", *INDEX_ENTRY_COLUMNS), "component", roots
                )
            )
        )
        pending_pairs = coalesce(
            F.sum(when(col("is_outsider"), col("members"))), lit(0)
        )
        pair_count, entry_count = entries.agg(pending_pairs, count("*")).first()
        if pair_count == 0:
            return edges, roots
        if pair_count <= PAIRS_PER_ENTRY * entry_count or (
            attempt > 0 and new_edges.isEmpty()
        ):
            break
    edges = edges.union(_find_cross_component_edges(entries, sets, settings))
    return edges, connected_components(edges.select("a_id", "b_id"))


def _prefix_entries(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Index each prefix passage. ``reach`` is the maximum size of a set first matching there."""
    percent = settings.min_percent
    passage_starts = transform("openings", lambda pos: struct(pos, get("tokens", pos)))
    return (
        sets.withColumn("shared", size("tokens").cast("long"))
        .select(
            "set_id", "size", "shared", inline(passage_starts).alias("place", "token")
        )
        .selectExpr(
            "token",
            "set_id",
            "size",
            f"(shared - place) * {100 + percent} DIV {percent} - size AS reach",
            "set_id AS component",
        )
    )


def _pairs_with_pivots(entries: DataFrame, attempt: int) -> DataFrame:
    """Pair each token's sets with a pivot, chosen by highest ``reach`` first and by hash later."""
    priority = xxhash64("set_id", lit(attempt)) if attempt else col("reach")
    pivot = max_by(struct(*INDEX_ENTRY_COLUMNS), struct(priority, "component")).alias(
        "pivot"
    )
    return _filter_candidate_pairs(
        entries.join(store(entries.groupBy("token").agg(pivot)), "token")
    )


def _unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could merge components; flag those outside their token's largest one."""
    bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    components = entries.groupBy("token", "component").agg(
        count("*").alias("members"), *bounds
    )
    token_stats = components.groupBy("token").agg(
        count("*").alias("components"),
        F.sum("members").alias("members"),
        max_by("component", "members").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    unresolved_tokens = store(
        token_stats.filter("components > 1 AND least_size <= greatest_reach")
    )
    return (
        entries.join(unresolved_tokens, "token")
        .filter("least_size <= reach AND size <= greatest_reach")
        .selectExpr(
            "token",
            *INDEX_ENTRY_COLUMNS,
            "members",
            "component != largest AS is_outsider",
        )
    )


def _find_cross_component_edges(
    entries: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find all cross-component edges per token. Each has at least one ``is_outsider`` endpoint."""
    with_bitmaps = entries.join(
        broadcast_if_small(sets.select("set_id", "marks")), "set_id"
    )
    block_count = ceil(col("members") / SETS_PER_BLOCK)
    probes = with_bitmaps.filter("is_outsider").select(
        "token",
        explode(sequence(lit(0), block_count - 1)).alias("block"),
        struct(*INDEX_ENTRY_COLUMNS, "marks").alias("pivot"),
    )
    salted_entries = with_bitmaps.withColumn(
        "block", pmod(xxhash64("set_id"), block_count)
    )
    dedup_condition = "NOT is_outsider OR set_id < pivot.set_id"
    pairs = probes.join(salted_entries, ["token", "block"]).filter(dedup_condition)
    for offset in range(0, (settings.orders - 1) * MARK_WORDS, MARK_WORDS):
        indices = range(offset, offset + MARK_WORDS)
        pairs = pairs.filter(
            " OR ".join(f"(marks[{i}] & pivot.marks[{i}]) != 0" for i in indices)
        )
    return store(_verify_pairs(_filter_candidate_pairs(pairs), sets, settings))


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(
            "component != pivot.component AND size <= pivot.reach AND pivot.size <= reach"
        )
        .selectExpr(
            "least(set_id, pivot.set_id) AS a_id",
            "greatest(set_id, pivot.set_id) AS b_id",
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Apply the secondary prefix filters, then verify the remaining pairs on all their tokens."""
    percent = settings.min_percent

    def select_side(name: str, *fields: Column | str) -> DataFrame:
        return sets.select(
            col("set_id").alias(f"{name}_id"), struct(*fields).alias(name)
        )

    def get_prefix(name: str, order: int) -> Column:
        min_overlap = expr(
            f"((a.size + b.size) * {percent} + {99 + percent}) DIV {100 + percent}"
        )
        length = greatest(col(name)["shared"] - min_overlap + 1, lit(0))
        return F.slice(col(name)["prefixes"][order], 1, length.cast("int"))

    prefix_cols = ("size", size("tokens").alias("shared"), "prefixes")
    candidates = pairs.join(select_side("a", *prefix_cols), "a_id").join(
        select_side("b", *prefix_cols), "b_id"
    )
    for order in range(settings.orders - 1):
        candidates = candidates.filter(
            arrays_overlap(get_prefix("a", order), get_prefix("b", order))
        )

    verification_cols = ("doc_id", "size", "tokens")
    overlap = size(array_intersect("a.tokens", "b.tokens")).cast("long")
    return (
        candidates.select("a_id", "b_id")
        .join(select_side("a", *verification_cols), "a_id")
        .join(select_side("b", *verification_cols), "b_id")
        .withColumn("overlap", overlap)
        .filter(f"overlap * {100 + percent} >= (a.size + b.size) * {percent}")
        .selectExpr(
            "a_id",
            "b_id",
            "least(a.doc_id, b.doc_id) AS left_id",
            "greatest(a.doc_id, b.doc_id) AS right_id",
            "overlap / (a.size + b.size - overlap) AS similarity",
        )
    )

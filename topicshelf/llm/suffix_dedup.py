"""Cross-document substring deduplication with a distributed suffix array.

The array is sparse. Winnowing samples one suffix from every window of ``min_bytes``, so identical
windows select suffixes with the same prefix. A suffix with a unique prefix cannot match and is
filtered out, and exact duplicate texts are represented by the earliest copy. The remaining suffixes
are range-partitioned by sampled boundaries, each with the few context bytes that its windows cover.
Consecutive identical contexts, as in a long line of dashes, are collapsed into one suffix.

Each bucket is sorted by multikey quicksort, which groups suffixes by prefix so their windows can be
compared locally. A run at a bucket boundary may continue in adjacent buckets, so the earliest
occurrences of its windows are compared across buckets by a join. This avoids skew: a passage found
in a third of all documents is spread over many buckets. Matches compare bytes, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small
from topicshelf.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    TextBuffer,
    to_binary_array,
    get_bytes_and_offsets,
    sliding_uint64_view,
    iter_chunks,
    to_list_array,
    mix64,
    counts_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    copy_byte_ranges,
    segment_sum,
    build_text_buffer,
)
from topicshelf.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    get_num_partitions,
    store,
)
from topicshelf.llm.multikey_sort import multikey_quicksort
from topicshelf.llm.repeats import Keys, find_repeated_positions
from topicshelf.llm.winnowing import Fingerprints, winnow

MIN_BYTES = 50
# Sorting takes about 400 bytes of memory per suffix.
SUFFIXES_PER_BUCKET = 100_000
# Batch size for expanding suffixes into windows. Longer runs are resolved by the join.
SUFFIXES_AT_ONCE = 5000

# ``context`` is the text span at offset ``start``; the suffix begins ``skip`` bytes into it.
# Overlapping repeats of the same context extend the span by another ``echo`` bytes.
SUFFIXES = "doc_id long, text_hash long, start int, skip int, echo int, context binary"
# A null ``window`` marks a confirmed match; other rows are candidates for the cross-bucket join.
MATCHES = "doc_id long, text_hash long, start int, end int, window binary"
RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, end exclusive) and the ``kept``
    bytes. A removed range may split a multibyte character.

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are
    kept. Rows with a null ``doc_id`` are left intact and excluded from matching. A very long text
    is loaded in full, using under 40 times its size in memory. Empty input returns no rows.
    """
    if min_bytes < 1 or suffixes_per_bucket < 1:
        raise InvalidRequestError("min_bytes and suffixes_per_bucket must be positive")
    texts = select_keyed_texts(docs)
    exact_duplicates, distinct_bytes = _find_exact_duplicates(texts, min_bytes)
    suffixes = store(
        _repeated_suffixes(texts, exact_duplicates, distinct_bytes, min_bytes)
    )
    buckets = suffixes.repartitionByRange(
        get_num_partitions(suffixes.count(), suffixes_per_bucket),
        substring("context", col("skip") + 1, _prefix_length(min_bytes)),
        xxhash64("doc_id", "start"),
    )
    matches = store(
        buckets.mapInArrow(partial(_match_in_bucket, min_bytes=min_bytes), MATCHES)
    )

    candidates = matches.filter(col("window").isNotNull())
    first_docs = store(candidates.groupBy("window").agg(F.min("doc_id").alias("owner")))
    boundary_matches = (
        candidates.join(first_docs, "window").filter("doc_id > owner").drop("owner")
    )
    duplicate_spans = store(
        matches.filter(col("window").isNull())
        .unionByName(boundary_matches)
        .unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list(struct("start", "end")).alias("cuts"))
    )
    return texts.join(duplicate_spans, DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans, RESULT
    )


def _prefix_length(min_bytes: int) -> int:
    """Return the prefix length: longer means fewer chance repeats, shorter a sparser array."""
    return max(1, (min_bytes - 1) // 2)


def _find_exact_duplicates(texts: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Return whole-text matches against smaller ids, and the total bytes of distinct texts."""
    digests = store(
        texts.select(
            *DOCUMENT_KEY,
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").alias("end"),
        ).filter(col("doc_id").isNotNull() & (col("end") >= min_bytes))
    )
    first_docs = store(
        digests.groupBy("digest", "end").agg(F.min("doc_id").alias("owner"))
    )
    duplicates = digests.join(first_docs, ["digest", "end"]).filter("doc_id > owner")
    distinct_bytes = first_docs.agg(F.sum("end")).first()[0] or 0
    return (
        store(duplicates.selectExpr(*DOCUMENT_KEY, "0 AS start", "end")),
        distinct_bytes,
    )


def _repeated_suffixes(
    texts: DataFrame, copies: DataFrame, distinct_bytes: int, min_bytes: int
) -> DataFrame:
    deduplicated = texts.join(broadcast_if_small(copies), DOCUMENT_KEY, "left_anti")
    key_fn = partial(_prefix_keys, min_bytes=min_bytes)
    repeats = find_repeated_positions(
        deduplicated, key_fn, distinct_bytes // (min_bytes // 4 + 1)
    )
    positions = store(
        repeats.groupBy("doc_id").agg(collect_list("place").alias("places"))
    )
    extract_suffixes = partial(_extract_suffixes, min_bytes=min_bytes)
    return texts.join(positions, "doc_id").mapInArrow(extract_suffixes, SUFFIXES)


class _SampledSuffixes(NamedTuple):
    """Sampled suffixes with their context spans, prefix hashes and repeat lengths in bytes."""

    picks: Fingerprints
    leads: np.ndarray
    echoes: np.ndarray


def _sample_suffixes(texts: TextBuffer, min_bytes: int) -> Iterator[_SampledSuffixes]:
    """Sample suffixes by winnowing, processing a bounded number of windows at a time.

    Long texts are chunked relative to their own start, so the sample is independent of batching.
    """
    prefix_len = _prefix_length(min_bytes)
    split_counts = (texts.ends - texts.starts) // CHUNK_BYTES
    bounds = np.repeat(texts.starts, split_counts) + CHUNK_BYTES * concat_ranges(
        1, split_counts
    )
    for start, stop in pairwise([0, *bounds, len(texts.data)]):
        words64 = sliding_uint64_view(texts.data[start : stop + min_bytes - 1]).copy()
        hashes = np.zeros(max(len(words64) - prefix_len + 1, 0), np.uint64)
        for offset in range(0, prefix_len, 8):
            hashes ^= hashes >> 32
            hashes += words64[offset : offset + len(hashes)] << 8 * max(
                offset + 8 - prefix_len, 0
            )
            hashes *= GOLDEN_RATIO_64
        sampled = winnow(
            hashes, prefix_len, min_bytes, texts.starts - start, texts.ends - start
        )
        is_run_start = ~_repeats_previous(sampled, words64)
        rows, positions, starts, ends = (values[is_run_start] for values in sampled)
        yield _SampledSuffixes(
            Fingerprints(rows, start + positions, start + starts, start + ends),
            mix64(hashes[positions]),
            sampled.starts[np.roll(is_run_start, -1)] - starts,
        )


def _repeats_previous(picks: Fingerprints, words64: np.ndarray) -> np.ndarray:
    """Flag contexts that are byte-identical to the previous context in the same text."""
    lengths = picks.ends - picks.starts
    indices = 1 + np.flatnonzero((np.diff(lengths) == 0) & (np.diff(picks.rows) == 0))
    for offset in range(0, lengths.max(initial=0), 8):
        curr, prev = words64.take(
            picks.starts[np.stack((indices, indices - 1))] + offset, mode="clip"
        )
        excess_bits = 8 * np.clip(offset + 8 - lengths[indices], 0, 8).astype(np.uint64)
        indices = indices[(curr ^ prev) << excess_bits == 0]
    return np.bincount(indices, minlength=len(lengths)) > 0


def _prefix_keys(column: pa.Array, min_bytes: int) -> Keys:
    texts = build_text_buffer(column)
    parts = [
        Keys(
            sampled.rows, prefix_hashes, sampled.positions - texts.starts[sampled.rows]
        )
        for sampled, prefix_hashes, _ in _sample_suffixes(texts, min_bytes)
    ]
    return Keys(*map(np.concatenate, zip(*parts)))


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = build_text_buffer(chunk["text"])
        offsets = chunk["places"]
        is_repeated = np.zeros(len(texts.data), bool)
        is_repeated[
            np.repeat(texts.starts, offsets.value_lengths()) + offsets.flatten()
        ] = True
        for sampled, _, repeat_lengths in _sample_suffixes(texts, min_bytes):
            mask = is_repeated[sampled.positions]
            rows, positions, starts, ends = (values[mask] for values in sampled)
            yield (
                chunk.select(DOCUMENT_KEY)
                .take(rows)
                .append_column(
                    "start", pa.array(starts - texts.starts[rows], pa.int32())
                )
                .append_column("skip", pa.array(positions - starts, pa.int32()))
                .append_column("echo", pa.array(repeat_lengths[mask], pa.int32()))
                .append_column("context", copy_byte_ranges(texts.data, starts, ends))
            )


class _Bucket:
    """The suffixes of one range partition. Methods identify suffixes by row index."""

    def __init__(self, batch: pa.RecordBatch, min_bytes: int) -> None:
        self.min_bytes = min_bytes
        self.documents = batch.select(DOCUMENT_KEY)
        self.doc_ids = batch["doc_id"].to_numpy()
        self.starts = batch["start"].to_numpy()
        self.skips = batch["skip"].to_numpy()
        self.echoes = batch["echo"].to_numpy()
        data, offsets = get_bytes_and_offsets(batch["context"])
        self.offsets = offsets[:-1]
        self.lengths = np.diff(offsets).astype(np.int32)
        self.windows = sliding_window_view(np.pad(data, (0, min_bytes)), min_bytes)

    def sort_keys(self) -> np.ndarray:
        """Build each context's sort key: suffix bytes, preceding bytes, then skip and length."""
        columns = np.arange(self.min_bytes)
        max_skip = self.min_bytes - _prefix_length(self.min_bytes)
        suffix = self.windows[self.offsets + self.skips]
        suffix *= columns < (self.lengths - self.skips)[:, None]
        before = self.windows[self.offsets, :max_skip]
        before *= columns[:max_skip] < self.skips[:, None]
        return np.hstack(
            (suffix, before, np.stack((self.skips, self.lengths), 1).view(np.uint8))
        )

    def compare_windows(
        self, suffixes: np.ndarray, is_whole: bool
    ) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes' windows and yield those that also occur in an earlier document.

        If the runs may be incomplete, also yield each window's earliest occurrences for the join.
        """
        counts = self.lengths[suffixes] - self.min_bytes + 1
        rows = np.repeat(suffixes, counts)
        shifts = concat_ranges(0, counts)
        windows = self.windows[self.offsets[rows] + shifts]
        order, run_starts = multikey_quicksort(windows)
        is_duplicate = self.follows_another(rows[order], run_starts)
        duplicates = order[is_duplicate]
        earliest = order[~is_duplicate]
        yield self.matches(rows[duplicates], shifts[duplicates], self.min_bytes)
        if not is_whole:
            offsets = self.min_bytes * np.arange(len(earliest) + 1)
            join_keys = to_binary_array(windows[earliest].ravel(), offsets)
            yield self.matches(
                rows[earliest], shifts[earliest], self.min_bytes, join_keys
            )

    def follows_another(
        self, suffixes: np.ndarray, run_starts: np.ndarray
    ) -> np.ndarray:
        """Flag suffixes whose run contains a smaller document id."""
        doc_ids = self.doc_ids[suffixes]
        run_lengths = np.diff(run_starts, append=len(suffixes))
        return doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), run_lengths
        )

    def matches(
        self,
        suffixes: np.ndarray,
        shifts: np.ndarray | int,
        lengths: np.ndarray | int,
        windows: pa.Array | None = None,
    ) -> pa.RecordBatch:
        """Build ``MATCHES`` rows from context spans, extended by their repeat lengths."""
        starts = self.starts[suffixes] + shifts
        return (
            self.documents.take(suffixes)
            .append_column("start", pa.array(starts, pa.int32()))
            .append_column(
                "end", pa.array(starts + lengths + self.echoes[suffixes], pa.int32())
            )
            .append_column("window", windows or pa.nulls(len(suffixes), pa.binary()))
        )


def _match_in_bucket(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    bucket = _Bucket(pa.concat_batches(input_batches), min_bytes)
    input_batches.clear()
    keys = bucket.sort_keys()
    order, context_run_starts = multikey_quicksort(keys)

    # Deduplicate identical contexts, keeping the suffixes of the earliest document.
    is_duplicate = bucket.follows_another(order, context_run_starts)
    yield bucket.matches(order[is_duplicate], 0, bucket.lengths[order[is_duplicate]])
    order = order[~is_duplicate]

    prefixes = keys[order, : _prefix_length(min_bytes)]
    starts = np.flatnonzero(
        np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
    )
    run_lengths = np.diff(starts, append=len(order))
    needs_join = run_lengths > SUFFIXES_AT_ONCE
    needs_join[[0, -1]] = True
    match_locally = (
        np.logical_or.reduceat(bucket.follows_another(order, starts), starts)
        & ~needs_join
    )

    local_starts = starts[match_locally]
    local_lengths = run_lengths[match_locally]
    for start, stop in iter_chunk_ranges(local_lengths, SUFFIXES_AT_ONCE):
        suffixes = order[
            concat_ranges(local_starts[start:stop], local_lengths[start:stop])
        ]
        yield from bucket.compare_windows(suffixes, is_whole=True)
    to_join = order[np.repeat(needs_join, run_lengths)]
    for start in range(0, len(to_join), SUFFIXES_AT_ONCE):
        yield from bucket.compare_windows(
            to_join[start : start + SUFFIXES_AT_ONCE], is_whole=False
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = build_text_buffer(chunk["text"])
        text_offsets = np.repeat(
            texts.starts, chunk["cuts"].value_lengths().fill_null(0)
        )
        starts, ends = (
            np.sort(text_offsets + field.to_numpy())
            for field in chunk["cuts"].flatten().flatten()
        )
        # Merge intervals: with starts and ends sorted, a start after the previous end marks a gap.
        gaps = starts[1:] > ends[:-1]
        starts = np.append(starts[:1], starts[1:][gaps])
        ends = np.append(ends[:-1][gaps], ends[-1:])

        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = keep_mask[texts.ends] = False
        span_offsets = np.append(starts.searchsorted(texts.starts), len(starts))
        text_offsets = np.repeat(texts.starts, np.diff(span_offsets))
        spans = pa.record_batch(
            {"start": starts - text_offsets, "end": ends - text_offsets}
        )
        sizes = texts.ends - texts.starts
        output_sizes = sizes - segment_sum(ends - starts, span_offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "removed": to_list_array(
                    spans.to_struct_array(), np.diff(span_offsets)
                ),
                "kept": to_binary_array(
                    texts.data[keep_mask], counts_to_offsets(output_sizes)
                ),
            }
        )

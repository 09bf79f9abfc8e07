"""Benchmark contamination detection in training documents, using winnowing.

Documents and benchmark items both keep the minimum n-gram hash of each window, so matching windows
always share a fingerprint. The fingerprints are joined, and each match is extended word by word in
both directions and retained if it covers a full window. Words are compared as text, so the result
is exact. A fixed-size Bloom filter prunes non-matching fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small
from topicshelf.llm.arrays import (
    WordBuffer,
    build_byte_lookup,
    hash_ngrams,
    hash_words,
    iter_chunks,
    to_list_array,
    concat_ranges,
    copy_byte_ranges,
    split_into_words,
)
from topicshelf.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    pack_keyed_rows,
    select_keyed_texts,
    store,
)
from topicshelf.llm.winnowing import Fingerprints, winnow

WINDOW_WORDS = 10
# 8 MB. The false positive rate is about 1 in 7 for a benchmark of 35 million words.
FILTER_BITS = 2**26
WORD_BYTES = build_byte_lookup(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)

# ``before`` holds the words preceding the n-gram in reverse order; ``after`` starts at the n-gram.
FINGERPRINT_SCHEMA = (
    "hash long, window int, position long, before array<binary>, after array<binary>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Find the spans of each document that match a window of a ``benchmark (item_id, text)`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
    shorter than a window is treated as one window. Returns one row per input row, including
    duplicates and null ids: ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (maximal runs of
    matched words as ``start`` and exclusive ``end``) and the distinct, sorted ``item_ids``.

    Text that is null or has no words never matches, on either side. An item with a null id still
    matches but is omitted from ``item_ids``. If the benchmark is empty, every document is clean.
    Long texts are never truncated, and an empty ``docs`` gives empty output.
    """
    if window_words < 1 or filter_bits < 64 or filter_bits & (filter_bits - 1):
        raise InvalidRequestError(
            "a window needs a word, and the filter a power of two from 64"
        )
    items = benchmark.select("item_id", col("text").cast("string"))
    id_type = items.schema["item_id"].dataType.simpleString()
    fingerprint_items = partial(_fingerprint_items, window_words=window_words)
    item_fingerprints = items.mapInArrow(
        fingerprint_items, f"{FINGERPRINT_SCHEMA}, item_id {id_type}"
    )
    benchmark_fingerprints = store(item_fingerprints.drop("position").distinct())
    fingerprint_docs = partial(
        _fingerprint_documents,
        windows=benchmark_fingerprints.agg(collect_set("window")).first()[0]
        or [window_words],
        wanted=_build_bloom_filter(benchmark_fingerprints, filter_bits),
    )
    fingerprinted = store(
        select_keyed_texts(docs)
        .mapInArrow(
            fingerprint_docs,
            f"doc_id long, text_hash long, n_words long, prints array<struct<{FINGERPRINT_SCHEMA}>>",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    matches = _extend_matches(
        fingerprinted.select("row", inline("prints")), benchmark_fingerprints
    )
    joined = fingerprinted.drop("prints").join(_merged(matches), "row", "left")
    array_cols = [coalesce(name, array()).alias(name) for name in ("spans", "item_ids")]
    return joined.select(*DOCUMENT_KEY, "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    results = find_contamination(docs, benchmark, window_words)
    contaminated = store(results.filter(size("spans") > 0).select(DOCUMENT_KEY))
    clean = join_documents(
        pack_keyed_rows(docs), broadcast_if_small(contaminated), "left_anti"
    )
    return clean.select("row.*")


def _fingerprint_items(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_into_words(pc.ascii_lower(chunk["text"]), WORD_BYTES)
        word_hashes = hash_words(words)
        windows = np.minimum(np.diff(words.offsets), window_words)
        for window in np.unique(windows[windows > 0]).tolist():
            picks, hashes = _winnow_words(words, word_hashes, window)
            mask = windows[picks.rows] == window
            fingerprints = _build_fingerprint_batch(words, picks, hashes, window, mask)
            yield fingerprints.append_column(
                "item_id", chunk["item_id"].take(picks.rows[mask])
            )


def _fingerprint_documents(
    batches: Iterable[pa.RecordBatch], windows: Sequence[int], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    bloom_filter = wanted.value
    for chunk in iter_chunks(batches):
        words = split_into_words(pc.ascii_lower(chunk["text"]), WORD_BYTES)
        word_hashes = hash_words(words)
        rows, fingerprints = [], []
        for window in windows:
            picks, hashes = _winnow_words(words, word_hashes, window)
            mask = (
                bloom_filter[(hashes >> 6) & (len(bloom_filter) - 1)] >> (hashes & 63)
            ) & 1 == 1
            rows.append(picks.rows[mask])
            fingerprints.append(
                _build_fingerprint_batch(words, picks, hashes, window, mask)
            )
        row_indices = np.concatenate(rows)
        by_row = (
            pa.concat_batches(fingerprints)
            .to_struct_array()
            .take(np.argsort(row_indices, kind="stable"))
        )
        yield (
            chunk.drop_columns("text")
            .append_column("n_words", pa.array(np.diff(words.offsets)))
            .append_column(
                "prints",
                to_list_array(by_row, np.bincount(row_indices, minlength=len(chunk))),
            )
        )


def _winnow_words(
    words: WordBuffer, word_hashes: np.ndarray, window: int
) -> tuple[Fingerprints, np.ndarray]:
    ngram_size = window // 2 + 1
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    picks = winnow(
        ngram_hashes, ngram_size, window, words.offsets[:-1], words.offsets[1:]
    )
    return picks, ngram_hashes[picks.positions].view(np.int64)


def _build_fingerprint_batch(
    words: WordBuffer,
    picks: Fingerprints,
    hashes: np.ndarray,
    window: int,
    mask: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of the fingerprints in ``mask``, with the words of all their source windows."""
    rows, positions, starts, ends = (values[mask] for values in picks)

    def build_word_lists(indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        return to_list_array(
            copy_byte_ranges(words.data, words.starts[indices], words.ends[indices]),
            counts,
        )

    fields = {
        "hash": hashes[mask],
        "window": np.full(len(rows), window, np.int32),
        "position": positions - words.offsets[rows],
        "before": build_word_lists(
            -concat_ranges(1 - positions, positions - starts), positions - starts
        ),
        "after": build_word_lists(
            concat_ranges(positions, ends - positions), ends - positions
        ),
    }
    return pa.record_batch(fields)


def _build_bloom_filter(fingerprints: DataFrame, filter_bits: int) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter whose size is independent of the benchmark."""
    cell = shiftright("hash", 6).bitwiseAND(filter_bits // 64 - 1).alias("cell")
    cells = fingerprints.groupBy(cell).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    )
    cell_table = cells.toArrow()
    bits = np.zeros(filter_bits // 64, np.int64)
    bits[cell_table["cell"].to_numpy()] = cell_table["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bits)


def _extend_matches(
    doc_fingerprints: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    benchmark = benchmark_fingerprints.selectExpr(
        "hash", "window", "item_id", "struct(before, after) AS test"
    )
    return (
        doc_fingerprints.join(broadcast_if_small(benchmark), ["hash", "window"])
        .withColumn(
            "start", col("position") - _common_prefix_length("before", "test.before")
        )
        .withColumn(
            "end", col("position") + _common_prefix_length("after", "test.after")
        )
        .filter(col("end") - col("start") >= col("window"))
        .select("row", "start", "end", "item_id")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches and collect the matched item ids."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )

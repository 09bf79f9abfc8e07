"""NumPy views of Arrow text columns, plus hashing and offset utilities shared by Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so tasks process it in chunks.
CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of multiple texts, each followed by a newline."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordBuffer(NamedTuple):
    """Words stored as byte ranges in ``data``. ``offsets[i:i + 2]`` bounds the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_chunk_ranges(sizes, chunk_bytes):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory, since neither can reuse what the other has freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes sum to ``target_size``, to within one item."""
    chunk_ids = counts_to_offsets(sizes)[:-1] // target_size
    return pairwise([*find_run_starts(chunk_ids).tolist(), len(sizes)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary array."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], counts_to_offsets(ends - starts)
    )


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Group consecutive ``values`` into a list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def build_text_buffer(column: pa.Array) -> TextBuffer:
    """Pack a text column into one buffer for scanning, treating nulls as empty."""
    data, offsets = get_bytes_and_offsets(column)
    boundaries = offsets + np.arange(len(offsets))
    return TextBuffer(
        np.insert(data, offsets[1:], ord("\n")), boundaries[:-1], boundaries[1:] - 1
    )


def build_byte_lookup(byte_values: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table for testing whether a byte is in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def split_into_words(column: pa.Array, word_bytes: np.ndarray) -> WordBuffer:
    """Split texts into maximal runs of ``word_bytes``, which must not include the newline byte."""
    texts = build_text_buffer(column)
    boundaries = np.flatnonzero(np.diff(word_bytes[texts.data], prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    offsets = np.append(starts.searchsorted(texts.starts), len(starts))
    return WordBuffer(texts.data, starts, ends, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in zip(MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> shift
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(words: WordBuffer) -> np.ndarray:
    """Compute a 64-bit hash of each word, using all of its bytes."""
    blocks = sliding_uint64_view(words.data)
    lengths = words.ends - words.starts

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        n_bytes = remaining.view(np.uint64)
        return mix64(
            (blocks[starts] << (64 - 8 * np.minimum(n_bytes, 8)))
            + n_bytes * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        words.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
    )
    hashes[long_words] += segment_sum(tail_hashes, counts_to_offsets(n_tail_blocks))
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine item hashes into one hash per n-gram of ``width`` consecutive items."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = np.full(count, width, np.uint64)
    for offset in range(width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)

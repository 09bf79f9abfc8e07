"""Executor-side functions that split lines into masked tokens, then hash and count the tokens.

Lines are split on line feeds, and tokens on ASCII whitespace. Tokens containing a digit are masked.
If masking would leave no letters, unrelated lines would look identical, so the line is treated as
a single token: only its digits are masked if it contains a letter, otherwise it is left unmasked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    WordBuffer,
    to_binary_array,
    build_byte_lookup,
    get_bytes_and_offsets,
    hash_words,
    iter_chunks,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sum,
    split_into_words,
)
from topicshelf.llm.frames import DOCUMENT_KEY
from topicshelf.llm.key_filter import KeyFilter

WILDCARD = "<*>"
TOKEN_BYTES = ~build_byte_lookup(b" \t\n\v\f\r")
# Trimmed from both ends of a token before counting words.
PUNCTUATION = ".,;:!?\"'()"

# ``leaf`` is a hash of a line's width and leading tokens; ``shape`` is a hash of all its tokens.
LINES_SCHEMA = "doc_id long, text_hash long, line int, width int, leaf long, shape long"
EXAMPLES_SCHEMA = "texts long, tokens array<string>, words array<long>, width int, leaf long, shape long"
WORD_COUNTS_SCHEMA = "word long, copies long, count long"


def locate_lines(
    batches: Iterable[pa.RecordBatch], leading: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``LINES_SCHEMA`` batches with one row per non-blank line."""
    for chunk in iter_chunks(batches):
        row_indices, line_numbers, tokens = _extract_nonblank_lines(chunk["text"])
        doc_keys = {name: chunk[name].take(row_indices) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**doc_keys, "line": line_numbers, **_compute_line_keys(tokens, leading)}
        )


def fetch_examples(
    batches: Iterable[pa.RecordBatch], leading: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``EXAMPLES_SCHEMA`` batches with one row per ``(line, texts)`` entry in ``wanted``."""
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(chunk["text"], "\n")
        requested = chunk["wanted"]
        line_numbers, doc_frequencies = requested.flatten().flatten()
        text_starts = np.repeat(lines.offsets[:-1], requested.value_lengths())
        tokens = _tokenize_lines(
            lines.flatten().take(text_starts + line_numbers.to_numpy())
        )
        token_strings = _tokens_to_strings(tokens)
        widths = np.diff(tokens.offsets)
        yield pa.record_batch(
            {
                "texts": doc_frequencies,
                "tokens": to_list_array(token_strings, widths),
                "words": to_list_array(
                    _word_keys(token_strings).view(np.int64), widths
                ),
                **_compute_line_keys(tokens, leading),
            }
        )


def count_words(
    batches: Iterable[pa.RecordBatch], wanted: KeyFilter, longer_than: int
) -> Iterator[pa.RecordBatch]:
    """Count the ``wanted`` words in lines with more than ``longer_than`` tokens.

    Yields ``WORD_COUNTS_SCHEMA`` batches, grouped by word and the text's number of ``copies``.
    """
    for chunk in iter_chunks(batches):
        row_indices, _, tokens = _extract_nonblank_lines(chunk["text"])
        keys = _word_keys(_tokens_to_strings(tokens))
        widths = np.diff(tokens.offsets)
        mask = wanted.may_hold(keys) & np.repeat(widths > longer_than, widths)
        copies = np.repeat(chunk["copies"].to_numpy()[row_indices], widths)
        for num_copies in np.unique(copies[mask]):
            words, counts = np.unique_counts(
                keys[mask & (copies == num_copies)].view(np.int64)
            )
            copy_counts = np.full_like(counts, num_copies)
            yield pa.record_batch(
                {"word": words, "copies": copy_counts, "count": counts}
            )


def _extract_nonblank_lines(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, WordBuffer]:
    """Return the row index, line number and tokens of each non-blank line."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split.flatten()
    counts = split.value_lengths().to_numpy()
    is_nonblank = _matches_regex(lines, r"[^\t-\r\x85\pZ]")
    row_indices = np.repeat(np.arange(len(texts)), counts)
    line_numbers = concat_ranges(0, counts).astype(np.int32)
    return (
        row_indices[is_nonblank],
        line_numbers[is_nonblank],
        _tokenize_lines(lines.filter(is_nonblank)),
    )


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _tokenize_lines(lines: pa.Array) -> WordBuffer:
    masked = pc.replace_substring_regex(lines, r"[^\t-\r ]*\d[^\t-\r ]*", WILDCARD)
    is_single_token = ~_matches_regex(masked, r"\pL")
    single_tokens = pc.ascii_trim_whitespace(lines.filter(is_single_token))
    single_tokens = pc.replace_substring_regex(single_tokens, r"[\t-\r ]+", " ")
    digits_masked = pc.replace_substring_regex(single_tokens, r"\d+", WILDCARD)
    single_tokens = pc.if_else(
        _matches_regex(single_tokens, r"\pL"), digits_masked, single_tokens
    )

    words = split_into_words(
        pc.replace_with_mask(masked, is_single_token, single_tokens), TOKEN_BYTES
    )
    widths = np.where(is_single_token, 1, np.diff(words.offsets))
    first_indices = concat_ranges(words.offsets[:-1], widths)
    last_indices = concat_ranges(words.offsets[1:] - widths, widths)
    return WordBuffer(
        words.data,
        words.starts[first_indices],
        words.ends[last_indices],
        counts_to_offsets(widths),
    )


def _compute_line_keys(tokens: WordBuffer, leading: int) -> dict[str, np.ndarray]:
    widths = np.diff(tokens.offsets)
    positions = concat_ranges(0, widths).view(np.uint64)
    positional_hashes = mix64(hash_words(tokens) + positions * GOLDEN_RATIO_64)

    def combine_hashes(hashes: np.ndarray) -> np.ndarray:
        return mix64(segment_sum(hashes, tokens.offsets) + widths.view(np.uint64)).view(
            np.int64
        )

    leaf_keys = combine_hashes(positional_hashes * (positions < leading))
    return {
        "width": widths.astype(np.int32),
        "leaf": leaf_keys,
        "shape": combine_hashes(positional_hashes),
    }


def _tokens_to_strings(tokens: WordBuffer) -> pa.Array:
    """Convert tokens to strings by splitting at token boundaries and taking every other segment."""
    boundaries = np.append(0, np.stack((tokens.starts, tokens.ends), axis=1))
    segments = to_binary_array(tokens.data, boundaries)
    return segments.take(np.arange(1, len(segments), 2)).view(pa.string())


def _word_keys(tokens: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(
        pc.utf8_lower(pc.ascii_trim(tokens, PUNCTUATION))
    )
    return hash_words(
        WordBuffer(np.pad(data, (0, 1)), offsets[:-1], offsets[1:], offsets)
    )

"""Tokenization that matches the tokenizers library, with a fast path for word-level BPE.

Word-level BPE drops whitespace and encodes words independently, so each distinct word in a batch
is encoded once. Words of plain Latin letters only need lowercasing to be normalised, and their
merges are vectorised in NumPy. All other input, and every other tokenizer, falls back to the
library, which produces the same ids at a tenth of the speed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import count
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topicshelf.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    copy_byte_ranges,
)
from topicshelf.llm.pair_merging import MAX_TOKENS, SHORT_PIECE, MergeTable

ID_TYPE = np.dtype("<u4")

# The tokenizer config that the fast path requires.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
# The library uses hundreds of bytes per token, so long strings without spaces are chunked.
# WORD_PATTERN always splits between an ASCII letter or digit, kana or ideograph and these chars.
CHARS_AT_ONCE = 2**14
WORD_BORDER = re.compile(r"(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])[0-9,.;:!?/=+、。，-]")
# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
VISIBLE_BYTES = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])


class TextEncoder:
    """Encodes texts using a tokenizer's JSON config, without special tokens or truncation.

    Lookup tables are built lazily on first use.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._json = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> _WordMerger | None:
        config = json.loads(self._json)
        return _WordMerger(config["model"]) if _is_word_bpe(config) else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as ``ID_TYPE`` bytes. Null is treated as empty."""
        texts = texts.fill_null("")
        if self._merger is None:
            return self._by_library(texts)
        words = pc.ascii_split_whitespace(texts)
        indexed = words.flatten().dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._encode_words(indexed.dictionary).take(indexed.indices)
        )
        return to_binary_array(data, offsets[words.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the letters of plain words on the fast path, and the rest with the library."""
        data, offsets = get_bytes_and_offsets(words)
        is_plain = pc.and_(
            pc.match_substring_regex(words, PLAIN_WORD), np.diff(offsets) <= SHORT_PIECE
        )
        letters = pc.if_else(is_plain, pc.ascii_rtrim(words, punctuation), "")
        tail_starts = offsets[:-1] + pc.binary_length(letters).to_numpy()
        normalized = pc.utf8_lower(letters).dictionary_encode()
        tails = (
            copy_byte_ranges(data, tail_starts, offsets[1:])
            .view(pa.string())
            .dictionary_encode()
        )
        return pc.binary_join_element_wise(
            self._merger.encode(normalized.dictionary).take(normalized.indices),
            self._by_library(tails.dictionary).take(tails.indices),
            b"",
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        def encode(chunk: str) -> bytes:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            return np.array(ids, ID_TYPE).tobytes()

        chunked_texts = (
            _split_text(text) if self._merger else [text] for text in texts.tolist()
        )
        return pa.array(
            [b"".join(map(encode, chunks)) for chunks in chunked_texts], pa.binary()
        )


class _WordMerger:
    """Applies the merges of a BPE model that uses an end-of-word suffix."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner_ids = np.array([vocab[symbol] for symbol in _byte_symbols()])
        self._final_ids = np.array(
            [vocab[symbol + suffix] for symbol in _byte_symbols()]
        )
        self._table = MergeTable(
            {(vocab[a], vocab[b]): vocab[a + b] for a, b in _merges(model)}
        )

    def encode(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        ids = self._inner_ids[data]
        lengths = np.diff(offsets)
        last_positions = offsets[1:][lengths > 0] - 1
        ids[last_positions] = self._final_ids[data[last_positions]]
        return self._table.merge(ids, lengths)


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := WORD_BORDER.search(text, start + CHARS_AT_ONCE):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _is_word_bpe(description: dict) -> bool:
    model = description["model"]
    added = [token["content"] for token in description["added_tokens"]]
    if (
        (description["normalizer"] or {}).get("normalizers") != WORD_NORMALIZERS
        or (description["pre_tokenizer"] or {}).get("pretokenizers") != WORD_SPLITTERS
        or not model.get("end_of_word_suffix")
        or any(map(model.get, UNSUPPORTED_OPTIONS))
        or any(
            WORD_BORDER.search(token) or not re.fullmatch(r"<\S+>", token)
            for token in added
        )
    ):
        return False
    # MergeTable ranks merges by the resulting token id, so ids must increase in merge order.
    merged_ids = [model["vocab"][left + right] for left, right in _merges(model)]
    return bool((np.diff([*merged_ids, MAX_TOKENS]) > 0).all())


def _merges(model: dict) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def _byte_symbols() -> list[str]:
    code_points = count(0x100)
    return [
        chr(byte if byte in VISIBLE_BYTES else next(code_points)) for byte in range(256)
    ]

"""Load a byte-level BPE vocabulary and encode pre-tokenized pieces with it.

A piece that is in the vocabulary is encoded as a single token. Otherwise, the adjacent pair that
forms the lowest-ranked token is merged, leftmost first on ties, until no pair can be merged.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from topicshelf.errors import InvalidRequestError, TooLargeError
from topicshelf.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    concat_ranges,
)

MAX_TOKENS = 2**20
CACHED_PIECES = 60_000
# Pieces up to this many bytes use the vectorized path, with one merge per piece per pass.
SHORT_PIECE = 48


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line. Every byte must be a token."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidRequestError(f"{path} lacks a token for some byte")
    if max(ranks.values()) >= MAX_TOKENS:
        raise TooLargeError(f"{path}: ranks must stay below {MAX_TOKENS}")
    return ranks


class MergeTable:
    """Lookup table from token pairs to merged tokens. Lower merged ids take priority."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        pair_keys = [left * MAX_TOKENS + right for left, right in merges]
        self._pairs = pd.Index(pair_keys, dtype=np.int64)
        # Unknown pairs resolve to index -1, which holds a sentinel rank that no token uses.
        self._merged = np.array([*merges.values(), MAX_TOKENS], np.int32)

    def merge(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Merge consecutive pieces of up to ``SHORT_PIECE`` ids and return their 32-bit token ids.

        Pieces of equal length form the columns of a matrix. Each merge shortens them by one, after
        which they are batched with the pieces that started at that length.
        """
        ids = ids.astype("<i4")
        starts = counts_to_offsets(lengths)[:-1]
        counts = np.zeros_like(lengths)
        carryover = ()
        for width in range(lengths.max(initial=0), 0, -1):
            positions = np.arange(width, dtype=np.int32)[:, None]
            new_pieces = np.flatnonzero(lengths == width)
            new_ids = ids[starts[new_pieces] + positions]
            combined = zip(
                (new_pieces, new_ids, self._ranks(new_ids[:-1], new_ids[1:])),
                *carryover,
            )
            pieces, tokens, ranks = map(np.hstack, combined)
            best = (ranks * width + positions[:-1]).min(
                axis=0, initial=MAX_TOKENS * width
            )
            done = best >= MAX_TOKENS * width
            ids[starts[pieces[done]] + positions], counts[pieces[done]] = (
                tokens[:, done],
                width,
            )
            active = (values.compress(~done, axis=-1) for values in (tokens, ranks))
            carryover = [
                (pieces[~done], *self._merge_once(*active, *divmod(best[~done], width)))
            ]
        return to_binary_array(
            ids[concat_ranges(starts, counts)].view(np.uint8),
            4 * counts_to_offsets(counts),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * MAX_TOKENS + right
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_once(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        merged_ids: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per column and update the ranks of the two adjacent pairs."""
        is_before = np.arange(len(ranks), dtype=np.int32)[:, None] < positions
        tokens = np.where(is_before, tokens[:-1], tokens[1:])
        ranks = np.where(is_before[:-1], ranks[:-1], ranks[1:])
        tokens[positions, np.arange(len(positions))] = merged_ids
        for affected in (positions - 1, positions):
            columns = np.flatnonzero((affected >= 0) & (affected < len(ranks)))
            left = affected[columns]
            ranks[left, columns] = self._ranks(
                tokens[left, columns], tokens[left + 1, columns]
            )
        return tokens, ranks


class PairMerger:
    """Encodes pieces as token ids and caches the results."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._id_of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._table = MergeTable(merges)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pieces and each piece's start offset."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        if len(self._cache) > CACHED_PIECES:
            self._cache.clear()
        short_pieces = []
        for piece in distinct_pieces:
            if piece in self._cache:
                continue
            if piece in self._ranks:
                self._cache[piece] = np.int32(self._ranks[piece]).tobytes()
            elif len(piece) > SHORT_PIECE:
                self._cache[piece] = np.array(
                    self._merge_one(piece), np.int32
                ).tobytes()
            else:
                short_pieces.append(piece)
        self._cache.update(zip(short_pieces, self._merge_many(short_pieces)))
        packed = pa.array(
            [self._cache[piece] for piece in distinct_pieces], pa.large_binary()
        )
        data, offsets = get_bytes_and_offsets(packed.take(dict_encoded.indices))
        return data.view(np.int32), offsets // 4

    def _merge_many(self, pieces: list[bytes]) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(pa.array(pieces, pa.binary()))
        packed = self._table.merge(self._id_of_byte[data], np.diff(offsets))
        return packed.to_numpy(zero_copy_only=False)

    def _merge_one(self, piece: bytes) -> list[int]:
        """Merge one piece using a heap of candidates, keeping long pieces at O(n log n)."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(candidates, (self._ranks[piece[start:end]], start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]

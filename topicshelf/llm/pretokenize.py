r"""Regex-free pre-tokenizer that splits text into the pieces byte-level BPE encodes separately.

The pieces are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, using two code points of lookahead. Each class
defines a transition function of a small state machine. Function composition is associative, so a
prefix scan computes the state before every code point in O(log n) array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
# Suffixes that form a separate piece together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
TEXT_END = 0x110000

# Character classes. SPACE and BREAK directly precede non-whitespace; other whitespace is RUN.
CLASSES = range(9)
LETTER, NUMBER, OTHER, SHORT_CONTRACTION, LONG_CONTRACTION, SPACE, BREAK, RUN, END = (
    CLASSES
)

STATES = range(8)
(
    BETWEEN,
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_RUN,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES


def transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of class ``symbol`` starts a new piece."""
    if symbol == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (ONE_TO_GO if state == TWO_TO_GO else BETWEEN), False
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_TO_GO if symbol == SHORT_CONTRACTION else TWO_TO_GO), True
    if symbol in (LETTER, NUMBER, OTHER):
        next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[symbol]
        return next_state, state not in (next_state, AFTER_SPACE)
    if symbol == RUN:
        return IN_RUN, state != IN_RUN
    return (AFTER_SPACE if symbol == SPACE else BETWEEN), True


@dataclass(frozen=True)
class Splitter:
    """Lookup tables for the prefix scan. For i < 9, transition function i belongs to class i."""

    class_of: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Splitter:
        """Classify all code points, and close the transition functions under composition."""
        code_points = np.r_[:0xD800, 0xE000:TEXT_END].astype(np.uint32)
        characters = pa.array(code_points.view("U1"))
        char_classes = np.full(TEXT_END + 1, OTHER, np.uint16)
        char_classes[code_points[np.array(pc.utf8_is_alpha(characters))]] = LETTER
        char_classes[code_points[np.array(pc.utf8_is_numeric(characters))]] = NUMBER
        char_classes[list(WHITE_SPACE)] = BREAK
        char_classes[[ord(" "), TEXT_END]] = SPACE, END

        def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(second[state] for state in first)

        transitions = [
            tuple(transition(state, symbol)[0] for state in STATES)
            for symbol in CLASSES
        ]
        functions = list(transitions)
        for function in functions:
            functions.extend(
                sorted(
                    {compose(function, step) for step in transitions} - set(functions)
                )
            )
        composed = [
            [functions.index(compose(f, g)) for g in functions] for f in functions
        ]
        is_start = [
            [transition(f[BETWEEN], symbol)[1] for symbol in CLASSES] for f in functions
        ]
        return cls(char_classes, np.array(composed, np.uint16), np.array(is_start))

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each piece in the UTF-8 texts, plus the final end offset."""
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        boundaries = byte_offsets.searchsorted(text_offsets)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        # An end marker is also inserted before the first text to initialize the state machine.
        symbols = self._symbols(np.insert(code_points, boundaries, TEXT_END))
        prefixes = self._scan(symbols)
        is_start = self.starts_piece.take(prefixes[:-1] * len(CLASSES) + symbols[1:])
        return np.append(byte_offsets[is_start[symbols[1:] != END]], len(data))

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self.class_of.take(code_points)
        is_whitespace = (symbols == SPACE) | (symbols == BREAK)
        symbols[:-1][
            is_whitespace[:-1] & (is_whitespace[1:] | (symbols[1:] == END))
        ] = RUN
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = (
                SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
            )
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan adjacent pairs, then fill in the even indices."""
        if len(functions) < 2:
            return functions
        pair_prefixes = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes = functions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._compose(
            pair_prefixes[: (len(functions) - 1) // 2], functions[2::2]
        )
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first * len(self.composed) + second)

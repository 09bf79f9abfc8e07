"""Word shingle extraction with 64-bit hashes.

ASCII letters are lowercased and text is split on ASCII whitespace. A text with fewer words than the
shingle width produces a single shingle containing all of them. A text with no words produces none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicshelf.llm.arrays import (
    build_byte_lookup,
    hash_ngrams,
    hash_words,
    concat_ranges,
    split_into_words,
)

WORD_BYTES = ~build_byte_lookup(b" \t\n\v\f\r")


def extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes, including duplicates, and the count per text."""
    words = split_into_words(pc.ascii_lower(texts), WORD_BYTES)
    word_hashes = hash_words(words)
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    shingle_hashes = hash_ngrams(
        np.append(word_hashes, np.zeros(width - 1, np.uint64)), width
    )
    for length in np.unique(lengths[(lengths > 0) & (lengths < width)]).tolist():
        short_text_starts = starts[lengths == length]
        short_text_hashes = word_hashes[
            (short_text_starts[:, None] + np.arange(length)).ravel()
        ]
        shingle_hashes[short_text_starts] = hash_ngrams(short_text_hashes, length)[
            ::length
        ]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return shingle_hashes[concat_ranges(starts, counts)], counts

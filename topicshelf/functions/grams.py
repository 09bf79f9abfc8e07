"""Character n-gram postings for one block of papers, built with Arrow on the executors.

Native Spark would explode to one row per character and keep a hash table of all the task's blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_block_postings(papers: pa.Table, length: int) -> pa.Table:
    """Build ``(gram, block, holders)`` postings from one block's ``(block, holder, text)`` rows.

    Each ``holder`` is a distinct bit and occurs once per n-gram, so the sum equals a bitwise OR.
    """
    ngrams = [_distinct_ngrams(text.as_buffer(), length) for text in papers["text"]]
    bits = np.repeat(
        papers["holder"].to_numpy(), [len(paper_ngrams) for paper_ngrams in ngrams]
    )
    occurrences = pa.table({"gram": pa.chunked_array(ngrams), "holder": bits})
    postings = occurrences.group_by("gram", use_threads=False).aggregate(
        [("holder", "sum")]
    )
    block = pa.repeat(papers["block"][0], len(postings))
    return pa.table(
        {"gram": postings["gram"], "block": block, "holders": postings["holder_sum"]}
    )


def _distinct_ngrams(utf8: pa.Buffer, length: int) -> pa.Array:
    """Return the distinct character n-grams in a UTF-8 buffer.

    N-grams that start ``length`` characters apart are contiguous, so they can be sliced zero-copy.
    """
    is_char_start = np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80
    boundaries = np.append(np.flatnonzero(is_char_start), len(utf8))
    offset_arrays = (
        boundaries[start::length].astype(np.int32)
        for start in range(min(length, len(boundaries)))
    )
    ngrams = [
        pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), utf8)
        for offsets in offset_arrays
    ]
    return pa.chunked_array(ngrams).unique()

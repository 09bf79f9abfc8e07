"""Count the words and phrases (n-grams) of a corpus per language.

Text is ASCII-lowercased, split into segments on punctuation and line breaks, then into words on
spaces and tabs. A phrase is a run of consecutive words in one segment, joined by single spaces.
Hashes are only used for filtering; counts are grouped by the exact phrase bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from topicshelf.llm.arrays import (
    to_binary_array,
    build_byte_lookup,
    hash_ngrams,
    hash_words,
    iter_chunks,
    counts_to_offsets,
    split_into_words,
)
from topicshelf.llm.frames import BATCH_BYTES, store
from topicshelf.llm.key_filter import KeyFilter

SEGMENT_DELIMITERS = build_byte_lookup(b".,;:!?\n\v\f\r")
WORD_BYTES = ~(SEGMENT_DELIMITERS | build_byte_lookup(b" \t"))
# Sentinel phrase that holds the total word count in unigram results.
ALL_WORDS = ""

COUNTS_SCHEMA = "lang string, phrase string, count long"


def count_phrases(
    texts_df: DataFrame,
    length: int,
    made_of: KeyFilter | None = None,
    touching: KeyFilter | None = None,
) -> DataFrame:
    """Count ``length``-word phrases in ``texts_df (lang, text)``, as ``COUNTS_SCHEMA`` rows.

    The filters hold (n-1)-grams. A phrase is included only if its prefix and suffix both pass
    ``made_of`` and at least one passes ``touching``. Included phrases keep their full counts.
    """
    count_batches = partial(
        _count_phrases_in_batches, length=length, made_of=made_of, touching=touching
    )
    by_phrase = texts_df.mapInArrow(count_batches, COUNTS_SCHEMA).groupBy(
        "lang", "phrase"
    )
    return by_phrase.agg(F.sum("count").alias("count"))


def phrase_filter(phrases: DataFrame, length: int) -> KeyFilter:
    """Build a filter matching ``phrases (lang, phrase)``, which must all have ``length`` words."""
    texts_df = phrases.select("lang", col("phrase").alias("text"))
    return KeyFilter(
        store(texts_df.mapInArrow(partial(_hash_phrases, length=length), "key long"))
    )


class _Chunk:
    """A batch of rows split into words. Phrases are identified by the index of their first word."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words = split_into_words(pc.ascii_lower(batch["text"]), WORD_BYTES)
        dict_encoded = batch["lang"].dictionary_encode()
        self.languages = dict_encoded.dictionary
        self.language_of = np.repeat(
            dict_encoded.indices.to_numpy(), np.diff(self.words.offsets)
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        languages = self.languages.cast(pa.binary()).to_pylist()
        salts = np.array([xxh3_64_intdigest(lang) for lang in languages], np.uint64)
        return hash_words(self.words) + salts[self.language_of]

    def keys(self, length: int) -> np.ndarray:
        """Hash each n-gram of ``length`` words, salted by language."""
        return hash_ngrams(self._hashes, length)

    def within_a_piece(self, length: int) -> np.ndarray:
        """Return a mask of the ``length``-word n-grams that lie within a single segment."""
        starts = self.words.starts
        next_words = starts.searchsorted(
            np.flatnonzero(SEGMENT_DELIMITERS[self.words.data])
        )
        segment_ids = np.bincount(next_words, minlength=len(starts)).cumsum()[
            : len(starts)
        ]
        end_segment_ids = segment_ids[length - 1 :]
        return segment_ids[: len(end_segment_ids)] == end_segment_ids

    def count(self, start_indices: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        """Yield ``COUNTS_SCHEMA`` batches for the phrases starting at ``start_indices``."""
        data, starts, ends, _ = self.words
        word_array = to_binary_array(
            data[WORD_BYTES[data]], counts_to_offsets(ends - starts)
        )
        parts = (word_array.take(start_indices + offset) for offset in range(length))
        phrases = pc.binary_join_element_wise(*parts, b" ").view(pa.string())
        occurrences = pa.table(
            {"lang": self.language_of[start_indices], "phrase": phrases}
        )
        groups = occurrences.group_by(occurrences.column_names, use_threads=False)
        for batch in groups.aggregate([([], "count_all")]).to_batches():
            yield _build_counts_batch(
                self.languages.take(batch["lang"]), *batch.columns[1:]
            )
        if length == 1:
            totals = np.bincount(self.language_of, minlength=len(self.languages))
            yield _build_counts_batch(
                self.languages, pa.repeat(ALL_WORDS, len(totals)), pa.array(totals)
            )


def _build_counts_batch(
    languages: pa.Array, phrases: pa.Array, counts: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"lang": languages, "phrase": phrases, "count": counts})


def _count_phrases_in_batches(
    batches: Iterable[pa.RecordBatch],
    length: int,
    made_of: KeyFilter | None,
    touching: KeyFilter | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in map(_Chunk, iter_chunks(batches, chunk_bytes=BATCH_BYTES)):
        is_candidate = chunk.within_a_piece(length)
        for key_filter, combine in (
            (made_of, np.logical_and),
            (touching, np.logical_or),
        ):
            if key_filter:
                matches = key_filter.may_hold(chunk.keys(length - 1))
                is_candidate &= combine(matches[:-1], matches[1:])
        yield from chunk.count(np.flatnonzero(is_candidate), length)


def _hash_phrases(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in map(_Chunk, iter_chunks(batches)):
        yield pa.record_batch({"key": chunk.keys(length)[::length].astype(np.int64)})

"""Bottom-k sketches of word shingles, implemented as native column expressions.

A sketch is the sorted list of the k smallest distinct shingle hashes of a text (Broder, "On the
resemblance and containment of documents", 1997). The sketch of a union is the k smallest hashes of
its parts' sketches, so long texts are sketched in parts and sketches merge across documents. A set
of fewer than k shingles is stored in full, and estimates on such sets are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.llm.frames import evaluate_once
from topicshelf.operators.ranking import top_per_group

HASH_RANGE = 2.0**63


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds comparable sketches. Similarity estimates have error up to about ``0.5/sqrt(k)``."""

    k: int = 64
    shingle_words: int = 5
    shingles_per_part: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1 or self.shingles_per_part < 1:
            raise InvalidRequestError(f"unusable settings: {self}")

    def of_text(self, text: Column) -> Column:
        """Compute the sketch of a full text, ignoring differences in case and whitespace.

        Text shorter than a shingle forms one shingle. Null or blank text yields an empty sketch.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        return evaluate_once(
            transform(words, lambda word: xxhash64(word)), self._of_words
        )

    def merge(self, sketches: Column) -> Column:
        """Merge an array of sketches into the sketch of the union of their sets."""
        return self._smallest(flatten(sketches))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Returns 1 if both sketches are empty."""
        union_size = self._comparable(array_union(left, right), left, right)
        return when(union_size == 0, 1.0).otherwise(
            size(array_intersect(left, right)) / union_size
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``; 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that no ``query`` hash falls within the
        range covered by its sketch.
        """
        intersection_size = size(array_intersect(query, reference))
        fraction = try_divide(
            intersection_size, self._comparable(query, query, reference)
        )
        return when(size(query) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = (self.k - 1) * HASH_RANGE / get(sketch, self.k - 1)
        return coalesce(estimate, size(sketch).cast("double"))

    def _of_words(self, word_hashes: Column) -> Column:
        n_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))

        def hash_shingle(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(F.slice(word_hashes, start, self.shingle_words)), 1
            )

        def sketch_part(first: Column) -> Column:
            last = least(first + self.shingles_per_part - 1, n_shingles)
            return self._smallest(transform(sequence(first, last), hash_shingle))

        sketches = transform(
            sequence(lit(1), n_shingles, lit(self.shingles_per_part)), sketch_part
        )
        return when(size(word_hashes) > 0, self.merge(sketches)).otherwise(array())

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _comparable(self, hashes: Column, left: Column, right: Column) -> Column:
        """Count the ``hashes`` within the hash range that both sketches fully cover."""
        threshold = least(get(left, self.k - 1), get(right, self.k - 1), lit(2**63 - 1))
        return evaluate_once(
            threshold,
            lambda limit: size(F.filter(hashes, lambda value: value <= limit)),
        )


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_hashes, ""))


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a sketch serialized by ``to_fingerprint``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, 10).cast("long"))


def sketch_documents(
    docs: DataFrame,
    sketcher: BottomKSketcher = BottomKSketcher(),
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add each row's sketch as ``sketch_col``, replacing any existing column of that name.

    Rows are independent, so duplicates, null ids and empty input need no special handling.
    """
    return docs.withColumn(sketch_col, sketcher.of_text(col(text_col).cast("string")))


def merge_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketcher: BottomKSketcher = BottomKSketcher(),
    sketch_col: str = "sketch",
) -> DataFrame:
    """Merge sketches into one per group, such as a source or a book. Null keys also form a group.

    Each task emits at most k hashes per group, so groups can be arbitrarily large.
    """
    hashes = df.select(
        struct(*group_cols).alias("group"), explode_outer(sketch_col).alias("hash")
    )
    bottom_k = top_per_group(
        hashes.distinct(), ["group"], [asc_nulls_last("hash")], sketcher.k
    )
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("merged")
    )
    return merged.select("group.*", col("merged").alias(sketch_col))

"""Text cleaning, normalisation, tokenisation and matching. All expressions run in the JVM."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

HTML_TAG_PATTERN = "<[^>]+>"
# Character class contents for all Unicode whitespace, which Java's \s does not cover.
WHITE_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"
MIN_TOKEN_LENGTH = 3
MIN_PLAIN_WORD_LENGTH = 4


def clean_text(text: Column | str, tag: str = HTML_TAG_PATTERN) -> Column:
    """Strip markup, collapse whitespace and trim. Null becomes the empty string."""
    without_tags = regexp_replace(coalesce(text, lit("")), tag, "")
    # Exclude printable ASCII first to skip the Unicode lookup for most characters.
    return _collapse_separators(without_tags, f"[[^!-~]&&[{WHITE_SPACE}]]")


def normalize_text(*texts: Column | str) -> Column:
    """Concatenate the non-null texts into lowercase a-z words separated by single spaces."""
    return _collapse_separators(_concat_lowercase(*texts), "[^a-z]")


def words(*texts: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Return ``normalize_text`` tokens of at least ``min_length``, keeping order and duplicates."""
    return regexp_extract_all(
        _concat_lowercase(*texts), lit(f"[a-z]{{{min_length},}}"), 0
    )


def without_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, keeping order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def plain_words(
    *texts: Column | str, min_length: int = MIN_PLAIN_WORD_LENGTH
) -> Column:
    """Return lowercase, whitespace-delimited tokens that contain only letters, in any script."""
    token_pattern = (
        rf"(?<![^{WHITE_SPACE}])\p{{L}}{{{min_length},}}+(?![^{WHITE_SPACE}])"
    )
    return regexp_extract_all(_concat_lowercase(*texts), lit(token_pattern), 0)


def count_occurrences(text: Column | str, phrase: str) -> Column:
    """Count non-overlapping occurrences of a non-empty phrase. Return 0 for null text."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(phrase)))
    count = (removed_bytes / len(phrase.encode())).cast("long")
    return when(contains(text, lit(phrase)), count).otherwise(0)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def _concat_lowercase(*texts: Column | str) -> Column:
    return lower(concat_ws(" ", *texts))


def _collapse_separators(text: Column, separator: str) -> Column:
    """Collapse each run of separators to one space and trim. Single spaces need no replacement."""
    return trim(regexp_replace(text, f"{separator}(?:{separator}++|(?<! ))", " "))


def fold_case(text: Column) -> Column:
    """Case-fold text for case-insensitive search.

    Also removes the combining dot left by lowercasing ``İ`` and the replacement characters
    that represent undecodable bytes.
    """
    return upper(regexp_replace(lower(text), r"[\x{307}\x{fffd}]", ""))


def character_ngrams(text: Column, length: int) -> Column:
    """Return the case-folded text's ``length``-character n-grams, keeping order and duplicates."""
    return regexp_extract_all(fold_case(text), lit(f"(?s)(?=({'.' * length}))."), 1)

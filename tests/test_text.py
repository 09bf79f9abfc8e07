"""Tests for text, timestamp and display column expressions."""

import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import table
from tests.comparison import records
from topicshelf import defaults
from topicshelf.functions import display, text, times

EDGE_CASE_CHARACTERS = "ab Z<>/\t\n\r\x1c\x85\xa0\u2003\u2028\u200bİ\u212aé3𝔽"
EDGE_CASE_TEXTS = st.lists(st.none() | st.text(EDGE_CASE_CHARACTERS), min_size=60)


def evaluate(spark, expression, values, value_type="string"):
    df = table(spark, f"value {value_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in records(df.select(expression(col("value")).alias("result")))
    ]


def test_clean_text_examples(spark):
    examples = {
        None: "",
        "<b>Deep</b>  Nets\n": "Deep Nets",
        "if a < b and c > d": "if a d",
        "a<br\n/>b <> &amp;": "ab <> &amp;",
        "\u3000a\x1f\u200bb\x85": "a \u200bb",
    }
    assert evaluate(spark, text.clean_text, examples) == list(examples.values())


@given(values=EDGE_CASE_TEXTS)
def test_clean_text_matches_python_reference_and_is_idempotent(spark, values):
    expected = [brute_force.clean(value) for value in values]
    assert evaluate(spark, text.clean_text, values) == expected
    assert evaluate(spark, text.clean_text, expected) == expected


@given(values=EDGE_CASE_TEXTS)
def test_words_tokenizes_normalized_text_and_drops_short_tokens(spark, values):
    expected = [re.findall("[a-z]+", (value or "").lower()) for value in values]
    assert evaluate(spark, text.normalize_text, values) == [
        " ".join(words) for words in expected
    ]
    long_words = [[word for word in words if len(word) >= 3] for words in expected]
    assert evaluate(spark, text.words, values) == long_words


@pytest.mark.parametrize(
    ("stop_words", "expected"),
    [
        (defaults.STOP_WORDS, ["fastnet", "means", "use", "model", "model"]),
        ((), ["fastnet", "means", "use", "the", "model", "model"]),
    ],
)
def test_stop_word_removal_preserves_order_and_duplicates(spark, stop_words, expected):
    def tokenize(value):
        return text.without_stop_words(text.words(value), stop_words)

    sentence = "FastNet2++: A naïve k-means. We use THE 3D model model"
    assert evaluate(spark, tokenize, [sentence, None]) == [expected, []]


def test_plain_words_keeps_only_fully_alphabetic_tokens(spark):
    sentence = "Naïve model, ДАННЫЕ\u2003with 3dim abc cafe\u0301s 𝔸𝔹ℂ𝔻 𝔸𝔹 İzmir"
    assert evaluate(spark, text.plain_words, [sentence]) == [
        ["naïve", "данные", "with", "𝔸𝔹ℂ𝔻"]
    ]


def test_count_occurrences_counts_non_overlapping_matches(spark):
    actual = evaluate(
        spark, lambda value: text.count_occurrences(value, "öö"), ["ööööö", "o", None]
    )
    assert actual == [2, 0, 0]


def test_parse_instant_requires_timestamp_with_utc_offset(spark):
    valid = [
        "2023-05-05T03:37:00Z",
        "2023-05-05 09:07:00.0+05:30",
        "2023-05-04T22:37-0500",
    ]
    invalid = [
        "2023-05-05T03:37:00",
        "2023-05-05",
        "2023-02-30T00:00:00Z",
        "now",
        "",
        None,
    ]
    expected = [datetime(2023, 5, 5, 3, 37, tzinfo=timezone.utc)] * 3 + [None] * 6
    assert evaluate(spark, times.parse_instant, valid + invalid) == expected


def test_dates_are_extracted_in_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2024)
    ]
    actual = evaluate(spark, times.utc_date, timestamps, "timestamp")
    assert actual == [date(1969, 12, 31), date(2024, 12, 31)]
    assert evaluate(spark, times.utc_month, timestamps[1:], "timestamp") == [
        date(2024, 12, 1)
    ]


def test_snippet_and_byline(spark):
    assert evaluate(spark, display.snippet, ["", "𝔽" * 121, None]) == [
        "...",
        "𝔽" * 120 + "...",
        None,
    ]
    actual = evaluate(spark, display.byline, ["Ann", "Doe, J.", "", None])
    assert actual == ["Ann", "Doe et al.", "", None]

"""Tests for language identification: training on a bounded sample and score calibration."""

import re
from dataclasses import replace

import numpy as np
import pytest

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, stored_rows, with_clashing_columns
from topicshelf.llm import language_id, queries
from topicshelf.llm.arrays import hash_ngrams
from topicshelf.llm.language_id import (
    TrainingSettings,
    drop_rejected,
    identify_languages,
    train_language_model,
)
from topicshelf.llm.tables import read_table

ALPHABETS = {"north": "aeiklmnst", "south": "aeobdgrñz"}
FAST_TRAINING_SETTINGS = TrainingSettings(steps=300)
LABELLED_ROWS = [
    (i, prose(i, 40, ALPHABETS[lang]), lang) for i, lang in enumerate([*ALPHABETS] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "west"),
        (90, "123", "west"),
        (91, prose(0, 9), None),
        LABELLED_ROWS[0],
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, LABELLED_ROWS + edge_case_rows)),
        FAST_TRAINING_SETTINGS,
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = records(queries.document_languages(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(labels) and 0.28 < len(held_out) / len(rows) < 0.38
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) <= 0.01


def test_single_word_scores_are_calibrated(spark, sample_dir):
    trained_model = train_language_model(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )
    held_out = stored_rows(sample_dir, "documents", "text", "lang")[1::2]
    words = [(word, lang) for text, lang in held_out for word in text.split()[10:20]]
    result_df = identify_languages(
        documents(spark, enumerate(word for word, _ in words)), trained_model
    )
    _, predictions, scores = zip(
        *collect_sorted_tuples(result_df, "doc_id", "lang_pred", "score")
    )
    accuracy = np.mean(
        [lang_pred == lang for lang_pred, (_, lang) in zip(predictions, words)]
    )
    assert 0.8 < accuracy < 1 and np.mean(scores) == pytest.approx(accuracy, abs=0.03)


def test_handles_edge_case_texts(spark, model):
    north, south = (prose(500, 30, alphabet) for alphabet in ALPHABETS.values())
    texts = [None, "", "12 + 3 €", prose(1, 30, "абвгдежз"), north.upper()]
    texts += [f"{north} " + south * 9000]
    predictions = collect_sorted_tuples(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert predictions[:3] == [(i, "und", 0.0, True) for i in range(3)]
    assert predictions[3][1] in ALPHABETS and predictions[3][3]
    assert [(row[1], row[3]) for row in predictions[4:]] == [
        ("north", False),
        ("south", False),
    ]


def test_drop_rejected_preserves_accepted_rows(spark, model):
    text = prose(501, 20, ALPHABETS["north"])
    rows = [(None, text, "south"), (1, text), (1, text), (2, None, "north")]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_sorted_tuples(
        drop_rejected(docs_df, model)
    ) == collect_sorted_tuples(docs_df.filter("text IS NOT NULL"))


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_language_model(
        documents(spark, reversed(LABELLED_ROWS)).repartition(3), FAST_TRAINING_SETTINGS
    )
    assert retrained_model.languages == model.languages == ("north", "south")
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        language_id, "fit_classifier", lambda texts, *_: texts.to_pylist()
    )
    docs_df = documents(spark, LABELLED_ROWS * 3)
    assert (
        len(train_language_model(docs_df, TrainingSettings(texts_per_language=4))) == 8
    )
    sample = train_language_model(docs_df, TrainingSettings(sample_bytes=2000))
    assert 1500 < len("".join(sample).encode()) <= 2000


@pytest.mark.parametrize("size", [2**21 - 1, 2**23 - 1])
def test_large_text_does_not_displace_other_training_samples(size):
    regular_rows = [
        (lang, sample_key, 2500)
        for sample_key, lang in enumerate(["de", "en", "es", "fr"] * 500)
    ]
    selected_keys = set(
        language_id._select_within_budget([("es", -1, size), *regular_rows], 2**23)
    )
    assert selected_keys - {-1} == set(range(2000))
    assert (-1 in selected_keys) == (size < 2**21)


def test_large_training_text_does_not_reduce_accuracy(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    large_doc_df = docs_df.limit(1).selectExpr(
        "doc_id", "repeat('the end ', 1048000)", "'es'", "source", "0L"
    )
    trained_model = train_language_model(
        docs_df.filter("doc_id % 3 != 1").union(large_doc_df)
    )
    labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_sorted_tuples(
        identify_languages(docs_df.filter("doc_id % 3 = 1"), trained_model),
        "doc_id",
        "lang_pred",
    )
    assert (
        np.mean([labels[doc_id] == lang_pred for doc_id, lang_pred in predictions])
        >= 0.98
    )


def test_scores_match_reference_forward_pass(spark, model):
    def hash_to_bucket(ngram):
        code_points = np.array([ord(char) for char in ngram], np.uint64)
        return hash_ngrams(code_points, len(ngram))[0] % len(model.seen)

    def forward(text):
        words = [
            f" {word} " for word in re.findall("[a-z\x80-\U0010ffff]+", text.lower())
        ]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        hidden = np.mean(
            [
                model.embeddings[:, hash_to_bucket(ngram)]
                for ngram in ngrams
                if ngram != " "
            ],
            0,
        )
        exp_logits = np.exp(
            hidden @ model.weights * model.sharpness * len(words) ** model.growth
        )
        return model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )

    texts = [
        "a",
        "e, A",
        "Ñak",
        "ob-ti 7 x",
        *(prose(i, 1 + i, "aeikobx") for i in range(6)),
    ]
    predictions = collect_sorted_tuples(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert [row[1:3] for row in predictions] == list(map(forward, texts))


def test_tie_resolves_to_first_language_and_is_rejected(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    docs_df = documents(spark, [(1, prose(1, 9, ALPHABETS["south"]))])
    assert collect_sorted_tuples(identify_languages(docs_df, zero_weight_model)) == [
        (1, "north", 0.5, True)
    ]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = train_language_model(documents(spark, []))
    result_df = identify_languages(
        documents(spark, [(1, "word"), (2, "1")]), empty_model
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    assert records(identify_languages(documents(spark, []), empty_model)) == []

"""Language identification classifier: subword feature extraction, training and calibration.

A text is represented by the mean embedding of its hashed character n-grams, and a linear softmax
layer predicts the language (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). Mean pooling discards the text length, so the scores are calibrated on held-out documents
with a temperature that depends on the word count.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicshelf.llm.arrays import (
    to_binary_array,
    build_byte_lookup,
    get_bytes_and_offsets,
    hash_ngrams,
    iter_chunks,
    counts_to_offsets,
    concat_ranges,
    segment_sum,
    split_into_words,
)

WORD_BYTES = build_byte_lookup([*b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])
LONGEST_GRAM = 4

EXAMPLES_PER_STEP = 32
TRAINING_LENGTHS = (1, 2, 4, 8, 16, 32)
CALIBRATION_EXAMPLES = 4000
CALIBRATION_LENGTHS = (1, 2, 4, 8, 16, 32, 64)
HOLDOUT_INTERVAL = 5


class Subwords(NamedTuple):
    """Ragged arrays of word ids per text and embedding bucket ids per distinct word."""

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average each row of ``values`` over the subwords of each text."""
        word_sums = [
            segment_sum(row[self.buckets], self.word_offsets) for row in values
        ]
        text_sums = [
            segment_sum(sums[self.words], self.text_offsets) for sums in word_sums
        ]
        counts = segment_sum(np.diff(self.word_offsets)[self.words], self.text_offsets)
        return np.stack(text_sums, axis=1) / np.maximum(counts, 1)[:, None]

    def excerpts(
        self,
        text_indices: np.ndarray,
        lengths: tuple[int, ...],
        rng: np.random.Generator,
    ) -> Subwords:
        """Sample a random word span from each selected text, with a length from ``lengths``."""
        text_lengths = (
            self.text_offsets[text_indices + 1] - self.text_offsets[text_indices]
        )
        span_lengths = np.minimum(rng.choice(lengths, len(text_indices)), text_lengths)
        starts = self.text_offsets[text_indices] + rng.integers(
            text_lengths - span_lengths + 1
        )
        word_ids = self.words[concat_ranges(starts, span_lengths)]
        return Subwords(
            word_ids, counts_to_offsets(span_lengths), self.buckets, self.word_offsets
        )


def extract_subwords(texts: pa.Array, buckets: int) -> Subwords:
    """Hash the character 1- to 4-grams of each lowercased word, with spaces as boundary markers."""
    words = split_into_words(pc.utf8_lower(texts), WORD_BYTES)
    letters = words.data[WORD_BYTES[words.data]]
    encoded = to_binary_array(
        letters, counts_to_offsets(words.ends - words.starts)
    ).dictionary_encode()
    vocab_chunks = iter_chunks(
        [pa.record_batch({"text": encoded.dictionary})], chunk_bytes=2**16
    )
    empty = np.zeros(0, np.int64)
    parts = [
        (empty, empty),
        *(_hash_ngrams(chunk["text"], buckets) for chunk in vocab_chunks),
    ]
    bucket_ids, ngram_counts = map(np.concatenate, zip(*parts))
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    return Subwords(
        word_ids, words.offsets, bucket_ids, counts_to_offsets(ngram_counts)
    )


def _hash_ngrams(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram bucket ids, flattened in word order, and the n-gram count per word."""
    data, offsets = get_bytes_and_offsets(words)
    delimited = np.insert(data, offsets, ord(" ")).tobytes().decode()
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )

    boundaries = np.flatnonzero(code_points == ord(" "))
    max_widths = (
        np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(boundaries[-1]) + 1
    )
    is_valid = max_widths[:, None] >= np.arange(1, LONGEST_GRAM + 1)
    is_valid[boundaries[:-1], 0] = False
    padded = np.pad(code_points, (0, LONGEST_GRAM))
    hashes = [
        hash_ngrams(padded, width)[: len(is_valid)]
        for width in range(1, LONGEST_GRAM + 1)
    ]
    bucket_ids = (np.stack(hashes, axis=1)[is_valid] % buckets).view(np.int64)
    return bucket_ids, segment_sum(is_valid.sum(axis=1), boundaries)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier whose size depends only on its buckets, dimensions and languages.

    ``embeddings`` has one row per dimension, and ``seen`` marks the buckets observed in training.
    Logits are scaled by ``sharpness * word_count ** growth``. A text whose fraction of seen
    subwords is below ``min_familiarity`` is treated as an unknown language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiarity: float = 0.0

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's top language index, its probability and a known-language flag."""
        subwords = extract_subwords(texts, len(self.seen))
        probs = self.calibrated(self.logits(subwords), np.diff(subwords.text_offsets))
        is_known_language = self.familiarity(subwords) >= self.min_familiarity
        return probs.argmax(axis=1), probs.max(axis=1), is_known_language

    def logits(self, subwords: Subwords) -> np.ndarray:
        """Apply the linear layer to the mean-pooled embeddings."""
        return subwords.average(self.embeddings) @ self.weights

    def calibrated(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return language probabilities, temperature-scaled by each text's word count."""
        length_scale = np.clip(word_counts, 1, max(CALIBRATION_LENGTHS)) ** self.growth
        return _softmax(logits * (self.sharpness * length_scale)[:, None])

    def familiarity(self, subwords: Subwords) -> np.ndarray:
        """Return the fraction of each text's subwords that were seen in training."""
        return subwords.average(self.seen[None].astype(np.float32))[:, 0]


def fit_classifier(
    texts: pa.Array,
    labels: pa.Array,
    buckets: int,
    dimensions: int,
    steps: int,
    learning_rate: float,
    seed: int,
) -> LanguageModel:
    """Train on 80% of each language's texts and calibrate on the rest. Every text needs a word."""
    languages, label_ids = np.unique(
        np.array(labels.to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        np.zeros((dimensions, buckets), np.float32),
        rng.normal(size=(dimensions, len(languages))) / np.sqrt(dimensions),
        np.zeros(buckets, bool),
    )
    if not model.languages:
        return model

    subwords = extract_subwords(texts, buckets)
    rank_in_language = np.empty(len(label_ids), np.int64)
    rank_in_language[np.argsort(label_ids, kind="stable")] = concat_ranges(
        1, np.bincount(label_ids)
    )
    is_holdout = rank_in_language % HOLDOUT_INTERVAL == 0

    training_words = subwords.words[
        np.repeat(~is_holdout, np.diff(subwords.text_offsets))
    ]
    is_training_word = (
        np.bincount(training_words, minlength=len(subwords.word_offsets) - 1) > 0
    )
    model.seen[
        subwords.buckets[np.repeat(is_training_word, np.diff(subwords.word_offsets))]
    ] = True

    training_indices = np.flatnonzero(~is_holdout)
    for step in range(steps):
        sample = rng.choice(training_indices, EXAMPLES_PER_STEP)
        examples = subwords.excerpts(sample, TRAINING_LENGTHS, rng)
        _sgd_step(
            model, examples, label_ids[sample], learning_rate * (1 - step / steps)
        )

    if not is_holdout.any():
        return model
    sample = rng.choice(np.flatnonzero(is_holdout), CALIBRATION_EXAMPLES)
    return _calibrate(
        model, subwords.excerpts(sample, CALIBRATION_LENGTHS, rng), label_ids[sample]
    )


def _sgd_step(
    model: LanguageModel, examples: Subwords, labels: np.ndarray, lr: float
) -> None:
    """Update the model in place with one SGD step on the cross-entropy loss."""
    starts = examples.word_offsets[examples.words]
    counts = examples.word_offsets[examples.words + 1] - starts
    active_buckets, columns = np.unique(
        examples.buckets[concat_ranges(starts, counts)], return_inverse=True
    )
    subword_counts = segment_sum(counts, examples.text_offsets)
    flat_indices = (
        np.repeat(np.arange(len(labels)), subword_counts) * len(active_buckets)
        + columns
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(labels) * len(active_buckets)
    ).reshape(len(labels), -1)
    features = bucket_counts / subword_counts[:, None]

    hidden = features @ model.embeddings[:, active_buckets].T
    error = _softmax(hidden @ model.weights)
    error[np.arange(len(labels)), labels] -= 1
    model.embeddings[:, active_buckets] -= lr * (model.weights @ error.T) @ features
    model.weights[:] -= lr * hidden.T @ error / len(labels)


def _calibrate(
    model: LanguageModel, examples: Subwords, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature that minimizes holdout log loss, and set ``min_familiarity``."""
    logits = model.logits(examples)
    word_counts = np.diff(examples.text_offsets)

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.calibrated(logits, word_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-3).mean()

    grid = product(np.geomspace(0.25, 4, 13), np.linspace(0, 1, 6))
    best = min((replace(model, sharpness=a, growth=b) for a, b in grid), key=log_loss)
    return replace(
        best, min_familiarity=np.quantile(model.familiarity(examples), 0.1) / 2
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

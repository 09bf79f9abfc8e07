"""Train a language classifier on a bounded sample of labelled documents and run it on a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small, create_local_df
from topicshelf.llm.arrays import CHUNK_BYTES, iter_chunks
from topicshelf.llm.frames import limit_arrow_batch_size, store
from topicshelf.llm.language_model import LanguageModel, fit_classifier
from topicshelf.operators.ranking import top_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.65
LETTER = r"\p{L}"
MAX_WEIGHTS = 2**24
SPARE_DRAWS = 50
# A text counts as long if it exceeds this fraction of its language's byte quota.
LONG_TEXT_SHARE = 0.1

PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and classifier hyperparameters.

    Distinct, untruncated texts are sampled round-robin across languages in hash order, up to
    ``texts_per_language`` per language and ``sample_texts`` and ``sample_bytes`` in total. Each
    language gets an equal byte quota, and long texts only use the leftover budget.
    """

    texts_per_language: int = 1000
    sample_texts: int = 50_000
    sample_bytes: int = 8 * 2**20
    buckets: int = 2**17
    dimensions: int = 16
    steps: int = 2000
    learning_rate: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.buckets * self.dimensions <= MAX_WEIGHTS:
            raise InvalidRequestError(
                f"every task gets the embeddings; at most {MAX_WEIGHTS} fit"
            )


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, independent of how ``docs`` is partitioned or ordered.

    Rows with no label or no letters are ignored, as are texts that exceed the remaining sample
    budget. Duplicates count once. If no rows remain, the model has no languages.
    """
    labelled = (
        docs.select(col("lang").cast("string"), _valid_text().alias("text"))
        .filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        .withColumns({"draw": xxhash64("text", "lang"), "size": octet_length("text")})
    )
    keys = store(
        labelled.drop("text").filter(col("size") <= settings.sample_bytes).distinct()
    )
    ranked = _rank_samples_per_language(keys, settings.texts_per_language).orderBy(
        "rank", "draw"
    )
    candidates = ranked.select("lang", "draw", "size").take(settings.sample_texts)
    key_rows = (
        {"draw": key}
        for key in _select_within_budget(candidates, settings.sample_bytes)
    )
    sampled_keys = create_local_df(docs.sparkSession, key_rows, "draw long")
    sampled_docs = labelled.join(
        broadcast(sampled_keys), "draw", "left_semi"
    ).distinct()
    sample = sampled_docs.toArrow().sort_by("draw")
    return fit_classifier(
        sample["text"].combine_chunks(),
        sample["lang"].combine_chunks(),
        settings.buckets,
        settings.dimensions,
        settings.steps,
        settings.learning_rate,
        settings.seed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, calibrated probability ``score`` and ``rejected`` per row.

    Predictions use the full text and no other column. Ties are broken by language name. A document
    is rejected if its score is below ``min_score`` or most of its subwords are out of vocabulary.
    Null text or text with no letters is labelled ``und`` with score 0 and rejected. A model with
    no languages labels every text ``und`` but does not reject texts that contain a letter.
    """
    prediction = _prediction_column(model, min_score).alias("prediction")
    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", prediction)
        .select("doc_id", "prediction.*")
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return limit_arrow_batch_size(docs).filter(
        ~_prediction_column(model, min_score)["rejected"]
    )


def _rank_samples_per_language(keys: DataFrame, wanted: int) -> DataFrame:
    """Rank each language's samples by hash. Hashes are uniform, so a cutoff prunes most first."""
    fraction = (2 * wanted + SPARE_DRAWS) / count("*")
    cutoffs = store(
        keys.groupBy("lang").agg(((fraction - 0.5) * 2.0**64).alias("cutoff"))
    )
    candidates = keys.join(broadcast_if_small(cutoffs), "lang").filter("draw <= cutoff")
    return top_per_group(candidates, ["lang"], ["draw"], wanted)


def _select_within_budget(candidates: Sequence[Row], budget: int) -> Iterator[int]:
    """Yield keys of samples within their language's byte quota, then fill the remaining budget."""
    quota = budget / max(len({lang for lang, _, _ in candidates}), 1)
    used_bytes, deferred = Counter(), []
    for lang, key, size in candidates:
        if size <= min(quota - used_bytes[lang], LONG_TEXT_SHARE * quota):
            used_bytes[lang] += size
            yield key
        else:
            deferred.append((key, size))
    remaining_bytes = budget - used_bytes.total()
    for key, size in deferred:
        if size <= remaining_bytes:
            remaining_bytes -= size
            yield key


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _prediction_column(model: LanguageModel, min_score: float) -> Column:
    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch({"text": texts})], chunk_bytes=2 * CHUNK_BYTES
        )
        predictions = [_predict(chunk["text"], model, min_score) for chunk in chunks]
        return pa.chunked_array(predictions, PREDICTION).combine_chunks()

    return predict(_valid_text())


def _predict(texts: pa.Array, model: LanguageModel, min_score: float) -> pa.StructArray:
    has_letter = np.array(pc.match_substring_regex(texts, LETTER).fill_null(False))
    labels = pa.array([UNDETERMINED, *model.languages])
    if model.languages:
        best_index, score, in_vocabulary = model.classify(texts)
        label_index = best_index + 1
        accepted = in_vocabulary & (score >= min_score)
    else:
        label_index, score, accepted = 0, 0.0, True
    fields = [
        labels.take(label_index * has_letter),
        score * has_letter,
        ~(has_letter & accepted),
    ]
    return pa.StructArray.from_arrays(fields, type=PREDICTION)

"""Top two- and three-word collocations per language, found by branch and bound.

A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Its score is the
minimum of ``a * a / (l * r)`` over all splits. Extending a phrase never increases ``a``, and ``r``
is at least ``a``. The score of any phrase starting with a given bigram is therefore bounded by the
bigram's count divided by that of its first word. This upper bound requires only prefix counts.

Frequent words are extended to frequent bigrams, which form the frontier. Each pass expands the
bigrams with the highest bounds, counting only the trigrams that contain one of them. This gives
the scores of those trigrams and determines whether they subsume the bigrams. The current top-k
cutoff score then prunes every bigram with a lower bound. Bigrams whose bound equals the cutoff are
retained, so ties are resolved correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    struct,
    substring_index,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small, is_empty
from topicshelf.llm.frames import limit_arrow_batch_size, store
from topicshelf.llm.phrases import ALL_WORDS, count_phrases, phrase_filter
from topicshelf.operators.ranking import top_per_group

FULL_SCORE = 1_000_000
NO_LANGUAGE = "und"
SCORED = ["lang", "phrase", "a", "l", "r", "score"]


@dataclass(frozen=True)
class CollocationSettings:
    """Per-language result limit and candidate thresholds for collocation mining.

    A candidate must occur at least ``min_count`` times. It is dropped if a longer candidate that
    contains it has at least ``absorbed_percent`` of its count. The first pass over the corpus
    expands ``growth * top`` bigrams, and each later pass expands ``growth`` times as many as the
    previous one. ``growth`` does not affect the results.
    """

    top: int = 2000
    min_count: int = 10
    absorbed_percent: int = 50
    growth: int = 16

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.absorbed_percent, self.growth - 1) < 1:
            raise InvalidRequestError(f"unusable settings: {self}")


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top phrases in ``docs (text, lang)`` as ``lang, rank, phrase, a, l, r, n, score``.

    ``n`` is the language's total word count. The score is in millionths, rounded down using exact
    arithmetic. If splits tie, ``l`` and ``r`` come from the earlier one. Phrases with equal scores
    are ranked by descending count, then by byte order. Null text is treated as empty and a null
    language as ``und``. Duplicate rows are counted, and texts are never truncated. A language with
    no candidates produces no rows, and empty input gives empty output.
    """
    language = coalesce(col("lang").cast("string"), lit(NO_LANGUAGE)).alias("lang")
    texts = limit_arrow_batch_size(docs).select(language, col("text").cast("string"))
    is_frequent = col("count") >= settings.min_count
    words = store(count_phrases(texts, 1).filter(is_frequent))
    frequent_words = phrase_filter(words.filter(col("phrase") != ALL_WORDS), 1)
    bigrams = store(count_phrases(texts, 2, frequent_words).filter(is_frequent))

    order = [desc("score"), desc("a"), "phrase"]
    ranked = top_per_group(
        _find_top_phrases(texts, words, bigrams, settings),
        ["lang"],
        order,
        settings.top,
    )
    totals = store(
        words.filter(col("phrase") == ALL_WORDS).selectExpr("lang", "count AS n")
    )
    return ranked.join(broadcast_if_small(totals), "lang").select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _find_top_phrases(
    texts: DataFrame,
    words: DataFrame,
    bigrams: DataFrame,
    settings: CollocationSettings,
) -> DataFrame:
    """Return the non-subsumed phrases that score at or above their language's top-k cutoff."""
    frequent_bigrams = phrase_filter(bigrams, 2)
    part_counts = words.union(bigrams)
    frontier = store(
        _score_phrases(bigrams, 2, words).withColumn("bound", _score("a", "l", "a"))
    )
    top_phrases = frontier.select(SCORED).limit(0)
    n_to_expand = settings.top
    while not is_empty(frontier):
        n_to_expand *= settings.growth
        selected, pending = _split_by_threshold(
            frontier, "bound", _nth_highest(frontier, "bound", n_to_expand)
        )
        trigram_counts = count_phrases(
            texts, 3, frequent_bigrams, phrase_filter(selected, 2)
        )
        trigrams = store(trigram_counts.filter(col("count") >= settings.min_count))
        scored = _drop_subsumed_pairs(selected, trigrams, settings).union(
            _score_phrases(trigrams, 3, part_counts)
        )
        candidates = store(top_phrases.union(scored).distinct())

        cutoffs = _nth_highest(candidates, "score", settings.top)
        top_phrases, _ = _split_by_threshold(candidates, "score", cutoffs)
        frontier = store(_split_by_threshold(pending, "bound", cutoffs)[0])
    return top_phrases


def _score(count_col: str, left_col: str, right_col: str) -> Column:
    a, l, r = (
        f"CAST({name} AS DECIMAL(19))" for name in (count_col, left_col, right_col)
    )
    return expr(f"{FULL_SCORE} * {a} * {a} DIV ({l} * {r})")


def _score_phrases(
    phrases: DataFrame, length: int, part_counts: DataFrame
) -> DataFrame:
    """Return the ``SCORED`` columns for each ``length``-word phrase at its lowest-scoring split."""
    df = phrases.withColumnRenamed("count", "a")
    splits = []
    for split in range(1, length):
        for side, n_words in ((f"l{split}", split), (f"r{split}", split - length)):
            counts = broadcast_if_small(part_counts.toDF("lang", "part", side))
            df = df.withColumn("part", substring_index("phrase", " ", n_words))
            df = df.join(counts, ["lang", "part"])
        score = _score("a", f"l{split}", f"r{split}").alias("score")
        count_cols = (col(f"{side}{split}").alias(side) for side in "lr")
        splits.append(struct(score, lit(split).alias("cut"), *count_cols))
    scored = df.withColumn("weakest", array_min(array(*splits)))
    return scored.select("lang", "phrase", "a", "weakest.*").select(SCORED)


def _drop_subsumed_pairs(
    bigrams: DataFrame, trigrams: DataFrame, settings: CollocationSettings
) -> DataFrame:
    inner_bigrams = array(
        *(substring_index("phrase", " ", n_words) for n_words in (2, -2))
    )
    max_trigram_counts = (
        trigrams.select("lang", explode(inner_bigrams).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    not_subsumed = f"longer IS NULL OR 100 * longer < {settings.absorbed_percent} * a"
    return (
        bigrams.join(max_trigram_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .select(SCORED)
    )


def _nth_highest(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the nth highest ``column`` value as ``level`` for each language with at least n rows.

    Scores have at most ``FULL_SCORE + 1`` distinct values, so windowing over their histogram keeps
    the partition size bounded.
    """
    histogram = df.groupBy("lang", col(column).alias("level")).count()
    window_spec = Window.partitionBy("lang").orderBy(desc("level"))
    cumulative = histogram.withColumn("places", F.sum("count").over(window_spec))
    by_lang = cumulative.filter(col("places") >= n).groupBy("lang")
    return store(by_lang.agg(F.max("level").alias("level")))


def _split_by_threshold(
    df: DataFrame, column: str, thresholds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or above their language's threshold (default 0) and those below."""
    joined = df.join(broadcast_if_small(thresholds), "lang", "left")
    meets_threshold = col(column) >= coalesce("level", lit(0))
    return joined.filter(meets_threshold).drop("level"), joined.filter(
        ~meets_threshold
    ).drop("level")

"""Remove boilerplate lines that recur across documents with varying dates, counts or names.

Lines are parsed with a fixed-depth tree (He et al., "Drain", 2017). Tokens containing a digit are
masked; the first level of the tree is the token count and the next levels are the leading tokens.
Within a leaf, similar lines are merged into a template, and positions that differ become
wildcards. The path to a leaf is a grouping key, and only leaves with enough documents are
processed. Until then lines are stored as hashes, and tokens are fetched once per distinct line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from topicshelf.errors import InvalidRequestError
from topicshelf.execution import broadcast_if_small
from topicshelf.llm import line_tokens
from topicshelf.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    pack_keyed_rows,
    select_keyed_texts,
    evaluate_once,
    store,
)
from topicshelf.llm.key_filter import KeyFilter
from topicshelf.llm.line_templates import group_lines, build_templates


@dataclass(frozen=True)
class LineSettings:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Lines in a template match on a ``similarity`` fraction of their tokens, and on at least
    ``min_shared_tokens``. A template is recurring if it appears in ``min_documents`` distinct
    texts. Lines of up to ``short_tokens`` tokens also repeat by chance, so they must appear in
    ``times_chance`` times as many texts as expected from their word frequencies in longer lines.
    With ``keep_first``, the text with the smallest id keeps its lines, so one copy is preserved.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    similarity: float = 0.7
    min_shared_tokens: int = 4
    short_tokens: int = 2
    keep_first: bool = True
    times_chance: float = 5.0

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 1
            or not 0 < self.similarity <= 1
        ):
            raise InvalidRequestError(f"unusable settings: {self}")

    def needed(self, width: Column) -> Column:
        """Return how many positions in a line of ``width`` tokens must match its template."""
        min_matches = greatest(
            ceil(width * self.similarity), lit(self.min_shared_tokens)
        )
        return least(min_matches, width).cast("int")


@dataclass(frozen=True)
class LineResult:
    """The cleaned documents and the templates that were removed.

    ``documents`` has one row per input row: ``doc_id``, the cleaned ``text``, ``dropped_lines``
    (zero-based line numbers) and the input as ``row``. ``templates`` has ``template``, its
    ``documents`` and ``lines`` counts, and ``first_doc_id``.
    """

    documents: DataFrame
    templates: DataFrame


def remove_recurring_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> LineResult:
    """Remove the LF-delimited lines that match recurring templates, leaving other text unchanged.

    Identical texts count as one document and get the same result regardless of id, so exact
    duplicates do not turn each other into boilerplate. Null ids sort last, and ties on id are
    broken by text hash. Null and empty texts are unchanged, and long texts and lines are never
    truncated. Empty input produces empty results.
    """
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    locate_lines = partial(line_tokens.locate_lines, leading=settings.leading_tokens)
    all_lines = store(texts.mapInArrow(locate_lines, line_tokens.LINES_SCHEMA))
    candidates = store(_filter_candidate_lines(all_lines, settings))
    shapes = store(_fetch_line_examples(candidates, texts, settings))
    groups = store(group_lines(shapes, settings.min_documents))
    templates = store(
        build_templates(shapes, groups).withColumn("id", xxhash64("template"))
    )
    matched_lines = candidates.join(
        store(groups.join(templates, "group").select("shape", "id")), "shape"
    )

    first_doc = F.min(struct(col("doc_id").isNull().alias("is_last"), *DOCUMENT_KEY))
    frequent = store(
        matched_lines.groupBy("id", "width")
        .agg(
            count_distinct("text_hash").alias("documents"),
            count("*").alias("lines"),
            first_doc.alias("first"),
        )
        .filter(col("documents") >= settings.min_documents)
        .join(templates.dropDuplicates(["id"]), "id")
    )
    coincidental = store(
        _find_coincidental_templates(frequent, all_lines, texts, settings)
    )
    recurring = frequent.join(broadcast_if_small(coincidental), "id", "left_anti")
    lines_to_drop = matched_lines.join(recurring, "id")
    if settings.keep_first:
        lines_to_drop = lines_to_drop.filter("text_hash != first.text_hash")
    line_numbers = sort_array(collect_set("line")).alias("dropped_lines")
    dropped_by_doc = store(lines_to_drop.groupBy(DOCUMENT_KEY).agg(line_numbers))

    documents = join_documents(
        pack_keyed_rows(docs), broadcast_if_small(dropped_by_doc), "left"
    ).select(
        "doc_id",
        _remove_lines(col("row.text").cast("string"), col("dropped_lines")).alias(
            "text"
        ),
        coalesce("dropped_lines", array()).alias("dropped_lines"),
        "row",
    )
    first_id = col("first.doc_id").alias("first_doc_id")
    return LineResult(
        documents, recurring.select("template", "documents", "lines", first_id)
    )


def drop_recurring_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Return ``docs`` with the text from ``remove_recurring_lines`` and ``n_chars`` updated.

    A document is dropped if removing lines leaves it with only whitespace.
    """
    cleaned = remove_recurring_lines(docs, settings).documents
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    has_content = (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    return cleaned.filter(has_content).select(row.alias("row")).select("row.*")


def _filter_candidate_lines(lines: DataFrame, settings: LineSettings) -> DataFrame:
    """Keep the lines whose leaf appears in at least ``min_documents`` distinct texts."""
    leaf_counts = lines.groupBy("leaf").agg(
        count_distinct("text_hash").alias("documents")
    )
    frequent_leaves = store(
        leaf_counts.filter(col("documents") >= settings.min_documents)
    )
    return lines.join(frequent_leaves, "leaf", "left_semi")


def _fetch_line_examples(
    lines: DataFrame, texts: DataFrame, settings: LineSettings
) -> DataFrame:
    """Fetch one example of each distinct line, with its document frequency as ``texts``."""
    doc_frequency = count_distinct("text_hash").alias("texts")
    example_locations = store(
        lines.groupBy("shape")
        .agg(F.min(struct(*DOCUMENT_KEY, "line")).alias("at"), doc_frequency)
        .groupBy("at.doc_id", "at.text_hash")
        .agg(collect_list(struct("at.line", "texts")).alias("wanted"))
    )
    fetch_examples = partial(
        line_tokens.fetch_examples, leading=settings.leading_tokens
    )
    return (
        join_documents(texts, broadcast_if_small(example_locations), "inner")
        .mapInArrow(fetch_examples, line_tokens.EXAMPLES_SCHEMA)
        .distinct()
        .withColumn("needed", settings.needed(col("width")))
    )


def _find_coincidental_templates(
    templates: DataFrame, lines: DataFrame, texts: DataFrame, settings: LineSettings
) -> DataFrame:
    """Return the ``id`` of each short template explained by word frequencies in longer lines.

    A template's expected count is the number of lines of its width times the product of its words'
    relative frequencies. Other words are filtered out map-side. Identical texts count once.
    """
    duplicate_counts = store(
        texts.groupBy("text_hash").agg(count("*").alias("copies")).filter("copies > 1")
    )

    def with_copies(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(duplicate_counts), "text_hash", "left"
        ).fillna({"copies": 1})

    width_counts = store(
        _deduplicate_counts(with_copies(lines).withColumn("count", lit(1)), "width")
    )
    long_line_counts = width_counts.filter(col("width") > settings.short_tokens)
    total_tokens = (
        long_line_counts.agg(F.sum(col("width") * col("count"))).first()[0] or 1
    )

    short_templates = templates.filter(col("width") <= settings.short_tokens)
    words = short_templates.select(
        "id", "documents", "width", explode("words").alias("word")
    )
    word_filter = KeyFilter(words.selectExpr("word AS key"))
    count_words = partial(
        line_tokens.count_words, wanted=word_filter, longer_than=settings.short_tokens
    )
    partial_counts = with_copies(texts).mapInArrow(
        count_words, line_tokens.WORD_COUNTS_SCHEMA
    )
    word_counts = store(_deduplicate_counts(partial_counts, "word"))
    # Sort so that floating-point rounding does not depend on row order.
    frequencies = sort_array(collect_list(coalesce("count", lit(0)) / total_tokens))
    expected = aggregate(
        "shares", col("count").cast("double"), lambda acc, freq: acc * freq
    )
    return (
        words.join(broadcast_if_small(word_counts), "word", "left")
        .groupBy("id", "documents", "width")
        .agg(frequencies.alias("shares"))
        .join(broadcast_if_small(width_counts), "width")
        .filter(col("documents") < expected * settings.times_chance)
        .select("id")
    )


def _deduplicate_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sum ``count`` per key, dividing by ``copies`` so that duplicate texts count once."""
    by_copies = counts.groupBy(key, "copies").agg(F.sum("count").alias("count"))
    return by_copies.groupBy(key).agg(F.sum(expr("count DIV copies")).alias("count"))


def _remove_lines(text: Column, dropped_lines: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_lines)
        return array_join(
            transform(keep_indices, lambda index: get(lines, index)), "\n"
        )

    return when(dropped_lines.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), rebuild_text)
    )

"""A character n-gram inverted index for searching papers without a full scan.

Every match of a pattern contains certain literals, and therefore all their n-grams (Cox, "Regular
Expression Matching with a Trigram Index", 2012). The index stores papers in blocks of 64, with one
bitmap per n-gram and block marking the papers that contain the n-gram. A search reads the bitmaps
for its n-grams, combines them with AND and OR, and scans only the blocks with a non-zero result.
Candidates are still checked against the pattern, so the index never changes the results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nvl,
    octet_length,
    struct,
    transform,
    try_element_at,
)

from topicshelf import files
from topicshelf.errors import InvalidRequestError, MissingDataError
from topicshelf.execution import create_local_df
from topicshelf.functions.grams import build_block_postings
from topicshelf.functions.pattern_parts import RequiredLiterals
from topicshelf.functions.patterns import get_required_literals
from topicshelf.functions.text import character_ngrams, fold_case
from topicshelf.operators.search import TERM_COLUMNS, matches_pattern, matches_term

# Shorter n-grams give a smaller index and support shorter terms, but are far less selective.
GRAM_LENGTH = 5
# Each block is one Parquet page, the smallest unit a scan can skip.
PAPERS_PER_BLOCK = 64
# Maximum block ids in a scan filter. Searches that need more fall back to a full scan.
MAX_LISTED_BLOCKS = 1000
# Longer IN lists are pushed down to Parquet only as a min/max range.
VALUES_PER_LIST = 10
# Postings take about 20x the memory of their text. This keeps them small enough to sort per task.
TEXT_BYTES_PER_TASK = 8 * 2**20

POSTINGS_SCHEMA = "gram string, block long, holders long"


def extract_index_constraints(
    pattern: str | None = None, term: str | None = None
) -> RequiredLiterals:
    """Return the literals a paper must contain to match both a valid pattern and a literal term."""
    constraints = get_required_literals(pattern or "")
    return [*constraints, [term.lower()]] if term else constraints


def build_index(
    papers: DataFrame, path: str, gram_length: int = GRAM_LENGTH
) -> SearchIndex:
    """Write the papers and their index to a staging directory, then move it to an unused ``path``.

    The text and the postings are each shuffled once, with a partition count that scales with the
    text size. An n-gram that occurs in every paper is split across partitions by block range.
    """
    spark = papers.sparkSession
    if gram_length < 1:
        raise InvalidRequestError("gram_length must be positive")
    if files.exists(spark, path):
        raise InvalidRequestError(f"{path} is already in use")
    staging_path = f"{files.qualify_path(spark, path)}.pending-{uuid.uuid4().hex}"
    numbered = papers.withColumn("_serial", monotonically_increasing_id())
    with_blocks = numbered.withColumn("_block", expr(f"_serial DIV {PAPERS_PER_BLOCK}"))
    writer = with_blocks.write.option("parquet.page.row.count.limit", PAPERS_PER_BLOCK)
    writer.parquet(files.join(staging_path, "papers"))

    postings = _sorted_postings(
        spark.read.parquet(files.join(staging_path, "papers")), gram_length
    )
    postings.write.parquet(files.join(staging_path, "postings"))
    files.write_json(
        spark, files.join(staging_path, "settings.json"), {"gram_length": gram_length}
    )
    files.move(spark, staging_path, path)
    return SearchIndex(spark, path)


class SearchIndex:
    """Reader for the papers and index written by ``build_index``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        settings_path = files.join(path, "settings.json")
        if not files.exists(spark, settings_path):
            raise MissingDataError(f"no search index is stored at {path}")
        self._spark = spark
        (self._gram_length,) = (
            spark.read.schema("gram_length int").json(settings_path).first()
        )
        self._papers = spark.read.parquet(files.join(path, "papers"))
        self._postings = spark.read.schema(POSTINGS_SCHEMA).parquet(
            files.join(path, "postings")
        )

    def search(self, pattern: str | None = None, term: str | None = None) -> DataFrame:
        """Return the full rows of papers that satisfy ``matches_pattern`` and ``matches_term``."""
        condition = matches_pattern(pattern) & matches_term(term)
        return self.candidates(extract_index_constraints(pattern, term)).filter(
            condition
        )

    def candidates(self, constraints: RequiredLiterals) -> DataFrame:
        """Return all papers that satisfy the constraints, plus any the index cannot rule out."""
        return self._papers.filter(self._may_hold(constraints)).drop(
            "_serial", "_block"
        )

    def _may_hold(self, constraints: RequiredLiterals) -> Column:
        clauses = self._as_grams(constraints)
        if not clauses:
            return lit(True)
        blocks = sorted(
            block for (block,) in self._blocks_with(clauses).head(MAX_LISTED_BLOCKS + 1)
        )
        return (
            _chunked_isin("_block", blocks)
            if len(blocks) <= MAX_LISTED_BLOCKS
            else lit(True)
        )

    def _as_grams(self, constraints: RequiredLiterals) -> list[list[list[str]]]:
        """Convert constraints to n-gram clauses in Spark, so case folding matches the index.

        A constraint with a literal shorter than one n-gram cannot prune anything and is dropped.
        """
        literals = create_local_df(
            self._spark, [{"clue": item} for item in constraints], "clue array<string>"
        )
        grams = transform(
            "clue", lambda text: character_ngrams(text, self._gram_length)
        )
        return [clause for (clause,) in literals.select(grams).collect() if all(clause)]

    def _blocks_with(self, clauses: list[list[list[str]]]) -> DataFrame:
        def intersect_postings(grams: Column) -> Column:
            return _intersect_bitmaps(
                grams, lambda gram: nvl(try_element_at("words", gram), lit(0))
            )

        query_grams = {gram for clause in clauses for grams in clause for gram in grams}
        return (
            self._postings.filter(_chunked_isin("gram", sorted(query_grams)))
            .groupBy("block")
            .agg(
                map_from_entries(collect_list(struct("gram", "holders"))).alias("words")
            )
            .filter(
                _intersect_bitmaps(
                    lit(clauses),
                    lambda clause: _union_bitmaps(clause, intersect_postings),
                )
                != 0
            )
            .select("block")
        )


def _sorted_postings(papers: DataFrame, gram_length: int) -> DataFrame:
    def build_postings(block: pa.Table) -> pa.Table:
        return build_block_postings(block, gram_length)

    text = concat_ws("\n", *TERM_COLUMNS)
    text_bytes = papers.agg(F.sum(octet_length(text))).first()[0] or 0
    parallelism = papers.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-text_bytes // TEXT_BYTES_PER_TASK))
    texts = papers.select(
        col("_block").alias("block"),
        expr(f"shiftleft(1L, int(_serial % {PAPERS_PER_BLOCK}))").alias("holder"),
        fold_case(text).alias("text"),
    )
    postings = (
        texts.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(build_postings, POSTINGS_SCHEMA)
    )
    return postings.repartitionByRange(
        num_partitions, "gram", "block"
    ).sortWithinPartitions("gram", "block")


def _chunked_isin(column: str, values: Sequence[int | str]) -> Column:
    """Build ``isin`` as a balanced OR tree of lists short enough for Parquet page skipping."""
    if len(values) <= VALUES_PER_LIST:
        return col(column).isin(*values)
    mid = len(values) // 2
    return _chunked_isin(column, values[:mid]) | _chunked_isin(column, values[mid:])


def _intersect_bitmaps(items: Column, get_bitmap: Callable[[Column], Column]) -> Column:
    return aggregate(
        items, expr("-1L"), lambda acc, item: acc.bitwiseAND(get_bitmap(item))
    )


def _union_bitmaps(items: Column, get_bitmap: Callable[[Column], Column]) -> Column:
    return aggregate(
        items, expr("0L"), lambda acc, item: acc.bitwiseOR(get_bitmap(item))
    )

"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input schema. The first stage drops null and empty
texts; later stages pass them through when run on their own. Empty input produces empty output,
and no stage truncates long texts.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicshelf.llm.byte_pairs import encode_and_decode
from topicshelf.llm.decontamination import drop_contaminated
from topicshelf.llm.frames import store
from topicshelf.llm.jaccard_join import drop_near_duplicates
from topicshelf.llm.language_id import drop_rejected, train_language_model
from topicshelf.llm.line_dedup import drop_recurring_lines
from topicshelf.llm.tables import default_ranks, read_table
from topicshelf.scratch import scratch_scope
from topicshelf.session import build_session
from topicshelf.sources.corpus import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts that clearly match none.

    Filtering depends only on the text, so null ids and labels are safe and duplicate rows get the
    same result. Long texts are classified in full, but used for training only if they fit in the
    sample.
    """
    return drop_rejected(docs, train_language_model(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep recurring lines only in the first text containing them, and drop documents left blank.

    ``n_chars`` is updated to match the new text. Identical texts get the same result, even with a
    null id. There is no limit on text or line length.
    """
    return drop_recurring_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group.

    Duplicate rows are reduced to one. Rows with a null id cannot be ranked and are kept. Long
    texts are compared on all of their shingles.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word n-gram with a benchmark item, including rows with a null id.

    A single matching window is enough, regardless of its position or the length of the text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids with byte offsets into the original text.

    The ids are also decoded as a round-trip check: ``decoded_sha256`` equals the digest of the
    original text if encoding was lossless. Texts are never truncated.
    """
    return encode_and_decode(docs, default_ranks())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, write the tokens and clean up scratch tables."""
    parser = ArgumentParser("corpus_pipeline", description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where to store the encoded documents as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    with scratch_scope(spark):
        write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()

"""Ingest stored dumps and files into a clean corpus, quarantining malformed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from topicshelf.operators import cleaning
from topicshelf.operators.selection import union_batches
from topicshelf.plans.project import Project
from topicshelf.scratch import materialize
from topicshelf.sources.atom_dumps import parse_atom_dumps
from topicshelf.sources.corpus import publish, write_table
from topicshelf.sources.json_dumps import parse_json_dumps
from topicshelf.sources.runs import recorded_run

ORIGIN_COLUMNS = ("origin", "origin_id", "position")
IMPORTED_COLUMNS = (
    "id",
    "title",
    "summary",
    "authors",
    "published",
    "primary_category",
)


def quarantine(parsed: DataFrame, key_columns: Sequence[str], path: str) -> DataFrame:
    """Write the ``key_columns`` and ``reason`` of rows with a ``problem``, and return the valid rows.

    The input is materialised so that it is parsed only once.
    """
    materialized = materialize(parsed)
    malformed = materialized.filter(col("problem").isNotNull())
    write_table(malformed.select(*key_columns, col("problem").alias("reason")), path)
    return materialized.filter(col("problem").isNull()).drop("problem")


def import_papers(
    dumps: DataFrame, csv_papers: DataFrame, project: Project
) -> DataFrame:
    """Overwrite the project's corpus with the cleaned papers from all feed dumps and parsed CSV files.

    Deduplication by title prefers dumps over files, then the lowest origin id and position.
    """
    with recorded_run(dumps.sparkSession, project.runs, "import"):
        combined = union_batches(
            [
                _add_origin_columns(
                    parse_atom_dumps(dumps), "dump", "dump_id", "entry_no"
                ),
                _add_origin_columns(
                    parse_json_dumps(dumps), "dump", "dump_id", "entry_no"
                ),
                _add_origin_columns(csv_papers, "file", "file_id", "record_no"),
            ]
        )
        valid_records = quarantine(combined, ORIGIN_COLUMNS, project.quarantine)
        return publish(
            cleaning.clean_corpus(valid_records, ORIGIN_COLUMNS), project.corpus
        )


def audit_cleaning(papers: DataFrame, removed_path: str) -> DataFrame:
    """Write the papers removed by cleaning, with their ``outcome``, and return the cleaning funnel."""
    outcomes = cleaning.cleaning_outcomes(papers)
    write_table(outcomes.filter(col("outcome") != "kept"), removed_path)
    return cleaning.cleaning_funnel(outcomes)


def _add_origin_columns(
    parsed: DataFrame, origin: str, id_column: str, position_column: str
) -> DataFrame:
    columns = (*IMPORTED_COLUMNS, "problem")
    with_origin = parsed.select(lit(origin), id_column, position_column, *columns)
    return with_origin.toDF(*ORIGIN_COLUMNS, *columns)

"""Find project output that is safe to delete. The library itself never deletes output."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import SparkSession

from topicshelf import files
from topicshelf.plans.project import Project
from topicshelf.sources.corpus import list_replaced_tables
from topicshelf.sources.versioned import list_superseded_folders


def find_obsolete_folders(spark: SparkSession, project: Project) -> Iterator[str]:
    """Yield outdated results, replaced tables, and stream table folders superseded by compaction."""
    yield from project.outdated(spark)
    current_results = islice(project.published(spark), 1)
    derived_paths = [
        path
        for results in current_results
        for path in (results.related, results.topic_map)
    ]
    for path in (project.corpus, project.quarantine, *derived_paths):
        yield from list_replaced_tables(spark, path)
    for path in files.glob_descending(spark, files.join(project.streams, "*", "*")):
        yield from list_superseded_folders(spark, path)

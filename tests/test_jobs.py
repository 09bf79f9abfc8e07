"""Tests for the batch jobs and CLI, covering their output and handling of invalid input."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import entry, inject_task_failure, feed, make_paper, papers
from tests.comparison import records, collect_sorted_tuples
from topicshelf.plans.incremental import IncrementalCorpus, RevisionTable
from topicshelf.plans.refresh import refresh_clusters
from topicshelf.sources.corpus import read_papers, write_table

TOPICS = {
    "cs.CV": "image pixel model camera ",
    "math.PR": "random walk probability limit ",
    "cs.DB": "query index data storage ",
}


def make_topic_entries():
    """Build twelve synthetic entries for each of three topics, with one length outlier overall."""
    return [
        entry(
            n,
            summary=text * (5 if n else 8),
            categories=[category],
            primary_category=category,
        )
        for n, (category, text) in enumerate(list(TOPICS.items()) * 12)
    ]


def make_topic_papers(count):
    """Build synthetic papers that cycle through the three topics, with one author per topic."""
    topics = list(zip(TOPICS.items(), ("Ann Archer", "Bob Baker", "Cem Cook"))) * count
    return [
        make_paper(n, summary=text * 5, primary_category=category, authors=author)
        for n, ((category, text), author) in enumerate(topics[:count])
    ]


def read_single_json_record(directory):
    (part_file,) = Path(directory).glob("*.json")
    return json.loads(part_file.read_text())


def test_incremental_load_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    IncrementalCorpus(spark, tmp_path).add_papers(
        papers(spark, [make_paper(1), make_paper(2, summary="short")])
    )
    first_batch_df = feed(
        spark, [entry(1), entry(2), entry(3), entry(3), entry(4, summary=None)]
    )
    second_batch_df = feed(spark, [entry(5, title="<i>Title 4</i>"), entry(6)])
    with pytest.raises(Exception, match="stopped"):
        IncrementalCorpus(spark, tmp_path).add_feed(
            inject_task_failure(first_batch_df, col("fetch_seq") > 3)
        )
    corpus = IncrementalCorpus(spark, tmp_path)
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        corpus.add_feed(batch_df)
    assert collect_sorted_tuples(corpus.read(), "origin", "origin_seq") == [
        ("feed", 3),
        ("feed", 6),
        ("papers", 1),
    ]


def test_revision_upsert_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    existing_ids = ["av2", "av10", "bv1", "c"]
    incoming_ids = ["av9", "bv1", "cv1", "dv2", "dv1"]
    feed_df = feed(
        spark, [entry(n, entry_id=entry_id) for n, entry_id in enumerate(incoming_ids)]
    )
    revisions = RevisionTable(spark, tmp_path)
    revisions.start_from(
        papers(
            spark,
            [
                make_paper(n, id=paper_id, doi="x")
                for n, paper_id in enumerate(existing_ids)
            ],
        )
    )
    with pytest.raises(Exception, match="stopped"):
        revisions.merge_feed(inject_task_failure(feed_df, col("fetch_seq") > 3))
    assert collect_sorted_tuples(revisions.read(), "id") == [
        ("av10",),
        ("bv1",),
        ("c",),
    ]
    for _ in range(2):
        revisions.merge_feed(feed_df)
        assert collect_sorted_tuples(
            revisions.read(), "paper_key", "version", "action", "doi"
        ) == [
            ("a", 10, "kept", "x"),
            ("b", 1, "updated", None),
            ("c", 1, "updated", None),
            ("d", 2, "inserted", None),
        ]

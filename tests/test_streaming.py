"""Tests for streaming jobs with late data, duplicate deliveries and restarts."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests.builders import day, entry, feed
from tests.comparison import collect_sorted_tuples
from topicshelf.functions.geometry import make_centres
from topicshelf.operators.cleaning import clean_corpus
from topicshelf.operators.selection import CollectRequest
from topicshelf.sources.feed import flatten_entries
from topicshelf.streaming.corpus import CleanCorpusJob
from topicshelf.streaming.counts import CategoryCountsJob
from topicshelf.streaming.selection import NewestPerCategoryJob

# With a single hash bucket of weight 1, a paper's feature vector is just its word count.
CENTRES = make_centres([(0, [2.0]), (1, [10.0])], 1)


def make_entry_with_word_count(fetch_seq, word_count):
    return entry(fetch_seq, title=None, summary="word " * word_count)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that starts a new job per batch, replaying the last to simulate a crash."""

    def run(make_job, *batches):
        landing_dir = str(tmp_path / "landing")
        job_dir = tmp_path / "job"
        for rows in batches:
            feed(spark, rows).write.parquet(landing_dir, mode="append")
            make_job(spark, job_dir).catch_up(landing_dir)
        # Delete the commit file to simulate a crash between writing a batch and committing it.
        for commit_file in Path(job_dir, "checkpoint", "commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        job = make_job(spark, job_dir)
        job.catch_up(landing_dir)
        return job.result()

    return run


@pytest.mark.parametrize("stored_files", [1, 3])
def test_stored_feed_is_replayed_in_multiple_batches(spark, tmp_path, stored_files):
    entries_df = feed(spark, [entry(fetch_seq) for fetch_seq in range(9)] * 2)
    entries_df.repartition(stored_files).write.parquet(str(tmp_path / "feed"))
    job = CleanCorpusJob(spark, tmp_path / "job")
    assert collect_sorted_tuples(job.replay(tmp_path / "feed"), "fetch_seq") == [
        (n,) for n in range(9)
    ]
    assert job.winners.next_version() == 3


def test_late_duplicate_with_lower_fetch_seq_replaces_stored_paper(deliver):
    first_batch = [entry(5, title="A"), entry(6, title="B"), entry(7, title="C")]
    late_batch = [
        entry(1, title=" A"),
        entry(2, title="B", summary="short"),
        entry(7, title="C"),
    ]
    corpus_df = deliver(CleanCorpusJob, first_batch, late_batch, [entry(9, title="B")])
    assert collect_sorted_tuples(corpus_df, "fetch_seq", "title") == [
        (1, "A"),
        (7, "C"),
    ]


def test_fetches_and_papers_are_counted_once_across_batches(deliver):
    first_batch = [entry(20), entry(20), entry(40), entry(3, published=None)]
    second_batch = [entry(20), entry(1), entry(90, entry_id="e20", published=day(2))]
    assert collect_sorted_tuples(
        deliver(CategoryCountsJob, first_batch, second_batch)
    ) == [
        (date(2024, 1, 1), "cs.LG", 3, 2, day(90)),
        (date(2024, 2, 1), "cs.LG", 1, 1, day(40)),
    ]


def test_older_entries_are_promoted_when_newer_entries_change_category(deliver):
    def make_job(spark, job_dir):
        return NewestPerCategoryJob(
            spark, job_dir, CollectRequest(["cs.LG", "cs.AI"], 0)
        )

    first_batch = [entry(n) for n in range(10, 40)]
    category_updates = [
        entry(100 + n, entry_id=f"e{n}", categories=["cs.CV"]) for n in range(24, 39)
    ]
    stale_updates = [entry(1, entry_id="e23", categories=["cs.AI"])]
    date_updates = [
        entry(200, entry_id="e39", published=None, categories=["cs.LG", "cs.AI"])
    ]
    selected_df = deliver(
        make_job, first_batch, stale_updates, category_updates + date_updates
    )
    expected = [("cs.AI", 1, "e39")] + [
        ("cs.LG", n + 1, f"e{23 - n}") for n in range(10)
    ]
    assert (
        collect_sorted_tuples(selected_df, "requested_category", "rank", "entry_id")
        == expected
    )


def test_streaming_matches_batch_with_late_and_duplicate_deliveries(
    spark, sample_dir, tmp_path
):
    deliveries_df = spark.read.parquet(f"{sample_dir}/feed_deliveries.parquet")
    delivery_numbers = collect_sorted_tuples(
        deliveries_df.select("delivery_no").distinct()
    )
    batches = [
        deliveries_df.filter(f"delivery_no = {number}")
        for (number,) in delivery_numbers
    ]
    streamed_df = CleanCorpusJob(spark, tmp_path / "job").deliver(batches)
    batch_df = clean_corpus(flatten_entries(deliveries_df, "fetch_seq"), ["fetch_seq"])
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(batch_df)

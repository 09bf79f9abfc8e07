"""Check that model fitting and reports return empty results on empty input instead of failing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from topicshelf.queries import (
    clustering,
    loading,
    profiles,
    reports,
    scoring,
    search,
    streams,
)
from topicshelf.queries.exploring import related_papers, topic_map
from topicshelf.queries.selection import build_corpus_report
from topicshelf.sources.schemas import TABLE_SCHEMAS

EMPTY_TABLES = (
    "papers",
    "feed_entries",
    "archive_papers",
    "feed_dumps",
    "paper_files",
    "embeddings",
)
QUERIES = [
    build_corpus_report,
    related_papers,
    topic_map,
    loading.import_stored_papers,
    loading.write_papers_csv,
    loading.append_to_corpus,
    clustering.kmeans_fit,
    clustering.kmeans_from_start_centres,
    clustering.split_largest_cluster,
    clustering.route_new_papers,
    scoring.misfiled_papers,
    profiles.run_summary,
    profiles.top_words_approx,
    reports.cluster_category_crosstab,
    search.browse_papers,
    search.paginate,
    search.search_with_index,
    streams.stream_assign_clusters,
]


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(
            table[:0] if name in EMPTY_TABLES else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("result", QUERIES, indirect=True)
def test_empty_input_returns_no_rows(result):
    assert len(result) == 0


@pytest.mark.parametrize("result", [scoring.sweep_k], indirect=True)
def test_sweep_k_selects_no_best_k_on_empty_input(result):
    assert result["is_best"].to_pylist() == [False] * 9

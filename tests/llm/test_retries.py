"""Tests that results are deterministic under task retries and repartitioning."""

from functools import partial

import pytest

from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import documents, replace_words, prose
from tests.test_resilience import failing_once
from topicshelf.execution import run_concurrently
from topicshelf.llm.collocations import mine_collocations
from topicshelf.llm.decontamination import find_contamination
from topicshelf.llm.frames import SHUFFLE_CLEANUP_SETTING, store
from topicshelf.llm.jaccard_join import jaccard_join
from topicshelf.llm.line_dedup import drop_recurring_lines
from topicshelf.llm.packing import pack_documents
from topicshelf.llm.secret_scan import scan_secrets
from topicshelf.llm.sharding import assign_shards
from topicshelf.llm.suffix_dedup import remove_repeated_substrings
from topicshelf.llm.tables import default_tokenizer

OPERATORS = {
    "jaccard_join": lambda docs_df: jaccard_join(docs_df).documents,
    "decontamination": lambda docs_df: find_contamination(
        docs_df, docs_df.filter("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    ),
    "suffix_dedup": remove_repeated_substrings,
    "sharding": assign_shards,
    "secret_scan": scan_secrets,
    "line_dedup": drop_recurring_lines,
    "collocations": mine_collocations,
    "packing": lambda docs_df: pack_documents(docs_df, default_tokenizer()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_deterministic_under_retries_and_repartitioning(spark, name):
    # The token is a fake credential.
    texts = [
        f"{replace_words(prose(i % 5, 90), [i], 'e')}\nuse my token=q1w2e{i % 4}"
        for i in range(40)
    ]
    docs_df = documents(spark, enumerate(texts))
    flaky_df = failing_once(docs_df.repartition(3, "text"))
    assert collect_sorted_tuples(
        store(OPERATORS[name](flaky_df))
    ) == collect_sorted_tuples(OPERATORS[name](docs_df))


def test_store_preserves_session_config(spark):
    writes = [partial(store, spark.range(size).repartition(2)) for size in range(6)]
    assert [stored_df.count() for stored_df in run_concurrently(spark, writes)] == list(
        range(6)
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None

"""Test branch-and-bound collocation mining against brute-force n-gram counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, with_clashing_columns
from topicshelf.execution import create_local_df
from topicshelf.llm import collocations, key_filter
from topicshelf.llm.collocations import CollocationSettings, mine_collocations
from topicshelf.llm.key_filter import KeyFilter


def extract_ngrams(words, sizes):
    return [words[i : i + size] for size in sizes for i in range(len(words) - size + 1)]


def brute_force_collocations(rows, settings):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(words, (1, 2, 3))
            )
    for lang, counts in sorted(counts_by_lang.items()):
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= settings.min_count
        }
        subsumed = {
            subphrase
            for words in candidates
            for subphrase in extract_ngrams(words, range(2, len(words)))
            if 100 * counts[words] >= settings.absorbed_percent * counts[subphrase]
        }
        scored = []
        for words in candidates - subsumed:
            count, splits = counts[words], [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (10**6 * count * count // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -count, b" ".join(words), split_counts))
        for rank, (score, count, phrase, split_counts) in enumerate(
            sorted(scored)[: settings.top], 1
        ):
            yield lang, rank, phrase.decode(), -count, *split_counts, total_words, -score


def generate_phrase_corpus(seed, num_docs):
    rng = random.Random(seed)
    words = prose(seed, 150).split()
    terms = words[:40] + [
        " ".join(rng.sample(words, rng.randint(2, 4))) for _ in range(60)
    ]
    weights = [1 / (rank + 3) for rank in range(len(terms))]
    for doc_id in range(num_docs):
        sampled_terms = rng.choices(terms, weights, k=60)
        text = "".join(term + rng.choice("    \t,") for term in sampled_terms)
        yield doc_id, text, rng.choice(["en", "en", "en", "de", None])


@pytest.mark.parametrize("filter_cells", [1, key_filter.MAX_CELLS])
def test_multi_pass_search_prunes_frontier(spark, monkeypatch, filter_cells):
    filter_sizes = []
    original_phrase_filter = collocations.phrase_filter

    def phrase_filter_spy(phrases, length):
        filter_sizes.append(phrases.count())
        return original_phrase_filter(phrases, length)

    monkeypatch.setattr(collocations, "phrase_filter", phrase_filter_spy)
    monkeypatch.setattr(key_filter, "MAX_CELLS", filter_cells)
    rows = list(generate_phrase_corpus(1, 300))
    settings = CollocationSettings(20, 3, growth=2)
    result_df = mine_collocations(documents(spark, rows), settings)
    assert collect_sorted_tuples(result_df) == list(
        brute_force_collocations(rows, settings)
    )
    _, num_frequent_bigrams, *pass_sizes = filter_sizes
    assert len(pass_sizes) > 1 and sum(pass_sizes) < num_frequent_bigrams / 4


def test_phrase_with_bound_equal_to_top_k_cutoff_can_win_tiebreak(spark):
    low_bound_texts = ["a b"] * 8 + ["a"] * 8
    high_bound_texts = [
        text for i in range(5) for text in [f"x{i} y{i}"] * 2 + [f"y{i}"] * 2
    ]
    rows = [(1, ". ".join(low_bound_texts + high_bound_texts), "en")]
    result_df = mine_collocations(
        documents(spark, rows), CollocationSettings(1, 2, growth=2)
    )
    assert collect_sorted_tuples(result_df) == [("en", 1, "a b", 8, 16, 8, 54, 500_000)]


def test_edge_cases_match_brute_force(spark):
    texts = [None, "", " .,\n", "one", "Ha ha HA ha ha", "É é\xa0x \0 y"]
    texts += ["😀 z.\uffff z", "p q\vr s"]
    rows = [
        (1, text, lang) for text in texts for lang in (None, "und", "", "", "one two")
    ]
    rows += [(None, "b c d. b c. c d e", "cuts")] * 2 + [(2, "alone", "no phrases")]
    rows += [(3, f"{prose(1, 300_000)} far end. far end", "long")]
    settings = CollocationSettings(min_count=2)
    expected = list(brute_force_collocations(rows, settings))
    assert {lang for lang, *_ in expected} == {"und", "", "one two", "cuts", "long"}
    result_df = mine_collocations(
        with_clashing_columns(documents(spark, rows)), settings
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert records(mine_collocations(documents(spark, rows))) == []


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15 + 1, 10**15),
        (3 * 10**14, 9 * 10**14, 10**15),
        (7, 2**62, 2**62),
    ]
    counts_df = create_local_df(
        spark, (dict(zip("alr", row)) for row in counts), "a long, l long, r long"
    )
    scores_df = counts_df.select(collocations._score("a", "l", "r"))
    assert collect_sorted_tuples(scores_df) == [(0,), (100_000,), (999_999,)]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 5000))
    membership_filter = KeyFilter(
        create_local_df(spark, ({"key": key} for key in members), "key long")
    )
    assert membership_filter.may_hold(members.view(np.uint64)).all()
    assert membership_filter.may_hold(non_members.view(np.uint64)).mean() < 0.02

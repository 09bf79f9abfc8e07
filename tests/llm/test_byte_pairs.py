"""Test that byte-pair encoding matches tiktoken and decoding restores the original bytes."""

import hashlib
import random
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import documents, prose, stored_rows, with_clashing_columns
from topicshelf.errors import InvalidRequestError
from topicshelf.execution import create_local_df
from topicshelf.llm import pair_merging, queries
from topicshelf.llm.arrays import to_binary_array, get_bytes_and_offsets
from topicshelf.llm.byte_pairs import decode_documents, encode_documents
from topicshelf.llm.pretokenize import Splitter
from topicshelf.llm.tables import default_ranks

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_corpus_matches_tiktoken(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
    assert collect_sorted_tuples(
        queries.encoded_and_decoded(spark, sample_dir)
    ) == sorted(expected)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slre1. \n", repeat=length)
    ]
    data, offsets = get_bytes_and_offsets(pa.array(texts))
    pieces = to_binary_array(data, Splitter.build().piece_offsets(data, offsets))
    expected = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pieces.to_pylist() == expected


def test_edge_cases_and_unicode_match_tiktoken_and_round_trip(
    spark, monkeypatch, ranks, library
):
    monkeypatch.setattr(pair_merging, "CACHED_PIECES", 100)
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    random.Random(0).shuffle(characters)
    texts = [None, "", " ", "<|endoftext|>", "I'LL we'll\x1c\x85　 \xa0x  \r\n", "\0"]
    texts += ["".join(characters), "a" * 5001, "=" * 47, prose(1, 900).replace(" ", "")]
    texts += [prose(2, 200_000), prose(2, 50)]
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, enumerate(texts))), ranks
    )
    for (_, num_tokens, ids, offsets), text in zip(
        collect_sorted_tuples(encoded_df), texts, strict=True
    ):
        assert ids == library.encode_ordinary(text or "") and num_tokens == len(ids)
        assert (
            offsets == [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1]
        )
    decoded = collect_sorted_tuples(
        decode_documents(encoded_df, ranks), "doc_id", "decoded"
    )
    assert decoded == [(i, (text or "").encode()) for i, text in enumerate(texts)]


def test_preserves_null_ids_and_duplicate_rows(spark, ranks):
    encoded_df = encode_documents(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")]), ranks
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "token_ids") == [
        (i, [ranks[b"a"]]) for i in (None, 1, 1)
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [ranks[b"a"]], [ranks[b"a"], -1], [10**6], [None]]
    rows = ({"doc_id": i, "token_ids": ids} for i, ids in enumerate(token_id_lists))
    decoded_df = decode_documents(
        create_local_df(spark, rows, "doc_id long, token_ids array<int>"), ranks
    )
    assert [
        row[1] for row in collect_sorted_tuples(decoded_df, "doc_id", "decoded")
    ] == [b"", b"a", None, None, None]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        records(decode_documents(encode_documents(documents(spark, []), ranks), ranks))
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InvalidRequestError):
        pair_merging.read_ranks(tmp_path / "ranks")

"""Byte-level BPE encoding and decoding of documents.

Both run in a single pass without a shuffle. The vocabulary is sent to every task, and its size is
validated by ``read_ranks``. There are no special tokens: their strings are encoded as plain text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, sha2

from topicshelf.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_chunks,
    to_list_array,
    counts_to_offsets,
    iter_chunk_ranges,
    release_memory,
)
from topicshelf.llm.frames import limit_arrow_batch_size
from topicshelf.llm.pair_merging import PairMerger
from topicshelf.llm.pretokenize import Splitter

ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, token_ids array<int>, token_offsets array<int>"
)
DECODED_SCHEMA = "doc_id long, token_ids array<int>, decoded binary"
TOKENS_PER_BATCH = 2**19


def encode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``token_offsets``.

    The byte offsets map any token span back to its position in the document. Null or empty text
    yields no tokens, and invalid UTF-8 is first replaced by U+FFFD. Rows are independent, so null
    ids and duplicate rows pass through, and empty input gives empty output. Long texts and words
    are never truncated. When merges tie in rank, the leftmost is applied first.
    """
    return _sanitize_texts(docs).mapInArrow(_build_encoder(ranks), ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    ids = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return limit_arrow_batch_size(ids).mapInArrow(
        partial(_decode_batches, tokens=_tokens_by_id(ranks)), DECODED_SCHEMA
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return the ``encode_documents`` output plus ``decoded_sha256``, a hash of the decoded bytes.

    Encoding and decoding share one Python worker, which uses less memory than separate workers.
    """
    encode = _build_encoder(ranks)
    tokens = _tokens_by_id(ranks)
    round_tripped = _sanitize_texts(docs).mapInArrow(
        lambda batches: _decode_batches(encode(batches), tokens),
        f"{ENCODED_SCHEMA}, decoded binary",
    )
    return round_tripped.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded"
    )


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )


def _build_encoder(
    ranks: Mapping[bytes, int],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    lengths = pc.binary_length(_tokens_by_id(ranks)).fill_null(0).to_numpy()
    return partial(
        _encode_batches,
        splitter=Splitter.build(),
        merger=PairMerger(ranks),
        lengths=lengths,
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id. Unused ids and a trailing sentinel entry are null."""
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 2)], pa.binary()
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    splitter: Splitter,
    merger: PairMerger,
    lengths: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    release_memory()
    for chunk in iter_chunks(batches):
        data, text_offsets = get_bytes_and_offsets(chunk["text"])
        piece_offsets = splitter.piece_offsets(data, text_offsets)
        ids, id_offsets = merger.encode(to_binary_array(data, piece_offsets))
        counts = np.diff(id_offsets[piece_offsets.searchsorted(text_offsets)])
        token_offsets = counts_to_offsets(lengths[ids])[:-1] - np.repeat(
            text_offsets[:-1], counts
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": counts,
                "token_ids": to_list_array(ids, counts),
                "token_offsets": to_list_array(token_offsets.astype(np.int32), counts),
            }
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    unknown_id = len(tokens) - 1
    for batch in batches:
        counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        for start, end in iter_chunk_ranges(counts, TOKENS_PER_BATCH):
            chunk = batch.slice(start, end - start)
            ids = chunk["token_ids"].flatten().fill_null(unknown_id).to_numpy()
            token_bytes = tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            decoded = pc.binary_join(to_list_array(token_bytes, counts[start:end]), b"")
            yield chunk.append_column("decoded", decoded)

"""Pack documents into training sequences using the binary decomposition of their length.

Each document is split into as many maximum-length sequences as it can fill, plus one sequence per
set bit of the remainder (Pouransari et al., "Dataset Decomposition", 2024). Sequences of the same
length form a bucket, which is divided into batches with a fixed token count. No tokens are padded
or dropped, and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

from topicshelf.errors import InvalidRequestError, TooLargeError
from topicshelf.execution import broadcast_if_small
from topicshelf.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_chunks,
    counts_to_offsets,
)
from topicshelf.llm.frames import BATCH_BYTES, DOCUMENT_KEY, select_keyed_texts, store
from topicshelf.llm.word_tokens import ID_TYPE, TextEncoder
from topicshelf.sources.corpus import write_table

MAX_TOKENIZER_CHARS = 64 * 2**20

# ``serial`` is the zero-based index of a piece among those of the same length in its partition.
PIECES_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, serial long, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Maximum sequence length (a power of two), end-of-document token id and tokens per batch."""

    max_length: int = 4096
    end_id: int = 2
    batch_tokens: int = 2**19

    def __post_init__(self) -> None:
        if self.max_length < 1 or self.max_length.bit_count() != 1:
            raise InvalidRequestError("max_length must be a power of two")
        if self.batch_tokens < 1 or self.batch_tokens % self.max_length:
            raise InvalidRequestError("batch_tokens must be a multiple of max_length")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents and return one row per sequence, a contiguous piece of one document.

    The columns are ``doc_id``, ``doc_tokens``, the piece's ``start`` and ``length`` in tokens, its
    ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``batch``. Sequence ids are
    consecutive, ordered by descending length, then document id and start, regardless of input
    partitioning. ``batch`` is numbered per bucket, and only a bucket's last batch may be partial.

    A null or empty text produces only the end token, long texts are never truncated, and invalid
    UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a null id are packed normally.
    Empty input produces no sequences.
    """
    if len(tokenizer_json) > MAX_TOKENIZER_CHARS:
        raise TooLargeError(
            f"every task gets the tokenizer; {MAX_TOKENIZER_CHARS} characters fit"
        )
    # A broadcast ships no code, but lives as long as the worker, which caches its encoder in it.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": tokenizer_json}
    )
    # Range partition bounds are sampled, so materialize the pieces before two steps reuse them.
    pieces = store(
        select_keyed_texts(docs)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(
            partial(_tokenize_and_split, shared=tokenizer_broadcast, settings=settings),
            PIECES_SCHEMA,
        )
        .withColumn("part", spark_partition_id())
    )
    return pieces.join(
        broadcast_if_small(_compute_partition_offsets(pieces)), ["part", "length"]
    ).selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        "in_longer_buckets + in_earlier_parts + serial AS sequence_id",
        f"(in_earlier_parts + serial) * length DIV {settings.batch_tokens} AS batch",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of ``pack_documents``, partitioned by ``length``."""
    write_table(sequences, path, partition_by="length")


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length, by descending length within a document."""
    powers = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // powers
    piece_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(powers, len(doc_lengths)), piece_counts.ravel()
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    encoder = shared.value.setdefault("encoder", TextEncoder(shared.value["json"]))
    end_token = np.array(settings.end_id, ID_TYPE).tobytes()
    counts_by_length: dict[int, int] = {}
    for chunk in iter_chunks(batches, chunk_bytes=BATCH_BYTES):
        encoded = encoder.encode(chunk["text"])
        id_bytes, byte_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(encoded, end_token, b"")
        )
        doc_offsets = byte_offsets // ID_TYPE.itemsize
        doc_lengths = np.diff(doc_offsets)
        doc_indices, lengths = decompose(doc_lengths, settings.max_length)
        piece_offsets = counts_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "doc_tokens": doc_lengths[doc_indices],
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "serial": _assign_serial_numbers(counts_by_length, lengths),
                "ids": to_binary_array(id_bytes, piece_offsets * ID_TYPE.itemsize),
            }
        )


def _assign_serial_numbers(
    counts_by_length: dict[int, int], lengths: np.ndarray
) -> np.ndarray:
    """Number pieces per length, continuing from ``counts_by_length`` and updating it in place."""
    serials = np.empty_like(lengths)
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        start = counts_by_length.get(length, 0)
        serials[lengths == length] = np.arange(start, start + count)
        counts_by_length[length] = start + count
    return serials


def _compute_partition_offsets(pieces: DataFrame) -> DataFrame:
    """Count the pieces preceding each partition and length, without shuffling the token ids."""
    bucket_window = Window.partitionBy("length").orderBy("part")
    longer_buckets_window = Window.orderBy(desc("length")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    counts = pieces.groupBy("part", "length").count()
    return store(
        counts.select(
            "part",
            "length",
            (F.sum("count").over(bucket_window) - col("count")).alias(
                "in_earlier_parts"
            ),
            coalesce(F.sum("count").over(longer_buckets_window), lit(0)).alias(
                "in_longer_buckets"
            ),
        )
    )

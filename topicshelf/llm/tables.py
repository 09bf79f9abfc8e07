"""Schemas and loaders for the input tables and vocabularies used in text preprocessing."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topicshelf import files
from topicshelf.errors import InvalidRequestError
from topicshelf.llm.pair_merging import read_ranks

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return read_ranks(_vocabulary_path(VOCABULARY_FILE, tokenizer_dir))


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Read the word-level tokenizer JSON from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return _vocabulary_path(TOKENIZER_FILE, tokenizer_dir).read_text("utf-8")


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidRequestError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)

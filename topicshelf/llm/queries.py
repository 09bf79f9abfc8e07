"""Queries that run each operator on a full table, with checksums for comparing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from topicshelf.llm.byte_pairs import decode_documents, encode_documents
from topicshelf.llm.collocations import mine_collocations
from topicshelf.llm.decontamination import find_contamination
from topicshelf.llm.html_extraction import extract_main_text
from topicshelf.llm.jaccard_join import jaccard_join
from topicshelf.llm.language_id import identify_languages, train_language_model
from topicshelf.llm.line_dedup import remove_recurring_lines
from topicshelf.llm.packing import pack_documents
from topicshelf.llm.secret_scan import BASE_DETECTORS, scan_secrets
from topicshelf.llm.sharding import assign_shards
from topicshelf.llm.suffix_dedup import remove_repeated_substrings
from topicshelf.llm.tables import default_ranks, default_tokenizer, read_table
from topicshelf.llm.whitening import fit_whitening, whiten


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 75%.
    """
    return jaccard_join(read_table(spark, data_dir, "documents")).documents.drop(
        "text_hash"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        _array_size(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text.

    Substrings of at least 50 bytes are removed if they occur in an earlier document.
    """
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one.

    The shard key is the text, so identical texts are co-located if they fit in one shard. ``size``
    includes a separator byte. ``grown_shard`` is null because, with bounded loads, a key's shard
    also depends on the other keys.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), key="text").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and verdict, using ``source`` as the owner."""
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_findings("kind", kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        _array_size(filter_findings("verdict", "live")).alias("n_live"),
        _array_size(filter_findings("verdict", "example")).alias("n_example"),
        array_join("findings.verdict", ",").alias("verdicts"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in ten or more distinct texts from each document."""
    return remove_recurring_lines(
        read_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        "text",
        length("text").cast("long").alias("n_chars"),
        _array_size("dropped_lines").alias("n_dropped"),
        "dropped_lines",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def encoded_and_decoded(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = default_ranks(tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return decode_documents(encoded, ranks).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each valid embedding's whitened coordinate on each of the top ``components``.

    ``n`` is the number of distinct vectors used to fit the model. ``deviation`` is null if it
    overflows a signed 64-bit integer.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components)
    coordinates = posexplode("whitened").alias("index", "whitened")
    return (
        whiten(embeddings, model)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (col("index") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            col("deviation").try_cast("long"),
            "whitened",
            get(lit(model.explained).cast("array<double>"), "index").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 highest-scoring bigram and trigram collocations per language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split each document into unpadded sequences of up to 4096 tokens, each with a checksum.

    Each sequence contains a single chunk, so ``offset`` is always 0.
    """
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, default_tokenizer(tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )

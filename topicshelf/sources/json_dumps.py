"""Parse feed dumps stored in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    md5,
    posexplode,
    schema_of_variant,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from topicshelf.functions.times import parse_instant
from topicshelf.sources.feed import flatten_entries

# Timestamps are read as strings so that an invalid value nulls only that field. The id is read as
# a variant because a string column would also accept a number or an object.
ENTRY_SCHEMA = """
    entry_id variant, title string, summary string, authors array<struct<name:string>>,
    published string, updated string, categories array<string>, primary_category string,
    pdf_url string, doi string
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_dumps(dumps: DataFrame) -> DataFrame:
    """Parse each non-blank line of the ``jsonl`` dumps into a flat paper record.

    ``entry_no`` is the line number, offset by ``lines_before`` when a dump is split into chunks.
    ``problem`` holds the error code for an invalid line and is null otherwise.
    """
    line_offset = col("lines_before") if "lines_before" in dumps.columns else lit(0)
    indexed_lines = posexplode(split("body", "\n")).alias("index", "line")
    lines = (
        dumps.filter(col("dump_format") == "jsonl")
        .select("dump_id", line_offset.alias("before"), indexed_lines)
        .filter(col("line").rlike(r"\S"))
    )
    # ``from_json`` ignores content after the first value. To detect it, wrap the line in an array
    # ending in a sentinel. The sentinel is the line's own hash, so the input cannot forge it.
    sentinel = md5("line")
    wrapped = concat(lit("["), "line", lit(',{"title":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped, ArrayType(StructType.fromDDL(ENTRY_SCHEMA)), _STRICT_JSON
    )
    entries = lines.withColumn("parsed", parsed).select(
        "dump_id",
        (col("before") + col("index") + 1).alias("entry_no"),
        get("parsed", 1)["title"].eqNullSafe(sentinel).alias("is_object"),
        inline_outer(F.slice("parsed", 1, 1)),
    )
    entry_id = when(
        schema_of_variant("entry_id") == "STRING", col("entry_id").cast("string")
    )
    is_missing_id = coalesce(entry_id, lit("")) == ""
    error_code = when(~col("is_object"), "not_a_json_object").when(
        is_missing_id, "missing_id"
    )
    validated = entries.withColumns(
        {
            "entry_id": entry_id,
            "published": parse_instant(col("published"), separators="T"),
            "updated": parse_instant(col("updated"), separators="T"),
            "problem": error_code,
        }
    )
    return flatten_entries(validated, "dump_id", "entry_no", "problem")

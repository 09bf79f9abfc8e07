"""Parse stored Atom XML feed responses inside the JVM.

Spark's ``from_xml`` accepts any root element and ignores trailing text, so it would parse an error
page as an empty feed. Each body is therefore parsed inside a wrapper element, and is valid only if
the wrapper contains one ``feed`` and nothing else. Element names are first prefixed with ``el_``,
which prevents the body from closing the wrapper and distinguishes inline markup from escaped angle
brackets. Underscores in the body are padded during parsing so text cannot collide with the prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    from_xml,
    get,
    inline_outer,
    is_valid_utf8,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from topicshelf.functions.display import join_with_commas
from topicshelf.functions.text import empty_to_null
from topicshelf.functions.times import parse_instant
from topicshelf.sources.schemas import PAPER_COLUMNS

_UNDERSCORE = "_|&#0*95;|&#x0*5[fF];"
_PADDING = "x_"
_PRIMARY_CATEGORY = f"el_primary{_PADDING}_category"

# Any element may repeat, so all are read as arrays. ``xs_any`` captures unknown elements.
WRAPPER_SCHEMA = f"""
    el_feed array<struct<el_entry: array<struct<
        el_id: array<string>, el_title: array<string>, el_summary: array<string>,
        el_published: array<string>, el_updated: array<string>, el_doi: array<string>,
        el_author: array<struct<el_name: array<string>>>,
        el_category: array<struct<_term: string>>,
        {_PRIMARY_CATEGORY}: array<struct<_term: string>>,
        el_link: array<struct<_title: string, _href: string>>>>>>,
    xs_any array<string>, _VALUE array<string>, _corrupt_record string
"""
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_XML_WHITE_SPACE = " \t\r\n"

_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_DOCUMENT_TYPE = rf"(?:\s++|{_COMMENT_OR_PI})*+<!DOCTYPE\s[^\[>]*+(?:\[.*?\]\s*+)?>"
# The prolog is only valid at the start of a document, so it cannot appear inside the wrapper.
_PROLOG = rf"(?s)\A\x{{FEFF}}?(?:<\?xml\s+version[^<>?]*+\?>)?(?:{_DOCUMENT_TYPE})?+"
# Matches a self-contained entity declaration. Nested and external entities are never resolved.
_ENTITY = r"""<!ENTITY\s+(\S+)\s+(["'])((?:(?!\2)[^&]|&(?:#|amp;|lt;|gt;))*+)\2\s*>"""
# Escaped whitespace outside the root element is an error that the wrapper would hide.
_ESCAPE_OUTSIDE_ROOT = (
    rf"{_PROLOG}(?:\s++|{_COMMENT_OR_PI})*+(?:&|<!\[)|(?:;|\]\]>)\s*+\z"
)
_UP_TO_NEXT_TAG_NAME = rf"(?s)\G(?:[^<]++|<!\[CDATA\[.*?\]\]>|{_COMMENT_OR_PI})*+</?+(?:[\w.-]++:)?+(?=[\p{{L}}_])"


def parse_atom_dumps(dumps: DataFrame) -> DataFrame:
    """Parse ``atom`` dumps into one flat paper record per entry, with a 1-based ``entry_no``.

    ``problem`` holds the error code for an invalid entry and is null otherwise. An invalid body
    produces a single row with ``problem`` set and a null ``entry_no``.
    """
    wrapper = from_xml(_wrap_xml_body(col("body")), WRAPPER_SCHEMA, _XML_OPTIONS)
    entry_array = when(col("problem").isNull(), get("el_feed", 0)["el_entry"])
    entries = (
        dumps.filter(col("dump_format") == "atom")
        .select("dump_id", "body", inline_outer(array(wrapper)))
        .withColumn("problem", _detect_parse_error())
        .select(
            "dump_id", "problem", posexplode_outer(entry_array).alias("index", "entry")
        )
        .filter(col("index").isNotNull() | col("problem").isNotNull())
    )
    fields = _extract_paper_fields(col("entry"))
    return entries.select(
        "dump_id",
        (col("index") + 1).alias("entry_no"),
        coalesce("problem", when(fields["id"].isNull(), "missing_id")).alias("problem"),
        *(fields[name].alias(name) for name in PAPER_COLUMNS),
    )


def _wrap_xml_body(body: Column) -> Column:
    def resolve_entity(text: Column, entity: Column) -> Column:
        name, value = (regexp_extract(entity, _ENTITY, group) for group in (1, 3))
        return replace(text, format_string("&%s;", name), value)

    entities = regexp_extract_all(regexp_extract(body, _PROLOG, 0), lit(_ENTITY), 0)
    content = aggregate(entities, regexp_replace(body, _PROLOG, ""), resolve_entity)
    padded = regexp_replace(content, _UNDERSCORE, f"{_PADDING}$0")
    prefixed = regexp_replace(padded, _UP_TO_NEXT_TAG_NAME, "$0el_")
    return concat(lit("<wrapper>"), prefixed, lit("</wrapper>"))


def _detect_parse_error() -> Column:
    feed_count, other_count = (
        coalesce(array_size(name), lit(0)) for name in ("el_feed", "xs_any")
    )
    is_well_formed = (
        col("_corrupt_record").isNull()
        & col("_VALUE").isNull()
        & (feed_count + other_count == 1)
    )
    has_invalid_text = ~is_valid_utf8("body") | col("body").rlike(_ESCAPE_OUTSIDE_ROOT)
    return (
        when(coalesce("body", lit("")) == "", "empty_body")
        .when(~is_well_formed | has_invalid_text, "malformed_xml")
        .when(feed_count == 0, "not_a_feed")
    )


def _extract_paper_fields(entry: Column) -> dict[str, Column]:
    authors = transform(
        entry["el_author"], lambda author: _extract_first_text(author["el_name"])
    )
    categories = transform(entry["el_category"]["_term"], _strip_padding)
    pdf_links = F.filter(
        entry["el_link"], lambda link: _strip_padding(link["_title"]) == "pdf"
    )
    return {
        **{
            name: _extract_first_text(entry[f"el_{name}"])
            for name in ("id", "title", "summary", "doi")
        },
        "published": parse_instant(
            _extract_first_text(entry["el_published"]), separators="T"
        ),
        "updated": parse_instant(
            _extract_first_text(entry["el_updated"]), separators="T"
        ),
        "authors": empty_to_null(join_with_commas(authors)),
        "categories": empty_to_null(join_with_commas(categories)),
        "primary_category": _strip_padding(get(entry[_PRIMARY_CATEGORY], 0)["_term"]),
        "pdf_url": _strip_padding(get(pdf_links, 0)["_href"]),
    }


def _extract_first_text(elements: Column) -> Column:
    return _strip_padding(
        regexp_replace(get(elements, 0), r"</?(?:[^\s<>]*[:}])?el_[^>]*>", "")
    )


def _strip_padding(text: Column) -> Column:
    return empty_to_null(btrim(replace(text, lit(_PADDING)), lit(_XML_WHITE_SPACE)))

"""Tests for parsing CSV files and feed dumps. All input is synthetic, including malformed text."""

import csv
import io
import json
import random

import pytest
from hypothesis import strategies as st
from tests.builders import day, table
from tests.comparison import records, collect_sorted_tuples
from topicshelf.plans.ingest import quarantine
from topicshelf.sources.atom_dumps import parse_atom_dumps
from topicshelf.sources.corpus import read_papers
from topicshelf.sources.json_dumps import parse_json_dumps

CSV_FIELD_STRATEGY = st.text(',"\\\r\n a𝔽\ufeff', max_size=6)


def make_csv_files_df(spark, contents):
    return table(spark, "file_id long, content string", enumerate(contents))


def make_dumps_df(spark, dump_format, bodies):
    rows = [(dump_id, dump_format, body) for dump_id, body in enumerate(bodies)]
    return table(spark, "dump_id long, dump_format string, body string", rows)


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    return session


def test_reads_single_csv_file_with_fields_longer_than_split_size(spark, tmp_path):
    rows = [(seq, 'said "a,\n\n' * (seq % 40 + 1), day(seq)) for seq in range(100)]
    with open(tmp_path / "papers.csv", "w", newline="") as file:
        csv.writer(file).writerows([("seq", "summary", "published"), *rows])
    assert (
        collect_sorted_tuples(
            read_papers(session_with_split_size(spark, 200), tmp_path / "papers.csv")
        )
        == rows
    )


def test_atom_values_are_decoded_and_trimmed(spark):
    body = """<?xml version="1.0" encoding="ISO-8859-1"?>
        <a:feed xmlns:a="urn:a" xmlns="urn:b"><id>the feed</id>
          <entry><id> </id></entry>
          <a:entry>
            <id>\n one\t</id><title type="html">é &amp; <![CDATA[<i>]]>\u2003 </title><doi/>
            <author><name>Ann</name></author><author/><author><name> Ann </name></author>
            <source><title>Not the title</title></source>
            <published>2024-01-01T02:00:00+02:00</published><updated>soon</updated>
            <category term="x"/><category/><category term=" x "/><a:primary_category term="y"/>
            <link href="page"/><link title="pdf" href="first"/><link title="pdf" href="second"/>
          </a:entry>
        </a:feed>"""
    assert collect_sorted_tuples(
        parse_atom_dumps(make_dumps_df(spark, "atom", [body]))
    ) == [
        (0, 1, "missing_id", *[None] * 10),
        (
            0,
            2,
            None,
            "one",
            "é & <i>\u2003",
            None,
            "Ann, Ann",
            day(0),
            None,
            "x, x",
            "y",
            "first",
            None,
        ),
    ]


def test_invalid_atom_body_yields_single_error_row(spark):
    entry = "<entry><id>1</id></entry>"
    external_entity = (
        '<!DOCTYPE feed [<!ENTITY x SYSTEM "file:///absent">]><feed>&x;</feed>'
    )
    bodies = [
        None,
        f"<feed>{entry}<entry>",
        f"<feed>{entry}</feed>tail",
        f"<html>{entry}</html>",
    ]
    parsed_df = parse_atom_dumps(
        make_dumps_df(spark, "atom", [*bodies, external_entity, "<feed/>"])
    )
    problems = [
        "empty_body",
        "malformed_xml",
        "malformed_xml",
        "not_a_feed",
        "malformed_xml",
    ]
    assert collect_sorted_tuples(parsed_df, "dump_id", "problem") == list(
        enumerate(problems)
    )


def test_malformed_json_line_does_not_affect_other_lines(spark):
    valid_record = {
        "entry_id": "a",
        "title": " x\u2028y ",
        "authors": [{"name": "Ann"}, None, {}],
        "categories": [],
        "published": "2023-12-31T19:00:00-05:00",
        "updated": "unknown",
        "extra": {"entry_id": "z"},
    }
    lines = [
        json.dumps(valid_record, ensure_ascii=False) + "\r",
        " \r",
        '{"entry_id": "b", "title": "cut',
        '{"entry_id": "c"}{"entry_id": "d"}',
        "{'entry_id': 'e'}",
        '[{"entry_id": "f"}]',
        '{"entry_id": ""}',
        '{"entry_id": 7}',
        '{"entry_id": "g"}',
    ]
    parsed_df = parse_json_dumps(
        make_dumps_df(spark, "jsonl", ["\n".join(lines), None])
    )
    assert collect_sorted_tuples(
        parsed_df.filter("problem IS NULL").drop("dump_id", "problem")
    ) == [
        (1, "a", " x\u2028y ", None, "Ann", day(0), None, "", None, None, None),
        (9, "g", *[None] * 9),
    ]
    problems = ["not_a_json_object"] * 4 + ["missing_id"] * 2
    invalid_df = parsed_df.filter("problem IS NOT NULL")
    assert collect_sorted_tuples(invalid_df, "entry_no", "problem") == list(
        enumerate(problems, start=3)
    )


def test_quarantines_json_lines_with_trailing_content_or_non_finite_numbers(
    spark, tmp_path
):
    lines = [
        '{"entry_id":"a"},{"entry_id":"b"}]',
        '{"entry_id":"c"},null]',
        '{"entry_id":"d"}]',
        '{"entry_id":"e","x":NaN}',
        '{"entry_id":"f","x":-Infinity}',
    ]
    parsed_df = parse_json_dumps(make_dumps_df(spark, "jsonl", ["\n".join(lines)]))
    assert (
        collect_sorted_tuples(quarantine(parsed_df, ["entry_no"], tmp_path / "bad"))
        == []
    )
    quarantined_rows = collect_sorted_tuples(spark.read.parquet(str(tmp_path / "bad")))
    assert quarantined_rows == [
        (entry_no, "not_a_json_object") for entry_no in range(1, 6)
    ]


def test_timestamps_accept_iso_basic_and_extended_formats_and_decimal_comma(spark):
    seconds_after_midnight = {
        "20240101T000014Z": 14,
        "20240101T0131+0130": 60,
        "2024-01-01T00:00:14,5Z": 14.5,
        "20231231T230000.25-01": 0.25,
        "2024-01-01T00:01Z": 60,
        "20240230T000000Z": None,
        "2024-01-01T000014Z": None,
        "20240101T000014": None,
    }
    lines = [
        json.dumps({"entry_id": "a", "published": text})
        for text in seconds_after_midnight
    ]
    parsed_df = parse_json_dumps(make_dumps_df(spark, "jsonl", ["\n".join(lines)]))
    timestamps = [
        ts for _, ts in collect_sorted_tuples(parsed_df, "entry_no", "published")
    ]
    actual = [ts and (ts - day(0)).total_seconds() for ts in timestamps]
    assert actual == list(seconds_after_midnight.values())


def test_markup_prologs_and_entities_follow_xml_spec(spark):
    def make_feed(title, prolog="", epilog=""):
        return f"{prolog}<feed><entry><id>1</id><title>{title}</title></entry></feed>{epilog}"

    expected = {
        make_feed(
            'a <x:i xmlns:x="u" k="v">b</x:i><br/> &lt;i> <![CDATA[<b>]]>'
        ): "a b <i> <b>",
        make_feed(
            "a<!-- <b> --> <?p <i?>b", '\ufeff<?xml version="1.0"?><!---->', "\n<!---->"
        ): "a b",
        make_feed("&co;", '<!DOCTYPE feed [<!ENTITY co "R&amp;D">]>'): "R&D",
        make_feed("a &lt;el_x&gt; b"): "a <el_x> b",
        make_feed("&lt;el&#95;x> <![CDATA[</el_y> &#x5F;]]> x_<el_z>_</el_z>"): (
            "<el_x> </el_y> &#x5F; x__"
        ),
        make_feed("&undeclared;"): None,
        make_feed("<i>unclosed"): None,
        make_feed("late", ' <?xml version="1.0"?>'): None,
        make_feed("escaped space", "&#32;"): None,
        make_feed("two roots", epilog="<feed/>"): None,
        make_feed("escapes", epilog="</wrapper>"): None,
    }
    parsed_df = parse_atom_dumps(make_dumps_df(spark, "atom", list(expected)))
    assert collect_sorted_tuples(parsed_df, "dump_id", "title") == list(
        enumerate(expected.values())
    )
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()

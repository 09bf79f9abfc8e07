"""Tests for template-based article extraction, with and without semantic markup."""

import html
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import prose, stored_rows, with_clashing_columns
from tests.llm.sites import (
    PAGE_WRAPPERS,
    PAGE_LAYOUTS,
    ARTICLE_STRUCTURES,
    generate_site_pages,
    make_structured_page,
)
from topicshelf.execution import create_local_df
from topicshelf.llm import queries
from topicshelf.llm.html_extraction import extract_main_text
from topicshelf.llm.page_markup import Page
from topicshelf.llm.page_templates import TemplateSettings, infer_templates
from topicshelf.llm.tables import SCHEMAS


def pages(spark, rows):
    row_dicts = (dict(zip(("page_id", "url", "html"), row)) for row in rows)
    return create_local_df(spark, row_dicts, SCHEMAS["pages"])


def extract_texts(spark, sources, one_site=True):
    rows = [
        (i, f"https://site{0 if one_site else i}.test/{i}", s)
        for i, s in enumerate(sources)
    ]
    return [
        text
        for _, _, text in collect_sorted_tuples(extract_main_text(pages(spark, rows)))
    ]


def make_paragraphs(seed, count):
    return [prose(1000 * seed + i, 40) for i in range(count)]


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def get_article_text(source):
    article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def assert_articles(spark, sites):
    """Check extraction for each site, given as (HTML, expected text) pairs, on a separate host."""
    rows = [
        (f"//site{site_id}.test/", *page)
        for site_id, site in enumerate(sites)
        for page in site
    ]
    result_df = extract_main_text(
        pages(spark, [(i, *row[:2]) for i, row in enumerate(rows)])
    )
    assert collect_sorted_tuples(result_df) == [
        (i, url, article) for i, (url, _, article) in enumerate(rows)
    ]


def test_extracts_sample_articles(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "pages", "page_id", "url", "html"))
    articles = [
        (page_id, url, get_article_text(source)) for page_id, url, source in rows
    ]
    assert collect_sorted_tuples(queries.page_texts(spark, sample_dir)) == [
        (*a, len(a[2])) for a in articles
    ]


def test_extracts_sample_articles_without_semantic_markup(spark, sample_dir):
    def strip_semantic_markup(source):
        return re.sub(r"(</?)(nav|article|footer|aside)\b", r"\1div", source).replace(
            '"ad"', '""'
        )

    rows = sorted(stored_rows(sample_dir, "pages", "page_id", "url", "html"))
    result_df = extract_main_text(
        pages(spark, [(*row[:2], strip_semantic_markup(row[2])) for row in rows])
    )
    assert collect_sorted_tuples(result_df) == [
        (*row[:2], get_article_text(row[2])) for row in rows
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_extracts_full_article_regardless_of_site_size(spark, size):
    variants = product(PAGE_WRAPPERS, ARTICLE_STRUCTURES)
    assert_articles(
        spark,
        [
            [make_structured_page(*variant, i) for i in range(size)]
            for variant in variants
        ],
    )


@pytest.mark.parametrize("stories", [(1, 1, 1), (1, 1, 1, 2, 3)])
def test_duplicate_articles_with_different_ads_count_once(spark, stories):
    fetches = [
        (story, f"Served at {hour} o clock") for hour, story in enumerate(stories)
    ]
    variants = product(PAGE_WRAPPERS, ARTICLE_STRUCTURES)
    assert_articles(
        spark,
        [
            [make_structured_page(*variant, *fetch) for fetch in fetches]
            for variant in variants
        ],
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    sources = [source for source, _ in generate_site_pages("unnamed", 12)]
    token_counts = [Counter(Page(source).tokens_and_weights()[0]) for source in sources]
    by_vector = defaultdict(set)
    by_class = defaultdict(set)
    for token in set().union(*token_counts):
        by_vector[tuple(counts[token] for counts in token_counts)].add(token)
    pages_df = pages(
        spark, [(0, "host", source) for source in sources]
    ).withColumnRenamed("url", "host")
    for row in records(infer_templates(pages_df, TemplateSettings(tolerance=1))):
        by_class[row["class_id"]].add(row["token"])
    frequent_classes = [
        tokens for vector, tokens in by_vector.items() if sum(map(bool, vector)) >= 3
    ]
    assert len(frequent_classes) > 3
    assert sorted(by_class.values(), key=min) == sorted(frequent_classes, key=min)


def test_extracts_articles_from_site_without_semantic_markup(spark):
    def make_page(i, body):
        return (
            f"<div>Welcome to our site, the home of fine words</div><div>{prose(-i, 12)}</div>"
            f"<div><h2>Title {i}</h2><div class='x{i}'>{to_html_paragraphs(body)}<p>Tell a friend</p></div>"
            f"</div><div><div class=r>{prose(-50 - i, 8)}</div><a href=/>{prose(-99 - i, 90)}</a>"
        )

    bodies = [make_paragraphs(i, 2 + i % 4) for i in range(8)] + [["Short."], []]
    actual = extract_texts(spark, [make_page(i, body) for i, body in enumerate(bodies)])
    assert actual == ["\n".join([f"Title {i}", *body]) for i, body in enumerate(bodies)]


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_articles_across_layouts(spark, layout):
    sources, articles = zip(*generate_site_pages(layout, 40))
    assert extract_texts(spark, sources) == list(articles)


def test_duplicate_articles_and_common_lines_are_not_treated_as_boilerplate(spark):
    bodies = [make_paragraphs(0, 2)] * 7 + [
        [*make_paragraphs(i, 2), "A common line"] for i in range(1, 5)
    ]
    sources = [
        f"<nav>{i}</nav><article>{to_html_paragraphs(b)}</article>"
        for i, b in enumerate(bodies)
    ]
    assert extract_texts(spark, sources) == ["\n".join(body) for body in bodies]
    assert extract_texts(spark, sources[:7]) == ["\n".join(bodies[0])] * 7


def test_handles_single_pages_with_boilerplate_and_malformed_html(spark):
    boilerplate_page = (
        "<title>t</title><script>var a='</p><p>no';</script><style>p{}</style><!-- <p>no -->"
        "<form><header><h1>Site</h1></header><div id=cookieNotice>no</div>"
        "<div class='page has-sidebar'><article><header><h1>Head</h1><p>no</p></header>"
        "<p title='a>b'>One &amp;lt; t<b>w</b>o&nbsp;\n 3 < 4<span class=ad>n<span>o</span>o</span>"
        "<br>next<p>open<ul><li>a<li><a href=x>b</a></ul><form><p>no</form><aside>no</aside>"
        "<section class=comments><article>no</article></section><p hidden>no</article>"
        f"<div class=sidebar>{prose(1, 99)}</div></div><footer>no</footer></form>"
    )
    long_body = make_paragraphs(2, 3000)
    cases = {
        boilerplate_page: "Head\nOne &lt; two 3 < 4\nnext\nopen\na\nb",
        "just text": "just text",
        "<div class=a><p>tie one</div><div class=b><p>tie two</div>": "tie one",
        "<article><p>text<h2>Related posts</h2><ul><li><a href=/>more</a></ul></article>": "text",
        f"&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
        "<nav>only a menu</nav>": "",
        "<p>cut off <a href='x": "cut off",
        "<div>open" * 20: "\n".join(["open"] * 20),
        "<p>before<table><tr><td>a long cell<td>another</table>after": (
            "before\na long cell\nanother\nafter"
        ),
        "<div>" * 5000 + "deep": "deep",
        f"<section>{to_html_paragraphs(long_body)}</section><section>end</section>": "\n".join(
            [*long_body, "end"]
        ),
    }
    assert extract_texts(spark, cases, one_site=False) == list(cases.values())


def test_equivalence_classes_nest_and_exclude_reordered_tokens(spark):
    def make_page(i):
        parts = [
            "<h1>Fixed</h1><ul>" + "<li>x</li>" * (i + 1) + "</ul>",
            "<pre>Moving</pre>",
        ]
        return "".join(parts[:: 1 if i % 3 else -1])

    pages_df = pages(
        spark, [(i, "host", make_page(i)) for i in range(9)]
    ).withColumnRenamed("url", "host")
    template = {row["token"]: row for row in records(infer_templates(pages_df))}
    root, title, _, item, _, reordered = Page(make_page(1)).elements
    assert template[title.token]["class_id"] == template[root.token]["class_id"]
    assert template[item.token]["class_id"] != template[root.token]["class_id"]
    assert template[item.token]["parent_class"] == template[root.token]["class_id"]
    assert reordered.token not in template


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "no url", None),
        (2, "//h", ""),
        *[(3, "//h/x", "<p>b")] * 4,
    ]
    result_df = extract_main_text(with_clashing_columns(pages(spark, rows)))
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (None, "a"),
        (1, ""),
        (2, ""),
        *[(3, "b")] * 4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(extract_main_text(pages(spark, []))) == []

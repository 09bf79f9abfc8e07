"""Edge-case rows appended to the sample tables. All are synthetic, including the malformed text."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topicshelf.sources.schemas import TABLE_SCHEMAS

LONG_TEXT = "A neural network model of the random walk and its time series data. " * 3
MONTH_END = datetime(2025, 12, 31, 23, 59, 59, 999999, timezone.utc)
DUPLICATE_COUNT = 150

EDGE_CASE_TEXTS = [
    (None, None),
    ("", LONG_TEXT),
    ("<b></b>\u2003", "<p>\n</p>"),
    ("if a < b and c > d", "x" * 99),
    ("if a d", "x" * 100),
    ("\u00a0Wide\u3000\x1c spaces\u200b \x85", "𝔽" * 100),
    ("İstanbul \u212aelvin NAÏVE", 'He said "C++", \\ then\r\nleft.\r' + LONG_TEXT),
    ("NA", "null"),
    ("VÖRMETH vörmethvörmeth", "the and with " * 20),
    ("数据 聚类分析", "данные ΟΔΟΣ " * 300),
]
EDGE_CASE_CATEGORIES = [
    (["cs.LG", "cs.LG", None], "cs.LG"),
    (None, None),
    ([], ""),
    (["cs.AI, cs.CV"], "CS.LG"),
    (["cs.AI", "q-bio.QM"], " cs.AI"),
    (["cs.CV"], "cs.CC"),
    (["math.PR"], "Unknown"),
]


def _make_edge_case_papers() -> list[dict]:
    texts = EDGE_CASE_TEXTS + [("One title for many", LONG_TEXT)] * DUPLICATE_COUNT
    dates = cycle([MONTH_END, MONTH_END, None])
    authors = cycle([None, [], ["Doe, J.", None], ["A"]])
    return [
        {
            "seq": -index if index % 2 else 2**40 + index,
            "id": f"odd/{index % 40}" + ("", "v2", "v10", "v")[index % 4],
            "title": title,
            "summary": summary,
            "authors": next(authors),
            "published": next(dates),
            "categories": categories,
            "primary_category": primary_category,
        }
        for index, ((title, summary), (categories, primary_category)) in enumerate(
            zip(texts, cycle(EDGE_CASE_CATEGORIES))
        )
    ]


def _to_flat_paper(paper: dict) -> dict:
    joined_fields = {
        name: None if paper[name] is None else ", ".join(filter(None, paper[name]))
        for name in ("authors", "categories")
    }
    return {**paper, **joined_fields}


def _to_feed_entry(paper: dict) -> dict:
    authors = paper["authors"] and [{"name": name} for name in paper["authors"]] + [
        None
    ]
    keys = {"fetch_seq": paper["seq"], "fetched_at": MONTH_END, "entry_id": paper["id"]}
    return {**paper, **keys, "authors": authors}


def _make_edge_case_rows() -> dict[str, list[dict]]:
    papers = _make_edge_case_papers()
    # One cluster has a single paper without text; another has an ID that exceeds 32 bits.
    clusters = [-1] + [2**35] * 4 + [0] * len(papers)
    return {
        "papers": [_to_flat_paper(paper) for paper in papers],
        "feed_entries": [_to_feed_entry(paper) for paper in papers + papers[:20]],
        "archive_papers": [
            {**_to_flat_paper(p), "cluster": c} for p, c in zip(papers, clusters)
        ],
        "cluster_captions": [{"cluster": -1, "caption": "Cluster 3"}],
        "collect_requests": [
            {"request_id": -1, "categories": [None], "max_results": None},
            {"request_id": -2, "categories": ["cs.LG"], "max_results": 2**31 - 1},
            {"request_id": -3, "categories": ["cs.CV"] * 35, "max_results": -7},
        ],
        "saved_searches": [
            {"search_id": -1, "term": "[", "is_regex": True, "page": 0},
            {"search_id": -2, "term": "*a", "is_regex": True},
            {"search_id": -3, "term": "İSTANBUL"},
            {"search_id": -4, "term": None, "is_regex": True, "cluster": -1},
            {"search_id": -5, "term": "a", "page": 2**31 - 1, "per_page": 2**31 - 1},
        ],
        "embeddings": [
            {"vec_id": -1, "embedding": None},
            {"vec_id": -2, "embedding": []},
            {"vec_id": -3, "embedding": [0.0] * 65},
            {"vec_id": -4, "embedding": [None] + [0.0] * 63},
            {"vec_id": -5, "embedding": [float("nan")] + [0.0] * 63},
            {"vec_id": -6, "embedding": [float("-inf")] + [0.0] * 63},
        ],
    }


def copy_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the standard tables, adding nulls, ties, unusual text and many duplicates."""
    edge_case_rows = _make_edge_case_rows()
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )

"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cache
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pyarrow.parquet as pq

REQUIRED_COLUMNS = (
    "id",
    "title",
    "summary",
    "primary_category",
    "authors",
    "published",
)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as dictionaries, sorted by its first column."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def clean(text: str | None) -> str:
    return " ".join(re.sub("<[^>]+>", "", text or "").split())


def clean_corpus(sorted_rows: Iterable[dict]) -> list[dict]:
    first_by_title = {}
    for row in sorted_rows:
        cleaned = {
            **row,
            "title": clean(row["title"]),
            "summary": clean(row["summary"]),
        }
        first_by_title.setdefault(cleaned["title"], cleaned)
    return [
        row
        for row in first_by_title.values()
        if row["title"] and len(row["summary"]) >= 100
    ]


def tokenize_rows(
    rows: Iterable[dict], data_dir: str, columns: Sequence[str] = ("title", "summary")
) -> list[list[str]]:
    stop_words = {row["word"] for row in read_table(data_dir, "stop_words")}
    texts = (" ".join(row[name] or "" for name in columns).lower() for row in rows)
    return [
        [w for w in re.findall("[a-z]{3,}", text) if w not in stop_words]
        for text in texts
    ]


@cache
def bucket(word: str, buckets: int = 3000) -> int:
    """Return the word's signed 32-bit MurmurHash3 (seed 42) modulo the bucket count."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    data, state = word.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state - (state >> 31 << 32)) % buckets


def compute_tfidf(
    rows: Sequence[dict],
    data_dir: str,
    fit_mask: Sequence[bool] | None = None,
    columns: Sequence[str] = ("title", "summary"),
    buckets: int = 3000,
    min_doc_freq: int = 2,
) -> np.ndarray:
    counts = np.zeros((len(rows), buckets))
    for row, words in zip(counts, tokenize_rows(rows, data_dir, columns)):
        np.add.at(row, [bucket(word, buckets) for word in words], 1)
    fit_counts = counts if fit_mask is None else counts[np.array(fit_mask)]
    doc_freq = (fit_counts > 0).sum(axis=0)
    return counts * np.where(
        doc_freq < min_doc_freq, 0, np.log((len(fit_counts) + 1) / (doc_freq + 1))
    )


def top_words(token_lists: Iterable[list[str]], limit: int) -> list[str]:
    counts = Counter(word for words in token_lists for word in words)
    return sorted(counts, key=lambda word: (-counts[word], word))[:limit]


def compute_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids], axis=1
    )


def run_lloyd_kmeans(
    vectors: np.ndarray, centroids: np.ndarray, limit: int = 50
) -> tuple[np.ndarray, int]:
    for iteration in range(1, limit + 1):
        labels = compute_distances(vectors, centroids).argmin(axis=1)
        new_centroids = centroids.copy()
        for cluster in set(labels):
            new_centroids[cluster] = vectors[labels == cluster].mean(axis=0)
        max_shift = np.linalg.norm(new_centroids - centroids, axis=1).max()
        centroids = new_centroids
        if max_shift <= 1e-4:
            break
    return centroids, iteration


def assert_converged(
    vectors: np.ndarray,
    labels: Sequence[int],
    reported_distances: Sequence[float] | None = None,
    fit_mask: Sequence[bool] | None = None,
) -> None:
    """Assert that each row is assigned to its nearest centroid and any reported distances match."""
    labels = np.array(labels)
    fit_mask = np.ones(len(labels), bool) if fit_mask is None else np.array(fit_mask)
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [
            vectors[fit_mask & (labels == cluster)].mean(axis=0)
            for cluster in cluster_ids
        ]
    )
    distances = compute_distances(vectors, centroids)
    assert (cluster_ids[distances.argmin(axis=1)] == labels).all()
    if reported_distances is not None:
        np.testing.assert_allclose(reported_distances, distances.min(axis=1), atol=1e-6)


def compute_silhouette_scores(vectors: np.ndarray, labels: Sequence[int]) -> np.ndarray:
    """Compute each row's silhouette score from all pairwise squared Euclidean distances."""
    labels = np.array(labels)
    sq_norms = np.square(vectors).sum(axis=1)
    sq_distances = sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T
    scores = np.zeros(len(labels))
    for row, cluster in enumerate(labels):
        same_cluster = labels == cluster
        if same_cluster.sum() > 1:
            a = sq_distances[row, same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                sq_distances[row, labels == other].mean()
                for other in set(labels) - {cluster}
            )
            scores[row] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def compute_outlier_threshold(values: Sequence[float]) -> float:
    p25, p75, p90, p95 = np.quantile(values, [0.25, 0.75, 0.9, 0.95])
    threshold = min(p75 + 1.5 * (p75 - p25), p90)
    return (
        p95
        if 100 * (np.array(values) > threshold).sum() > 15 * len(values)
        else threshold
    )


def adjusted_rand(labels_a: Sequence[int], labels_b: Sequence[int]) -> float:
    """Compute the adjusted Rand index by comparing every pair of rows."""
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        np.equal.outer(labels, labels)[pairs] for labels in (labels_a, labels_b)
    )
    expected_index = same_in_a.sum() * same_in_b.mean()
    max_index = (same_in_a.sum() + same_in_b.sum()) / 2
    return ((same_in_a & same_in_b).sum() - expected_index) / (
        max_index - expected_index
    )


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        parsed = datetime.fromisoformat((text or "").replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed if parsed.tzinfo else None


def parse_csv_table(content: str | None) -> list[list[str]] | None:
    """Parse CSV content into rows, header first, or return None if it is malformed."""
    stream = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    try:
        rows = [row for row in csv.reader(stream, strict=True) if row]
    except csv.Error:
        return None
    return None if any(len(row) > len(rows[0]) for row in rows) else rows


def parse_csv_papers(files: Iterable[dict]) -> list[dict]:
    papers = []
    for file in files:
        header, *rows = parse_csv_table(file["content"]) or [[]]
        for record_no, row in enumerate(rows, start=1):
            fields = {
                name: dict(zip(header, row)).get(name) or None
                for name in REQUIRED_COLUMNS
            }
            fields["published"] = parse_timestamp(fields["published"])
            papers.append(
                {"file_id": file["file_id"], "record_no": record_no, **fields}
            )
    return papers


def parse_atom_papers(dumps: Iterable[dict]) -> list[dict]:
    papers = []
    for dump in dumps:
        try:
            root = minidom.parseString(dump["body"] or "").documentElement
        except ExpatError:
            continue
        if dump["dump_format"] == "atom" and root.localName == "feed":
            for entry_no, entry in enumerate(_find_children(root, "entry"), start=1):
                papers.append(
                    {
                        "dump_id": dump["dump_id"],
                        "entry_no": entry_no,
                        **_parse_entry(entry),
                    }
                )
    return [paper for paper in papers if paper["id"]]


def _parse_entry(entry: minidom.Element) -> dict:
    pdf_links = [
        link
        for link in _find_children(entry, "link")
        if link.getAttribute("title") == "pdf"
    ]
    author_names = [
        _get_child_text(author, "name") for author in _find_children(entry, "author")
    ]
    return {
        "id": _get_child_text(entry, "id"),
        "title": _get_child_text(entry, "title"),
        "summary": _get_child_text(entry, "summary"),
        "authors": ", ".join(filter(None, author_names)) or None,
        "published": parse_timestamp(_get_child_text(entry, "published")),
        "updated": parse_timestamp(_get_child_text(entry, "updated")),
        "categories": _join_attribute_values(_find_children(entry, "category"), "term"),
        "primary_category": _join_attribute_values(
            _find_children(entry, "primary_category")[:1], "term"
        ),
        "pdf_url": _join_attribute_values(pdf_links[:1], "href"),
        "doi": _get_child_text(entry, "doi"),
    }


def _find_children(parent: minidom.Element, name: str) -> list[minidom.Element]:
    return [child for child in parent.childNodes if child.localName == name]


def _get_child_text(parent: minidom.Element, name: str) -> str | None:
    text_parts = [
        node.data
        for element in _find_children(parent, name)[:1]
        for node in element.childNodes
    ]
    return "".join(text_parts).strip(" \t\r\n") or None


def _join_attribute_values(elements: list[minidom.Element], name: str) -> str | None:
    values = (element.getAttribute(name).strip(" \t\r\n") for element in elements)
    return ", ".join(filter(None, values)) or None

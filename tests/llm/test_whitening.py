"""Tests that whitening matches exact rational arithmetic and bit-plane moments match matmul."""

import math
import random
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import records, collect_sorted_tuples
from tests.llm.corpora import stored_rows, with_clashing_columns
from tests.test_resilience import failing_once
from topicshelf.errors import MissingDataError, TooLargeError
from topicshelf.execution import create_local_df
from topicshelf.llm import queries, whitening
from topicshelf.llm.bit_planes import compute_moments
from topicshelf.llm.tables import SCHEMAS
from topicshelf.llm.whitening import (
    Whitening,
    fit_whitening,
    load_whitening,
    save_whitening,
    whiten,
)


def embeddings(spark, rows):
    row_dicts = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return create_local_df(spark, row_dicts, SCHEMAS["embeddings"])


def make_gaussian_vectors(count, width, centre=0.0, spread=1.0):
    rng = random.Random(count)
    return [
        [rng.gauss(centre, spread * (1 + i)) for i in range(width)]
        for _ in range(count)
    ]


def run_whitening_query(spark, data_dir, rows):
    pq.write_table(embeddings(spark, rows).toArrow(), data_dir / "embeddings.parquet")
    return queries.whitened_embeddings(spark, str(data_dir))


def assert_whitened(result_df, rows):
    points = [
        (vec_id, tuple(math.floor(256 * c) for c in vector))
        for vec_id, vector in rows
        if vector is not None
        and all(c is not None and math.isfinite(c) for c in vector)
    ]
    distinct_points = {point for _, point in points}
    n = len(distinct_points)
    sums = [sum(column) for column in zip(*distinct_points)]

    def subtract_mean(point):
        return np.array(
            [float(x - Fraction(total, n)) for x, total in zip(point, sums)]
        )

    _, singular_values, axes = np.linalg.svd(
        np.array([subtract_mean(point) for point in distinct_points]), False
    )
    variances = singular_values**2 / n
    actual = records(result_df.orderBy("component", "vec_id", "deviation"))
    assert len(actual) == 4 * len(points)
    expected = sorted(
        (vec_id, sum((n * x - total) ** 2 for x, total in zip(point, sums)), point)
        for vec_id, point in points
    )
    for index in range(4):
        component_rows = [row for row in actual if row["component"] == index + 1]
        assert [(row["vec_id"], row["deviation"]) for row in component_rows] == [
            row[:2] for row in expected
        ]
        values = np.array([row["whitened"] for row in component_rows])
        expected_values = np.array(
            [subtract_mean(row[2]) @ axes[index] for row in expected]
        )
        expected_values *= np.sign(expected_values @ values) / math.sqrt(
            variances[index]
        )
        assert values == pytest.approx(expected_values, abs=1e-8)
        ((count, explained_ratio, identity_error),) = {
            (r["n"], r["explained"], r["identity_error"]) for r in component_rows
        }
        assert (count, explained_ratio) == (
            n,
            pytest.approx(variances[index] / variances.sum()),
        )
        assert 0 <= identity_error < 1e-10


@pytest.mark.parametrize("count", [1, 63, 64, 65, 300])
@pytest.mark.parametrize("reach", [1, 300, 2**63])
def test_bit_plane_moments_match_exact_matrix_product(count, reach):
    rows = np.random.default_rng(count).integers(-reach, reach, (count, 5))
    rows[:, 3] = -7
    augmented = np.array([[1, *row] for row in rows.tolist()], object)
    assert compute_moments(rows).tolist() == (augmented.T @ augmented).tolist()


def test_whitens_sample_embeddings(spark, sample_dir):
    rows = stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_whitened(queries.whitened_embeddings(spark, sample_dir), rows)


def test_drops_invalid_rows_and_fits_on_distinct_vectors(spark, tmp_path):
    vectors = make_gaussian_vectors(40, 6)
    invalid_vectors = [
        None,
        *([*vectors[0][:5], c] for c in (None, math.nan, math.inf, -math.inf)),
    ]
    near_zero_vectors = [[-0.0] * 6, [0.0] * 6, [0.003] * 6]
    rows = list(
        enumerate([*vectors, *invalid_vectors, *near_zero_vectors, *[vectors[1]] * 30])
    )
    rows += [rows[2], (2, vectors[3])]
    assert_whitened(run_whitening_query(spark, tmp_path, rows), rows)


def test_preserves_precision_with_large_mean(spark, tmp_path, distributed, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 7)
    rows = list(enumerate(make_gaussian_vectors(200, 5, centre=-3e13, spread=0.05)))
    assert_whitened(run_whitening_query(spark, tmp_path, rows), rows)


def test_deviations_stay_exact_beyond_64_bits(spark, tmp_path):
    rows = [(1, [0.0]), (2, [2.0**30])]
    embeddings_df = embeddings(spark, rows)
    assert collect_sorted_tuples(
        whiten(embeddings_df, fit_whitening(embeddings_df, 4))
    ) == [(1, 2**76, [-1]), (2, 2**76, [1])]
    assert collect_sorted_tuples(
        run_whitening_query(spark, tmp_path, rows), "deviation"
    ) == [(None,), (None,)]
    overflow_df = embeddings(spark, [(1, [-1e300]), (2, [1e300])])
    assert collect_sorted_tuples(
        whiten(overflow_df, fit_whitening(overflow_df, 4))
    ) == [(1, None, [-1]), (2, None, [1])]


@pytest.mark.parametrize(
    ("count", "kind"), [(7, np.int64), (10**12, np.int64), (10**18, object)]
)
def test_centring_uses_int64_unless_it_would_overflow(count, kind):
    rng = random.Random(count)
    sums = [rng.randrange(-300 * count, 300 * count) for _ in range(64)]
    model = Whitening(
        256, count, np.array(sums, object), np.eye(64, 2), np.ones(2), 64.0
    )
    points = np.random.default_rng(0).integers(-256, 256, (50, 64))
    scaled = [
        [count * x - total for x, total in zip(point, sums)]
        for point in points.tolist()
    ]
    offsets = model.offsets(points)
    assert offsets.dtype == kind
    assert model.deviations(offsets) == [sum(x * x for x in row) for row in scaled]
    assert model.project(offsets) == pytest.approx(
        np.array(scaled, float)[:, :2] / count, 1e-12
    )


@pytest.mark.parametrize(
    "vectors",
    [
        make_gaussian_vectors(50, 5),
        make_gaussian_vectors(50, 5, centre=1e16, spread=99),
        [],
    ],
)
def test_reloaded_model_matches_original_on_new_embeddings(spark, tmp_path, vectors):
    with pytest.raises(MissingDataError):
        load_whitening(spark, tmp_path)
    new_df = embeddings(spark, enumerate(make_gaussian_vectors(9, 5) + vectors[:3]))
    save_whitening(spark, fit_whitening(new_df, 1), tmp_path)
    model = fit_whitening(embeddings(spark, enumerate(vectors)), 3, grid_steps=100)
    save_whitening(spark, model, tmp_path)
    assert collect_sorted_tuples(
        whiten(new_df, load_whitening(spark, tmp_path))
    ) == collect_sorted_tuples(whiten(new_df, model))


def test_handles_tied_variances_short_vectors_and_column_name_collisions(spark):
    rows = [
        (None, [1.0]),
        (1, [-1.0, 0.0]),
        (2, [0.0, 1.0, 0.0]),
        (3, [0.0, -1.0]),
        (4, []),
    ]
    embeddings_df = with_clashing_columns(embeddings(spark, rows))
    model = fit_whitening(embeddings_df, 4)
    assert model.explained == pytest.approx([0.5, 0.5])
    whitened = np.array(
        [
            vector
            for (vector,) in collect_sorted_tuples(
                whiten(embeddings_df, model), "whitened"
            )
        ]
    )
    assert whitened.T @ whitened / 5 == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_zero_variance_returns_no_components(spark, tmp_path, rows):
    assert records(run_whitening_query(spark, tmp_path, rows)) == []


def test_model_is_deterministic_under_retries_and_repartitioning(spark, distributed):
    embeddings_df = embeddings(spark, enumerate(make_gaussian_vectors(300, 8)))
    flaky_df = failing_once(embeddings_df.repartition(3, "vec_id"))
    assert (
        fit_whitening(flaky_df, 8).axes.tolist()
        == fit_whitening(embeddings_df, 8).axes.tolist()
    )


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(TooLargeError):
        fit_whitening(embeddings(spark, [(1, [0.0] * 5000)]), 4)

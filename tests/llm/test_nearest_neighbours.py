"""Tests for maximum inner product search against a brute-force baseline."""

import numpy as np
import pytest

from moodmill.llm.nearest_neighbours import (
    SearchOptions,
    measure_recall,
    nearest_neighbours,
)
from moodmill.llm.projected_search import ProjectedIndex, chi_square_quantile
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*args) for args in [(0.95, 1), (0.5, 6), (0.99, 16)]
    ]
    assert quantiles == pytest.approx([3.841, 5.348, 32.000], abs=0.001)


def test_recall_on_random_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3_000, 48)) * rng.uniform(0.5, 2, (3_000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    options = SearchOptions(shard_values=50_000, block_values=2_000)
    neighbours = sorted(
        nearest_neighbours(df.filter("vec_id % 30 = 0"), df, 10, options).collect()
    )
    inner_products = vectors @ vectors.T
    np.fill_diagonal(inner_products, -np.inf)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 3_000, 30) for rank in range(1, 11)
    ]
    assert all(
        row.score == pytest.approx(inner_products[row.query_id, row.vec_id], rel=1e-12)
        for row in neighbours
    )
    recall = np.mean(
        [
            row.vec_id in np.argsort(-inner_products[row.query_id])[:10]
            for row in neighbours
        ]
    )
    assert (
        0.95
        <= recall
        == pytest.approx(measure_recall(df.filter("vec_id % 30 = 0"), df, 10, options))
    )


def test_early_stopping_prunes_most_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 64)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (10_000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.arange(0, 10_000, 200)
    result = ProjectedIndex(vectors, rng.normal(size=(65, 16))).search(
        vectors[query_indices], query_indices, 10, 0.97
    )
    expected = np.argsort(-vectors[query_indices] @ vectors.T, axis=1)[:, 1:11]
    assert np.mean([np.isin(*pair) for pair in zip(expected, result.members)]) >= 0.95
    assert result.verified.mean() < 0.05 * len(vectors)


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    df = create_df(spark, VECTOR_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(3_000)])
    neighbours_df = nearest_neighbours(
        df.filter("vec_id = 1"), df, 3, SearchOptions(shard_values=30_000)
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 2, 3]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0]),
        (7, [1.0, 2.0]),
        (8, [-3.0]),
        (8, [-3.0]),
        (9, [0.0, 2.0, 5.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "rank", "score", "shard"
    )
    neighbours_df = nearest_neighbours(df.filter("vec_id < 8"), df, 20)
    assert sorted(neighbours_df.collect()) == [(7, 1, 9, 4.0), (7, 2, 8, -3.0)]

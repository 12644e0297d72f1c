"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortrisk.llm import queries
from cohortrisk.llm.neighbours import RELAXATION, VantageIndex
from cohortrisk.llm.vantage_tree import KnnSearch, VantageTree
from cohortrisk.session import create_small_table
from tests.llm.builders import with_clashing_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        candidates = (
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, d)
            for rank, (d, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


@pytest.fixture
def n_visits(monkeypatch) -> list[int]:
    """Record how many queries a search routes to their own region and how many to other regions."""
    counts, original_visit = [], VantageIndex.visit

    def count_visits(index, routed_queries_df, *args):
        counts.append(routed_queries_df.count())
        return original_visit(index, routed_queries_df, *args)

    monkeypatch.setattr(VantageIndex, "visit", count_visits)
    return counts


def test_unrelaxed_search_is_exact_with_ties_and_heavily_duplicated_vector(
    spark, n_visits
):
    grid = np.random.default_rng(14).integers(1, 9, (3000, 3)).astype(float).tolist()
    vectors = {
        vec_id: [1.0, 2.0, 3.0] if vec_id % 3 == 0 else vector
        for vec_id, vector in enumerate(grid, -200)
    }
    vectors_df = create_small_table(spark, vectors.items(), SCHEMA)
    index = VantageIndex.build(vectors_df, shard_rows=500)
    assert max(len(row.ids) for row in index.trees.collect()) < 600
    assert_same_rows(
        index.search(vectors_df.where("vec_id % 100 = 0"), 10, 1),
        brute_force(vectors, 10),
    )
    assert (
        n_visits[0]
        == len(
            {tuple(vector) for vec_id, vector in vectors.items() if vec_id % 100 == 0}
        )
        < 22
    )


def test_search_prunes_shards_and_stays_exact_on_clustered_vectors(spark, n_visits):
    rng = np.random.default_rng(34)
    centroids = 20 * rng.normal(size=(40, 16))
    vectors = (
        centroids[rng.integers(40, size=6000)] + rng.normal(size=(6000, 16))
    ).astype("f4")
    vectors = dict(enumerate(vectors.tolist()))
    vectors_df = create_small_table(spark, vectors.items(), SCHEMA)
    index = VantageIndex.build(vectors_df, shard_rows=300)
    assert_same_rows(
        index.search(vectors_df.where("vec_id % 100 = 0"), 10, 1),
        brute_force(vectors, 10),
    )
    assert index.trees.count() == 32 and sum(n_visits) < 60 * 32 / 4


@pytest.mark.parametrize("n_dimensions", [2, 8, 64])
def test_relaxation_reduces_comparisons_within_error_bound(n_dimensions):
    rng = np.random.default_rng(15)
    ids = np.arange(6000)
    centroids = 4 * rng.normal(size=(30, n_dimensions))
    vectors = centroids[ids % 30] + rng.normal(size=(6000, n_dimensions))
    tree = VantageTree.build(ids, vectors)
    exact, default, relaxed = (
        KnnSearch(tree, vectors[:60], 11, factor) for factor in (1, RELAXATION, 5)
    )
    true_distances = np.array(
        [np.sort(np.linalg.norm(vectors - v, axis=1))[:11] for v in vectors[:60]]
    )
    assert exact.distances == pytest.approx(true_distances)
    assert relaxed.n_compared < default.n_compared < exact.n_compared < 60 * 6000
    assert (relaxed.distances <= 5 * true_distances).all()
    assert (default.distances[:, 1:] <= exact.distances[:, -1:]).mean() >= 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (7, [4.0, 5.0]),
        (7, [4.0, 5.0]),
        (8, [1.0, 1.0]),
        (None, [1.0, 2.0]),
    ]
    rows += [
        (100 * i, vector)
        for i, vector in enumerate([[1.0, 1.0, 1.0], *invalid_vectors], 1)
    ]
    vectors_df = with_clashing_columns(create_small_table(spark, rows, SCHEMA))
    result_df = VantageIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 100 = 0"), 10
    )
    assert_same_rows(result_df, [(0, 1, 8, 0.0), (0, 2, 7, 5.0)])
    assert (
        VantageIndex.build(create_small_table(spark, [], SCHEMA))
        .search(vectors_df, 10)
        .count()
        == 0
    )


def test_query_recall_is_at_least_90_percent(spark, medium_data):
    embeddings_table = pq.read_table(
        f"{medium_data}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(
            dict(collect_rows(embeddings_table)), 10
        )
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, medium_data).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)

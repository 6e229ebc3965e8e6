"""Test nearest neighbor search recall against brute-force inner product search."""

from collections import defaultdict

import numpy as np
import pytest

from macroloom.llm.collision_search import SearchSettings, nearest_neighbours
from macroloom.llm.queries import neighbour_search
from tests.llm.brute_force import top_k_by_inner_product
from tests.llm.corpus import (
    make_embeddings_df,
    read_records,
    collect_records,
    add_conflicting_columns,
)


def group_neighbors_by_query(result):
    neighbors = defaultdict(list)
    for row in collect_records(result, "rank"):
        assert row["rank"] == len(neighbors[row["query_id"]]) + 1
        neighbors[row["query_id"]].append((row["vec_id"], row["score"]))
    return neighbors


def compute_recall(result, ids, vectors):
    """Return recall@20, asserting that scores are exact and each list is complete and sorted."""
    vectors_by_id = dict(zip(ids, np.array(vectors, np.float64)))
    actual = group_neighbors_by_query(result)
    expected = top_k_by_inner_product(ids, vectors, sorted(ids)[::20])
    assert actual.keys() == expected.keys()
    for query_id, hits in actual.items():
        assert (
            hits == sorted(hits, key=lambda hit: (-hit[1], hit[0])) and len(hits) == 20
        )
        products = [
            vectors_by_id[query_id] @ vectors_by_id[vec_id] for vec_id, _ in hits
        ]
        np.testing.assert_allclose([score for _, score in hits], products, rtol=1e-12)
    return np.mean(
        [
            vec_id in dict(actual[query_id])
            for query_id in expected
            for vec_id in expected[query_id]
        ]
    )


def test_query_has_high_recall(spark, sample_dir):
    rows = read_records(sample_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = [row["embedding"] for row in rows]
    assert compute_recall(neighbour_search(spark, sample_dir), ids, vectors) > 0.95


@pytest.mark.parametrize("dimension", [1, 3, 48, 300])
def test_recall_on_clusters_with_varying_norms_across_blocks(spark, dimension):
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(12, dimension))[rng.integers(12, size=2000)]
    vectors = (centroids + rng.normal(size=centroids.shape) / 2) * rng.lognormal(
        0, 0.4, (2000, 1)
    )
    df = make_embeddings_df(spark, vectors.astype(np.float32))
    result = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, SearchSettings(block_rows=700)
    )
    assert compute_recall(result, range(2000), vectors.astype(np.float32)) > 0.95


def test_breaks_ties_by_smallest_id_across_blocks(spark):
    df = make_embeddings_df(
        spark, [np.random.default_rng(0).normal(size=33).astype(np.float32)] * 60
    )
    neighbors = group_neighbors_by_query(
        nearest_neighbours(df, df, SearchSettings(k=3, block_rows=10))
    )
    assert len(neighbors) == 60
    for query_id, hits in neighbors.items():
        assert [vec_id for vec_id, _ in hits] == [n for n in range(4) if n != query_id][
            :3
        ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 2, 3], [5, 5]]
    vectors = [[1, 0], [1, 0], [-2, 0], [3e30, 1], [0, 1e-30], *invalid]
    ids = [0, 0, 1, 2, 3, 10, 11, 12, 13, 14, 15, 16, None]
    df = add_conflicting_columns(make_embeddings_df(spark, vectors, ids))
    neighbors = group_neighbors_by_query(nearest_neighbours(df, df))
    assert neighbors.keys() == {0, 1, 2, 3}
    assert neighbors[0] == [(2, float(np.float32(3e30))), (3, 0), (1, -2)]


@pytest.mark.parametrize("vectors", [[], [[1, 2]]])
def test_returns_no_neighbors_without_other_vectors(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    assert nearest_neighbours(df, df).collect() == []

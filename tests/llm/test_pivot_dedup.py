"""Test near-duplicate embedding grouping against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from macroloom.llm.pivot_dedup import PivotSettings, group_similar_embeddings
from macroloom.llm.queries import embedding_dedup
from tests.llm.brute_force import cosine_adjacency_matrix, connected_components
from tests.llm.corpus import (
    make_embeddings_df,
    read_records,
    collect_records,
    add_conflicting_columns,
)


def expected_rows(ids, vectors, labels):
    adjacency = cosine_adjacency_matrix(vectors, labels)
    return [
        {
            "vec_id": vec_id,
            "n_links": n_links,
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, n_links, component_id in zip(
            ids, adjacency.sum(axis=1), connected_components(ids, adjacency)
        )
    ]


def make_vectors_at_cosines(vectors, cosines, rng):
    """Generate a random unit vector at the given cosine similarity to each input vector."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_records(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    columns = ([row[name] for row in rows] for name in ("vec_id", "embedding", "label"))
    assert collect_records(
        embedding_dedup(spark, sample_dir), "vec_id"
    ) == expected_rows(*columns)


@pytest.mark.parametrize("dimension", [3, 64, 256])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension):
    rng = np.random.default_rng(dimension)
    originals = rng.normal(size=(40 if dimension == 3 else 600, dimension))
    near_duplicates = make_vectors_at_cosines(
        originals, rng.uniform(0.925, 0.94, len(originals)), rng
    )
    vectors = np.vstack([originals, near_duplicates]).astype(np.float32)
    rows = collect_records(
        group_similar_embeddings(make_embeddings_df(spark, vectors)), "vec_id"
    )
    actual = np.array([row["n_links"] for row in rows])
    expected = cosine_adjacency_matrix(vectors, [0] * len(vectors)).sum(axis=1)
    assert np.all(actual <= expected)
    assert actual.sum() >= 0.95 * expected.sum()


@pytest.mark.parametrize("block_rows", [512, 60, 25])
def test_counts_each_link_once_in_cluster_of_near_and_exact_duplicates(
    spark, block_rows
):
    rng = np.random.default_rng(0)
    dense_cluster = rng.normal(size=64) + rng.normal(size=(300, 64)) / 12
    vectors = np.vstack(
        [
            rng.normal(size=(300, 64)),
            dense_cluster,
            dense_cluster[:1].repeat(300, axis=0),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = rng.integers(2, size=900)
    df = make_embeddings_df(spark, vectors, labels=labels.tolist())
    result = group_similar_embeddings(df, PivotSettings(block_rows=block_rows))
    assert collect_records(result, "vec_id") == expected_rows(
        range(900), vectors, labels
    )


def count_links(spark, vectors):
    """Return the detected and brute-force link counts for each vector."""
    vectors = vectors.astype(np.float32)
    rows = collect_records(
        group_similar_embeddings(make_embeddings_df(spark, vectors)), "vec_id"
    )
    actual = np.array([row["n_links"] for row in rows])
    return actual, cosine_adjacency_matrix(vectors, [0] * len(vectors)).sum(axis=1)


def test_meets_target_recall_in_large_sparse_cluster(spark):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(6000, 64))
    sparse_cluster = make_vectors_at_cosines(
        background[:1].repeat(3000, axis=0), np.full(3000, 0.94), rng
    )
    actual, expected = count_links(spark, np.vstack([background, sparse_cluster]))
    assert np.all(actual <= expected)
    assert actual.sum() / expected.sum() >= PivotSettings().target_recall


def test_dense_cluster_does_not_degrade_recall_in_sparse_cluster(spark):
    rng = np.random.default_rng(2)
    background = rng.normal(size=(3000, 64))
    sparse_cluster = make_vectors_at_cosines(
        background[:1].repeat(1000, axis=0), np.full(1000, 0.78), rng
    )
    near_duplicates = make_vectors_at_cosines(sparse_cluster, np.full(1000, 0.931), rng)
    dense_cluster = make_vectors_at_cosines(
        background[1:2].repeat(600, axis=0), np.full(600, 0.999), rng
    )
    actual, expected = count_links(
        spark, np.vstack([sparse_cluster, near_duplicates, dense_cluster, background])
    )
    assert np.all(actual <= expected)
    assert actual[:2000].sum() / expected[:2000].sum() >= 0.97


def test_invalid_rows_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [np.nan, 1],
        [np.inf, 1],
        [1, 1, 0],
    ]
    vectors = [[1, 1], [1, 1], [3e30, 3e30], [1, 1], [1, 1], [1, 1], *invalid, [1, 1]]
    ids = [0, 0, *range(2, 15), None]
    labels = [1, 1, 1, 2, None, None] + [1] * 10
    result = group_similar_embeddings(
        add_conflicting_columns(make_embeddings_df(spark, vectors, ids, labels))
    )
    rows = [tuple(row.values()) for row in collect_records(result, "vec_id")]
    assert rows[:3] == [(0, 2, 0, True), (0, 2, 0, True), (2, 2, 0, False)]
    assert rows[3:] == [(vec_id, 0, vec_id, True) for vec_id in ids[3:]]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []

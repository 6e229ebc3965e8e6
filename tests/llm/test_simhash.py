"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import pytest

from macroloom.llm import simhash
from macroloom.llm.linking import with_leaders
from macroloom.llm.queries import simhash_dedup
from macroloom.llm.simhash import SimHashSettings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    read_sample_texts,
    add_conflicting_columns,
)


def flip_random_bits(bits, n_flips, rng):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))


def test_simhash_dedup_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*sorted(read_sample_texts(sample_dir).items()))
    fingerprints = list(map(brute_force.simhash, texts))
    assert collect_records(simhash_dedup(spark, sample_dir)) == [
        {"doc_id": doc_id, "fingerprint": f"{bits:016x}", "component_id": component_id}
        for doc_id, bits, component_id in zip(
            ids, fingerprints, brute_force.hamming_groups(ids, fingerprints)
        )
    ]


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d e",
        generate_text(1, 400_000),
        generate_text(1, 399_990),
    ]
    rows = collect_records(
        simhash.find_near_duplicate_groups(
            add_conflicting_columns(make_documents_df(spark, texts))
        )
    )
    fingerprints = list(map(brute_force.simhash, texts))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    groups = [row["component_id"] for row in rows]
    assert groups == brute_force.hamming_groups(range(len(texts)), fingerprints)
    assert groups[:4] == [0] * 4 and groups[-1] == groups[-2]


def test_components_match_brute_force_for_chains_dense_clusters_and_boundary_pairs(
    spark,
):
    rng = random.Random(0)
    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(20):
        chain.append(flip_random_bits(chain[-1], 4, rng))
    dense_cluster = [
        flip_random_bits(centre, rng.randint(3, 4), rng) for _ in range(400)
    ]
    anchors = [rng.getrandbits(64) for _ in range(600)]
    neighbours = [
        flip_random_bits(bits, 4 + i % 2, rng) for i, bits in enumerate(anchors)
    ]
    fingerprints = [
        bits - 2**63 for bits in {*chain, *dense_cluster, *anchors, *neighbours}
    ]
    nodes = spark.createDataFrame(
        list(enumerate(fingerprints)), "first long, node long"
    )
    edges = simhash.find_fingerprint_edges(nodes, SimHashSettings(block_rows=16))
    component_ids = [
        row["leader"] for row in collect_records(with_leaders(nodes, edges), "first")
    ]
    assert component_ids == brute_force.hamming_groups(
        range(len(fingerprints)), fingerprints
    )


@pytest.mark.parametrize("distance", [0, 4, 7])
@pytest.mark.parametrize("n_points", [0, 10**6, 10**8, 10**10])
def test_grid_masks_cover_hamming_radius_for_any_corpus_size(n_points, distance):
    masks = simhash._build_grid_masks(n_points, distance)
    rng = random.Random(1)
    for _ in range(300):
        difference = flip_random_bits(0, distance, rng)
        assert any(mask & difference == 0 for mask in masks)


def test_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    texts = [first, first, first.upper(), first, second, second, third]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, ids=[4, 4, 4, 7, None, 9, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = [
        (row["doc_id"], row["text"].lower(), row["key"])
        for row in collect_records(deduplicated_df)
    ]
    assert rows == [(4, first, "mine"), (9, second, "mine"), (None, third, "mine")]


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )

"""Near-duplicate embedding detection with a pivot permutation index (Amato and Savino, 2008).

Each vector's signature is the ranked list of its nearest pivots, and the vector is added to the
posting lists of the first few. Two vectors are a candidate pair if they co-occur in two posting
lists and their full signatures share enough pivots. Candidates are verified by exact cosine
similarity, only in the list of their smallest shared pivot, so that each edge is counted once.
Tasks return neighbour counts and spanning forest edges, never all pairs.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import named_columns
from macroloom.llm.arrays import Ragged, to_numpy_columns, splitmix64_mix
from macroloom.llm.frames import (
    flat_map_batches,
    map_column_batches,
    checkpoint_to_parquet,
)
from macroloom.llm.linking import compare_in_tiles, spanning_forest_edges, with_leaders
from macroloom.llm.vectors import (
    is_valid_embedding,
    lists_to_matrix,
    l2_normalize,
    infer_dimension,
)
from macroloom.operators.skew import salted_join

_MIN_PIVOTS = 256
_N_SYNTHETIC_PAIRS = 1024
_N_PROBES = 1024
_EDGES_PER_PROBE = 8
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class PivotSettings:
    """Settings for embedding deduplication.

    Two vectors match if their cosine similarity is at least ``min_cosine``. A candidate pair must
    share at least ``min_shared`` of its ``n_described`` nearest pivots.

    The pivots are a sample of at most ``max_pivots`` vectors. Their number is halved until
    ``target_recall`` is met both on the true edges of sampled rows and on synthetic pairs at
    exactly ``min_cosine``, which represent edges too rare to be sampled. At the minimum pivot
    count, no pair is missed. ``block_rows`` limits how many rows a task compares at once and does
    not affect the result.
    """

    min_cosine: float = 0.93
    n_described: int = 16
    n_posted: int = 8
    min_shared: int = 5
    max_pivots: int = 1 << 14
    target_recall: float = 0.98
    block_rows: int = 512
    seed: int = 7


def group_similar_embeddings(
    df: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Cluster near-duplicate embeddings within each ``label``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it
    matches), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own). Every match meets the cosine threshold, computed in double precision.
    Input columns other than ``vec_id``, ``label`` and ``embedding`` are ignored.

    A row has no matches if its id or label is null, or if its ``embedding`` is null, zero or
    non-finite, contains a null, or differs from the most common dimension. Duplicate rows are
    treated like any other exact duplicates: they match each other and are indexed as one weighted
    node.
    """
    dimension = infer_dimension(df)
    is_valid = (
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_valid_embedding(dimension)}"
    )
    df = df.selectExpr("CAST(vec_id AS long) AS vec_id", "label", "embedding")
    content_hash = (
        "struct(xxhash64(label, embedding), xxhash64(embedding, label, 1)) AS content"
    )
    valid_df = df.filter(is_valid).selectExpr("*", content_hash)
    nodes = checkpoint_to_parquet(
        valid_df.groupBy("content", "label", "embedding")
        .agg(*named_columns(first="min(vec_id)", weight="count(*)"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    matches = checkpoint_to_parquet(
        _verify_candidates(nodes, _Pivots.fit(nodes, dimension, settings)),
        "vector-links",
    )
    edges = matches.filter("node != linked_to").selectExpr(
        "node AS a", "linked_to AS b"
    )
    components = (
        with_leaders(nodes.select("node", "content", "first", "weight"), edges)
        .join(
            matches.groupBy("node").agg(*named_columns(n_near="sum(n_near)")),
            "node",
            "left",
        )
        .selectExpr("content", "weight - 1 + coalesce(n_near, 0) AS n_links", "leader")
    )
    clustered_df = salted_join(
        valid_df.select("vec_id", "content"), components, ["content"], "vec_id"
    )
    invalid_df = df.filter(f"NOT ({is_valid})").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS leader"
    )
    return (
        clustered_df.drop("content")
        .unionByName(invalid_df)
        .selectExpr(
            "vec_id", "n_links", "leader AS component_id", "vec_id <=> leader AS kept"
        )
    )


@dataclass(frozen=True)
class _CalibrationPairs:
    """Matching pairs of unit vectors. Each row of ``weights`` gives one weighted recall estimate."""

    left: np.ndarray
    right: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _Pivots:
    """The pivot vectors, stored as L2-normalized rows of ``points``."""

    points: np.ndarray
    settings: PivotSettings

    @classmethod
    def fit(
        cls, nodes: DataFrame, dimension: int, settings: PivotSettings
    ) -> "_Pivots":
        """Sample enough pivots to roughly balance signature cost against comparison cost."""
        n_nodes = nodes.count()
        n_balanced = settings.n_posted * math.isqrt(n_nodes)
        n_pivots = min(max(n_balanced, _MIN_PIVOTS), settings.max_pivots)
        # Downsample first, or every partition would send a full sample of its own.
        downsampled = nodes.filter(
            f"pmod(xxhash64(content), {n_nodes + 1}) < {2 * n_pivots}"
        )
        sample = (
            downsampled.orderBy("content").limit(n_pivots).select("embedding").toArrow()
        )
        rng = np.random.default_rng(settings.seed)
        points = l2_normalize(rng.standard_normal((n_pivots, dimension)))
        sampled = (
            l2_normalize(lists_to_matrix(sample["embedding"]))
            if len(sample)
            else points.copy()
        )
        # Skip near-duplicate pivots, whose relative ranking would be noise. Near duplicates of one
        # vector can be up to twice the threshold angle apart.
        distinct_idx = np.flatnonzero(
            _max_cosine_to_previous(sampled) < 2 * settings.min_cosine**2 - 1
        )
        points[distinct_idx] = sampled[distinct_idx]
        synthetic_pairs = _generate_synthetic_pairs(
            np.resize(sampled, (_N_SYNTHETIC_PAIRS, dimension)), settings, rng
        )
        calibration_sets = [
            synthetic_pairs,
            *_sample_true_edges(nodes, n_nodes, settings.min_cosine),
        ]
        pivots = cls(points, settings)
        while n_pivots > settings.n_posted and not all(
            map(pivots._retrieves, calibration_sets)
        ):
            n_pivots = max(n_pivots // 2, settings.n_posted)
            pivots = cls(points[:n_pivots], settings)
        return pivots

    def describe(self, embeddings: pa.Array) -> pa.Array:
        nearest = self._nearest(l2_normalize(lists_to_matrix(embeddings)))
        return Ragged(
            nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
        ).to_lists()

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, closest first."""
        k = min(self.settings.n_described, len(self.points))
        batches = []
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            neg_similarity = -(vectors[start : start + _ROW_BATCH_SIZE] @ self.points.T)
            top_k = np.argpartition(neg_similarity, k - 1, axis=1)[:, :k]
            order = np.argsort(
                np.take_along_axis(neg_similarity, top_k, axis=1), axis=1
            )
            batches.append(np.take_along_axis(top_k, order, axis=1))
        return np.concatenate(batches, dtype=np.int32)

    def _retrieves(self, pairs: _CalibrationPairs) -> bool:
        same_pivot = (
            self._nearest(pairs.left)[:, :, None]
            == self._nearest(pairs.right)[:, None, :]
        )
        n_shared_lists = same_pivot[
            :, : self.settings.n_posted, : self.settings.n_posted
        ].sum(axis=(1, 2))
        is_candidate = (n_shared_lists >= 2) & (
            same_pivot.sum(axis=(1, 2)) >= self.settings.min_shared
        )
        return (
            min(pairs.weights @ is_candidate / pairs.weights.sum(axis=1))
            >= self.settings.target_recall
        )


def _max_cosine_to_previous(points: np.ndarray) -> np.ndarray:
    """Return each point's maximum cosine similarity to any earlier point, floored at 0."""
    blocks = (
        np.tril(points[start : start + _ROW_BATCH_SIZE] @ points.T, start - 1).max(
            axis=1
        )
        for start in range(0, len(points), _ROW_BATCH_SIZE)
    )
    return np.concatenate(list(blocks))


def _generate_synthetic_pairs(
    vectors: np.ndarray, settings: PivotSettings, rng: np.random.Generator
) -> _CalibrationPairs:
    """Generate pairs at exactly ``min_cosine``, mixing sampled vectors so none lies on a pivot."""
    weights = np.ones((1, len(vectors)))
    if vectors.shape[1] == 1:
        return _CalibrationPairs(vectors, vectors, weights)
    noise = l2_normalize(rng.standard_normal(vectors.shape))
    vectors = l2_normalize(sum(rng.permutation(vectors) for _ in range(8)) + noise)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosine = settings.min_cosine
    return _CalibrationPairs(
        vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal, weights
    )


def _sample_true_edges(
    nodes: DataFrame, n_nodes: int, min_cosine: float
) -> list[_CalibrationPairs]:
    """Draw a bounded sample of true edges by comparing probes with all nodes of the same label.

    Pairs are weighted two ways: by the number of edges they represent, and uniformly per vector,
    so that the many easy edges of a dense cluster cannot mask low recall elsewhere. Returns an
    empty list if no edges are found.
    """
    if n_nodes < 2:
        return []
    n_rows = nodes.agg(F.sum("weight")).first()[0]
    hash_cols = named_columns(label="xxhash64(label)", hash="xxhash64(content, 1)")
    hashed_df = nodes.select("embedding", "weight", *hash_cols)
    probability_expr = (
        f"least(1D, {_N_PROBES} * greatest(weight / {n_rows}, 1 / {n_nodes})) AS chance"
    )
    sampled_df = hashed_df.selectExpr("*", probability_expr).filter(
        f"shiftrightunsigned(hash, 11) < chance * {2**53}"
    )
    probes = sampled_df.toArrow().sort_by("hash")
    if not len(probes):
        return []
    sample_edges = partial(_sample_probe_edges, probes=probes, min_cosine=min_cosine)
    schema = "slot long, n_links double, draw double, partner array<double>"
    edges = (
        flat_map_batches(hashed_df, "embedding", sample_edges, schema)
        .groupBy("slot")
        .agg(*named_columns(n_links="sum(n_links)", partner="min_by(partner, draw)"))
        .toArrow()
        .sort_by("slot")
    )
    if not len(edges):
        return []
    slot, n_edges = to_numpy_columns(edges, "slot", "n_links")
    weight, probabilities = to_numpy_columns(probes, "weight", "chance")
    probe_idx = slot // _EDGES_PER_PROBE
    weights = np.stack(
        [
            n_edges * weight[probe_idx],
            n_edges / np.bincount(probe_idx, n_edges)[probe_idx],
        ]
    )
    left = l2_normalize(lists_to_matrix(probes["embedding"]))[probe_idx]
    right = lists_to_matrix(edges["partner"])
    return [_CalibrationPairs(left, right, weights / probabilities[probe_idx])]


def _sample_probe_edges(
    nodes: pa.RecordBatch, probes: pa.Table, min_cosine: float
) -> pa.RecordBatch:
    """Hash each probe's edges into slots, count them, and sample one neighbour per slot."""
    label, hashes, weight = to_numpy_columns(nodes, "label", "hash", "weight")
    probe_label, probe_hashes = to_numpy_columns(probes, "label", "hash")
    vectors = l2_normalize(lists_to_matrix(nodes["embedding"]))
    probe_vectors = l2_normalize(lists_to_matrix(probes["embedding"]))
    blocks = np.split(vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE))
    is_match = np.vstack([block @ probe_vectors.T >= min_cosine for block in blocks])
    is_match &= (label[:, None] == probe_label) & (hashes[:, None] != probe_hashes)
    neighbour_idx, probe_idx = np.nonzero(is_match)
    edge_hashes = splitmix64_mix(
        hashes.view(np.uint64)[neighbour_idx]
        + splitmix64_mix(probe_idx.astype(np.uint64))
    )
    slot = probe_idx * _EDGES_PER_PROBE + (edge_hashes % _EDGES_PER_PROBE).astype(
        np.int64
    )
    # Weighted sampling: the smallest exponential draw picks a neighbour in proportion to its weight.
    draw = -np.log1p((edge_hashes >> 11) / -(2.0**53)) / weight[neighbour_idx]
    min_draw = np.full(len(probes) * _EDGES_PER_PROBE, np.inf)
    np.minimum.at(min_draw, slot, draw)
    selected = np.flatnonzero(draw == min_draw[slot])
    neighbours = Ragged(
        vectors[neighbour_idx[selected]].ravel(),
        np.arange(len(selected) + 1) * vectors.shape[1],
    )
    return pa.record_batch(
        {
            "slot": slot[selected],
            "n_links": np.bincount(slot, weight[neighbour_idx])[slot[selected]].astype(
                np.float64
            ),
            "draw": draw[selected],
            "partner": neighbours.to_lists(),
        }
    )


def _verify_candidates(nodes: DataFrame, pivots: _Pivots) -> DataFrame:
    """Return partial match counts (``n_near``) and a spanning edge (``linked_to``) per ``node``.

    Long posting lists are sub-partitioned by a second pivot, which is safe because every candidate
    pair also co-occurs in a second list.
    """
    settings = pivots.settings
    signature = map_column_batches("embedding", pivots.describe, "array<int>").alias(
        "pivots"
    )
    index = checkpoint_to_parquet(
        nodes.select("node", "label", "weight", "embedding", signature), "pivot-index"
    )
    indexed_pivots = f"slice(pivots, 1, {settings.n_posted})"
    postings = index.select(
        "node",
        "label",
        *named_columns(posted=indexed_pivots, pivot=f"explode({indexed_pivots})"),
    )
    # Above this length, sub-partitioning a list replicates fewer rows than tiling it.
    split_threshold = settings.block_rows * (settings.n_posted - 1) / 2
    long_lists = (
        postings.groupBy("label", "pivot").count().filter(f"count > {split_threshold}")
    )
    second_pivots = (
        "IF(count IS NULL, array(pivot), filter(posted, other -> other > pivot))"
    )
    posting_lists = postings.join(long_lists, ["label", "pivot"], "left").selectExpr(
        "node", "label", "pivot", f"explode({second_pivots}) AS second"
    )
    return compare_in_tiles(
        posting_lists,
        ["label", "pivot", "second"],
        settings.block_rows,
        partial(_find_edges_in_posting_lists, settings=settings),
        "node long, n_near long, linked_to long",
        payloads=index.drop("label"),
    )


def _find_edges_in_posting_lists(
    members: pa.Table, tile_offsets: np.ndarray, settings: PivotSettings
) -> pa.RecordBatch:
    node, weight, pivot, second_pivot, side = to_numpy_columns(
        members, "node", "weight", "pivot", "second", "side"
    )
    signatures = lists_to_matrix(members["pivots"], np.int32)
    vectors = l2_normalize(lists_to_matrix(members["embedding"]))
    n_matches = np.zeros(len(members), np.int64)
    linked_to = node.copy()
    for start, stop in pairwise(tile_offsets.tolist()):
        if stop - start < 2:
            continue
        left = start + np.flatnonzero(side[start:stop] <= 0)
        right = start + np.flatnonzero(side[start:stop] >= 0)
        pair_mask = _candidate_mask(
            signatures[left],
            signatures[right],
            pivot[start],
            second_pivot[start],
            settings,
        )
        if side[start] == 0:
            pair_mask &= left[:, None] < right
        if not pair_mask.any():
            continue
        row_mask = pair_mask.any(axis=1)
        col_mask = pair_mask.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        pair_mask = pair_mask[row_mask][:, col_mask]
        pair_mask &= vectors[left] @ vectors[right].T >= settings.min_cosine
        n_matches[left] += pair_mask @ weight[right]
        n_matches[right] += weight[left] @ pair_mask
        src, dst = np.nonzero(pair_mask)
        src, dst = spanning_forest_edges(
            left[src] - start, right[dst] - start, stop - start
        )
        linked_to[start + src] = node[start + dst]
    matches = pa.record_batch(
        {"node": node, "n_near": n_matches, "linked_to": linked_to}
    )
    return matches.filter(n_matches > 0)


def _candidate_mask(
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    second_pivot: int,
    settings: PivotSettings,
) -> np.ndarray:
    """Flag signature pairs that share enough pivots and are assigned to this posting list alone."""
    unique_pivots, local_ids = np.unique(np.vstack([left, right]), return_inverse=True)
    left, right = local_ids[: len(left)], local_ids[len(left) :]

    def count_shared_pivots(prefix_len: int, pivot_mask: np.ndarray) -> np.ndarray:
        has_pivot = np.zeros((len(unique_pivots), len(right)), np.uint8)
        has_pivot[right[:, :prefix_len], np.arange(len(right))[:, None]] = 1
        has_pivot[~pivot_mask] = 0
        return has_pivot[left[:, :prefix_len].T].sum(axis=0, dtype=np.uint8)

    all_pivots = np.ones(len(unique_pivots), bool)
    return (
        (count_shared_pivots(settings.n_described, all_pivots) >= settings.min_shared)
        & (count_shared_pivots(settings.n_posted, all_pivots) >= 2)
        & (
            count_shared_pivots(
                settings.n_posted,
                (unique_pivots < second_pivot) & (unique_pivots != pivot),
            )
            == 0
        )
    )

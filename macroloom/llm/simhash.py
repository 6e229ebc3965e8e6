"""Near-duplicate document detection with SimHash, using a range join on segment popcounts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. The range join buckets the points
into grids. With the dimensions split into ``d + s`` groups, two points within distance ``d`` agree
on at least ``s`` groups, so they share a cell in the grid over those groups. Pairs in the same cell
are filtered by Manhattan distance and then verified by Hamming distance, with no false negatives.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from macroloom.functions.sql import comma_join, named_columns
from macroloom.llm.arrays import (
    to_numpy_columns,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_rows,
)
from macroloom.llm.frames import (
    DOCUMENT_HASH,
    DOCUMENT_ID,
    DOCUMENT_KEY,
    pack_row,
    map_column_batches,
    unpack_row,
    checkpoint_to_parquet,
)
from macroloom.llm.linking import compare_in_tiles, spanning_forest_edges, with_leaders
from macroloom.llm.words import Words
from macroloom.operators.ordering import first_row_per_group
from macroloom.operators.skew import salted_join

_SEGMENT_BITS = 2
_N_DIMENSIONS = 64 // _SEGMENT_BITS
# Probability that two random fingerprints have the same popcount in a segment.
_DIMENSION_MATCH_PROBABILITY = (
    math.comb(2 * _SEGMENT_BITS, _SEGMENT_BITS) / 4**_SEGMENT_BITS
)
# Shuffling a point one more time costs about as much as this many comparisons.
_COMPARISONS_PER_SHUFFLE = 200


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash deduplication.

    Two fingerprints match if their Hamming distance is at most ``max_distance``. ``block_rows``
    does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _N_DIMENSIONS:
            raise ValueError(f"max_distance must be from 0 to {_N_DIMENSIONS - 1}")


def simhash_fingerprint(
    text: str | Column, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a 64-bit SimHash as the bitwise majority of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased first. Text shorter than a shingle is treated as a single shingle.
    Null or blank text has fingerprint 0.
    """
    return map_column_batches(
        text, partial(_compute_fingerprints, settings=settings), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. Null and blank texts have fingerprint 0 and are matched like any
    other. Rows that share an id are each matched on their own text, and duplicate rows are
    preserved in the result. Other columns are ignored.
    """
    return _assign_components(docs, settings).selectExpr(
        "doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each component, with all its columns.

    Null ids sort last, and ties on id are broken by text hash. If several rows have the same id
    and text, an arbitrary one is kept.
    """
    join_keys = ["id", "hash"]
    canonical_keys = (
        _assign_components(docs, settings).filter("key = leader.key").select("key.*")
    )
    packed_df = docs.select(
        *named_columns(id=DOCUMENT_ID, hash=DOCUMENT_HASH), pack_row(docs)
    )
    # The deduplication and the join share a single shuffle of the texts.
    return unpack_row(
        first_row_per_group(packed_df, join_keys, "id").join(
            canonical_keys, join_keys, "left_semi"
        ),
        docs,
        [],
    )


def find_fingerprint_edges(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in the ``node`` column.

    The edges form exactly the same connected components as the full set of matching pairs.
    """
    masks = _build_grid_masks(nodes.count(), settings.max_distance)
    cells = (
        nodes.selectExpr("node", f"{_encode_unary_point('node')} AS point")
        .selectExpr(
            "*", f"explode(array({comma_join(f'{mask}L' for mask in masks)})) AS grid"
        )
        .selectExpr("node", "point", "xxhash64(grid, point & grid) AS cell")
    )
    find_edges = partial(_find_edges_in_cells, max_distance=settings.max_distance)
    return compare_in_tiles(
        cells, ["cell"], settings.block_rows, find_edges, "a long, b long"
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each row to a component. Rows with the same fingerprint enter the join as one node."""
    fingerprint_col = simhash_fingerprint(F.col("text").cast("string"), settings).alias(
        "node"
    )
    fingerprints = checkpoint_to_parquet(
        docs.select("doc_id", F.expr(DOCUMENT_KEY).alias("key"), fingerprint_col),
        "fingerprints",
    )
    first_doc = F.min(F.struct("key", "doc_id")).alias("first")
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("node").agg(first_doc), "distinct-fingerprints"
    )
    components = with_leaders(nodes, find_fingerprint_edges(nodes, settings)).select(
        "node", "leader"
    )
    return salted_join(fingerprints, components, ["node"], "key")


def _compute_fingerprints(texts: pa.Array, settings: SimHashSettings) -> pa.Array:
    (data, word_offsets), doc_offsets = Words.of(texts, lower=True)
    n_words = np.diff(doc_offsets)
    shingle_size = np.minimum(n_words, settings.shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_size + 1, 0)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(n_shingles))
    first_word = doc_offsets[doc_idx] + positions_in_rows(
        lengths_to_offsets(n_shingles)
    )
    spans = zip(
        word_offsets[first_word].tolist(),
        (word_offsets[first_word + shingle_size[doc_idx]] - 1).tolist(),
        strict=True,
    )
    text_bytes, seed = data.tobytes(), settings.seed
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], seed) for start, end in spans], "<u8"
    )
    # Counting byte values first and then expanding them to bits takes 8 passes instead of 64.
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bit_counts = [
        np.bincount(256 * doc_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _encode_unary_point(column: str) -> str:
    """Build SQL that unary-encodes segment popcounts, so Hamming distance equals Manhattan distance."""
    segment = f"shiftrightunsigned({column}, {{0}}) & {2**_SEGMENT_BITS - 1}"
    unary = f"shiftleft(shiftleft(1L, bit_count({segment})) - 1, {{0}})"
    return " | ".join(unary.format(shift) for shift in range(0, 64, _SEGMENT_BITS))


def _build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bit mask of each grid's dimensions. Larger inputs get more grids with finer cells."""

    def estimate_cost(n_shared: int) -> float:
        n_candidates = n_points * _DIMENSION_MATCH_PROBABILITY ** (
            _N_DIMENSIONS * n_shared / (max_distance + n_shared)
        )
        return math.comb(max_distance + n_shared, n_shared) * (
            _COMPARISONS_PER_SHUFFLE + n_candidates
        )

    # Single-group grids are so coarse that similar texts would produce oversized cells.
    max_shared = _N_DIMENSIONS - max_distance
    n_shared = min(range(min(2, max_shared), max_shared + 1), key=estimate_cost)
    dimension_masks = np.uint64(2**_SEGMENT_BITS - 1) << np.arange(
        0, 64, _SEGMENT_BITS, dtype=np.uint64
    )
    group_masks = [
        group.sum()
        for group in np.array_split(dimension_masks, max_distance + n_shared)
    ]
    return [
        int(np.sum(subset).view(np.int64))
        for subset in combinations(group_masks, n_shared)
    ]


def _find_edges_in_cells(
    members: pa.Table, tile_offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Find edges by comparing each row with the one ``gap`` rows ahead, vectorized across tiles."""
    side = members["side"].to_numpy()
    fingerprints, points = (
        values.view(np.uint64) for values in to_numpy_columns(members, "node", "point")
    )
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    row_idx = np.arange(len(members))
    edges = [np.zeros((2, 0), np.int32)]
    for gap in range(1, np.diff(tile_offsets).max()):
        row_idx = row_idx[row_idx + gap < tile_ends[row_idx]]
        matches = row_idx[
            np.bitwise_count(points[row_idx] ^ points[row_idx + gap]) <= max_distance
        ]
        matches = matches[side[matches] + side[matches + gap] == 0]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + gap])
            <= max_distance
        ]
        edges.append(np.array([matches, matches + gap], np.int32))
    src, dst = spanning_forest_edges(*np.hstack(edges), len(members))
    return pa.record_batch(
        {"a": fingerprints[src].view(np.int64), "b": fingerprints[dst].view(np.int64)}
    )

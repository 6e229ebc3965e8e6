"""Find co-moving panels: business-cycle groups and pairs with similar interest rates.

To avoid a self-join, panels are partitioned into blocks of bounded size. Each pair of blocks (a
*tile*) is compared in one task by matrix multiplication, and only matches that meet the threshold
contribute to the task's output.
"""

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.dates import month_index
from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE
from macroloom.functions.sql import named_columns
from macroloom.operators.components import connected_components
from macroloom.operators.ordering import with_global_row_number
from macroloom.operators.packed import (
    Ragged,
    map_chunks,
    collect_sorted_arrays,
    repartition_for_compute,
)
from macroloom.operators.skew import never_broadcast, with_group_aggregates
from macroloom.sources.scratch import checkpoint_df

# A block is replicated once per block it is compared with, so larger blocks mean fewer copies.
PANELS_PER_BLOCK = 8192
# Panels on each side of one matrix multiplication, and the target LSH bucket size.
SLICE_PANELS = 1024

# With fewer hyperplanes, hashing would prune very few candidate pairs.
_MIN_BITS = 3
# A variance below this fraction of the mean square is cancellation error from a constant series.
_CANCELLATION_TOLERANCE = 1e-13


def find_comoving_groups(
    changes: DataFrame,
    threshold: float = 0.7,
    min_months: int = 60,
    block_panels: int = PANELS_PER_BLOCK,
) -> DataFrame:
    """Group panels into connected components, linking those whose ``change`` is correlated.

    Each pair is correlated over its own overlapping months, which rules out hashing. The result is
    exact and evaluates every tile whose blocks overlap in time, so compute is quadratic in the
    number of panels. Each block is shuffled as a single row. A tile emits at most one row per
    panel, with its edge count and its component within that tile.
    """
    panels = _vectors(changes, min_months)
    # Assign blocks by start month so that a few long histories don't widen every tile's matrices.
    ranked_panels = with_global_row_number(
        panels, [F.expr("month[0]"), "panel_id"], "place"
    )
    blocks = checkpoint_df(
        ranked_panels.selectExpr("*", f"(place - 1) DIV {block_panels} AS block")
        .groupBy("block")
        .applyInArrow(
            _pack_block, "block bigint, first int, last int, ids binary, matrix binary"
        )
    )
    replicated_blocks = _get_overlapping_tiles(blocks, min_months).join(
        never_broadcast(blocks), "block"
    )
    tile_edges = checkpoint_df(
        repartition_for_compute(replicated_blocks, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compute_tile_edges(tile, threshold, min_months),
            "panel_id bigint, tile_root bigint, n_links bigint",
        )
    )
    roots = connected_components(
        tile_edges.selectExpr("panel_id AS a", "tile_root AS b")
    )
    members = (
        panels.selectExpr("panel_id", "panel_id AS root", "0L AS n_links")
        .unionByName(tile_edges.selectExpr("panel_id", "panel_id AS root", "n_links"))
        .unionByName(roots.selectExpr("node AS panel_id", "root", "0L AS n_links"))
        .groupBy("panel_id")
        .agg(*named_columns(group_id="min(root)", n_links="sum(n_links)"))
    )
    members_with_size = with_group_aggregates(
        members, ["group_id"], "panel_id", group_size=("sum", "1")
    )
    return members_with_size.select("panel_id", "group_id", "group_size", "n_links")


def find_similar_pairs(
    changes: DataFrame,
    threshold: float = 0.7,
    min_months: int = 60,
    recall: float = 0.99,
    block_panels: int = SLICE_PANELS,
) -> DataFrame:
    """Find nearly all panel pairs whose ``change`` cosine similarity is at least ``threshold``.

    At any input size, random-hyperplane LSH (Charikar, 2002) hashes panels into buckets of at most
    about one block. The number of independent bands is chosen so that a pair exactly at the
    threshold is found with probability ``recall``. Every candidate pair is verified exactly, and
    oversized buckets are split into tiles.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    panels = _vectors(changes, min_months).filter("exists(value, x -> x != 0)")
    n_bits = math.ceil(math.log2(max(2**_MIN_BITS, panels.count() / block_panels)))
    collision_probability = (1 - math.acos(threshold) / math.pi) ** n_bits
    n_bands = math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))

    signature_fn = partial(_compute_lsh_signatures, n_bands=n_bands, n_bits=n_bits)
    hashed_panels = checkpoint_df(
        map_chunks(
            panels,
            signature_fn,
            ["month", "value"],
            "signature array<bigint>",
            keep_inputs=True,
        )
    )
    # Assign buckets and tiles using IDs only. The vectors are joined back for the final shuffle.
    bucket_assignments = hashed_panels.selectExpr(
        "panel_id", "posexplode(signature) AS (band, bucket)"
    )
    tile_key = ["band", "bucket", "low", "high"]
    tile_assignments = (
        with_group_aggregates(
            bucket_assignments, ["band", "bucket"], "panel_id", n_panels=("sum", "1")
        )
        .selectExpr("*", f"ceil(n_panels / {2 * block_panels}) AS n_blocks")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS facing")
        .selectExpr("*", "pmod(xxhash64(panel_id), n_blocks) AS block")
        .selectExpr(
            "*", "least(block, facing) AS low", "greatest(block, facing) AS high"
        )
        .select("panel_id", "block", *tile_key)
    )
    vectors = never_broadcast(hashed_panels.drop("signature"))
    return (
        repartition_for_compute(tile_assignments.join(vectors, "panel_id"), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _find_similar_pairs_in_tile(tile, threshold),
            "panel_a bigint, panel_b bigint, similarity double",
        )
        .groupBy("panel_a", "panel_b")
        .agg(*named_columns(similarity="max(similarity)"))
    )


def _vectors(changes: DataFrame, min_months: int) -> DataFrame:
    panels = collect_sorted_arrays(
        changes, ["panel_id"], month=month_index("month_start"), value="change"
    )
    return checkpoint_df(panels.filter(f"size(value) >= {min_months}"))


def _pack_block(panels: pa.Table) -> pa.Table:
    """Pack a block into one row holding a mean-centred panel-by-month matrix.

    The columns span the months ``first`` to ``last``, with NaN for missing values.
    """
    first, last = pc.min_max(pc.list_flatten(panels["month"])).values()
    calendar = np.arange(first.as_py(), last.as_py() + 1)
    matrix = np.empty((len(panels), len(calendar)))
    # Fill one slice at a time, since the intermediate arrays are several times the output size.
    for panel_slice in _get_panel_slices(len(panels)):
        month, value = (
            Ragged.from_arrow(panels[name][panel_slice].combine_chunks())
            for name in ("month", "value")
        )
        dense = _to_dense_matrix(month, value, calendar)
        matrix[panel_slice] = dense - np.nanmean(dense, axis=1, keepdims=True)
    packed = {
        "ids": _as_binary(panels["panel_id"].to_numpy()),
        "matrix": _as_binary(matrix),
    }
    return pa.table(
        {"block": panels["block"][:1], "first": [first], "last": [last], **packed}
    )


def _as_binary(values: np.ndarray) -> pa.Array:
    """Wrap an array's bytes as a single Arrow binary value without copying."""
    offsets = np.array([0, values.nbytes], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_block(tile: pa.Table, row: int) -> dict:
    """Return a block's month range and zero-copy views of its Arrow buffers."""
    month_range = {name: tile[name][row].as_py() for name in ("first", "last")}
    return month_range | {
        name: _get_binary_buffer(tile[name][row : row + 1])
        for name in ("ids", "matrix")
    }


def _get_binary_buffer(single: pa.ChunkedArray) -> pa.Buffer:
    (chunk,) = filter(len, single.cast(pa.large_binary()).chunks)
    _, offsets, data = chunk.buffers()
    start, end = np.frombuffer(offsets, np.int64, 2, 8 * chunk.offset).tolist()
    return data[start:end]


def _get_overlapping_tiles(blocks: DataFrame, min_months: int) -> DataFrame:
    """Return a row per ``block`` of each tile (``low``, ``high``) with enough overlapping months."""
    low_blocks = blocks.selectExpr("block AS low", "last AS low_last")
    return (
        blocks.selectExpr(
            "block AS high", "first", "last", "explode(sequence(0, block)) AS low"
        )
        .join(low_blocks, "low")
        .filter(f"least(last, low_last) - first + 1 >= {min_months}")
        .selectExpr("low", "high", "explode(array_distinct(array(low, high))) AS block")
    )


def _align_blocks(*blocks: pa.Table) -> list[np.ndarray]:
    """Return each block as a panel-by-month matrix on a shared calendar, NaN where missing."""
    months, values = (
        [Ragged.from_arrow(block[name].combine_chunks()) for block in blocks]
        for name in ("month", "value")
    )
    calendar = np.unique(np.concatenate([month.values for month in months]))
    return [
        _to_dense_matrix(month, value, calendar)
        for month, value in zip(months, values, strict=True)
    ]


def _to_dense_matrix(month: Ragged, value: Ragged, calendar: np.ndarray) -> np.ndarray:
    matrix = np.full((len(month.sizes), len(calendar)), np.nan)
    matrix[month.cells()[1], calendar.searchsorted(month.values)] = value.values
    return matrix


def _compute_tile_edges(tile: pa.Table, threshold: float, min_months: int) -> pa.Table:
    """Correlate a block with itself or with a later-starting block, one slice pair at a time."""
    blocks = [
        _unpack_block(tile, row) for row in pc.sort_indices(tile["block"]).to_pylist()
    ]
    start = blocks[-1]["first"]
    end = min(block["last"] for block in blocks) + 1
    ids = np.concatenate([np.frombuffer(block["ids"], np.int64) for block in blocks])

    def slice_to_overlap(block: dict) -> np.ndarray:
        matrix = np.frombuffer(block["matrix"]).reshape(
            -1, block["last"] + 1 - block["first"]
        )
        return matrix[:, start - block["first"] : end - block["first"]]

    x = slice_to_overlap(blocks[0])
    y = slice_to_overlap(blocks[-1])
    nodes = np.arange(len(ids))
    left, right = nodes[: len(x)], nodes[-len(y) :]
    root = nodes
    n_links = np.zeros(len(ids), np.int64)
    for i, j in product(_get_panel_slices(len(x)), _get_panel_slices(len(y))):
        pair_mask = left[i, None] < right[j]
        if pair_mask.any():
            rows, columns = _find_correlated_pairs(
                x[i], y[j], pair_mask, threshold, min_months
            )
            a, b = left[i][rows], right[j][columns]
            n_links += np.bincount(np.concatenate([a, b]), minlength=len(ids))
            root = _find_component_roots(len(ids), root[a], root[b])[root]
    edges = pa.table({"panel_id": ids, "tile_root": ids[root], "n_links": n_links})
    return edges.filter(n_links > 0)


def _get_panel_slices(n_panels: int) -> list[slice]:
    return [
        slice(start, start + SLICE_PANELS) for start in range(0, n_panels, SLICE_PANELS)
    ]


def _find_correlated_pairs(
    x: np.ndarray,
    y: np.ndarray,
    pair_mask: np.ndarray,
    threshold: float,
    min_months: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs of two centred blocks that correlate over their shared months."""
    in_both = ~(np.isnan(x).all(axis=0) | np.isnan(y).all(axis=0))
    has_x, has_y = (1.0 - np.isnan(block[:, in_both]) for block in (x, y))
    x, y = (np.nan_to_num(block[:, in_both]) for block in (x, y))

    n = np.maximum(has_x @ has_y.T, 1)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    centred_sq_x = sum_sq_x - sum_x * sum_x / n
    centred_sq_y = sum_sq_y - sum_y * sum_y / n
    cross_products = x @ y.T - sum_x * sum_y / n
    candidates = np.nonzero(
        pair_mask
        & (cross_products >= threshold * np.sqrt(np.abs(centred_sq_x * centred_sq_y)))
    )

    def has_variance(centred_sq: np.ndarray, sum_sq: np.ndarray) -> np.ndarray:
        return (
            centred_sq[candidates]
            > _CANCELLATION_TOLERANCE * sum_sq[candidates]
            + ZERO_VARIANCE_TOLERANCE**2 * n[candidates]
        )

    is_valid = (
        (n[candidates] >= min_months)
        & has_variance(centred_sq_x, sum_sq_x)
        & has_variance(centred_sq_y, sum_sq_y)
    )
    return candidates[0][is_valid], candidates[1][is_valid]


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges ``a`` to ``b``."""
    root = np.arange(n_nodes)
    while np.any(root[a] != root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while np.any(root != root[root]):
            root = root[root]
    return root


def _compute_lsh_signatures(
    month: Ragged, value: Ragged, n_bands: int, n_bits: int
) -> dict[str, list]:
    calendar = np.unique(month.values)
    # Seed each month's coordinates with its month index so all tasks draw the same hyperplanes.
    hyperplanes = [
        np.random.default_rng(seed).standard_normal(n_bands * n_bits)
        for seed in calendar.astype(np.uint32)
    ]
    sign_bits = (
        np.nan_to_num(_to_dense_matrix(month, value, calendar)) @ np.array(hyperplanes)
        > 0
    )
    buckets = sign_bits.reshape(len(sign_bits), n_bands, n_bits) @ (
        1 << np.arange(n_bits)
    )
    return {"signature": list(buckets)}


def _find_similar_pairs_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    x, y = (np.nan_to_num(matrix) for matrix in _align_blocks(left, right))
    cosine = x @ y.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
    if tile["low"][0] == tile["high"][0]:
        cosine = np.tril(cosine, -1)
    rows, columns = np.nonzero(cosine >= threshold)
    a = left["panel_id"].to_numpy()[rows]
    b = right["panel_id"].to_numpy()[columns]
    pairs = {"panel_a": np.minimum(a, b), "panel_b": np.maximum(a, b)}
    return pa.table({**pairs, "similarity": np.minimum(cosine[rows, columns], 1)})

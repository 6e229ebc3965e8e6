"""Pairwise comparison within buckets in bounded-size tasks, and clustering of the matched pairs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.llm.arrays import to_numpy_columns, run_offsets
from macroloom.operators.components import connected_components
from macroloom.operators.skew import with_group_aggregates


def compare_in_tiles(
    members_df: DataFrame,
    bucket_columns: Sequence[str],
    block_rows: int,
    compare_func: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: str,
    payloads: DataFrame | None = None,
) -> DataFrame:
    """Compare every pair of members in a bucket exactly once, without materializing the pairs.

    Members are identified by ``node``. A bucket with more than ``block_rows`` members is hashed into
    blocks of about that size, and each pair of blocks forms a tile, which spreads a skewed bucket
    across the cluster. ``compare_func`` receives a table of complete tiles and their offsets. Within
    a tile, it must compare only members whose ``side`` values sum to 0. Pass large per-node columns
    in ``payloads``, which is joined to the members only for the final shuffle.
    """
    skewed_buckets_df = (
        members_df.groupBy(*bucket_columns)
        .count()
        .filter(f"count > {block_rows}")
        .selectExpr(*bucket_columns, f"ceil(count / {block_rows}) AS n_blocks")
    )
    tile_columns = [*bucket_columns, "tile"]
    tiled_df = (
        members_df.join(skewed_buckets_df, list(bucket_columns), "left")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), coalesce(n_blocks, 1)) AS block",
            "explode(sequence(0, coalesce(n_blocks, 1) - 1)) AS other",
        )
        .selectExpr(
            *members_df.columns,
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
            "CAST(sign(block - other) AS byte) AS side",
        )
    )
    if payloads is not None:
        tiled_df = tiled_df.join(payloads, "node")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_group(batches, tile_columns):
            yield compare_func(table, offsets)

    return (
        tiled_df.repartition(*tile_columns)
        .sortWithinPartitions(*tile_columns)
        .mapInArrow(compare_partition, schema)
    )


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the ``src``-``dst`` edges to fewer than ``n_nodes`` with the same connectivity."""
    nodes = np.arange(n_nodes)
    root = nodes.copy()
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    non_root_nodes = np.flatnonzero(root != nodes)
    return non_root_nodes, root[non_root_nodes]


def with_leaders(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each connected component of the ``a``-``b`` edges."""
    components_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).selectExpr(*nodes_df.columns, "coalesce(root, node) AS root")
    return with_group_aggregates(
        components_df, ["root"], "node", leader=("min", "first")
    ).drop("root")


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        offsets = run_offsets(*to_numpy_columns(table, *key_columns))[:-1]
        if offsets[-1]:
            yield table[: offsets[-1]], offsets
        pending = table[offsets[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])

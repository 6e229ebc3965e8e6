"""Approximate maximum inner product search with query-aware LSH (QALSH; Huang et al., 2015).

Vectors are hash-partitioned into blocks. Each block is mapped onto a unit sphere, where maximum
inner product is equivalent to minimum distance, and indexed as one sorted array per random
projection. Each query defines a bucket centred on its own projection in every array. Vectors that
collide with it in enough buckets become candidates and are scored exactly. The buckets are then
widened for a larger radius, without rehashing, until the radius covers the top-k candidates. Each
pair of query block and vector block is processed once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from macroloom.functions.sql import named_columns
from macroloom.llm.arrays import positions_in_rows, run_offsets
from macroloom.llm.frames import checkpoint_to_parquet
from macroloom.llm.vectors import (
    is_valid_embedding,
    lists_to_matrix,
    row_norms,
    l2_normalize,
    infer_dimension,
)
from macroloom.operators.ordering import top_n_per_group

# In standard deviations of a projected difference. Collision counts separate distances best at
# this width.
_BUCKET_HALF_WIDTH = 1.5
_LEAST_RADIUS, _DIAMETER = 0.05, 2.0
_CALIBRATION_SAMPLES = 4096
_QUERY_BATCH_SIZE = 32
_VERIFY_BATCH_VALUES = 1 << 16
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for the nearest-neighbour search.

    ``miss_rate`` is the false negative rate for a vector at exactly the final radius; it is lower
    for closer vectors. The radius grows by at most a factor of ``radius_ratio`` per iteration. Each
    task holds about ``block_rows`` vectors and twice as many queries.
    """

    k: int = 20
    n_projections: int = 192
    miss_rate: float = 0.05
    radius_ratio: float = 1.25
    block_rows: int = 8192
    seed: int = 7


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, with ties broken by the smaller id. A query never matches the
    vector with its own id, and matches all other vectors if there are at most ``k`` of them.

    Rows are dropped if the id is null, or if the embedding is null, zero, non-finite, contains a
    null or differs from the most common vector dimension. Rows with the same id are deduplicated,
    keeping the minimum embedding.
    """
    dimension = infer_dimension(vectors)
    hash_family = _Projections.draw(dimension + 1, settings)
    queries = _deduplicate_vectors(queries, dimension)
    vectors = _deduplicate_vectors(vectors, dimension)
    n_query_blocks = max(1, math.ceil(queries.count() / (2 * settings.block_rows)))
    n_vector_blocks = max(2, math.ceil(vectors.count() / settings.block_rows))

    def group_by_block_pair(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_col}",
            f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
        ).groupBy("query_block", "vector_block")

    grouped_queries = group_by_block_pair(
        queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
    )
    grouped_vectors = group_by_block_pair(
        vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
    )
    hits_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        lambda query_block, block: _search_block(
            query_block, block, hash_family, settings
        ),
        "query_id long, vec_id long, score double",
    )
    top_k_df = top_n_per_group(
        hits_df, ["query_id"], "score DESC, vec_id", settings.k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    valid_df = df.filter(f"vec_id IS NOT NULL AND {is_valid_embedding(dimension)}")
    keyed_df = valid_df.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding")
    return checkpoint_to_parquet(
        keyed_df.groupBy("vec_id").agg(*named_columns(embedding="min(embedding)")),
        "vectors",
    )


@dataclass(frozen=True)
class _Projections:
    """LSH family: projection directions, bucket half-width at radius 1, and collision threshold."""

    directions: np.ndarray
    half_width: float
    threshold: int

    @classmethod
    def draw(cls, dimension: int, settings: SearchSettings) -> "_Projections":
        """Sample random directions and calibrate the threshold on simulated difference vectors.

        Directions are drawn from orthogonal bases to reduce the variance of the collision counts.
        """
        rng = np.random.default_rng(settings.seed)
        n_per_basis = min(dimension, settings.n_projections)
        shape = (
            math.ceil(settings.n_projections / n_per_basis),
            dimension,
            n_per_basis,
        )
        bases = np.linalg.qr(rng.standard_normal(shape)).Q
        directions = bases.mT.reshape(-1, dimension)[: settings.n_projections]
        half_width = _BUCKET_HALF_WIDTH / math.sqrt(dimension)
        differences = l2_normalize(
            rng.standard_normal((_CALIBRATION_SAMPLES, dimension))
        )
        collisions = (np.abs(differences @ directions.T) <= half_width).sum(axis=1)
        return cls(
            directions, half_width, int(np.quantile(collisions, settings.miss_rate))
        )


class _BlockIndex:
    """Index over one block: its sorted projections and each vector's rank in each projection."""

    def __init__(self, block: pa.Table, hash_family: _Projections):
        self.ids = block["vec_id"].to_numpy()
        self._vectors = lists_to_matrix(block["embedding"])
        self._family = hash_family
        norms = row_norms(self._vectors)
        self._scale = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self._scale) ** 2)
        projected = (
            hash_family.directions
            @ np.column_stack([self._vectors / self._scale, extra_coordinate]).T
        )
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(block)))
        np.put_along_axis(self._places, order, np.arange(len(block)), axis=1)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        initial_radius: float,
        settings: SearchSettings,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score matrix (``-inf`` outside the top k) and each query's k-th distance."""
        centres = self._family.directions[:, :-1] @ l2_normalize(queries).T
        score_upper_bound = row_norms(queries) * self._scale
        scores = np.full((len(query_ids), len(self.ids)), -np.inf)
        needs_scoring = query_ids[:, None] != self.ids
        radius = np.full(len(query_ids), initial_radius)
        kth_distance = np.full(len(query_ids), np.inf)
        kth_score = np.full(len(query_ids), -np.inf)
        k = min(settings.k, len(self.ids))
        active = np.arange(len(query_ids))
        while len(active):
            collisions = self._collisions(centres[:, active], radius[active])
            is_candidate = (collisions >= self._family.threshold) | (
                radius[active, None] >= _DIAMETER
            )
            rows, columns = np.nonzero(is_candidate & needs_scoring[active])
            rows = active[rows]
            scores[rows, columns] = self._verify(queries, rows, columns)
            needs_scoring[rows, columns] = False
            kth_score[active] = np.sort(scores[active], axis=1)[:, -k]
            kth_distance = np.sqrt(np.maximum(0, 2 - 2 * kth_score / score_upper_bound))
            active = np.flatnonzero(~(kth_distance <= radius) & (radius < _DIAMETER))
            radius[active] = np.fmin(
                radius[active] * settings.radius_ratio, kth_distance[active]
            )
        return np.where(scores >= kth_score[:, None], scores, -np.inf), np.fmin(
            kth_distance, _DIAMETER
        )

    def _collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Count how many of each query's buckets contain each vector."""
        half_width = self._family.half_width * radius
        counts = np.zeros(
            (len(radius), len(self.ids)), np.min_scalar_type(len(centres))
        )
        for values, ranks, centre in zip(
            self._sorted, self._places, centres, strict=True
        ):
            bucket_bounds = np.searchsorted(
                values, [centre - half_width, centre + half_width]
            )
            start, stop = bucket_bounds.astype(ranks.dtype)[:, :, None]
            # Unsigned subtraction wraps for ranks below start, so one comparison tests both bounds.
            counts += (ranks - start < stop - start).view(np.uint8)
        return counts

    def _verify(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, in a fixed summation order so duplicates tie exactly."""
        scores = np.empty(len(rows))
        batch_size = max(1, _VERIFY_BATCH_VALUES // queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (queries[rows[batch]] * self._vectors[columns[batch]]).sum(
                axis=1
            )
        return scores


def _search_block(
    query_block: pa.Table,
    block: pa.Table,
    hash_family: _Projections,
    settings: SearchSettings,
) -> pa.Table:
    hits = [_HITS_SCHEMA.empty_table()]
    if not len(query_block) or not len(block):
        return hits[0]
    index = _BlockIndex(block.sort_by("vec_id"), hash_family)
    radius = _LEAST_RADIUS
    for query_batch in (
        query_block.sort_by("vec_id").combine_chunks().to_batches(_QUERY_BATCH_SIZE)
    ):
        query_ids = query_batch["vec_id"].to_numpy()
        scores, kth_distance = index.search(
            query_ids, lists_to_matrix(query_batch["embedding"]), radius, settings
        )
        # Warm-start the next batch with a radius large enough for most queries in this one.
        radius = max(_LEAST_RADIUS, np.quantile(kth_distance, 0.75))
        rows, columns = np.nonzero(scores > -np.inf)
        order = np.lexsort([columns, -scores[rows, columns], rows])
        top_k = order[positions_in_rows(run_offsets(rows)) < settings.k]
        rows, columns = rows[top_k], columns[top_k]
        hits.append(
            pa.table(
                [query_ids[rows], index.ids[columns], scores[rows, columns]],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits).combine_chunks()

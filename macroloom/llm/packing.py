"""Best-fit packing of documents into training sequences, pairing the large pieces first.

A sequence holds at most two pieces longer than a third of its capacity, so placing those is a
matching problem, and greedily pairing the largest with the largest partner that fits yields a
maximum matching. The smaller pieces are then placed by best-fit decreasing.
"""

import math
from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import named_columns
from macroloom.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_rows,
)
from macroloom.llm.byte_bpe import ByteBpe
from macroloom.llm.frames import (
    pack_row,
    group_round_robin,
    flat_map_batches,
    checkpoint_with_row_ids,
    unpack_row,
    checkpoint_to_parquet,
    sanitize_text,
)

_PIECE_COLUMNS = ["number", "doc_id", "piece", "length"]
# ``load`` is the number of tokens in the piece's sequence.
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "load"]


@dataclass(frozen=True)
class PackingSettings:
    """Each task packs a group of about ``lot_pieces`` pieces. Underfilled sequences are repacked."""

    capacity: int = 2048
    end_id: int = 0
    lot_pieces: int = 1 << 13


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize each row, append the end id, and split only documents that exceed the capacity.

    The result has ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``token_ids``, as
    little-endian unsigned 32-bit integers. Only a document's first piece may be shorter than the
    capacity. Null or empty text yields just the end id. Null and duplicate ids are passed through,
    and each row produces its own pieces. Other columns are ignored.
    """
    return flat_map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitize_text()),
        "text",
        partial(_tokenize_and_split, tokenizer=tokenizer, settings=settings),
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity. All input columns are
    kept, but an existing ``sequence_id`` or ``offset`` is replaced. Ties in length are broken by id
    and piece, with null ids last.
    """
    rows = checkpoint_with_row_ids(
        pieces.select("doc_id", "piece", "length", pack_row(pieces)), "pieces"
    )
    n_groups = max(1, math.ceil(rows.count() / settings.lot_pieces))
    placements = _pack_groups(
        _assign_pack_groups(rows.drop("row"), n_groups, settings.lot_pieces),
        settings.capacity,
    )
    packed = rows.select("number", "row").join(
        _repack_underfilled(placements, n_groups, settings), "number"
    )
    return unpack_row(packed, pieces, ["sequence_id", "offset"])


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, token_ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(*named_columns(parts=parts_expr, length="sum(length)"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def assign_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return each bin's items as indices into ``lengths``, which must be sorted descending."""
    n_large = sum(3 * length > capacity for length in lengths)
    bins = _pair_large_items(lengths[:n_large], capacity)
    gaps = sorted(
        (capacity - sum(lengths[item] for item in items), bin_index)
        for bin_index, items in enumerate(bins)
    )
    for item in range(n_large, len(lengths)):
        best_fit = bisect_left(gaps, (lengths[item], 0))
        if best_fit == len(gaps):
            gaps.append((capacity, len(bins)))
            bins.append([])
        gap, bin_index = gaps.pop(best_fit)
        bins[bin_index].append(item)
        insort(gaps, (gap - lengths[item], bin_index))
    return bins


def _assign_pack_groups(rows: DataFrame, n_groups: int, group_size: int) -> DataFrame:
    """Assign groups by hashing the id, so the result is independent of the input partitioning.

    Falls back to hashing the row number if null or duplicate ids would skew the groups.
    """
    group_by_id, group_by_row_number = (
        F.expr(f"int(pmod(xxhash64({columns}), {n_groups}))")
        for columns in ("doc_id, piece, length", "number")
    )
    is_balanced = (
        rows.groupBy(group_by_id).count().filter(f"count > {2 * group_size}").isEmpty()
    )
    return rows.withColumn("lot", group_by_id if is_balanced else group_by_row_number)


def _pack_groups(pieces: DataFrame, capacity: int) -> DataFrame:
    schema = pieces.selectExpr(
        *_PIECE_COLUMNS, *(f"bigint(NULL) AS {name}" for name in _PLACEMENT_COLUMNS)
    ).schema
    placements = group_round_robin(pieces, "lot").applyInArrow(
        lambda group: _pack_group(group, capacity), schema
    )
    return checkpoint_to_parquet(placements, "places")


def _repack_underfilled(
    placements: DataFrame, n_groups: int, settings: PackingSettings
) -> DataFrame:
    """Regroup and repack underfilled sequences, repeating while each round halves the group count.

    Sequences are assigned to groups whole and in order of load, so the emptiest share a group.
    """
    first_group_id, prev_n_groups = n_groups, math.inf
    while 1 < n_groups <= prev_n_groups / 2:
        underfilled = placements.filter(f"load < {settings.capacity}")
        load_counts = underfilled.groupBy("load").count().toArrow().sort_by("load")
        if not len(load_counts):
            break
        offsets = lengths_to_offsets(load_counts["count"].to_numpy())
        ranks = placements.sparkSession.createDataFrame(
            load_counts.append_column("rank", [offsets[:-1]])
        )
        group_expr = f"(rank + pmod(xxhash64(sequence_id), count)) DIV {settings.lot_pieces} + {first_group_id}"
        regrouped = underfilled.join(F.broadcast(ranks), "load").selectExpr(
            "*", f"int({group_expr}) AS lot"
        )
        full = placements.filter(f"load = {settings.capacity}")
        placements = full.unionByName(_pack_groups(regrouped, settings.capacity))
        prev_n_groups = n_groups
        n_groups = math.ceil(offsets[-1] / settings.lot_pieces)
        first_group_id += n_groups
    return placements


def _pair_large_items(lengths: list[int], capacity: int) -> list[list[int]]:
    unmatched = list(reversed(range(len(lengths))))
    bins = []
    while unmatched:
        item = unmatched.pop()
        n_fitting = bisect_right(
            unmatched, capacity - lengths[item], key=lengths.__getitem__
        )
        bins.append([item, unmatched.pop(n_fitting - 1)] if n_fitting else [item])
    return bins


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer: ByteBpe, settings: PackingSettings
) -> pa.RecordBatch:
    tokens = tokenizer.encode(batch["text"]).ended_with(settings.end_id)
    n_pieces = -(-tokens.lengths // settings.capacity)
    doc_index = offsets_to_row_indices(lengths_to_offsets(n_pieces))
    piece_index = positions_in_rows(lengths_to_offsets(n_pieces))
    start = np.maximum(
        0,
        tokens.lengths[doc_index]
        - (n_pieces[doc_index] - piece_index) * settings.capacity,
    )
    piece_offsets = np.append(tokens.offsets[doc_index] + start, len(tokens.values))
    pieces = Ragged(tokens.values.astype("<u4"), piece_offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": pieces.lengths,
            "token_ids": pieces.to_binary(),
        }
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    order = pc.sort_indices(group, sort_keys).to_numpy()
    lengths = group["length"].to_numpy()[order]
    if not 1 <= lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    bins = assign_bins(lengths.tolist(), capacity)
    if "sequence_id" in group.column_names and len(
        group["sequence_id"].unique()
    ) <= len(bins):
        return group.select([*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS])
    items, bin_offsets = np.concatenate(bins), lengths_to_offsets(
        [len(items) for items in bins]
    )
    bin_index = offsets_to_row_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[items])
    return pa.table(
        {
            **{name: group[name].take(order[items]) for name in _PIECE_COLUMNS},
            "sequence_id": (group["lot"][0].as_py() << 32) + bin_index,
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_index]],
            "load": np.diff(token_offsets[bin_offsets])[bin_index],
        }
    )

"""Ragged arrays backed by flat NumPy arrays, with conversion to and from Arrow."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Input size limits per kernel call. A kernel's intermediate arrays are tens of times larger.
_MAX_SLICE_ITEMS = 1 << 21
_MAX_SLICE_ROWS = 1 << 12


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary array. Nulls become empty rows."""
        texts = single_chunk(texts.cast(pa.large_binary()).fill_null(b""))
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return Ragged(self.values[value_indices], offsets)

    def regrouped(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self) -> np.ndarray:
        return np.bincount(
            offsets_to_row_indices(self.offsets), self.values, self.n_rows
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            *map(pa.py_buffer, [self.offsets * self.values.itemsize, self.values]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_rows(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which every key is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each key in ``wanted``, or ``default``. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(wanted.shape, default, values.dtype)
    indices = np.searchsorted(keys[:-1], wanted)
    return np.where(keys[indices] == wanted, values[indices], default)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def single_chunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy_columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def bounded_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Split a string or list column into slices of bounded total length, keeping rows intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_fn(column).fill_null(0).to_numpy()
    return slices_by_size(
        np.maximum(sizes, _MAX_SLICE_ITEMS // _MAX_SLICE_ROWS), _MAX_SLICE_ITEMS
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))

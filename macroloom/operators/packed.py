"""Apply NumPy kernels to series packed into array columns.

Spark has no built-in functions for recurrences or linear algebra. For those, each series (or one
panel's monthly rows) is packed into a single row of arrays, whose size is bounded by the date
range. Spark distributes the rows, and kernels process them in chunks as flat NumPy buffers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from macroloom.functions.sql import comma_join, named_columns

# Maximum rows and input bytes per kernel call. With the date range, they bound kernel memory.
_MAX_CHUNK_ROWS = 1024
_MAX_CHUNK_BYTES = 2 << 20

Kernel = Callable[..., Mapping[str, Any]]


@dataclass(frozen=True)
class Ragged:
    """Variable-length arrays stored as a flat buffer plus offsets. Null elements are NaN."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> Ragged:
        offsets = column.offsets.to_numpy()
        values = column.values[offsets[0] : offsets[-1]].to_numpy(zero_copy_only=False)
        return cls(values, offsets - offsets[0])

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def like(self, values: np.ndarray) -> Ragged:
        """Return a `Ragged` with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def padded(self) -> np.ndarray:
        """Return a NaN-padded matrix with one array per column, to vectorize each time step."""
        matrix = np.full((self.sizes.max(), len(self.sizes)), np.nan)
        matrix[self.cells()] = self.values
        return matrix

    def unpadded(self, matrix: np.ndarray) -> Ragged:
        """Convert a padded matrix back to a `Ragged`. This is the inverse of `padded`."""
        return self.like(matrix[self.cells()])

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's position within its array and the index of that array."""
        array_index = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.arange(len(array_index)) - self.offsets[array_index], array_index


def collect_sorted_arrays(
    df: DataFrame, key: Sequence[str], **arrays: str
) -> DataFrame:
    """Return one row per key with one array per expression, all sorted by the first expression."""
    struct_fields = comma_join(f"{expr} AS {name}" for name, expr in arrays.items())
    return (
        df.groupBy(*key)
        .agg(
            *named_columns(
                _members=f"sort_array(collect_list(struct({struct_fields})))"
            )
        )
        .selectExpr(*key, *(f"_members.{name} AS {name}" for name in arrays))
    )


def repartition_for_compute(df: DataFrame, *key: str) -> DataFrame:
    """Repartition for work that is compute-heavy relative to its input size.

    Adaptive query execution (AQE) coalesces partitions by size, but respects an explicit count.
    This uses the next multiple of the core count above ``spark.sql.shuffle.partitions``. If the
    two were equal, Spark would eliminate this shuffle after another on the same key, and then
    coalesce that shuffle's partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores * (shuffle_partitions // n_cores + 1), *key)


def map_chunks(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[str],
    outputs: str,
    keep_inputs: bool = False,
) -> DataFrame:
    """Apply a kernel to chunks of rows, replacing ``inputs`` with ``outputs`` (a DDL string).

    The kernel takes one argument per input column and returns the outputs by name. Array columns
    are passed as `Ragged` and other columns as NumPy arrays. NaN results are converted to null.
    """
    passthrough_fields = [
        field for field in df.schema if keep_inputs or field.name not in inputs
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    output_schema = StructType.fromDDL(outputs)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in output_schema}

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(map(_split_batch, batches)):
            results = kernel(*(_to_numpy(chunk[name]) for name in inputs))
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_names}
                | {
                    name: _to_arrow(results[name], dtype)
                    for name, dtype in arrow_types.items()
                }
            )

    return df.mapInArrow(
        apply_kernel, StructType([*passthrough_fields, *output_schema])
    )


def map_rows(
    df: DataFrame,
    kernel: Kernel,
    inputs: Sequence[str],
    outputs: str,
    keep_inputs: bool = False,
) -> DataFrame:
    """Like `map_chunks`, but call the kernel once per row. Omitted outputs are null."""
    output_names = StructType.fromDDL(outputs).names

    def apply_per_row(*columns: Ragged | np.ndarray) -> dict[str, list]:
        results = [kernel(*args) for args in zip(*columns, strict=True)]
        return {name: [result.get(name) for result in results] for name in output_names}

    return map_chunks(df, apply_per_row, inputs, outputs, keep_inputs)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    midpoint = batch.num_rows // 2
    if midpoint and (
        batch.num_rows > _MAX_CHUNK_ROWS or batch.nbytes > _MAX_CHUNK_BYTES
    ):
        yield from _split_batch(batch[:midpoint])
        yield from _split_batch(batch[midpoint:])
    elif batch.num_rows:
        yield batch


def _to_numpy(column: pa.Array) -> Ragged | np.ndarray:
    if pa.types.is_list(column.type):
        return Ragged.from_arrow(column)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(result: Ragged | np.ndarray | list, dtype: pa.DataType) -> pa.Array:
    if isinstance(result, Ragged):
        values = pa.array(result.values, dtype.value_type, from_pandas=True)
        return pa.ListArray.from_arrays(result.offsets, values, dtype)
    return pa.array(result, dtype, from_pandas=True)

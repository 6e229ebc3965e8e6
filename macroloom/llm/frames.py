"""Shared Spark utilities for the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroloom.functions.sql import named_columns, quoted
from macroloom.llm.arrays import bounded_slices
from macroloom.operators.ordering import first_row_per_group
from macroloom.operators.skew import salted_join
from macroloom.sources.scratch import create_scratch_folder

# Composite key that identifies and orders documents, even with duplicate ids. Null ids sort last.
DOCUMENT_ID = f"coalesce(CAST(doc_id AS long), {2**63 - 1}L)"
DOCUMENT_HASH = "shiftrightunsigned(xxhash64(CAST(doc_id AS long), text), 1)"
DOCUMENT_KEY = f"named_struct('id', {DOCUMENT_ID}, 'hash', {DOCUMENT_HASH})"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fixed per-row overhead in a shard, counted even if the text is empty.
_ROW_BYTES = 32


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = create_scratch_folder(spark, label).path
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` with a unique row id, ``number``, that is stable across task retries."""
    return checkpoint_to_parquet(
        df.withColumn("number", F.monotonically_increasing_id()), label
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def map_column_batches(
    column: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of a string or array column."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in bounded_slices(values):
                yield func(values[row_slice])

    # Marking the UDF nondeterministic stops the optimizer from re-evaluating it in a later filter.
    return F.arrow_udf(apply_to_batches, return_type).asNondeterministic()(column)


def flat_map_batches(
    df: DataFrame,
    size_column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over Arrow batches, sliced to bound the size of ``size_column``."""

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch[size_column]):
                yield func(batch[row_slice])

    return df.mapInArrow(apply_to_batches, schema)


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing invalid bytes and mapping null to empty."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def apply_in_shards(
    docs: DataFrame, shard_bytes: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``transform`` on shards of about ``shard_bytes`` of text, regardless of source or id.

    The transform receives ``shard``, ``id``, ``hash``, ``text`` and ``row``, and must return each
    ``row`` with its results. In the final output, ``row`` holds all input columns except the text.
    ``shard`` is non-decreasing in ``hash``, so sort orders that use it don't depend on shard size.

    Rows with the same id and text share a shard. If such duplicates would fill one, the transform
    runs on deduplicated documents and a salted join maps its results back to all rows. The output
    is the same either way.
    """
    keyed_df = docs.select(
        *named_columns(id=DOCUMENT_ID, hash=DOCUMENT_HASH, text="CAST(text AS string)"),
        pack_row(docs, without="text"),
    )
    size_expr = f"coalesce(octet_length(text), 0) + {_ROW_BYTES}L"
    n_bytes, n_skewed_keys = (
        keyed_df.groupBy("hash")
        .agg(*named_columns(total=f"sum({size_expr})", single=f"max({size_expr})"))
        .selectExpr(
            "coalesce(sum(total), 0)", f"count_if(total - single > {shard_bytes})"
        )
        .first()
    )
    n_tasks = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(2, n_tasks, math.ceil(n_bytes / shard_bytes))
    shard_expr = f"CAST(hash DIV {2**63 // n_shards + 1}L AS int) AS shard"
    if not n_skewed_keys:
        return transform(keyed_df.selectExpr(shard_expr, "*"))

    join_key = F.struct("id", "hash")
    deduplicated_df = checkpoint_to_parquet(
        first_row_per_group(keyed_df.withColumn("row", join_key), ["id", "hash"], "id"),
        "documents",
    )
    results_df = transform(
        deduplicated_df.selectExpr(shard_expr, "*")
    ).withColumnRenamed("row", "key")
    all_rows_df = checkpoint_with_row_ids(
        keyed_df.select(join_key.alias("key"), "row"), "repeated-rows"
    )
    return salted_join(all_rows_df, results_df, ["key"], "number").drop("key", "number")


def group_round_robin(df: DataFrame, group_id_column: str) -> GroupedData:
    """Group by an integer id, partitioning round-robin to avoid the skew of hash partitioning."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, group_id_column).groupBy(group_id_column)


def pack_row(df: DataFrame, without: str = "") -> Column:
    """Pack the columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*(quoted(name) for name in df.columns if name != without)).alias(
        "row"
    )


def packed_row_schema(df: DataFrame, added_ddl: str) -> StructType:
    """Return a schema with the pass-through ``row`` struct and the columns in ``added_ddl``."""
    return StructType([df.schema["row"], *StructType.fromDDL(added_ddl)])


def unpack_row(
    packed_df: DataFrame, original_df: DataFrame, added_columns: Sequence[str]
) -> DataFrame:
    """Unpack the original columns from ``row``. Added columns replace any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name) for name in original_df.columns
    }
    return packed_df.select(
        *(columns | {name: F.col(name) for name in added_columns}).values()
    )


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate an expensive struct once and add its fields, replacing columns of the same name."""
    packed_df = df.select(pack_row(df), struct_column.alias("result"))
    return unpack_row(packed_df.select("row", "result.*"), df, field_names)

"""Storage for intermediate results that tolerates executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from macroloom.sources.folders import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SMALL_TASK_BYTES = 16 << 20
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return (
        Folder(spark, _ensure_checkpoint_dir(spark))
        / f"macroloom-{label}-{uuid4().hex}"
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and row order."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def small_tasks(spark: SparkSession, min_partitions: int = 1) -> Iterator[None]:
    """Cap the target size of input and shuffle partitions at 16 MB within a ``with`` block.

    Series compress to a few bytes per row. With Spark's defaults, a task gets tens of millions of
    rows and spills when sorting them for the next shuffle. AQE coalesces small shuffle partitions
    but rarely splits large ones, so pass ``min_partitions`` when the data size is known.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    original_conf = {
        key: spark.conf.get(key) for key in (*_TASK_SIZE_SETTINGS, _PARTITIONS_SETTING)
    }
    keys_to_cap = [
        key
        for key in _TASK_SIZE_SETTINGS
        if parse_bytes(original_conf[key]) > _SMALL_TASK_BYTES
    ]
    overrides = dict.fromkeys(keys_to_cap, _SMALL_TASK_BYTES)
    if min_partitions > int(original_conf[_PARTITIONS_SETTING]):
        overrides[_PARTITIONS_SETTING] = min_partitions
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            spark.conf.set(key, original_conf[key])


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if none is set."""
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="macroloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path

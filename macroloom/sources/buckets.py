"""Read and write hash-bucketed Parquet files, which can be merged without a shuffle.

Spark only supports bucketing through its catalog, so each call registers a temporary external
table while it writes or plans the read. Dropping an external table does not delete its files.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.sources.folders import Folder

_PARQUET_OPTIONS = {
    # Filters skip whole pages, and the default of 20,000 rows would mix too many series per page.
    "parquet.page.row.count.limit": 4096,
    "compression": "zstd",
}


def write_buckets(
    df: DataFrame, folder: Folder, bucket_col: str, n_buckets: int, order: Sequence[str]
) -> None:
    """Write bucketed files to a new folder, each sorted by the expressions in ``order``."""
    sort_keys = {
        expr if expr in df.columns else f"_order_{i}": expr
        for i, expr in enumerate(order)
    }
    derived_cols = {name: expr for name, expr in sort_keys.items() if name != expr}
    writer = (
        df.select("*", *named_columns(**derived_cols))
        .write.bucketBy(n_buckets, bucket_col)
        .sortBy(*sort_keys)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=folder.absolute(), **_PARQUET_OPTIONS
        )


def read_buckets(
    folder: Folder, files: Iterable[str], schema: str, bucket_col: str, n_buckets: int
) -> DataFrame:
    """Read the given files under ``folder``. All files in a bucket are read by the same task."""
    file_names_sql = comma_join(literal(path.rpartition("/")[2]) for path in files)
    with _temp_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({bucket_col}) INTO {n_buckets} BUCKETS
                LOCATION {literal(folder.absolute())}"""
        )
        return folder.spark.table(table_name).filter(
            f"_metadata.file_name IN ({file_names_sql})"
        )


def group_files_by_bucket(files: Iterable[str]) -> list[list[str]]:
    """Group files by the bucket ID that Spark appends to their names, preserving input order."""
    files_by_bucket: dict[str, list[str]] = {}
    for path in files:
        files_by_bucket.setdefault(
            re.fullmatch(r".*_(\d+)\.[^/]*", path)[1], []
        ).append(path)
    return list(files_by_bucket.values())


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"macroloom_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

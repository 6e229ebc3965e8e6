"""Read input tables and export results for users without access to the store."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macroloom.schemas import Table
from macroloom.sources.folders import VersionedFolder, Folder

_CSV_FOLDER, _CSV_MARK = "csv", "_EXPORTED"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    return spark.read.schema(schema).parquet(*(folder.path for folder in folders))


def export_csv(df: DataFrame, folder: Folder, order: Sequence[str]) -> Folder:
    """Export ``df`` to the ``csv`` subfolder, with each file sorted by ``order``.

    Files are written to a staging folder and then moved into place. The previous export is archived
    under ``_exports``, which Spark readers ignore. Nothing else in the folder is modified.
    """
    target = folder / _CSV_FOLDER
    work_folder = folder / "_exports" / uuid4().hex
    if target.exists() and not (target / _CSV_MARK).exists():
        raise FileExistsError(
            f"{target.path} is no earlier export, so it can't be replaced"
        )
    staging = work_folder / "draft"
    df.sortWithinPartitions(*order).write.options(**_CSV_OPTIONS).csv(staging.path)
    staging.write_text(_CSV_MARK, "")
    if target.exists():
        target.move_to(work_folder / "replaced")
    staging.move_to(target)
    return target


def read_csv_export(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a folder's current CSV export. The read fails if the header doesn't match the schema."""
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema="false", multiLine="true"
    )
    return reader.csv((folder / _CSV_FOLDER).path)


def write_parquet(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The folder must not already exist."""
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def publish_parquet(df: DataFrame, folder: Folder) -> DataFrame:
    """Publish ``df`` as Parquet in a new version of the folder, and read it back."""
    with VersionedFolder(folder).publish() as version:
        return write_parquet(df, version.folder)

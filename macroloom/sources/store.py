"""The research store: Parquet tables with constraint validation and idempotent upserts.

Tables are hash-bucketed. An upsert shuffles only its batch and appends a delta file to each
affected bucket. Those files are merged on read without a shuffle, and each bucket is compacted
independently once it reaches a threshold. Files are never overwritten, so an interrupted run
cannot lose stored rows.
"""

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.operators import constraints, merging
from macroloom.schemas import (
    CATALOG,
    MAIN_TABLES,
    OBSERVATIONS,
    STORED_FEATURES,
    KeyedTable,
    Table,
)
from macroloom.sources.buckets import group_files_by_bucket, read_buckets, write_buckets
from macroloom.sources.files import publish_parquet, read_folders, table_path
from macroloom.sources.folders import (
    Version,
    VersionedFolder,
    Folder,
    resolve_current_version,
)
from macroloom.sources.scratch import cached, small_tasks
from macroloom.sources.watching import announce

_log = logging.getLogger(__name__)

# Buckets are sized to fit both limits, and the table is rebucketed once they have grown fourfold.
# A task sorts a whole bucket, and each row takes 100+ bytes in memory, however small it is on disk.
_BUCKET_ROWS = 1_000_000
_BUCKET_BYTES = 32 << 20
_BUCKET_GROWTH_FACTOR = 4
_MAX_BUCKETS = 100_000

# Column count assumed by _BUCKET_ROWS (a decimal counts as three). Wider rows lower the row limit.
_ROW_WIDTH = 8

# A bucket is compacted when its delta files reach this fraction of its base file's size, or this
# file count. That bounds write amplification to a constant factor.
_COMPACTION_RATIO = 0.1
_MAX_PENDING_FILES = 64

_SCHEMA_FILE = "_schema.sql"


@dataclass(frozen=True)
class _Manifest:
    """Commit metadata: either the adopted path or the active data files with their sizes.

    ``n_rows`` counts every row version in those files, or is None if they have not been counted.
    """

    adopted: str | None = None
    files: dict[str, int] = field(default_factory=dict)
    n_buckets: int = 0
    last_id: int = 0
    n_rows: int | None = None


class StoredTable:
    """A keyed store table. A bucket needs at least ``compact_after`` deltas to auto-compact."""

    def __init__(
        self, spec: KeyedTable, store_folder: Folder, compact_after: int = 1
    ) -> None:
        self.spec = spec
        self.folder = store_folder / spec.name
        self._parent = spec.references and StoredTable(spec.references, store_folder)
        self._compact_after = compact_after
        self._editions = VersionedFolder(self.folder)

    def create(self) -> None:
        """Create the table if it does not exist. Stored rows are left untouched."""
        if not (self.folder / _SCHEMA_FILE).exists():
            self.folder.write_text(_SCHEMA_FILE, self.spec.ddl)

    def adopt(self, source: Folder) -> None:
        """Initialize an empty table from existing Parquet data, without modifying the source.

        The source is read in place until the first upsert copies it into buckets.
        """
        if self._editions.current_number():
            raise ValueError(f"{self.spec.name} already has rows")
        if not source.exists():
            raise FileNotFoundError(source.path)
        with self._editions.publish("adopted") as new_version:
            _set_manifest(new_version, _Manifest(adopted=source.absolute()))
        announce(self.folder)

    def read(self) -> DataFrame:
        """Return the current snapshot, one row per key. Later upserts do not affect it."""
        spark = self.folder.spark
        manifest = self._contents()
        if manifest.adopted:
            return self._unmerged(manifest)
        buckets = group_files_by_bucket(manifest.files)
        compacted_paths = [
            self.folder / files[0] for files in buckets if len(files) == 1
        ]
        df = read_folders(spark, compacted_paths, self.spec.ddl)
        if buckets_to_merge := [files for files in buckets if len(files) > 1]:
            df = df.union(
                self._merged(manifest, buckets_to_merge).select(*self.spec.columns)
            )
        return df

    def read_keys(self) -> DataFrame:
        """Scan the table's keys without merging. Keys with uncompacted updates are duplicated."""
        return self._unmerged(self._contents()).select(*self.spec.key)

    def read_clustered(self) -> tuple[DataFrame, DataFrame]:
        """Return `read` and `read_keys` for the same commit, each with the cluster column added.

        Rows are partitioned by that column, one bucket per task. Only adopted data is shuffled.
        """
        manifest = self._contents()
        raw_df = self._unmerged(manifest)
        buckets = group_files_by_bucket(manifest.files)
        if not buckets:
            df = merging.repartition_by_cluster(
                raw_df, self.spec, self._n_buckets(manifest, raw_df.count())
            )
        elif any(len(files) > 1 for files in buckets):
            df = self._merged(manifest, buckets)
        else:
            df = self._versions(manifest, buckets)
        keys_df = raw_df.select(
            *self.spec.key, merging.cluster_hash(self.spec).alias(merging.CLUSTER)
        )
        return df.select(*self.spec.columns, merging.CLUSTER), keys_df

    def upsert(self, df: DataFrame) -> int:
        """Atomically upsert ``df`` and return its row count. An empty batch creates no commit.

        A not-null, length, unique key or foreign key violation fails the whole batch with the
        name of the violated constraint.
        """
        conformed_df = constraints.enforce_schema(df, self.spec)
        with small_tasks(self.folder.spark), cached(conformed_df) as batch_df:
            n_rows = constraints.count_with_foreign_key_check(
                batch_df, self.spec, self._referenced()
            )
            if n_rows:
                self._commit(batch_df, n_rows)
        _log.info("upserted %d rows into %s", n_rows, self.spec.name)
        if n_rows:
            self._compact(self._is_worth_compacting)
            announce(self.folder)
        return n_rows

    def n_tasks(self, n_rows: int) -> int:
        """Estimate the number of tasks needed to sort ``n_rows`` of this table without spilling."""
        width = sum(
            3 if dtype.startswith("decimal") else 1
            for dtype in self.spec.columns.values()
        )
        return math.ceil(n_rows * max(1, width / _ROW_WIDTH) / _BUCKET_ROWS)

    def refusals(self, df: DataFrame, batch_column: str) -> DataFrame:
        """Return the ``batch_column`` values that `upsert` would reject, with their violations."""
        return constraints.find_batch_violations(
            df, self.spec, self._referenced(), batch_column
        )

    def compact(self) -> None:
        """Compact every bucket that has multiple files, so reads no longer need a merge."""
        self._compact(lambda file_sizes: len(file_sizes) > 1)
        announce(self.folder)

    def superseded(self) -> list[str]:
        """List the data files the table no longer references, for a retention policy to expire."""
        active_files = self._contents().files
        all_files = chain.from_iterable(
            map(_list_data_files, self._editions.newest_first())
        )
        return [
            (self.folder / path).path for path in all_files if path not in active_files
        ]

    def _commit(self, batch_df: DataFrame, n_incoming: int) -> None:
        manifest = self._contents()
        id_column = self.spec.surrogate_id
        n_stored = manifest.n_rows or self._unmerged(manifest).count()
        n_buckets = self._n_buckets(manifest, n_stored + n_incoming)
        needs_rebucketing = n_buckets != manifest.n_buckets
        with self._editions.publish(
            "snapshot" if needs_rebucketing else "changes"
        ) as new_version:
            versions_df = merging.to_versioned_rows(
                batch_df, self.spec, new_version.number
            )
            if needs_rebucketing:
                versions_df = versions_df.union(
                    merging.to_versioned_rows(self.read(), self.spec, 0)
                )
            versions_df = merging.repartition_by_cluster(
                versions_df, self.spec, n_buckets
            )
            merged_df = merging.merge_versions(
                versions_df, self.spec, incoming=new_version.number
            )
            max_id_expr = f"greatest(max({id_column or 0}), {manifest.last_id}L)"
            if id_column:
                last_id = F.lit(manifest.last_id)
                if manifest.adopted:
                    last_id = self.read().selectExpr(max_id_expr).scalar()
                merged_df = merging.with_surrogate_ids(
                    merged_df, self.spec, last_id, n_buckets
                )
            files = self._write(merged_df, new_version, n_buckets)
            written_df = read_folders(
                self.folder.spark, [new_version.folder], self.spec.ddl
            )
            last_id, n_rows = written_df.selectExpr(max_id_expr, "count(*)").first()
            if not needs_rebucketing:
                files, n_rows = manifest.files | files, n_stored + n_rows
            _set_manifest(
                new_version, _Manifest(None, files, n_buckets, last_id, n_rows)
            )

    def _compact(self, should_compact: Callable[[list[int]], bool]) -> None:
        manifest = self._contents()
        buckets = group_files_by_bucket(manifest.files)
        if to_compact := [
            files
            for files in buckets
            if should_compact([manifest.files[path] for path in files])
        ]:
            replaced_paths = set(chain.from_iterable(to_compact))
            retained_files = {
                path: size
                for path, size in manifest.files.items()
                if path not in replaced_paths
            }
            with self._editions.publish("compaction") as new_version:
                files = self._write(
                    self._merged(manifest, to_compact), new_version, manifest.n_buckets
                )
                _set_manifest(
                    new_version,
                    replace(manifest, files=retained_files | files, n_rows=None),
                )
            _log.info("rewrote %d buckets of %s", len(to_compact), self.spec.name)

    def _is_worth_compacting(self, file_sizes: list[int]) -> bool:
        base_size, *delta_sizes = file_sizes
        meets_threshold = (
            sum(delta_sizes) >= _COMPACTION_RATIO * base_size
            or len(delta_sizes) >= _MAX_PENDING_FILES
        )
        return meets_threshold and len(delta_sizes) >= self._compact_after

    def _n_buckets(self, manifest: _Manifest, n_rows: int) -> int:
        spark = self.folder.spark
        n_bytes = sum(manifest.files.values())
        if manifest.adopted:
            n_bytes = Folder(spark, manifest.adopted).n_bytes()
        n_required = min(
            max(math.ceil(n_bytes / _BUCKET_BYTES), self.n_tasks(n_rows)), _MAX_BUCKETS
        )
        if n_required < _BUCKET_GROWTH_FACTOR * manifest.n_buckets:
            return manifest.n_buckets
        return max(n_required, spark.sparkContext.defaultParallelism)

    def _contents(self) -> _Manifest:
        latest = next(self._editions.newest_first(), None)
        return _Manifest(**json.loads(latest.note)) if latest else _Manifest()

    def _referenced(self) -> DataFrame | None:
        return self._parent and self._parent.read()

    def _unmerged(self, manifest: _Manifest) -> DataFrame:
        spark = self.folder.spark
        paths = [self.folder / path for path in manifest.files]
        if manifest.adopted:
            paths = [Folder(spark, manifest.adopted)]
        return read_folders(spark, paths, self.spec.ddl)

    def _merged(self, manifest: _Manifest, buckets: list[list[str]]) -> DataFrame:
        return merging.merge_versions(self._versions(manifest, buckets), self.spec)

    def _versions(self, manifest: _Manifest, buckets: list[list[str]]) -> DataFrame:
        files = chain.from_iterable(buckets)
        schema = merging.get_version_schema(self.spec)
        return read_buckets(
            self.folder, files, schema, merging.CLUSTER, manifest.n_buckets
        )

    def _write(
        self, versions_df: DataFrame, edition: Version, n_buckets: int
    ) -> dict[str, int]:
        sort_columns = self.spec.sorted_by or self.spec.key
        write_buckets(
            versions_df, edition.folder, merging.CLUSTER, n_buckets, sort_columns
        )
        return _list_data_files(edition)


class OverwriteTable:
    """An unkeyed store table, such as a snapshot of counters, replaced in full on each write."""

    def __init__(self, spec: Table, store_folder: Folder) -> None:
        self.spec = spec
        self.folder = store_folder / spec.name

    def read(self) -> DataFrame:
        """Return the latest version, or an empty DataFrame if the table was never written."""
        latest = next(VersionedFolder(self.folder).newest_first(), None)
        return read_folders(
            self.folder.spark, [latest.folder] if latest else [], self.spec.ddl
        )

    def replace(self, df: DataFrame) -> None:
        casts = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        )
        publish_parquet(df.selectExpr(*casts), self.folder)
        announce(self.folder)


class Store:
    """The catalog, observation, feature and job-specific tables under one root folder.

    By default, batch jobs compact eagerly to keep reads cheap. For a stream of small batches,
    increase ``compact_after`` to compact less often.
    """

    def __init__(self, folder: Folder, compact_after: int = 1) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._compact_after = compact_after
        self.catalog = self.table(CATALOG)
        self.observations = self.table(OBSERVATIONS)
        self.features = self.table(STORED_FEATURES)

    def table(self, spec: KeyedTable) -> StoredTable:
        """Return the keyed table for ``spec``. A table that was never written reads as empty."""
        return StoredTable(spec, self.folder, self._compact_after)

    def replaced_table(self, spec: Table) -> OverwriteTable:
        return OverwriteTable(spec, self.folder)

    def create_tables(self) -> None:
        """Create the three main tables if they do not exist."""
        for spec in MAIN_TABLES:
            self.table(spec).create()

    def adopt(self, data_dir: str, tables: Sequence[KeyedTable] = MAIN_TABLES) -> None:
        """Initialize the store from the ``tables`` found in ``data_dir``, without modifying it."""
        sources = [
            (spec, Folder(self.spark, table_path(data_dir, spec))) for spec in tables
        ]
        existing_sources = [
            (spec, source) for spec, source in sources if source.exists()
        ]
        if not existing_sources:
            raise FileNotFoundError(f"{data_dir} holds none of the store's tables")
        for spec, source in existing_sources:
            self.table(spec).adopt(resolve_current_version(source))


def _list_data_files(edition: Version) -> dict[str, int]:
    """Return the sizes of a version's data files, keyed by path relative to the table folder."""
    dir_name = edition.folder.path.rpartition("/")[2]
    return {
        f"{dir_name}/{name}": size
        for name, size in edition.folder.sizes("part-*").items()
    }


def _set_manifest(edition: Version, manifest: _Manifest) -> None:
    edition.note = json.dumps(asdict(manifest))

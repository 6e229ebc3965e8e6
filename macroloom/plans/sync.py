"""Sync raw API responses into the catalog and observations tables.

A sync has two phases. The prepare phase validates every requested series and persists the results
with the decoded rows. The commit phase applies that persisted plan in one or more attempts. A
restart therefore needs neither the responses nor the original catalog state, and produces the same
result as an uninterrupted run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import literal, named_columns
from macroloom.operators.ordering import first_row_per_group
from macroloom.operators.payloads import (
    size_decoding_tasks,
    validate_requested_series,
    build_load_report,
    explode_observations,
)
from macroloom.operators.skew import with_group_aggregates
from macroloom.schemas import SERIES_KEY, SYNC_REQUESTS
from macroloom.settings import DEFAULT_SERIES, DateRange
from macroloom.sources.files import read_folders, write_parquet
from macroloom.sources.folders import VersionedFolder, Folder
from macroloom.sources.scratch import small_tasks
from macroloom.sources.store import Store

_SERIES_PLAN_SCHEMA = """panel_id bigint, series_id string, status string, reason string,
    n_submitted bigint, response_id bigint, fetched_at timestamp,
    metadata struct<series_id:string, title:string, frequency:string, units:string,
                    source_name:string>,
    points array<struct<obs_date:date, obs_value:double>>"""

_REPORT_SCHEMA = """request_id bigint, panel_id bigint, series_id string,
    status string, reason string, n_submitted bigint"""

_ATTEMPT_SCHEMA = "request_id bigint, committed_in int"


class SyncRun:
    """A validated sync run for a store. Create one with `prepare`, or reload it with `latest`."""

    def __init__(self, store: Store, folder: Folder) -> None:
        self._store = store
        self._folder = folder
        self._attempts = VersionedFolder(folder / "attempts")

    @classmethod
    def prepare(
        cls,
        store: Store,
        requests_df: DataFrame,
        responses_df: DataFrame,
        dates: DateRange,
    ) -> SyncRun:
        """Validate every requested series and persist the results, without changing table data."""
        store.create_tables()
        with VersionedFolder(store.folder / "sync_runs").publish("run") as version:
            sync_run = cls(store, version.folder)
            with size_decoding_tasks(responses_df):
                validated_df = validate_requested_series(
                    requests_df, responses_df, store.catalog.read(), dates
                )
                validated_df.write.parquet((version.folder / "series").path)
            build_load_report(requests_df, sync_run._series()).write.parquet(
                (version.folder / "report").path
            )
        return sync_run

    @classmethod
    def latest(cls, store: Store) -> SyncRun:
        """Load the store's most recently prepared run, to resume it or read its report."""
        return cls(store, VersionedFolder(store.folder / "sync_runs").current())

    def commit(self, run_time: datetime, stop_at_failure: bool = False) -> None:
        """Run one commit attempt for the valid requests that are still pending.

        Failed requests are skipped. With ``stop_at_failure``, each panel stops before its first
        failed request instead. The catalog is written first, so observations are never orphaned.
        The attempt is recorded only after both writes, so the next one retries any interrupted work.
        """
        pending_df = self.report()
        if stop_at_failure:
            first_failure_agg = ("min", "IF(status = 'ok', NULL, request_id)")
            pending_df = with_group_aggregates(
                pending_df, ["panel_id"], "request_id", stop=first_failure_agg
            )
            pending_df = pending_df.filter("stop IS NULL OR request_id < stop")
        pending_df = pending_df.filter("status = 'ok'").join(
            self._committed(), "request_id", "left_anti"
        )
        attempt_number = sum(1 for _ in self._attempts.newest_first()) + 1

        with self._attempts.publish("attempt") as attempt:
            pending_df = pending_df.selectExpr(
                "request_id", *SERIES_KEY, f"{attempt_number} AS committed_in"
            )
            series_df = self._series_of(write_parquet(pending_df, attempt.folder))
            self._upsert_catalog(series_df, run_time)
            self._upsert_observations(series_df, run_time)

    def commit_catalog(self, run_time: datetime) -> None:
        """Write only the catalog entries of the valid requests. A `commit` may still follow."""
        self._upsert_catalog(
            self._series_of(self.report().filter("status = 'ok'")), run_time
        )

    def report(self) -> DataFrame:
        """Return each request's ``status``, failure ``reason`` and submitted row count."""
        return self._read("report", _REPORT_SCHEMA)

    def progress(self) -> DataFrame:
        """Return the report with ``committed_in``, the attempt that committed a request, if any."""
        return self.report().join(self._committed(), "request_id", "left")

    def stops(self) -> DataFrame:
        """Return each panel's first failed request, where a ``stop_at_failure`` attempt stops."""
        failures_df = self.report().filter("status != 'ok'").drop("n_submitted")
        return first_row_per_group(failures_df, ["panel_id"], "request_id")

    def _committed(self) -> DataFrame:
        folders = [attempt.folder for attempt in self._attempts.newest_first()]
        return read_folders(self._store.spark, folders, _ATTEMPT_SCHEMA)

    def _series_of(self, requests_df: DataFrame) -> DataFrame:
        latest_requests_df = requests_df.groupBy(*SERIES_KEY).agg(
            *named_columns(request_id="max(request_id)")
        )
        return self._series().join(latest_requests_df, SERIES_KEY)

    def _upsert_catalog(self, series_df: DataFrame, run_time: datetime) -> None:
        """Upsert catalog entries keyed by the payload's series ID, keeping the latest request's."""
        created_at_expr = f"{literal(run_time)} AS created_at"
        entries_df = series_df.selectExpr(
            "request_id", "panel_id", "metadata.*", created_at_expr
        )
        self._store.catalog.upsert(
            first_row_per_group(entries_df, SERIES_KEY, "request_id DESC")
        )

    def _upsert_observations(self, series_df: DataFrame, run_time: datetime) -> None:
        """Upsert observations, sizing tasks by point count as a series is one row until exploded."""
        table = self._store.observations
        n_points = self._series().selectExpr("sum(n_submitted)").first()[0] or 0
        audit_cols = named_columns(
            delivery_id="response_id", created_at=literal(run_time)
        )
        with small_tasks(self._store.spark, table.n_tasks(n_points)):
            table.upsert(explode_observations(series_df).select("*", *audit_cols))

    def _series(self) -> DataFrame:
        return self._read("series", _SERIES_PLAN_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_folders(self._store.spark, [self._folder / name], schema)


def sync_series(
    store: Store,
    requests_df: DataFrame,
    responses_df: DataFrame,
    dates: DateRange,
    run_time: datetime,
) -> SyncRun:
    """Load every valid requested series. Failed series are skipped and don't block the others."""
    sync_run = SyncRun.prepare(store, requests_df, responses_df, dates)
    sync_run.commit(run_time)
    return sync_run


def build_default_requests(spark: SparkSession, panel_id: int = 1) -> DataFrame:
    """Build sync requests for one panel's default series, enough to cover a single economy."""
    rows = [
        (request_id, panel_id, series_id)
        for request_id, series_id in enumerate(DEFAULT_SERIES, start=1)
    ]
    return spark.createDataFrame(rows, SYNC_REQUESTS.ddl)

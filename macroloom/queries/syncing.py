"""Ingestion queries for the statistics API: fetching, decoding, syncing and bootstrapping."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import named_columns
from macroloom.operators import payloads
from macroloom.operators.skew import salted_join
from macroloom.plans.intake import decode_responses
from macroloom.plans.routines import bootstrap_store
from macroloom.plans.sync import SyncRun, sync_series
from macroloom.queries.inputs import (
    RUN_DATES,
    RUN_TIME,
    read_catalog,
    create_working_store,
)
from macroloom.schemas import API_RESPONSES, OBSERVATION_KEY, SERIES_KEY, SYNC_REQUESTS
from macroloom.settings import METADATA_ENDPOINT
from macroloom.sources.files import read_table
from macroloom.sources.scratch import checkpoint_df, create_scratch_folder
from macroloom.sources.service import FetchSettings, RecordedApiClient, fetch_series
from macroloom.sources.store import Store


def api_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch recorded responses from both endpoints into a landing folder for requested series."""
    requests, responses = _read_requests_and_responses(spark, data_dir)
    settings = FetchSettings(api_key="recorded-responses", dates=RUN_DATES)
    landing_dir = create_scratch_folder(spark, "landing")
    fetched = fetch_series(
        requests, RecordedApiClient(responses), settings, landing_dir
    )
    return fetched.select(*SERIES_KEY, "endpoint", "outcome", "http_status", "payload")


def decode_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each metadata response into a status and, if the status is 'ok', a catalog entry."""
    responses = payloads.filter_by_endpoint(
        read_table(spark, data_dir, API_RESPONSES), METADATA_ENDPOINT
    )
    return (
        payloads.decode_metadata(responses)
        .selectExpr(
            "response_id",
            "panel_id",
            "series_id AS requested_id",
            "status",
            "metadata.*",
        )
        .distinct()
    )


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed observation responses into typed rows and quarantine the rest."""
    responses = read_table(spark, data_dir, API_RESPONSES)
    return decode_responses(
        create_working_store(spark, None), responses, RUN_DATES
    ).drop("fetched_at")


def sync_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync, reporting each request's status and the number of rows it would submit."""
    requests, responses = _read_requests_and_responses(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    with payloads.size_decoding_tasks(responses):
        validated = payloads.validate_requested_series(
            requests, responses, catalog, RUN_DATES
        )
        return checkpoint_df(
            payloads.build_load_report(requests, validated).drop("reason")
        )


def sync_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all requested series and return the stored observations."""
    store = create_working_store(spark, data_dir)
    sync_series(
        store, *_read_requests_and_responses(spark, data_dir), RUN_DATES, RUN_TIME
    )
    return store.observations.read().select(*OBSERVATION_KEY, "obs_value", "created_at")


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after the first sync step, which upserts entries for valid series."""
    store = create_working_store(spark, data_dir)
    run = SyncRun.prepare(
        store, *_read_requests_and_responses(spark, data_dir), RUN_DATES
    )
    run.commit_catalog(RUN_TIME)
    return store.catalog.read().selectExpr(
        *SERIES_KEY, "* EXCEPT (panel_id, series_id)"
    )


def sync_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a sync at each panel's first failure, then resume it using only persisted state.

    For each request, return the attempt that committed it and its series' row count after
    each attempt.
    """
    store = create_working_store(spark, data_dir)
    run = SyncRun.prepare(
        store, *_read_requests_and_responses(spark, data_dir), RUN_DATES
    )
    run.commit(RUN_TIME, stop_at_failure=True)
    after_stop = store.observations.read().selectExpr(*SERIES_KEY, "1 AS attempt")

    reopened_store = Store(store.folder)
    resumed = SyncRun.latest(reopened_store)
    resumed.commit(RUN_TIME)
    after_resume = reopened_store.observations.read().selectExpr(
        *SERIES_KEY, "2 AS attempt"
    )

    row_counts = (
        after_stop.union(after_resume)
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                stopped="count_if(attempt = 1)", resumed="count_if(attempt = 2)"
            )
        )
    )
    return salted_join(
        resumed.progress(), row_counts, SERIES_KEY, "request_id", "left"
    ).selectExpr(
        "request_id",
        *SERIES_KEY,
        "committed_in",
        "coalesce(stopped, 0) AS rows_after_stop",
        "coalesce(resumed, 0) AS rows_after_resume",
    )


def platform_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty store from API responses and return the monthly features view."""
    store = create_working_store(spark, None)
    bootstrap_store(
        store, *_read_requests_and_responses(spark, data_dir), RUN_DATES, RUN_TIME
    )
    return spark.table("monthly_features_view")


def _read_requests_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SYNC_REQUESTS), read_table(
        spark, data_dir, API_RESPONSES
    )

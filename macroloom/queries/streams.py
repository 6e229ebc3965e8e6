"""Queries that replay archived data through a streaming job and return its final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators.features import cast_features_to_double
from macroloom.plans.refresh import refresh_features
from macroloom.queries.inputs import (
    RUN_DATES,
    RUN_TIME,
    read_feed,
    create_working_store,
)
from macroloom.schemas import (
    API_RESPONSES,
    CATALOG,
    CONNECTION_LOG,
    OBSERVATION_KEY,
    OBSERVATIONS,
)
from macroloom.sources.files import read_table
from macroloom.sources.store import Store
from macroloom.streaming import activity, feed_monitors, loads, pairing
from macroloom.streaming.runner import COMPACT_AFTER, replay


def stream_response_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observation payloads into an empty store and return the loaded observations."""
    store = create_working_store(spark, None, compact_after=COMPACT_AFTER)
    job = partial(loads.load_responses, store=store, dates=RUN_DATES)
    replay(read_table(spark, data_dir, API_RESPONSES), "response_id", job)
    observations = store.observations.read()
    return observations.selectExpr(
        *OBSERVATION_KEY, "obs_value", "delivery_id AS response_id"
    )


def stream_response_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each metadata response to the subsequent observation response, if any."""
    store = create_working_store(spark, None, compact_after=COMPACT_AFTER)
    responses = read_table(spark, data_dir, API_RESPONSES).drop("payload")
    replay(responses, "response_id", partial(pairing.track_pairs, store=store))
    return pairing.read_response_pairs(store)


def stream_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed stream into the store and return the resulting observations."""
    store = _run_feed_stream(spark, data_dir, loads.load_feed)
    observations = store.observations.read()
    return observations.selectExpr(
        *OBSERVATION_KEY, "obs_value", "delivery_id AS last_feed_id"
    )


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the features, then apply the feed stream, including revisions of any age."""
    store = create_working_store(
        spark, data_dir, [CATALOG, OBSERVATIONS], COMPACT_AFTER
    )
    refresh_features(store, RUN_TIME, full_refresh=True)
    job = partial(loads.load_feed_and_features, store=store, dates=RUN_DATES)
    replay(read_feed(spark, data_dir), "batch_id", job)
    return cast_features_to_double(store.features.read())


def stream_monthly_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' month-end values from the feed stream."""
    store = _run_feed_stream(spark, data_dir, feed_monitors.track_month_ends)
    return feed_monitors.read_month_ends(store)


def stream_revision_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest release of each observation received more than once."""
    store = _run_feed_stream(spark, data_dir, feed_monitors.track_revisions)
    return feed_monitors.read_revisions(store)


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, rejected, missing-value and late rows per panel and day."""
    return feed_monitors.load_counts(
        _run_feed_stream(spark, data_dir, feed_monitors.track_loads)
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize connections by user and application."""
    store = create_working_store(spark, None, compact_after=COMPACT_AFTER)
    log_lines = read_table(spark, data_dir, CONNECTION_LOG)
    replay(log_lines, "line_id", partial(activity.track_activity, store=store))
    return activity.activity_spells(store)


def _run_feed_stream(spark: SparkSession, data_dir: str, job: Callable) -> Store:
    store = create_working_store(spark, data_dir, compact_after=COMPACT_AFTER)
    replay(
        read_feed(spark, data_dir),
        "batch_id",
        partial(job, store=store, dates=RUN_DATES),
    )
    return store

"""Streaming jobs that load the store's main tables by running the batch merges per micro-batch."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from macroloom.operators.alignment import build_month_calendar
from macroloom.operators.features import (
    compute_features_for_months,
    get_affected_months,
)
from macroloom.operators.feed import IS_ACCEPTED, parse_feed
from macroloom.operators.skew import prefilter_by_key, never_broadcast
from macroloom.plans.intake import merge_feed, merge_responses
from macroloom.plans.refresh import upsert_features
from macroloom.schemas import MONTH_KEY
from macroloom.settings import DateRange
from macroloom.sources.store import Store
from macroloom.streaming.runner import write_stream_to_store

#: Supplies the run timestamp for each micro-batch.
Clock = Callable[[], datetime]


def _now() -> datetime:
    return datetime.now(UTC)


def load_responses(
    responses: DataFrame, store: Store, dates: DateRange, clock: Clock = _now
) -> DataStreamWriter:
    """Upsert incoming observation payloads. Dates absent from a newer payload keep their values."""

    def process_batch(batch_df: DataFrame) -> None:
        merge_responses(store, batch_df, dates, clock())

    return write_stream_to_store(responses, store, "load_responses", process_batch)


def load_feed(
    feed: DataFrame, store: Store, dates: DateRange, clock: Clock = _now
) -> DataStreamWriter:
    """Upsert incoming feed rows. A late row never overwrites a more recently fetched one."""

    def process_batch(batch_df: DataFrame) -> None:
        merge_feed(store, batch_df, dates, clock())

    return write_stream_to_store(feed, store, "load_feed", process_batch)


def load_feed_and_features(
    feed: DataFrame, store: Store, dates: DateRange, clock: Clock = _now
) -> DataStreamWriter:
    """Load the feed like `load_feed`, then upsert features for the months each batch may affect.

    The feature table must be up to date when the job starts. Unlike an incremental refresh, there
    is no lookback limit, so revisions of any age are applied. Affected months come from the batch's
    input rather than the rows it changed, so a retry after a failure between the two writes still
    refreshes them.
    """

    def process_batch(batch_df: DataFrame) -> None:
        run_time = clock()
        if merge_feed(store, batch_df, dates, run_time).n_submitted:
            upsert_features(
                store, _recompute_stale_features(store, batch_df, dates), run_time
            )

    return write_stream_to_store(feed, store, "load_feed_and_features", process_batch)


def _recompute_stale_features(
    store: Store, batch_df: DataFrame, dates: DateRange
) -> DataFrame:
    """Recompute features for the affected or missing months of the panels in a batch."""
    accepted_df = parse_feed(batch_df, dates).filter(IS_ACCEPTED)
    panels_df = accepted_df.select("panel_id").distinct()
    observation_keys_df = prefilter_by_key(
        store.observations.read_keys(), panels_df, "panel_id"
    )
    feature_keys_df = prefilter_by_key(
        store.features.read_keys(), panels_df, "panel_id"
    )
    unaffected_df = feature_keys_df.join(
        get_affected_months(accepted_df), MONTH_KEY, "left_anti"
    )
    stale_months_df = (
        build_month_calendar(observation_keys_df)
        .join(panels_df, "panel_id")
        .join(never_broadcast(unaffected_df), MONTH_KEY, "left_anti")
    )
    return compute_features_for_months(store.observations.read(), stale_months_df)

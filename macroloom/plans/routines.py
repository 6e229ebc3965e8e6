"""Pipelines that orchestrate the other jobs: store bootstrap and the scheduled update."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from macroloom.plans.intake import merge_feed
from macroloom.plans.refresh import refresh_features
from macroloom.plans.sync import SyncRun, sync_series
from macroloom.plans.views import publish_research_views
from macroloom.settings import DateRange
from macroloom.sources.store import Store


@dataclass(frozen=True)
class UpdateCounts:
    """Counts of rows submitted or quarantined by each stage of an update."""

    n_observations: int
    n_quarantined: int
    n_features: int


def bootstrap_store(
    store: Store,
    requests_df: DataFrame,
    responses_df: DataFrame,
    dates: DateRange,
    run_time: datetime,
) -> SyncRun:
    """Create the tables, sync, publish the views and compute all features, in that order.

    Every stage is an idempotent upsert, so an interrupted run can safely be retried from the start.
    """
    sync_run = sync_series(store, requests_df, responses_df, dates, run_time)
    publish_research_views(store)
    refresh_features(store, run_time, full_refresh=True)
    return sync_run


def run_scheduled_update(
    store: Store, feed_df: DataFrame, dates: DateRange, run_time: datetime
) -> UpdateCounts:
    """Merge the feed, refresh the features incrementally and publish the research views.

    The refresh reads only persisted data, so a restart between stages gives the same result.
    """
    store.create_tables()
    merge_counts = merge_feed(store, feed_df, dates, run_time)
    n_features = refresh_features(store, run_time)
    publish_research_views(store)
    return UpdateCounts(
        merge_counts.n_submitted, merge_counts.n_quarantined, n_features
    )

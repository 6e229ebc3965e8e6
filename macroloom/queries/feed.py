"""Queries that validate the feed, merge it into the observations table and track revisions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import feed, revisions
from macroloom.plans.intake import (
    ACCEPTED_FEED,
    FEED_QUARANTINE,
    load_batches,
    merge_feed,
    validate_feed,
)
from macroloom.queries.inputs import (
    RUN_DATES,
    RUN_TIME,
    read_catalog,
    read_feed,
    read_classified_feed,
    read_observations,
    create_working_store,
)
from macroloom.schemas import OBSERVATION_KEY
from macroloom.sources.files import publish_parquet
from macroloom.sources.scratch import create_scratch_folder, small_tasks

# As-of timestamp: the midpoint of the last quarter covered by the default run.
VINTAGE_TIME = datetime(2025, 2, 15, tzinfo=UTC)


def feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct feed row and its verdict from the accepted and quarantine tables."""
    store = create_working_store(spark, data_dir)
    validate_feed(store, read_feed(spark, data_dir), RUN_DATES)
    accepted_df, rejected_df = (
        store.table(table)
        .read()
        .select("feed_id", *OBSERVATION_KEY, "obs_value", "verdict")
        for table in (ACCEPTED_FEED, FEED_QUARANTINE)
    )
    return accepted_df.union(rejected_df)


def feed_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed batch could be committed in full."""
    return feed.validate_batches(read_classified_feed(spark, data_dir))


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that appear in the feed but are missing from the catalog."""
    return feed.orphan_series(read_feed(spark, data_dir), read_catalog(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are duplicated within a batch."""
    return feed.find_duplicate_keys(read_feed(spark, data_dir))


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return the stored observations."""
    store = create_working_store(spark, data_dir)
    merge_feed(store, read_feed(spark, data_dir), RUN_DATES, RUN_TIME)
    return store.observations.read().select(
        *OBSERVATION_KEY, "obs_id", "obs_value", "created_at"
    )


def atomic_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit or reject each feed batch atomically and return the stored observations."""
    store = create_working_store(spark, data_dir)
    load_batches(store, read_feed(spark, data_dir), RUN_DATES)
    return store.observations.read().selectExpr(
        *OBSERVATION_KEY,
        "obs_id",
        "obs_value",
        "created_at",
        "delivery_id AS last_batch_id"
    )


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging the feed would change each series."""
    latest_df = feed.get_latest_accepted_rows(read_classified_feed(spark, data_dir))
    return revisions.build_revision_report(
        read_observations(spark, data_dir), latest_df
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of all observation versions and their validity periods."""
    history_df = revisions.build_revision_history(
        *_read_observations_and_accepted_feed(spark, data_dir)
    )
    with small_tasks(spark):
        return publish_parquet(history_df, create_scratch_folder(spark, "history"))


def observations_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the observations as of ``VINTAGE_TIME``."""
    return revisions.get_observations_as_of(
        *_read_observations_and_accepted_feed(spark, data_dir), VINTAGE_TIME
    )


def missed_feature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values the feed changes, flagging those an incremental refresh would miss."""
    latest_df = feed.get_latest_accepted_rows(read_classified_feed(spark, data_dir))
    return revisions.find_missed_feature_revisions(
        read_observations(spark, data_dir), latest_df
    )


def _read_observations_and_accepted_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    accepted_df = read_classified_feed(spark, data_dir).filter(feed.IS_ACCEPTED)
    return read_observations(spark, data_dir), accepted_df

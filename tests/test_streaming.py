"""Test that streaming jobs tolerate restarts, duplicate rows and out-of-order data."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macroloom.operators import skew
from macroloom.operators.features import cast_features_to_double
from macroloom.plans.intake import FEED_QUARANTINE
from macroloom.plans.refresh import refresh_features
from macroloom.queries import streams_sql
from macroloom.queries.features_sql import MERGED_FEATURES
from macroloom.queries.feed_sql import CLASSIFIED_FEED
from macroloom.queries.inputs import RUN_DATES, read_feed
from macroloom.schemas import (
    API_RESPONSES,
    CATALOG,
    CONNECTION_LOG,
    OBSERVATION_FEED,
    OBSERVATION_KEY,
    OBSERVATIONS,
)
from macroloom.sources.files import table_path
from macroloom.sources.store import Store, StoredTable
from macroloom.streaming import activity, feed_monitors, loads, pairing
from macroloom.streaming.runner import (
    write_stream_to_store,
    read_inbox,
    replay,
    run_available_now,
)
from tests.helpers import (
    NOW,
    assert_matches_sql,
    timestamp_at,
    catalog,
    month,
    observations,
    collect_rows,
)


@pytest.fixture
def rough_ride(awkward_dir, store, folder, monkeypatch):
    """Return a helper that runs a job once for each of three overlapping, out-of-order batches.

    The second run fails right after its first write, before the micro-batch is committed.
    """
    store.adopt(awkward_dir, [CATALOG])
    inbox = folder / "inbox"
    inbox.create()
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("killed")

    def run_with_restarts(table, job):
        source_table = pq.read_table(table_path(awkward_dir, table))
        chunk_size = source_table.num_rows // 3

        def write_batch_and_run(batch_number, batch):
            pq.write_table(batch, f"{inbox.path}/{batch_number}.parquet")
            run_available_now(
                job(read_inbox(inbox, table.ddl), Store(store.folder, compact_after=2))
            )

        write_batch_and_run(1, source_table[2 * chunk_size :])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(StoredTable, "upsert", upsert_then_fail)
            write_batch_and_run(2, source_table[:chunk_size])
        write_batch_and_run(
            3,
            pa.concat_tables(
                [source_table[chunk_size : 2 * chunk_size], source_table[::4]]
            ),
        )

    return run_with_restarts


def test_load_responses(rough_ride, store, awkward_dir):
    rough_ride(API_RESPONSES, partial(loads.load_responses, dates=RUN_DATES))
    loaded_df = store.observations.read().selectExpr(
        *OBSERVATION_KEY, "obs_value", "delivery_id AS response_id"
    )
    assert_matches_sql(loaded_df, awkward_dir, streams_sql.LOADED_RESPONSES)


def test_load_feed(rough_ride, store, awkward_dir):
    store.adopt(awkward_dir, [OBSERVATIONS])
    rough_ride(OBSERVATION_FEED, partial(loads.load_feed, dates=RUN_DATES))
    loaded_df = store.observations.read().selectExpr(
        *OBSERVATION_KEY, "obs_value", "delivery_id AS last_feed_id"
    )
    assert_matches_sql(loaded_df, awkward_dir, streams_sql.LOADED_FEED)
    rejected_sql = f"FROM ({CLASSIFIED_FEED}) WHERE verdict != 'accepted'"
    assert_matches_sql(store.table(FEED_QUARANTINE).read(), awkward_dir, rejected_sql)


def test_load_feed_and_features(rough_ride, store, awkward_dir):
    store.adopt(awkward_dir, [OBSERVATIONS])
    refresh_features(store, NOW)
    rough_ride(OBSERVATION_FEED, partial(loads.load_feed_and_features, dates=RUN_DATES))
    assert_matches_sql(
        cast_features_to_double(store.features.read()), awkward_dir, MERGED_FEATURES
    )


@pytest.mark.parametrize(("n_touched", "n_slots"), [(200, 1009), (201, 7)])
def test_features_are_refreshed_only_for_updated_panels(
    spark, store, monkeypatch, n_touched, n_slots
):
    monkeypatch.setattr(skew, "_SLOTS", n_slots)
    store.catalog.upsert(
        catalog(spark, [(panel_id, "DGS10") for panel_id in range(210)])
    )
    store.observations.upsert(
        observations(spark, [(n, "DGS10", month(0), 1) for n in range(210)])
    )
    rows = [
        (n, 1, n, "DGS10", str(month(1)), "2", timestamp_at(0), timestamp_at(0))
        for n in range(n_touched)
    ]
    job = partial(loads.load_feed_and_features, store=store, dates=RUN_DATES)
    replay(spark.createDataFrame(rows, OBSERVATION_FEED.ddl), "batch_id", job)
    written_keys = set(collect_rows(store.features.read(), "panel_id", "month_start"))
    assert written_keys == {
        (panel_id, month(n)) for panel_id in range(n_touched) for n in (0, 1)
    }


def test_pairing_reads_only_date_partitions_near_batch(spark, store):
    def make_responses_df(*rows):
        rows = [
            (n, 1, "A", endpoint, timestamp_at(n), 200, None) for endpoint, n in rows
        ]
        return spark.createDataFrame(rows, API_RESPONSES.ddl)

    midnight = 5 * 86_400
    responses_df = make_responses_df(
        ("series", 0), ("series", midnight - 10), ("series/observations", midnight)
    )
    replay(responses_df, "response_id", partial(pairing.track_pairs, store=store))
    assert collect_rows(pairing.read_response_pairs(store), "wait_us") == [
        (10_000_000,),
        (None,),
    ]
    nearby_df = pairing.filter_nearby_responses(
        store.folder / "answer_log", make_responses_df(("series", midnight))
    )
    assert len(nearby_df.inputFiles()) == nearby_df.count() == 2


def test_track_month_ends(rough_ride, store, awkward_dir):
    rough_ride(
        OBSERVATION_FEED, partial(feed_monitors.track_month_ends, dates=RUN_DATES)
    )
    month_ends_df = feed_monitors.read_month_ends(store)
    assert_matches_sql(month_ends_df, awkward_dir, streams_sql.FEED_MONTH_ENDS)


def test_track_revisions(rough_ride, store, awkward_dir):
    rough_ride(
        OBSERVATION_FEED, partial(feed_monitors.track_revisions, dates=RUN_DATES)
    )
    revisions_df = feed_monitors.read_revisions(store)
    assert_matches_sql(revisions_df, awkward_dir, streams_sql.FEED_REVISIONS)


def test_track_loads(rough_ride, store, awkward_dir):
    rough_ride(OBSERVATION_FEED, partial(feed_monitors.track_loads, dates=RUN_DATES))
    assert_matches_sql(
        feed_monitors.load_counts(store), awkward_dir, streams_sql.LOAD_COUNTS
    )


def test_track_pairs(rough_ride, store, awkward_dir):
    rough_ride(API_RESPONSES, pairing.track_pairs)
    pairs_df = pairing.read_response_pairs(store)
    assert_matches_sql(pairs_df, awkward_dir, streams_sql.RESPONSE_PAIRS)


def test_track_activity(rough_ride, store, awkward_dir):
    rough_ride(CONNECTION_LOG, activity.track_activity)
    assert_matches_sql(
        activity.activity_spells(store), awkward_dir, streams_sql.ACTIVITY_SPELLS
    )


def test_replay_delivers_each_row_exactly_once_across_micro_batches(
    spark, store, awkward_dir
):
    feed_df = read_feed(spark, awkward_dir)
    batches = []

    def collect_batches(stream_df):
        return write_stream_to_store(
            stream_df, store, "probe", lambda df: batches.append(df.toArrow())
        )

    replay(feed_df, "batch_id", collect_batches)
    assert len(batches) == 3
    assert collect_rows(pa.concat_tables(batches)) == collect_rows(feed_df)


def test_month_ends_include_rows_received_before_series_was_catalogued(
    spark, store, awkward_dir
):
    job = partial(feed_monitors.track_month_ends, store=store, dates=RUN_DATES)
    replay(read_feed(spark, awkward_dir), "batch_id", job)
    assert feed_monitors.read_month_ends(store).isEmpty()
    store.adopt(awkward_dir)
    assert_matches_sql(
        feed_monitors.read_month_ends(store), awkward_dir, streams_sql.FEED_MONTH_ENDS
    )

"""Test batch job outputs, idempotency and failure recovery."""

import json
import re
import time
from datetime import date
from decimal import Decimal

import pytest

from macroloom.operators.features import compute_incremental_features
from macroloom.operators.usage import enrich_statement_stats
from macroloom.plans import intake, routines
from macroloom.plans.refresh import refresh_features
from macroloom.plans.sync import SyncRun, sync_series
from macroloom.plans.views import (
    publish_research_views,
    publish_tables,
    publish_usage_views,
)
from macroloom.schemas import (
    API_RESPONSES,
    CONNECTION_LOG,
    DB_DATABASES,
    DB_ROLES,
    OBSERVATION_FEED,
    STATEMENT_STATS,
    SYNC_REQUESTS,
)
from macroloom.settings import DateRange
from macroloom.sources.files import read_table
from macroloom.sources.folders import Folder
from macroloom.sources.store import Store
from macroloom.sources.watching import POLL_SECONDS
from tests.helpers import (
    EARLIER,
    NOW,
    timestamp_at,
    catalog,
    get_executed_plan,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
)

DATE_RANGE = DateRange(end=date(2025, 3, 31))


class Stopped(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def stop(*_):
    raise Stopped


def make_sync_inputs(spark, series):
    """Build panel 1 requests and responses from ``(requested id, payload id, dates)`` tuples."""
    requests, responses = [], []
    for n, (series_id, payload_id, dates) in enumerate(series, start=1):
        requests.append((n, 1, series_id))
        metadata = {"seriess": [{"id": payload_id, "title": f"Request {n}"}]}
        obs_body = {
            "observations": [{"date": obs_date, "value": "1.5"} for obs_date in dates]
        }
        responses.append(
            (2 * n, 1, series_id, "series", timestamp_at(0), 200, json.dumps(metadata))
        )
        payload = json.dumps(obs_body)
        responses.append(
            (
                2 * n + 1,
                1,
                series_id,
                "series/observations",
                timestamp_at(0),
                200,
                payload,
            )
        )
    return (
        spark.createDataFrame(requests, SYNC_REQUESTS.ddl),
        spark.createDataFrame(responses, API_RESPONSES.ddl),
    )


def make_feed_df(spark, rows):
    return spark.createDataFrame(
        [
            (n, 1, 1, *row, timestamp_at(n), timestamp_at(n))
            for n, row in enumerate(rows)
        ],
        OBSERVATION_FEED.ddl,
    )


def collect_store_contents(store):
    return (
        collect_rows(store.catalog.read().drop("catalog_id")),
        collect_rows(store.observations.read().drop("obs_id")),
        collect_rows(store.features.read()),
    )


@pytest.fixture
def mixed_sync(spark):
    """Mixed sync inputs. The empty ALIAS adds B to the catalog, but B is unknown at run start."""
    return make_sync_inputs(
        spark,
        [
            ("DGS10", "DGS10", ["2024-01-01", "2024-02-01"]),
            ("ALIAS", "B", []),
            ("BAD", "BAD", ["2024-01-01", "2024-13-01"]),
            ("B", "OTHER", ["2024-01-01"]),
            ("TWICE", "TWICE", ["2024-01-01", "2024-01-01"]),
            ("DGS2", "DGS2", ["2024-02-01", "2030-01-01"]),
        ],
    )


def test_sync_reports_and_skips_failed_requests(store, mixed_sync):
    run = sync_series(store, *mixed_sync, DATE_RANGE, NOW)
    assert collect_rows(
        run.report(), "request_id", "status", "reason", "n_submitted"
    ) == [
        (1, "ok", None, 2),
        (2, "ok", None, 0),
        (3, "observations_failed", "bad_date", 0),
        (4, "unknown_series", "unknown_series", 0),
        (5, "repeated_date", "repeated_date", 0),
        (6, "ok", None, 1),
    ]
    assert collect_rows(store.catalog.read(), "series_id") == [
        ("B",),
        ("DGS10",),
        ("DGS2",),
    ]
    assert collect_rows(store.observations.read(), "series_id") == [
        ("DGS10",),
        ("DGS10",),
        ("DGS2",),
    ]


def test_resumed_sync_matches_uninterrupted_sync(folder, mixed_sync, monkeypatch):
    baseline = Store(folder / "whole")
    interrupted = Store(folder / "interrupted")
    sync_series(baseline, *mixed_sync, DATE_RANGE, NOW)

    run = SyncRun.prepare(interrupted, *mixed_sync, DATE_RANGE)
    run.commit(NOW, stop_at_failure=True)
    assert collect_rows(run.stops(), "panel_id", "request_id", "reason") == [
        (1, 3, "bad_date")
    ]
    monkeypatch.setattr(interrupted.observations, "upsert", stop)
    with pytest.raises(Stopped):
        run.commit(NOW)
    assert interrupted.observations.read().count() == 2

    resumed = SyncRun.latest(Store(interrupted.folder))
    resumed.commit(NOW)
    assert collect_store_contents(interrupted) == collect_store_contents(baseline)
    attempts = dict(collect_rows(resumed.progress(), "request_id", "committed_in"))
    assert attempts == {1: 1, 2: 1, 3: None, 4: None, 5: None, 6: 2}


def test_sync_counts_attempt_that_fails_on_first_request(spark, store):
    inputs = make_sync_inputs(
        spark, [("BAD", "BAD", ["never"]), ("DGS2", "DGS2", ["2024-01-01"])]
    )
    run = SyncRun.prepare(store, *inputs, DATE_RANGE)
    run.commit(NOW, stop_at_failure=True)
    assert store.catalog.read().isEmpty()
    run.commit(NOW)
    assert collect_rows(run.progress(), "request_id", "committed_in") == [
        (1, None),
        (2, 2),
    ]


def test_bootstrap_can_be_retried_after_crash_between_stages(spark, store, monkeypatch):
    inputs = make_sync_inputs(
        spark, [(name, name, ["2024-01-01"]) for name in ("DGS10", "DGS2")]
    )
    monkeypatch.setattr(store.features, "upsert", stop)
    with pytest.raises(Stopped):
        routines.bootstrap_store(store, *inputs, DATE_RANGE, EARLIER)
    synced = collect_rows(store.catalog.read()), collect_rows(store.observations.read())

    routines.bootstrap_store(Store(store.folder), *inputs, DATE_RANGE, NOW)
    assert (
        collect_rows(store.catalog.read()),
        collect_rows(store.observations.read()),
    ) == synced
    assert collect_rows(
        spark.table("monthly_features_view"), "dgs10", "spread_10y_2y"
    ) == [(1.5, 0.0)]
    assert collect_rows(store.features.read(), "created_at", "updated_at") == [
        (NOW, NOW)
    ]


@pytest.fixture
def stocked(spark, store):
    """A store seeded with 30 months of two yield series and their features."""
    store.catalog.upsert(catalog(spark, [(1, "DGS10"), (1, "DGS2")]))
    rows = make_monthly_rows(1, "DGS10", [3] * 30) + make_monthly_rows(
        1, "DGS2", [1] * 30
    )
    store.observations.upsert(observations(spark, rows))
    assert refresh_features(store, EARLIER) == 30
    return store


def test_revisions_outside_lookback_window_require_full_refresh(spark, stocked):
    revised = [("DGS10", str(month(n)), "3.1") for n in (16, 17, 31)]
    feed = make_feed_df(
        spark, [*revised, ("DGS2", str(month(18)), "-1e20"), ("NEW", "2000-01-01", "1")]
    )
    counts = routines.run_scheduled_update(stocked, feed, DATE_RANGE, NOW)
    assert counts == routines.UpdateCounts(
        n_observations=4, n_quarantined=1, n_features=15
    )

    def read_features_by_month():
        columns = ["month_start", "spread_10y_2y", "created_at", "updated_at"]
        rows = collect_rows(stocked.features.read(), *columns)
        return {row[0]: row[1:] for row in rows}

    features = read_features_by_month()
    assert features[month(16)] == (2, EARLIER, EARLIER)
    assert features[month(17)] == (Decimal("2.1"), EARLIER, NOW)
    assert features[month(18)] == (None, EARLIER, NOW)
    assert features[month(31)] == (None, NOW, NOW)
    assert refresh_features(stocked, NOW, full_refresh=True) == 32
    assert read_features_by_month()[month(16)] == (Decimal("2.1"), EARLIER, NOW)


def test_scheduled_update_can_be_retried_after_crash_between_stages(
    spark, stocked, monkeypatch
):
    feed = make_feed_df(
        spark, [("DGS10", str(month(29)), "4"), ("DGS10", "yesterday", "1,5")]
    )
    monkeypatch.setattr(stocked.features, "upsert", stop)
    with pytest.raises(Stopped):
        routines.run_scheduled_update(stocked, feed, DATE_RANGE, NOW)
    routines.run_scheduled_update(Store(stocked.folder), feed, DATE_RANGE, NOW)

    assert collect_rows(spark.table("monthly_features_view"), "dgs10", "spread_10y_2y")[
        -1
    ] == (4, 3)
    quarantine = stocked.table(intake.FEED_QUARANTINE).read()
    assert collect_rows(quarantine, "date_text", "value_text", "verdict") == [
        ("yesterday", "1,5", "bad_date")
    ]


def test_rejected_batch_writes_no_rows_and_does_not_block_others(spark, stocked):
    batches = {
        1: [("DGS10", "2010-01-01", "1", 5), ("DGS10", "1900-01-01", "1", 50)],
        2: [("DGS10", "2010-01-01", "2", 10), ("DGS2", "2000-01-01", ".", 10)],
        3: [("DGS2", "2011-01-01", "3", 99), ("DGS2", "2011-01-01", "4", 99)],
        4: [
            ("DGS2", "2012-01-01", "5", 1),
            ("NEW", "2012-01-01", "5", 1),
            (None, "no", "5", 1),
        ],
    }
    rows = [
        (10 * batch_id + n, batch_id, 1, *row, timestamp_at(0), timestamp_at(landed))
        for batch_id, batch_rows in batches.items()
        for n, (*row, landed) in enumerate(batch_rows)
    ]
    feed = spark.createDataFrame(rows * 2, OBSERVATION_FEED.ddl)
    assert intake.load_batches(stocked, feed, DATE_RANGE) == intake.MergeCounts(2, 2)
    first_load = stocked.observations.read()
    columns = ["delivery_id", "obs_value", "created_at"]
    assert collect_rows(first_load.filter("delivery_id > 0"), *columns) == [
        (1, 1, timestamp_at(10)),
        (2, None, EARLIER),
    ]
    assert collect_rows(stocked.table(intake.REJECTED_BATCHES).read()) == [
        (3, ["key_unique"]),
        (4, ["series_id_not_null", "obs_date_not_null", "series_catalogued"]),
    ]
    intake.load_batches(stocked, feed, DATE_RANGE)
    assert collect_rows(stocked.observations.read()) == collect_rows(first_load)


def test_refreshing_an_empty_store_writes_nothing(store):
    assert refresh_features(store, NOW) == 0
    assert store.features.folder.names() == ["_schema.sql"]


def test_incremental_refresh_filters_history_before_pivot(stocked, capsys):
    features = compute_incremental_features(
        stocked.observations.read(), stocked.features.read()
    )
    pivot_input_plan = get_executed_plan(features, capsys).split("partial_max_by")[-1]
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*obs_date#\d+ >= _since", pivot_input_plan
    )


def test_usage_views_reflect_appended_statistics(spark, awkward_dir, tmp_path):
    stats, roles, databases = (
        read_table(spark, awkward_dir, table)
        for table in (STATEMENT_STATS, DB_ROLES, DB_DATABASES)
    )
    stats.write.parquet(str(tmp_path / "stats"))
    spark.read.parquet(str(tmp_path / "stats")).createOrReplaceTempView("stats")
    publish_usage_views(enrich_statement_stats(spark.table("stats"), roles, databases))
    sql = """SELECT (SELECT count(*) FROM user_query_usage),
                    (SELECT sum(query_patterns) FROM user_usage_summary)"""
    n_rows, _ = spark.sql(sql).first()
    stats.write.insertInto("stats")
    assert tuple(spark.sql(sql).first()) == (2 * n_rows, 2 * n_rows)


def test_views_refresh_by_polling_without_write_notification(
    spark, stocked, monkeypatch
):
    publish_tables(stocked)
    monkeypatch.setattr("macroloom.sources.store.announce", lambda folder: None)
    Store(stocked.folder).catalog.upsert(catalog(spark, [(1, "NEW")]))
    deadline = time.monotonic() + 30 * POLL_SECONDS
    while spark.table("series_catalog").count() != 3:
        assert time.monotonic() < deadline


def test_views_reflect_writes_from_another_session(spark, stocked):
    publish_tables(stocked)
    publish_research_views(stocked)
    stocked = Store(Folder(spark.newSession(), f"file:{stocked.folder.path}/"))
    sql = """SELECT (SELECT count(*) FROM observations), (SELECT count(*) FROM monthly_long),
                    (SELECT max(dgs10) FROM monthly_wide),
                    (SELECT max(spread_10y_2y) FROM monthly_features_view)"""
    assert tuple(spark.sql(sql).first()) == (60, 60, 3, 2)
    feed = make_feed_df(spark, [("DGS10", str(month(n)), "7") for n in (29, 30)])
    intake.merge_feed(stocked, feed, DATE_RANGE, NOW)
    assert tuple(spark.sql(sql).first()) == (61, 62, 7, 2)
    refresh_features(stocked, NOW)
    assert tuple(spark.sql(sql).first()) == (61, 62, 7, 6)


def test_rejected_responses_are_quarantined_once_with_their_payload(store, mixed_sync):
    responses = mixed_sync[1]
    assert (
        intake.decode_responses(store, responses.union(responses), DATE_RANGE).count()
        == 6
    )
    ((series_id, reason, payload),) = collect_rows(
        store.table(intake.RESPONSE_QUARANTINE).read(), "series_id", "reason", "payload"
    )
    assert (series_id, reason, "2024-13-01" in payload) == ("BAD", "bad_date", True)


def test_unparsable_log_lines_are_quarantined(spark, store):
    # Synthetic log line.
    line = (
        "2025-01-01 00:00:00.000 UTC [7] user=ada db=research app= client= LOG:  hello"
    )
    rows = [(1, "a", line), (2, "a", line[:30]), (2, "a", line[:30]), (3, "a", None)]
    events = intake.parse_connection_log(
        store, spark.createDataFrame(rows, CONNECTION_LOG.ddl)
    )
    assert collect_rows(events, "line_id", "logged_at", "application") == [
        (1, timestamp_at(0), None)
    ]
    assert collect_rows(store.table(intake.LOG_QUARANTINE).read()) == rows[2:]

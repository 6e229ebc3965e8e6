"""Test that store jobs avoid unnecessary shuffles and keep task sizes bounded as data grows."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from macroloom.operators.alignment import monthly_long
from macroloom.operators.extracts import filter_requested_series
from macroloom.operators.merging import CLUSTER
from macroloom.plans.intake import MergeCounts, merge_feed
from macroloom.plans.refresh import refresh_features
from macroloom.plans.routines import bootstrap_store
from macroloom.plans.sync import SyncRun
from macroloom.plans.views import publish_research_views
from macroloom.schemas import API_RESPONSES, OBSERVATION_FEED, SYNC_REQUESTS
from macroloom.settings import METADATA_ENDPOINT, OBSERVATIONS_ENDPOINT, DateRange
from macroloom.sources.folders import VersionedFolder
from macroloom.sources.store import Store
from macroloom.streaming.loads import load_responses
from macroloom.streaming.runner import replay
from tests.helpers import (
    NOW,
    timestamp_at,
    catalog,
    get_executed_plan,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    """Disable auto-broadcast joins and AQE coalescing, which hide partitioning on small data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def uneven(spark):
    """Return two panels whose series have differing date ranges, gaps and a month-end null."""
    rows = [
        *make_monthly_rows(1, "DGS10", [1, 2, None, 4], first=2),
        *make_monthly_rows(1, "OWN", [5, 6]),
        *make_monthly_rows(2, "OWN", [7], first=30),
        (1, "OWN", "2000-02-20", None),
        (1, "GDPC1", "2000-04-01", 8),
        (1, "GDPC1", "2000-10-01", 9),
    ]
    return observations(spark, rows)


@pytest.fixture
def answered(spark):
    """Return sync requests and synthetic API responses for 400 series of ten months each."""
    observations_body = {
        "observations": [{"date": str(month(n)), "value": str(n)} for n in range(10)]
    }
    responses = [
        (2 * n + offset, 1, f"S{n}", endpoint, timestamp_at(0), 200, json.dumps(body))
        for n in range(400)
        for offset, (endpoint, body) in enumerate(
            [
                (METADATA_ENDPOINT, {"seriess": [{"id": f"S{n}"}]}),
                (OBSERVATIONS_ENDPOINT, observations_body),
            ]
        )
    ]
    requests_df = spark.createDataFrame(
        [(n, 1, f"S{n}") for n in range(400)], SYNC_REQUESTS.ddl
    )
    return requests_df, spark.createDataFrame(responses, API_RESPONSES.ddl)


@pytest.fixture
def short_payload_tasks(monkeypatch):
    monkeypatch.setattr("macroloom.operators.payloads._TASK_PAYLOAD_BYTES", 4000)


def fullest_task(rows):
    return max(
        Counter(
            collect_rows(rows.selectExpr("*", "spark_partition_id() AS n"), "n")
        ).values()
    )


def spy_on_upserts(monkeypatch, table, inspect_batch):
    """Return a list that records the result of ``inspect_batch`` before each batch is upserted."""
    captured, original_upsert = [], table.upsert

    def upsert_spy(rows):
        captured.append(inspect_batch(rows))
        return original_upsert(rows)

    monkeypatch.setattr(table, "upsert", upsert_spy)
    return captured


@pytest.mark.parametrize("is_pending", [False, True], ids=["settled", "pending"])
def test_long_view_aligns_bucketed_rows_without_shuffle(
    spark, folder, uneven, capsys, is_pending
):
    store = Store(folder / "store", compact_after=99)
    store.catalog.upsert(
        catalog(spark, set(collect_rows(uneven, "panel_id", "series_id")))
    )
    publish_research_views(store)
    assert spark.table("monthly_long").isEmpty()
    store.observations.upsert(uneven)
    if is_pending:
        store.observations.upsert(
            observations(spark, make_monthly_rows(1, "GDPC1", [3, None, 1], first=9))
        )
    view_df = spark.table("monthly_long")
    assert collect_rows(view_df) == collect_rows(
        monthly_long(store.observations.read())
    )
    window_to_scan = re.search(
        r"(?s)lead\(obs_date.*?FileScan", get_executed_plan(view_df, capsys)
    )
    assert "Exchange" not in window_to_scan[0]
    assert "EqualTo(series_id,GDPC1)" in get_executed_plan(
        view_df.filter("series_id = 'GDPC1'"), capsys
    )


def test_long_view_repartitions_external_data_by_row_count(
    spark, folder, store, monkeypatch
):
    monkeypatch.setattr("macroloom.sources.store._BUCKET_ROWS", 10)
    source_df = observations(
        spark,
        [row for n in range(200) for row in make_monthly_rows(1, f"S{n}", [n, 1])],
    )
    source_df.write.parquet((folder / "rows").path)
    store.observations.adopt(folder / "rows")
    publish_research_views(store)
    assert spark.table("monthly_long").rdd.getNumPartitions() >= 40
    assert collect_rows(spark.table("monthly_long")) == collect_rows(
        monthly_long(source_df)
    )


def test_panels_in_same_cluster_keep_separate_calendars(uneven):
    clustered_df = uneven.selectExpr("*", f"int(panel_id DIV 10) AS {CLUSTER}")
    assert collect_rows(monthly_long(clustered_df, keys=clustered_df)) == collect_rows(
        monthly_long(uneven)
    )


def test_merge_feed_shuffles_accepted_rows_once(spark, store, monkeypatch, capsys):
    store.catalog.upsert(catalog(spark, [(1, "A")]))
    dates = ["2000-01-01", "2000-01-01", "2000-02-01", "1900-01-01"]
    rows = [
        (n, 1, 1, "A", date_str, str(n), timestamp_at(n), timestamp_at(n))
        for n, date_str in enumerate(dates)
    ]
    feed_df = spark.createDataFrame(rows * 3, OBSERVATION_FEED.ddl)
    plans = spy_on_upserts(
        monkeypatch, store.observations, lambda df: get_executed_plan(df, capsys)
    )
    assert merge_feed(store, feed_df, DateRange(), NOW) == MergeCounts(2, 1)
    assert collect_rows(store.observations.read(), "obs_value") == [(1.0,), (2.0,)]
    assert "hashpartitioning" in plans[0]
    assert not re.search(r"hashpartitioning\([^)]*feed_id", plans[0])


def test_large_request_set_prunes_unrequested_series_before_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("macroloom.operators.skew._SLOTS", 53)
    observations_df = spark.range(900).selectExpr(
        "id % 7 AS panel_id",
        "string(id) AS series_id",
        "DATE'2000-01-01' AS obs_date",
        "double(id) AS obs_value",
    )
    requested_df = observations_df.filter("obs_value < 100")
    result_df = filter_requested_series(
        observations_df, requested_df.select("panel_id", "series_id")
    )
    assert collect_rows(result_df) == collect_rows(requested_df)
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 100 <= max(map(float, shuffle_row_counts)) < 150


def test_sync_scales_decode_task_count_with_payload_size(
    spark, store, answered, short_payload_tasks
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    run = SyncRun.prepare(store, *answered, DateRange())
    assert collect_rows(run.report(), "status", "n_submitted") == [("ok", 10)] * 400
    assert (
        len(
            (VersionedFolder(store.folder / "sync_runs").current() / "series").names(
                "part-*"
            )
        )
        >= 40
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_bootstrap_keeps_observations_per_task_near_bucket_size(
    store, answered, monkeypatch
):
    monkeypatch.setattr("macroloom.sources.store._BUCKET_ROWS", 100)
    max_partition_sizes = spy_on_upserts(monkeypatch, store.observations, fullest_task)
    bootstrap_store(store, *answered, DateRange(), NOW)
    assert store.observations.read().count() == 4000
    assert max(max_partition_sizes) < 250


def test_full_refresh_computes_and_merges_features_in_small_partitions(
    spark, folder, store, monkeypatch
):
    monkeypatch.setattr("macroloom.sources.store._BUCKET_ROWS", 200)
    rows = [
        row
        for panel_id in range(2000)
        for row in make_monthly_rows(panel_id, "DGS10", [1, 2])
    ]
    observations(spark, rows).write.parquet((folder / "rows").path)
    store.observations.adopt(folder / "rows")
    max_partition_sizes = spy_on_upserts(monkeypatch, store.features, fullest_task)
    assert (
        refresh_features(store, NOW, full_refresh=True)
        == store.features.read().count()
        == 4000
    )
    assert max(max_partition_sizes) < 300
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in store.features.read().inputFiles()
        )
        < 120
    )


def test_streamed_responses_are_read_and_decoded_in_small_partitions(
    spark, store, answered, short_payload_tasks, monkeypatch
):
    def get_partition_stats(rows):
        return fullest_task(rows), rows.sparkSession.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )

    partition_stats = spy_on_upserts(
        monkeypatch, store.observations, get_partition_stats
    )
    replay(
        answered[1], "response_id", lambda df: load_responses(df, store, DateRange()), 1
    )
    assert store.observations.read().count() == 4000
    ((max_partition_rows, max_partition_bytes),) = partition_stats
    assert max_partition_rows < 250 and max_partition_bytes == str(16 << 20)

"""Tests for stored table upserts and versioned folder publishing."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from macroloom.plans.refresh import refresh_features
from macroloom.schemas import OBSERVATIONS, KeyedTable
from macroloom.sources.files import export_csv, read_csv_export
from macroloom.sources.folders import VersionedFolder
from macroloom.sources.scratch import create_scratch_folder, small_tasks
from macroloom.sources.store import Store
from tests.helpers import (
    EARLIER,
    NOW,
    timestamp_at,
    catalog,
    get_executed_plan,
    make_df,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
)

NUMBERS_TABLE = KeyedTable("numbers", {"id": "bigint", "value": "int"}, key=["id"])


def make_batch(
    spark, values_by_month, created_at=NOW, fetched_at=timestamp_at(0), panel_id=1
):
    rows = [
        {
            "panel_id": panel_id,
            "series_id": "A",
            "obs_date": month(n),
            "obs_value": value,
        }
        | {"created_at": created_at, "fetched_at": fetched_at, "delivery_id": 1}
        for n, value in values_by_month.items()
    ]
    return make_df(spark, OBSERVATIONS, rows)


def list_files(folder):
    return sorted(Path(folder.path).rglob("*"))


def make_numbers_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id", "1 AS value")


def max_rows_per_file(table):
    return max(pq.read_metadata(path).num_rows for path in table.read().inputFiles())


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr("macroloom.sources.store._BUCKET_ROWS", 500)
    return 500


@pytest.fixture(params=["compacted", "merged-on-reading"])
def table(request, spark, folder):
    observations(spark, make_monthly_rows(1, "A", [1, 2, 3])).write.parquet(
        f"{folder.path}/data/observations.parquet"
    )
    store = Store(
        folder / "store", compact_after=1 if request.param == "compacted" else 99
    )
    store.adopt(f"{folder.path}/data")
    store.create_tables()
    store.catalog.upsert(catalog(spark, [(1, "A")]))
    if request.param == "merged-on-reading":
        store.observations.upsert(store.observations.read())
    return store.observations


@pytest.fixture
def large(spark, folder):
    """Return a store of 100 panels x 4 series x 1,000 days, and its source DataFrame."""
    store = Store(folder / "large")
    store.catalog.upsert(
        catalog(spark, [(n, series_id) for n in range(100) for series_id in "ABCD"])
    )
    observations_df = spark.range(400_000).selectExpr(
        "id % 100 AS panel_id",
        "char(65 + id DIV 100 % 4) AS series_id",
        "date_add(DATE'2000-01-01', int(id DIV 400)) AS obs_date",
        "sin(id) AS obs_value",
        "now() AS created_at",
        "NULL AS fetched_at",
        "NULL AS delivery_id",
    )
    store.observations.upsert(observations_df)
    return store, observations_df


def test_upsert_overwrites_values_even_with_null_and_preserves_created_at(spark, table):
    assert table.upsert(make_batch(spark, {1: 2.5, 2: None, 3: 4.0})) == 3
    assert collect_rows(table.read(), "obs_date", "obs_value", "created_at") == [
        (month(0), 1.0, EARLIER),
        (month(1), 2.5, EARLIER),
        (month(2), None, EARLIER),
        (month(3), 4.0, NOW),
    ]


def test_upsert_is_idempotent_and_keeps_ids_unique(spark, table):
    table.upsert(make_batch(spark, {2: 9.0, 3: 4.0}))
    initial_rows = collect_rows(table.read())
    table.upsert(make_batch(spark, {2: 9.0, 3: 4.0}, created_at=timestamp_at(5)))
    assert collect_rows(table.read()) == initial_rows

    table.upsert(make_batch(spark, {4: 5.0, 5: 6.0}))
    assert set(initial_rows) < set(collect_rows(table.read()))
    assert len(set(collect_rows(table.read(), "obs_id"))) == 6


def test_upsert_ignores_updates_with_older_fetched_at(spark, table):
    table.upsert(make_batch(spark, {0: None, 3: 7.0}, fetched_at=timestamp_at(60)))
    table.upsert(
        make_batch(spark, {0: 8.0, 1: 8.0, 3: 8.0}, fetched_at=timestamp_at(0))
    )
    values = dict(collect_rows(table.read(), "obs_date", "obs_value"))
    assert values == {month(0): None, month(1): 8.0, month(2): 3.0, month(3): 7.0}


def test_empty_upsert_and_repeated_create_write_no_files(spark, table):
    files_before = list_files(table.folder)
    assert table.upsert(make_batch(spark, {})) == 0
    table.create()
    assert list_files(table.folder) == files_before


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    rows_before = collect_rows(table.read())
    batch_df = make_batch(spark, {0: 5.0, 7: 6.0})
    failing_df = batch_df.selectExpr(
        "* EXCEPT (obs_value)",
        "IF(obs_value > 5, raise_error('lost'), obs_value) AS obs_value",
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    with pytest.raises(KeyboardInterrupt), VersionedFolder(table.folder).publish(
        "snapshot"
    ) as version:
        batch_df.write.parquet(version.folder.path)
        raise KeyboardInterrupt
    assert collect_rows(table.read()) == rows_before

    table.upsert(batch_df)
    assert collect_rows(table.read(), "obs_value") == [(2.0,), (3.0,), (5.0,), (6.0,)]


@pytest.mark.parametrize(
    ("column", "value", "constraint"),
    [
        ("obs_date", "NULL", "obs_date_not_null"),
        ("series_id", "repeat('x', 65)", "series_id_length"),
        ("series_id", "'a'", "series_catalogued"),
        ("delivery_id", "explode(array(1, 2))", "key_unique"),
    ],
)
def test_constraint_violation_fails_batch(spark, store, column, value, constraint):
    store.catalog.upsert(catalog(spark, [(1, "A")]))
    invalid_df = make_batch(spark, {0: 1.0}).selectExpr(
        f"* EXCEPT ({column})", f"{value} AS {column}"
    )
    with pytest.raises(PySparkException, match=constraint):
        store.observations.upsert(invalid_df)
    assert store.observations.read().isEmpty()


def test_publish_fails_when_concurrent_writer_commits_first(folder):
    with pytest.raises(OSError, match="another writer"), VersionedFolder(
        folder
    ).publish():
        with VersionedFolder(folder).publish() as concurrent_version:
            concurrent_version.note = "first"
    assert [version.note for version in VersionedFolder(folder).newest_first()] == [
        "first"
    ]


def test_upserts_and_compaction_preserve_source_files_and_earlier_snapshots(
    spark, folder, table
):
    source_files = list_files(folder / "data")
    snapshot_df = table.read()
    table.upsert(make_batch(spark, {0: 8.0}))
    table.upsert(make_batch(spark, {0: 9.0}))
    table.compact()
    assert list_files(folder / "data") == source_files
    assert collect_rows(snapshot_df, "obs_value") == [(1.0,), (2.0,), (3.0,)]
    assert collect_rows(Store(folder / "store").observations.read()) == collect_rows(
        table.read()
    )
    (active_file,) = set(Path(table.folder.path).rglob("part-*")) - set(
        map(Path, table.superseded())
    )
    assert table.read().inputFiles() == [active_file.as_uri()]
    with pytest.raises(ValueError, match="already has rows"):
        table.adopt(folder / "data")


def test_adopt_rejects_folder_without_tables(store, folder):
    with pytest.raises(FileNotFoundError, match="none of the store's tables"):
        store.adopt(folder.path)


def test_merging_pending_batches_ignores_stale_updates(spark, table):
    table.upsert(make_batch(spark, {0: 1.5, 1: 1.5}, fetched_at=timestamp_at(60)))
    table.upsert(make_batch(spark, {0: 2.5, 2: 2.5}, fetched_at=timestamp_at(0)))
    table.upsert(make_batch(spark, {1: 3.5}, fetched_at=timestamp_at(60)))
    assert [
        value for _, value in collect_rows(table.read(), "obs_date", "obs_value")
    ] == [1.5, 3.5, 2.5]


def test_single_series_upsert_rewrites_only_its_bucket_on_compaction(spark, large):
    table = large[0].observations
    files_before = set(table.read().inputFiles())
    table.upsert(make_batch(spark, {0: 5.0}))
    assert table.superseded() == []
    assert table.read().filter("obs_value = 5").count() == 1
    table.compact()
    assert len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
    assert table.read().filter("obs_value = 5").count() == 1


def test_merge_on_read_pushes_down_filters_and_avoids_shuffle(large, capsys, configure):
    store, observations_df = large
    table = Store(store.folder, compact_after=99).observations
    updates_df = observations_df.filter("panel_id < 50").selectExpr(
        "* EXCEPT (obs_value)", "7D AS obs_value"
    )
    assert table.upsert(updates_df) == 200_000
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    filtered_df = table.read().filter(
        "series_id = 'B' AND obs_date >= DATE'2002-09-26'"
    )
    plan = get_executed_plan(filtered_df, capsys)
    assert "Window" in plan and "Exchange" not in plan
    for filters in re.findall("PushedFilters: (.*)", plan):
        assert (
            "EqualTo(series_id,B)" in filters
            and "GreaterThanOrEqual(obs_date,2002" in filters
        )
    assert tuple(
        filtered_df.selectExpr("count(*)", "count_if(obs_value = 7)").first()
    ) == (100, 50)


def test_table_is_rebucketed_when_buckets_exceed_target_size(spark, large, monkeypatch):
    table = large[0].observations
    n_files_before = len(table.read().inputFiles())
    bucket_bytes = table.folder.n_bytes() // (5 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr("macroloom.sources.store._BUCKET_BYTES", bucket_bytes)
    table.upsert(make_batch(spark, {0: 5.0, 99: 5.0}))
    assert len(table.read().inputFiles()) > n_files_before
    count_exprs = ["count(*)", "count(DISTINCT obs_id)", "count_if(obs_value = 5)"]
    assert tuple(table.read().selectExpr(*count_exprs).first()) == (400_001, 400_001, 2)


def test_external_data_is_bucketed_by_row_count_despite_small_files(
    spark, folder, store, small_buckets
):
    source_df = make_numbers_df(
        spark, 6 * small_buckets * spark.sparkContext.defaultParallelism
    )
    source_df.write.parquet((folder / "rows").path)
    table = store.table(NUMBERS_TABLE)
    table.adopt(folder / "rows")
    table.upsert(make_numbers_df(spark, 1))
    assert collect_rows(table.read()) == collect_rows(source_df)
    assert max_rows_per_file(table) < 2 * small_buckets


def test_empty_table_derives_bucket_count_from_first_batch(spark, store, small_buckets):
    table = store.table(NUMBERS_TABLE)
    n_rows = 3 * small_buckets * spark.sparkContext.defaultParallelism
    assert (
        table.upsert(make_numbers_df(spark, n_rows)) == table.read().count() == n_rows
    )
    assert max_rows_per_file(table) < 2 * small_buckets


def test_table_is_rebucketed_as_batches_accumulate(spark, folder, small_buckets):
    table = Store(folder / "store", compact_after=99).table(NUMBERS_TABLE)
    n_rows = small_buckets * spark.sparkContext.defaultParallelism
    for batch_index in range(4):
        table.upsert(
            make_numbers_df(spark, 4 * n_rows).filter(f"id % 4 = {batch_index}")
        )
    assert table.superseded() and table.read().count() == 4 * n_rows
    assert max_rows_per_file(table) < 2 * small_buckets


def test_small_tasks_caps_partition_sizes_and_restores_config(spark, configure):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    configure({max_bytes_key: "1g", advisory_size_key: "1m"})
    with pytest.raises(KeyboardInterrupt), small_tasks(spark):
        capped_sizes = spark.conf.get(max_bytes_key), spark.conf.get(advisory_size_key)
        raise KeyboardInterrupt
    assert capped_sizes == (str(16 << 20), "1m")
    assert (spark.conf.get(max_bytes_key), spark.conf.get(advisory_size_key)) == (
        "1g",
        "1m",
    )


def test_buckets_are_written_with_zstd(spark, store):
    table = store.table(NUMBERS_TABLE)
    table.upsert(make_numbers_df(spark, 100))
    footers = map(pq.read_metadata, table.read().inputFiles())
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_csv_export_round_trips_and_overwrites_previous_export(spark, folder):
    schema = "panel_id bigint, month_start date, value double, note string"
    rows = [
        (2, month(0), 0.1 + 0.2, ' a,"b"\né '),
        (1, month(1), 5e-324, ""),
        (1, month(0), None, None),
    ]
    export_csv(spark.createDataFrame(rows[:1] * 5, schema), folder, ["panel_id"])
    export_folder = export_csv(
        spark.createDataFrame(rows, schema).coalesce(1),
        folder,
        ["panel_id", "month_start"],
    )
    actual = collect_rows(read_csv_export(folder, schema))
    assert [row[:3] for row in actual] == [row[:3] for row in reversed(rows)]
    assert actual[-1] == rows[0]
    (csv_text,) = (
        path.read_text("utf-8") for path in Path(export_folder.path).glob("*.csv")
    )
    assert csv_text.startswith(
        "panel_id,month_start,value,note\n1,2000-01-01,,\n1,2000-02-01,"
    )


def test_repeated_export_exposes_no_duplicates_to_csv_readers(spark, folder):
    folder.write_text("_notes", "not ours")
    first_path, second_path = (
        export_csv(spark.range(10), folder, ["id"]).path for _ in range(2)
    )
    assert first_path == second_path and folder.read_text("_notes") == "not ours"
    for path, is_recursive in [
        (second_path, False),
        (second_path, True),
        (folder.path, True),
    ]:
        assert (
            spark.read.csv(path, header=True, recursiveFileLookup=is_recursive).count()
            == 10
        )


def test_export_does_not_overwrite_unmanaged_folder(spark, folder):
    (folder / "csv").write_text("theirs.csv", "1")
    with pytest.raises(FileExistsError, match="no earlier export"):
        export_csv(spark.range(1), folder, ["id"])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        create_scratch_folder(spark, "test").path for _ in range(2)
    )
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_full_refresh_derives_bucket_count_from_output_months(
    spark, folder, store, small_buckets
):
    n_panels = 3 * small_buckets * spark.sparkContext.defaultParallelism // 10
    boundary_rows = [
        (panel_id, "DGS10", month(n), 1) for panel_id in range(n_panels) for n in (0, 9)
    ]
    observations(spark, boundary_rows).write.parquet((folder / "ends").path)
    store.observations.adopt(folder / "ends")
    assert refresh_features(store, NOW, full_refresh=True) == 10 * n_panels
    assert max_rows_per_file(store.features) < 2 * small_buckets

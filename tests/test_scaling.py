"""Test that skew-aware operators return the same results as their plain Spark equivalents."""

import random
import re
from collections import Counter

import pytest

from macroloom.operators import constraints, revisions, skew
from macroloom.operators.alignment import monthly_long
from macroloom.operators.catalog import with_catalog_flag
from macroloom.operators.components import connected_components
from macroloom.operators.features import (
    compute_features_for_months,
    compute_macro_features,
)
from macroloom.operators.ordering import with_descending_rank, with_global_row_number
from macroloom.operators.packed import repartition_for_compute
from macroloom.operators.skew import (
    lookup_join,
    with_group_aggregates,
    with_neighbours,
    with_next_row,
)
from macroloom.queries.feed import feed_validate
from macroloom.queries.feed_sql import FEED_VALIDATE
from macroloom.queries.usage import user_query_usage
from macroloom.queries.usage_sql import USER_QUERY_USAGE
from macroloom.schemas import OBSERVATIONS, KeyedTable
from tests.helpers import assert_matches_sql, get_executed_plan, collect_rows


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    """Disable auto-broadcast and coalescing, which hide partition boundary bugs on small data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """A DataFrame with half its rows on one hot key, including duplicate and null values."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 997) AS key", "nullif(hash(id) % 50, 7) AS value"
    )


def largest_partition_fraction(df):
    partition_ids = df.selectExpr("spark_partition_id() AS number")
    sizes = [n for _, n in partition_ids.groupBy("number").count().collect()]
    return max(sizes) / sum(sizes)


def test_group_aggregates_match_window_functions_without_skew(skewed):
    result = with_group_aggregates(
        skewed, ["key"], "id", n=("sum", "1"), low=("min", "value")
    )
    over = "OVER (PARTITION BY key)"
    expected = skewed.selectExpr("id", f"count(*) {over}", f"min(value) {over}")
    assert collect_rows(result, "id", "n", "low") == collect_rows(expected)
    assert largest_partition_fraction(result) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [1000, 999], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join_without_skew(
    spark, skewed, monkeypatch, broadcast_rows, how
):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", broadcast_rows)
    df = skewed.selectExpr("id", "nullif(key, 3) AS key")
    lookup = spark.range(500).selectExpr("id AS key", "-id AS label")
    joined = lookup_join(df, lookup.union(lookup), ["key"], "id", how)
    assert collect_rows(joined, "id", "label") == collect_rows(
        df.join(lookup, "key", how), "id", "label"
    )
    assert largest_partition_fraction(joined) < 0.2


@pytest.mark.parametrize(
    ("query", "sql"),
    [(feed_validate, FEED_VALIDATE), (user_query_usage, USER_QUERY_USAGE)],
    ids=["catalog", "roles"],
)
def test_lookups_too_large_to_broadcast(spark, awkward_dir, monkeypatch, query, sql):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 0)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_neighbours_match_lag_and_lead_across_buckets(skewed):
    result = with_neighbours(skewed, ["key"], ["id"], "id DIV 100", carried=["value"])
    over = "OVER (PARTITION BY key ORDER BY id)"
    expected = skewed.selectExpr(
        "id", f"row_number() {over}", f"lag(value) {over}", f"lead(id) {over}"
    )
    actual = result.selectExpr("id", "place", "previous.value", "next.id AS next_id")
    assert collect_rows(actual) == collect_rows(expected)
    assert largest_partition_fraction(result) < 0.2


def test_next_row_matches_lead_with_skewed_timestamps(skewed):
    events = skewed.selectExpr("*", "IF(id < 15000, 7, id DIV 3) AS instant")
    bucket_exprs = ["struct(instant, id DIV 50)", "instant DIV 100"]
    result = with_next_row(
        events, ["key"], ["instant", "id"], bucket_exprs, carried=["value"]
    )
    over = "OVER (PARTITION BY key ORDER BY instant, id)"
    expected = events.selectExpr("id", f"lead(id) {over}", f"lead(value) {over}")
    assert collect_rows(
        result.selectExpr("id", "next.id AS next_id", "next.value")
    ) == collect_rows(expected)
    assert largest_partition_fraction(result.filter("next IS NOT NULL")) < 0.2


def test_global_row_numbers_are_contiguous_and_sorted(skewed):
    rows = with_global_row_number(skewed, ["key", "id"], "position").collect()
    assert [row.position for row in rows] == list(range(1, 20_001))
    assert [(row.key, row.id) for row in rows] == sorted(
        collect_rows(skewed, "key", "id")
    )
    assert with_global_row_number(skewed.filter("id < 0"), ["id"], "position").isEmpty()


def test_descending_rank_matches_window_rank_and_is_sorted(skewed):
    rows = with_descending_rank(skewed, "value", "rank").collect()
    expected = skewed.selectExpr("id", "rank() OVER (ORDER BY value DESC NULLS FIRST)")
    assert {row.id: row.rank for row in rows} == dict(expected.collect())
    assert [row.rank for row in rows] == sorted(row.rank for row in rows)


def test_alignment_distributes_large_panel_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "1L AS panel_id",
        "string(id DIV 30) AS series_id",
        "add_months(DATE'2000-01-01', int(id % 30) * 2) AS obs_date",
        "1D AS obs_value",
    )
    aligned = monthly_long(df)
    assert aligned.count() == 1000 * 59
    assert largest_partition_fraction(aligned) < 0.2


def test_repartition_keeps_parallelism_after_aggregation_on_same_key(
    spark, skewed, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    groups = repartition_for_compute(skewed.groupBy("key").count(), "key")
    partition_ids = groups.selectExpr(
        "explode(array(count))", "spark_partition_id() AS number"
    )
    assert (
        len(set(collect_rows(partition_ids, "number")))
        >= spark.sparkContext.defaultParallelism
    )


def test_connected_components_of_chain_star_and_disjoint_pairs(spark):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    chain = nodes[:100]
    star = nodes[100:500]
    pair_nodes = nodes[500:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *pairs,
        *pairs,
    ]
    roots = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert sorted(collect_rows(roots)) == sorted(
        (node, min(group))
        for group in [chain, star, *pairs]
        for node in group
        if node != min(group)
    )


def test_bitmap_prefilter_distinguishes_adjacent_keys(spark):
    df = spark.range(-500, 500)
    filter_keys = df.filter("id % 7 = 0")
    assert collect_rows(
        skew.prefilter_by_bitmap(df, filter_keys, "id")
    ) == collect_rows(filter_keys)


@pytest.mark.parametrize("n_slots", [1, 1_048_573], ids=["crowded", "roomy"])
def test_features_for_selected_months_match_full_computation(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(skew, "_SLOTS", n_slots)
    df = spark.range(600).selectExpr(
        "id % 5 AS panel_id",
        "IF(id % 2 = 0, 'CPIAUCSL', 'DGS10') AS series_id",
        "add_months(DATE'1968-01-09', int(id DIV 10)) AS obs_date",
        "100D + id AS obs_value",
    )
    df = df.filter("month(obs_date) != 5 AND obs_value % 11 != 0")
    expected = compute_macro_features(df).filter("hash(panel_id, month_start) % 4 = 0")
    assert collect_rows(compute_features_for_months(df, expected)) == collect_rows(
        expected
    )


def test_catalog_flag_avoids_salted_join_with_large_catalog(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 10)
    entries = spark.range(97).selectExpr("1L AS panel_id", "string(id) AS series_id")
    df = spark.range(1000).selectExpr(
        "id", "1L AS panel_id", "string(nullif(id % 100, 5)) AS series_id"
    )
    flagged = with_catalog_flag(df, entries.union(entries), "id")
    assert "_salt" not in get_executed_plan(flagged, capsys)
    expected = {n: n % 100 < 97 and n % 100 != 5 for n in range(1000)}
    assert sorted(collect_rows(flagged, "id", "catalogued")) == list(expected.items())


def test_batch_validation_avoids_salted_join_with_large_catalog(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "_BROADCAST_ROWS", 10)
    entries = spark.range(99).selectExpr("1L AS panel_id", "string(id) AS series_id")
    df = spark.range(100).selectExpr(
        "id DIV 10 AS batch_id",
        "1L AS panel_id",
        "string(nullif(id, 5)) AS series_id",
        "DATE'2000-01-01' AS obs_date",
        "now() AS created_at",
    )
    violations = constraints.find_batch_violations(
        df, OBSERVATIONS, entries, "batch_id"
    )
    assert "_salt" not in get_executed_plan(violations, capsys)
    assert collect_rows(violations) == [
        (0, ["series_id_not_null"]),
        (9, ["series_catalogued"]),
    ]


@pytest.fixture
def stored_and_delivered(spark, tmp_path):
    """Stored rows, each duplicated, and deliveries of which half share one observation key."""
    key = ["'A' AS series_id", "DATE'2000-01-01' AS obs_date"]
    value = "double(nullif(pmod(hash(id), 3), 0)) AS obs_value"
    time = "timestamp_seconds(id DIV 9)"
    stored = spark.range(-20, 20).selectExpr(
        "id AS panel_id", *key, value, f"{time} AS created_at"
    )
    stored.union(stored).write.parquet(str(tmp_path / "stored"))
    delivered = spark.range(400).selectExpr(
        "id % 2 * (id % 41) AS panel_id",
        *key,
        value,
        f"{time} AS fetched_at",
        "id AS feed_id",
    )
    return spark.read.parquet(str(tmp_path / "stored")), delivered


def test_revision_history_uses_single_shuffle(stored_and_delivered, capsys):
    plan = get_executed_plan(
        revisions.build_revision_history(*stored_and_delivered), capsys
    )
    assert plan.count("Exchange") == 1


def test_revision_history_is_unchanged_when_hot_keys_are_split(
    stored_and_delivered, monkeypatch
):
    expected = Counter(
        collect_rows(revisions.build_revision_history(*stored_and_delivered))
    )
    monkeypatch.setattr(revisions, "_BURST_ROWS", 4)
    assert (
        Counter(collect_rows(revisions.build_revision_history(*stored_and_delivered)))
        == expected
    )


def test_key_check_partition_count_scales_with_row_count(skewed, monkeypatch, capsys):
    monkeypatch.setattr(constraints, "_TASK_KEYS", 100)
    table = KeyedTable(
        "made_up", {"id": "bigint", "value": "int"}, ["id"], required=("value",)
    )
    report = constraints.count_table_violations(
        skewed.union(skewed.filter("id < 100")), table
    )
    assert re.search(
        r"hashpartitioning\(id#\w+, 201\)", get_executed_plan(report, capsys)
    )
    n_null = sum(
        1 + (n < 100)
        for n, value in collect_rows(skewed, "id", "value")
        if value is None
    )
    actual = dict(collect_rows(report, "constraint_name", "n_violations"))
    assert actual == {"id_not_null": 0, "value_not_null": n_null, "key_unique": 100}

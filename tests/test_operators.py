"""Example-based tests for alignment, features, extracts and the constraint report."""

import pytest
from pyspark.errors import PySparkException

from macroloom.operators import alignment, extracts
from macroloom.operators.constraints import (
    build_constraint_report,
    count_table_violations,
)
from macroloom.operators.features import compute_macro_features
from macroloom.operators.revisions import get_observations_as_of
from macroloom.queries.research import store_constraint_check
from macroloom.schemas import CATALOG, OBSERVATION_KEY, STORED_FEATURES
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    catalog,
    parse_date,
    get_executed_plan,
    make_df,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
)


@pytest.fixture(scope="module")
def mixed_frequencies(spark):
    rows = [
        ("DGS10", "2020-01-30", 1.57),
        ("DGS10", "2020-01-31", 1.51),
        ("DGS10", "2020-02-27", 1.30),
        ("DGS10", "2020-02-28", None),
        ("DGS10", "2020-08-31", 0.72),
        ("GDPC1", "2020-01-01", 100),
        ("GDPC1", "2020-04-01", 101),
        ("GDPC1", "2020-05-01", None),
        ("GDPC1", "2020-08-01", 102),
        ("NROU", "2020-01-01", 4.5),
        ("NROU", "2020-11-01", 4.4),
    ]
    return observations(spark, [(1, *row) for row in rows])


def collect_values_by_month(df, column):
    return [value for _, value in sorted(collect_rows(df, "month_start", column))]


def test_alignment_keeps_month_end_nulls_and_forward_fills_only_gdp(mixed_frequencies):
    expected = {
        "DGS10": [1.51, *[None] * 6, 0.72, None, None, None],
        "GDPC1": [100, 100, 100, 101, None, None, None, 102, 102, 102, None],
        "NROU": [4.5, *[None] * 9, 4.4],
    }
    wide = alignment.monthly_wide(mixed_frequencies)
    long = alignment.monthly_long(mixed_frequencies)
    for series_id, values in expected.items():
        assert collect_values_by_month(wide, series_id.lower()) == values
        assert (
            collect_values_by_month(
                extracts.filter_series(long, [series_id]), "obs_value"
            )
            == values
        )


def test_forward_fill_is_configurable(mixed_frequencies):
    wide = alignment.monthly_wide(
        mixed_frequencies, ["NROU", "it's absent"], carry={"NROU": 2}
    )
    assert wide.columns == ["panel_id", "month_start", "nrou", "it's absent"]
    assert collect_values_by_month(wide, "nrou")[:3] == [4.5, 4.5, None]
    assert alignment.monthly_long(mixed_frequencies, carry={}).dropna().count() == 7


def test_month_calendar_spans_all_series(mixed_frequencies):
    calendar = collect_rows(alignment.build_month_calendar(mixed_frequencies))
    assert calendar == [(1, month(n, 2020)) for n in range(11)]


def test_macro_features_match_hand_computed_values(spark):
    series_ids = [
        "CPIAUCSL",
        "CPILFESL",
        "INDPRO",
        "DGS10",
        "DGS2",
        "TB3MS",
        "FEDFUNDS",
        "USREC",
    ]
    by_month = {
        "2019-01-01": [100, 200, 80, 2.5, 2.25, 2.0, 2.0, 0],
        "2019-02-01": [None, 200, 0, None, None, None, None, 0.5],
        "2020-01-01": [103, 204, 76, 1.5, 1.25, 1.75, 1.0, 1],
        "2020-02-01": [104, None, 77, 1.0, None, 1.25, 1.5, 1.5],
    }
    rows = [
        (1, name, obs_date, x)
        for obs_date, values in by_month.items()
        for name, x in zip(series_ids, values)
    ]
    features = sorted(
        collect_rows(compute_macro_features(observations(spark, rows)).drop("panel_id"))
    )
    assert len(features) == 14
    assert_same_rows(
        features[:2] + features[-2:],
        [
            (parse_date("2019-01-01"), None, None, 0.25, 0.5, None, None, None, 0),
            (parse_date("2019-02-01"), None, None, None, None, None, None, None, 0),
            (parse_date("2020-01-01"), 3.0, 2.0, 0.25, -0.25, -1.5, -2.0, -5.0, 1),
            (parse_date("2020-02-01"), None, None, None, -0.25, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("reading", ["*", "dgs2", "count(*)"])
def test_date_pivot_rejects_duplicate_keys(mixed_frequencies, reading):
    duplicated = mixed_frequencies.union(
        mixed_frequencies.filter("obs_date = '2020-02-28'")
    )
    with pytest.raises(
        PySparkException, match="two rows for DGS10 on 2020-02-28 in panel 1"
    ):
        extracts.date_pivot(duplicated).selectExpr(reading).collect()


@pytest.mark.parametrize("pivot", [extracts.date_pivot, alignment.monthly_wide])
def test_pivot_rejects_column_name_collisions(mixed_frequencies, pivot):
    with pytest.raises(ValueError, match="distinct column names"):
        pivot(mixed_frequencies, ["DGS10", "dgs10"])


def test_long_extract_includes_start_date_and_is_sorted(mixed_frequencies):
    rows = extracts.build_long_extract(
        mixed_frequencies, parse_date("2020-08-01")
    ).collect()
    assert [row.row_pos for row in rows] == [1, 2, 3]
    assert [row.series_id for row in rows] == ["GDPC1", "DGS10", "NROU"]


def test_constraint_report_counts_each_violation_type(spark, mixed_frequencies):
    report = build_constraint_report(
        catalog(
            spark, [(1, "DGS10"), (1, "DGS10"), (1, "GDPC1", "f" * 129), (1, "😀" * 64)]
        ),
        mixed_frequencies.union(mixed_frequencies.filter("series_id = 'GDPC1'")),
        make_df(spark, STORED_FEATURES, [{"panel_id": 1}]),
    )
    assert collect_rows(report.filter("n_violations > 0")) == [
        ("observations", "key_unique", 4),
        ("observations", "obs_id_unique", 4),
        ("observations", "series_catalogued", 2),
        ("series_catalog", "frequency_length", 1),
        ("series_catalog", "key_unique", 1),
        ("stored_features", "created_at_not_null", 1),
        ("stored_features", "month_start_not_null", 1),
        ("stored_features", "updated_at_not_null", 1),
    ]


def test_constraint_report_counts_duplicate_catalog_ids(spark):
    entries = catalog(spark, [(1, "A")]).union(catalog(spark, [(1, "B")]))
    violations = count_table_violations(entries, CATALOG).filter("n_violations > 0")
    assert collect_rows(violations) == [("series_catalog", "catalog_id_unique", 1)]


def test_as_of_snapshot_excludes_rows_landed_after_cutoff(spark, capsys):
    stored = observations(spark, make_monthly_rows(1, "A", [1, 2]))
    deliveries = [
        (0, 5.0, 10, 200),
        (1, 6.0, 20, 30),
        (1, 7.0, 10, 100),
        (2, 8.0, 10, 101),
    ]
    accepted = spark.createDataFrame(
        [
            (
                1,
                "A",
                month(n),
                value,
                timestamp_at(fetched),
                timestamp_at(landed),
                feed_id,
            )
            for feed_id, (n, value, fetched, landed) in enumerate(deliveries)
        ],
        [*OBSERVATION_KEY, "obs_value", "fetched_at", "landed_at", "feed_id"],
    )
    snapshot = get_observations_as_of(stored, accepted, timestamp_at(100))
    assert collect_rows(snapshot, "obs_date", "obs_value") == [
        (month(0), 1.0),
        (month(1), 6.0),
    ]
    assert get_executed_plan(snapshot, capsys).count("Exchange") == 1


def test_sample_tables_satisfy_all_constraints(spark, sample_dir):
    assert set(
        collect_rows(store_constraint_check(spark, sample_dir), "n_violations")
    ) == {(0,)}

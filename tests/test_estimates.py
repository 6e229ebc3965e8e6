"""Test that approximate queries stay within their documented error bounds."""

import math

import numpy as np

from macroloom.operators.coverage import profile_store
from macroloom.queries.cycles import approx_feature_quantiles
from macroloom.queries.cycles_sql import FEATURE_VALUES
from macroloom.queries.research import approx_store_profile
from macroloom.queries.usage import approx_heavy_statements
from tests.helpers import collect_rows, run_sql


def test_store_profile(spark, data_dir):
    sql = """
        SELECT series_id, count(*), count(DISTINCT panel_id), count(DISTINCT obs_date),
               coalesce(list(obs_value) FILTER (isfinite(obs_value)), [])
        FROM observations GROUP BY series_id"""
    exact = {
        series_id: stats for series_id, *stats in run_sql(data_dir, sql).fetchall()
    }
    profile = collect_rows(approx_store_profile(spark, data_dir))
    assert len(profile) == len(exact)
    for series_id, n_rows, n_values, n_panels, n_dates, median in profile:
        true_rows, true_panels, true_dates, values = exact[series_id]
        assert (n_rows, n_values) == (true_rows, len(values))
        assert abs(n_panels - true_panels) <= max(2, 0.05 * true_panels)
        assert abs(n_dates - true_dates) <= max(2, 0.05 * true_dates)
        assert median in (values or [None])
        if values:
            assert (
                max(np.less(values, median).mean(), np.greater(values, median).mean())
                <= 0.51
            )


def test_store_profile_with_high_panel_cardinality(spark):
    observations = spark.range(1_000_000).selectExpr(
        "id AS panel_id",
        "'A' AS series_id",
        "date_from_unix_date(int(id % 20000)) AS obs_date",
        "double(id) AS obs_value",
    )
    profile = profile_store(observations).first()
    assert abs(profile.approx_panels - 1_000_000) <= 50_000
    assert abs(profile.approx_dates - 20_000) <= 1_000
    assert abs(profile.approx_median - 500_000) <= 10_000


def test_feature_quantiles(spark, data_dir):
    sql = f"""SELECT month_start, feature, list_sort(list(amount))
              FROM ({FEATURE_VALUES}) GROUP BY ALL"""
    exact = {
        (month_start, feature): values
        for month_start, feature, values in run_sql(data_dir, sql).fetchall()
    }
    estimates = collect_rows(approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for month_start, feature, n, *quantiles in estimates:
        values = exact[month_start, feature]
        assert n == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip([0.1, 0.5, 0.9], quantiles):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_heavy_statements(spark, data_dir):
    sql = """SELECT query_text, sum(calls) FROM statement_stats
             WHERE query_text IS NOT NULL AND calls > 0 GROUP BY query_text"""
    call_counts = dict(run_sql(data_dir, sql).fetchall())
    threshold = 0.0015 * sum(call_counts.values())
    heavy_hitters = collect_rows(approx_heavy_statements(spark, data_dir))
    assert heavy_hitters and heavy_hitters == sorted(
        item for item in call_counts.items() if item[1] >= threshold
    )

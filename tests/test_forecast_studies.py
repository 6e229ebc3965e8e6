"""Compare structural breaks, cointegration, nowcasts and model selection to NumPy references."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from macroloom.models.experiments import load_experiment
from macroloom.models.nowcast import gdp_nowcast
from macroloom.plans.modelling import run_forecast_experiments
from macroloom.queries import cycles, series, var
from macroloom.queries.features_sql import MACRO_FEATURES
from macroloom.queries.research_sql import MONTHLY_WIDE
from macroloom.queries.series_sql import QUARTERLY_SERIES, SERIES_CHANGES
from macroloom.schemas import NUMERIC_FEATURES
from tests.helpers import (
    assert_same_rows,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
    run_sql,
)

MONTH_NO = "datediff('month', DATE '2000-01-01', month_start)"


def load_grouped_series(data_dir, sql):
    """Load ``(group, time, value)`` query results as ``{group: {time: value}}`` in time order."""
    groups = defaultdict(dict)
    for group, time, value in run_sql(data_dir, f"{sql} ORDER BY 2").fetchall():
        groups[group][time] = value
    return groups


def is_full_rank(matrix):
    norms = np.linalg.norm(matrix, axis=0)
    return norms.min() > 1e-10 and np.linalg.matrix_rank(matrix / norms, 1e-10) == len(
        norms
    )


def min_segmentation_cost(values):
    z_scores = (values - values.mean()) / values.std(ddof=1)
    sums, sq_sums = (np.append(0, np.cumsum(z_scores**power)) for power in (1, 2))
    min_cost = np.append(0, np.full(len(values), np.inf))
    for end in range(24, len(values) + 1):
        starts = np.arange(end - 23)
        sse = (
            sq_sums[end]
            - sq_sums[starts]
            - (sums[end] - sums[starts]) ** 2 / (end - starts)
        )
        min_cost[end] = (min_cost[starts] + sse).min() + 2 * math.log(len(values))
    return min_cost[-1]


def test_structural_breaks_minimize_segmentation_cost(spark, data_dir):
    features = load_grouped_series(
        data_dir,
        f"""SELECT (panel_id, name), month_start, value
            FROM (UNPIVOT ({MACRO_FEATURES}) ON {", ".join(NUMERIC_FEATURES)})""",
    )
    segments = defaultdict(list)
    for panel, feature, *segment in sorted(
        collect_rows(cycles.structural_breaks(spark, data_dir))
    ):
        segments[panel, feature].append(segment)
    assert max(map(len, segments.values())) > 1 and segments.keys() <= features.keys()
    for key, by_month in features.items():
        months = list(by_month)
        values = np.array(list(by_month.values()))
        assert (key in segments) == (len(values) >= 60 and values.std(ddof=1) > 1e-9)
        start = cost = 0
        for i, (segment_no, first, last, n, mean) in enumerate(
            segments.get(key, []), start=1
        ):
            segment_values = values[start : start + n]
            assert (segment_no, first, last) == (
                i,
                months[start],
                months[start + n - 1],
            )
            assert n >= 24 and mean == pytest.approx(segment_values.mean(), abs=1e-9)
            cost += n * segment_values.var() / values.var(ddof=1) + 2 * math.log(
                len(values)
            )
            start += n
        if key in segments:
            assert (start, cost) == (
                len(values),
                pytest.approx(min_segmentation_cost(values), abs=1e-8),
            )


def test_johansen_trace_statistics_match_eigenvalue_solution(spark, data_dir):
    levels = """[dgs10, dgs2, fedfunds, 100 * ln(if(cpiaucsl > 0, cpiaucsl, NULL)), unrate,
                 100 * ln(if(indpro > 0, indpro, NULL))]"""
    sql = f"""SELECT panel_id, {MONTH_NO}, {levels} AS y FROM ({MONTHLY_WIDE})
              WHERE list_count(y) = 6 AND month_start >= DATE '1985-01-01'"""
    expected = []
    for panel, y in load_grouped_series(data_dir, sql).items():
        windows = np.array(
            [[y[t - 2], y[t - 1], y[t]] for t in y if t - 1 in y and t - 2 in y]
        )
        if len(windows) < 60:
            continue
        short_run = np.column_stack(
            [np.ones(len(windows)), windows[:, 1] - windows[:, 0]]
        )
        targets = windows[:, 2] - windows[:, 1], windows[:, 1]
        if is_full_rank(np.hstack([short_run, *targets])):
            r0, r1 = (z - short_run @ np.linalg.lstsq(short_run, z)[0] for z in targets)
            product = np.linalg.lstsq(r1, r0)[0] @ np.linalg.lstsq(r0, r1)[0]
            eigvals = np.sort(np.linalg.eigvals(product).real)[::-1]
            traces = [
                -len(windows) * np.log(1 - eigvals[rank:]).sum() for rank in range(6)
            ]
            critical_values = [95.75, 69.82, 47.85, 29.80, 15.49, 3.84]
            coint_rank = next(
                (rank for rank in range(6) if traces[rank] < critical_values[rank]), 6
            )
            expected += [
                (panel, n, len(windows), eigvals[n], traces[n], coint_rank)
                for n in range(6)
            ]
    assert expected
    assert_same_rows(
        collect_rows(var.cointegration_rank(spark, data_dir)), expected, 1e-7
    )


def test_forecast_experiments_match_independent_ols_fits(spark, data_dir):
    sql = f"""SELECT (panel_id, series_id), {MONTH_NO}, first_difference FROM ({SERIES_CHANGES})
              WHERE first_difference IS NOT NULL"""
    expected = []
    for key, diffs in load_grouped_series(data_dir, sql).items():
        windows = ([diffs.get(t - lag) for lag in range(13)] for t in diffs)
        windows = np.array([window for window in windows if None not in window])
        if len(windows) < 100:
            continue
        x, y, n_holdout = (
            np.column_stack([np.ones(len(windows)), windows[:, 1:]]),
            windows[:, 0],
            len(windows) // 5,
        )

        def rmse(n_params, n_train):
            coefs = np.linalg.lstsq(x[:n_train, :n_params], y[:n_train])[0]
            return math.sqrt(
                np.square(y - x[:, :n_params] @ coefs)[
                    n_train : n_train + n_holdout
                ].mean()
            )

        scores = {
            name: (
                rmse(n_params, len(y) - 2 * n_holdout),
                rmse(n_params, len(y) - n_holdout),
            )
            for name, n_params in {
                "no_change": 0,
                "drift": 1,
                "ar1": 2,
                "ar3": 4,
                "ar12": 13,
            }.items()
            if not n_params or is_full_rank(x[: -2 * n_holdout, :n_params])
        }
        best = next(
            name for name in scores if scores[name][0] <= min(scores.values())[0] + 1e-9
        )
        expected += [
            (*key, name, len(y), *scores[name], name == best) for name in scores
        ]
    assert expected
    assert_same_rows(
        collect_rows(series.forecast_experiments(spark, data_dir)), expected, 1e-7
    )


def test_experiment_records_model_and_prediction_paths(spark, folder):
    levels = np.cumsum(5 * (-0.98) ** np.arange(150))
    run_forecast_experiments(
        observations(spark, make_monthly_rows(1, "A", levels)), folder
    )
    record = load_experiment(folder)
    (model,) = spark.read.parquet(record["model"]["models"]).collect()
    assert (model.model_name, model.first_month) == ("ar1", month(13))
    assert model.coefficients == pytest.approx([0, -0.98], abs=1e-9)
    predictions = spark.read.parquet(record["model"]["predictions"])
    expected = [(month(t), 5 * (-0.98) ** t) for t in range(123, 150)]
    assert_same_rows(collect_rows(predictions, "month_start", "predicted"), expected)
    assert (record["last_month"], record["metrics"]["n_selected"]["ar1"]) == (
        str(month(149)),
        1,
    )


def test_nowcasts_match_expanding_window_ols(spark, sample_dir):
    gdp_by_panel = load_grouped_series(
        sample_dir,
        f"""SELECT panel_id, {MONTH_NO.replace("month_start", "quarter_start")}, end_value
            FROM ({QUARTERLY_SERIES}) WHERE series_id = 'GDPC1' AND end_value > 0""",
    )
    sql = f"""SELECT panel_id, {MONTH_NO}, [indpro, unrate] FROM ({MONTHLY_WIDE})
              WHERE indpro > 0 AND unrate IS NOT NULL"""
    expected = []
    for panel, indicators in load_grouped_series(sample_dir, sql).items():
        gdp = gdp_by_panel[panel]
        for months_known in (1, 2, 3):
            x, y = [], []
            for t in indicators:
                window = [
                    indicators.get(t + offset) for offset in range(-3, months_known)
                ]
                if t % 3 or None in window:
                    continue
                prev, curr = (
                    list(map(fmean, zip(*quarter)))
                    for quarter in (window[:3], window[3:])
                )
                regressors = [1, 100 * math.log(curr[0] / prev[0]), curr[1] - prev[1]]
                actual = (
                    100 * math.log(gdp[t] / gdp[t - 3])
                    if t in gdp and t - 3 in gdp
                    else None
                )
                if len(y) >= 20:
                    nowcast = (
                        regressors @ np.linalg.lstsq(x, y)[0]
                        if is_full_rank(np.array(x))
                        else None
                    )
                    expected.append(
                        (panel, month(t), months_known, len(y), nowcast, actual)
                    )
                if actual is not None:
                    x, y = [*x, regressors], [*y, actual]
    assert expected
    assert_same_rows(
        collect_rows(cycles.gdp_nowcast(spark, sample_dir)), expected, 1e-7
    )


def test_constant_regressor_yields_null_nowcast_and_records_experiment(spark):
    production = np.exp(np.sin(np.arange(72)))
    rows = make_monthly_rows(1, "INDPRO", production) + make_monthly_rows(
        1, "UNRATE", [4.1] * 72
    )
    fitted = gdp_nowcast(
        observations(spark, rows + make_monthly_rows(1, "GDPC1", production[:69])[::3])
    )
    results = collect_rows(
        fitted.rows.filter("months_known = 2"), "n_train", "nowcast", "actual"
    )
    assert [row[:2] for row in results] == [(20, None), (21, None), (22, None)]
    assert results[-1][2] is None
    assert (
        fitted.experiment.last_month == month(69)
        and len(fitted.experiment.metrics) == 3
    )

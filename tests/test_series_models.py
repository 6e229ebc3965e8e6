"""Compare the per-series and per-panel models with unvectorized reference implementations."""

import math
from collections import defaultdict
from decimal import Decimal, localcontext
from functools import cache

import numpy as np
import pytest

from macroloom.models.factor import extract_common_factor
from macroloom.models.smoothing import hodrick_prescott_filter
from macroloom.models.switching import fit_growth_regimes
from macroloom.operators.alignment import monthly_long
from macroloom.operators.diagnostics import run_adf_test
from macroloom.operators.rolling import compute_rolling_statistics
from macroloom.queries import cycles, series
from macroloom.queries.inputs import read_observations
from macroloom.queries.research_sql import MONTHLY_LONG
from tests.helpers import (
    assert_same_rows,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
    run_sql,
)


@cache
def aligned(data_dir):
    """Return (panel_id, series_id, months, values) per aligned series, with nulls as NaN."""
    sql = f"""
        SELECT panel_id, series_id, list(month_start ORDER BY month_start),
               list(obs_value ORDER BY month_start)
        FROM ({MONTHLY_LONG}) GROUP BY ALL"""
    return [
        (panel_id, series_id, np.array(months), np.array(values, dtype=float))
        for panel_id, series_id, months, values in run_sql(data_dir, sql).fetchall()
    ]


def differences(values):
    return np.diff(values, prepend=np.nan)


def test_adf_matches_ols_reference(spark, data_dir):
    expected = []
    for panel_id, series_id, _, values in aligned(data_dir):
        for form, y in [("level", values), ("difference", differences(values))]:
            dy = differences(y)
            rows = np.column_stack([np.ones(len(y) - 1), y[:-1], dy[:-1], dy[1:]])
            rows = rows[~np.isnan(rows).any(axis=1)]
            if len(rows) < 30:
                continue
            t_stat = None
            if np.linalg.matrix_rank(rows, rtol=1e-12) == 4:
                x, target = rows[:, :3], rows[:, 3]
                coefficients, (sse,), *_ = np.linalg.lstsq(x, target)
                variance = sse / (len(rows) - 3) * np.square(np.linalg.pinv(x)[1]).sum()
                t_stat = float(coefficients[1] / math.sqrt(variance))
            is_stationary = None if t_stat is None else t_stat < -2.86
            expected.append(
                (panel_id, series_id, form, len(rows), t_stat, is_stationary)
            )
    assert_same_rows(
        collect_rows(series.stationarity_test(spark, data_dir)), expected, 1e-7
    )


def test_adf_returns_null_for_deterministic_series(spark):
    t = np.arange(60)
    patterns = {
        "constant": 0 * t + 0.3,
        "line": 1e6 + 0.1 * t,
        "geometric": 1.01**t,
        "alternating": 0.1 * (t % 2),
        "parabola": 0.01 * t**2,
    }
    rows = [
        row
        for name, values in patterns.items()
        for row in make_monthly_rows(1, name, values)
    ]
    result_df = run_adf_test(monthly_long(observations(spark, rows)))
    assert collect_rows(result_df, "t_stat", "stationary") == [(None, None)] * 10


def exact_trend(values):
    """Solve the HP filter's normal equations by Gaussian elimination at 60-digit precision."""
    n = len(values)
    with localcontext(prec=60):
        a = defaultdict(
            Decimal, {(t, t): Decimal(not math.isnan(values[t])) for t in range(n)}
        )
        for t in range(n - 2):
            for (i, j), weight in np.ndenumerate(np.outer([1, -2, 1], [1, -2, 1])):
                a[t + i, t + j] += 129600 * int(weight)
        b = [Decimal(x) for x in np.nan_to_num(values)] + [0, 0]
        for t in range(n):
            for row in (t + 1, t + 2):
                multiplier = a[row, t] / a[t, t]
                b[row] -= multiplier * b[t]
                for column in (t + 1, t + 2):
                    a[row, column] -= multiplier * a[t, column]
        for t in reversed(range(n)):
            b[t] = (b[t] - a[t, t + 1] * b[t + 1] - a[t, t + 2] * b[t + 2]) / a[t, t]
    return [float(x) for x in b[:n]]


def test_hp_trend_matches_high_precision_reference(spark, data_dir):
    expected = []
    for panel_id, series_id, months, values in aligned(data_dir):
        observed_indices = np.flatnonzero(~np.isnan(values))
        if len(observed_indices) >= 24:
            span = slice(observed_indices[0], observed_indices[-1] + 1)
            expected += [
                (
                    panel_id,
                    series_id,
                    month_start,
                    None if math.isnan(value) else value,
                    trend,
                )
                for month_start, value, trend in zip(
                    months[span], values[span], exact_trend(values[span])
                )
            ]
    assert_same_rows(collect_rows(series.series_trend(spark, data_dir)), expected)


def test_hp_trend_is_accurate_across_multi_decade_gap(spark):
    values = 1000 + np.random.default_rng(0).standard_normal(900).cumsum()
    values[1:870] = np.nan
    trend_df = hodrick_prescott_filter(
        monthly_long(observations(spark, make_monthly_rows(1, "A", values)))
    )
    expected = [(month(t), value) for t, value in enumerate(exact_trend(values))]
    assert_same_rows(collect_rows(trend_df, "month_start", "trend"), expected)


def test_smoothing_forecast_matches_grid_search_reference(spark, data_dir):
    expected = []
    for panel_id, series_id, months, values in aligned(data_dir):
        observed = values[~np.isnan(values)].tolist()
        if len(observed) < 24:
            continue
        fits = []
        for alpha in (step / 20 for step in range(1, 21)):
            level, sse = observed[0], 0.0
            for value in observed[1:]:
                sse += (value - level) ** 2
                level += alpha * (value - level)
            fits.append((alpha, level, sse))
        min_sse = min(sse for *_, sse in fits)
        alpha, level, sse = next(
            fit for fit in fits if fit[2] <= min_sse + 1e-9 * (1 + min_sse)
        )
        last_date = months[~np.isnan(values)][-1]
        rmse = math.sqrt(sse / (len(observed) - 1))
        expected.append(
            (
                panel_id,
                series_id,
                len(observed),
                alpha,
                month(last_date.month, last_date.year),
                level,
                rmse,
            )
        )
    assert_same_rows(collect_rows(series.smoothing_forecast(spark, data_dir)), expected)


def test_rolling_statistics_are_unaffected_by_outlier_outside_window(spark):
    observations_df = observations(
        spark, make_monthly_rows(1, "A", [1e15] + [0.1] * 30)
    )
    post_outlier_df = compute_rolling_statistics(observations_df).filter(
        "obs_date >= '2001-02-01'"
    )
    assert set(
        collect_rows(post_outlier_df, "n_values", "mean_value", "std_value")
    ) == {(12, 0.1, 0.0)}


def baum_welch(x):
    """Fit a two-state Gaussian HMM using the standard forward-backward recursions in log space."""
    means = x.mean() + x.std(ddof=1) * np.array([-1, 1])
    variance = x.var(ddof=1)
    log_transitions = np.log([[0.9, 0.1], [0.1, 0.9]])
    logsumexp = np.logaddexp.reduce
    for iteration in range(21):
        log_emissions = -((x[:, None] - means) ** 2) / (2 * variance)
        forward = log_emissions + math.log(0.5)
        backward = np.zeros_like(log_emissions)
        for t in range(1, len(x)):
            forward[t] = log_emissions[t] + logsumexp(
                forward[t - 1][:, None] + log_transitions, axis=0
            )
            backward[-t - 1] = logsumexp(
                log_transitions + log_emissions[-t] + backward[-t], axis=1
            )
        posteriors = np.exp(forward + backward - logsumexp(forward[-1]))
        if iteration == 20:
            return posteriors[:, 0], means
        log_counts = logsumexp(
            forward[:-1, :, None]
            + log_transitions
            + (log_emissions + backward)[1:, None],
            axis=0,
        )
        log_transitions = log_counts - logsumexp(log_counts, axis=1, keepdims=True)
        means = x @ posteriors / posteriors.sum(axis=0)
        variance = max((posteriors * (x[:, None] - means) ** 2).sum() / len(x), 1e-6)


def test_regime_switching_matches_baum_welch_reference(spark, data_dir):
    expected = []
    for panel_id, series_id, months, values in aligned(data_dir):
        growth = 100 * differences(np.log(np.where(values > 0, values, np.nan)))
        is_observed = ~np.isnan(growth)
        if (
            series_id == "INDPRO"
            and is_observed.sum() >= 60
            and growth[is_observed].std(ddof=1) > 1e-9
        ):
            probs, means = baum_welch(growth[is_observed])
            expected += [
                (panel_id, month_start, p, *means)
                for month_start, p in zip(months[is_observed], probs)
            ]
    assert expected
    assert_same_rows(
        collect_rows(cycles.regime_switching_model(spark, data_dir)), expected, 1e-8
    )


@pytest.mark.parametrize("crash_month", [0, 40, 79])
def test_regime_switching_handles_single_extreme_outlier(spark, crash_month):
    growth = np.random.default_rng(0).normal(0.2, 0.5, 80)
    growth[crash_month] = -90
    rows = [(1, month(t), float(x)) for t, x in enumerate(growth)]
    result_df = fit_growth_regimes(
        spark.createDataFrame(rows, ["panel_id", "month_start", "change"])
    )
    probs, means = baum_welch(growth)
    assert_same_rows(
        collect_rows(result_df), [(1, month(t), p, *means) for t, p in enumerate(probs)]
    )


def principal_components(data_dir):
    z_scores_by_panel = defaultdict(list)
    for panel_id, _, months, values in aligned(data_dir):
        dy = differences(values)
        if np.count_nonzero(~np.isnan(dy)) >= 24 and np.nanstd(dy, ddof=1) > 1e-9:
            z_scores_by_panel[panel_id, tuple(months)].append(
                (dy - np.nanmean(dy)) / np.nanstd(dy, ddof=1)
            )
    expected = []
    for (panel_id, months), z_scores in z_scores_by_panel.items():
        if len(z_scores) >= 3:
            has_data = ~np.isnan(z_scores).all(axis=0)
            z = np.nan_to_num(z_scores)[:, has_data]
            eigenvalues, eigenvectors = np.linalg.eigh(z @ z.T)
            factor = eigenvectors[:, -1] @ z / math.sqrt(eigenvalues[-1])
            factor *= np.sign(factor[np.abs(factor).argmax()])
            variance_ratio = eigenvalues[-1] / np.square(z).sum()
            dates = np.array(months)[has_data]
            expected += [
                (panel_id, date, value, len(z), variance_ratio)
                for date, value in zip(dates, factor)
            ]
    return expected


def test_common_factor_matches_pca_reference(spark, data_dir):
    factors_df = cycles.panel_common_factor(spark, data_dir)
    assert_same_rows(collect_rows(factors_df), principal_components(data_dir))


def test_common_factor_is_unchanged_when_wide_panels_are_split_into_blocks(
    spark, awkward_dir
):
    factors_df = extract_common_factor(
        monthly_long(read_observations(spark, awkward_dir)), block_series=6
    )
    assert_same_rows(collect_rows(factors_df), principal_components(awkward_dir))

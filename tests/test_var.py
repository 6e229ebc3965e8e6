"""Compare the VAR jobs with a reference OLS implementation that uses explicit design matrices."""

import math
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pytest

from macroloom.models.experiments import load_experiment
from macroloom.models.var import dynamics, reports
from macroloom.models.var.data import (
    Variable,
    VarSettings,
    pack_panel_histories,
    build_var_input,
)
from macroloom.models.var.estimation import fit_pooled
from macroloom.models.var.resampling import bootstrap_bands
from macroloom.plans.modelling import fit_models, run_backtest, run_var_study
from macroloom.queries import var
from macroloom.queries.research_sql import MONTHLY_WIDE
from macroloom.queries.var_sql import VAR_INPUT
from tests.helpers import (
    assert_same_rows,
    month,
    make_monthly_rows,
    observations,
    collect_rows,
    run_sql,
)

VARIABLE_NAMES = [
    "d_dgs10",
    "d_dgs2",
    "d_fedfunds",
    "inflation",
    "d_unrate",
    "indpro_growth",
]
VARIABLE_PAIRS = list(product(range(6), repeat=2))
TWO_VARIABLE_SETTINGS = VarSettings(
    max_lag=2, variables=(Variable("a", "A"), Variable("b", "B"))
)


def build_lag_vector(y, order, t):
    return np.concatenate([[1.0], *(y[t - lag] for lag in range(1, order + 1))])


def build_design_matrix(y, order, start):
    return np.array([build_lag_vector(y, order, t) for t in range(start, len(y))])


def residual_cross_products(x, y):
    residuals = y - x @ np.linalg.lstsq(x, y)[0]
    return residuals.T @ residuals


def expected_fit_status(y):
    if len(y) < 91:
        return "too_short"
    rank = np.linalg.matrix_rank(np.hstack([build_design_matrix(y, 12, 12), y[12:]]))
    return "ok" if rank == 79 else "singular"


def compute_aic_by_order(y):
    t = len(y) - 12
    return [
        math.log(
            np.linalg.det(
                residual_cross_products(build_design_matrix(y, p, 12), y[12:]) / t
            )
        )
        + 12 * (6 * p + 1) / t
        for p in range(13)
    ]


def get_term_and_lag(index):
    return (
        ("const", 0)
        if index == 0
        else (VARIABLE_NAMES[(index - 1) % 6], (index - 1) // 6 + 1)
    )


@dataclass
class ReferenceFit:
    y: np.ndarray

    def __post_init__(self):
        self.order = int(np.argmin(compute_aic_by_order(self.y)))
        self.x, self.responses = (
            build_design_matrix(self.y, self.order, self.order),
            self.y[self.order :],
        )
        self.t, self.m = self.x.shape
        self.b = np.linalg.lstsq(self.x, self.responses)[0]
        self.s = residual_cross_products(self.x, self.responses)
        self.covariance = self.s / (self.t - self.m)
        self.lags = [self.b[1 + 6 * lag : 7 + 6 * lag].T for lag in range(self.order)]

    def forecast(self):
        path = list(self.y)
        for _ in range(5):
            path.append(build_lag_vector(path, self.order, len(path)) @ self.b)
        return np.array(path[-5:])

    def moving_average(self, horizon):
        weights = [np.eye(6)]
        for i in range(horizon):
            terms = (weights[i - lag] @ a for lag, a in enumerate(self.lags[: i + 1]))
            weights.append(sum(terms, np.zeros((6, 6))))
        return weights


@cache
def histories(data_dir):
    sql = f"SELECT panel_id, list([{', '.join(VARIABLE_NAMES)}] ORDER BY month_start) FROM ({VAR_INPUT})"
    return {
        panel: np.array(y)
        for panel, y in run_sql(data_dir, sql + " GROUP BY 1").fetchall()
    }


@cache
def fits(data_dir):
    panel_fits = [
        (panel, ReferenceFit(y))
        for panel, y in histories(data_dir).items()
        if expected_fit_status(y) == "ok"
    ]
    assert panel_fits
    return panel_fits


def assert_result_close(result, expected):
    assert expected
    assert_same_rows(collect_rows(result), expected, tolerance=1e-7)


def test_order_selection(spark, data_dir):
    expected = [
        (panel, order, aic, order == fit.order)
        for panel, fit in fits(data_dir)
        for order, aic in enumerate(compute_aic_by_order(fit.y))
    ]
    assert_result_close(var.var_select_order(spark, data_dir), expected)


def test_coefficients(spark, data_dir):
    expected = []
    for panel, fit in fits(data_dir):
        xtx_inverse = np.linalg.pinv(fit.x) @ np.linalg.pinv(fit.x).T
        for (i, j), estimate in np.ndenumerate(fit.b):
            std_error = math.sqrt(xtx_inverse[i, i] * fit.covariance[j, j])
            p_value = 1 - math.erf(abs(estimate / std_error) / math.sqrt(2))
            expected.append(
                (
                    panel,
                    VARIABLE_NAMES[j],
                    *get_term_and_lag(i),
                    estimate,
                    std_error,
                    estimate / std_error,
                    p_value,
                )
            )
    assert_result_close(var.var_coefficients(spark, data_dir), expected)


def test_fit_stats_cover_every_panel(spark, data_dir):
    expected, fits_by_panel = [], dict(fits(data_dir))
    for (panel,) in run_sql(
        data_dir, "SELECT DISTINCT panel_id FROM observations"
    ).fetchall():
        y = histories(data_dir).get(panel, [])
        stats = [None] * 9
        if panel in fits_by_panel:
            fit = fits_by_panel[panel]
            t, m, det = fit.t, fit.m, np.linalg.det(fit.s / fit.t)
            penalties = [2, math.log(t), 2 * math.log(math.log(t))]
            stats = [
                fit.order,
                t,
                *(math.log(det) + 6 * m * penalty / t for penalty in penalties),
                ((t + m) / (t - m)) ** 6 * det,
                -t / 2 * (6 * math.log(2 * math.pi) + math.log(det) + 6),
                det,
                np.linalg.det(fit.covariance),
            ]
        expected.append((panel, expected_fit_status(y), len(y), *stats))
    assert_same_rows(
        collect_rows(var.var_fit_stats(spark, data_dir)), expected, 1e-7, small=0
    )
    assert {row[1] for row in expected} == {"ok", "too_short", "singular"}


def test_residual_correlation(spark, data_dir):
    expected = []
    for panel, fit in fits(data_dir):
        correlation = np.corrcoef((fit.responses - fit.x @ fit.b).T)
        expected += [
            (
                panel,
                VARIABLE_NAMES[a],
                VARIABLE_NAMES[b],
                fit.covariance[a, b],
                correlation[a, b],
            )
            for a, b in VARIABLE_PAIRS
        ]
    assert_result_close(var.var_residual_correlation(spark, data_dir), expected)


def test_forecast(spark, data_dir):
    expected = [
        (panel, step, *row)
        for panel, fit in fits(data_dir)
        for step, row in enumerate(fit.forecast(), start=1)
    ]
    assert_result_close(var.var_forecast(spark, data_dir), expected)


def test_forecast_intervals(spark, data_dir):
    expected = []
    for panel, fit in fits(data_dir):
        for (h, j), point in np.ndenumerate(fit.forecast()):
            std_error = math.sqrt(
                sum(f @ fit.covariance @ f.T for f in fit.moving_average(h))[j, j]
            )
            bounds = (point - 1.959964 * std_error, point + 1.959964 * std_error)
            expected.append(
                (panel, h + 1, VARIABLE_NAMES[j], point, std_error, *bounds)
            )
    assert_result_close(var.var_forecast_intervals(spark, data_dir), expected)


def test_forecast_levels(spark, data_dir):
    sql = f"""
        SELECT DISTINCT ON (panel_id) panel_id, month_start,
               [dgs10, dgs2, fedfunds, cpiaucsl, unrate, indpro]
        FROM ({MONTHLY_WIDE}) JOIN ({VAR_INPUT}) USING (panel_id, month_start)
        ORDER BY month_start DESC"""
    origins = {panel: rest for panel, *rest in run_sql(data_dir, sql).fetchall()}
    expected = []
    for panel, fit in fits(data_dir):
        origin, levels = origins[panel]
        for step, change in enumerate(fit.forecast(), start=1):
            levels = np.where(
                [0, 0, 0, 1, 0, 1], levels * np.exp(change / 100), levels + change
            )
            expected.append(
                (panel, step, month(origin.month - 1 + step, origin.year), *levels)
            )
    assert_result_close(var.var_forecast_levels(spark, data_dir), expected)


def test_impulse_responses(spark, data_dir):
    expected = []
    for panel, fit in fits(data_dir):
        sum_squares = np.zeros((6, 6))
        for horizon, weights in enumerate(fit.moving_average(24)):
            irf = weights @ np.linalg.cholesky(fit.covariance)
            sum_squares += irf**2
            expected += [
                (
                    panel,
                    VARIABLE_NAMES[s],
                    VARIABLE_NAMES[r],
                    horizon,
                    irf[r, s],
                    sum_squares[r, s] / sum_squares[r].sum(),
                )
                for r, s in VARIABLE_PAIRS
            ]
    assert_result_close(var.var_impulse_responses(spark, data_dir), expected)


def test_stability(spark, data_dir):
    expected = []
    for panel, fit in fits(data_dir):
        max_modulus = 0.0
        if fit.order:
            companion = np.vstack([np.hstack(fit.lags), np.eye(6 * fit.order)[:-6]])
            max_modulus = float(max(abs(np.linalg.eigvals(companion))))
        expected.append((panel, fit.order, max_modulus, max_modulus < 1))
    assert_result_close(var.var_stability(spark, data_dir), expected)


def test_granger_causality_matches_restricted_model_refit(spark, data_dir):
    expected = []
    for (panel, fit), (cause, effect) in product(fits(data_dir), VARIABLE_PAIRS):
        if fit.order and cause != effect:
            restricted_x = np.delete(fit.x, range(1 + cause, fit.m, 6), axis=1)
            rss_increase = (
                residual_cross_products(restricted_x, fit.responses) - fit.s
            )[effect, effect]
            wald = rss_increase / fit.covariance[effect, effect]
            p_value = reports.chi_square_sf(wald, fit.order)
            expected.append(
                (
                    panel,
                    VARIABLE_NAMES[cause],
                    VARIABLE_NAMES[effect],
                    fit.order,
                    wald,
                    p_value,
                )
            )
    assert_result_close(var.var_granger_causality(spark, data_dir), expected)


def test_residual_whiteness(spark, data_dir):
    expected = []
    for panel, fit in fits(data_dir):
        residuals = fit.responses - fit.x @ fit.b
        autocov = [
            residuals[lag:].T @ residuals[: fit.t - lag] / fit.t for lag in range(17)
        ]
        cov_inverse = np.linalg.inv(autocov[0])
        q = fit.t**2 * sum(
            np.trace(autocov[i].T @ cov_inverse @ autocov[i] @ cov_inverse)
            / (fit.t - i)
            for i in range(1, 17)
        )
        dof = 36 * (16 - fit.order)
        expected.append((panel, fit.order, q, dof, reports.chi_square_sf(q, dof)))
    assert_result_close(var.var_residual_whiteness(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_square_sf_at_tabulated_critical_values(degrees, critical):
    assert reports.chi_square_sf(critical, degrees) == pytest.approx(0.05, abs=1e-7)
    assert reports.chi_square_sf(0, degrees) == 1
    assert reports.chi_square_sf(1e6, degrees) == 0


def test_pooled_fit(spark, data_dir):
    usable_histories = [y for y in histories(data_dir).values() if len(y) > 12]
    x = np.vstack([build_design_matrix(y, 12, 12) for y in usable_histories])
    estimates = np.linalg.lstsq(x, np.vstack([y[12:] for y in usable_histories]))[0]
    expected = [
        (VARIABLE_NAMES[j], *get_term_and_lag(i), b, len(x))
        for (i, j), b in np.ndenumerate(estimates)
    ]
    assert_result_close(var.var_pooled_fit(spark, data_dir), expected)


def test_backtest_matches_refitting_at_every_origin(spark, data_dir):
    expected = []
    for panel, y in histories(data_dir).items():
        if len(y) > 120 and expected_fit_status(y[:120]) == "ok":
            p = int(np.argmin(compute_aic_by_order(y[:120])))
            x, origins = build_design_matrix(y, p, p), range(120, len(y))
            errors = [
                y[t] - x[t - p] @ np.linalg.lstsq(x[: t - p], y[p:t])[0]
                for t in origins
            ]
            baseline_errors = [y[t] - y[:t].mean(axis=0) for t in origins]
            rmse, baseline_rmse = np.sqrt(
                np.square([errors, baseline_errors]).mean(axis=1)
            )
            scores = zip(
                VARIABLE_NAMES, rmse, np.abs(errors).mean(axis=0), baseline_rmse
            )
            expected += [
                (panel, name, p, len(origins), *metrics) for name, *metrics in scores
            ]
    assert_result_close(var.var_backtest(spark, data_dir), expected)


def make_panel_from_changes(panel, changes):
    levels = np.vstack([np.zeros(2), np.cumsum(changes, axis=0)])
    return make_monthly_rows(panel, "A", levels[:, 0]) + make_monthly_rows(
        panel, "B", levels[:, 1]
    )


def simulate_var(seed, n_rows, coefficients):
    changes = np.random.default_rng(seed).standard_normal((n_rows, 2))
    for t in range(1, n_rows):
        changes[t] += coefficients @ changes[t - 1]
    return changes


def test_var_study_matches_worked_example(spark, folder):
    a = [1, 3, 2, -1, -2, 1, 4, 1, -3, -1, 3, 3, -1, -3, 1, 4]
    b = [0, 1, 4, 3, 0, -2, 1, 4, 2, -2, -1, 3, 4, 0, -3, 0]
    rows = make_panel_from_changes(1, np.array([a, b]).T) + make_panel_from_changes(
        2, np.ones((3, 2))
    )
    study = run_var_study(observations(spark, rows), TWO_VARIABLE_SETTINGS, folder)

    assert_same_rows(
        collect_rows(
            study.fit_stats,
            "status",
            "lag_order",
            "aic",
            "bic",
            "hqic",
            "log_likelihood",
        ),
        [
            ("ok", 1, -2.933691, -2.650471, -2.936708, -14.565475),
            ("too_short", *[None] * 5),
        ],
        tolerance=1e-6,
    )
    assert_same_rows(
        collect_rows(
            study.coefficients.filter("term = 'const'"),
            "equation",
            "coefficient",
            "std_error",
        ),
        [("a", 1.519862, 0.183761), ("b", 0.180845, 0.090185)],
        tolerance=1e-6,
    )
    assert collect_rows(study.residual_correlation, "correlation")[0] == pytest.approx(
        [0.304264], 1e-5
    )
    assert collect_rows(study.forecast)[-1] == pytest.approx((1, 5, 4.469529, 1.303339))


def test_order_zero_forecasts_the_mean(spark):
    # Space the shocks three months apart so that lags 1 and 2 have no predictive power.
    noise = simulate_var(1, 200, np.zeros((2, 2))) * (np.arange(200) % 3 == 0)[:, None]
    models_df = fit_models(
        observations(spark, make_panel_from_changes(1, noise)), TWO_VARIABLE_SETTINGS
    )
    assert collect_rows(dynamics.check_stability(models_df, TWO_VARIABLE_SETTINGS)) == [
        (1, 0, 0.0, True)
    ]
    forecast_df = dynamics.forecast(models_df, TWO_VARIABLE_SETTINGS)
    assert_same_rows(
        collect_rows(forecast_df, "a", "b"), [tuple(noise.mean(axis=0))] * 5
    )
    assert reports.granger_causality(models_df, TWO_VARIABLE_SETTINGS).isEmpty()
    post_impact_df = bootstrap_bands(models_df, TWO_VARIABLE_SETTINGS).filter(
        "horizon > 0"
    )
    assert set(
        collect_rows(post_impact_df, "impulse_response", "lower_bound", "upper_bound")
    ) == {(0, 0, 0)}


def test_linear_trend_is_singular_despite_rounding_error(spark):
    changes = simulate_var(2, 60, np.zeros((2, 2)))
    changes[:, 1] = 0.1
    observations_df = observations(spark, make_panel_from_changes(1, changes))
    assert collect_rows(
        fit_models(observations_df, TWO_VARIABLE_SETTINGS), "status"
    ) == [("singular",)]
    panels_df = pack_panel_histories(
        build_var_input(observations_df, TWO_VARIABLE_SETTINGS), TWO_VARIABLE_SETTINGS
    )
    assert fit_pooled(panels_df, TWO_VARIABLE_SETTINGS).isEmpty()


def test_reports_handle_nearly_singular_and_explosive_panels(spark):
    nearly_collinear = simulate_var(4, 80, np.zeros((2, 2))) @ [[1, 1], [0, 3e-9]]
    rows = make_panel_from_changes(1, nearly_collinear) + make_panel_from_changes(
        2, simulate_var(5, 80, np.eye(2) * 1.3)
    )
    rows += [
        row
        for n in range(3, 60)
        for row in make_panel_from_changes(n, simulate_var(n, 9, np.eye(2)))
    ]
    models_df = fit_models(observations(spark, rows), TWO_VARIABLE_SETTINGS)
    assert collect_rows(models_df, "status") == [("ok",)] * 59
    for report in (
        dynamics.forecast_intervals,
        reports.granger_causality,
        bootstrap_bands,
    ):
        assert not any(
            None in row
            for row in collect_rows(report(models_df, TWO_VARIABLE_SETTINGS))
        )


@pytest.mark.parametrize("noise", [1e-6, 1e-7, 1e-8])
def test_backtest_of_nearly_collinear_series_matches_least_squares(
    spark, folder, noise
):
    changes = simulate_var(6, 100, np.zeros((2, 2))) @ [[1, 1], [0, noise]]
    for t in range(1, len(changes)):
        changes[t] += 0.8 * changes[t - 1]
    observations_df = observations(spark, make_panel_from_changes(1, changes))
    (_, p, rmse_a), (_, _, rmse_b) = collect_rows(
        run_backtest(observations_df, TWO_VARIABLE_SETTINGS, folder, 40),
        "variable_name",
        "lag_order",
        "rmse",
    )
    y = np.diff(np.cumsum(changes, axis=0), axis=0, prepend=0)
    x = build_design_matrix(y, p, p)
    errors = [
        y[t] - x[t - p] @ np.linalg.lstsq(x[: t - p], y[p:t])[0] for t in range(40, 100)
    ]
    assert p > 0
    assert [rmse_a, rmse_b] == pytest.approx(
        np.sqrt(np.square(errors).mean(axis=0)), rel=1e-6
    )


def test_bootstrap_bands_cover_true_responses_and_are_deterministic(spark):
    coefficients = np.array([[0.5, 0.2], [-0.3, 0.4]])
    rows = [
        row
        for n in range(60)
        for row in make_panel_from_changes(n, simulate_var(n, 250, coefficients))
    ]
    models_df = fit_models(observations(spark, rows), TWO_VARIABLE_SETTINGS)
    columns = ["shock", "response", "horizon", "lower_bound", "upper_bound"]
    bands = collect_rows(
        bootstrap_bands(models_df, TWO_VARIABLE_SETTINGS, horizon=3), *columns
    )

    covered = [
        lower
        <= np.linalg.matrix_power(coefficients, horizon)[
            "ab".index(response), "ab".index(shock)
        ]
        <= upper
        for shock, response, horizon, lower, upper in bands
        if horizon
    ]
    assert 0.84 < np.mean(covered) < 0.95
    repartitioned_bands_df = bootstrap_bands(
        models_df.repartition(3), TWO_VARIABLE_SETTINGS, horizon=3
    )
    assert collect_rows(repartitioned_bands_df, *columns) == bands


def test_bootstrap_bands_contain_point_estimates(spark, data_dir):
    bands = var.var_bootstrap_bands(spark, data_dir).toArrow()
    columns = ["panel_id", "shock", "response", "horizon", "impulse_response"]
    responses_df = var.var_impulse_responses(spark, data_dir)
    assert_same_rows(
        collect_rows(bands, *columns), collect_rows(responses_df, *columns)
    )
    lower, point, upper = np.array(
        collect_rows(bands, "lower_bound", "impulse_response", "upper_bound")
    ).T
    assert np.all(lower <= upper)
    assert np.mean((lower <= point) & (point <= upper)) > 0.99


def test_backtest_records_the_experiment(spark, folder):
    observations_df = observations(
        spark, make_panel_from_changes(1, simulate_var(3, 80, np.eye(2) * 0.8))
    )
    errors_df = run_backtest(
        observations_df, TWO_VARIABLE_SETTINGS, folder, first_origin=40
    )
    record = load_experiment(folder)
    assert collect_rows(errors_df, "variable_name", "n_forecasts") == [
        ("a", 40),
        ("b", 40),
    ]
    assert (record["first_month"], record["last_month"]) == ("2000-02-01", "2006-09-01")
    assert (record["inputs"], record["settings"]["max_lag"]) == (["A", "B"], 2)
    assert record["metrics"]["mean_rmse_over_baseline"] < 0.9

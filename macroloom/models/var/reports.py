"""Summary tables for fitted VAR models. Unfitted panels appear only in `fit_stats`."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from macroloom.functions.sql import named_columns
from macroloom.models.var.algebra import build_design_matrices
from macroloom.models.var.data import VarSettings
from macroloom.operators.packed import map_rows


def select_fitted_models(models: DataFrame, *columns: str) -> DataFrame:
    """Filter to successfully fitted panels and select ``panel_id`` and the given columns."""
    return models.filter("status = 'ok'").select("panel_id", *columns)


def get_lag_order_scores(models: DataFrame) -> DataFrame:
    """Return the AIC of every candidate lag order, flagging the selected one."""
    return (
        select_fitted_models(models, "lag_order", "order_aic")
        .selectExpr(
            "panel_id", "lag_order AS best", "posexplode(order_aic) AS (lag_order, aic)"
        )
        .selectExpr("panel_id", "lag_order", "aic", "lag_order = best AS selected")
    )


def fit_stats(
    models: DataFrame, observations: DataFrame, settings: VarSettings
) -> DataFrame:
    """Return the fit status, log-likelihood and information criteria of every observed panel."""
    k = settings.width
    t = "double(n_fitted)"
    m = f"({k} * lag_order + 1)"
    panels_df = observations.select("panel_id").distinct()
    return panels_df.join(models, "panel_id", "left").select(
        "panel_id",
        *named_columns(
            status="coalesce(status, 'too_short')", n_complete="coalesce(n_complete, 0)"
        ),
        "lag_order",
        "n_fitted",
        *named_columns(
            aic=f"log_det + 2 * {k} * {m} / {t}",
            bic=f"log_det + {k} * {m} * ln({t}) / {t}",
            hqic=f"log_det + 2 * {k} * {m} * ln(ln({t})) / {t}",
            fpe=f"pow(({t} + {m}) / ({t} - {m}), {k}) * exp(log_det)",
            log_likelihood=f"-{t} / 2 * ({k} * ln(2 * pi()) + log_det + {k})",
            det_sigma_mle="exp(log_det)",
            det_sigma=f"exp(log_det) * pow({t} / ({t} - {m}), {k})",
        ),
    )


def get_coefficient_labels(index_col: str, settings: VarSettings) -> list[Column]:
    """Map a flattened coefficient index to ``equation``, ``term`` and ``lag_no`` columns."""
    k = settings.width
    regressor_index = f"({index_col} DIV {k})"
    return named_columns(
        equation=settings.name_at(f"{index_col} % {k}"),
        term=f"IF({regressor_index} = 0, 'const', {settings.name_at(f'({regressor_index} - 1) % {k}')})",
        lag_no=f"int(({regressor_index} + {k} - 1) DIV {k})",
    )


def coefficients(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Return each coefficient with its standard error, t statistic and two-sided normal p-value."""
    input_cols = ["coefficients", "inverse_gram", "covariance"]
    output_cols = ["coefficient", "std_error", "t_stat", "p_value"]
    stats_df = map_rows(
        select_fitted_models(models, *input_cols),
        partial(_compute_coefficient_stats, width=settings.width),
        input_cols,
        ", ".join(f"{name} array<double>" for name in output_cols),
    )
    return stats_df.selectExpr(
        "panel_id",
        f"posexplode(arrays_zip({', '.join(output_cols)})) AS (cell, estimate)",
    ).select("panel_id", *get_coefficient_labels("cell", settings), "estimate.*")


def residual_correlation(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Return the residual covariance and correlation for every ordered pair of equations."""
    k = settings.width
    index_a = f"int(cell DIV {k})"
    index_b = f"(cell % {k})"
    return (
        select_fitted_models(models, "covariance")
        .selectExpr(
            "panel_id",
            "covariance AS matrix",
            "posexplode(covariance) AS (cell, entry)",
        )
        .select(
            "panel_id",
            *named_columns(
                variable_a=settings.name_at(index_a),
                variable_b=settings.name_at(index_b),
                covariance="entry",
                correlation=f"entry / sqrt(matrix[{index_a} * {k + 1}] * matrix[{index_b} * {k + 1}])",
            ),
        )
    )


def granger_causality(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Run a Wald test of Granger non-causality for every ordered pair of distinct variables."""
    k = settings.width
    input_cols = ["coefficients", "inverse_gram", "covariance"]
    wald_df = map_rows(
        select_fitted_models(models, "lag_order", *input_cols).filter("lag_order > 0"),
        partial(_compute_wald_tests, width=k),
        input_cols,
        "wald_stat array<double>, p_value array<double>",
    )
    pair_cols = named_columns(
        cause=settings.name_at(f"cell DIV {k}"), effect=settings.name_at(f"cell % {k}")
    )
    return (
        wald_df.selectExpr(
            "*", "posexplode(arrays_zip(wald_stat, p_value)) AS (cell, test)"
        )
        .select("panel_id", *pair_cols, "lag_order", "test.*")
        .filter("cause != effect")
    )


def check_residual_whiteness(
    models: DataFrame, settings: VarSettings, n_lags: int = 16
) -> DataFrame:
    """Run the adjusted portmanteau test. A small p-value indicates residual autocorrelation."""
    if not settings.max_lag < n_lags < settings.min_rows - settings.max_lag:
        raise ValueError(
            "the test needs more lags than the model has, and fewer than its rows"
        )
    input_cols = ["history", "coefficients"]
    return map_rows(
        select_fitted_models(models, "lag_order", *input_cols),
        partial(_compute_portmanteau_test, width=settings.width, n_lags=n_lags),
        input_cols,
        "q_stat double, degrees_of_freedom int, p_value double",
    )


def chi_square_sf(statistic: float, dof: int) -> float:
    """Compute the chi-square survival function, in closed form for integer degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2)
    terms = (
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, sum(terms, math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))


def _compute_coefficient_stats(
    estimates: np.ndarray, inverse_gram: np.ndarray, covariance: np.ndarray, width: int
) -> dict[str, np.ndarray]:
    n_regressors = len(estimates) // width
    std_errors = np.sqrt(
        np.outer(inverse_gram[:: n_regressors + 1], covariance[:: width + 1])
    ).ravel()
    t_stats = estimates / std_errors
    return {
        "coefficient": estimates,
        "std_error": std_errors,
        "t_stat": t_stats,
        "p_value": np.array([math.erfc(x) for x in np.abs(t_stats) / math.sqrt(2)]),
    }


def _compute_wald_tests(
    estimates: np.ndarray, inverse_gram: np.ndarray, covariance: np.ndarray, width: int
) -> dict[str, np.ndarray]:
    estimates = estimates.reshape(-1, width)
    inverse_gram = inverse_gram.reshape(len(estimates), -1)
    statistics = []
    for cause in range(width):
        lags = slice(1 + cause, None, width)
        # Increase in each equation's residual sum of squares if these lags were dropped.
        rss_increase = (
            estimates[lags] * np.linalg.solve(inverse_gram[lags, lags], estimates[lags])
        ).sum(0)
        statistics.extend(np.maximum(rss_increase, 0) / covariance[:: width + 1])
    order = (len(estimates) - 1) // width
    return {
        "wald_stat": np.array(statistics),
        "p_value": np.array(
            [chi_square_sf(statistic, order) for statistic in statistics]
        ),
    }


def _compute_portmanteau_test(
    history: np.ndarray, estimates: np.ndarray, width: int, n_lags: int
) -> dict[str, float]:
    estimates = estimates.reshape(-1, width)
    order = (len(estimates) - 1) // width
    regressors, responses = build_design_matrices(history.reshape(-1, width), order)
    whitened = np.linalg.qr(responses - regressors @ estimates).Q
    n_rows = len(whitened)
    statistic = n_rows**2 * sum(
        np.square(whitened[lag:].T @ whitened[:-lag]).sum() / (n_rows - lag)
        for lag in range(1, n_lags + 1)
    )
    dof = width * width * (n_lags - order)
    return {
        "q_stat": statistic,
        "degrees_of_freedom": dof,
        "p_value": chi_square_sf(statistic, dof),
    }

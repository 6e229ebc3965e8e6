"""Forecasts, impulse responses and stability checks for fitted VAR models."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from macroloom.functions.sql import named_columns, evaluate_once
from macroloom.models.var.algebra import compute_orthogonal_responses
from macroloom.models.var.data import VarSettings
from macroloom.models.var.reports import select_fitted_models
from macroloom.operators.packed import map_rows

# The 97.5% quantile of the standard normal distribution.
_NORMAL_QUANTILE = 1.959964

IMPULSE_RESPONSE_MONTHS = 24


def forecast(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Return recursive point forecasts in transformed units, one row per panel and step."""
    k = settings.width
    forecast_exprs = {
        name: f"point[(step - 1) * {k} + {i}]" for i, name in enumerate(settings.names)
    }
    return (
        _with_point_forecasts(models, settings)
        .selectExpr("*", f"explode(sequence(1, {settings.horizon})) AS step")
        .select("panel_id", "step", *named_columns(**forecast_exprs))
    )


def forecast_intervals(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Return forecasts with standard errors and 95% intervals, ignoring parameter uncertainty."""
    k = settings.width
    forecasts_df = _with_point_forecasts(models, settings, "impact")
    std_error_fn = partial(
        _compute_forecast_std_errors, width=k, horizon=settings.horizon
    )
    return (
        map_rows(
            forecasts_df,
            std_error_fn,
            ["coefficients", "impact"],
            "error array<double>",
        )
        .selectExpr("*", "posexplode(point) AS (cell, forecast)")
        .selectExpr(
            "panel_id",
            f"int(cell DIV {k} + 1) AS step",
            f"{settings.name_at(f'cell % {k}')} AS variable_name",
            "forecast",
            "error[cell] AS std_error",
            f"forecast - {_NORMAL_QUANTILE} * std_error AS lower_bound",
            f"forecast + {_NORMAL_QUANTILE} * std_error AS upper_bound",
        )
    )


def forecast_levels(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Return monthly forecasts in levels, accumulated from each panel's last complete month."""
    level_exprs = []
    for i, variable in enumerate(settings.variables):
        step_change = f"point[h * {settings.width} + {i}]"
        total_change = (
            f"reduce(sequence(0, step - 1), 0D, (total, h) -> total + {step_change})"
        )
        adjustment = (
            f"* exp({total_change} / 100)" if variable.logged else f"+ {total_change}"
        )
        level_exprs.append(f"last_levels[{i}] {adjustment} AS {variable.level}")
    return (
        _with_point_forecasts(models, settings, "last_month", "last_levels")
        .selectExpr("*", f"explode(sequence(1, {settings.horizon})) AS step")
        .selectExpr(
            "panel_id",
            "step",
            "add_months(last_month, step) AS month_start",
            *level_exprs,
        )
    )


def compute_impulse_responses(
    models: DataFrame, settings: VarSettings, horizon: int = IMPULSE_RESPONSE_MONTHS
) -> DataFrame:
    """Compute orthogonalized impulse responses and the forecast error variance decomposition.

    Shocks are identified recursively (Cholesky), in the order of the variables.
    """
    input_cols = ["coefficients", "impact"]
    irf_df = map_rows(
        select_fitted_models(models, *input_cols),
        partial(_compute_irf_and_fevd, width=settings.width, horizon=horizon),
        input_cols,
        "impulse_response array<double>, variance_share array<double>",
    )
    return irf_df.selectExpr(
        "panel_id",
        "posexplode(arrays_zip(impulse_response, variance_share)) AS (cell, effect)",
    ).select("panel_id", *get_response_labels("cell", settings), "effect.*")


def get_response_labels(index_col: str, settings: VarSettings) -> list[Column]:
    """Map a flattened impulse response index to ``shock``, ``response`` and ``horizon`` columns."""
    k = settings.width
    return named_columns(
        shock=settings.name_at(f"{index_col} % {k}"),
        response=settings.name_at(f"({index_col} DIV {k}) % {k}"),
        horizon=f"int({index_col} DIV {k * k})",
    )


def check_stability(models: DataFrame, settings: VarSettings) -> DataFrame:
    """Return the spectral radius of each model's companion matrix. Below 1, the model is stable."""
    modulus_df = map_rows(
        select_fitted_models(models, "lag_order", "coefficients"),
        partial(_compute_max_root_modulus, width=settings.width),
        ["coefficients"],
        "max_modulus double",
    )
    return modulus_df.selectExpr("*", "max_modulus < 1 AS is_stable")


def _with_point_forecasts(
    models: DataFrame, settings: VarSettings, *extra_cols: str
) -> DataFrame:
    """Add ``point``, the forecasts in row-major order. The recursion is short, so it runs in SQL."""
    k = settings.width
    lagged_value = f"path[size(path) - int(term DIV {k} + 1) * {k} + term % {k}]"
    prediction = f"""reduce(
        slice(sequence(0, lag_order * {k}), 1, lag_order * {k}), coefficients[equation],
        (total, term) -> total + coefficients[(term + 1) * {k} + equation] * {lagged_value})"""
    forecast_expr = f"""reduce(
        sequence(1, {settings.horizon}), slice(history, -(lag_order + 1) * {k}, size(history)),
        (path, step) -> concat(path, transform(sequence(0, {k - 1}), equation -> {prediction})),
        path -> slice(path, -{settings.horizon * k}, {settings.horizon * k}))"""
    fitted_df = select_fitted_models(
        models, *extra_cols, "history", "lag_order", "coefficients"
    )
    return fitted_df.selectExpr(
        "* EXCEPT (history)", evaluate_once(forecast_expr, "point")
    )


def _compute_forecast_std_errors(
    coefficients: np.ndarray, impact: np.ndarray, width: int, horizon: int
) -> dict[str, np.ndarray]:
    responses = compute_orthogonal_responses(
        coefficients.reshape(-1, width), impact.reshape(width, width), horizon - 1
    )
    return {"error": np.sqrt(np.square(responses).sum(axis=2).cumsum(axis=0)).ravel()}


def _compute_irf_and_fevd(
    coefficients: np.ndarray, impact: np.ndarray, width: int, horizon: int
) -> dict[str, np.ndarray]:
    responses = compute_orthogonal_responses(
        coefficients.reshape(-1, width), impact.reshape(width, width), horizon
    )
    variance = np.square(responses).cumsum(axis=0)
    shares = variance / variance.sum(axis=2, keepdims=True)
    return {"impulse_response": responses.ravel(), "variance_share": shares.ravel()}


def _compute_max_root_modulus(coefficients: np.ndarray, width: int) -> dict[str, float]:
    lag_coefficients = coefficients.reshape(-1, width)[1:].T
    if not lag_coefficients.size:
        return {"max_modulus": 0.0}
    companion = np.eye(lag_coefficients.shape[1], k=-width)
    companion[:width] = lag_coefficients
    return {"max_modulus": np.abs(np.linalg.eigvals(companion)).max()}

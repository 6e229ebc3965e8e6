"""Out-of-sample backtesting and residual bootstrapping for VAR models."""

from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.sql import named_columns
from macroloom.models.var.algebra import (
    compute_aic_by_order,
    build_design_matrices,
    simulate_var,
    compute_orthogonal_responses,
    compute_impact_matrix,
    solve_from_qr,
)
from macroloom.models.var.data import VarSettings
from macroloom.models.var.dynamics import IMPULSE_RESPONSE_MONTHS, get_response_labels
from macroloom.models.var.reports import select_fitted_models
from macroloom.operators.packed import map_rows

FIRST_FORECAST_ORIGIN = 120


def backtest(
    histories: DataFrame,
    settings: VarSettings,
    first_origin: int = FIRST_FORECAST_ORIGIN,
) -> DataFrame:
    """Compute one-step-ahead forecast errors on an expanding window, per panel and variable.

    The baseline is the running mean. The lag order is selected on the first ``first_origin`` rows,
    and panels that are singular there are skipped. Coefficients are re-estimated at every origin.
    """
    if first_origin < settings.min_rows:
        raise ValueError(f"choosing an order takes at least {settings.min_rows} rows")
    metrics_df = map_rows(
        histories.filter(f"n_complete > {first_origin}"),
        partial(_compute_one_step_errors, settings=settings, first_origin=first_origin),
        ["history"],
        "lag_order int, rmse array<double>, mae array<double>, baseline_rmse array<double>",
    )
    return metrics_df.selectExpr(
        "*", "posexplode(arrays_zip(rmse, mae, baseline_rmse)) AS (cell, errors)"
    ).select(
        "panel_id",
        *named_columns(variable_name=settings.name_at("cell")),
        "lag_order",
        *named_columns(n_forecasts=f"n_complete - {first_origin}"),
        "errors.*",
        "first_month",
        "last_month",
    )


def bootstrap_bands(
    models: DataFrame,
    settings: VarSettings,
    horizon: int = IMPULSE_RESPONSE_MONTHS,
    replications: int = 200,
    coverage: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Compute pointwise percentile bands for the impulse responses using a residual bootstrap.

    Each replication samples whole residual rows with replacement, simulates a history from the
    panel's first rows, refits at the same lag order and computes the impulse responses. Sampling
    depends only on the seed and the panel, so partitioning and task retries don't change the bands.
    """
    if replications < 2 or not 0 < coverage < 1:
        raise ValueError(
            "bands need two replications or more and a coverage between 0 and 1"
        )
    input_cols = ["history", "lag_order", "coefficients", "impact"]
    bootstrap_fn = partial(
        _bootstrap_impulse_responses,
        width=settings.width,
        horizon=horizon,
        replications=replications,
        coverage=coverage,
    )
    output_cols = ["impulse_response", "lower_bound", "upper_bound", "std_error"]
    bands_df = map_rows(
        select_fitted_models(models, *input_cols).selectExpr(
            "*", f"xxhash64(panel_id, {seed}) >>> 1 AS seed"
        ),
        bootstrap_fn,
        [*input_cols, "seed"],
        ", ".join(f"{name} array<double>" for name in output_cols),
    )
    return bands_df.selectExpr(
        "panel_id", f"posexplode(arrays_zip({', '.join(output_cols)})) AS (cell, band)"
    ).select(
        "panel_id",
        *get_response_labels("cell", settings),
        "band.*",
        *named_columns(coverage=f"{coverage}D", n_replications=str(replications)),
    )


def _compute_one_step_errors(
    history: np.ndarray, settings: VarSettings, first_origin: int
) -> dict[str, Any]:
    history = history.reshape(-1, settings.width)
    aic_scores = compute_aic_by_order(history[:first_origin], settings.max_lag)
    if aic_scores is None:
        return {}
    order = int(aic_scores.argmin())
    # Centring leaves forecast errors unchanged and avoids collinearity of the lags and intercept.
    history = history - history[:first_origin].mean(axis=0)
    x, y = build_design_matrices(history, order)

    # Update the QR incrementally: R summarizes all earlier rows, so each origin appends just one.
    augmented = np.hstack([x, y])
    n_train = first_origin - order
    r_factors = accumulate(
        augmented[n_train:-1],
        lambda r_factor, row: np.linalg.qr(np.vstack([r_factor, row]), mode="r"),
        initial=np.linalg.qr(augmented[:n_train], mode="r"),
    )
    estimates = solve_from_qr(np.array(list(r_factors)), x.shape[1])
    actual = history[first_origin:]
    errors = actual - np.einsum("tm,tmk->tk", x[first_origin - order :], estimates)

    origins = np.arange(first_origin, len(history))
    running_mean = history.cumsum(axis=0)[origins - 1] / origins[:, None]
    return {
        "lag_order": order,
        "rmse": np.sqrt(np.square(errors).mean(axis=0)),
        "mae": np.abs(errors).mean(axis=0),
        "baseline_rmse": np.sqrt(np.square(actual - running_mean).mean(axis=0)),
    }


def _bootstrap_impulse_responses(
    history: np.ndarray,
    order: int,
    coefficients: np.ndarray,
    impact: np.ndarray,
    seed: int,
    *,
    width: int,
    horizon: int,
    replications: int,
    coverage: float,
) -> dict[str, np.ndarray]:
    history = history.reshape(-1, width)
    coefficients = coefficients.reshape(-1, width)
    regressors, responses = build_design_matrices(history, order)
    residuals = responses - regressors @ coefficients
    n_rows, n_regressors = regressors.shape
    # Apply a degrees-of-freedom correction, since fitted residuals understate the error variance.
    residuals *= np.sqrt(n_rows / (n_rows - n_regressors))

    sample_indices = np.random.default_rng(seed).integers(
        n_rows, size=(replications, n_rows)
    )
    simulated = simulate_var(coefficients, history[:order], residuals[sample_indices])
    r_factors = np.linalg.qr(
        np.concatenate(build_design_matrices(simulated, order), axis=-1), mode="r"
    )
    # Drop replications that overflow or are rank-deficient (too few distinct rows sampled).
    pivots = np.einsum("rii->ri", r_factors)[:, :n_regressors]
    r_factors = r_factors[np.isfinite(r_factors).all(axis=(1, 2)) & pivots.all(axis=1)]
    point_irf = compute_orthogonal_responses(
        coefficients, impact.reshape(width, width), horizon
    ).ravel()
    if len(r_factors) < 2:
        return {"impulse_response": point_irf}

    impacts = compute_impact_matrix(
        r_factors[:, n_regressors:, n_regressors:], n_rows - n_regressors
    )
    bootstrap_irfs = compute_orthogonal_responses(
        solve_from_qr(r_factors, n_regressors), impacts, horizon
    )
    samples = np.sort(bootstrap_irfs.reshape(len(r_factors), -1).T)
    lower, upper = np.quantile(
        samples, [(1 - coverage) / 2, (1 + coverage) / 2], axis=1
    )
    return {
        "impulse_response": point_irf,
        "lower_bound": lower,
        "upper_bound": upper,
        "std_error": samples.std(axis=1, ddof=1),
    }

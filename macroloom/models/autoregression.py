"""Model selection among baseline and autoregressive forecasts of each series' monthly changes."""

from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.dates import month_start
from macroloom.functions.sql import comma_join, literal
from macroloom.models.var.algebra import (
    build_design_matrices,
    has_full_rank,
    solve_from_qr,
)
from macroloom.operators.diagnostics import pack_monthly_changes
from macroloom.operators.packed import map_rows
from macroloom.schemas import SERIES_KEY

#: Number of regressors per model: the intercept first, then the lags in order.
MODEL_PARAM_COUNTS = {"no_change": 0, "drift": 1, "ar1": 2, "ar3": 4, "ar12": 13}
MIN_EXAMPLES = 100

_MAX_LAG = max(MODEL_PARAM_COUNTS.values()) - 1
# Prefer the simpler model unless another improves validation RMSE by more than this.
_TIE_TOLERANCE = 1e-9
_MODEL_NAMES = f"array({comma_join(map(literal, MODEL_PARAM_COUNTS))})"


def compare_models(monthly_df: DataFrame) -> DataFrame:
    """Return all models' errors and the selected model for each series with enough examples.

    An example is a month whose change and all twelve lags are present. The last 20% of examples form
    the test set and the preceding 20% the validation set. A model whose training design matrix is
    rank-deficient has null errors.
    """
    series_df = pack_monthly_changes(monthly_df)
    return map_rows(
        series_df.filter(f"size(array_compact(changes)) >= {MIN_EXAMPLES + _MAX_LAG}"),
        _evaluate_models,
        ["first_month", "changes"],
        """n_examples bigint, first_example int, validation_rmse array<double>,
           test_rmse array<double>, selected int, coefficients array<double>,
           test_months array<int>, actual array<double>, predicted array<double>""",
    ).filter("n_examples IS NOT NULL")


def model_scores(comparison_df: DataFrame) -> DataFrame:
    """Return validation and test RMSE, with one row per series and fitted model."""
    return (
        comparison_df.selectExpr("*", "posexplode(test_rmse) AS (model, error)")
        .filter("error IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            f"{_MODEL_NAMES}[model] AS model_name",
            "n_examples",
            "validation_rmse[model] AS validation_rmse",
            "error AS test_rmse",
            "model = selected AS selected",
        )
    )


def selected_models(comparison_df: DataFrame) -> DataFrame:
    """Return each series' selected model, refitted on its training and validation months."""
    return comparison_df.selectExpr(
        *SERIES_KEY,
        f"{_MODEL_NAMES}[selected] AS model_name",
        "coefficients",
        f"{month_start('first_example')} AS first_month",
        f"{month_start('test_months[0]')} AS first_test_month",
        f"{month_start('array_max(test_months)')} AS last_month",
    )


def held_out_predictions(comparison_df: DataFrame) -> DataFrame:
    """Return actual values and the selected model's predictions for each series' test months."""
    return comparison_df.selectExpr(
        "*", "posexplode(test_months) AS (cell, month)"
    ).selectExpr(
        *SERIES_KEY,
        f"{month_start('month')} AS month_start",
        "actual[cell] AS actual",
        "predicted[cell] AS predicted",
    )


def _evaluate_models(first_month: int, changes: np.ndarray) -> dict[str, Any]:
    examples = np.hstack(build_design_matrices(changes[:, None], _MAX_LAG))
    complete_indices = np.flatnonzero(np.isfinite(examples).all(axis=1))
    if len(complete_indices) < MIN_EXAMPLES:
        return {}
    examples, holdout_size = examples[complete_indices], len(complete_indices) // 5
    validation = examples[-2 * holdout_size : -holdout_size]
    test = examples[-holdout_size:]
    # The models are nested, so each can be fitted from the leading columns of one QR factorization.
    r_train, r_refit = (
        np.linalg.qr(examples[:-n], mode="r") for n in (2 * holdout_size, holdout_size)
    )
    errors = np.full((len(MODEL_PARAM_COUNTS), 2), np.nan)
    for model_index, n_params in enumerate(MODEL_PARAM_COUNTS.values()):
        if n_params == 0 or has_full_rank(r_train[:n_params, :n_params]):
            errors[model_index, 0] = _rmse(validation, _fit(r_train, n_params))
            errors[model_index, 1] = _rmse(test, _fit(r_refit, n_params))
    selected_index = int(
        np.argmax(errors[:, 0] <= np.nanmin(errors[:, 0]) + _TIE_TOLERANCE)
    )
    coefficients = _fit(r_refit, list(MODEL_PARAM_COUNTS.values())[selected_index])
    months = (first_month + _MAX_LAG + complete_indices).astype(np.int32)
    return {
        "n_examples": len(examples),
        "first_example": months[0],
        "validation_rmse": errors[:, 0],
        "test_rmse": errors[:, 1],
        "selected": selected_index,
        "coefficients": coefficients,
        "test_months": months[-holdout_size:],
        "actual": test[:, -1],
        "predicted": test[:, : len(coefficients)] @ coefficients,
    }


def _fit(r_factor: np.ndarray, n_params: int) -> np.ndarray:
    return solve_from_qr(r_factor, n_params)[:, -1]


def _rmse(examples: np.ndarray, coefficients: np.ndarray) -> float:
    return np.sqrt(
        np.square(
            examples[:, -1] - examples[:, : len(coefficients)] @ coefficients
        ).mean()
    )

"""Lag order selection and coefficient estimation for VAR models."""

from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.functions.sql import named_columns
from macroloom.models.var.algebra import (
    compute_aic_by_order,
    build_design_matrices,
    log_det,
    compute_impact_matrix,
    solve_normal_equations,
)
from macroloom.models.var.data import VarSettings
from macroloom.models.var.reports import get_coefficient_labels
from macroloom.operators.packed import Ragged, map_rows, collect_sorted_arrays

# Matrices are flattened in row-major order. inverse_gram is the inverse of X'X. covariance is the
# residual covariance with divisor T - m, and impact is its Cholesky factor. log_det uses divisor T.
_MODEL_SCHEMA = """status string, order_aic array<double>, lag_order int, n_fitted bigint,
    coefficients array<double>, inverse_gram array<double>, covariance array<double>,
    impact array<double>, log_det double"""

# A Gram matrix scaled to unit diagonal is treated as singular if an eigenvalue is below this.
_GRAM_TOLERANCE = 1e-13


def fit_panels(histories: DataFrame, settings: VarSettings) -> DataFrame:
    """Fit a VAR model to each panel's history. ``status`` is 'ok', 'too_short' or 'singular'.

    The lag order with the lowest AIC is refitted on all rows available at that order. A panel that
    cannot be fitted has null model columns and doesn't affect the others.
    """
    fit_fn = partial(_fit_panel, settings=settings)
    return map_rows(histories, fit_fn, ["history"], _MODEL_SCHEMA, keep_inputs=True)


def fit_pooled(histories: DataFrame, settings: VarSettings) -> DataFrame:
    """Fit one model at the maximum lag order across all panels. Return no rows if it is singular.

    Each task pre-aggregates the cross-products of its panels, and Spark sums them element-wise.
    Only the resulting fixed-size system is solved.
    """
    cross_products_df = (
        histories.filter(f"n_complete > {settings.max_lag}")
        .select("history")
        .mapInArrow(
            partial(_compute_cross_products, settings=settings),
            "cell bigint, product double",
        )
        .groupBy("cell")
        .agg(*named_columns(product="sum(product)"))
    )
    model_df = map_rows(
        collect_sorted_arrays(
            cross_products_df, [], cells="cell", products="product"
        ).filter("size(cells) > 0"),
        partial(_solve_pooled, settings=settings),
        ["products"],
        "coefficients array<double>, n_rows bigint",
    )
    return model_df.selectExpr(
        "n_rows", "posexplode(coefficients) AS (cell, coefficient)"
    ).select(*get_coefficient_labels("cell", settings), "coefficient", "n_rows")


def _fit_panel(history: np.ndarray, settings: VarSettings) -> dict[str, Any]:
    history = history.reshape(-1, settings.width)
    if len(history) < settings.min_rows:
        return {"status": "too_short"}
    aic_scores = compute_aic_by_order(history, settings.max_lag)
    if aic_scores is None:
        return {"status": "singular"}

    order = int(aic_scores.argmin())
    regressors, responses = build_design_matrices(history, order)
    n_rows, m = regressors.shape
    r_factor = np.linalg.qr(np.hstack([regressors, responses]), mode="r")
    r_inverse = np.linalg.inv(r_factor[:m, :m])
    impact = compute_impact_matrix(r_factor[m:, m:], n_rows - m)
    return {
        "status": "ok",
        "order_aic": aic_scores,
        "lag_order": order,
        "n_fitted": n_rows,
        "coefficients": (r_inverse @ r_factor[:m, m:]).ravel(),
        "inverse_gram": (r_inverse @ r_inverse.T).ravel(),
        "covariance": (impact @ impact.T).ravel(),
        "impact": impact.ravel(),
        "log_det": log_det(r_factor[m:, m:], n_rows),
    }


def _compute_cross_products(
    batches: Iterator[pa.RecordBatch], settings: VarSettings
) -> Iterator[pa.RecordBatch]:
    """Sum X'[X Y] over all panels in a partition."""
    n_regressors = settings.width * settings.max_lag + 1
    total = np.zeros((n_regressors, n_regressors + settings.width))
    for batch in batches:
        for history in Ragged.from_arrow(batch["history"]):
            regressors, responses = build_design_matrices(
                history.reshape(-1, settings.width), settings.max_lag
            )
            total += regressors.T @ np.hstack([regressors, responses])
    if total.any():
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})


def _solve_pooled(products: np.ndarray, settings: VarSettings) -> dict[str, Any]:
    n_regressors = settings.width * settings.max_lag + 1
    gram, moments = np.hsplit(products.reshape(n_regressors, -1), [n_regressors])
    scale = np.sqrt(gram.diagonal())
    if not np.all(np.isfinite(scale) & (scale > 0)):
        return {}
    if np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] < _GRAM_TOLERANCE:
        return {}
    estimates = solve_normal_equations(gram, moments)
    return {"coefficients": estimates.ravel(), "n_rows": int(gram[0, 0])}

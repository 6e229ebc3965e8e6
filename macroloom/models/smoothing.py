"""Trend estimates and baseline forecasts for every series.

Both are recurrences over time, so each kernel loops over months and is vectorized across hundreds
of series.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.dates import month_index, month_start
from macroloom.operators.packed import Ragged, map_chunks, collect_sorted_arrays
from macroloom.schemas import SERIES_KEY

MIN_VALUES = 24

# The standard Hodrick-Prescott penalty for monthly data (Ravn and Uhlig, 2002).
HP_MONTHLY_LAMBDA = 129_600.0

_ALPHAS = np.arange(1, 21) / 20
_TIE_TOLERANCE = 1e-9


def hodrick_prescott_filter(
    monthly: DataFrame, penalty: float = HP_MONTHLY_LAMBDA
) -> DataFrame:
    """Compute each series' ``trend`` from its first to its last value, interpolating over gaps."""
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    trends = map_chunks(
        _pack_non_null_values(monthly).selectExpr("*", "month[0] AS first_month"),
        partial(_compute_hp_trends, penalty=penalty),
        ["month", "value"],
        "obs_value array<double>, trend array<double>",
    )
    return trends.selectExpr(
        *SERIES_KEY,
        "first_month",
        "posexplode(arrays_zip(obs_value, trend)) AS (place, point)",
    ).selectExpr(
        *SERIES_KEY, f"{month_start('first_month + place')} AS month_start", "point.*"
    )


def exponential_smoothing(monthly: DataFrame) -> DataFrame:
    """Forecast each series one month ahead, using the ``alpha`` with the lowest in-sample error."""
    series = _pack_non_null_values(monthly).selectExpr(
        *SERIES_KEY,
        "bigint(size(value)) AS n_values",
        f"{month_start('element_at(month, -1) + 1')} AS forecast_month",
        "value",
    )
    smoothed = map_chunks(
        series,
        _fit_exponential_smoothing,
        ["value"],
        "alpha double, forecast double, rmse double",
    )
    return smoothed.select(
        *SERIES_KEY, "n_values", "alpha", "forecast_month", "forecast", "rmse"
    )


def _pack_non_null_values(monthly: DataFrame) -> DataFrame:
    non_null_df = monthly.filter("obs_value IS NOT NULL")
    series = collect_sorted_arrays(
        non_null_df, SERIES_KEY, month=month_index("month_start"), value="obs_value"
    )
    return series.filter(f"size(value) >= {MIN_VALUES}")


def _compute_hp_trends(
    month: Ragged, value: Ragged, penalty: float
) -> dict[str, Ragged]:
    series_idx = month.cells()[1]
    month_offset = month.values - month.values[month.offsets[:-1]][series_idx]
    spans = month_offset[month.offsets[1:] - 1] + 1
    values = np.full((spans.max(), len(spans)), np.nan)
    values[month_offset, series_idx] = value.values

    # The filter leaves a linear trend unchanged. Subtracting one first avoids rounding errors
    # proportional to the series' level.
    time = np.arange(len(values))[:, None]
    first = values[0]
    last = value.values[value.offsets[1:] - 1]
    linear_trend = first + (last - first) * time / (spans - 1)

    weight = (~np.isnan(values) | (time >= spans)).astype(float)
    penalty_weight = penalty * (time < spans - 2)
    solve = _build_banded_solver(weight, penalty_weight)
    detrended = np.nan_to_num(values - linear_trend)
    trend = solve(detrended)
    # Long gaps make the system ill-conditioned. One iterative refinement step restores accuracy.
    weighted_curvature = np.pad(
        penalty_weight[:-2] * np.diff(trend, 2, axis=0), ((2, 2), (0, 0))
    )
    trend += solve(detrended - weight * trend - np.diff(weighted_curvature, 2, axis=0))

    output_layout = Ragged(np.empty(0), np.concatenate([[0], spans.cumsum()]))
    return {
        "obs_value": output_layout.unpadded(values),
        "trend": output_layout.unpadded(linear_trend + trend),
    }


def _build_banded_solver(weight: np.ndarray, penalty_weight: np.ndarray):
    """Factor W + D'SD as LDL' for each column and return a solver for it.

    W and S are diagonal, holding ``weight`` and ``penalty_weight``. D takes second differences.
    """
    n_months = len(weight)
    s = np.pad(penalty_weight, ((2, 0), (0, 0)))
    diagonal = weight + s[2:] + 4 * s[1:-1] + s[:-2]
    off_diagonal = -2 * (s[2:] + s[1:-1])

    # Two rows of zero padding cover the indices before the first month and after the last.
    pivot, subdiag1, subdiag2 = np.zeros((3, n_months + 2, weight.shape[1]))
    for t in range(n_months):
        scaled_subdiag = subdiag1[t - 1] * pivot[t - 1]
        pivot[t] = (
            diagonal[t]
            - subdiag1[t - 1] * scaled_subdiag
            - subdiag2[t - 2] ** 2 * pivot[t - 2]
        )
        subdiag1[t] = (off_diagonal[t] - subdiag2[t - 1] * scaled_subdiag) / pivot[t]
        subdiag2[t] = penalty_weight[t] / pivot[t]

    def solve(rhs: np.ndarray) -> np.ndarray:
        x = np.pad(rhs, ((0, 2), (0, 0)))
        for t in range(n_months):
            x[t] -= subdiag1[t - 1] * x[t - 1] + subdiag2[t - 2] * x[t - 2]
        for t in reversed(range(n_months)):
            x[t] = x[t] / pivot[t] - subdiag1[t] * x[t + 1] - subdiag2[t] * x[t + 2]
        return x[:n_months]

    return solve


def _fit_exponential_smoothing(value: Ragged) -> dict[str, np.ndarray]:
    # Sort by descending length so that the series still active at each step form a prefix.
    sort_order = np.argsort(-value.sizes)
    values = value.padded()[:, sort_order]
    sizes = value.sizes[sort_order]
    level = np.repeat(values[0][:, None], len(_ALPHAS), axis=1)
    sse = np.zeros_like(level)
    for t in range(1, len(values)):
        n_active = np.count_nonzero(sizes > t)
        error = values[t, :n_active, None] - level[:n_active]
        sse[:n_active] += error * error
        level[:n_active] += _ALPHAS * error

    min_sse = sse.min(axis=1, keepdims=True)
    best_alpha_idx = (sse <= min_sse + _TIE_TOLERANCE * (1 + min_sse)).argmax(axis=1)
    inverse_order = np.argsort(sort_order)
    best_alpha_idx = best_alpha_idx[inverse_order]
    return {
        "alpha": _ALPHAS[best_alpha_idx],
        "forecast": level[inverse_order, best_alpha_idx],
        "rmse": np.sqrt(sse[inverse_order, best_alpha_idx] / (value.sizes - 1)),
    }

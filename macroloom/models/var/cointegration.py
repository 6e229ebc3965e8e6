"""Estimate the cointegration rank of each panel's levels with the Johansen trace test."""

from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.sql import comma_join
from macroloom.models.var.algebra import has_full_rank
from macroloom.models.var.data import VarSettings
from macroloom.operators.alignment import PANEL_WINDOW
from macroloom.operators.packed import (
    map_rows,
    collect_sorted_arrays,
    repartition_for_compute,
)

# 5% critical values of the trace statistic with an unrestricted constant, for 1 to 6 common trends.
_TRACE_CRITICAL_VALUES = (3.84, 15.49, 29.80, 47.85, 69.82, 95.75)


def estimate_cointegration_rank(
    inputs: DataFrame, settings: VarSettings, min_months: int = 60
) -> DataFrame:
    """Run the trace test, returning one row per panel and hypothesized rank.

    The model has a constant and one lagged difference. ``selected_rank`` is the lowest rank that is
    not rejected. Only months that directly follow another complete month are used. Panels with
    fewer than ``min_months`` such months, or with collinear columns, are skipped.
    """
    if settings.width > len(_TRACE_CRITICAL_VALUES):
        raise ValueError(
            f"the test has limits for up to {len(_TRACE_CRITICAL_VALUES)} variables"
        )
    levels = comma_join(
        f"100 * ln(levels[{i}])" if variable.logged else f"levels[{i}]"
        for i, variable in enumerate(settings.variables)
    )
    changes = comma_join(settings.names)
    design_df = inputs.selectExpr(
        "panel_id",
        "month_start",
        f"lag(month_start) {PANEL_WINDOW} = add_months(month_start, -1) AS follows",
        f"concat(lag(array(1D, {changes}, {levels})) {PANEL_WINDOW}, array({changes})) AS row",
    ).filter("follows")
    panels = (
        collect_sorted_arrays(
            design_df, ["panel_id"], months="month_start", matrix="row"
        )
        .selectExpr(
            "panel_id", "bigint(size(matrix)) AS n_obs", "flatten(matrix) AS rows"
        )
        .filter(f"n_obs >= {min_months}")
    )
    results_df = map_rows(
        repartition_for_compute(panels, "panel_id"),
        partial(_johansen_trace_test, width=settings.width),
        ["rows"],
        "eigenvalues array<double>, traces array<double>, selected_rank int",
    )
    return results_df.selectExpr(
        "*", "posexplode(traces) AS (rank_no, trace_stat)"
    ).selectExpr(
        "panel_id",
        "rank_no",
        "n_obs",
        "eigenvalues[rank_no] AS eigenvalue",
        "trace_stat",
        "selected_rank",
    )


def _johansen_trace_test(rows: np.ndarray, width: int) -> dict[str, Any]:
    """Test one panel. Each row holds the constant, lagged changes, lagged levels and current changes."""
    rows = rows.reshape(-1, 1 + 3 * width)
    r_factor = np.linalg.qr(rows, mode="r")
    if not has_full_rank(r_factor):
        return {}
    # The block of R after the short-run regressors is an orthogonal transform of both residual sets.
    residuals = np.hsplit(r_factor[1 + width :, 1 + width :], 2)
    q_levels, q_changes = (np.linalg.qr(block).Q for block in residuals)
    eigenvalues = np.square(np.linalg.svd(q_levels.T @ q_changes, compute_uv=False))
    traces = -len(rows) * np.cumsum(np.log1p(-eigenvalues)[::-1])[::-1]
    not_rejected = np.append(traces < _TRACE_CRITICAL_VALUES[width - 1 :: -1], True)
    return {
        "eigenvalues": eigenvalues,
        "traces": traces,
        "selected_rank": int(not_rejected.argmax()),
    }

"""Hampel filter for detecting local outliers, such as spurious zeros and flipped signs."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE, finite_or_null
from macroloom.operators.packed import Ragged, map_chunks, collect_sorted_arrays
from macroloom.schemas import SERIES_KEY

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE = 1.4826


def detect_series_outliers(
    observations: DataFrame, reach: int = 12, limit: float = 5
) -> DataFrame:
    """Return the finite values more than ``limit`` scaled MADs from their rolling median.

    The window is centred and row-based, with ``reach`` values on each side regardless of date gaps.
    A value is skipped if its window has at most ``reach`` values or a near-zero MAD, as with binary
    flags and pegged rates.
    """
    series = collect_sorted_arrays(
        observations.filter(f"{finite_or_null('obs_value')} IS NOT NULL"),
        SERIES_KEY,
        dates="obs_date",
        ids="obs_id",
        levels="obs_value",
    ).filter(f"size(levels) > {reach}")
    output_schema = "places array<int>, medians array<double>, mads array<double>"
    kernel = partial(_find_mad_outliers, reach=reach, limit=limit)
    return (
        map_chunks(series, kernel, ["levels"], output_schema, keep_inputs=True)
        .selectExpr("*", "posexplode(places) AS (cell, place)")
        .selectExpr(
            "ids[place] AS obs_id",
            *SERIES_KEY,
            "dates[place] AS obs_date",
            "levels[place] AS obs_value",
            "medians[cell] AS local_median",
            "mads[cell] AS local_mad",
            f"(obs_value - local_median) / ({_MAD_SCALE}D * local_mad) AS score",
        )
    )


def _find_mad_outliers(levels: Ragged, reach: int, limit: float) -> dict[str, Ragged]:
    positions, row_idx = levels.cells()
    # Pad between series with NaN, which sorts last and so is excluded from the medians.
    window_starts = np.arange(len(row_idx)) + reach * row_idx
    padded = np.full(window_starts[-1] + 2 * reach + 1, np.nan)
    padded[window_starts + reach] = levels.values
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1)[
        window_starts
    ]
    n_neighbours = np.minimum(positions, reach) + np.minimum(
        levels.sizes[row_idx] - 1 - positions, reach
    )
    median_idx = np.column_stack([n_neighbours // 2, (n_neighbours + 1) // 2])

    def compute_window_medians(values: np.ndarray) -> np.ndarray:
        return (np.take_along_axis(np.sort(values), median_idx, axis=1) / 2).sum(axis=1)

    medians = compute_window_medians(windows)
    mads = compute_window_medians(np.abs(windows - medians[:, None]))
    scores = (levels.values - medians) / (
        _MAD_SCALE * np.where(mads > ZERO_VARIANCE_TOLERANCE, mads, np.nan)
    )
    outlier_idx = np.flatnonzero(np.abs(scores) > limit)
    output_arrays = {"places": positions, "medians": medians, "mads": mads}
    offsets = np.searchsorted(outlier_idx, levels.offsets)
    return {
        name: Ragged(values[outlier_idx], offsets)
        for name, values in output_arrays.items()
    }

"""Trailing window statistics at each series' native frequency.

A sliding SQL frame re-aggregates the whole window for every row, about 260 values for a daily
series. Here each window is built from at most nine precomputed blocks of 1, 2, 4, ... rows. Blocks
are only merged, never subtracted, so an outlier causes no rounding error once it leaves the window.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.numeric import finite_or_null
from macroloom.operators.packed import Ragged, map_chunks, collect_sorted_arrays
from macroloom.schemas import SERIES_KEY

_STATISTICS = ("mean_value", "std_value", "min_value", "max_value")


def compute_rolling_statistics(
    observations: DataFrame, window_days: int = 365
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max over each row's trailing ``window_days``."""
    if window_days < 1:
        raise ValueError("a window is at least one day long")
    series = collect_sorted_arrays(
        observations, SERIES_KEY, obs_date="obs_date", value=finite_or_null("obs_value")
    )
    output_types = {"n_values": "array<bigint>"} | dict.fromkeys(
        _STATISTICS, "array<double>"
    )
    window_stats = map_chunks(
        series.selectExpr("*", "obs_date AS day"),
        partial(_compute_trailing_window_stats, window_days=window_days),
        ["day", "value"],
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
    )
    return window_stats.selectExpr(
        *SERIES_KEY, f"inline(arrays_zip(obs_date, {', '.join(output_types)}))"
    )


def _compute_trailing_window_stats(
    day: Ragged, value: Ragged, window_days: int
) -> dict[str, Ragged]:
    # Use one sorted timeline for the whole chunk, offsetting each series so no window spans two.
    timeline = day.values.astype(np.int64) + (day.cells()[1] << 33)
    end_idx = np.arange(len(timeline))
    window_sizes = end_idx + 1 - np.searchsorted(timeline, timeline - window_days + 1)

    x = value.values
    block_stats = np.array([~np.isnan(x), np.nan_to_num(x), np.zeros_like(x), x, x])
    window_stats = np.zeros_like(block_stats)
    window_stats[3:] = np.nan
    for bit in range(int(window_sizes.max()).bit_length()):
        block_size = 1 << bit
        idx = np.flatnonzero(window_sizes & block_size)
        window_stats[:, idx] = _merge_partial_stats(
            window_stats[:, idx], block_stats[:, end_idx[idx]]
        )
        end_idx[idx] -= block_size
        block_stats[:, block_size:] = _merge_partial_stats(
            block_stats[:, block_size:], block_stats[:, :-block_size]
        )

    count, mean, m2, minimum, maximum = window_stats
    return {
        "n_values": value.like(count.astype(np.int64)),
        "mean_value": value.like(np.where(count > 0, mean, np.nan)),
        "std_value": value.like(np.sqrt(m2 / np.where(count > 1, count - 1, np.nan))),
        "min_value": value.like(minimum),
        "max_value": value.like(maximum),
    }


def _merge_partial_stats(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge partial count, mean, sum of squared deviations, min and max (Chan et al., 1979)."""
    count = a[0] + b[0]
    delta = b[1] - a[1]
    weighted_delta = delta * (b[0] / np.maximum(count, 1))
    m2 = a[2] + b[2] + delta * (weighted_delta * a[0])
    return count, a[1] + weighted_delta, m2, np.fmin(a[3], b[3]), np.fmax(a[4], b[4])

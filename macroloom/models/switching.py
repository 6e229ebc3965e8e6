"""Detect low-growth and high-growth regimes with a two-state hidden Markov model per panel."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE
from macroloom.operators.packed import (
    Ragged,
    map_chunks,
    collect_sorted_arrays,
    repartition_for_compute,
)

_INITIAL_STAY_PROBABILITY = 0.9
_MIN_VARIANCE = 1e-6
# Lower bound on probabilities and relative densities, so an outlier can't zero out both states.
_PROBABILITY_FLOOR = 1e-300


def fit_growth_regimes(
    growth: DataFrame, min_months: int = 60, n_updates: int = 20
) -> DataFrame:
    """Estimate each month's smoothed probability of the low-growth state, and both state means.

    ``growth`` has ``panel_id``, ``month_start`` and ``change``. The states share one variance.
    Their means are initialized one standard deviation below and above the sample mean, and the
    model is then fitted with Baum-Welch updates.
    """
    non_constant_df = growth.selectExpr(
        "*", "stddev(change) OVER (PARTITION BY panel_id) AS deviation"
    ).filter(f"deviation > {ZERO_VARIANCE_TOLERANCE}")
    panels = collect_sorted_arrays(
        non_constant_df, ["panel_id"], month_start="month_start", change="change"
    )
    fitted = map_chunks(
        repartition_for_compute(
            panels.filter(f"size(change) >= {min_months}"), "panel_id"
        ),
        partial(_baum_welch, n_updates=n_updates),
        ["change"],
        "low_probability array<double>, low_mean double, high_mean double",
    )
    return fitted.selectExpr(
        "panel_id",
        "inline(arrays_zip(month_start, low_probability))",
        "low_mean",
        "high_mean",
    )


def _baum_welch(change: Ragged, n_updates: int) -> dict[str, Ragged | np.ndarray]:
    """Fit all panels in a chunk at once. Axes are time, state (twice for transitions) and panel."""
    padded = change.padded()
    is_observed = ~np.isnan(padded)[:, None]
    values = np.nan_to_num(padded)[:, None]
    variance = np.nanvar(padded, axis=0, ddof=1)
    means = np.nanmean(padded, axis=0) + np.outer([-1, 1], np.sqrt(variance))
    transition = np.where(
        np.eye(2, dtype=bool), _INITIAL_STAY_PROBABILITY, 1 - _INITIAL_STAY_PROBABILITY
    )[:, :, None]

    for iteration in range(n_updates + 1):
        log_density = -np.square(values - means) / (2 * variance) * is_observed
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        posteriors, transition_counts = _forward_backward(
            np.maximum(density, _PROBABILITY_FLOOR), transition, is_observed
        )
        if iteration < n_updates:
            means = (posteriors * values).sum(axis=0) / np.maximum(
                posteriors.sum(axis=0), _PROBABILITY_FLOOR
            )
            weighted_sse = (posteriors * np.square(values - means)).sum(axis=(0, 1))
            variance = np.maximum(weighted_sse / change.sizes, _MIN_VARIANCE)
            transition_counts = np.maximum(transition_counts, _PROBABILITY_FLOOR)
            transition = transition_counts / transition_counts.sum(
                axis=1, keepdims=True
            )
    return {
        "low_probability": change.unpadded(np.minimum(posteriors[:, 0], 1)),
        "low_mean": means[0],
        "high_mean": means[1],
    }


def _forward_backward(
    density: np.ndarray, transition: np.ndarray, is_observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed state probabilities and the expected transition counts."""
    predicted, filtered = np.empty((2, *density.shape))
    prior = 0.5
    for t in range(len(density)):
        predicted[t] = prior
        joint = prior * density[t]
        low, high = filtered[t] = joint / (joint[0] + joint[1])
        prior = low * transition[0] + high * transition[1]

    # The backward pass computes the ratio of each state's smoothed to predicted probability.
    posterior_ratio = filtered / predicted
    for t in reversed(range(len(density) - 1)):
        low, high = posterior_ratio[t + 1]
        posterior_ratio[t] *= transition[:, 0] * low + transition[:, 1] * high
    posterior_ratio *= is_observed
    transition_counts = transition * np.einsum(
        "tip,tjp->ijp", filtered[:-1], posterior_ratio[1:]
    )
    return posterior_ratio * predicted, transition_counts

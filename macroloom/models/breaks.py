"""Structural break detection in feature means by optimal partitioning (Jackson et al., 2005)."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE, finite_or_null
from macroloom.operators.packed import (
    map_rows,
    collect_sorted_arrays,
    repartition_for_compute,
)
from macroloom.schemas import MONTH_KEY, NUMERIC_FEATURES


def detect_structural_breaks(
    features_df: DataFrame, min_values: int = 60, min_length: int = 24
) -> DataFrame:
    """Split each panel's features into the constant-mean segments with the lowest total cost.

    The cost is the sum of squared residuals divided by the feature's variance, plus a penalty of
    2 ln(n) per segment. Months with null values are skipped. Features that are constant or have
    fewer than ``min_values`` observations produce no rows.
    """
    key_cols = ["panel_id", "feature"]
    values_df = features_df.unpivot(MONTH_KEY, NUMERIC_FEATURES, "feature", "value")
    values_df = repartition_for_compute(
        values_df.filter(f"{finite_or_null('value')} IS NOT NULL"), *key_cols
    )
    series_df = collect_sorted_arrays(
        values_df, key_cols, months="month_start", levels="value"
    )
    return (
        map_rows(
            series_df.filter(f"size(levels) >= {max(min_values, min_length)}"),
            partial(_find_optimal_segmentation, min_length=min_length),
            ["levels"],
            "bounds array<int>, means array<double>",
        )
        .selectExpr("*", "posexplode(means) AS (segment, mean_value)")
        .selectExpr(
            *key_cols,
            "segment + 1 AS segment_no",
            "months[bounds[segment]] AS start_month",
            "months[bounds[segment + 1] - 1] AS end_month",
            "bigint(bounds[segment + 1] - bounds[segment]) AS n_values",
            "mean_value",
        )
    )


def _find_optimal_segmentation(
    levels: np.ndarray, min_length: int
) -> dict[str, np.ndarray]:
    n, stddev = len(levels), levels.std(ddof=1)
    if not stddev > ZERO_VARIANCE_TOLERANCE:
        return {}
    # The total sum of squares is the same for all segmentations, so only the explained part matters.
    prefix_sums = np.append(0, np.cumsum((levels - levels.mean()) / stddev))
    best_cost = np.append(0, np.full(n, np.inf))
    last_start = np.zeros(n + 1, int)
    # End positions less than min_length apart cannot depend on each other, so process them in batches.
    for first_end in range(min_length, n + 1, min_length):
        ends = np.arange(first_end, min(first_end + min_length, n + 1))
        lengths = ends[:, None] - np.arange(first_end)
        candidate_costs = (
            best_cost[:first_end]
            - np.square(prefix_sums[ends, None] - prefix_sums[:first_end]) / lengths
        )
        candidate_costs[lengths < min_length] = np.inf
        best_cost[ends], last_start[ends] = candidate_costs.min(axis=1) + 2 * math.log(
            n
        ), candidate_costs.argmin(axis=1)
    bounds = [n]
    while bounds[0]:
        bounds.insert(0, last_start[bounds[0]])
    means = np.add.reduceat(levels, bounds[:-1]) / np.diff(bounds)
    return {"bounds": np.array(bounds, np.int32), "means": means}

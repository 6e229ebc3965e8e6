"""Time series diagnostics for modelling: unit roots, autocorrelation and leading indicators.

Each statistic aggregates over the months of a series, so it reuses the partitioning by series
from the monthly alignment step.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.dates import month_index
from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE
from macroloom.functions.sql import comma_join, named_columns, evaluate_once
from macroloom.operators.alignment import SERIES_WINDOW, monthly_long
from macroloom.operators.ordering import top_n_per_group
from macroloom.operators.packed import Ragged, map_chunks, collect_sorted_arrays
from macroloom.operators.series import OUTPUT_SERIES, compute_output_growth
from macroloom.schemas import SERIES_KEY

# The 5% critical value of the Dickey-Fuller test with a constant.
ADF_CRITICAL_VALUE = -2.86

# A column is collinear with the preceding ones if its residual variance is at most this fraction
# of its total variance, or is within the floating-point rounding error of the series' level.
_COLLINEARITY_TOLERANCE = 1e-13
_LEVEL_ROUNDING_TOLERANCE = 1e-14

# Absolute correlations that match to this many decimal places are treated as ties.
_STRENGTH_DECIMALS = 9


def run_adf_test(monthly: DataFrame, min_months: int = 30) -> DataFrame:
    """Run the augmented Dickey-Fuller test (constant, one lag) on levels and first differences.

    Regresses the change ``d`` on the lagged level ``y`` and the lagged change ``e``. With the
    constant and ``e`` partialled out, the t-statistic of ``y`` is derived from six covariances.
    """
    lagged = monthly.selectExpr(
        *SERIES_KEY,
        "obs_value AS x0",
        *(f"lag(obs_value, {lag}) {SERIES_WINDOW} AS x{lag}" for lag in (1, 2, 3)),
    )
    regression_inputs = lagged.selectExpr(
        *SERIES_KEY,
        "abs(x1) AS level",
        """stack(2, 'level', x0 - x1, x1, x1 - x2,
                    'difference', (x0 - x1) - (x1 - x2), x1 - x2, (x1 - x2) - (x2 - x3))
           AS (form, d, y, e)""",
    ).filter("d IS NOT NULL AND e IS NOT NULL")

    def noise_floor_sql(column: str) -> str:
        return f"{_COLLINEARITY_TOLERANCE} * var_pop({column}) + pow({_LEVEL_ROUNDING_TOLERANCE} * avg(level), 2)"

    moments = regression_inputs.groupBy(*SERIES_KEY, "form").agg(
        *named_columns(
            n_obs="count(*)",
            **{a + a: f"var_pop({a})" for a in "dye"},
            **{a + b: f"covar_pop({a}, {b})" for a, b in ("dy", "de", "ye")},
            **{f"noise_{a}": noise_floor_sql(a) for a in "dye"},
        )
    )
    return (
        moments.filter(f"n_obs >= {min_months}")
        .selectExpr(
            "*",
            "yy - try_divide(ye * ye, ee) AS y_variance",
            "try_divide(dy - try_divide(de * ye, ee), y_variance) AS slope",
            "dd - try_divide(de * de, ee) - slope * slope * y_variance AS residual",
        )
        .selectExpr(
            *SERIES_KEY,
            "form",
            "n_obs",
            """IF(ee > noise_e AND y_variance > noise_y
                  AND residual > noise_d + slope * slope * noise_y,
                  slope / sqrt(residual / (n_obs - 3) / y_variance), NULL) AS t_stat""",
            f"t_stat < {ADF_CRITICAL_VALUE} AS stationary",
        )
    )


def compute_autocorrelation(
    monthly: DataFrame, max_lag: int = 12, min_changes: int = 24
) -> DataFrame:
    """Compute the autocorrelation of each series' monthly changes. Lags are in calendar months."""
    lag_structs = []
    for lag in range(1, max_lag + 1):
        lagged_product = f"e * (get(changes, place - {lag}) - mean)"
        lag_structs.append(
            f"""struct({lag} AS lag_no, count({lagged_product}) AS n_pairs,
                       try_divide(coalesce(sum({lagged_product}), 0), sum(e * e)) AS autocorrelation)"""
        )
    mean_sql = (
        "try_divide(reduce(known, 0D, (total, change) -> total + change), size(known))"
    )
    return (
        pack_monthly_changes(monthly)
        .selectExpr("*", "array_compact(changes) AS known")
        .selectExpr(*SERIES_KEY, "changes", evaluate_once(mean_sql, "mean"))
        .selectExpr("*", "posexplode_outer(changes) AS (place, change)")
        .selectExpr("*", "change - mean AS e")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_changes="count(e)",
                deviation="stddev(e)",
                by_lag=f"array({comma_join(lag_structs)})",
            )
        )
        .filter(f"n_changes >= {min_changes} AND deviation > {ZERO_VARIANCE_TOLERANCE}")
        .selectExpr(*SERIES_KEY, "inline(by_lag)")
    )


def find_leading_indicators(
    observations: DataFrame, max_lead: int = 12, min_pairs: int = 60, top_n: int = 5
) -> DataFrame:
    """Return each panel's series whose changes correlate most strongly with future output growth."""
    targets = collect_sorted_arrays(
        compute_output_growth(observations),
        ["panel_id"],
        month=month_index("month_start"),
        growth="change",
    ).filter(f"size(growth) >= {min_pairs}")
    # No later step needs a panel's rows co-located, so Spark can split skewed partitions in this join.
    predictors = pack_monthly_changes(monthly_long(observations)).filter(
        F.col("series_id") != OUTPUT_SERIES
    )
    candidates = predictors.join(targets, "panel_id")

    best_leads = map_chunks(
        candidates,
        partial(_find_strongest_leads, max_lead=max_lead, min_pairs=min_pairs),
        ["first_month", "changes", "month", "growth"],
        "strength double, lead_months int, n_pairs bigint, correlation double",
    ).filter("strength >= 0")
    ranked = top_n_per_group(
        best_leads, ["panel_id"], "strength DESC, series_id", top_n, "rank_no"
    )
    return ranked.select(
        "panel_id", "rank_no", "series_id", "lead_months", "n_pairs", "correlation"
    )


def pack_monthly_changes(monthly: DataFrame) -> DataFrame:
    """Return one row per series, with an array of monthly ``changes`` starting at ``first_month``.

    Indexing into this array is much cheaper than evaluating a window frame for each lag.
    """
    series = collect_sorted_arrays(
        monthly, SERIES_KEY, months="month_start", levels="obs_value"
    )
    changes = "transform(levels, (level, place) -> level - get(levels, place - 1))"
    first_month = f"{month_index('months[0]')} AS first_month"
    return series.selectExpr(
        *SERIES_KEY, first_month, evaluate_once(changes, "changes")
    )


def _find_strongest_leads(
    first_month: np.ndarray,
    changes: Ragged,
    month: Ragged,
    growth: Ragged,
    max_lead: int,
    min_pairs: int,
) -> dict[str, np.ndarray]:
    """Find each candidate's most strongly correlated lead. Strength is -1 if no lead is valid."""
    target = np.full_like(changes.values, np.nan)
    target[(changes.offsets[:-1] - first_month)[month.cells()[1]] + month.values] = (
        growth.values
    )
    positions, candidate_idx = changes.cells()

    pair_counts, correlations = [], []
    for lead in range(1, max_lead + 1):
        x, y = changes.values[:-lead], target[lead:]
        is_valid_pair = (positions[lead:] >= lead) & ~np.isnan(x + y)
        group_ids = candidate_idx[lead:][is_valid_pair]
        n, correlation = _correlate_by_group(
            x[is_valid_pair], y[is_valid_pair], group_ids, len(first_month)
        )
        pair_counts.append(n)
        correlations.append(np.where(n >= min_pairs, correlation, np.nan))

    strengths = np.nan_to_num(np.abs(correlations).round(_STRENGTH_DECIMALS), nan=-1)
    best_idx = strengths.argmax(axis=0), np.arange(len(first_month))
    return {
        "strength": strengths[best_idx],
        "lead_months": best_idx[0] + 1,
        "n_pairs": np.array(pair_counts)[best_idx],
        "correlation": np.array(correlations)[best_idx],
    }


def _correlate_by_group(
    x: np.ndarray, y: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's size and Pearson correlation (NaN if either input has zero variance)."""
    group_sum = partial(np.bincount, group_ids, minlength=n_groups)
    n = group_sum()
    x, y = (
        values - (group_sum(values) / np.maximum(n, 1))[group_ids] for values in (x, y)
    )
    sum_sq_x = group_sum(x * x)
    sum_sq_y = group_sum(y * y)
    has_variance = np.minimum(
        sum_sq_x, sum_sq_y
    ) > ZERO_VARIANCE_TOLERANCE**2 * np.maximum(n - 1, 0)
    return n, group_sum(x * y) / np.sqrt(
        np.where(has_variance, sum_sq_x * sum_sq_y, np.nan)
    )

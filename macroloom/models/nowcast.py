"""Nowcast quarterly GDP growth before its release, using a bridge equation on monthly data."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.numeric import finite_or_null, log_change
from macroloom.functions.sql import comma_join, named_columns
from macroloom.models.experiments import Experiment, FitResult
from macroloom.models.var.algebra import has_full_rank, solve_from_qr
from macroloom.operators.alignment import monthly_wide
from macroloom.operators.extracts import filter_series
from macroloom.operators.packed import (
    map_rows,
    collect_sorted_arrays,
    repartition_for_compute,
)
from macroloom.operators.series import resample_quarterly
from macroloom.sources.scratch import checkpoint_df

TARGET, INDICATORS = "GDPC1", ("INDPRO", "UNRATE")

_QUARTER_KEY = ["panel_id", "quarter_start"]


def gdp_nowcast(observations: DataFrame, min_quarters: int = 20) -> FitResult:
    """Compute a nowcast per panel, quarter and ``months_known``, trained on earlier quarters.

    Each panel is fitted separately. The features compare production and unemployment in the
    quarter's first months with the previous quarter. ``nowcast`` is null if the regressors are
    collinear, and ``actual`` is null if GDP has not been released yet.
    """
    group_key = ["panel_id", "months_known"]
    histories = collect_sorted_arrays(
        repartition_for_compute(_build_bridge_inputs(observations), *group_key),
        group_key,
        quarters="quarter_start",
        production="production",
        unemployment="unemployment",
        actuals="actual",
    )
    nowcasts_df = checkpoint_df(
        map_rows(
            histories,
            partial(_fit_expanding_window, min_quarters=min_quarters),
            ["production", "unemployment", "actuals"],
            "n_trains array<bigint>, nowcasts array<double>",
            keep_inputs=True,
        )
        .selectExpr("*", "posexplode(n_trains) AS (cell, n_train)")
        .filter(f"n_train >= {min_quarters}")
        .selectExpr(
            "panel_id",
            "quarters[cell] AS quarter_start",
            "months_known",
            "n_train",
            "nowcasts[cell] AS nowcast",
            "actuals[cell] AS actual",
        )
    )
    rmse_exprs = {
        f"rmse_after_month_{k}": f"sqrt(avg(pow(nowcast - actual, 2)) FILTER (WHERE k = {k}))"
        for k in (1, 2, 3)
    }
    first_quarter, last_quarter, *rmses = (
        nowcasts_df.withColumnRenamed("months_known", "k")
        .selectExpr("min(quarter_start)", "max(quarter_start)", *rmse_exprs.values())
        .first()
    )
    experiment = Experiment(
        name="gdp_nowcast",
        first_month=first_quarter,
        last_month=last_quarter,
        inputs=[TARGET, *INDICATORS],
        preprocessing="means of a quarter's known months against the quarter before",
        split="each quarter is predicted from all earlier ones of its panel",
        settings={
            "method": "least squares with a constant",
            "min_quarters": min_quarters,
        },
        metrics=dict(zip(rmse_exprs, rmses, strict=True)),
    )
    return FitResult(nowcasts_df, experiment)


def _build_bridge_inputs(observations: DataFrame) -> DataFrame:
    def lag_quarter(expr: str) -> str:
        window = "OVER (PARTITION BY panel_id ORDER BY quarter_start)"
        is_consecutive = f"lag(quarter_start) {window} = add_months(quarter_start, -3)"
        return f"IF({is_consecutive}, lag({expr}) {window}, NULL)"

    def cumulative_means(column: str) -> str:
        """Return SQL for the means of the first 1, 2 and 3 months, each null if a month is missing."""
        template = "IF(count_if(place <= {k}) = {k}, avg({column}) FILTER (WHERE place <= {k}), NULL)"
        return f"array({comma_join(template.format(k=k, column=column) for k in (1, 2, 3))})"

    gdp_growth = resample_quarterly(filter_series(observations, [TARGET])).selectExpr(
        *_QUARTER_KEY, f"{log_change('end_value', lag_quarter('end_value'))} AS actual"
    )
    return (
        monthly_wide(filter_series(observations, INDICATORS), INDICATORS)
        .filter("indpro > 0 AND unrate IS NOT NULL")
        .selectExpr("*", "(month(month_start) - 1) % 3 + 1 AS place")
        .groupBy(
            "panel_id", *named_columns(quarter_start="trunc(month_start, 'quarter')")
        )
        .agg(
            *named_columns(
                indpro=cumulative_means("indpro"), unrate=cumulative_means("unrate")
            )
        )
        .select(
            "*",
            *named_columns(
                last_indpro=lag_quarter("indpro[2]"),
                last_unrate=lag_quarter("unrate[2]"),
            ),
        )
        .join(gdp_growth, _QUARTER_KEY, "left")
        .selectExpr("*", "explode(array(1, 2, 3)) AS months_known")
        .select(
            "*",
            *named_columns(
                production=finite_or_null(
                    log_change("indpro[months_known - 1]", "last_indpro")
                ),
                unemployment=finite_or_null("unrate[months_known - 1] - last_unrate"),
            ),
        )
        .dropna(subset=["production", "unemployment"])
    )


def _fit_expanding_window(
    production: np.ndarray,
    unemployment: np.ndarray,
    actuals: np.ndarray,
    min_quarters: int,
) -> dict[str, np.ndarray]:
    augmented = np.column_stack(
        [np.ones(len(actuals)), production, unemployment, actuals]
    )
    has_actual = ~np.isnan(actuals)
    train_sizes = np.cumsum(has_actual) - has_actual
    nowcasts = np.full(len(augmented), np.nan)
    eligible_idx = np.flatnonzero(train_sizes >= min_quarters)
    if len(eligible_idx):
        # Zero rows don't affect the R factor, so masking lets all training windows share one shape.
        train_mask = np.arange(has_actual.sum()) < train_sizes[eligible_idx, None]
        r_factors = np.linalg.qr(
            train_mask[:, :, None] * augmented[has_actual], mode="r"
        )
        is_full_rank = has_full_rank(r_factors[:, :3, :3])
        weights = solve_from_qr(r_factors[is_full_rank], 3)[:, :, 0]
        nowcasts[eligible_idx[is_full_rank]] = (
            augmented[eligible_idx[is_full_rank], :3] * weights
        ).sum(axis=1)
    return {"n_trains": train_sizes, "nowcasts": nowcasts}

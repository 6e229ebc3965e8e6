"""Business-cycle summaries of the monthly features."""

from pyspark.sql import DataFrame

from macroloom.functions.dates import month_index
from macroloom.functions.sql import named_columns
from macroloom.operators.alignment import PANEL_WINDOW, monthly_wide
from macroloom.operators.coverage import QUANTILE_ACCURACY
from macroloom.operators.features import FEATURE_INPUTS, derive_features
from macroloom.schemas import NUMERIC_FEATURES


def find_recession_episodes(observations: DataFrame) -> DataFrame:
    """Return each recession's duration, rise in unemployment and whether it is known to have ended."""
    monthly = derive_features(
        monthly_wide(observations, [*FEATURE_INPUTS, "UNRATE"]), "unrate"
    )
    return _find_consecutive_runs(
        monthly.selectExpr(
            "*", f"lead(recession_regime) {PANEL_WINDOW} AS next_regime"
        ),
        "recession_regime = 1",
        ended="max(next_regime <=> 0)",
        unrate_rise="max(unrate) - min_by(unrate, month_start)",
    )


def find_yield_curve_inversions(
    features: DataFrame, horizon_months: int = 24
) -> DataFrame:
    """Return each period with a negative 10y-3m spread and the months until the next recession."""
    month_idx = month_index("month_start")
    is_onset = f"recession_regime = 1 AND lag(recession_regime) {PANEL_WINDOW} = 0"
    next_onset = f"""min(onset) OVER (PARTITION BY panel_id ORDER BY month_start
                                      ROWS BETWEEN 1 FOLLOWING AND {horizon_months} FOLLOWING)"""
    monthly = features.selectExpr("*", f"IF({is_onset}, {month_idx}, NULL) AS onset")
    return _find_consecutive_runs(
        monthly.selectExpr("*", f"{next_onset} - {month_idx} AS wait"),
        "spread_10y_3m < 0",
        min_spread="min(spread_10y_3m)",
        months_to_recession="min_by(wait, month_start)",
    )


def compute_regime_feature_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's mean, standard deviation and exact median by panel and regime."""
    group_cols = ["panel_id", "recession_regime"]
    return (
        _unpivot_features(features.filter("recession_regime IS NOT NULL"), group_cols)
        .groupBy(*group_cols, "feature")
        .agg(
            *named_columns(
                n_months="count(*)",
                mean_value="avg(value)",
                std_value="stddev(value)",
                median_value="median(value)",
            )
        )
    )


def compute_feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute each feature's approximate p10, p50 and p90 across panels, by month."""
    quantiles_sql = (
        f"percentile_approx(value, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return (
        _unpivot_features(features, ["month_start"])
        .groupBy("month_start", "feature")
        .agg(*named_columns(n_panels="count(*)", q=quantiles_sql))
        .selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def _unpivot_features(features: DataFrame, id_cols: list[str]) -> DataFrame:
    return features.unpivot(id_cols, NUMERIC_FEATURES, "feature", "value").filter(
        "value IS NOT NULL"
    )


def _find_consecutive_runs(
    monthly: DataFrame, condition: str, **agg_exprs: str
) -> DataFrame:
    """Aggregate each panel's runs of consecutive months matching ``condition`` (gaps and islands)."""
    return (
        monthly.filter(condition)
        .selectExpr(
            "*", f"{month_index('month_start')} - row_number() {PANEL_WINDOW} AS run"
        )
        .groupBy("panel_id", "run")
        .agg(
            *named_columns(
                start_month="min(month_start)",
                end_month="max(month_start)",
                n_months="int(count(*))",
                **agg_exprs,
            )
        )
        .drop("run")
    )

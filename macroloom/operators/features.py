"""Derived monthly features, and the tables and audits built on them."""

from pyspark.sql import DataFrame

from macroloom.functions.dates import month_index
from macroloom.functions.numeric import binary_flag, finite_or_null, percent_change
from macroloom.functions.sql import named_columns
from macroloom.operators.alignment import (
    PANEL_WINDOW,
    get_month_bounds,
    build_month_calendar,
    monthly_wide,
)
from macroloom.operators.extracts import date_pivot, filter_series
from macroloom.operators.skew import (
    prefilter_by_key,
    never_broadcast,
    prefilter_by_bitmap,
)
from macroloom.schemas import MONTH_KEY, NUMERIC_FEATURES
from macroloom.sources.scratch import checkpoint_df

FEATURE_INPUTS = (
    "DGS10",
    "DGS2",
    "TB3MS",
    "FEDFUNDS",
    "CPIAUCSL",
    "CPILFESL",
    "INDPRO",
    "USREC",
)

#: An incremental refresh starts this many months before the latest stored month.
LOOKBACK_MONTHS = 12


def compute_macro_features(
    observations: DataFrame, revisions: DataFrame | None = None
) -> DataFrame:
    """Compute the eight features for every month in each panel's calendar. Nulls propagate.

    ``revisions`` replace or add observations, as in `monthly_wide`.
    """
    return derive_features(
        monthly_wide(observations, FEATURE_INPUTS, revisions=revisions)
    )


def derive_features(wide: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the features from a dense, wide monthly table and append ``passthrough_cols``."""
    inflation = _yoy_change_sql("cpiaucsl")
    return wide.select(
        *MONTH_KEY,
        *named_columns(
            inflation_yoy=inflation,
            core_inflation_yoy=_yoy_change_sql("cpilfesl"),
            spread_10y_2y="dgs10 - dgs2",
            spread_10y_3m="dgs10 - tb3ms",
            real_10y_rate=f"dgs10 - {inflation}",
            real_fedfunds_rate=f"fedfunds - {inflation}",
            industrial_production_yoy=_yoy_change_sql("indpro"),
            recession_regime=binary_flag("usrec"),
        ),
        *passthrough_cols,
    )


def get_affected_months(observations: DataFrame) -> DataFrame:
    """Return the feature months each observation affects: its own month and 12 months later."""
    obs_month = "trunc(obs_date, 'month')"
    return (
        filter_series(observations, FEATURE_INPUTS)
        .selectExpr(
            "panel_id",
            f"explode(array({obs_month}, add_months({obs_month}, 12))) AS month_start",
        )
        .distinct()
    )


def compute_features_for_months(
    observations: DataFrame, months: DataFrame
) -> DataFrame:
    """Return the rows of `compute_macro_features` for the given panel calendar ``months``.

    Only observations from those months and from 12 months earlier are pivoted. Two placeholder
    rows with a null series id pass each panel's first and last required month to the pivot.
    """
    months = checkpoint_df(months.select(*MONTH_KEY))
    input_months = months.selectExpr(
        "panel_id",
        "explode(array(add_months(month_start, -12), month_start)) AS obs_date",
    )
    boundary_rows = get_month_bounds(input_months).selectExpr(
        "panel_id", "explode(array(first_month, last_month)) AS obs_date"
    )
    input_obs = prefilter_by_bitmap(
        filter_series(observations, FEATURE_INPUTS),
        input_months,
        _panel_month_index_sql("obs_date"),
    )
    features = compute_macro_features(
        input_obs.unionByName(boundary_rows, allowMissingColumns=True)
    )
    prefiltered = prefilter_by_bitmap(
        features, months, _panel_month_index_sql("month_start")
    )
    return prefiltered.join(never_broadcast(months), MONTH_KEY, "left_semi")


def cast_features_to_double(
    stored_features: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Cast the stored decimal features to double and append ``passthrough_cols``."""
    cast_exprs = {name: f"double({name})" for name in NUMERIC_FEATURES}
    return stored_features.select(
        *MONTH_KEY, *named_columns(**cast_exprs), "recession_regime", *passthrough_cols
    )


def join_stored_features(wide: DataFrame, stored_features: DataFrame) -> DataFrame:
    """Left join the wide monthly values to the stored features, which may be stale."""
    return wide.join(
        never_broadcast(cast_features_to_double(stored_features)), MONTH_KEY, "left"
    )


def get_refresh_watermarks(stored_features: DataFrame) -> DataFrame:
    """Return each panel's ``latest_stored`` month and the month its refresh starts from."""
    return stored_features.groupBy("panel_id").agg(
        *named_columns(
            latest_stored="max(month_start)",
            refresh_from=f"add_months(max(month_start), -{LOOKBACK_MONTHS})",
        )
    )


def compute_incremental_features(
    observations: DataFrame, stored_features: DataFrame
) -> DataFrame:
    """Compute the rows an incremental refresh writes. Panels not yet stored are fully backfilled.

    Only observations from 12 months before the refresh range onward are pivoted. Each panel's
    calendar bounds come from a narrow aggregate and are passed to the pivot as two placeholder
    rows with a null series id.
    """
    refresh_ranges = checkpoint_df(
        get_month_bounds(observations)
        .join(get_refresh_watermarks(stored_features), "panel_id", "left")
        .selectExpr(
            "panel_id",
            "last_month",
            "greatest(first_month, refresh_from) AS write_from",
            "greatest(first_month, add_months(refresh_from, -12)) AS obs_date",
        )
        .filter("write_from <= last_month")
    )
    recent_obs = prefilter_by_key(
        filter_series(observations, FEATURE_INPUTS),
        refresh_ranges,
        "panel_id",
        "obs_date",
    )
    boundary_rows = refresh_ranges.selectExpr(
        "panel_id", "explode(array(obs_date, last_month)) AS obs_date"
    )
    return (
        compute_macro_features(
            recent_obs.unionByName(boundary_rows, allowMissingColumns=True)
        )
        .join(refresh_ranges.select("panel_id", "write_from"), "panel_id")
        .filter("month_start >= write_from")
        .drop("write_from")
    )


def build_refresh_plan(
    observations: DataFrame, stored_features: DataFrame
) -> DataFrame:
    """Count the months an incremental refresh would update, insert and leave missing, per panel."""
    calendar = build_month_calendar(observations).selectExpr(
        "*", "month_start AS calendar_month"
    )
    stored_months = stored_features.selectExpr(
        *MONTH_KEY, "month_start AS stored_month"
    )
    in_refresh_range = "calendar_month >= coalesce(refresh_from, calendar_month)"
    return (
        calendar.join(stored_months, MONTH_KEY, "full")
        .join(get_refresh_watermarks(stored_features), "panel_id", "left")
        .groupBy("panel_id")
        .agg(
            *named_columns(
                first_month="min(calendar_month)",
                last_month="max(calendar_month)",
                latest_stored="max(latest_stored)",
                refresh_from="max(refresh_from)",
                n_updates=f"count_if({in_refresh_range} AND stored_month IS NOT NULL)",
                n_inserts=f"count_if({in_refresh_range} AND stored_month IS NULL)",
                n_left_missing="count_if(calendar_month < refresh_from AND stored_month IS NULL)",
            )
        )
    )


def compute_daily_real_rate(
    observations: DataFrame, max_age_months: int = 3
) -> DataFrame:
    """Subtract the latest inflation rate from an earlier month from each 10-year yield observation."""
    inflation_as_of = (
        monthly_wide(filter_series(observations, ["CPIAUCSL"]), ["CPIAUCSL"])
        .selectExpr("*", f"{_yoy_change_sql('cpiaucsl')} AS inflation")
        .filter("inflation IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {max_age_months})) AS age")
        .groupBy("panel_id", *named_columns(used_in="add_months(month_start, age)"))
        .agg(
            *named_columns(
                inflation_month="max(month_start)",
                inflation_yoy="max_by(inflation, month_start)",
            )
        )
    )
    yields = filter_series(observations, ["DGS10"]).selectExpr(
        "panel_id",
        "obs_date",
        f"{finite_or_null('obs_value')} AS nominal_rate",
        "trunc(obs_date, 'month') AS used_in",
    )
    return yields.join(inflation_as_of, ["panel_id", "used_in"], "left").selectExpr(
        "* EXCEPT (used_in)", "nominal_rate - inflation_yoy AS real_rate"
    )


def reconcile_spread(observations: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Compare the published 10y-2y spread with the computed spread for each date."""
    panels_with_spread = (
        filter_series(observations, ["T10Y2Y"]).select("panel_id").distinct()
    )
    return (
        date_pivot(observations, ["DGS10", "DGS2", "T10Y2Y"])
        .join(panels_with_spread, "panel_id", "left_semi")
        .selectExpr(
            "panel_id",
            "obs_date",
            f"{finite_or_null('dgs10')} - {finite_or_null('dgs2')} AS computed",
            f"{finite_or_null('t10y2y')} AS published",
            "published - computed AS gap",
            f"""CASE WHEN gap IS NULL THEN 'incomplete'
                     WHEN abs(gap) > {tolerance} THEN 'mismatch'
                     ELSE 'match' END AS status""",
        )
    )


def _panel_month_index_sql(date_col: str) -> str:
    """Return SQL for an integer key that is consecutive across a panel's months."""
    return f"(bigint(hash(bigint(panel_id))) + {month_index(date_col)})"


def _yoy_change_sql(column: str) -> str:
    """Return SQL for the year-over-year percent change. The 12-row lag relies on a dense calendar."""
    return percent_change(column, f"lag({column}, 12) {PANEL_WINDOW}")

"""Per-series transformations: period-over-period changes, resampling and gap detection."""

from pyspark.sql import DataFrame

from macroloom.functions.dates import month_index
from macroloom.functions.numeric import finite_or_null, log_change, percent_change
from macroloom.functions.sql import named_columns
from macroloom.operators.alignment import PANEL_WINDOW, SERIES_WINDOW, monthly_wide
from macroloom.operators.extracts import filter_series
from macroloom.schemas import SERIES_KEY

#: Industrial production, used as the proxy for a panel's economic output.
OUTPUT_SERIES = "INDPRO"


def compute_series_changes(monthly: DataFrame) -> DataFrame:
    """Compute year-over-year percent change, first and log differences on a dense long table."""
    previous_value = f"lag(obs_value) {SERIES_WINDOW}"
    return monthly.select(
        *SERIES_KEY,
        "month_start",
        "obs_value",
        *named_columns(
            yoy_change=percent_change(
                "obs_value", f"lag(obs_value, 12) {SERIES_WINDOW}"
            ),
            first_difference=f"obs_value - {previous_value}",
            log_difference=log_change("obs_value", previous_value),
        ),
    )


def compute_output_growth(observations: DataFrame) -> DataFrame:
    """Return each panel's non-null monthly log changes in industrial production as ``change``."""
    return _compute_monthly_change(
        observations, OUTPUT_SERIES, log_change("level", "previous")
    )


def compute_yield_changes(observations: DataFrame) -> DataFrame:
    """Return each panel's non-null monthly changes in the ten-year yield as ``change``."""
    return _compute_monthly_change(observations, "DGS10", "level - previous")


def resample_quarterly(observations: DataFrame) -> DataFrame:
    """Aggregate each series by calendar quarter. Like month-end values, ``end_value`` may be null."""
    value = finite_or_null("obs_value")
    quarter = named_columns(quarter_start="trunc(obs_date, 'quarter')")
    return observations.groupBy(*SERIES_KEY, *quarter).agg(
        *named_columns(
            n_rows="count(*)",
            n_values=f"count({value})",
            mean_value=f"avg({value})",
            min_value=f"min({value})",
            max_value=f"max({value})",
            end_value=f"max_by({value}, obs_date)",
        )
    )


def find_series_gaps(monthly: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing months between two non-null values of a series."""
    return (
        monthly.filter("obs_value IS NOT NULL")
        .selectExpr(
            *SERIES_KEY, "month_start", f"lag(month_start) {SERIES_WINDOW} AS last_seen"
        )
        .selectExpr(
            *SERIES_KEY,
            "add_months(last_seen, 1) AS gap_start",
            "add_months(month_start, -1) AS gap_end",
            f"{month_index('month_start')} - {month_index('last_seen')} - 1 AS n_months",
        )
        .filter("n_months > 0")
    )


def _compute_monthly_change(
    observations: DataFrame, series_id: str, change_expr: str
) -> DataFrame:
    return (
        monthly_wide(filter_series(observations, [series_id]), [series_id])
        .toDF("panel_id", "month_start", "level")
        .selectExpr("*", f"lag(level) {PANEL_WINDOW} AS previous")
        .selectExpr("panel_id", "month_start", f"{change_expr} AS change")
        .filter("change IS NOT NULL")
    )

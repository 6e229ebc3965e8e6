"""Coverage, freshness and profiling reports for the store."""

from pyspark.sql import DataFrame

from macroloom.functions.numeric import finite_or_null
from macroloom.functions.sql import named_columns
from macroloom.operators.skew import with_group_aggregates
from macroloom.schemas import SERIES_KEY

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_series_coverage(observations: DataFrame) -> DataFrame:
    """Return each observed series' row count and date range, sorted by key. Includes null values."""
    return (
        observations.groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_rows="count(*)", first_date="min(obs_date)", last_date="max(obs_date)"
            )
        )
        .orderBy(*SERIES_KEY)
    )


def build_coverage_report(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return `compute_series_coverage` with both tables' row counts added to every row."""
    tables = {"catalog_rows": catalog, "observation_rows": observations}
    row_counts = {
        name: df.selectExpr("count(*)").scalar() for name, df in tables.items()
    }
    return compute_series_coverage(observations).withColumns(row_counts)


def get_latest_values(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each catalogued series' latest finite value and how many days it lags its panel."""
    valid_date = f"IF({finite_or_null('obs_value')} IS NULL, NULL, obs_date)"
    latest = observations.groupBy(*SERIES_KEY).agg(
        *named_columns(
            last_date="max(obs_date)",
            latest_date=f"max({valid_date})",
            latest_value=f"max_by(obs_value, {valid_date})",
        )
    )
    latest = with_group_aggregates(
        latest, ["panel_id"], "series_id", panel_end=("max", "last_date")
    )
    return catalog.join(latest, SERIES_KEY, "left").selectExpr(
        *SERIES_KEY,
        "title",
        "latest_date",
        "latest_value",
        "datediff(panel_end, latest_date) AS days_behind",
    )


def profile_store(observations: DataFrame) -> DataFrame:
    """Profile each series id across all panels, using fixed-size sketches that merge map-side."""

    def approx_distinct_sql(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS}))"

    return observations.groupBy("series_id").agg(
        *named_columns(
            n_rows="count(*)",
            n_values=f"count({finite_or_null('obs_value')})",
            approx_panels=approx_distinct_sql("panel_id"),
            approx_dates=approx_distinct_sql("unix_date(obs_date)"),
            approx_median=f"percentile_approx({finite_or_null('obs_value')}, 0.5, {QUANTILE_ACCURACY})",
        )
    )

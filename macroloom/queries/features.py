"""Queries that compute, store, serve and export the monthly features."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import features
from macroloom.operators.alignment import monthly_wide
from macroloom.plans import routines
from macroloom.plans.intake import merge_feed
from macroloom.plans.refresh import refresh_features
from macroloom.plans.views import (
    publish_research_views,
    publish_usage_views,
    publish_view,
)
from macroloom.queries.inputs import (
    RUN_DATES,
    RUN_TIME,
    read_feed,
    read_observations,
    read_statements,
    create_working_store,
)
from macroloom.schemas import MONTH_KEY, STORED_FEATURES
from macroloom.sources.files import export_csv, read_csv_export, read_table
from macroloom.sources.scratch import checkpoint_df, create_scratch_folder

# Maps each published view to the column whose non-null count shows whether it is populated.
_VIEW_PROBE_COLUMNS = {
    "monthly_long": "obs_value",
    "monthly_wide": "dgs10",
    "monthly_features_view": "inflation_yoy",
    "user_query_usage": "query_sample",
    "user_usage_summary": "total_calls",
}


def macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflation, yield spreads, real rates, output growth and the recession flag."""
    return features.compute_macro_features(read_observations(spark, data_dir))


def features_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert every month, then return the stored feature table."""
    return _refresh_and_read_features(spark, data_dir, full_refresh=True)


def features_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recent and new months, then return the stored feature table."""
    return _refresh_and_read_features(spark, data_dir, full_refresh=False)


def feature_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months an incremental refresh would write or leave missing in each panel."""
    stored_features_df = read_table(spark, data_dir, STORED_FEATURES)
    return features.build_refresh_plan(
        read_observations(spark, data_dir), stored_features_df
    )


def monthly_features_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current monthly values to the stored features and publish ``monthly_features_view``."""
    wide_df = monthly_wide(read_observations(spark, data_dir))
    stored_features_df = read_table(spark, data_dir, STORED_FEATURES)
    return publish_view(
        features.join_stored_features(wide_df, stored_features_df),
        "monthly_features_view",
    )


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly features view to CSV and read it back."""
    view_df = monthly_features_view(spark, data_dir)
    folder = create_scratch_folder(spark, "export")
    export_csv(view_df, folder, order=MONTH_KEY)
    return read_csv_export(folder, view_df.schema)


def scheduled_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly features view after the scheduled feed merge and incremental refresh."""
    store = create_working_store(spark, data_dir)
    routines.run_scheduled_update(
        store, read_feed(spark, data_dir), RUN_DATES, RUN_TIME
    )
    return spark.table("monthly_features_view")


def live_views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the row counts of the five published views in SQL before and after the feed merge."""
    store = create_working_store(spark, data_dir)
    publish_research_views(store)
    publish_usage_views(read_statements(spark, data_dir))
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{view}' AS view_name, :stage AS stage,
                   count(*) AS n_rows, count({column}) AS n_filled FROM {view}"""
        for view, column in _VIEW_PROBE_COLUMNS.items()
    )
    before_df = checkpoint_df(spark.sql(counts_sql, args={"stage": "before"}))
    merge_feed(store, read_feed(spark, data_dir), RUN_DATES, RUN_TIME)
    return before_df.union(spark.sql(counts_sql, args={"stage": "after"}))


def daily_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ten-year yield observation minus the latest inflation from an earlier month."""
    return features.compute_daily_real_rate(read_observations(spark, data_dir))


def spread_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published 10Y-2Y spread with the spread computed from the two yields."""
    return features.reconcile_spread(read_observations(spark, data_dir))


def _refresh_and_read_features(
    spark: SparkSession, data_dir: str, full_refresh: bool
) -> DataFrame:
    store = create_working_store(spark, data_dir)
    refresh_features(store, RUN_TIME, full_refresh)
    return features.cast_features_to_double(
        store.features.read(), "created_at", "updated_at"
    )

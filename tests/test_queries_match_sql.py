"""Compare each query to independent reference SQL on sample and edge-case data."""

import pytest

from macroloom.queries import (
    cycles,
    cycles_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    research,
    research_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    syncing,
    syncing_sql,
    usage,
    usage_sql,
    var,
    var_sql,
)
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows, run_sql

REFERENCE_SQL = {
    syncing.api_fetch: syncing_sql.FETCHED_RESPONSES,
    syncing.decode_metadata: syncing_sql.DECODED_METADATA,
    syncing.decode_observations: syncing_sql.DECODED_OBSERVATIONS,
    syncing.sync_load_report: syncing_sql.SYNC_LOAD_REPORT,
    syncing.sync_observations: syncing_sql.SYNCED_OBSERVATIONS,
    syncing.sync_stop_and_resume: syncing_sql.SYNC_FAILURE_AND_RESUME,
    syncing.platform_bootstrap: syncing_sql.BOOTSTRAPPED_FEATURES_VIEW,
    feed.feed_validate: feed_sql.FEED_VALIDATE,
    feed.feed_batch_check: feed_sql.FEED_BATCH_CHECK,
    feed.orphan_series: feed_sql.ORPHAN_SERIES,
    feed.duplicate_keys: feed_sql.DUPLICATE_KEYS,
    feed.revision_report: feed_sql.REVISION_REPORT,
    feed.revision_history: feed_sql.REVISION_HISTORY,
    feed.observations_as_known: feed_sql.OBSERVATIONS_AS_KNOWN,
    feed.missed_feature_revisions: features_sql.MISSED_FEATURE_REVISIONS,
    research.monthly_long: research_sql.MONTHLY_LONG,
    research.monthly_wide: research_sql.MONTHLY_WIDE,
    research.monthly_last: research_sql.MONTHLY_LAST,
    research.carry_by_frequency: research_sql.CARRY_BY_FREQUENCY,
    research.long_extract: research_sql.LONG_EXTRACT,
    research.research_date_pivot: research_sql.RESEARCH_DATE_PIVOT,
    research.research_preview: research_sql.RESEARCH_PREVIEW,
    research.observations_with_metadata: research_sql.OBSERVATIONS_WITH_METADATA,
    research.series_latest_values: research_sql.SERIES_LATEST_VALUES,
    research.store_coverage_report: research_sql.STORE_COVERAGE_REPORT,
    features.macro_features: features_sql.MACRO_FEATURES,
    features.features_full_refresh: features_sql.FEATURES_FULL_REFRESH,
    features.features_incremental_refresh: features_sql.FEATURES_INCREMENTAL_REFRESH,
    features.feature_refresh_plan: features_sql.FEATURE_REFRESH_PLAN,
    features.monthly_features_view: features_sql.MONTHLY_FEATURES_VIEW,
    features.features_csv_export: features_sql.MONTHLY_FEATURES_VIEW,
    features.scheduled_update: features_sql.UPDATED_FEATURES_VIEW,
    features.live_views_sql: features_sql.VIEW_SIZES,
    features.daily_real_rate: features_sql.DAILY_REAL_RATE,
    features.spread_reconciliation: features_sql.SPREAD_RECONCILIATION,
    var.var_input: var_sql.VAR_INPUT,
    var.var_lag_matrix: var_sql.VAR_LAG_MATRIX,
    usage.user_query_usage: usage_sql.USER_QUERY_USAGE,
    usage.user_usage_summary: usage_sql.USER_USAGE_SUMMARY,
    usage.costliest_queries: usage_sql.COSTLIEST_QUERIES,
    usage.relation_usage: usage_sql.RELATION_USAGE,
    usage.connection_log_parse: usage_sql.CONNECTION_EVENTS,
    usage.connection_sessions: usage_sql.CONNECTION_SESSIONS,
    streams.stream_response_sync: streams_sql.LOADED_RESPONSES,
    streams.stream_response_pairing: streams_sql.RESPONSE_PAIRS,
    streams.stream_observation_upsert: streams_sql.LOADED_FEED,
    streams.stream_feature_refresh: features_sql.MERGED_FEATURES,
    streams.stream_monthly_last: streams_sql.FEED_MONTH_ENDS,
    streams.stream_revision_tracking: streams_sql.FEED_REVISIONS,
    streams.stream_load_counts: streams_sql.LOAD_COUNTS,
    streams.stream_user_activity: streams_sql.ACTIVITY_SPELLS,
    series.series_changes: series_sql.SERIES_CHANGES,
    series.resample_quarterly: series_sql.QUARTERLY_SERIES,
    series.rolling_statistics: series_sql.ROLLING_STATISTICS,
    series.series_gaps: series_sql.SERIES_GAPS,
    series.series_autocorrelation: series_sql.SERIES_AUTOCORRELATION,
    series.leading_indicators: series_sql.LEADING_INDICATORS,
    series.series_outliers: series_sql.SERIES_OUTLIERS,
    research.shared_store_lookup: feed_sql.READS_AFTER_MERGE,
    usage.account_audit: usage_sql.ACCOUNT_AUDIT,
    cycles.recession_episodes: cycles_sql.RECESSION_EPISODES,
    cycles.yield_curve_inversions: cycles_sql.YIELD_CURVE_INVERSIONS,
    cycles.regime_feature_stats: cycles_sql.REGIME_FEATURE_STATS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    ("query", "sql", "table", "identity"),
    [
        (
            feed.upsert_observations,
            feed_sql.MERGED_OBSERVATIONS,
            "observations",
            ["obs_id", "panel_id", "series_id", "obs_date"],
        ),
        (
            feed.atomic_batch_load,
            feed_sql.LOADED_BATCHES,
            "observations",
            ["obs_id", "panel_id", "series_id", "obs_date"],
        ),
        (
            syncing.sync_catalog,
            syncing_sql.SYNCED_CATALOG,
            "series_catalog",
            ["catalog_id", "panel_id", "series_id"],
        ),
    ],
    ids=["observations", "atomic_batches", "catalog"],
)
def test_upsert_matches_reference_sql_and_keeps_ids_unique(
    spark, data_dir, query, sql, table, identity
):
    result = query(spark, data_dir).toArrow()
    data_columns = [name for name in result.column_names if name != identity[0]]
    expected = run_sql(data_dir, sql).to_arrow_table()
    assert_same_rows(
        collect_rows(result, *data_columns), collect_rows(expected, *data_columns)
    )

    existing_keys = run_sql(
        data_dir, f"SELECT {', '.join(identity)} FROM {table}"
    ).fetchall()
    assert set(existing_keys) < set(collect_rows(result, *identity))
    assert len(set(result[identity[0]].drop_null().to_pylist())) == result.num_rows

"""Full and incremental refreshes of the stored feature table."""

from datetime import datetime

from pyspark.sql import DataFrame

from macroloom.functions.sql import literal, named_columns
from macroloom.operators.features import (
    compute_incremental_features,
    compute_macro_features,
)
from macroloom.schemas import FEATURE_DECIMAL, MONTH_KEY, NUMERIC_FEATURES
from macroloom.sources.scratch import small_tasks
from macroloom.sources.store import Store


def refresh_features(
    store: Store, run_time: datetime, full_refresh: bool = False
) -> int:
    """Compute and upsert features from the stored observations, returning the upserted row count.

    By default only each panel's last thirteen stored months and all newer ones are written, so
    revisions to older months require a full refresh. Neither mode deletes rows.
    """
    store.features.create()
    observations_df = store.observations.read()
    if not full_refresh:
        features_df = compute_incremental_features(
            observations_df, store.features.read()
        )
        return upsert_features(store, features_df, run_time)
    n_rows = store.observations.read_keys().count()
    with small_tasks(store.spark, store.observations.n_tasks(n_rows)):
        return upsert_features(store, compute_macro_features(observations_df), run_time)


def upsert_features(store: Store, features_df: DataFrame, run_time: datetime) -> int:
    """Cast features to decimal (null on overflow) and upsert them, timestamped with the run time."""
    decimal_casts = {
        name: f"try_cast({name} AS {FEATURE_DECIMAL})" for name in NUMERIC_FEATURES
    }
    audit_timestamps = dict.fromkeys(["created_at", "updated_at"], literal(run_time))
    return store.features.upsert(
        features_df.select(
            *MONTH_KEY,
            "recession_regime",
            *named_columns(**decimal_casts, **audit_timestamps),
        )
    )

"""Report the impact of incoming revisions and build the history that an upsert would overwrite."""

from datetime import datetime

from pyspark.sql import DataFrame

from macroloom.functions.numeric import finite_or_null
from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.operators.alignment import PANEL_WINDOW
from macroloom.operators.features import LOOKBACK_MONTHS, compute_macro_features
from macroloom.operators.skew import never_broadcast, with_neighbours, with_exists_flag
from macroloom.schemas import FEATURES, MONTH_KEY, OBSERVATION_KEY, SERIES_KEY
from macroloom.sources.scratch import checkpoint_df

# An observation with more feed rows than this is a hot key and is sorted across several tasks.
_BURST_ROWS = 10_000


def build_revision_report(
    observations: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Count each series' latest feed rows that are new, unchanged, revised, filled or nulled."""
    stored = observations.selectExpr(
        *OBSERVATION_KEY,
        f"{finite_or_null('obs_value')} AS stored_value",
        "true AS is_stored",
    )
    change_types = ["new", "unchanged", "revised", "filled", "nulled"]
    return (
        latest_revisions.join(never_broadcast(stored), OBSERVATION_KEY, "left")
        .selectExpr(
            "*",
            """CASE WHEN is_stored IS NULL THEN 'new'
                    WHEN obs_value <=> stored_value THEN 'unchanged'
                    WHEN stored_value IS NULL THEN 'filled'
                    WHEN obs_value IS NULL THEN 'nulled'
                    ELSE 'revised' END AS effect""",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                **{
                    f"n_{change}": f"count_if(effect = '{change}')"
                    for change in change_types
                },
                max_abs_revision="max(IF(effect = 'revised', abs(obs_value - stored_value), NULL))",
                oldest_changed_date="min(IF(effect IN ('new', 'unchanged'), NULL, obs_date))",
            )
        )
    )


def build_revision_history(observations: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return every version of each observation with its validity interval (SCD Type 2).

    The stored row comes first, followed by the accepted feed rows in fetch order. A feed row that
    repeats the previous value does not create a new version.
    """
    feed_rows = checkpoint_df(
        accepted.selectExpr(*OBSERVATION_KEY, "obs_value", "fetched_at", "feed_id")
    )
    stored = observations.selectExpr(
        *OBSERVATION_KEY, f"{finite_or_null('obs_value')} AS obs_value", "created_at"
    )
    # Stored rows have a null fetched_at, so they sort before all feed rows.
    incoming = feed_rows.selectExpr("*", "true AS delivered")
    records = stored.unionByName(incoming, allowMissingColumns=True)
    key_counts = feed_rows.groupBy(*OBSERVATION_KEY).count()
    hot_keys = checkpoint_df(key_counts.filter(f"count > {_BURST_ROWS}").drop("count"))
    if hot_keys.isEmpty():
        return _versions(records)
    flagged = with_exists_flag(
        records, hot_keys, OBSERVATION_KEY, "feed_id", "in_burst"
    )
    return _versions(flagged.filter("NOT in_burst")).union(
        _build_hot_key_versions(flagged.filter("in_burst"))
    )


def get_observations_as_of(
    observations: DataFrame, accepted: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the observations, to avoid look-ahead bias.

    A stored row is visible from ``created_at`` and an accepted feed row from ``landed_at``, no
    matter how much earlier it was fetched. As in a merge, the most recently fetched visible row
    takes precedence.
    """
    stored = observations.filter(f"created_at <= {literal(as_of)}").selectExpr(
        *OBSERVATION_KEY, f"{finite_or_null('obs_value')} AS obs_value"
    )
    landed = accepted.filter(f"landed_at <= {literal(as_of)}").select(
        *OBSERVATION_KEY, "obs_value", "fetched_at", "feed_id"
    )
    return (
        stored.unionByName(landed, allowMissingColumns=True)
        .groupBy(*OBSERVATION_KEY)
        .agg(*named_columns(obs_value="max_by(obs_value, struct(fetched_at, feed_id))"))
    )


def find_missed_feature_revisions(
    observations: DataFrame, latest_revisions: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the existing feature values that the latest revisions change.

    ``missed`` flags changes outside the incremental lookback, which only a full refresh would store.
    """
    outside_lookback = (
        f"lead(month_start, {LOOKBACK_MONTHS + 1}) {PANEL_WINDOW} IS NOT NULL"
    )
    old_features = compute_macro_features(observations).selectExpr(
        "*", f"{outside_lookback} AS missed"
    )
    stack_args = comma_join(
        f"'{name}', double(old.{name}), double(new.{name})" for name in FEATURES
    )
    exceeds_tolerance = f"abs(new_value - old_value) > {tolerance}"
    return (
        old_features.alias("old")
        .join(
            compute_macro_features(observations, revisions=latest_revisions).alias(
                "new"
            ),
            MONTH_KEY,
        )
        .selectExpr(
            *MONTH_KEY,
            f"stack({len(FEATURES)}, {stack_args}) AS (feature, old_value, new_value)",
            "missed",
        )
        .filter(f"isnull(old_value) != isnull(new_value) OR {exceeds_tolerance}")
    )


def _versions(records: DataFrame) -> DataFrame:
    """Build versions with one shuffle and a sort per key. Keys without feed rows keep all rows."""
    window = f"PARTITION BY {comma_join(OBSERVATION_KEY)} ORDER BY fetched_at, feed_id"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    is_repeat = f"obs_value <=> lag(obs_value) OVER ({window}) AND lag(true, 1, false) OVER ({window})"
    return (
        records.select(
            "*",
            *named_columns(
                revised=f"max(delivered) OVER ({full_window})", is_repeat=is_repeat
            ),
        )
        .filter("revised IS NULL OR NOT is_repeat")
        .selectExpr(
            *OBSERVATION_KEY,
            f"IF(revised, row_number() OVER ({window}), 1) AS version_no",
            "obs_value",
            "coalesce(fetched_at, created_at) AS valid_from",
            f"lead(fetched_at) OVER ({window}) AS valid_to",
        )
    )


def _build_hot_key_versions(records: DataFrame) -> DataFrame:
    """Like `_versions`, but for hot keys with too many feed rows for a single task."""
    changes = (
        _with_fetch_order_neighbours(records)
        .filter("previous IS NULL OR obs_value IS DISTINCT FROM previous.obs_value")
        .select(*records.columns)
    )
    return _with_fetch_order_neighbours(changes).selectExpr(
        *OBSERVATION_KEY,
        "int(place) AS version_no",
        "obs_value",
        "coalesce(fetched_at, created_at) AS valid_from",
        "next.fetched_at AS valid_to",
    )


def _with_fetch_order_neighbours(records: DataFrame) -> DataFrame:
    """Add each row's position and its previous and next rows in fetch order.

    The buckets are sampled range partitions of equal size, which split even a single hot key.
    """
    order = ["fetched_at", "feed_id"]
    partitioned = records.repartitionByRange(*OBSERVATION_KEY, *order)
    bucketed = checkpoint_df(
        partitioned.selectExpr("*", "spark_partition_id() AS range_no")
    )
    return with_neighbours(
        bucketed, OBSERVATION_KEY, order, "range_no", carried=["obs_value"]
    )

"""Streaming aggregations of the feed: month-end values, revisions and load counts.

Each ``track_`` job upserts its updated aggregates into a table, and the matching ``read_`` function
returns the result. The catalog is joined only at read time. This avoids a join per micro-batch, and
a series added to the catalog late still appears with its full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from macroloom.functions.dates import MICROS_PER_SECOND, utc_date
from macroloom.functions.sql import named_columns
from macroloom.operators.catalog import with_catalog_flag
from macroloom.operators.feed import IS_ACCEPTED, parse_feed
from macroloom.schemas import OBSERVATION_KEY, SERIES_KEY, KeyedTable
from macroloom.settings import DateRange
from macroloom.sources.store import Store
from macroloom.streaming.runner import upsert_stream_to_table

#: A row is late if it lands more than this many seconds after it was fetched.
LATE_AFTER_SECONDS = 3600

_SERIES_COLUMNS = {"panel_id": "bigint", "series_id": "string"}

_MONTH_ENDS = KeyedTable(
    "feed_month_ends",
    {
        **_SERIES_COLUMNS,
        "month_start": "date",
        "last_date": "date",
        "obs_value": "double",
    },
    key=[*SERIES_KEY, "month_start"],
)
_RELEASES = KeyedTable(
    "feed_releases",
    {
        **_SERIES_COLUMNS,
        "obs_date": "date",
        "n_deliveries": "bigint",
        "first_release": "double",
        "latest_release": "double",
    },
    key=OBSERVATION_KEY,
)
# Rows that fail row-level validation are counted together under an empty series id.
_LOADS = KeyedTable(
    "feed_loads",
    {
        **_SERIES_COLUMNS,
        "fetch_date": "date",
        "well_formed": "boolean",
        "n_rows": "bigint",
        "n_null": "bigint",
        "n_late": "bigint",
    },
    key=[*SERIES_KEY, "fetch_date", "well_formed"],
)


def track_month_ends(
    feed: DataFrame, store: Store, dates: DateRange
) -> DataStreamWriter:
    """Track the most recently fetched value of the last observation per series and month."""
    month_end_expr = "max_by(obs_value, struct(obs_date, fetched_at, feed_id))"
    month_ends_df = (
        parse_feed(feed, dates)
        .filter(IS_ACCEPTED)
        .groupBy(*SERIES_KEY, *named_columns(month_start="trunc(obs_date, 'month')"))
        .agg(*named_columns(last_date="max(obs_date)", obs_value=month_end_expr))
    )
    return upsert_stream_to_table(month_ends_df, store, _MONTH_ENDS)


def read_month_ends(store: Store) -> DataFrame:
    """Return the current month-end values of catalogued series. Months are never finalized."""
    return _read_catalogued_rows(store, _MONTH_ENDS)


def track_revisions(
    feed: DataFrame, store: Store, dates: DateRange
) -> DataStreamWriter:
    """Track the first and latest release of each observation delivered more than once."""
    releases_df = (
        parse_feed(feed, dates)
        .filter(IS_ACCEPTED)
        .dropDuplicates(["feed_id"])
        .groupBy(*OBSERVATION_KEY)
        .agg(
            *named_columns(
                n_deliveries="count(*)",
                first_release="min_by(obs_value, struct(fetched_at, feed_id))",
                latest_release="max_by(obs_value, struct(fetched_at, feed_id))",
            )
        )
        .filter("n_deliveries > 1")
    )
    return upsert_stream_to_table(releases_df, store, _RELEASES)


def read_revisions(store: Store) -> DataFrame:
    """Return the net revision of each redelivered observation of a catalogued series."""
    releases_df = _read_catalogued_rows(store, _RELEASES)
    return releases_df.selectExpr("*", "latest_release - first_release AS revision")


def track_loads(feed: DataFrame, store: Store, dates: DateRange) -> DataStreamWriter:
    """Count deduplicated feed rows by fetch date, regardless of how late they arrive."""
    delay_us = "unix_micros(landed_at) - unix_micros(fetched_at)"
    group_columns = named_columns(
        series_id=f"IF({IS_ACCEPTED}, series_id, '')",
        fetch_date=utc_date("fetched_at"),
        well_formed=IS_ACCEPTED,
    )
    counts_df = (
        parse_feed(feed.dropDuplicates(["feed_id"]), dates)
        .groupBy("panel_id", *group_columns)
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_null="count_if(obs_value IS NULL)",
                n_late=f"count_if({delay_us} > {LATE_AFTER_SECONDS * MICROS_PER_SECOND})",
            )
        )
    )
    return upsert_stream_to_table(counts_df, store, _LOADS)


def load_counts(store: Store) -> DataFrame:
    """Return total, rejected, missing-value and late row counts per panel and fetch date."""
    return (
        with_catalog_flag(
            store.table(_LOADS).read(), store.catalog.read(), spread_by="fetch_date"
        )
        .groupBy("panel_id", "fetch_date")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                n_rejected="sum(IF(well_formed AND catalogued, 0, n_rows))",
                n_missing="sum(IF(well_formed AND catalogued, n_null, 0))",
                n_late="sum(n_late)",
            )
        )
    )


def _read_catalogued_rows(store: Store, table: KeyedTable) -> DataFrame:
    return store.table(table).read().join(store.catalog.read(), SERIES_KEY, "left_semi")

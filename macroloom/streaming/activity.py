"""Sessionize the connection log stream by user and application.

Session windows are finalized at the watermark, but a late event may merge two sessions. The stream
therefore counts connections in tumbling windows (slots) as long as the session gap. A slot cannot
span two sessions, so slots are merged into sessions on read. Even a high-volume user needs only
one row per slot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from macroloom.functions.dates import MICROS_PER_SECOND, time_bucket
from macroloom.functions.sql import literal, named_columns
from macroloom.operators.connections import IS_PARSED, UNKNOWN, parse_log
from macroloom.schemas import KeyedTable
from macroloom.sources.store import Store
from macroloom.streaming.runner import upsert_stream_to_table

#: A gap longer than this between two connect events starts a new session.
MAX_GAP_SECONDS = 30 * 60

_ACTIVITY_SLOTS = KeyedTable(
    "activity_slots",
    {
        "username": "string",
        "application": "string",
        "slot": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "n_connections": "bigint",
    },
    key=["username", "application", "slot"],
)


def track_activity(log_df: DataFrame, store: Store) -> DataStreamWriter:
    """Count distinct connect events that have a username. Read with `activity_spells`."""
    group_columns = named_columns(
        application=f"coalesce(application, {literal(UNKNOWN)})",
        slot=time_bucket("logged_at", MAX_GAP_SECONDS),
    )
    slots_df = (
        parse_log(log_df)
        .filter(f"{IS_PARSED} AND event_type = 'connect' AND username IS NOT NULL")
        .select("line_id", "username", "application", "logged_at")
        .dropDuplicates(["line_id"])
        .groupBy("username", *group_columns)
        .agg(
            *named_columns(
                first_at="min(logged_at)",
                last_at="max(logged_at)",
                n_connections="count(*)",
            )
        )
    )
    return upsert_stream_to_table(slots_df, store, _ACTIVITY_SLOTS)


def activity_spells(store: Store) -> DataFrame:
    """Return all activity sessions so far, including those still open."""
    over_clause = "OVER (PARTITION BY username, application ORDER BY slot)"
    gap_us = f"unix_micros(first_at) - unix_micros(lag(last_at) {over_clause})"
    return (
        store.table(_ACTIVITY_SLOTS)
        .read()
        .selectExpr(
            "*", f"{gap_us} > {MAX_GAP_SECONDS * MICROS_PER_SECOND} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) {over_clause} AS spell")
        .groupBy("username", "application", "spell")
        .agg(
            *named_columns(
                first_at="min(first_at)",
                last_at="max(last_at)",
                n_connections="sum(n_connections)",
            )
        )
        .drop("spell")
    )

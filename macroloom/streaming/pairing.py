"""Match metadata responses to subsequent observation responses to detect incomplete syncs.

A stream-stream outer join would require a watermark and drop late rows. Instead, the job logs each
response without its payload and uses that log to recompute pairs for the time slots in each batch.
The log is append-only and partitioned by day, so a batch reads only the partitions it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from macroloom.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, time_bucket
from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.operators.payloads import HTTP_FAILED
from macroloom.operators.skew import salted_join
from macroloom.schemas import SERIES_KEY, KeyedTable, Table
from macroloom.settings import METADATA_ENDPOINT, OBSERVATIONS_ENDPOINT
from macroloom.sources.files import read_folders
from macroloom.sources.folders import Folder
from macroloom.sources.store import Store
from macroloom.streaming.runner import write_stream_to_store

MAX_WAIT_SECONDS = 30

_IS_CANDIDATE = f"endpoint = {literal(OBSERVATIONS_ENDPOINT)} AND NOT {HTTP_FAILED}"

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "panel_id": "bigint",
    "series_id": "string",
}

_RESPONSE_LOG = Table(
    "answer_log",
    {**_RESPONSE_COLUMNS, "fetched_at": "timestamp", "is_metadata": "boolean"},
)
_PAIRS = KeyedTable(
    "response_pairs",
    {**_RESPONSE_COLUMNS, "partner_id": "bigint", "wait_us": "bigint"},
    key=["response_id"],
)


def track_pairs(responses: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each metadata response with its match. ``partner_id`` is null while unmatched."""
    log_entries_df = (
        responses.selectExpr(
            "*", f"endpoint = {literal(METADATA_ENDPOINT)} AS is_metadata"
        )
        .filter(f"is_metadata OR ({_IS_CANDIDATE})")
        .select(*_RESPONSE_LOG.columns)
    )

    def process_batch(batch_df: DataFrame) -> None:
        log_folder = store.folder / _RESPONSE_LOG.name
        dated_df = batch_df.selectExpr(
            "*", f"{time_bucket('fetched_at', SECONDS_PER_DAY)} AS day"
        )
        dated_df.hint("rebalance", "day").write.partitionBy("day").parquet(
            log_folder.path, mode="append"
        )
        store.table(_PAIRS).upsert(
            pair_responses(
                filter_nearby_responses(log_folder, batch_df), arrived=batch_df
            )
        )

    return write_stream_to_store(log_entries_df, store, _PAIRS.name, process_batch)


def read_response_pairs(store: Store) -> DataFrame:
    """Return every metadata response with its match and the wait time in microseconds."""
    return store.table(_PAIRS).read()


def filter_nearby_responses(log_folder: Folder, arrived: DataFrame) -> DataFrame:
    """Read the log's day partitions within twice the maximum wait of any ``arrived`` response.

    Only distinct days are collected to the driver, so the list is bounded by the date range.
    """
    margin = f"INTERVAL {2 * MAX_WAIT_SECONDS} SECONDS"
    day_bounds = comma_join(
        time_bucket(f"fetched_at {sign} {margin}", SECONDS_PER_DAY) for sign in "-+"
    )
    days = arrived.selectExpr(f"explode(array({day_bounds}))").distinct().collect()
    partitions = [
        folder for (day,) in days if (folder := log_folder / f"day={day}").exists()
    ]
    return read_folders(log_folder.spark, partitions, _RESPONSE_LOG.ddl)


def pair_responses(log_df: DataFrame, arrived: DataFrame) -> DataFrame:
    """Recompute matches for the metadata responses that the ``arrived`` responses may affect.

    A match is the earliest observation response for the same series within the maximum wait. It is
    found with a running minimum over each slot's timestamps in descending order. This avoids a join
    explosion on high-volume series, and responses that share a timestamp take up only one row in
    the window. The log may contain duplicates.
    """
    slot_key = [*SERIES_KEY, "slot"]
    timestamp_key = [*slot_key, "fetched_at"]
    affected_slots_df = _assign_time_slots(arrived).select(*slot_key).distinct()
    nearby_df = _assign_time_slots(log_df).join(
        affected_slots_df, slot_key, "left_semi"
    )
    earliest_expr = f"""min(IF(candidate IS NULL, NULL, struct(fetched_at, candidate))) OVER (
        PARTITION BY {comma_join(slot_key)} ORDER BY fetched_at DESC ROWS UNBOUNDED PRECEDING)"""
    wait_us = "unix_micros(earliest.fetched_at) - unix_micros(fetched_at)"
    within_max_wait = f"{wait_us} <= {MAX_WAIT_SECONDS * MICROS_PER_SECOND}"
    matches_df = (
        nearby_df.groupBy(*timestamp_key)
        .agg(
            *named_columns(candidate="min(response_id) FILTER (WHERE NOT is_metadata)")
        )
        .selectExpr("*", f"{earliest_expr} AS earliest")
        .selectExpr(
            *timestamp_key,
            f"IF({within_max_wait}, earliest.candidate, NULL) AS partner_id",
            f"IF({within_max_wait}, {wait_us}, NULL) AS wait_us",
        )
    )
    metadata_df = nearby_df.filter("is_metadata").distinct()
    return salted_join(metadata_df, matches_df, timestamp_key, "response_id").select(
        *_PAIRS.columns
    )


def _assign_time_slots(df: DataFrame) -> DataFrame:
    """Assign responses to `MAX_WAIT_SECONDS` slots, replicating candidates to the previous slot."""
    slot = time_bucket("fetched_at", MAX_WAIT_SECONDS)
    slots = f"IF(is_metadata, array({slot}), array({slot} - 1, {slot}))"
    return df.selectExpr("*", f"explode({slots}) AS slot")

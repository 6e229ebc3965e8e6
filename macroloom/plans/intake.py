"""Raw data ingestion. Invalid rows are quarantined with their raw text and rejection reason."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.operators.connections import IS_PARSED, extract_log_events, parse_log
from macroloom.operators.feed import (
    IS_ACCEPTED,
    get_latest_accepted_rows,
    classify_feed,
    parse_feed,
    get_latest_records,
    deduplicate_feed,
)
from macroloom.operators.payloads import (
    SOURCE_NAME,
    decode_observations,
    size_decoding_tasks,
    explode_observations,
    filter_by_endpoint,
    reject_duplicate_dates,
)
from macroloom.operators.skew import lookup_join, with_group_aggregates
from macroloom.schemas import (
    API_RESPONSES,
    CONNECTION_LOG,
    OBSERVATION_FEED,
    OBSERVATION_KEY,
    SERIES_KEY,
    KeyedTable,
)
from macroloom.settings import OBSERVATIONS_ENDPOINT, DateRange
from macroloom.sources.scratch import cached, checkpoint_df, small_tasks
from macroloom.sources.store import Store

_PARSED_COLUMNS = {"obs_date": "date", "obs_value": "double", "verdict": "string"}

ACCEPTED_FEED = KeyedTable(
    "accepted_feed",
    {
        **{
            name: dtype
            for name, dtype in OBSERVATION_FEED.columns.items()
            if "_text" not in name
        },
        **_PARSED_COLUMNS,
    },
    key=["feed_id"],
)
FEED_QUARANTINE = KeyedTable(
    "feed_quarantine", {**OBSERVATION_FEED.columns, **_PARSED_COLUMNS}, key=["feed_id"]
)
RESPONSE_QUARANTINE = KeyedTable(
    "response_quarantine",
    {**API_RESPONSES.columns, "reason": "string"},
    key=["response_id"],
)
LOG_QUARANTINE = KeyedTable("log_quarantine", CONNECTION_LOG.columns, key=["line_id"])
REJECTED_BATCHES = KeyedTable(
    "refused_batches",
    {"batch_id": "bigint", "constraints": "array<string>"},
    key=["batch_id"],
)
QUARANTINE_TABLES = (
    FEED_QUARANTINE,
    RESPONSE_QUARANTINE,
    LOG_QUARANTINE,
    REJECTED_BATCHES,
)


@dataclass(frozen=True)
class MergeCounts:
    """Counts of observations submitted (changed or not) and inputs quarantined by a merge."""

    n_submitted: int
    n_quarantined: int


def validate_feed(store: Store, feed_df: DataFrame, dates: DateRange) -> None:
    """Split the feed into the typed accepted table and the quarantine table, without merging it."""
    with cached(classify_feed(feed_df, store.catalog.read(), dates)) as classified_df:
        store.table(FEED_QUARANTINE).upsert(classified_df.filter(f"NOT {IS_ACCEPTED}"))
        store.table(ACCEPTED_FEED).upsert(classified_df.filter(IS_ACCEPTED))


def merge_feed(
    store: Store, feed_df: DataFrame, dates: DateRange, run_time: datetime
) -> MergeCounts:
    """Upsert the most recently fetched accepted row for each key into the observations table."""
    with (
        small_tasks(store.spark),
        cached(
            classify_feed(feed_df, store.catalog.read(), dates, keep_copies=True)
        ) as classified_df,
    ):
        rejected_df = classified_df.filter(f"NOT {IS_ACCEPTED}").dropDuplicates(
            feed_df.columns
        )
        n_quarantined = store.table(FEED_QUARANTINE).upsert(rejected_df)
        return MergeCounts(
            _upsert_observations(
                store, get_latest_accepted_rows(classified_df), run_time
            ),
            n_quarantined,
        )


def load_batches(store: Store, feed_df: DataFrame, dates: DateRange) -> MergeCounts:
    """Commit each feed batch atomically, in the order the batches finished landing.

    Only rows outside the date range are filtered out first. Batches that violate the table's
    constraints are recorded in ``refused_batches``. The rest are combined into one upsert that is
    equivalent to applying them in order, so the number of jobs doesn't grow with the batch count.
    """
    parsed_df = parse_feed(deduplicate_feed(feed_df), dates)
    batch_rows_df = checkpoint_df(
        with_group_aggregates(
            parsed_df, ["batch_id"], "feed_id", created_at=("max", "landed_at")
        )
        .filter("verdict != 'out_of_range'")
        .select("batch_id", *OBSERVATION_KEY, "obs_value", "created_at")
    )
    rejected_batches_df = checkpoint_df(
        store.observations.refusals(batch_rows_df, "batch_id")
    )
    n_rejected = store.table(REJECTED_BATCHES).upsert(rejected_batches_df)
    latest_df = (
        lookup_join(
            batch_rows_df,
            rejected_batches_df,
            ["batch_id"],
            comma_join(OBSERVATION_KEY),
            "left",
        )
        .filter("constraints IS NULL")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            *named_columns(
                obs_value="max_by(obs_value, struct(created_at, batch_id))",
                delivery_id="max_by(batch_id, struct(created_at, batch_id))",
                fetched_at="max(created_at)",
                created_at="min(created_at)",
            )
        )
    )
    return MergeCounts(store.observations.upsert(latest_df), n_rejected)


def decode_responses(
    store: Store, responses_df: DataFrame, dates: DateRange
) -> DataFrame:
    """Decode well-formed observation responses into typed rows and quarantine the rest."""
    with size_decoding_tasks(responses_df):
        decoded_df = checkpoint_df(
            _clear_valid_payloads(_decode_distinct_responses(responses_df, dates))
        )
    _quarantine_responses(store, decoded_df)
    return explode_observations(decoded_df)


def merge_responses(
    store: Store, responses_df: DataFrame, dates: DateRange, run_time: datetime
) -> MergeCounts:
    """Upsert valid observation responses, accepting or rejecting each response as a whole.

    Unknown series are not rejected. They are added to the catalog with their ID as the title.
    """
    validated_df = reject_duplicate_dates(
        _decode_distinct_responses(responses_df, dates)
    )
    with (
        size_decoding_tasks(responses_df),
        cached(_clear_valid_payloads(validated_df)) as decoded_df,
    ):
        n_quarantined = _quarantine_responses(store, decoded_df)
        _register_new_series(
            store, decoded_df.filter("status = 'ok' AND size(points) > 0"), run_time
        )
        latest_df = get_latest_records(explode_observations(decoded_df), "response_id")
        return MergeCounts(
            _upsert_observations(store, latest_df, run_time), n_quarantined
        )


def parse_connection_log(store: Store, lines_df: DataFrame) -> DataFrame:
    """Parse connection log lines into events and quarantine the lines that fail to parse."""
    unparsed_df = (
        parse_log(lines_df).filter(f"NOT {IS_PARSED}").select(*lines_df.columns)
    )
    store.table(LOG_QUARANTINE).upsert(unparsed_df.distinct())
    return extract_log_events(lines_df)


def _decode_distinct_responses(responses_df: DataFrame, dates: DateRange) -> DataFrame:
    distinct_df = filter_by_endpoint(
        responses_df, OBSERVATIONS_ENDPOINT
    ).dropDuplicates(["response_id"])
    return decode_observations(distinct_df, dates)


def _clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.selectExpr(
        "* EXCEPT (payload)", "IF(status = 'ok', NULL, payload) AS payload"
    )


def _quarantine_responses(store: Store, decoded_df: DataFrame) -> int:
    rejected_df = decoded_df.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    return store.table(RESPONSE_QUARANTINE).upsert(rejected_df)


def _register_new_series(store: Store, df: DataFrame, run_time: datetime) -> None:
    new_series_df = (
        df.select(*SERIES_KEY)
        .distinct()
        .join(store.catalog.read(), SERIES_KEY, "left_anti")
    )
    default_cols = named_columns(
        title="series_id",
        source_name=literal(SOURCE_NAME),
        created_at=literal(run_time),
    )
    store.catalog.upsert(
        new_series_df.select(
            "*", *default_cols, *named_columns(frequency="NULL", units="NULL")
        )
    )


def _upsert_observations(store: Store, latest_df: DataFrame, run_time: datetime) -> int:
    return store.observations.upsert(
        latest_df.selectExpr("*", f"{literal(run_time)} AS created_at")
    )

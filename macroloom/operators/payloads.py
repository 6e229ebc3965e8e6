"""Decode the statistics API's JSON responses and validate series for loading.

A payload is accepted or rejected as a whole, so its observations stay in one array per response
until it has been validated. An invalid payload gets an error status; it never fails the job.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.parsing import parse_date, parse_number
from macroloom.functions.sql import literal, evaluate_once
from macroloom.operators.ordering import first_row_per_group
from macroloom.operators.packed import repartition_for_compute
from macroloom.operators.skew import never_broadcast, salted_join
from macroloom.schemas import MAX_COLUMN_LENGTHS, SERIES_KEY
from macroloom.settings import METADATA_ENDPOINT, OBSERVATIONS_ENDPOINT, DateRange
from macroloom.sources.scratch import small_tasks

# The fields read from each payload type. "seriess" is the API's own spelling.
METADATA_PAYLOAD_SCHEMA = (
    "seriess: array<struct<id:string, title:string, frequency:string, units:string>>"
)
OBSERVATIONS_PAYLOAD_SCHEMA = "observations: array<struct<date:string, value:string>>"

SOURCE_NAME = "API"
HTTP_FAILED = "(http_status IS NULL OR http_status >= 400)"
NEWEST_FIRST = "fetched_at DESC, response_id DESC"

# About a million observations, few enough for one task to sort.
_TASK_PAYLOAD_BYTES = 32 << 20


def size_decoding_tasks(responses: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks by total payload bytes, computed eagerly."""
    n_bytes = responses.selectExpr("sum(octet_length(payload))").first()[0] or 0
    return small_tasks(responses.sparkSession, math.ceil(n_bytes / _TASK_PAYLOAD_BYTES))


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(f"endpoint = {literal(endpoint)}")


def get_latest_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return each series' latest response from an endpoint, with no fallback to older ones."""
    return first_row_per_group(
        filter_by_endpoint(responses, endpoint), SERIES_KEY, NEWEST_FIRST
    )


def decode_metadata(responses: DataFrame) -> DataFrame:
    """Add a ``status`` to each response and, if it is 'ok', a ``metadata`` catalog entry.

    The entry's series ID comes from the payload and may differ from the requested ID.
    """
    exceeds_max_length = " OR ".join(
        f"length(metadata.{column}) > {limit}"
        for column, limit in MAX_COLUMN_LENGTHS.items()
    )
    return (
        _with_parsed_body(responses, METADATA_PAYLOAD_SCHEMA)
        .selectExpr(
            "*",
            "get(body.seriess, 0) AS entry",
            f"""struct(entry.id AS series_id,
                       coalesce(nullif(entry.title, ''), entry.id) AS title,
                       entry.frequency AS frequency,
                       entry.units AS units,
                       {literal(SOURCE_NAME)} AS source_name) AS metadata""",
        )
        .selectExpr(
            "* EXCEPT (body, entry, metadata)",
            f"""CASE WHEN {HTTP_FAILED} THEN 'http_error'
                     WHEN body IS NULL OR exists(body.seriess, x -> x IS NULL) THEN 'bad_json'
                     WHEN metadata.series_id IS NULL THEN 'no_metadata'
                     WHEN {exceeds_max_length} THEN 'too_long'
                     ELSE 'ok' END AS status""",
            "IF(status = 'ok', metadata, NULL) AS metadata",
        )
    )


def decode_observations(responses: DataFrame, dates: DateRange) -> DataFrame:
    """Add each response's ``status`` and ``points``, the parsed observations within ``dates``.

    An unparseable value becomes null and its row is kept. An unparseable date rejects the whole
    response, and a rejected response has no points.
    """
    point_expr = f"struct({parse_date('x.date')} AS obs_date, {parse_number('x.value')} AS obs_value)"
    in_range = (
        f"x.obs_date >= {literal(dates.start)} AND x.obs_date <= {literal(dates.end)}"
    )
    return (
        _with_parsed_body(responses, OBSERVATIONS_PAYLOAD_SCHEMA)
        .selectExpr(
            "*",
            evaluate_once(f"transform(body.observations, x -> {point_expr})", "typed"),
        )
        .selectExpr(
            "* EXCEPT (body, typed)",
            f"""CASE WHEN {HTTP_FAILED} THEN 'http_error'
                     WHEN body IS NULL THEN 'bad_json'
                     WHEN exists(typed, x -> x.obs_date IS NULL) THEN 'bad_date'
                     ELSE 'ok' END AS status""",
            f"coalesce(IF(status = 'ok', filter(typed, x -> {in_range}), NULL), array()) AS points",
        )
    )


def reject_duplicate_dates(decoded: DataFrame) -> DataFrame:
    """Set the status to 'repeated_date' for responses with duplicate observation dates."""
    has_duplicates = "size(array_distinct(points.obs_date)) < size(points)"
    return decoded.withColumn(
        "status", F.expr(f"IF({has_duplicates}, 'repeated_date', status)")
    )


def explode_observations(decoded: DataFrame) -> DataFrame:
    """Explode responses with status 'ok' into one row per observation."""
    return decoded.filter("status = 'ok'").selectExpr(
        "response_id", *SERIES_KEY, "fetched_at", "inline(points)"
    )


def validate_requested_series(
    requests: DataFrame, responses: DataFrame, catalog: DataFrame, dates: DateRange
) -> DataFrame:
    """Return one row per requested series with its ``status``, ``reason`` and data to load.

    A series is 'ok' if its latest responses from both endpoints are valid, it has no duplicate
    dates, and its rows have a catalog entry, either already stored or from its own metadata.
    """
    # Payloads compress so well that size-based partitioning would create far too few tasks.
    requested_keys = repartition_for_compute(
        requests.select(*SERIES_KEY).distinct(), *SERIES_KEY
    )

    def join_latest_responses(endpoint: str) -> DataFrame:
        latest = never_broadcast(get_latest_responses(responses, endpoint))
        return requested_keys.join(latest, SERIES_KEY, "left")

    metadata = decode_metadata(join_latest_responses(METADATA_ENDPOINT)).selectExpr(
        *SERIES_KEY, "status AS metadata_status", "metadata"
    )
    observations = reject_duplicate_dates(
        decode_observations(join_latest_responses(OBSERVATIONS_ENDPOINT), dates)
    )
    catalog_keys = catalog.selectExpr(*SERIES_KEY, "true AS catalogued").distinct()
    return (
        observations.withColumnRenamed("status", "points_status")
        .join(never_broadcast(metadata), SERIES_KEY)
        .join(never_broadcast(catalog_keys), SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            """CASE WHEN metadata_status != 'ok' THEN 'metadata_failed'
                    WHEN points_status = 'repeated_date' THEN 'repeated_date'
                    WHEN points_status != 'ok' THEN 'observations_failed'
                    WHEN size(points) > 0 AND metadata.series_id != series_id
                         AND catalogued IS NULL THEN 'unknown_series'
                    ELSE 'ok' END AS status""",
            """CASE status WHEN 'ok' THEN NULL
                           WHEN 'metadata_failed' THEN metadata_status
                           WHEN 'observations_failed' THEN points_status
                           ELSE status END AS reason""",
            "IF(status = 'ok', size(points), 0L) AS n_submitted",
            "metadata",
            "response_id",
            "fetched_at",
            "points",
        )
    )


def build_load_report(requests: DataFrame, validated_series: DataFrame) -> DataFrame:
    """Join each request to its series' validation result. Duplicate requests share a result."""
    outcomes = validated_series.select(*SERIES_KEY, "status", "reason", "n_submitted")
    return salted_join(requests, outcomes, SERIES_KEY, spread_by="request_id").select(
        "request_id", *SERIES_KEY, "status", "reason", "n_submitted"
    )


def _with_parsed_body(responses: DataFrame, payload_schema: str) -> DataFrame:
    """Parse the payload into ``body``, null unless it is a single JSON object matching the schema.

    ``from_json`` stops after the first value and ignores trailing text. Wrapping the payload in an
    envelope exposes such text, because it makes the envelope malformed.
    """
    envelope_expr = f"""from_json(
        concat('{{"bodies": [', payload, '], "closed": true}}'),
        'bodies array<struct<{payload_schema}>>, closed boolean, unreadable string',
        map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'unreadable'))"""
    is_valid = (
        "envelope.unreadable IS NULL AND envelope.closed AND size(envelope.bodies) = 1"
    )
    return responses.selectExpr(
        "*", evaluate_once(envelope_expr, "envelope")
    ).selectExpr(
        "* EXCEPT (envelope)", f"IF({is_valid}, envelope.bodies[0], NULL) AS body"
    )

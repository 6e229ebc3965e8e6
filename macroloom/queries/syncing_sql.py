"""DuckDB SQL for the fetch, decode and sync queries."""

from macroloom.queries.features_sql import features_sql, features_view_sql
from macroloom.queries.feed_sql import (
    IN_DATE_RANGE,
    RUN_TIME,
    parse_date_sql,
    parse_number_sql,
    upsert_observations_sql,
)


def _listed(endpoint: str, array_key: str) -> str:
    """Build SQL for an endpoint's distinct responses with their items and any HTTP/JSON error."""
    return f"""
    WITH parsed AS (
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
        FROM api_responses WHERE endpoint = '{endpoint}')
    SELECT response_id, panel_id, series_id, fetched_at,
           coalesce(json_extract(body, '$.{array_key}[*]'), []) AS items,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT'
                     OR json_type(body, '$.{array_key}') NOT IN ('NULL', 'ARRAY')
                     OR len([t FOR t IN json_type(body, '$.{array_key}[*]') IF t != 'OBJECT']) > 0
                     THEN 'bad_json' END AS fault
    FROM parsed"""


LATEST_RESPONSES = """
SELECT DISTINCT ON (panel_id, series_id, endpoint) *
FROM api_responses ORDER BY fetched_at DESC, response_id DESC
"""

FETCHED_RESPONSES = f"""
SELECT panel_id, series_id, endpoint,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
            ELSE 'ok' END AS outcome,
       http_status, CASE WHEN http_status < 400 THEN payload END AS payload
FROM (SELECT DISTINCT panel_id, series_id, unnest(['series', 'series/observations']) AS endpoint
      FROM sync_requests)
LEFT JOIN ({LATEST_RESPONSES}) USING (panel_id, series_id, endpoint)
"""

DECODED_METADATA = f"""
WITH entries AS (
    SELECT *, items[1] ->> 'id' AS id, items[1] ->> 'title' AS name,
           items[1] ->> 'frequency' AS spacing, items[1] ->> 'units' AS measure
    FROM ({_listed("series", "seriess")}))
SELECT response_id, panel_id, series_id AS requested_id,
       coalesce(fault, CASE WHEN id IS NULL THEN 'no_metadata'
                            WHEN length(id) > 64 OR length(name) > 512 OR length(spacing) > 128
                                 OR length(measure) > 128 THEN 'too_long'
                            ELSE 'ok' END) AS status,
       CASE WHEN status = 'ok' THEN id END AS series_id,
       CASE WHEN status = 'ok' THEN coalesce(nullif(name, ''), id) END AS title,
       CASE WHEN status = 'ok' THEN spacing END AS frequency,
       CASE WHEN status = 'ok' THEN measure END AS units,
       CASE WHEN status = 'ok' THEN 'API' END AS source_name
FROM entries
"""

_OBSERVATION_RESPONSES = f"""
WITH lists AS MATERIALIZED (FROM ({_listed("series/observations", "observations")})
                            WHERE fault IS NULL),
elements AS MATERIALIZED (
    SELECT response_id, {parse_date_sql("(item ->> 'date')")} AS obs_date,
           {parse_number_sql("(item ->> 'value')")} AS obs_value
    FROM (SELECT response_id, unnest(items) AS item FROM lists)),
valid AS (
    SELECT * EXCLUDE (items, fault) FROM lists
    WHERE response_id NOT IN (SELECT response_id FROM elements WHERE obs_date IS NULL)),
points AS (FROM elements WHERE {IN_DATE_RANGE})
"""

DECODED_OBSERVATIONS = f"""{_OBSERVATION_RESPONSES}
SELECT response_id, panel_id, series_id, obs_date, obs_value
FROM valid JOIN points USING (response_id)
"""

VALID_OBSERVATION_RESPONSES = f"""{_OBSERVATION_RESPONSES}
SELECT valid.*, count(obs_date) AS n_points, count(DISTINCT obs_date) AS n_dates
FROM valid LEFT JOIN points USING (response_id) GROUP BY ALL
"""

REQUESTS_WITH_STATUS = f"""
WITH newest AS (SELECT response_id FROM ({LATEST_RESPONSES}))
SELECT r.*,
       CASE WHEN m.status IS DISTINCT FROM 'ok' THEN 'metadata_failed'
            WHEN n_points IS NULL THEN 'observations_failed'
            WHEN n_dates < n_points THEN 'repeated_date'
            WHEN n_points > 0 AND m.series_id != r.series_id AND NOT EXISTS (
                     FROM series_catalog c
                     WHERE c.panel_id = r.panel_id AND c.series_id = r.series_id)
                 THEN 'unknown_series'
            ELSE 'ok' END AS status,
       n_points, o.response_id, m.series_id AS catalogued_as, title, frequency, units, source_name
FROM sync_requests r
LEFT JOIN (FROM ({DECODED_METADATA}) SEMI JOIN newest USING (response_id)) m
    ON m.panel_id = r.panel_id AND m.requested_id = r.series_id
LEFT JOIN (FROM ({VALID_OBSERVATION_RESPONSES}) SEMI JOIN newest USING (response_id)) o
    ON o.panel_id = r.panel_id AND o.series_id = r.series_id
"""

SYNC_LOAD_REPORT = f"""
SELECT request_id, panel_id, series_id, status,
       CASE WHEN status = 'ok' THEN n_points ELSE 0 END AS n_submitted
FROM ({REQUESTS_WITH_STATUS})
"""

SUBMITTED_OBSERVATIONS = f"""
SELECT *, response_id AS source_id FROM ({DECODED_OBSERVATIONS})
WHERE response_id IN (SELECT response_id FROM ({REQUESTS_WITH_STATUS}) WHERE status = 'ok')
"""

SYNCED_OBSERVATIONS = f"SELECT * EXCLUDE (source_id) FROM ({upsert_observations_sql(SUBMITTED_OBSERVATIONS)})"

# New rows can be assigned any unused catalog_id, so this query leaves it null.
SYNCED_CATALOG = f"""
WITH entries AS (
    SELECT DISTINCT ON (panel_id, catalogued_as)
           panel_id, catalogued_as AS series_id, title, frequency, units, source_name
    FROM ({REQUESTS_WITH_STATUS}) WHERE status = 'ok' ORDER BY request_id DESC)
SELECT e.*, catalog_id, coalesce(created_at, {RUN_TIME}) AS created_at
FROM entries e LEFT JOIN series_catalog USING (panel_id, series_id)
UNION ALL BY NAME
FROM series_catalog ANTI JOIN entries USING (panel_id, series_id)
"""

SYNC_FAILURE_AND_RESUME = f"""
WITH attempts AS (
    SELECT request_id, panel_id, series_id,
           CASE WHEN bool_and(status = 'ok') OVER (PARTITION BY panel_id ORDER BY request_id) THEN 1
                WHEN status = 'ok' THEN 2 END AS committed_in
    FROM ({REQUESTS_WITH_STATUS}))
SELECT attempts.*,
       coalesce(CASE WHEN min(committed_in) OVER (PARTITION BY panel_id, series_id) = 1
                     THEN n_after ELSE n_before END, 0) AS rows_after_stop,
       coalesce(n_after, 0) AS rows_after_resume
FROM attempts
LEFT JOIN (SELECT panel_id, series_id, count(*) AS n_before FROM observations GROUP BY ALL)
    USING (panel_id, series_id)
LEFT JOIN (SELECT panel_id, series_id, count(*) AS n_after
           FROM ({SYNCED_OBSERVATIONS}) GROUP BY ALL)
    USING (panel_id, series_id)
"""

# A new store has an empty catalog.
BOOTSTRAPPED_FEATURES_VIEW = f"""
WITH series_catalog AS (SELECT 0 AS panel_id, '' AS series_id WHERE false),
synced AS MATERIALIZED ({SUBMITTED_OBSERVATIONS})
{features_view_sql("synced", features_sql("synced"))}
"""

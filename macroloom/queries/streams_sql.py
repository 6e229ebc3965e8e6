"""DuckDB batch SQL for the final output of each streaming job."""

from macroloom.queries.feed_sql import (
    ACCEPTED_FEED,
    CLASSIFIED_FEED,
    MERGED_OBSERVATIONS,
)
from macroloom.queries.syncing_sql import (
    DECODED_OBSERVATIONS,
    VALID_OBSERVATION_RESPONSES,
)
from macroloom.queries.usage_sql import CONNECTION_EVENTS

LOADED_RESPONSES = f"""
SELECT DISTINCT ON (panel_id, series_id, obs_date)
       panel_id, series_id, obs_date, obs_value, response_id
FROM ({DECODED_OBSERVATIONS})
JOIN ({VALID_OBSERVATION_RESPONSES}) USING (response_id, panel_id, series_id)
WHERE n_points = n_dates ORDER BY fetched_at DESC, response_id DESC
"""

RESPONSE_PAIRS = """
SELECT DISTINCT ON (m.response_id) m.response_id, m.panel_id, m.series_id,
       o.response_id AS partner_id, epoch_us(o.fetched_at) - epoch_us(m.fetched_at) AS wait_us
FROM (FROM api_responses WHERE endpoint = 'series') m
LEFT JOIN (FROM api_responses WHERE endpoint = 'series/observations' AND http_status < 400) o
    ON o.panel_id = m.panel_id AND o.series_id = m.series_id
       AND epoch_us(o.fetched_at) - epoch_us(m.fetched_at) BETWEEN 0 AND 30000000
ORDER BY o.fetched_at, o.response_id
"""

LOADED_FEED = f"""
SELECT panel_id, series_id, obs_date, obs_value, source_id AS last_feed_id
FROM ({MERGED_OBSERVATIONS})
"""

FEED_MONTH_ENDS = f"""
SELECT DISTINCT ON (panel_id, series_id, month_start) panel_id, series_id,
       date_trunc('month', obs_date)::DATE AS month_start, obs_date AS last_date, obs_value
FROM ({ACCEPTED_FEED}) ORDER BY obs_date DESC, fetched_at DESC, feed_id DESC
"""

FEED_REVISIONS = f"""
SELECT panel_id, series_id, obs_date, count(*) AS n_deliveries,
       first(obs_value ORDER BY fetched_at, feed_id) AS first_release,
       last(obs_value ORDER BY fetched_at, feed_id) AS latest_release,
       latest_release - first_release AS revision
FROM ({ACCEPTED_FEED}) GROUP BY panel_id, series_id, obs_date HAVING n_deliveries > 1
"""

LOAD_COUNTS = f"""
SELECT panel_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS n_rows,
       count(*) FILTER (verdict != 'accepted') AS n_rejected,
       count(*) FILTER (verdict = 'accepted' AND obs_value IS NULL) AS n_missing,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS n_late
FROM ({CLASSIFIED_FEED}) GROUP BY panel_id, fetch_date
"""

ACTIVITY_SPELLS = f"""
WITH connects AS (
    SELECT username, coalesce(application, '[unknown]') AS application, logged_at, count(*) AS n
    FROM ({CONNECTION_EVENTS}) WHERE event_type = 'connect' AND username IS NOT NULL GROUP BY ALL),
openings AS (
    SELECT username, application, logged_at AS first_at FROM connects
    QUALIFY coalesce(epoch_ms(logged_at) - epoch_ms(lag(logged_at) OVER (
        PARTITION BY username, application ORDER BY logged_at)) > 1800000, true))
SELECT c.username, c.application, first_at, max(logged_at) AS last_at,
       sum(n)::BIGINT AS n_connections
FROM connects c ASOF JOIN openings o
    ON c.username = o.username AND c.application = o.application AND logged_at >= first_at
GROUP BY ALL
"""

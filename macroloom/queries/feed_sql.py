"""DuckDB SQL for feed validation, merges and revision tracking."""

from macroloom.queries.research_sql import FINITE_VALUE, monthly_long_sql
from macroloom.settings import RESEARCH_SERIES

RUN_TIME = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
IN_DATE_RANGE = "obs_date BETWEEN DATE '1945-01-01' AND DATE '2025-03-31'"


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'
                     THEN try_cast({expr} AS DATE) END"""


def parse_number_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND isfinite(try_cast(trim({expr}) AS DOUBLE))
                     THEN try_cast(trim({expr}) AS DOUBLE) END"""


def upsert_observations_sql(source_sql: str) -> str:
    """Build SQL for the observations after an upsert. Source rows must have a ``source_id``."""
    return f"""
    SELECT panel_id, series_id, obs_date,
           CASE WHEN source_id IS NULL THEN o.obs_value ELSE i.obs_value END AS obs_value,
           coalesce(o.created_at, {RUN_TIME}) AS created_at, source_id
    FROM observations o FULL JOIN ({source_sql}) i USING (panel_id, series_id, obs_date)"""


CLASSIFIED_FEED = f"""
SELECT *, {parse_date_sql("date_text")} AS obs_date, {parse_number_sql("value_text")} AS obs_value,
       CASE WHEN series_id IS NULL OR date_text IS NULL THEN 'missing_field'
            WHEN length(series_id) > 64 THEN 'id_too_long'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN NOT {IN_DATE_RANGE} THEN 'out_of_range'
            WHEN NOT EXISTS (FROM series_catalog c
                             WHERE c.panel_id = f.panel_id AND c.series_id = f.series_id)
                 THEN 'unknown_series'
            ELSE 'accepted' END AS verdict
FROM (SELECT DISTINCT * FROM observation_feed) f
"""

ACCEPTED_FEED = f"FROM ({CLASSIFIED_FEED}) WHERE verdict = 'accepted'"

LATEST_ACCEPTED_FEED = f"""
SELECT DISTINCT ON (panel_id, series_id, obs_date) *, feed_id AS source_id
FROM ({ACCEPTED_FEED}) ORDER BY fetched_at DESC, feed_id DESC
"""

MERGED_OBSERVATIONS = upsert_observations_sql(LATEST_ACCEPTED_FEED)

FEED_VALIDATE = f"""
SELECT feed_id, panel_id, series_id, obs_date, obs_value, verdict FROM ({CLASSIFIED_FEED})
"""

FEED_BATCH_CHECK = f"""
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (verdict IN ('missing_field', 'id_too_long', 'bad_date')) AS n_column_faults,
       count(*) FILTER (verdict = 'unknown_series') AS n_orphans,
       count(*) FILTER (verdict = 'accepted' AND occurrence = 2) AS n_repeated_keys,
       n_column_faults = 0 AND n_orphans = 0 AND n_repeated_keys = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, verdict, panel_id, series_id, obs_date)
                    AS occurrence
      FROM ({CLASSIFIED_FEED}))
GROUP BY batch_id
"""

ORPHAN_SERIES = """
SELECT panel_id, series_id, count(DISTINCT feed_id) AS n_rows,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM observation_feed ANTI JOIN series_catalog USING (panel_id, series_id)
WHERE series_id IS NOT NULL GROUP BY panel_id, series_id
"""

DUPLICATE_KEYS = """
SELECT batch_id, panel_id, series_id, date_text, count(DISTINCT feed_id) AS n_rows,
       min(feed_id) AS first_feed_id, max(feed_id) AS last_feed_id,
       count(DISTINCT [value_text]) > 1 AS conflicting
FROM observation_feed WHERE series_id IS NOT NULL AND date_text IS NOT NULL
GROUP BY batch_id, panel_id, series_id, date_text HAVING n_rows > 1
"""

REVISION_REPORT = f"""
SELECT panel_id, series_id,
       count(*) FILTER (obs_id IS NULL) AS n_new,
       count(obs_id) FILTER (held IS NOT DISTINCT FROM obs_value) AS n_unchanged,
       count(obs_id) FILTER (held != obs_value) AS n_revised,
       count(obs_id) FILTER (held IS NULL AND obs_value IS NOT NULL) AS n_filled,
       count(obs_id) FILTER (held IS NOT NULL AND obs_value IS NULL) AS n_nulled,
       max(abs(obs_value - held)) FILTER (held != obs_value) AS max_abs_revision,
       min(obs_date) FILTER (obs_id IS NOT NULL AND held IS DISTINCT FROM obs_value)
           AS oldest_changed_date
FROM ({LATEST_ACCEPTED_FEED})
LEFT JOIN (SELECT panel_id, series_id, obs_date, obs_id, {FINITE_VALUE} AS held FROM observations)
    USING (panel_id, series_id, obs_date)
GROUP BY panel_id, series_id
"""

REVISION_HISTORY = f"""
WITH entries AS (
    SELECT panel_id, series_id, obs_date, {FINITE_VALUE} AS obs_value, created_at AS valid_from,
           0 AS origin, 0 AS feed_id
    FROM observations
    UNION ALL
    SELECT panel_id, series_id, obs_date, obs_value, fetched_at, 1, feed_id FROM ({ACCEPTED_FEED})),
versions AS (
    FROM entries
    WINDOW w AS (PARTITION BY panel_id, series_id, obs_date ORDER BY origin, valid_from, feed_id)
    QUALIFY row_number() OVER w = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER w)
SELECT panel_id, series_id, obs_date, (row_number() OVER w)::INT AS version_no, obs_value,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY panel_id, series_id, obs_date ORDER BY origin, valid_from, feed_id)
"""

OBSERVATIONS_AS_KNOWN = f"""
SELECT DISTINCT ON (panel_id, series_id, obs_date) panel_id, series_id, obs_date, obs_value
FROM (SELECT panel_id, series_id, obs_date, {FINITE_VALUE} AS obs_value, created_at AS landed_at
      FROM observations UNION ALL BY NAME {ACCEPTED_FEED})
WHERE landed_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
ORDER BY fetched_at DESC NULLS LAST, feed_id DESC
"""

LOADED_BATCHES = f"""
WITH timed AS (SELECT *, max(landed_at) OVER (PARTITION BY batch_id) AS due FROM ({CLASSIFIED_FEED})),
writes AS (
    SELECT panel_id, series_id, obs_date, min(due) AS first_due,
           last(obs_value ORDER BY due, batch_id) AS written,
           last(batch_id ORDER BY due, batch_id) AS last_batch_id
    FROM timed
    WHERE verdict = 'accepted'
      AND batch_id IN (SELECT batch_id FROM ({FEED_BATCH_CHECK}) WHERE passed)
    GROUP BY ALL)
SELECT panel_id, series_id, obs_date, if(last_batch_id IS NULL, obs_value, written) AS obs_value,
       coalesce(created_at, first_due) AS created_at, last_batch_id
FROM observations FULL JOIN writes USING (panel_id, series_id, obs_date)
"""

READS_AFTER_MERGE = f"""
WITH merged AS MATERIALIZED (
    SELECT panel_id, series_id, obs_date, obs_value FROM ({MERGED_OBSERVATIONS}))
SELECT 'series' AS read_name, * FROM merged WHERE series_id IN {RESEARCH_SERIES}
UNION ALL SELECT 'dates', * FROM merged WHERE obs_date BETWEEN '2024-12-01' AND '2025-03-31'
UNION ALL SELECT 'requested', * FROM merged SEMI JOIN sync_requests USING (panel_id, series_id)
UNION ALL SELECT 'monthly', panel_id, series_id, month_start, obs_value
          FROM ({monthly_long_sql("merged")}) WHERE series_id = 'GDPC1'
"""

"""DuckDB SQL for the query usage and connection reports."""


def _round_to_hundredths(column: str) -> str:
    return f"try_cast(round(try_cast({column}::VARCHAR AS DECIMAL(38,19)), 2) AS DECIMAL(20,2))"


ATTRIBUTED_STATEMENTS = f"""
SELECT rolname AS username, datname AS database_name, calls, rows_returned,
       {_round_to_hundredths("total_exec_time")} AS total_exec_ms,
       {_round_to_hundredths("mean_exec_time")} AS mean_exec_ms,
       shared_blks_hit, shared_blks_read, temp_blks_written, query_text
FROM statement_stats JOIN db_roles ON role_oid = userid JOIN db_databases ON db_oid = dbid
WHERE datname = 'research'
"""

USER_QUERY_USAGE = f"""
SELECT * EXCLUDE (query_text), left(query_text, 500) AS query_sample FROM ({ATTRIBUTED_STATEMENTS})
"""

USER_USAGE_SUMMARY = f"""
WITH totals AS (
    SELECT username, count(*) AS query_patterns, sum(calls)::BIGINT AS total_calls,
           sum(rows_returned)::BIGINT AS total_rows_returned,
           sum(total_exec_ms)::DECIMAL(30,2) AS total_exec_ms,
           (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents)))
               * 0.01)::DECIMAL(20,2) AS avg_mean_exec_ms,
           sum(shared_blks_read)::BIGINT AS shared_blocks_read,
           sum(temp_blks_written)::BIGINT AS temp_blocks_written
    FROM (SELECT *, (mean_exec_ms * 100)::HUGEINT AS cents FROM ({ATTRIBUTED_STATEMENTS}))
    GROUP BY username)
SELECT *, rank() OVER (ORDER BY total_exec_ms DESC NULLS FIRST) AS cost_rank
FROM totals ORDER BY cost_rank
"""

COSTLIEST_QUERIES = f"""
SELECT username, calls, rows_returned, total_exec_ms, mean_exec_ms, query_sample,
       rank() OVER (ORDER BY total_exec_ms DESC NULLS FIRST) AS cost_rank
FROM ({USER_QUERY_USAGE}) ORDER BY cost_rank
"""

RELATION_USAGE = rf"""
SELECT relation_name, count(*) AS n_statements, count(DISTINCT username) AS n_users,
       sum(calls)::BIGINT AS total_calls, sum(total_exec_ms)::DECIMAL(30,2) AS total_exec_ms
FROM (SELECT *, unnest(list_distinct([lower(name) FOR name IN regexp_extract_all(
                    query_text, '\b(?i:from|join|into)[[:space:]]+([\w.]+)', 1)])) AS relation_name
      FROM ({ATTRIBUTED_STATEMENTS}))
GROUP BY relation_name
"""

CONNECTION_EVENTS = r"""
WITH heads AS (
    SELECT DISTINCT line_id, server_name, regexp_extract(log_line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d\.\d{3}) UTC \[(\d{1,9})\] '
            || 'user=([^ ]*) db=([^ ]*) app=(.*?) client=(.*)',
        ['at', 'pid', 'name', 'db', 'app', 'rest']) AS head
    FROM connection_log),
lines AS (
    SELECT *, regexp_extract(head.rest, '(?s)^([^ ]*) ([A-Z]+):  (.*)',
                             ['client', 'level', 'message']) AS tail
    FROM heads)
SELECT line_id, server_name, try_cast(head.at || '+00' AS TIMESTAMPTZ) AS logged_at,
       head.pid::INT AS pid,
       nullif(nullif(head.name, ''), '[unknown]') AS username,
       nullif(nullif(head.db, ''), '[unknown]') AS database_name,
       nullif(nullif(head.app, ''), '[unknown]') AS application,
       nullif(nullif(tail.client, ''), '[unknown]') AS client,
       CASE WHEN tail.level = 'LOG' AND tail.message LIKE 'connection authorized%' THEN 'connect'
            WHEN tail.level = 'LOG' AND tail.message LIKE 'disconnection%' THEN 'disconnect'
            WHEN tail.level IN ('ERROR', 'FATAL') THEN 'error'
            ELSE 'other' END AS event_type
FROM lines WHERE tail.level != '' AND head.at >= '0001' AND logged_at IS NOT NULL
"""

CONNECTION_SESSIONS = f"""
SELECT line_id, server_name, username, application, logged_at AS started_at,
       CASE WHEN lead(event_type) OVER w = 'disconnect'
                 AND lead(username) OVER w IS NOT DISTINCT FROM username
            THEN lead(logged_at) OVER w END AS ended_at,
       epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms
FROM ({CONNECTION_EVENTS}) WHERE event_type IN ('connect', 'disconnect')
WINDOW w AS (PARTITION BY server_name, pid ORDER BY logged_at, line_id)
QUALIFY event_type = 'connect'
"""

ACCOUNT_AUDIT = f"""
WITH spans AS MATERIALIZED ({CONNECTION_SESSIONS}),
moments AS (
    SELECT *, epoch_ms(lead(moment) OVER (PARTITION BY username ORDER BY moment))
              - epoch_ms(moment) AS ms,
           (SELECT count(*) FROM spans s WHERE s.username = m.username
                AND started_at <= moment AND moment < ended_at) AS n_open
    FROM (SELECT DISTINCT username, unnest([started_at, ended_at]) AS moment FROM spans) m),
concurrency AS (
    SELECT username, max(n_open) AS peak, sum(ms) FILTER (n_open > 0)::BIGINT AS connected,
           sum(ms) FILTER (n_open > 1)::BIGINT AS overlap
    FROM moments GROUP BY username)
SELECT role_oid, username, total_calls, cost_rank,
       (SELECT count(*) FROM ({CONNECTION_EVENTS}) e
        WHERE e.username = r.username AND event_type = 'error') AS n_errors,
       (SELECT count(*) FROM spans s WHERE s.username = r.username) AS n_sessions,
       (SELECT max(started_at) FROM spans s WHERE s.username = r.username) AS last_connect_at,
       coalesce(peak, 0) AS peak_sessions, coalesce(connected, 0) AS connected_ms,
       coalesce(overlap, 0) AS overlap_ms
FROM (SELECT role_oid, rolname AS username FROM db_roles) r
LEFT JOIN ({USER_USAGE_SUMMARY}) USING (username) LEFT JOIN concurrency USING (username)
"""

"""Parse raw database server logs into connection events and sessions."""

from pyspark.sql import DataFrame

from macroloom.functions.dates import time_bucket
from macroloom.functions.parsing import ISO_DATE_PATTERN
from macroloom.functions.sql import named_columns, evaluate_once
from macroloom.operators.skew import never_broadcast, with_next_row

# Server log line format. The application name may contain spaces and ends at the first " client=".
_LOG_LINE_PATTERN = (
    rf"(?s)^{ISO_DATE_PATTERN} \d\d:\d\d:\d\d\.\d\d\d UTC \[\d{{1,9}}\]"
    r" user=[^ ]* db=[^ ]* app=(?>.*? client=)[^ ]* [A-Z]+:  "
)

#: Placeholder that the servers log for a field whose value is not yet known.
UNKNOWN = "[unknown]"

IS_PARSED = "logged_at IS NOT NULL"

# Events are sorted within time buckets of this size, and same-timestamp events within ID ranges.
_TIME_BUCKET_SECONDS = 300
_BURST_BUCKET = "struct(logged_at, shiftright(line_id, 16))"


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse each log line into typed columns. ``logged_at`` is null for malformed lines."""
    # Validate the format with one regex match, then split, which is far cheaper than regex extraction.
    tokenized_df = lines.selectExpr(
        "*",
        evaluate_once(
            f"IF(log_line RLIKE r'{_LOG_LINE_PATTERN}', split(log_line, ' ', 7), NULL)",
            "words",
        ),
    ).selectExpr(
        "*",
        "substring_index(words[6], ' client=', 1) AS app",
        "split(substring(words[6], length(app) + 2), ' ', 3) AS rest",
    )

    def extract_value(key_value: str) -> str:
        value = f"substring({key_value}, instr({key_value}, '=') + 1)"
        return f"IF({value} IN ('', '{UNKNOWN}'), NULL, {value})"

    level = "rest[1]"
    message = "substring(rest[2], 2)"
    return tokenized_df.select(
        *lines.columns,
        *named_columns(
            logged_at="try_cast(concat(words[0], ' ', words[1], 'Z') AS timestamp)",
            pid="int(btrim(words[3], '[]'))",
            username=extract_value("words[4]"),
            database_name=extract_value("words[5]"),
            application=extract_value("app"),
            client=extract_value("rest[0]"),
            event_type=f"""CASE WHEN {level} IN ('ERROR:', 'FATAL:') THEN 'error'
                                WHEN {level} != 'LOG:' THEN 'other'
                                WHEN startswith({message}, 'connection authorized') THEN 'connect'
                                WHEN startswith({message}, 'disconnection') THEN 'disconnect'
                                ELSE 'other' END""",
        ),
    )


def extract_log_events(lines: DataFrame) -> DataFrame:
    """Parse log lines into deduplicated events, dropping malformed lines."""
    return parse_log(lines).filter(IS_PARSED).drop("log_line").distinct()


def build_sessions(events: DataFrame) -> DataFrame:
    """Build one session per connect, closed if the process's next event is that user's disconnect."""
    with_next_df = with_next_row(
        events.filter("event_type IN ('connect', 'disconnect')"),
        key=["server_name", "pid"],
        order=["logged_at", "line_id"],
        slots=[_BURST_BUCKET, time_bucket("logged_at", _TIME_BUCKET_SECONDS)],
        carried=["event_type", "username"],
    )
    is_closed = "next.event_type = 'disconnect' AND next.username <=> username"
    return with_next_df.filter("event_type = 'connect'").selectExpr(
        "line_id",
        "server_name",
        "username",
        "application",
        "logged_at AS started_at",
        f"IF({is_closed}, next.logged_at, NULL) AS ended_at",
        "unix_millis(ended_at) - unix_millis(started_at) AS duration_ms",
    )


def compute_session_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each user's peak concurrency, and milliseconds with at least one and two sessions open.

    Sessions are half-open intervals [start, end), and those with no end are ignored. A sweep line
    runs separately per user and time bucket, starting from the count left open by earlier buckets.
    """
    deltas_df = (
        sessions.filter("username IS NOT NULL AND ended_at IS NOT NULL")
        .selectExpr(
            "username", "stack(2, started_at, 1, ended_at, -1) AS (instant, change)"
        )
        .groupBy(
            "username",
            "instant",
            *named_columns(slot=time_bucket("instant", _TIME_BUCKET_SECONDS)),
        )
        .agg(*named_columns(change="sum(change)"))
    )
    open_at_start = (
        "sum(sum(change)) OVER (PARTITION BY username ORDER BY slot) - sum(change)"
    )
    bucket_offsets_df = deltas_df.groupBy("username", "slot").agg(
        *named_columns(left_open=open_at_start)
    )
    n_open = (
        "left_open + sum(change) OVER (PARTITION BY username, slot ORDER BY instant)"
    )

    def duration_sql(n: int) -> str:
        """Return SQL for the time with at least ``n`` sessions open, as end times minus start times."""
        return f"sum(unix_millis(instant) * (int(n_open - change >= {n}) - int(n_open >= {n})))"

    agg_cols = named_columns(
        peak_sessions="max(n_open)",
        connected_ms=duration_sql(1),
        overlap_ms=duration_sql(2),
    )
    return (
        deltas_df.join(never_broadcast(bucket_offsets_df), ["username", "slot"])
        .selectExpr("*", f"{n_open} AS n_open")
        .groupBy("username")
        .agg(*agg_cols)
    )

"""Calendar arithmetic that doesn't depend on the session time zone.

Query plans represent a month by its *month index*, the number of months since January 1970, which
turns lags, gaps and calendars into integer arithmetic.
"""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def month_index(date_expr: str) -> str:
    """Return the month index of a date."""
    return f"((year({date_expr}) - 1970) * 12 + month({date_expr}) - 1)"


def month_start(index_expr: str) -> str:
    """Return the first day of the month with the given index."""
    return f"add_months(DATE'1970-01-01', {index_expr})"


def time_bucket(instant: str, bucket_seconds: int) -> str:
    """Return the index of the ``bucket_seconds``-wide time bucket that contains a timestamp."""
    micros = f"unix_micros({instant})"
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return f"(({micros} - pmod({micros}, {bucket_micros})) DIV {bucket_micros})"


def utc_date(instant: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(instant, SECONDS_PER_DAY)}))"

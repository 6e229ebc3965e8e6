"""Arithmetic on economic series. Undefined results return null instead of raising an error."""

# A standard deviation at or below this is treated as floating-point noise in a constant series.
ZERO_VARIANCE_TOLERANCE = 1e-9


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def percent_change(value: str, base: str) -> str:
    """Return the percent change from ``base``, or null if ``base`` is zero."""
    return f"((try_divide({value}, {base}) - 1) * 100)"


def log_change(value: str, base: str) -> str:
    """Return the change from ``base`` in log points, or null unless both inputs are positive."""
    return f"(100 * (ln({value}) - ln({base})))"


def binary_flag(value: str) -> str:
    """Round half to even and return the result if it is 0 or 1, otherwise null."""
    return f"CASE WHEN rint({value}) = 0 THEN 0 WHEN rint({value}) = 1 THEN 1 END"


def hundredths(value: str) -> str:
    """Round a number's shortest decimal form to two places, half away from zero: 1.005 -> 1.01."""
    return f"try_cast({value} AS decimal(20,2))"


def rounded_decimal_mean(value: str) -> str:
    """Return the mean of a decimal column, rounded to two places, half away from zero.

    Decimal division also rounds, which could push a mean just below a tie onto it. Truncating the
    mean to three decimal places first is exact and avoids this double rounding.
    """
    total = f"sum({value})"
    count = f"nullif(count({value}), 0)"
    return hundredths(f"({total} - {total} % ({count} * 0.001)) / {count}")

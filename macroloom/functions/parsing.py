"""Strict parsers for string values returned by the statistics API.

Spark's casts are lenient: they accept ``1d`` as a number and ``2024-3-1T00`` as a date. A regex
therefore validates the format, and the cast only converts the type.
"""

from macroloom.functions.numeric import finite_or_null

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_date(text: str) -> str:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Anything else returns null."""
    return rf"IF({text} RLIKE r'^{ISO_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, allowing leading and trailing spaces.

    Anything else, including the missing-value marker ``.``, returns null.
    """
    number = finite_or_null(f"try_cast({text} AS double)")
    return rf"IF({text} RLIKE r'^ *{DECIMAL_NUMBER_PATTERN} *\z', {number}, NULL)"

"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``: ``named_columns(n_rows="count(*)")``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def evaluate_once(expression: str, name: str) -> str:
    """Alias a costly expression via a generator so the optimizer can't inline it into filters."""
    return f"explode_outer(array({expression})) AS {name}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def literal(value: str | date | datetime) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone, so it is no definite instant")
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

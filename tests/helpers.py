"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from macroloom.schemas import CATALOG, OBSERVATIONS

EARLIER = datetime(2024, 12, 31, tzinfo=UTC)
NOW = datetime(2025, 4, 1, tzinfo=UTC)


def parse_date(text):
    return date.fromisoformat(text)


def month(index, first_year=2000):
    return date(first_year + index // 12, index % 12 + 1, 1)


def timestamp_at(seconds):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_df(spark, table, rows):
    """Build a DataFrame with the table's schema from dicts. Missing columns are null."""
    values = [[row.get(name) for name in table.columns] for row in rows]
    return spark.createDataFrame(values, table.ddl)


def observations(spark, rows):
    """Build observations from ``(panel, series, date, value)``. Dates may be ISO strings."""
    return spark.createDataFrame(
        [
            (
                n,
                panel,
                series,
                parse_date(str(obs_date)),
                None if value is None else float(value),
                EARLIER,
                None,
                None,
            )
            for n, (panel, series, obs_date, value) in enumerate(rows, start=1)
        ],
        OBSERVATIONS.ddl,
    )


def make_monthly_rows(panel, series, values, first=0):
    """Build monthly rows for `observations`, starting ``first`` months after January 2000."""
    return [(panel, series, month(first + n), value) for n, value in enumerate(values)]


def catalog(spark, series):
    """Build a catalog DataFrame from ``(panel, series)`` or ``(panel, series, frequency)``."""
    common_fields = {"title": "Stored", "source_name": "Loaded", "created_at": EARLIER}
    rows = [
        {
            "catalog_id": n,
            **dict(zip(["panel_id", "series_id", "frequency"], entry)),
            **common_fields,
        }
        for n, entry in enumerate(series, start=1)
    ]
    return make_df(spark, CATALOG, rows)


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9, small=1):
    """Assert rows match. Float ``tolerance`` is relative, or absolute for values below ``small``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=_sort_key), strict=True
    ):
        assert _close(
            actual_row, expected_row, tolerance, small
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(collect_rows(result), collect_rows(expected))


def get_executed_plan(df, capsys):
    """Run the query and return the final physical plan after adaptive query execution."""
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def run_sql(data_dir, sql):
    return _get_connection(data_dir).sql(sql)


@cache
def _get_connection(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _sort_key(row):
    """Sort by exact-valued columns first, so that rounding errors can't misalign rows."""
    exact = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact, [value for value in row if isinstance(value, float)]


def _close(actual, wanted, tolerance, small):
    if isinstance(actual, list | tuple) and isinstance(wanted, list | tuple):
        pairs = zip(actual, wanted, strict=True)
        return len(actual) == len(wanted) and all(
            _close(a, b, tolerance, small) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(
            actual, wanted, rel_tol=tolerance, abs_tol=tolerance * small
        )
    return actual == wanted

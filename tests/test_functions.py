"""Test the scalar SQL helpers against plain Python equivalents."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.functions.dates import month_index, month_start, utc_date
from macroloom.functions.numeric import binary_flag, hundredths, rounded_decimal_mean
from macroloom.functions.parsing import parse_date, parse_number
from macroloom.functions.sql import literal

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_sql_function(spark, function, values, arrow_type):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return [row[0] for row in df.selectExpr(function("x")).collect()]


def parse_finite_float(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


@few_large_examples
@given(st.lists(st.text("0199..eE+- df,", max_size=6), min_size=100, max_size=200))
def test_parse_number_matches_python_float(spark, texts):
    expected = [parse_finite_float(text) for text in texts]
    assert evaluate_sql_function(spark, parse_number, texts, pa.string()) == expected


def test_parse_number_returns_null_for_malformed_or_non_finite_input(spark):
    texts = [None, ".", "NaN", "Infinity", "-inf", "1e999", "1_000", "0x1A"]
    texts += ["１２", "−1", "5\n", "\t5"]
    assert set(evaluate_sql_function(spark, parse_number, texts, pa.string())) == {None}


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-3-1",
        "2024-03",
        " 2024-03-01",
        "2024-03-01T00",
        "0000-01-01",
        None,
    ]
    parsed = evaluate_sql_function(
        spark, parse_date, ["2024-02-29", *invalid], pa.string()
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


@few_large_examples
@given(st.lists(st.dates(), min_size=50, max_size=100))
def test_month_index_round_trips_to_month_start(spark, dates):
    starts = evaluate_sql_function(
        spark, lambda x: month_start(month_index(x)), dates, pa.date32()
    )
    assert starts == [day.replace(day=1) for day in dates]


def test_utc_date_floors_timestamps_before_and_after_epoch(spark):
    dates = evaluate_sql_function(
        spark, utc_date, [-1, 0, 86_400_000_000 - 1], pa.timestamp("us", "UTC")
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_binary_flag_rounds_half_to_even(spark):
    values = [-0.51, -0.5, 0.5, 0.51, 1.49, 1.5, 1e300, math.nan, None]
    flags = evaluate_sql_function(spark, binary_flag, values, pa.float64())
    assert flags == [None, 0, 0, 1, 1, None, None, None, None]


@few_large_examples
@given(st.lists(st.integers(-(10**12), 10**12), min_size=50, max_size=100))
def test_hundredths_rounds_decimal_representation_half_up(spark, numbers):
    times = [number / 200 for number in numbers]
    expected = [
        Decimal(repr(time)).quantize(Decimal("0.01"), ROUND_HALF_UP) for time in times
    ]
    assert evaluate_sql_function(spark, hundredths, times, pa.float64()) == expected


@pytest.mark.parametrize(
    ("n_rows", "cent", "mean"),
    [(100_001, "0.01", "0.00"), (100_000, "0.01", "0.01"), (100_000, "-0.01", "-0.01")],
)
def test_decimal_mean_avoids_double_rounding(spark, n_rows, cent, mean):
    df = spark.range(n_rows).selectExpr(
        f"{hundredths(f'IF(id < 50000, {cent}, 0)')} AS x"
    )
    assert df.selectExpr(rounded_decimal_mean("x")).first()[0] == Decimal(mean)


def test_literal_escapes_quotes_and_rejects_naive_datetimes(spark):
    text = "it's \\ a ' OR '1"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
    with pytest.raises(ValueError, match="time zone"):
        literal(datetime(2025, 1, 1))

"""Extracts of the long-format observations table at each series' native frequency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.operators.catalog import get_latest_catalog_entries
from macroloom.operators.ordering import top_n_per_group, with_global_row_number
from macroloom.operators.skew import prefilter_by_bitmap
from macroloom.schemas import OBSERVATION_KEY, SERIES_KEY
from macroloom.settings import HISTORY_START, RESEARCH_SERIES, DateRange


def filter_series(observations: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Filter to exact matches of the given series ids. The predicate is pushed down to the scan."""
    return observations.filter(f"series_id IN ({comma_join(map(literal, series_ids))})")


def lookup_observations(
    observations: DataFrame,
    series_ids: Sequence[str] = (),
    dates: DateRange | None = None,
) -> DataFrame:
    """Look up values by series, date range or both. Either filter prunes most of the store scan."""
    if series_ids:
        observations = filter_series(observations, series_ids)
    if dates:
        in_range = f"obs_date BETWEEN {literal(dates.start)} AND {literal(dates.end)}"
        observations = observations.filter(in_range)
    return observations.select(*OBSERVATION_KEY, "obs_value")


def build_long_extract(
    observations: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return the rows on or after ``start``, sorted and numbered by panel, date and series."""
    sort_cols = ["panel_id", "obs_date", "series_id"]
    filtered = observations.filter(f"obs_date >= {literal(start)}").select(
        *sort_cols, "obs_value"
    )
    return with_global_row_number(filtered, sort_cols, "row_pos")


def date_pivot(
    observations: DataFrame, series_ids: Sequence[str] = RESEARCH_SERIES
) -> DataFrame:
    """Pivot to one row per panel and date and one column per series, without resampling or filling.

    The query fails if a series has duplicate rows for a date, since the value would be ambiguous.
    """
    columns, duplicate_checks = {}, []
    for series_id in series_ids:
        id_literal = literal(series_id)
        columns[series_id.lower()] = (
            f"max(obs_value) FILTER (WHERE series_id = {id_literal})"
        )
        duplicate_checks.append(
            f"WHEN count_if(series_id = {id_literal}) > 1 THEN {id_literal}"
        )
    if len(columns) != len(series_ids) or not columns:
        raise ValueError(f"series must give distinct column names: {list(series_ids)}")
    error_message = (
        "concat('two rows for ', _doubled, ' on ', obs_date, ' in panel ', panel_id)"
    )
    # Apply the duplicate check as a filter so that column pruning cannot remove it.
    return (
        filter_series(observations, series_ids)
        .groupBy("panel_id", "obs_date")
        .agg(
            *named_columns(**columns, _doubled=f"CASE {' '.join(duplicate_checks)} END")
        )
        .filter(f"IF(_doubled IS NULL, true, raise_error({error_message}))")
        .drop("_doubled")
    )


def preview_latest_dates(pivoted: DataFrame, n_dates: int = 5) -> DataFrame:
    """Return each panel's latest rows of a `date_pivot`, ranked by ``recency`` (1 is the latest)."""
    latest = top_n_per_group(pivoted, ["panel_id"], "obs_date DESC", n_dates, "recency")
    return latest.selectExpr(
        "panel_id", "obs_date", "recency", "* EXCEPT (panel_id, obs_date, recency)"
    )


def filter_requested_series(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the values of the series listed in ``requests``.

    A bitmap prefilter drops nearly all non-matching rows before the shuffle.
    """
    key_hash = f"xxhash64({comma_join(SERIES_KEY)})"
    prefiltered = prefilter_by_bitmap(
        lookup_observations(observations), requests, key_hash
    )
    return prefiltered.join(
        requests.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )


def with_metadata(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join observations to their series metadata, dropping those with no catalog entry."""
    return observations.join(get_latest_catalog_entries(catalog), SERIES_KEY).select(
        *SERIES_KEY,
        "obs_date",
        "obs_value",
        "title",
        "frequency",
        "units",
        "source_name",
    )

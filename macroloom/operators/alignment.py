"""Resample daily, weekly, monthly and quarterly series to a dense monthly calendar per panel.

A panel's calendar runs from the month of its earliest observation to that of its latest, across
all its series. A series' monthly value is the one on its latest date in that month. A null on that
date overrides earlier values and stops any forward fill. Non-finite values are treated as null.

Gaps are filled without a calendar join: each observed month is exploded up to the next one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.dates import month_index, month_start
from macroloom.functions.numeric import finite_or_null
from macroloom.functions.sql import comma_join, literal, named_columns, quoted
from macroloom.operators.catalog import get_latest_catalog_entries
from macroloom.operators.merging import CLUSTER
from macroloom.operators.skew import never_broadcast, with_group_aggregates
from macroloom.schemas import SERIES_KEY
from macroloom.settings import FORWARD_FILL_MONTHS, DEFAULT_SERIES

# Number of months an observation stays valid, keyed by the prefix of its catalog frequency.
FILL_MONTHS_BY_FREQUENCY = {"annual": 12, "quarterly": 3}

#: Time-ordered windows. Both are bounded by the calendar, the second only in wide format.
SERIES_WINDOW = "OVER (PARTITION BY panel_id, series_id ORDER BY month_start)"
PANEL_WINDOW = "OVER (PARTITION BY panel_id ORDER BY month_start)"

_OBSERVED_WINDOW = "OVER (PARTITION BY panel_id ORDER BY observed)"


def get_month_bounds(observations: DataFrame) -> DataFrame:
    """Return each panel's ``first_month`` and ``last_month``, including rows with null values."""
    return observations.groupBy("panel_id").agg(
        *named_columns(
            first_month="trunc(min(obs_date), 'month')",
            last_month="trunc(max(obs_date), 'month')",
        )
    )


def build_month_calendar(observations: DataFrame) -> DataFrame:
    """Return one row per panel and calendar month."""
    month_range = f"sequence({month_index('first_month')}, {month_index('last_month')})"
    return (
        get_month_bounds(observations)
        .selectExpr("panel_id", f"explode({month_range}) AS month_no")
        .selectExpr("panel_id", f"{month_start('month_no')} AS month_start")
    )


def get_month_end_values(observations: DataFrame) -> DataFrame:
    """Return each series' value on its latest date in every month that has observations."""
    value = finite_or_null("obs_value")
    latest_value = f"max_by({value}, obs_date)"
    return observations.groupBy(
        *SERIES_KEY, *named_columns(month_start="trunc(obs_date, 'month')")
    ).agg(
        *named_columns(
            last_date="max(obs_date)",
            obs_value=latest_value,
            n_rows="count(*)",
            hides_value=f"{latest_value} IS NULL AND count({value}) > 0",
        )
    )


def monthly_long(
    observations: DataFrame,
    carry: Mapping[str, int] = FORWARD_FILL_MONTHS,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per panel, calendar month and series, forward-filling only those in ``carry``.

    Given the rows and ``keys`` from `StoredTable.read_clustered`, it reuses their partitioning.
    Only the calendar bounds are then shuffled, one row per cluster.
    """
    if keys is None:
        month_end_df = _get_month_end_rows(observations).join(
            _get_calendar_bounds(observations), SERIES_KEY
        )
    else:
        renames = {CLUSTER: "of_cluster", "panel_id": "of_panel"}
        bounds_df = _get_calendar_bounds(keys, CLUSTER).withColumnsRenamed(renames)
        # Panel hashes can collide, so compare IDs too. Use XOR, as = would shuffle on both keys.
        join_condition = F.expr(f"{CLUSTER} = of_cluster AND (panel_id ^ of_panel) = 0")
        month_end_df = _get_month_end_rows(observations, CLUSTER).join(
            bounds_df, join_condition
        )
        month_end_df = month_end_df.filter("series_id IS NOT NULL")
    return _densify_months(
        month_end_df.selectExpr("*", f"{_fill_limit_sql(carry)} AS reach")
    ).drop("source_date")


def forward_fill_by_frequency(
    observations: DataFrame,
    catalog: DataFrame,
    carry: Mapping[str, int] = FORWARD_FILL_MONTHS,
) -> DataFrame:
    """Like `monthly_long`, but also forward-fill quarterly and annual series for one period.

    ``source_date`` is the date of the observation that a month's value comes from.
    """
    frequency_cases = " ".join(
        f"WHEN frequency RLIKE '(?i)^ *{prefix}' THEN {months}"
        for prefix, months in FILL_MONTHS_BY_FREQUENCY.items()
    )
    series_df = (
        _get_calendar_bounds(observations)
        .join(
            get_latest_catalog_entries(catalog).select(*SERIES_KEY, "frequency"),
            SERIES_KEY,
            "left",
        )
        .selectExpr(
            "*",
            f"{_fill_limit_sql(carry, f'CASE {frequency_cases} ELSE 1 END')} AS reach",
        )
    )
    return _densify_months(
        _get_month_end_rows(observations).join(series_df, SERIES_KEY)
    )


def monthly_wide(
    observations: DataFrame,
    series_ids: Sequence[str] = DEFAULT_SERIES,
    carry: Mapping[str, int] = FORWARD_FILL_MONTHS,
    revisions: DataFrame | None = None,
) -> DataFrame:
    """Pivot to one row per panel and calendar month, with a lowercase column per requested series.

    Other series get no column but still extend the calendar. The pivot uses partial aggregation, so
    each task shuffles at most one row per panel and month, regardless of the number of series.

    ``revisions`` must be unique per key and are applied as if they had been upserted, which avoids
    the full shuffle of the observations that a merge would require.
    """
    if (
        len({series_id.lower() for series_id in series_ids}) != len(series_ids)
        or not series_ids
    ):
        raise ValueError(f"series must give distinct column names: {list(series_ids)}")

    index_cases = " ".join(
        f"WHEN {literal(name)} THEN {i}" for i, name in enumerate(series_ids)
    )
    agg_exprs, fill_exprs, output_exprs = {}, [], []
    for i, series_id in enumerate(series_ids):
        agg_exprs[f"value_{i}"] = (
            f"max_by(obs_value, recency) FILTER (WHERE slot = {i})"
        )
        value = f"IF(month_no = observed, value_{i}, NULL)"
        if series_id in carry:
            agg_exprs[f"seen_{i}"] = f"max(slot = {i})"
            release = f"IF(seen_{i}, struct(observed, value_{i} AS value), NULL)"
            fill_exprs.append(
                f"last({release}, true) {_OBSERVED_WINDOW} AS release_{i}"
            )
            age_months = f"month_no - release_{i}.observed"
            value = f"IF({age_months} < {carry[series_id]}, release_{i}.value, NULL)"
        output_exprs.append(f"{value} AS {quoted(series_id.lower())}")

    def prepare_pivot_input(df: DataFrame, priority: int) -> DataFrame:
        return df.selectExpr(
            "panel_id",
            f"2L * unix_date(obs_date) + {priority} AS recency",
            f"{month_index('obs_date')} AS observed",
            f"CASE series_id {index_cases} END AS slot",
            f"{finite_or_null('obs_value')} AS obs_value",
        )

    input_df = prepare_pivot_input(observations, 0)
    if revisions is not None:
        input_df = input_df.union(prepare_pivot_input(revisions, 1))
    return (
        input_df.groupBy("panel_id", "observed")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(
            "*", f"lead(observed) {_OBSERVED_WINDOW} AS next_observed", *fill_exprs
        )
        .selectExpr(
            "*",
            "explode(sequence(observed, coalesce(next_observed - 1, observed))) AS month_no",
        )
        .selectExpr(
            "panel_id", f"{month_start('month_no')} AS month_start", *output_exprs
        )
    )


def _fill_limit_sql(carry: Mapping[str, int], default: str = "1") -> str:
    cases = " ".join(
        f"WHEN {literal(name)} THEN {months}" for name, months in carry.items()
    )
    return f"CASE series_id {cases} ELSE {default} END" if cases else default


def _get_calendar_bounds(
    observations: DataFrame, group_col: str = "series_id"
) -> DataFrame:
    """Return the panel-wide first and last month index for each panel and ``group_col`` value."""
    # Spark infers this filter for only one of the two plan branches. Adding it lets both share a scan.
    non_null_df = observations.filter("series_id IS NOT NULL")
    group_bounds_df = non_null_df.groupBy("panel_id", group_col).agg(
        *named_columns(
            part_first=month_index("min(obs_date)"),
            part_last=month_index("max(obs_date)"),
        )
    )
    return with_group_aggregates(
        group_bounds_df,
        ["panel_id"],
        spread_by=group_col,
        panel_first=("min", "part_first"),
        panel_last=("max", "part_last"),
    ).selectExpr(
        "panel_id",
        group_col,
        # Group bounds never widen the panel's, but referencing them keeps both branches identical.
        "least(part_first, panel_first) AS panel_first",
        "greatest(part_last, panel_last) AS panel_last",
    )


def _get_month_end_rows(observations: DataFrame, *cluster_cols: str) -> DataFrame:
    """Return each series' last row per month, with its first and next observed month indexes.

    This needs one shuffle by series, whose partitioning later per-series operations can reuse, or
    no shuffle if the input is already partitioned by ``cluster_cols``.
    """
    partition_cols = [*cluster_cols, *SERIES_KEY]
    window_spec = f"PARTITION BY {comma_join(partition_cols)} ORDER BY obs_date"
    return (
        observations.selectExpr(
            *partition_cols,
            "obs_date",
            "obs_value",
            f"lead(obs_date) OVER ({window_spec}) AS next_date",
            f"min(obs_date) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS first_date",
        )
        .selectExpr(
            "*",
            f"{month_index('obs_date')} AS observed",
            f"{month_index('next_date')} AS next_observed",
        )
        .filter("observed IS DISTINCT FROM next_observed")
        .selectExpr("*", f"{month_index('first_date')} AS series_first")
        .transform(never_broadcast)
    )


def _densify_months(month_end_df: DataFrame) -> DataFrame:
    """Explode month-end rows across their panel's bounds, with ``reach`` as the fill limit."""
    month_range = (
        "sequence(IF(observed = series_first, panel_first, observed),"
        " coalesce(next_observed - 1, panel_last))"
    )
    within_fill_limit = "month_no - observed BETWEEN 0 AND reach - 1"
    return month_end_df.selectExpr(
        "*", f"explode({month_range}) AS month_no"
    ).selectExpr(
        "panel_id",
        f"{month_start('month_no')} AS month_start",
        "series_id",
        f"IF({within_fill_limit}, obs_date, NULL) AS source_date",
        f"IF({within_fill_limit}, {finite_or_null('obs_value')}, NULL) AS obs_value",
    )

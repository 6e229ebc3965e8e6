"""DuckDB SQL for the research queries.

The monthly tables use a simple as-of join against a calendar grid to keep the implementation
independent of the Spark plans.
"""

from macroloom.settings import DEFAULT_SERIES, RESEARCH_SERIES

FINITE_VALUE = "CASE WHEN isfinite(obs_value) THEN obs_value END"

_GDP_FILL_LIMIT = "CASE WHEN series_id = 'GDPC1' THEN 3 ELSE 1 END"


def _align_monthly_sql(observations: str, reach: str = _GDP_FILL_LIMIT) -> str:
    return f"""
    WITH source AS MATERIALIZED (FROM {observations}),
    calendar AS (
        SELECT panel_id, unnest(generate_series(date_trunc('month', min(obs_date)),
                   date_trunc('month', max(obs_date)), INTERVAL 1 MONTH))::DATE AS month_start
        FROM source GROUP BY panel_id),
    grid AS (
        SELECT *, last_day(month_start) AS month_end
        FROM calendar
        JOIN (SELECT *, {reach} AS reach FROM (SELECT DISTINCT panel_id, series_id FROM source) s)
            USING (panel_id))
    SELECT g.panel_id, month_start, g.series_id,
           CASE WHEN datediff('month', obs_date, month_start) < reach THEN obs_date END
               AS source_date,
           CASE WHEN source_date IS NOT NULL THEN {FINITE_VALUE} END AS obs_value
    FROM grid g ASOF LEFT JOIN source o
        ON g.panel_id = o.panel_id AND g.series_id = o.series_id AND month_end >= obs_date"""


def _pivot_columns_sql(series_ids: tuple[str, ...]) -> str:
    return ", ".join(
        f"max(obs_value) FILTER (series_id = '{name}') AS {name.lower()}"
        for name in series_ids
    )


def monthly_long_sql(observations: str) -> str:
    return f"SELECT * EXCLUDE (source_date) FROM ({_align_monthly_sql(observations)})"


def monthly_wide_sql(observations: str) -> str:
    return f"""
    SELECT panel_id, month_start, {_pivot_columns_sql(DEFAULT_SERIES)}
    FROM ({monthly_long_sql(observations)}) GROUP BY panel_id, month_start"""


MONTHLY_LONG = monthly_long_sql("observations")

MONTHLY_WIDE = monthly_wide_sql("observations")

MONTHLY_LAST = f"""
SELECT panel_id, series_id, month_start, obs_date AS last_date, obs_value,
       count(*) OVER month AS n_rows,
       obs_value IS NULL AND count(obs_value) OVER month > 0 AS hides_value
FROM (SELECT * REPLACE ({FINITE_VALUE} AS obs_value),
             date_trunc('month', obs_date)::DATE AS month_start
      FROM observations)
WINDOW month AS (PARTITION BY panel_id, series_id, month_start)
QUALIFY obs_date = max(obs_date) OVER month
"""

CARRY_BY_FREQUENCY = _align_monthly_sql(
    "observations",
    """CASE WHEN series_id = 'GDPC1' THEN 3 ELSE coalesce((
           SELECT max(CASE WHEN lower(ltrim(frequency, ' ')) LIKE 'annual%' THEN 12
                           WHEN lower(ltrim(frequency, ' ')) LIKE 'quarterly%' THEN 3 END)
           FROM series_catalog c WHERE c.panel_id = s.panel_id AND c.series_id = s.series_id), 1)
       END""",
)

LONG_EXTRACT = """
SELECT panel_id, obs_date, series_id, obs_value,
       row_number() OVER (ORDER BY panel_id, obs_date, series_id) AS row_pos
FROM observations WHERE obs_date >= DATE '1945-01-01' ORDER BY row_pos
"""

RESEARCH_DATE_PIVOT = f"""
SELECT panel_id, obs_date, {_pivot_columns_sql(RESEARCH_SERIES)}
FROM observations WHERE series_id IN {RESEARCH_SERIES} GROUP BY panel_id, obs_date
"""

RESEARCH_PREVIEW = f"""
SELECT panel_id, obs_date,
       (row_number() OVER (PARTITION BY panel_id ORDER BY obs_date DESC))::INT AS recency,
       * EXCLUDE (panel_id, obs_date)
FROM ({RESEARCH_DATE_PIVOT}) QUALIFY recency <= 5
"""

OBSERVATIONS_WITH_METADATA = """
SELECT panel_id, series_id, obs_date, obs_value, title, frequency, units, source_name
FROM observations JOIN series_catalog USING (panel_id, series_id)
"""

SERIES_LATEST_VALUES = """
WITH latest AS (
    FROM observations WHERE isfinite(obs_value)
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY panel_id, series_id)),
panels AS (SELECT panel_id, max(obs_date) AS panel_end FROM observations GROUP BY panel_id)
SELECT panel_id, series_id, title, obs_date AS latest_date, obs_value AS latest_value,
       (panel_end - obs_date)::INT AS days_behind
FROM series_catalog LEFT JOIN latest USING (panel_id, series_id) LEFT JOIN panels USING (panel_id)
"""

STORE_COVERAGE_REPORT = """
SELECT panel_id, series_id, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       (SELECT count(*) FROM series_catalog) AS catalog_rows,
       (SELECT count(*) FROM observations) AS observation_rows
FROM observations GROUP BY panel_id, series_id ORDER BY panel_id, series_id
"""

"""DuckDB SQL for per-series transformations and statistics."""

from macroloom.queries.research_sql import (
    CARRY_BY_FREQUENCY,
    FINITE_VALUE,
    MONTHLY_LONG,
)

_FINITE_OBSERVATIONS = (
    f"(SELECT * REPLACE ({FINITE_VALUE} AS obs_value) FROM observations)"
)

SERIES_CHANGES = f"""
SELECT panel_id, series_id, month_start, obs_value,
       (obs_value / nullif(lag(obs_value, 12) OVER w, 0) - 1) * 100 AS yoy_change,
       obs_value - lag(obs_value) OVER w AS first_difference,
       100 * (logged - lag(logged) OVER w) AS log_difference
FROM (SELECT *, ln(CASE WHEN obs_value > 0 THEN obs_value END) AS logged FROM ({MONTHLY_LONG}))
WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY month_start)
"""

QUARTERLY_SERIES = f"""
SELECT panel_id, series_id, date_trunc('quarter', obs_date)::DATE AS quarter_start,
       count(*) AS n_rows, count(obs_value) AS n_values, avg(obs_value) AS mean_value,
       min(obs_value) AS min_value, max(obs_value) AS max_value,
       last(obs_value ORDER BY obs_date) AS end_value
FROM {_FINITE_OBSERVATIONS} GROUP BY ALL
"""

ROLLING_STATISTICS = f"""
SELECT panel_id, series_id, obs_date, count(obs_value) OVER w AS n_values,
       avg(obs_value) OVER w AS mean_value, stddev_samp(obs_value) OVER w AS std_value,
       min(obs_value) OVER w AS min_value, max(obs_value) OVER w AS max_value
FROM {_FINITE_OBSERVATIONS}
WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY obs_date
             RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW)
"""

SERIES_GAPS = f"""
WITH counted AS (
    SELECT *, count(obs_value) OVER (w ORDER BY month_start) AS n_before,
           count(obs_value) OVER w AS n_values
    FROM ({CARRY_BY_FREQUENCY}) WINDOW w AS (PARTITION BY panel_id, series_id))
SELECT panel_id, series_id, min(month_start) AS gap_start, max(month_start) AS gap_end,
       count(*)::INT AS n_months
FROM counted WHERE obs_value IS NULL AND n_before > 0 AND n_before < n_values
GROUP BY panel_id, series_id, n_before
"""

SERIES_AUTOCORRELATION = f"""
WITH centred AS MATERIALIZED (
    SELECT panel_id, series_id, month_start, first_difference - avg(first_difference) OVER w AS e
    FROM ({SERIES_CHANGES}) WHERE first_difference IS NOT NULL
    WINDOW w AS (PARTITION BY panel_id, series_id)
    QUALIFY count(*) OVER w >= 24 AND stddev_samp(first_difference) OVER w > 1e-9)
SELECT a.panel_id, a.series_id, lag_no::INT AS lag_no, count(b.e) AS n_pairs,
       coalesce(sum(a.e * b.e), 0) / sum(a.e * a.e) AS autocorrelation
FROM (SELECT *, unnest(generate_series(1, 12)) AS lag_no FROM centred) a
LEFT JOIN centred b ON b.panel_id = a.panel_id AND b.series_id = a.series_id
                       AND b.month_start = a.month_start - to_months(lag_no)
GROUP BY ALL
"""

LEADING_INDICATORS = f"""
WITH changes AS MATERIALIZED ({SERIES_CHANGES}),
leads AS (
    SELECT c.panel_id, c.series_id, lead_months::INT AS lead_months, count(*) AS n_pairs,
           corr(t.log_difference, c.first_difference) AS correlation
    FROM (SELECT *, unnest(generate_series(1, 12)) AS lead_months FROM changes
          WHERE series_id = 'INDPRO' AND log_difference IS NOT NULL) t
    JOIN changes c
        ON c.panel_id = t.panel_id AND c.month_start = t.month_start - to_months(lead_months)
    WHERE c.series_id != 'INDPRO' AND c.first_difference IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING n_pairs >= 60 AND stddev_samp(t.log_difference) > 1e-9
           AND stddev_samp(c.first_difference) > 1e-9),
best AS (
    SELECT DISTINCT ON (panel_id, series_id) * FROM leads
    ORDER BY round(abs(correlation), 9) DESC, lead_months)
SELECT panel_id,
       (row_number() OVER (PARTITION BY panel_id
                           ORDER BY round(abs(correlation), 9) DESC, series_id))::INT AS rank_no,
       series_id, lead_months, n_pairs, correlation
FROM best QUALIFY rank_no <= 5
"""

SERIES_OUTLIERS = """
WITH windows AS (
    SELECT obs_id, panel_id, series_id, obs_date, obs_value, list(obs_value) OVER w AS near
    FROM observations WHERE isfinite(obs_value)
    WINDOW w AS (PARTITION BY panel_id, series_id ORDER BY obs_date, obs_id
                 ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)),
centred AS (SELECT *, list_median(near) AS local_median FROM windows WHERE len(near) >= 13),
scaled AS (SELECT *, list_median([abs(x - local_median) FOR x IN near]) AS local_mad FROM centred)
SELECT * EXCLUDE (near), (obs_value - local_median) / (1.4826 * local_mad) AS score
FROM scaled WHERE local_mad > 1e-9 AND abs(score) > 5
"""

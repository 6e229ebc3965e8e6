"""DuckDB SQL for the VAR input and design matrix. Model fits are tested against NumPy."""

from macroloom.queries.research_sql import MONTHLY_WIDE

VAR_INPUT = f"""
WITH levels AS (
    SELECT *, ln(CASE WHEN cpiaucsl > 0 THEN cpiaucsl END) AS log_prices,
           ln(CASE WHEN indpro > 0 THEN indpro END) AS log_output
    FROM ({MONTHLY_WIDE}) WHERE month_start >= DATE '1985-01-01'),
changes AS (
    SELECT m.panel_id, m.month_start, m.dgs10 - p.dgs10 AS d_dgs10, m.dgs2 - p.dgs2 AS d_dgs2,
           m.fedfunds - p.fedfunds AS d_fedfunds, 100 * (m.log_prices - p.log_prices) AS inflation,
           m.unrate - p.unrate AS d_unrate, 100 * (m.log_output - p.log_output) AS indpro_growth
    FROM levels m
    JOIN levels p ON p.panel_id = m.panel_id AND p.month_start = m.month_start - INTERVAL 1 MONTH)
SELECT * FROM changes WHERE COLUMNS(*) IS NOT NULL
"""

VAR_LAG_MATRIX = f"""
SELECT panel_id, month_start, responses,
       [1.0::DOUBLE] || flatten(list_reverse(
           list(responses) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))) AS regressors
FROM (SELECT *, [d_dgs10, d_dgs2, d_fedfunds, inflation, d_unrate, indpro_growth] AS responses
      FROM ({VAR_INPUT}))
WINDOW w AS (PARTITION BY panel_id ORDER BY month_start)
QUALIFY row_number() OVER w > 12
"""

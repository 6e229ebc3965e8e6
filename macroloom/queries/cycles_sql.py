"""DuckDB SQL reference queries for the business-cycle summaries and panel comparisons."""

from macroloom.queries.features_sql import MACRO_FEATURES
from macroloom.queries.research_sql import MONTHLY_WIDE
from macroloom.schemas import NUMERIC_FEATURES


def _consecutive_runs_sql(condition: str) -> str:
    """Build a gaps-and-islands query. The run ID is the count of earlier non-matching months."""
    return f"""
    SELECT *, count(*) FILTER (({condition}) IS NOT TRUE)
                  OVER (PARTITION BY panel_id ORDER BY month_start) AS run
    FROM months QUALIFY {condition}"""


FEATURE_VALUES = f"""
FROM ({MACRO_FEATURES}) UNPIVOT (amount FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
"""

RECESSION_EPISODES = f"""
WITH months AS MATERIALIZED (
    FROM ({MACRO_FEATURES}) JOIN ({MONTHLY_WIDE}) USING (panel_id, month_start)),
runs AS (
    SELECT panel_id, min(month_start) AS start_month, max(month_start) AS end_month,
           count(*)::INT AS n_months,
           max(unrate) - first(unrate ORDER BY month_start) AS unrate_rise
    FROM ({_consecutive_runs_sql("recession_regime = 1")}) GROUP BY panel_id, run)
SELECT panel_id, start_month, end_month, n_months,
       EXISTS (FROM months m WHERE m.panel_id = r.panel_id AND recession_regime = 0
                                   AND month_start = end_month + INTERVAL 1 MONTH) AS ended,
       unrate_rise
FROM runs r
"""

YIELD_CURVE_INVERSIONS = f"""
WITH months AS MATERIALIZED ({MACRO_FEATURES}),
onsets AS (
    FROM months
    QUALIFY recession_regime = 1
            AND lag(recession_regime) OVER (PARTITION BY panel_id ORDER BY month_start) = 0),
runs AS (
    SELECT panel_id, min(month_start) AS start_month, max(month_start) AS end_month,
           count(*)::INT AS n_months, min(spread_10y_3m) AS min_spread
    FROM ({_consecutive_runs_sql("spread_10y_3m < 0")}) GROUP BY panel_id, run)
SELECT r.*, min(datediff('month', start_month, o.month_start))::INT AS months_to_recession
FROM runs r LEFT JOIN onsets o
    ON o.panel_id = r.panel_id AND datediff('month', start_month, o.month_start) BETWEEN 1 AND 24
GROUP BY ALL
"""

REGIME_FEATURE_STATS = f"""
SELECT panel_id, recession_regime, feature, count(*) AS n_months, avg(amount) AS mean_value,
       stddev_samp(amount) AS std_value, median(amount) AS median_value
FROM ({FEATURE_VALUES}) WHERE recession_regime IS NOT NULL GROUP BY ALL
"""

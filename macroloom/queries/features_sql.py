"""DuckDB SQL reference queries for feature computation, refreshes and views."""

from macroloom.queries.feed_sql import MERGED_OBSERVATIONS, RUN_TIME
from macroloom.queries.research_sql import (
    FINITE_VALUE,
    monthly_long_sql,
    monthly_wide_sql,
)
from macroloom.queries.usage_sql import USER_QUERY_USAGE, USER_USAGE_SUMMARY
from macroloom.schemas import FEATURES, NUMERIC_FEATURES

_MERGED_SUBQUERY = f"({MERGED_OBSERVATIONS})"


def _format_columns(template: str, columns: list[str] = NUMERIC_FEATURES) -> str:
    return ", ".join(template.format(column) for column in columns)


def features_sql(observations: str) -> str:
    return f"""
    WITH wide AS MATERIALIZED ({monthly_wide_sql(observations)})
    SELECT m.panel_id, m.month_start,
           (m.cpiaucsl / nullif(base.cpiaucsl, 0) - 1) * 100 AS inflation_yoy,
           (m.cpilfesl / nullif(base.cpilfesl, 0) - 1) * 100 AS core_inflation_yoy,
           m.dgs10 - m.dgs2 AS spread_10y_2y,
           m.dgs10 - m.tb3ms AS spread_10y_3m,
           m.dgs10 - inflation_yoy AS real_10y_rate,
           m.fedfunds - inflation_yoy AS real_fedfunds_rate,
           (m.indpro / nullif(base.indpro, 0) - 1) * 100 AS industrial_production_yoy,
           CASE WHEN abs(m.usrec) <= 0.5 THEN 0 WHEN m.usrec > 0.5 AND m.usrec < 1.5 THEN 1 END
               AS recession_regime
    FROM wide m LEFT JOIN wide base
        ON base.panel_id = m.panel_id AND base.month_start = m.month_start - INTERVAL 12 MONTH"""


_STORED_FEATURES = f"SELECT * REPLACE ({_format_columns('{0}::VARCHAR::DOUBLE AS {0}')}) FROM stored_features"


def _upsert_features_sql(features_query: str) -> str:
    return f"""
    WITH fresh AS MATERIALIZED ({features_query})
    SELECT f.* REPLACE ({_format_columns("CASE WHEN abs(f.{0}) < 1e20 THEN f.{0} END AS {0}")}),
           coalesce(s.created_at, {RUN_TIME}) AS created_at, {RUN_TIME} AS updated_at
    FROM fresh f LEFT JOIN stored_features s USING (panel_id, month_start)
    UNION ALL BY NAME
    FROM ({_STORED_FEATURES}) ANTI JOIN fresh USING (panel_id, month_start)"""


def _incremental_features_sql(features_query: str) -> str:
    return f"""
    FROM ({features_query}) f WHERE NOT EXISTS (
        FROM stored_features s
        WHERE s.panel_id = f.panel_id AND s.month_start - INTERVAL 12 MONTH > f.month_start)"""


def features_view_sql(observations: str, features_query: str) -> str:
    return f"""
    SELECT w.*, {_format_columns("f.{0}", FEATURES)}
    FROM ({monthly_wide_sql(observations)}) w
    LEFT JOIN ({features_query}) f USING (panel_id, month_start)"""


def _view_sizes_sql(stage: str, observations: str) -> str:
    views = [
        ("monthly_long", "obs_value", monthly_long_sql(observations)),
        ("monthly_wide", "dgs10", monthly_wide_sql(observations)),
        (
            "monthly_features_view",
            "inflation_yoy",
            features_view_sql(observations, _STORED_FEATURES),
        ),
        ("user_query_usage", "query_sample", USER_QUERY_USAGE),
        ("user_usage_summary", "total_calls", USER_USAGE_SUMMARY),
    ]
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS view_name, '{stage}' AS stage,
                   count(*) AS n_rows, count({column}) AS n_filled FROM ({view_query})"""
        for name, column, view_query in views
    )


def _unpivot_features_sql(features_query: str) -> str:
    return f"""
    FROM (SELECT * REPLACE (recession_regime::DOUBLE AS recession_regime),
                 max(month_start) OVER (PARTITION BY panel_id) AS last_month
          FROM ({features_query}))
    UNPIVOT INCLUDE NULLS (amount FOR feature IN ({_format_columns("{0}", FEATURES)}))"""


MACRO_FEATURES = features_sql("observations")

MERGED_FEATURES = features_sql(_MERGED_SUBQUERY)

FEATURES_FULL_REFRESH = _upsert_features_sql(MACRO_FEATURES)

FEATURES_INCREMENTAL_REFRESH = _upsert_features_sql(
    _incremental_features_sql(MACRO_FEATURES)
)

FEATURE_REFRESH_PLAN = """
WITH panels AS (
    FROM (SELECT panel_id, date_trunc('month', min(obs_date))::DATE AS first_month,
                 date_trunc('month', max(obs_date))::DATE AS last_month
          FROM observations GROUP BY panel_id)
    FULL JOIN (SELECT panel_id, max(month_start) AS latest_stored, list(month_start) AS held,
                      (latest_stored - INTERVAL 12 MONTH)::DATE AS refresh_from
               FROM stored_features GROUP BY panel_id) USING (panel_id)),
months AS (
    SELECT *,
           coalesce(generate_series(first_month, last_month, INTERVAL 1 MONTH)::DATE[], []) AS span,
           [m FOR m IN span IF refresh_from IS NULL OR m >= refresh_from] AS due,
           [m FOR m IN span IF NOT list_contains(coalesce(held, []), m)] AS absent
    FROM panels)
SELECT panel_id, first_month, last_month, latest_stored, refresh_from,
       len(due) - len(list_intersect(due, absent)) AS n_updates,
       len(list_intersect(due, absent)) AS n_inserts,
       len(absent) - len(list_intersect(due, absent)) AS n_left_missing
FROM months
"""

MONTHLY_FEATURES_VIEW = features_view_sql("observations", _STORED_FEATURES)

UPDATED_FEATURES_VIEW = features_view_sql(
    _MERGED_SUBQUERY, _upsert_features_sql(_incremental_features_sql(MERGED_FEATURES))
)

VIEW_SIZES = f"{_view_sizes_sql('before', 'observations')} UNION ALL {_view_sizes_sql('after', _MERGED_SUBQUERY)}"

MISSED_FEATURE_REVISIONS = f"""
SELECT panel_id, month_start, feature, a.amount AS old_value, b.amount AS new_value,
       datediff('month', month_start, a.last_month) > 12 AS missed
FROM ({_unpivot_features_sql(MACRO_FEATURES)}) a
JOIN ({_unpivot_features_sql(MERGED_FEATURES)}) b USING (panel_id, month_start, feature)
WHERE (a.amount IS NULL) != (b.amount IS NULL) OR abs(a.amount - b.amount) > 1e-9
"""

DAILY_REAL_RATE = f"""
SELECT o.panel_id, obs_date, {FINITE_VALUE} AS nominal_rate, month_start AS inflation_month,
       inflation_yoy, nominal_rate - inflation_yoy AS real_rate
FROM (FROM observations WHERE series_id = 'DGS10') o
LEFT JOIN (FROM ({MACRO_FEATURES}) WHERE inflation_yoy IS NOT NULL) f
    ON f.panel_id = o.panel_id AND datediff('month', month_start, obs_date) BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY month_start DESC) = 1
"""

SPREAD_RECONCILIATION = f"""
SELECT panel_id, obs_date,
       max({FINITE_VALUE}) FILTER (series_id = 'DGS10')
           - max({FINITE_VALUE}) FILTER (series_id = 'DGS2') AS computed,
       max({FINITE_VALUE}) FILTER (series_id = 'T10Y2Y') AS published,
       published - computed AS gap,
       CASE WHEN gap IS NULL THEN 'incomplete' WHEN abs(gap) > 0.015 THEN 'mismatch'
            ELSE 'match' END AS status
FROM observations
WHERE series_id IN ('DGS10', 'DGS2', 'T10Y2Y')
  AND panel_id IN (SELECT panel_id FROM observations WHERE series_id = 'T10Y2Y')
GROUP BY panel_id, obs_date
"""

"""DuckDB SQL queries for the time series and master data lookups."""

from wealthloom.plans.common_sql import NAV_DAYS, TWRS
from wealthloom.plans.settings import SHOWCASE_LABELS, WATCH_LABELS

_NAV_COLUMN = "max(nav) FILTER (label = '{0}') AS {0}"

RETURN_SERIES_SQL = f"""
WITH {TWRS}
SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY dt DESC)::INTEGER AS recency
FROM twrs
WHERE portfolio_id IN (SELECT portfolio_id FROM portfolios)
"""

NAV_SERIES_SQL = f"""
WITH {NAV_DAYS}
SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY dt DESC)::INTEGER AS recency
FROM nav_days
WHERE portfolio_id IN (SELECT portfolio_id FROM portfolios)
"""

NAV_DAILY_FILLED_SQL = f"""
WITH {NAV_DAYS},
known AS (SELECT * FROM nav_days WHERE nav IS NOT NULL),
days AS (
    SELECT portfolio_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM known
    GROUP BY portfolio_id
)
SELECT days.portfolio_id, days.dt, nav, known.dt AS source_dt
FROM days ASOF JOIN known ON days.portfolio_id = known.portfolio_id AND days.dt >= known.dt
"""

NAV_MATRIX_SQL = f"""
SELECT dt, {", ".join(map(_NAV_COLUMN.format, WATCH_LABELS))}
FROM navs JOIN id_labels USING (portfolio_id)
WHERE list_name = 'watch' AND label IN {WATCH_LABELS}
GROUP BY dt
"""

PORTFOLIO_INFO_SQL = """
SELECT * FROM portfolios
WHERE portfolio_id IN (SELECT portfolio_id FROM id_labels WHERE list_name = 'watch')
"""

RESOLVE_PORTFOLIO_IDS_SQL = """
SELECT list_name, label, external_id, min(portfolios.portfolio_id) AS portfolio_id
FROM id_labels JOIN portfolios USING (external_id)
GROUP BY 1, 2, 3
"""

RESOLVE_EXTERNAL_IDS_SQL = """
SELECT list_name, label, portfolio_id, min(portfolios.external_id) AS external_id
FROM id_labels JOIN portfolios USING (portfolio_id)
GROUP BY 1, 2, 3
"""

LABELLED_NAV_SQL = f"""
SELECT DISTINCT list_name, label, dt, nav
FROM ({RESOLVE_PORTFOLIO_IDS_SQL}) JOIN navs USING (portfolio_id)
"""

LABELLED_NAV_MATRIX_SQL = f"""
SELECT dt, {", ".join(map(_NAV_COLUMN.format, SHOWCASE_LABELS))}
FROM ({LABELLED_NAV_SQL})
WHERE list_name = 'showcase' AND label IN {SHOWCASE_LABELS}
GROUP BY dt
"""

PORTFOLIO_REQUEST_EXPORT_SQL = f"""
WITH {TWRS}, {NAV_DAYS},
requested AS (
    SELECT DISTINCT list_name, label, coalesce(portfolio_id, (
        SELECT min(portfolio_id) FROM portfolios WHERE external_id = id_labels.external_id
    )) AS portfolio_id
    FROM id_labels
),
periods AS (
    SELECT portfolio_id, (1 + later.twr) / nullif(1 + earlier.twr, 0) - 1 AS period_return
    FROM twrs AS earlier JOIN twrs AS later USING (portfolio_id)
    WHERE earlier.dt = '2022-12-31' AND later.dt = '2023-12-31'
)
SELECT list_name, label, portfolio_id, dt, nav, twr, period_return
FROM (SELECT * FROM nav_days FULL JOIN twrs USING (portfolio_id, dt))
JOIN requested USING (portfolio_id)
LEFT JOIN periods USING (portfolio_id)
"""

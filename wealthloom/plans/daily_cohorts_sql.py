"""DuckDB SQL queries for the daily-roster reports."""

from wealthloom.domain import STANDARD_COHORTS
from wealthloom.plans.common_sql import (
    FINITE_RETURNS,
    ID_PAIRS,
    LISTINGS,
    NAV_DAYS,
    STANDARD_COHORT_ROWS,
)

COHORT_COLUMNS = ", ".join(
    f"max(cell) FILTER (strategy = '{cohort.strategy}' AND risk_level = {cohort.risk_level})"
    f" AS {cohort.column_name()}"
    for cohort in STANDARD_COHORTS
)

_IN_PERIOD = "dt BETWEEN DATE '2022-07-01' AND DATE '2023-10-31'"

PANEL = """
panel AS (
    SELECT DISTINCT
        portfolio_id,
        dt,
        CASE WHEN isfinite(daily_return) THEN daily_return END AS daily_return,
        external_id,
        nav
    FROM daily_returns
    JOIN (SELECT DISTINCT * FROM navs) USING (portfolio_id, dt)
    JOIN (SELECT DISTINCT * FROM portfolios) USING (portfolio_id)
    WHERE nav >= 40000
)"""

MEMBER_UNIVERSE_SQL = f"""
WITH {LISTINGS}, {STANDARD_COHORT_ROWS}
SELECT DISTINCT external_id
FROM listings JOIN standard_cohorts USING (strategy, risk_level)
WHERE {_IN_PERIOD}
"""

RETURN_PANEL_SQL = f"""
WITH {PANEL}
SELECT * FROM panel WHERE {_IN_PERIOD} AND external_id IN ({MEMBER_UNIVERSE_SQL})
"""

COHORT_DETAIL_EXPORT_SQL = f"""
WITH {LISTINGS}, {STANDARD_COHORT_ROWS}, {PANEL}
SELECT dt, strategy, risk_level, portfolio_id, external_id, daily_return, nav
FROM listings JOIN standard_cohorts USING (strategy, risk_level) JOIN panel USING (dt, external_id)
WHERE {_IN_PERIOD}
"""

DAILY_COHORT_REPORT_SQL = f"""
WITH {STANDARD_COHORT_ROWS},
cells AS (SELECT DATE '2022-07-01' + unnest(range(488))::INTEGER AS dt, * FROM standard_cohorts)
SELECT dt, strategy, risk_level, avg(daily_return) AS mean_return, count(portfolio_id) AS row_count
FROM cells LEFT JOIN ({COHORT_DETAIL_EXPORT_SQL}) USING (dt, strategy, risk_level)
GROUP BY 1, 2, 3
"""

COHORT_RETURN_MATRIX_SQL = f"""
SELECT dt, {COHORT_COLUMNS}
FROM (SELECT *, mean_return AS cell FROM ({DAILY_COHORT_REPORT_SQL}))
GROUP BY dt
"""

COHORT_COUNT_MATRIX_SQL = f"""
SELECT dt, {COHORT_COLUMNS}
FROM (SELECT *, row_count AS cell FROM ({DAILY_COHORT_REPORT_SQL}))
GROUP BY dt
"""

NAV_WEIGHTED_COHORT_RETURNS_SQL = f"""
WITH {LISTINGS}, {ID_PAIRS}, {FINITE_RETURNS}, {NAV_DAYS},
members AS (
    SELECT DISTINCT dt, strategy, risk_level, portfolio_id
    FROM listings JOIN id_pairs USING (external_id)
),
openings AS (SELECT portfolio_id, dt + 1 AS dt, nav FROM nav_days WHERE nav > 0)
SELECT
    dt,
    strategy,
    risk_level,
    count(*) AS portfolio_count,
    sum(nav)::DECIMAL(28, 2) AS opening_nav,
    sum(nav::DOUBLE * daily_return) / sum(nav)::DOUBLE AS weighted_return,
    avg(daily_return) AS equal_return,
    stddev_samp(daily_return) AS dispersion
FROM members JOIN finite_returns USING (portfolio_id, dt) JOIN openings USING (portfolio_id, dt)
GROUP BY 1, 2, 3
"""

NEVER_CHANGED_ROSTER_SQL = f"""
WITH {LISTINGS}
SELECT
    external_id,
    min(strategy) AS strategy,
    min(risk_level) AS risk_level,
    min(dt) AS first_dt,
    max(dt) AS last_dt,
    count(*) AS listed_days
FROM listings
GROUP BY external_id
HAVING count(DISTINCT (listings.strategy, listings.risk_level)) = 1
"""

MEMBERSHIP_SPELLS_SQL = f"""
WITH {LISTINGS},
starts AS (
    SELECT *, (lag(dt) OVER stay IS DISTINCT FROM dt - 1)::INTEGER AS starts_spell
    FROM listings
    WINDOW stay AS (PARTITION BY external_id, strategy, risk_level ORDER BY dt)
),
spells AS (
    SELECT *, sum(starts_spell) OVER stay AS spell
    FROM starts
    WINDOW stay AS (PARTITION BY external_id, strategy, risk_level ORDER BY dt)
)
SELECT
    external_id,
    strategy,
    risk_level,
    min(dt) AS valid_from,
    max(dt) AS valid_to,
    count(*)::INTEGER AS day_count
FROM spells
GROUP BY external_id, strategy, risk_level, spell
"""

DAILY_ROSTER_ATTRITION_SQL = f"""
WITH {LISTINGS}, {ID_PAIRS}, {NAV_DAYS},
return_days AS (SELECT DISTINCT portfolio_id, dt, true AS returned FROM daily_returns),
members AS (
    SELECT dt, strategy, risk_level, external_id, max(CASE
        WHEN portfolio_id IS NULL THEN 0
        WHEN returned IS NULL THEN 1
        WHEN nav IS NULL THEN 2
        WHEN nav < 40000 THEN 3
        ELSE 4
    END) AS outcome
    FROM listings
    LEFT JOIN id_pairs USING (external_id)
    LEFT JOIN return_days USING (portfolio_id, dt)
    LEFT JOIN nav_days USING (portfolio_id, dt)
    GROUP BY ALL
)
SELECT
    dt,
    strategy,
    risk_level,
    count(*) AS listed_count,
    count(*) FILTER (outcome = 0) AS unknown_count,
    count(*) FILTER (outcome = 1) AS no_return_count,
    count(*) FILTER (outcome = 2) AS no_nav_count,
    count(*) FILTER (outcome = 3) AS below_threshold_count,
    count(*) FILTER (outcome = 4) AS included_count
FROM members
GROUP BY ALL
"""

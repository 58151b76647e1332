"""DuckDB SQL queries for portfolio-level returns."""

from wealthloom.plans.common_sql import (
    FINITE_RETURNS,
    FLOWS,
    LEVELS,
    NAV_DAYS,
    STEP_RETURNS,
    TWRS,
    WEEKDAY_RETURNS,
)

PERIOD_RETURN_SQL = f"""
WITH {TWRS},
opening AS (SELECT portfolio_id, twr AS start_twr FROM twrs WHERE dt = DATE '2022-12-31'),
closing AS (SELECT portfolio_id, twr AS end_twr FROM twrs WHERE dt = DATE '2023-12-31')
SELECT *, (1 + end_twr) / nullif(1 + start_twr, 0) - 1 AS period_return
FROM opening FULL JOIN closing USING (portfolio_id)
"""

FIRST_RETURN_DATE_SQL = """
SELECT external_id, min(dt) AS first_dt
FROM cumulative_returns JOIN (SELECT DISTINCT * FROM portfolios) USING (portfolio_id)
WHERE external_id IS NOT NULL
GROUP BY external_id
"""

RETURNS_FROM_CUMULATIVE_SQL = f"WITH {TWRS}, {STEP_RETURNS} SELECT * FROM step_returns"

WEEKEND_FOLDED_RETURNS_SQL = (
    f"WITH {TWRS}, {WEEKDAY_RETURNS} SELECT * FROM weekday_returns"
)

WEEKDAY_RETURNS_UPSERT_SQL = f"""
WITH published AS (
    WITH twrs AS (
        SELECT DISTINCT portfolio_id, dt, CASE WHEN isfinite(twr) THEN twr END AS twr
        FROM cumulative_returns
        WHERE loaded_at < TIMESTAMP '2023-10-01'
    ), {WEEKDAY_RETURNS}
    SELECT portfolio_id, dt, weekday_return AS old_return FROM weekday_returns
), rebuilt AS (
    SELECT portfolio_id, dt, weekday_return AS new_return FROM ({WEEKEND_FOLDED_RETURNS_SQL})
)
SELECT * FROM published FULL JOIN rebuilt USING (portfolio_id, dt)
"""

INVESTED_RETURNS_EXTRACT_SQL = """
SELECT DISTINCT
    portfolio_id, dt, twr, nav, bank_account, state, risk_level, strategy, created_dt, external_id
FROM cumulative_returns
JOIN (SELECT DISTINCT * FROM navs) USING (portfolio_id, dt)
JOIN (SELECT DISTINCT * FROM portfolios) USING (portfolio_id)
WHERE isfinite(twr) AND nav > 40000 AND state = 'Invested' AND created_dt < dt - 7
"""

MONTHLY_RETURNS_SQL = f"""
WITH {FINITE_RETURNS},
days AS (SELECT *, date_trunc('month', dt)::DATE AS month FROM finite_returns)
SELECT
    months.portfolio_id,
    months.month,
    count(*) FILTER (days.month = months.month) AS day_count,
    product(1 + daily_return) FILTER (days.month = months.month) - 1 AS monthly_return,
    product(1 + daily_return) - 1 AS ytd_return
FROM (SELECT DISTINCT portfolio_id, month FROM days) AS months
JOIN days ON days.portfolio_id = months.portfolio_id
    AND year(days.month) = year(months.month) AND days.month <= months.month
GROUP BY 1, 2
"""

TRAILING_RETURNS_SQL = f"""
WITH {LEVELS},
months AS (
    SELECT DISTINCT
        portfolio_id,
        last_day(dt) AS month_end,
        last_day(dt - INTERVAL 3 MONTH) AS base_3m,
        make_date(year(dt) - 1, 12, 31) AS base_ytd,
        last_day(dt - INTERVAL 12 MONTH) AS base_1y
    FROM levels
)
SELECT
    portfolio_id,
    month_end,
    arg_max(level, dt) / arg_max(level, dt) FILTER (dt <= base_3m) - 1 AS return_3m,
    arg_max(level, dt) / arg_max(level, dt) FILTER (dt <= base_ytd) - 1 AS return_ytd,
    arg_max(level, dt) / arg_max(level, dt) FILTER (dt <= base_1y) - 1 AS return_1y
FROM months JOIN levels USING (portfolio_id)
WHERE dt <= month_end
GROUP BY 1, 2
"""

TWR_REBUILD_FROM_LEDGER_SQL = f"""
WITH {FLOWS}, {LEVELS}, {NAV_DAYS},
steps AS (
    SELECT *, lag(dt) OVER history AS previous_dt, lag(nav) OVER history AS previous_nav
    FROM nav_days
    WHERE nav IS NOT NULL
    WINDOW history AS (PARTITION BY portfolio_id ORDER BY dt)
    QUALIFY previous_dt IS NOT NULL
),
rebuilt AS (
    SELECT
        portfolio_id,
        dt,
        previous_dt,
        net_flow,
        CASE WHEN nav > net_flow AND previous_nav > 0
            THEN (nav - net_flow)::DOUBLE / previous_nav - 1 END AS rebuilt_return
    FROM (
        SELECT steps.*, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_flow
        FROM steps LEFT JOIN flows ON flows.portfolio_id = steps.portfolio_id
            AND transaction_dt > previous_dt AND transaction_dt <= dt
        GROUP BY ALL
    )
)
SELECT
    rebuilt.*,
    product(1 + coalesce(rebuilt_return, 0))
        OVER (PARTITION BY rebuilt.portfolio_id ORDER BY rebuilt.dt) - 1 AS rebuilt_twr,
    later.level / earlier.level - 1 AS stored_return
FROM rebuilt
LEFT JOIN levels AS later ON later.portfolio_id = rebuilt.portfolio_id AND later.dt = rebuilt.dt
LEFT JOIN levels AS earlier
    ON earlier.portfolio_id = rebuilt.portfolio_id AND earlier.dt = previous_dt
"""

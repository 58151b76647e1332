"""DuckDB CTEs shared by the reference SQL for several reports."""

ID_PAIRS = """
id_pairs AS (
    SELECT DISTINCT portfolio_id, external_id FROM portfolios WHERE external_id IS NOT NULL
)"""

PORTFOLIO_COHORTS = """
portfolio_cohorts AS (
    SELECT DISTINCT portfolio_id, strategy, risk_level
    FROM portfolios
    WHERE strategy IS NOT NULL AND risk_level IS NOT NULL
)"""

STANDARD_COHORT_ROWS = """
standard_cohorts AS (
    SELECT strategy, unnest(range(10, 101, 10))::INTEGER AS risk_level
    FROM (VALUES ('Core'), ('Core Green'), ('Active')) AS strategies(strategy)
)"""

TWRS = """
twrs AS (
    SELECT DISTINCT portfolio_id, dt, CASE WHEN isfinite(twr) THEN twr END AS twr
    FROM cumulative_returns
)"""

LEVELS = """
levels AS (
    SELECT DISTINCT portfolio_id, dt, 1 + twr AS level
    FROM cumulative_returns
    WHERE isfinite(twr) AND twr > -1
)"""

FINITE_RETURNS = """
finite_returns AS (
    SELECT DISTINCT portfolio_id, dt, daily_return FROM daily_returns WHERE isfinite(daily_return)
)"""

NAV_DAYS = """
nav_days AS (SELECT DISTINCT portfolio_id, dt, nav FROM navs)"""

FLOWS = """
flows AS (
    SELECT DISTINCT transaction_id, portfolio_id, transaction_dt, amount, transaction_type
    FROM transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal')
        AND portfolio_id IS NOT NULL AND transaction_dt IS NOT NULL AND amount IS NOT NULL
)"""

STEP_RETURNS = """
step_returns AS (
    SELECT portfolio_id, dt, previous_dt, (1 + twr) / (1 + previous) - 1 AS daily_return
    FROM (
        SELECT *, lag(twr, 1, 0) OVER history AS previous, lag(dt) OVER history AS previous_dt
        FROM twrs
        WINDOW history AS (PARTITION BY portfolio_id ORDER BY dt)
    )
    WHERE twr > -1 AND previous > -1
)"""

WEEKDAY_RETURNS = f"""{STEP_RETURNS},
weekday_returns AS (
    SELECT
        portfolio_id,
        CASE isodow(dt) WHEN 6 THEN dt - 1 WHEN 7 THEN dt - 2 ELSE dt END AS dt,
        product(1 + daily_return) - 1 AS weekday_return,
        count(*) AS observations
    FROM step_returns
    GROUP BY 1, 2
)"""

LISTINGS = r"""
listings AS (
    SELECT DISTINCT
        try_cast(part.day AS DATE) AS dt,
        part.strategy AS strategy,
        try_cast(part.risk AS INTEGER) AS risk_level,
        external_id
    FROM (
        SELECT external_id, regexp_extract(
            file_name, '^ids_(.+)_(\d{1,3})_(\d{4}-\d\d-\d\d)\.csv$', ['strategy', 'risk', 'day']
        ) AS part
        FROM daily_rosters
    )
    WHERE external_id IS NOT NULL AND try_cast(part.day AS DATE) IS NOT NULL
)"""

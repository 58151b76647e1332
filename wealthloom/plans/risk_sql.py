"""DuckDB SQL queries for risk metrics and peer comparisons."""

from wealthloom.plans.common_sql import (
    FINITE_RETURNS,
    LEVELS,
    NAV_DAYS,
    PORTFOLIO_COHORTS,
)

MAX_DRAWDOWN_SQL = f"""
WITH {LEVELS},
peaks AS (SELECT *, max(level) OVER (PARTITION BY portfolio_id ORDER BY dt) AS peak FROM levels),
troughs AS (
    SELECT portfolio_id, dt AS trough, peak, 1 - level / peak AS drawdown
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY drawdown DESC, dt) = 1
)
SELECT
    portfolio_id,
    max(drawdown) AS max_drawdown,
    min(dt) FILTER (drawdown > 0 AND dt < trough AND level = peak) AS peak_dt,
    min(trough) FILTER (drawdown > 0) AS trough_dt,
    min(dt) FILTER (drawdown > 0 AND dt > trough AND level >= peak) AS recovery_dt
FROM troughs JOIN levels USING (portfolio_id)
GROUP BY portfolio_id
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {FINITE_RETURNS},
weekdays AS (SELECT * FROM finite_returns WHERE isodow(dt) <= 5)
SELECT
    today.portfolio_id,
    today.dt,
    count(*) AS observations,
    stddev_samp(past.daily_return) * sqrt(252) AS volatility
FROM weekdays AS today
JOIN weekdays AS past
    ON past.portfolio_id = today.portfolio_id AND past.dt BETWEEN today.dt - 89 AND today.dt
GROUP BY 1, 2
"""

BENCHMARK_BETA_FIT_SQL = f"""
WITH {FINITE_RETURNS},
pairs AS (
    SELECT portfolio_id, risk_level, own.daily_return AS y, benchmark.daily_return AS x
    FROM finite_returns AS own
    JOIN (SELECT DISTINCT portfolio_id, risk_level FROM portfolios) USING (portfolio_id)
    JOIN benchmark_returns AS benchmark USING (risk_level, dt)
    WHERE isfinite(benchmark.daily_return)
)
SELECT
    portfolio_id,
    risk_level,
    count(*) AS observations,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
    stddev_samp(y - x) * sqrt(252) AS tracking_error
FROM pairs
GROUP BY 1, 2
HAVING count(*) >= 20
"""

COHORT_RANKING_SQL = f"""
WITH {LEVELS}, {PORTFOLIO_COHORTS},
years AS (
    SELECT portfolio_id, closing.level / opening.level - 1 AS year_return
    FROM levels AS opening JOIN levels AS closing USING (portfolio_id)
    WHERE opening.dt = DATE '2022-12-31' AND closing.dt = DATE '2023-12-31'
)
SELECT
    strategy,
    risk_level,
    row_number() OVER (peers ORDER BY round(year_return, 10) DESC, portfolio_id)::INTEGER AS place,
    portfolio_id,
    year_return,
    count(*) OVER peers AS peer_count,
    avg(year_return) OVER peers AS peer_mean
FROM years JOIN portfolio_cohorts USING (portfolio_id)
WINDOW peers AS (PARTITION BY strategy, risk_level)
QUALIFY place <= 10
"""

ASSETS_ROLLUP_SQL = f"""
WITH {NAV_DAYS},
placements AS (
    SELECT DISTINCT ON (portfolio_id) portfolio_id, business_line, strategy, risk_level
    FROM portfolios
    ORDER BY business_line NULLS LAST, strategy NULLS LAST, risk_level NULLS LAST
)
SELECT
    dt,
    (3 - grouping(business_line) - grouping(strategy) - grouping(risk_level))::INTEGER AS level,
    business_line,
    strategy,
    risk_level,
    sum(nav)::DECIMAL(28, 2) AS total_nav,
    count(*) AS portfolio_count
FROM nav_days LEFT JOIN placements USING (portfolio_id)
WHERE nav IS NOT NULL
GROUP BY dt, ROLLUP (business_line, strategy, risk_level)
"""

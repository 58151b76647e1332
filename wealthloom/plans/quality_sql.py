"""DuckDB SQL queries for the source data quality checks."""

from wealthloom.plans.common_sql import (
    FINITE_RETURNS,
    ID_PAIRS,
    LEVELS,
    PORTFOLIO_COHORTS,
    TWRS,
)

SOURCE_QUALITY_AUDIT_SQL = f"""
WITH {ID_PAIRS}, {TWRS}
SELECT 'portfolios_conflicting' AS check_name, count(*) AS failures
FROM (SELECT 1 FROM (SELECT DISTINCT * FROM portfolios) GROUP BY portfolio_id HAVING count(*) > 1)
UNION ALL
SELECT 'portfolios_unmapped', count(DISTINCT portfolio_id)
FROM portfolios ANTI JOIN id_pairs USING (portfolio_id)
UNION ALL
SELECT 'external_ids_shared', count(*)
FROM (SELECT 1 FROM id_pairs GROUP BY external_id HAVING count(*) > 1)
UNION ALL
SELECT 'accounts_unknown', count(DISTINCT account_id)
FROM portfolios ANTI JOIN accounts USING (account_id)
UNION ALL
SELECT 'transactions_repeated', count(*) - count(DISTINCT transaction_id) FROM transactions
UNION ALL
SELECT 'transactions_orphaned', count(DISTINCT transaction_id)
FROM transactions ANTI JOIN portfolios USING (portfolio_id)
UNION ALL
SELECT 'transactions_wrong_sign', count(DISTINCT transaction_id)
FROM transactions
WHERE transaction_type = 'Deposit' AND amount < 0 OR transaction_type = 'Withdrawal' AND amount > 0
UNION ALL
SELECT 'returns_unusable', count(*) FROM twrs WHERE twr IS NULL OR twr <= -1
UNION ALL
SELECT 'returns_without_nav', count(*)
FROM twrs ANTI JOIN (SELECT * FROM navs WHERE nav IS NOT NULL) USING (portfolio_id, dt)
UNION ALL
SELECT 'roster_ids_unknown', count(DISTINCT external_id)
FROM daily_rosters ANTI JOIN id_pairs USING (external_id)
"""

SERIES_GAPS_SQL = """
WITH present AS (
    SELECT 'cumulative_returns' AS series, portfolio_id, dt
    FROM cumulative_returns
    WHERE isfinite(twr)
    UNION
    SELECT 'daily_returns', portfolio_id, dt FROM daily_returns WHERE isfinite(daily_return)
    UNION
    SELECT 'navs', portfolio_id, dt FROM navs WHERE nav IS NOT NULL
),
steps AS (
    SELECT *, lead(dt) OVER (PARTITION BY series, portfolio_id ORDER BY dt) AS next_dt FROM present
)
SELECT
    series,
    portfolio_id,
    dt + 1 AS gap_start,
    next_dt - 1 AS gap_end,
    (next_dt - dt - 1)::INTEGER AS missing_days
FROM steps
WHERE next_dt > dt + 1
"""

RETURN_RECONCILIATION_SQL = f"""
WITH {LEVELS}, {FINITE_RETURNS},
implied_returns AS (
    SELECT portfolio_id, today.dt, today.level / yesterday.level - 1 AS implied
    FROM levels AS today JOIN levels AS yesterday USING (portfolio_id)
    WHERE yesterday.dt = today.dt - 1
)
SELECT
    portfolio_id,
    date_trunc('month', dt)::DATE AS month,
    count(implied - daily_return) AS compared_days,
    count(*) FILTER (daily_return IS NULL) AS implied_only_days,
    count(*) FILTER (implied IS NULL) AS stored_only_days,
    count(*) FILTER (abs(implied - daily_return) - 0.0005 > 1e-10) AS break_days,
    max(abs(implied - daily_return)) AS max_difference
FROM implied_returns FULL JOIN finite_returns USING (portfolio_id, dt)
GROUP BY 1, 2
"""

COHORT_RETURN_OUTLIERS_SQL = f"""
WITH {FINITE_RETURNS}, {PORTFOLIO_COHORTS},
centred AS (
    SELECT
        dt,
        strategy,
        risk_level,
        portfolio_id,
        daily_return,
        median(daily_return) OVER peers AS cohort_median
    FROM finite_returns JOIN portfolio_cohorts USING (portfolio_id)
    WINDOW peers AS (PARTITION BY dt, strategy, risk_level)
    QUALIFY count(*) OVER peers >= 3
)
SELECT *, median(abs(daily_return - cohort_median)) OVER cell AS median_deviation
FROM centred
WINDOW cell AS (PARTITION BY dt, strategy, risk_level)
QUALIFY abs(daily_return - cohort_median) - greatest(0.005, 6 * median_deviation) > 1e-9
"""

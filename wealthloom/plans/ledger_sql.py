"""DuckDB SQL queries for the ledger extracts and cash-flow analyses."""

from wealthloom.plans.common_sql import FLOWS, ID_PAIRS, NAV_DAYS

WEALTH_TRANSACTION_EXTRACT_SQL = f"""
WITH {ID_PAIRS}
SELECT transactions.*, external_id
FROM transactions JOIN id_pairs USING (portfolio_id)
WHERE business_line = 'Wealth'
"""

TRANSACTING_PORTFOLIOS_SQL = (
    f"SELECT DISTINCT portfolio_id FROM ({WEALTH_TRANSACTION_EXTRACT_SQL})"
)

UNDELIVERABLE_TRANSACTIONS_SQL = f"""
SELECT
    portfolio_id,
    CASE
        WHEN portfolio_id IS NULL THEN 'no portfolio id'
        WHEN portfolio_id IN (SELECT portfolio_id FROM portfolios) THEN 'no external id'
        ELSE 'unknown portfolio'
    END AS reason,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT * FROM transactions WHERE business_line = 'Wealth')
WHERE transaction_id NOT IN (SELECT transaction_id FROM ({WEALTH_TRANSACTION_EXTRACT_SQL}))
GROUP BY 1, 2
"""

RUNNING_NET_DEPOSITS_SQL = f"""
WITH {FLOWS},
balances AS (
    SELECT * EXCLUDE (transaction_type), (sum(amount) OVER so_far)::DECIMAL(28, 2) AS net_deposit
    FROM flows
    WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY transaction_dt, transaction_id)
)
SELECT *, max(net_deposit) OVER history AS peak_net_deposit
FROM balances
WINDOW history AS (PARTITION BY portfolio_id ORDER BY transaction_dt, transaction_id)
"""

FLOWS_AGAINST_NAV_SQL = f"""
WITH {FLOWS}, {NAV_DAYS}
SELECT
    flows.* EXCLUDE (transaction_type),
    dt AS nav_dt,
    nav AS prior_nav,
    CASE WHEN nav > 0 THEN amount::DOUBLE / nav::DOUBLE END AS nav_share
FROM flows
ASOF LEFT JOIN (SELECT * FROM nav_days WHERE nav IS NOT NULL) AS known
    ON flows.portfolio_id = known.portfolio_id AND transaction_dt > dt
"""

WITHDRAWALS_AFTER_DEPOSITS_SQL = f"""
WITH {FLOWS},
deposits AS (
    SELECT portfolio_id, transaction_dt AS dt, count(*) AS day_count, sum(amount) AS day_total
    FROM flows
    WHERE transaction_type = 'Deposit' AND amount > 0
    GROUP BY 1, 2
)
SELECT
    transaction_id,
    portfolio_id,
    transaction_dt,
    amount,
    sum(day_count)::BIGINT AS deposit_count,
    sum(day_total)::DECIMAL(28, 2) AS deposit_total,
    max(dt) AS latest_deposit_date
FROM flows JOIN deposits USING (portfolio_id)
WHERE transaction_type = 'Withdrawal' AND amount < 0 AND transaction_dt - dt BETWEEN 0 AND 30
GROUP BY 1, 2, 3, 4
"""

MONTHLY_NAV_BRIDGE_SQL = f"""
WITH {FLOWS}, {NAV_DAYS},
months AS (
    SELECT
        portfolio_id,
        opening.dt + 1 AS month,
        opening.nav AS opening_nav,
        closing.nav AS closing_nav
    FROM nav_days AS opening JOIN nav_days AS closing USING (portfolio_id)
    WHERE opening.dt = last_day(opening.dt) AND closing.dt = last_day(opening.dt + 1)
        AND opening.nav IS NOT NULL AND closing.nav IS NOT NULL
)
SELECT
    portfolio_id,
    month,
    opening_nav,
    coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0)::DECIMAL(28, 2) AS deposits,
    coalesce(sum(amount) FILTER (transaction_type <> 'Deposit'), 0)::DECIMAL(28, 2) AS withdrawals,
    (closing_nav - opening_nav - coalesce(sum(amount), 0))::DECIMAL(28, 2) AS market_gain,
    closing_nav
FROM months
LEFT JOIN (SELECT *, date_trunc('month', transaction_dt)::DATE AS month FROM flows)
    USING (portfolio_id, month)
GROUP BY portfolio_id, month, opening_nav, closing_nav
"""

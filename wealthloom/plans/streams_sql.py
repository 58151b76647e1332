"""DuckDB batch queries for each stream's expected output once all input is processed."""

from wealthloom.plans.common_sql import FLOWS, LISTINGS
from wealthloom.plans.daily_cohorts_sql import PANEL
from wealthloom.plans.ledger_sql import WEALTH_TRANSACTION_EXTRACT_SQL
from wealthloom.plans.returns_sql import RETURNS_FROM_CUMULATIVE_SQL
from wealthloom.plans.topups_sql import TOPUP_HISTORY_BACKFILL_SQL

STREAM_TRANSACTION_EXTRACT_SQL = (
    f"SELECT DISTINCT * FROM ({WEALTH_TRANSACTION_EXTRACT_SQL})"
)

STREAM_TOPUP_CHECK_SQL = TOPUP_HISTORY_BACKFILL_SQL

STREAM_RETURNS_FROM_CUMULATIVE_SQL = f"""
SELECT portfolio_id, dt, daily_return FROM ({RETURNS_FROM_CUMULATIVE_SQL})
"""

STREAM_WEEKLY_FLOWS_SQL = """
SELECT
    week_start,
    business_line,
    count(*) AS flow_count,
    coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0)::DECIMAL(28, 2) AS deposits,
    coalesce(sum(amount) FILTER (transaction_type <> 'Deposit'), 0)::DECIMAL(28, 2) AS withdrawals,
    count(*) FILTER (loaded_at::DATE > week_start + 7) AS late_count
FROM (SELECT DISTINCT *, date_trunc('week', transaction_dt)::DATE AS week_start FROM transactions)
WHERE transaction_type IN ('Deposit', 'Withdrawal')
    AND transaction_dt IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""

STREAM_DEPOSIT_BURSTS_SQL = f"""
WITH {FLOWS},
pauses AS (
    SELECT *, transaction_dt - lag(transaction_dt) OVER history AS pause
    FROM flows
    WHERE transaction_type = 'Deposit' AND amount > 0
    WINDOW history AS (PARTITION BY portfolio_id ORDER BY transaction_dt, transaction_id)
),
bursts AS (
    SELECT *, sum(coalesce(pause > 3, true)::INTEGER) OVER so_far AS burst
    FROM pauses
    WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY transaction_dt, transaction_id)
)
SELECT
    portfolio_id,
    min(transaction_dt) AS first_dt,
    max(transaction_dt) AS last_dt,
    count(*) AS deposit_count,
    sum(amount)::DECIMAL(28, 2) AS deposit_total
FROM bursts
GROUP BY portfolio_id, burst
HAVING count(*) >= 3
"""

STREAM_COHORT_RETURNS_SQL = f"""
WITH {LISTINGS}, {PANEL}
SELECT dt, strategy, risk_level, avg(daily_return) AS mean_return, count(*) AS row_count
FROM listings JOIN panel USING (dt, external_id)
GROUP BY 1, 2, 3
"""

STREAM_LATEST_NAV_SQL = """
SELECT
    portfolio_id,
    max(navs.dt) AS dt,
    arg_max(navs.nav, navs.dt) AS nav,
    max(navs.nav) AS peak_nav,
    first(navs.dt ORDER BY navs.nav DESC, navs.dt) AS peak_dt
FROM navs
WHERE navs.nav IS NOT NULL
GROUP BY portfolio_id
"""

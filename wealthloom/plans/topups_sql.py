"""Top-up monitoring in DuckDB SQL, with each Monday's report computed from the full history."""

from wealthloom.plans.common_sql import FLOWS, NAV_DAYS

_MONDAYS = """
mondays AS (SELECT DATE '2023-01-02' + 7 * unnest(range(52))::INTEGER AS report_date)"""

# The "visible" placeholder is a predicate that selects the loaded rows available to a report.
_CUMULATIVE_ACTIVITY = """
standings AS (
    SELECT
        report_date,
        portfolio_id,
        bank_account,
        min(transaction_dt) FILTER (transaction_type = 'Deposit') AS first_deposit_date,
        max(transaction_dt) FILTER (transaction_type = 'Deposit') AS latest_deposit_date,
        sum(CASE WHEN transaction_type IN ('Deposit', 'Withdrawal') THEN amount ELSE 0 END)
            ::DECIMAL(28, 2) AS net_deposit
    FROM (SELECT DISTINCT * EXCLUDE (memo) FROM transactions)
    JOIN mondays ON transaction_dt <= report_date
    WHERE portfolio_id IS NOT NULL AND {visible}
    GROUP BY 1, 2, 3
)"""

_REPORTS = f"""
WITH {_MONDAYS}, {_CUMULATIVE_ACTIVITY}
SELECT DISTINCT
    report_date,
    portfolio_id,
    standings.bank_account,
    account_id,
    created_dt,
    net_deposit,
    coalesce(potential_assets, 0) AS potential_assets,
    nav AS snapshot_nav,
    latest_deposit_date,
    CASE WHEN net_deposit > coalesce(potential_assets, 0) + 5000 THEN 0 ELSE 1 END AS check_flag
FROM standings
JOIN portfolios USING (portfolio_id)
JOIN accounts USING (account_id)
JOIN (SELECT *, dt + 2 AS report_date FROM navs) USING (portfolio_id, report_date)
WHERE first_deposit_date <> latest_deposit_date
    AND latest_deposit_date >= report_date - 7 AND latest_deposit_date < report_date
    AND business_line = 'Wealth' AND current_nav > 2000
    AND created_dt >= DATE '2022-10-03' AND created_dt < report_date - 7
    AND {{visible}}
"""

NET_DEPOSITS_SQL = f"""
WITH {_MONDAYS}, {_CUMULATIVE_ACTIVITY.format(visible="true")}
SELECT *, coalesce(first_deposit_date <> latest_deposit_date, false) AS has_topup FROM standings
"""

TOPUP_HISTORY_BACKFILL_SQL = _REPORTS.format(visible="true")

TOPUP_WEEKLY_CHECK_SQL = f"""
SELECT * FROM ({TOPUP_HISTORY_BACKFILL_SQL}) WHERE report_date = DATE '2023-02-13'
"""

TOPUP_BREACH_CASES_SQL = f"""
SELECT
    account_id,
    portfolio_id,
    min(report_date) AS first_breach_date,
    max(report_date) AS latest_breach_date,
    count(DISTINCT report_date) AS breach_weeks,
    max(net_deposit - potential_assets)::DECIMAL(28, 2) AS max_excess
FROM ({TOPUP_HISTORY_BACKFILL_SQL})
WHERE check_flag = 0
GROUP BY 1, 2
"""

TOPUP_LATE_RESTATEMENT_SQL = f"""
WITH known AS ({_REPORTS.format(visible="loaded_at::DATE <= report_date")}),
settled AS ({TOPUP_HISTORY_BACKFILL_SQL})
SELECT
    coalesce(known.report_date, settled.report_date) AS report_date,
    coalesce(known.portfolio_id, settled.portfolio_id) AS portfolio_id,
    coalesce(known.bank_account, settled.bank_account) AS bank_account,
    coalesce(known.account_id, settled.account_id) AS account_id,
    coalesce(known.created_dt, settled.created_dt) AS created_dt,
    CASE
        WHEN known.report_date IS NULL THEN 'added'
        WHEN settled.report_date IS NULL THEN 'removed'
        ELSE 'amended'
    END AS change,
    known.net_deposit AS known_net,
    settled.net_deposit AS final_net,
    known.check_flag AS known_flag,
    settled.check_flag AS final_flag
FROM known
FULL JOIN settled ON known.report_date = settled.report_date
    AND known.portfolio_id = settled.portfolio_id
    AND known.bank_account IS NOT DISTINCT FROM settled.bank_account
    AND known.account_id = settled.account_id
    AND known.created_dt = settled.created_dt
WHERE known.report_date IS NULL OR settled.report_date IS NULL
    OR known.net_deposit IS DISTINCT FROM settled.net_deposit
"""

TOPUP_BLIND_SPOTS_SQL = f"""
WITH {_MONDAYS}, {_CUMULATIVE_ACTIVITY.format(visible="true")},
topups AS (
    SELECT standings.*, max(transaction_dt) AS topup_date
    FROM standings
    JOIN transactions ON transactions.portfolio_id = standings.portfolio_id
        AND transactions.bank_account IS NOT DISTINCT FROM standings.bank_account
    WHERE transaction_type = 'Deposit' AND transaction_dt > first_deposit_date
        AND report_date - transaction_dt BETWEEN 1 AND 7
    GROUP BY ALL
),
in_scope AS (
    SELECT report_date, portfolio_id, count(accounts.account_id) AS clients
    FROM portfolios
    JOIN mondays ON created_dt >= DATE '2022-10-03' AND created_dt < report_date - 7
    LEFT JOIN accounts USING (account_id)
    WHERE business_line = 'Wealth' AND current_nav > 2000
    GROUP BY ALL
),
valued AS (SELECT DISTINCT portfolio_id, dt + 2 AS report_date, true AS has_nav FROM navs)
SELECT report_date, portfolio_id, bank_account, topup_date, net_deposit, CASE
    WHEN portfolio_id NOT IN (SELECT portfolio_id FROM portfolios) THEN 'unknown_portfolio'
    WHEN clients IS NULL THEN 'out_of_scope'
    WHEN clients = 0 THEN 'unknown_account'
    WHEN has_nav IS NULL THEN 'no_nav'
    ELSE 'deposit_on_report_date'
END AS reason
FROM topups
LEFT JOIN in_scope USING (report_date, portfolio_id)
LEFT JOIN valued USING (report_date, portfolio_id)
WHERE NOT EXISTS (
    FROM ({TOPUP_HISTORY_BACKFILL_SQL}) AS reported
    WHERE reported.report_date = topups.report_date AND reported.portfolio_id = topups.portfolio_id
        AND reported.bank_account IS NOT DISTINCT FROM topups.bank_account
)
"""

ACCOUNT_SNAPSHOT_SQL = f"""
WITH {_MONDAYS}, {NAV_DAYS}
SELECT DISTINCT
    report_date,
    account_id,
    portfolio_id,
    created_dt,
    current_nav,
    potential_assets,
    nav AS snapshot_nav
FROM accounts
JOIN portfolios USING (account_id)
JOIN nav_days USING (portfolio_id)
JOIN mondays ON dt = report_date - 2
WHERE business_line = 'Wealth' AND created_dt < report_date
"""

ACCOUNT_TOPUP_CHECK_SQL = f"""
WITH {_MONDAYS}, {FLOWS},
owners AS (SELECT DISTINCT account_id, portfolio_id FROM portfolios WHERE business_line = 'Wealth'),
totals AS (
    SELECT
        report_date,
        account_id,
        count(DISTINCT portfolio_id) AS portfolio_count,
        sum(amount)::DECIMAL(28, 2) AS net_deposit
    FROM flows JOIN owners USING (portfolio_id) JOIN mondays ON transaction_dt <= report_date
    GROUP BY 1, 2
    HAVING bool_or(transaction_type = 'Deposit' AND report_date - transaction_dt BETWEEN 1 AND 7)
)
SELECT
    totals.*,
    coalesce(potential_assets, 0) AS potential_assets,
    CASE WHEN net_deposit > coalesce(potential_assets, 0) + 5000 THEN 0 ELSE 1 END AS check_flag
FROM totals JOIN accounts USING (account_id)
"""

LINKED_PORTFOLIO_GROUPS_SQL = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT portfolio_id, kind, id
    FROM portfolios UNPIVOT (id FOR kind IN (external_id, account_id, bank_account))
),
links AS (
    SELECT DISTINCT one.portfolio_id AS reached, other.portfolio_id AS neighbour
    FROM holders AS one JOIN holders AS other USING (kind, id)
),
reach AS (
    SELECT portfolio_id, portfolio_id AS reached FROM portfolios
    UNION
    SELECT portfolio_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT portfolio_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY portfolio_id
"""

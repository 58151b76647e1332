"""DuckDB reference SQL for the recurring analyst queries."""

SQL_TRANSACTION_TOTALS_SQL = """
SELECT
    date_trunc('month', transaction_dt)::DATE AS month,
    business_line,
    transaction_type,
    count(*) AS transaction_count,
    count(DISTINCT portfolio_id) AS portfolio_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT * FROM transactions)
WHERE transaction_dt <= DATE '2023-12-31'
GROUP BY 1, 2, 3
"""

CLIENT_OVERVIEW_SQL = """
SELECT DISTINCT
    account_id,
    portfolio_id,
    potential_assets,
    (
        SELECT sum(amount)::DECIMAL(28, 2)
        FROM (SELECT DISTINCT * FROM transactions) AS booked
        WHERE booked.portfolio_id = portfolios.portfolio_id
            AND transaction_type IN ('Deposit', 'Withdrawal')
            AND transaction_dt <= DATE '2023-12-31'
    ) AS net_deposit,
    nav,
    CASE WHEN NOT isnan(twr) THEN twr END AS twr,
    CASE WHEN NOT isnan(daily_return) THEN daily_return END AS daily_return
FROM (SELECT *, DATE '2023-12-31' AS dt FROM portfolios) AS portfolios
JOIN accounts USING (account_id)
LEFT JOIN navs USING (portfolio_id, dt)
LEFT JOIN cumulative_returns USING (portfolio_id, dt)
LEFT JOIN daily_returns USING (portfolio_id, dt)
WHERE business_line = 'Wealth'
"""

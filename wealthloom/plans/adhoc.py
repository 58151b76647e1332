"""Recurring analyst queries, run through the SQL entry point."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.jobs.adhoc import run_sql
from wealthloom.operators.ledger import WEALTH
from wealthloom.plans.settings import PREVIEW_ROWS, YEAR
from wealthloom.sources.warehouse import Warehouse

PREVIEW = "SELECT * FROM transactions LIMIT :row_count"

MONTHLY_TOTALS = """
WITH bookings AS (
    SELECT DISTINCT
        transaction_id, portfolio_id, transaction_dt, business_line, transaction_type, amount
    FROM transactions
    WHERE transaction_dt <= :as_of
)
SELECT
    trunc(transaction_dt, 'month') AS month,
    business_line,
    transaction_type,
    count(*) AS transaction_count,
    count(DISTINCT portfolio_id) AS portfolio_count,
    sum(amount) AS total_amount
FROM bookings
GROUP BY ALL
"""

CLIENT_OVERVIEW = """
WITH owned AS (
    SELECT DISTINCT account_id, portfolio_id FROM portfolios WHERE business_line = :business_line
), flows AS (
    SELECT DISTINCT transaction_id, portfolio_id, amount
    FROM transactions
    WHERE transaction_type IN ('Deposit', 'Withdrawal') AND transaction_dt <= :as_of
), paid_in AS (
    SELECT portfolio_id, sum(amount) AS net_deposit FROM flows GROUP BY portfolio_id
), worth AS (
    SELECT DISTINCT portfolio_id, nav FROM navs WHERE dt = :as_of
), since_start AS (
    SELECT DISTINCT portfolio_id, twr FROM cumulative_returns WHERE dt = :as_of AND NOT isnan(twr)
), that_day AS (
    SELECT DISTINCT portfolio_id, daily_return
    FROM daily_returns
    WHERE dt = :as_of AND NOT isnan(daily_return)
)
SELECT account_id, portfolio_id, potential_assets, net_deposit, nav, twr, daily_return
FROM owned
JOIN accounts USING (account_id)
LEFT JOIN paid_in USING (portfolio_id)
LEFT JOIN worth USING (portfolio_id)
LEFT JOIN since_start USING (portfolio_id)
LEFT JOIN that_day USING (portfolio_id)
"""


def client_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Build a year-end overview of each wealth client's portfolios from all six core tables."""
    parameters = {"as_of": YEAR.end, "business_line": WEALTH}
    return run_sql(Warehouse(spark, folder), CLIENT_OVERVIEW, parameters)


def sql_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly ledger totals by business line and type through the report year's end."""
    return run_sql(Warehouse(spark, folder), MONTHLY_TOTALS, {"as_of": YEAR.end})


def transaction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to ``PREVIEW_ROWS`` raw ledger rows."""
    tables = Warehouse(spark, folder)
    preview = run_sql(tables, PREVIEW, {"row_count": PREVIEW_ROWS})
    return preview.select(tables["transactions"].columns)

"""DuckDB SQL query for the year-end release manifest."""

from wealthloom.plans.composites_sql import COMPOSITE_REPORT_SQL
from wealthloom.plans.daily_cohorts_sql import DAILY_COHORT_REPORT_SQL
from wealthloom.plans.ledger_sql import WEALTH_TRANSACTION_EXTRACT_SQL
from wealthloom.plans.topups_sql import TOPUP_HISTORY_BACKFILL_SQL

# These CTEs shadow the source tables so the report queries only read rows loaded by the release date.
_AS_LOADED = ", ".join(
    f"{table} AS (FROM main.{table} WHERE loaded_at::DATE <= DATE '2024-01-01')"
    for table in ("transactions", "cumulative_returns", "daily_returns", "navs")
)

REPORT_RELEASE_SQL = f"""
WITH {_AS_LOADED}
SELECT
    report,
    date_trunc('month', dt)::DATE AS month,
    count(*) AS row_count,
    sum(twr) AS return_total,
    sum(amount)::DECIMAL(38, 2) AS amount_total
FROM (
    SELECT 'composite_report' AS report, dt, twr, NULL AS amount FROM ({COMPOSITE_REPORT_SQL})
    UNION ALL
    SELECT 'daily_cohort_report', dt, mean_return, NULL FROM ({DAILY_COHORT_REPORT_SQL})
    UNION ALL
    SELECT 'topup_history_backfill', report_date, NULL, net_deposit
    FROM ({TOPUP_HISTORY_BACKFILL_SQL})
    UNION ALL
    SELECT 'wealth_transaction_extract', transaction_dt, NULL, amount
    FROM ({WEALTH_TRANSACTION_EXTRACT_SQL})
)
GROUP BY ALL
"""

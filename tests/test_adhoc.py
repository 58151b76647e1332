from collections import Counter

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import jan, portfolio, read_table_rows, make_transaction
from wealthloom.jobs.adhoc import run_sql
from wealthloom.plans.adhoc import transaction_preview


def test_parameter_binding_prevents_sql_injection(warehouse_of):
    # This synthetic ID would match every row if it were interpolated into the SQL.
    malicious_id = "x' OR '1' = '1"
    tables = warehouse_of(portfolios=[portfolio("P1"), portfolio(malicious_id)])
    statement = "SELECT portfolio_id FROM portfolios WHERE portfolio_id = :wanted"

    assert_rows(run_sql(tables, statement, {"wanted": malicious_id}), [(malicious_id,)])


def test_preview_returns_1000_unmodified_rows(spark, messy_folder):
    source_counts = Counter(
        tuple(row.values()) for row in read_table_rows(messy_folder, "transactions")
    )
    preview_counts = Counter(collect_rows(transaction_preview(spark, messy_folder)))
    assert preview_counts.total() == 1_000 and preview_counts <= source_counts


def test_preview_returns_all_rows_when_ledger_is_below_limit(spark, warehouse_of):
    tables = warehouse_of(transactions=[make_transaction("P1", jan(1), 1)] * 2)
    assert transaction_preview(spark, tables.folder).count() == 2

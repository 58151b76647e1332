"""Export ledger extracts for the downstream system."""

from pyspark.sql import DataFrame

from wealthloom.operators.ledger import (
    WEALTH,
    enriched_transactions,
    transacting_portfolios,
)
from wealthloom.sources.exports import CsvExport
from wealthloom.sources.warehouse import Warehouse

TRANSACTIONS = "transaction_extract"
PORTFOLIOS = "transacting_portfolios"


def export_transactions(
    warehouse: Warehouse, output: str, business_line: str = WEALTH
) -> DataFrame:
    """Overwrite the full CSV extract of a business line's transactions, with their external ids."""
    transactions = warehouse.with_extras("transactions")
    df = enriched_transactions(transactions, warehouse["portfolios"], business_line)
    return CsvExport(warehouse.spark, output, TRANSACTIONS).write(df)


def export_portfolios(
    warehouse: Warehouse, output: str, business_line: str = WEALTH
) -> DataFrame:
    """Overwrite the CSV of the portfolios that appear in the transaction extract."""
    df = transacting_portfolios(
        warehouse["transactions"], warehouse["portfolios"], business_line
    )
    return CsvExport(warehouse.spark, output, PORTFOLIOS).write(df)

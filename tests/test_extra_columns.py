"""Test that undeclared columns propagate to SQL queries, the extract and the loaded ledger."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows
from tests.support.files import read_csv
from tests.support.tables import jan, portfolio, make_transaction
from wealthloom.jobs import adhoc, extracts
from wealthloom.jobs.loaded_ledger import LoadedLedger
from wealthloom.sources.warehouse import SchemaMismatch


@pytest.fixture
def tables(warehouse_of):
    transactions = [
        make_transaction("P1", jan(i), 1, transaction_id=i) for i in (1, 2, 3)
    ]
    return warehouse_of(portfolios=[portfolio("P1")], transactions=transactions)


def test_new_source_column_propagates_to_sql_and_extract(tables, output):
    extra_column_df = (
        tables["transactions"].limit(1).withColumn("booking.ref", lit("007"))
    )
    extra_column_df.write.parquet(
        f"{tables.folder}/transactions.parquet", mode="append"
    )

    extracts.export_transactions(tables, output)

    header, rows = read_csv(Path(output, extracts.TRANSACTIONS))
    assert sorted(row[header.index("booking.ref")] for row in rows) == [
        "",
        "",
        "",
        "007",
    ]
    assert_rows(
        adhoc.run_sql(tables, "SELECT max(`booking.ref`) FROM Transactions"), [("007",)]
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_ledger_load_is_idempotent_and_order_independent(spark, tables, output, order):
    transactions_df = tables["transactions"]
    later_df = transactions_df.filter("transaction_id > 1").withColumn(
        "posted.on", col("transaction_dt")
    )
    deliveries = [
        transactions_df.union(transactions_df)
        .filter("transaction_id < 3")
        .withColumn("_version", lit(" 007")),
        later_df.select(*(f"`{name}`" for name in reversed(later_df.columns))),
    ]
    ledger = LoadedLedger(spark, output)

    for index in order:
        ledger.load(deliveries[index])

    loaded_tables = ledger.within(tables)
    assert_rows(
        adhoc.run_sql(
            loaded_tables,
            "SELECT transaction_id, _version, `posted.on` FROM transactions",
        ),
        [(1, " 007", None), (2, " 007", jan(2)), (3, None, jan(3))],
    )
    extract_df = extracts.export_transactions(loaded_tables, output)
    assert extract_df.columns == [
        *transactions_df.columns,
        "_version",
        "posted.on",
        "external_id",
    ]


def test_column_type_change_raises_schema_mismatch(spark, tables, output):
    with pytest.raises(SchemaMismatch, match="amount:double"):
        LoadedLedger(spark, output).load(
            tables["transactions"].withColumn("amount", lit(1.5))
        )

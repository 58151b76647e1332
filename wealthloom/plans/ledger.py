"""Ledger extracts and cash-flow analyses."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.jobs import extracts
from wealthloom.operators import flows, ledger, sketches
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def wealth_transaction_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export Wealth business line transactions with external IDs for the downstream system."""
    tables = Warehouse(spark, folder)
    exported_df = extracts.export_transactions(
        tables, make_scratch_path(spark, "extract")
    )
    return exported_df.select(*tables["transactions"].columns, "external_id")


def transacting_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Export the distinct portfolio IDs in the Wealth transaction extract."""
    return extracts.export_portfolios(
        Warehouse(spark, folder), make_scratch_path(spark, "extract")
    )


def undeliverable_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transactions with no external ID to reconcile the extract with the ledger."""
    tables = Warehouse(spark, folder)
    return ledger.undeliverable_transactions(
        tables["transactions"], tables["portfolios"]
    )


def running_net_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's cumulative net deposits after every deposit and withdrawal."""
    transactions_df = Warehouse(spark, folder)["transactions"]
    return flows.running_net_deposits(ledger.cash_flows(transactions_df))


def flows_against_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Express each cash flow as a fraction of the portfolio's most recent prior NAV."""
    tables = Warehouse(spark, folder)
    return flows.flows_against_nav(
        ledger.cash_flows(tables["transactions"]), tables["navs"]
    )


def withdrawals_after_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Find withdrawals within 30 days of a deposit for compliance review of pass-through flows."""
    transactions_df = Warehouse(spark, folder)["transactions"]
    return flows.withdrawals_after_deposits(ledger.cash_flows(transactions_df))


def monthly_nav_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each portfolio's monthly NAV change into deposits, withdrawals and market gain."""
    tables = Warehouse(spark, folder)
    return flows.monthly_nav_bridge(
        ledger.cash_flows(tables["transactions"]), tables["navs"]
    )


def approx_active_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct portfolio counts per transaction type by week, by quarter and overall."""
    return sketches.estimate_active_portfolios(Warehouse(spark, folder)["transactions"])

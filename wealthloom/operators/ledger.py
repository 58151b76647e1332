"""Cash flows and downstream system extracts derived from the transaction ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, when

from wealthloom.functions.dates import week_start
from wealthloom.functions.numbers import zero_amount
from wealthloom.operators.master import id_pairs, known_ids
from wealthloom.operators.skew import join_with_bounded_partitions

WEALTH = "Wealth"
DEPOSIT = "Deposit"
WITHDRAWAL = "Withdrawal"
FLOW_COLUMNS = ("transaction_id", "portfolio_id", "transaction_dt", "amount")


def is_type(*transaction_types: str) -> Column:
    """Check whether the transaction type exactly matches one of the given types."""
    return col("transaction_type").isin(*transaction_types)


def sum_by_type(transaction_type: str) -> Column:
    """Sum the signed amounts of one transaction type, returning 0 if there are none."""
    return F.sum(
        when(is_type(transaction_type), col("amount")).otherwise(zero_amount())
    )


def cash_flows(transactions: DataFrame) -> DataFrame:
    """Return deduplicated deposits and withdrawals that have an id, portfolio, date and amount."""
    flows = transactions.filter(is_type(DEPOSIT, WITHDRAWAL))
    return flows.select(*FLOW_COLUMNS, "transaction_type").dropna().distinct()


def weekly_flows(transactions: DataFrame) -> DataFrame:
    """Sum flows per week and business line, counting those loaded too late for Monday's report."""
    flows = transactions.filter(is_type(DEPOSIT, WITHDRAWAL)).drop("memo")
    week = week_start("transaction_dt")
    is_late = col("loaded_at").cast("date") > date_add(week, 7)
    return (
        flows.dropna(subset=["transaction_dt", "amount"])
        .distinct()
        .groupBy(week.alias("week_start"), "business_line")
        .agg(
            count("*").alias("flow_count"),
            sum_by_type(DEPOSIT).alias("deposits"),
            sum_by_type(WITHDRAWAL).alias("withdrawals"),
            count_if(is_late).alias("late_count"),
        )
    )


def filter_by_business_line(transactions: DataFrame, business_line: str) -> DataFrame:
    """Filter on the transaction's own business line, regardless of its portfolio's."""
    return transactions.filter(col("business_line") == business_line)


def with_external_ids(
    transactions: DataFrame, portfolios: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Join each transaction to every external id of its portfolio, dropping unmatched rows.

    If the id mapping is too large to broadcast, the transactions (or their source rows,
    ``sized_by``) are counted first, so partition sizes stay bounded despite ledger growth or skew
    from pooled portfolios. An existing ``external_id`` column becomes ``delivered_external_id``.
    """
    transactions = transactions.withColumnRenamed(
        "external_id", "delivered_external_id"
    )
    return join_with_bounded_partitions(
        transactions, id_pairs(portfolios), "portfolio_id", sized_by
    )


def enriched_transactions(
    transactions: DataFrame, portfolios: DataFrame, business_line: str = WEALTH
) -> DataFrame:
    """Build the downstream extract: a business line's ledger rows with external ids."""
    return with_external_ids(
        filter_by_business_line(transactions, business_line), portfolios
    )


def transacting_portfolios(
    transactions: DataFrame, portfolios: DataFrame, business_line: str = WEALTH
) -> DataFrame:
    """Return the portfolios in ``enriched_transactions`` without building the extract."""
    active_ids = (
        filter_by_business_line(transactions, business_line)
        .select("portfolio_id")
        .distinct()
    )
    return active_ids.join(id_pairs(portfolios), "portfolio_id", "left_semi")


def undeliverable_transactions(
    transactions: DataFrame, portfolios: DataFrame, business_line: str = WEALTH
) -> DataFrame:
    """Summarize the rows ``enriched_transactions`` drops, per portfolio and with a ``reason``."""
    reason = (
        when(col("portfolio_id").isNull(), "no portfolio id")
        .when(col("is_known"), "no external id")
        .otherwise("unknown portfolio")
    )
    return (
        filter_by_business_line(transactions, business_line)
        .select(*FLOW_COLUMNS)
        .distinct()
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
        )
        .join(id_pairs(portfolios), "portfolio_id", "left_anti")
        .join(known_ids(portfolios, "portfolio_id"), "portfolio_id", "left")
        .select(
            "portfolio_id", reason.alias("reason"), "transaction_count", "total_amount"
        )
    )

"""Estimate the wealth of clients who declared none, from their portfolios and deposits.

Wealth spans orders of magnitude, so both the label and the features are log-transformed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log

from wealthloom.models.regression import fit_and_predict, assign_split
from wealthloom.operators.ledger import DEPOSIT, cash_flows, is_type, sum_by_type
from wealthloom.scratch import materialize

MODEL_NAME = "potential_assets"
AMOUNT_COLUMNS = ("portfolios", "current_nav", "deposits", "largest_deposits")
FEATURES = tuple(
    f"{prefix}_{column}" for column in AMOUNT_COLUMNS for prefix in ("has", "log")
)
LOG_RANGE = (math.log(0.01), math.log(1e16))


def account_features(
    accounts: DataFrame, portfolios: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add ``FEATURES`` to each account. Indicators distinguish missing amounts from small ones."""
    deposits = (
        cash_flows(transactions.filter(is_type(DEPOSIT)))
        .groupBy("portfolio_id")
        .agg(
            sum_by_type(DEPOSIT).alias("deposits"),
            F.max("amount").alias("largest_deposits"),
        )
    )
    totals = (
        portfolios.groupBy("account_id", "portfolio_id")
        .agg(lit(1).alias("portfolios"), F.max("current_nav").alias("current_nav"))
        .join(deposits, "portfolio_id", "left")
        .groupBy("account_id")
        .agg(*(F.sum(column).alias(column) for column in AMOUNT_COLUMNS))
    )
    indicators = {
        f"has_{column}": (col(column) > 0).cast("double") for column in AMOUNT_COLUMNS
    }
    log_features = {f"log_{column}": log(column) for column in AMOUNT_COLUMNS}
    return (
        accounts.join(totals, "account_id", "left")
        .withColumns(indicators | log_features)
        .fillna(0.0, subset=FEATURES)
        .drop(*AMOUNT_COLUMNS)
    )


def estimate_assets(
    accounts: DataFrame, portfolios: DataFrame, transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Train on accounts with positive ``potential_assets`` and estimate assets for all accounts."""
    examples = materialize(
        account_features(accounts, portfolios, transactions)
        .withColumn("label", log("potential_assets"))
        .withColumn("split", assign_split("account_id"))
    )
    return fit_and_predict(
        examples, FEATURES, LOG_RANGE, f"{output_dir}/{MODEL_NAME}"
    ).select(
        "account_id",
        "potential_assets",
        "split",
        exp("prediction").alias("estimated_assets"),
    )

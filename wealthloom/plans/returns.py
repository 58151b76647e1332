"""Portfolio-level return calculations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.jobs import weekday_returns
from wealthloom.operators import flows, money_weighted, performance, returns
from wealthloom.operators.ledger import cash_flows
from wealthloom.plans.settings import RETURNS_PUBLISHED_AT, YEAR
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def period_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's time-weighted return for the reporting year."""
    cumulative_df = Warehouse(spark, folder)["cumulative_returns"]
    return returns.period_return(
        cumulative_df, YEAR.start - timedelta(days=1), YEAR.end
    )


def first_return_date(spark: SparkSession, folder: str) -> DataFrame:
    """Find the earliest return date for each external ID."""
    tables = Warehouse(spark, folder)
    return returns.first_return_date(tables["cumulative_returns"], tables["portfolios"])


def returns_from_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns between consecutive observations of the cumulative series."""
    return returns.to_daily_returns(Warehouse(spark, folder)["cumulative_returns"])


def weekend_folded_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekday-only returns, compounding weekend returns into the preceding Friday."""
    return returns.compound_weekend_returns(returns_from_cumulative(spark, folder))


def weekday_returns_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekday returns as first published with their values after upserting later loads."""
    tables = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "weekday-returns")
    published_df = weekday_returns.update(
        tables, output_path, before=RETURNS_PUBLISHED_AT
    )
    updated_df = weekday_returns.update(tables, output_path)
    return published_df.toDF(*PORTFOLIO_DAY_KEY, "old_return").join(
        updated_df.toDF(*PORTFOLIO_DAY_KEY, "new_return"),
        list(PORTFOLIO_DAY_KEY),
        "full",
    )


def invested_returns_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract cumulative returns, NAVs and master data for invested portfolios.

    Only rows above the NAV and portfolio age thresholds are included.
    """
    tables = Warehouse(spark, folder)
    return returns.get_invested_returns(
        tables["cumulative_returns"], tables["navs"], tables["portfolios"]
    )


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's monthly and year-to-date returns."""
    return performance.monthly_returns(Warehouse(spark, folder)["daily_returns"])


def trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three-month, year-to-date and one-year returns at each month-end for fact sheets."""
    return performance.trailing_returns(Warehouse(spark, folder)["cumulative_returns"])


def money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute money-weighted returns for the reporting year, accounting for cash-flow timing."""
    tables = Warehouse(spark, folder)
    cash_flows_df = cash_flows(tables["transactions"])
    return money_weighted.money_weighted_return(cash_flows_df, tables["navs"], YEAR)


def twr_rebuild_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute returns from NAVs and cash flows to independently validate the stored returns."""
    tables = Warehouse(spark, folder)
    return flows.recompute_returns(
        cash_flows(tables["transactions"]), tables["navs"], tables["cumulative_returns"]
    )

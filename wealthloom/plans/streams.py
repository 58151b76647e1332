"""Streaming jobs, each run from an empty checkpoint until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.plans.settings import YEAR
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse
from wealthloom.streaming.allocations import CurrentAllocations
from wealthloom.streaming.ledger import (
    DepositBursts,
    TopupMonitor,
    TransactionFeed,
    WeeklyFlows,
)
from wealthloom.streaming.valuations import CohortReturns, DailyReturns, LatestNav


def stream_transaction_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each wealth transaction to the downstream feed exactly once."""
    return TransactionFeed(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()


def stream_topup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the year's weekly top-up reports, updating them for late-arriving transactions."""
    return TopupMonitor(
        Warehouse(spark, folder), make_scratch_path(spark, "stream"), YEAR
    ).catch_up()


def stream_weekly_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weekly deposits, withdrawals and late-arrival counts per business line."""
    return WeeklyFlows(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()


def stream_deposit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of deposits into one portfolio, which may indicate a split top-up."""
    return DepositBursts(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()


def stream_returns_from_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Derive daily returns from cumulative returns, correcting them when a gap is filled."""
    return DailyReturns(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()


def stream_cohort_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean daily returns per cohort from the return and NAV streams."""
    return CohortReturns(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()


def stream_latest_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Track each portfolio's latest and peak NAV."""
    return LatestNav(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()


def stream_allocation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Track each portfolio's current asset classes from the latest report received."""
    return CurrentAllocations(
        Warehouse(spark, folder), make_scratch_path(spark, "stream")
    ).catch_up()

"""Top-up monitoring for compliance."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.jobs import topups as job
from wealthloom.operators import linkage, topups
from wealthloom.operators.blind_spots import find_unreported_topups
from wealthloom.operators.ledger import cash_flows
from wealthloom.plans.settings import TOPUP_REPORT_DATE, YEAR
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def topup_weekly_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build one Monday's report of the previous week's top-ups, flagging limit breaches."""
    return job.run_week(
        Warehouse(spark, folder), make_scratch_path(spark, "topups"), TOPUP_REPORT_DATE
    )


def topup_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the weekly report for every Monday of the report year."""
    return job.backfill(
        Warehouse(spark, folder), make_scratch_path(spark, "topups"), YEAR
    )


def topup_breach_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the year's breaches into one case per client and portfolio."""
    return topups.build_breach_cases(job.reports(Warehouse(spark, folder), YEAR))


def topup_late_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of past reports that changed because of late-arriving data."""
    warehouse = Warehouse(spark, folder)
    as_reported_df = job.reports(warehouse, YEAR, as_known_then=True)
    return topups.find_restatements(as_reported_df, job.reports(warehouse, YEAR))


def topup_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year's top-ups omitted from weekly reports, by design or due to missing data."""
    warehouse = Warehouse(spark, folder)
    table_names = ("transactions", "accounts", "portfolios", "navs")
    return find_unreported_topups(*(warehouse[name] for name in table_names), YEAR)


def net_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Return deposit dates and all-time net deposits per cash account for the year's Mondays."""
    return topups.net_deposits(Warehouse(spark, folder)["transactions"], YEAR)


def account_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Join clients' declared assets to their portfolios' NAVs for each Monday of the year."""
    warehouse = Warehouse(spark, folder)
    return topups.account_snapshot(
        warehouse["accounts"], warehouse["portfolios"], warehouse["navs"], YEAR
    )


def account_topup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the limit per client, to catch deposits spread over several portfolios."""
    warehouse = Warehouse(spark, folder)
    flows_df = cash_flows(warehouse["transactions"])
    return topups.account_topup_check(
        flows_df, warehouse["accounts"], warehouse["portfolios"], YEAR
    )


def linked_portfolio_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group portfolios linked by shared ids, so that compliance can treat them as one party."""
    return linkage.linked_groups(Warehouse(spark, folder)["portfolios"])

"""Cohort returns and membership histories from the daily rosters."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.domain import Cohort
from wealthloom.functions.dates import in_period
from wealthloom.jobs import daily_cohorts as job
from wealthloom.operators import daily_cohorts, rosters
from wealthloom.operators.attrition import roster_attrition
from wealthloom.operators.matrices import day_matrix
from wealthloom.plans.settings import DAILY_ROSTER_PERIOD
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse

_SCOPE = job.Scope(DAILY_ROSTER_PERIOD)


def daily_cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily mean returns and member counts per standard cohort and write all reports."""
    return job.run(
        Warehouse(spark, folder), make_scratch_path(spark, "daily-cohorts"), _SCOPE
    )


def cohort_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the member-level rows used to compute each daily mean as audit evidence."""
    return job.export_detail(
        Warehouse(spark, folder), make_scratch_path(spark, "cohort-detail"), _SCOPE
    )


def cohort_return_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot daily mean returns into a complete day-by-cohort matrix."""
    return _build_cohort_matrix(Warehouse(spark, folder), "mean_return")


def cohort_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member count for each cell of the return matrix."""
    return _build_cohort_matrix(Warehouse(spark, folder), "row_count")


def member_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct external IDs on standard cohort rosters during the reporting period."""
    rosters_df = Warehouse(spark, folder)["daily_rosters"]
    return rosters.member_universe(
        rosters.get_listings_in_scope(rosters_df, _SCOPE.period, _SCOPE.cohorts)
    )


def return_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a panel of daily returns, external IDs and NAVs for roster members in the period."""
    tables = Warehouse(spark, folder)
    returns_df = daily_cohorts.qualifying_returns(
        tables["daily_returns"], tables["navs"]
    )
    universe_df = member_universe(spark, folder)
    panel_df = daily_cohorts.return_panel(returns_df, tables["portfolios"], universe_df)
    return panel_df.filter(in_period("dt", _SCOPE.period))


def nav_weighted_cohort_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute NAV-weighted and equal-weighted daily cohort returns."""
    tables = Warehouse(spark, folder)
    listings_df = rosters.parse_daily_rosters(tables["daily_rosters"])
    return daily_cohorts.nav_weighted_returns(
        tables["daily_returns"], tables["navs"], tables["portfolios"], listings_df
    )


def never_changed_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients who never changed cohort, for use as the basis of a fixed roster."""
    rosters_df = Warehouse(spark, folder)["daily_rosters"]
    return rosters.find_single_cohort_members(rosters.parse_daily_rosters(rosters_df))


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the daily rosters into a membership history with validity ranges."""
    rosters_df = Warehouse(spark, folder)["daily_rosters"]
    return rosters.membership_spells(rosters.parse_daily_rosters(rosters_df))


def daily_roster_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count each daily roster's members included in the cohort report and exclusions by reason."""
    tables = Warehouse(spark, folder)
    listings_df = rosters.parse_daily_rosters(tables["daily_rosters"])
    return roster_attrition(
        listings_df, tables["portfolios"], tables["daily_returns"], tables["navs"]
    )


def _build_cohort_matrix(tables: Warehouse, value: str) -> DataFrame:
    detail_df = job.build_detail_rows(tables, _SCOPE)
    stats_df = daily_cohorts.daily_cohort_stats(
        detail_df, _SCOPE.period, _SCOPE.cohorts
    )
    return day_matrix(
        stats_df, value, _SCOPE.period, _SCOPE.cohorts, Cohort.column_name
    )

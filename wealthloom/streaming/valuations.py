"""Streaming jobs over the daily NAV and return time series."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wealthloom.domain import COHORT_KEY, PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import month_start
from wealthloom.jobs.series_memory import SeriesStateStore
from wealthloom.operators.assets import latest_navs
from wealthloom.operators.daily_cohorts import cohort_detail, cohort_means, memberships
from wealthloom.operators.pruning import matches_dates_in
from wealthloom.operators.returns import NAV_THRESHOLD, compute_revised_daily_returns
from wealthloom.operators.rosters import parse_daily_rosters
from wealthloom.sources.warehouse import Warehouse
from wealthloom.streaming.job import StreamJob


class LatestNav(StreamJob):
    """Maintains each portfolio's latest and peak NAV, with one state row per portfolio."""

    name = "latest_nav"
    schema = "portfolio_id string, dt date, nav decimal(18,2), peak_nav decimal(18,2), peak_dt date"
    key = ("portfolio_id",)
    output_mode = "update"

    def changes(self) -> DataFrame:
        return latest_navs(self.warehouse.stream("navs"))


class DailyReturns(StreamJob):
    """Maintains daily returns derived from cumulative returns.

    A late-arriving row also corrects the return of the next row in the series.
    """

    name = "daily_returns"
    schema = "portfolio_id string, dt date, daily_return double"
    key = PORTFOLIO_DAY_KEY

    def changes(self) -> DataFrame:
        return self.warehouse.stream("cumulative_returns").select(
            *PORTFOLIO_DAY_KEY, "twr"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        with SeriesStateStore(self.spark, self.folder).take_in(
            version, batch
        ) as recent_series:
            revised_returns = compute_revised_daily_returns(recent_series)
            self.table.upsert(
                version, revised_returns, delete_where=col("daily_return").isNull()
            )


class CohortReturns(StreamJob):
    """Maintains daily mean returns per cohort, matching returns to NAVs in any arrival order.

    Only the dates affected by a batch are read from the log and recomputed. Memberships are
    materialized once, sorted by month, so a batch reads only the months it needs.
    """

    name = "cohort_returns"
    schema = (
        "dt date, strategy string, risk_level int, mean_return double, row_count bigint"
    )
    key = ("dt", *COHORT_KEY)

    def __init__(
        self, warehouse: Warehouse, output: str, min_nav: Decimal | int = NAV_THRESHOLD
    ):
        super().__init__(warehouse, output)
        self.min_nav = min_nav

    def changes(self) -> DataFrame:
        returns = self.warehouse.stream("daily_returns")
        navs = self.warehouse.stream("navs").filter(col("nav") >= self.min_nav)
        return returns.unionByName(navs, allowMissingColumns=True).drop("loaded_at")

    def store(self, batch: DataFrame, version: int) -> None:
        observation_log = self.log("observations", batch, version)
        history = observation_log.history().filter(
            matches_dates_in(observation_log.new, "dt")
        )
        affected_months = observation_log.new.select(month_start("dt").alias("month"))
        members = self.prepared(
            "memberships", ("daily_rosters", "portfolios"), _build_sorted_memberships
        )
        members = members.filter(matches_dates_in(affected_months, "month"))
        detail = cohort_detail(
            history.filter(col("nav").isNull()), history, members, self.min_nav
        )
        self.table.upsert(version, cohort_means(detail))


def _build_sorted_memberships(
    daily_rosters: DataFrame, portfolios: DataFrame
) -> DataFrame:
    return memberships(parse_daily_rosters(daily_rosters), portfolios).orderBy(
        "month", "portfolio_id"
    )

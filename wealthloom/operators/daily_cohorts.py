"""Cohort returns based on daily membership."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    count,
    date_add,
    get,
    inline,
    stddev_samp,
    struct,
)

from wealthloom.domain import COHORT_KEY, PORTFOLIO_DAY_KEY, Cohort, Period
from wealthloom.functions.dates import month_start
from wealthloom.functions.numbers import finite_or_null, is_finite
from wealthloom.operators.day_sets import contains_day, merge_days, pack_days
from wealthloom.operators.master import id_pairs
from wealthloom.operators.matrices import cohort_days
from wealthloom.operators.returns import NAV_THRESHOLD
from wealthloom.operators.series import with_same_day_nav


def qualifying_returns(
    daily_returns: DataFrame, navs: DataFrame, min_nav: Decimal | int = NAV_THRESHOLD
) -> DataFrame:
    """Join daily returns to the same day's NAV, keeping days with a NAV of at least ``min_nav``.

    A ``dt`` filter on the result is pushed down to both scans.
    """
    return with_same_day_nav(
        daily_returns, "daily_return", navs.filter(col("nav") >= min_nav)
    )


def return_panel(
    returns: DataFrame, portfolios: DataFrame, universe: DataFrame
) -> DataFrame:
    """Join ``qualifying_returns`` to each of the portfolio's external ids in ``universe``."""
    universe_ids = id_pairs(portfolios).join(universe, "external_id", "left_semi")
    panel = returns.join(universe_ids, "portfolio_id")
    return panel.select(*PORTFOLIO_DAY_KEY, "daily_return", "external_id", "nav")


def memberships(listings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Build a bitmask of listed ``days`` per portfolio, external id, cohort and ``month``.

    Days are packed before the join, so ids are resolved once per month instead of once per day.
    """
    return pack_days(listings, ["external_id", *COHORT_KEY]).join(
        id_pairs(portfolios), "external_id"
    )


def cohort_detail(
    daily_returns: DataFrame,
    navs: DataFrame,
    members: DataFrame,
    min_nav: Decimal | int = NAV_THRESHOLD,
) -> DataFrame:
    """Select each cohort's ``qualifying_returns`` on the days covered by its ``memberships``.

    A portfolio listed under multiple ids or cohorts is counted once for each.
    """
    return _member_days(
        daily_returns, navs.filter(col("nav") >= min_nav), members
    ).select("dt", *COHORT_KEY, "portfolio_id", "external_id", "daily_return", "nav")


def _member_days(
    daily_returns: DataFrame, navs: DataFrame, members: DataFrame
) -> DataFrame:
    """Expand each membership to the days that have both a return and a NAV.

    The three tables are combined in one shuffle by collecting sets per portfolio and month. The
    sets deduplicate rows before the shuffle, and the length of a month bounds their size.
    """
    key_columns = ("portfolio_id", month_start("dt").alias("month"))
    return_struct = struct(
        "dt", finite_or_null(col("daily_return")).alias("daily_return")
    )
    nav_struct = struct("dt", "nav")
    membership_struct = struct(*members.drop("portfolio_id", "month").columns)
    monthly_sets = (
        members.select("portfolio_id", "month", membership_struct.alias("listed"))
        .unionByName(
            daily_returns.select(*key_columns, return_struct.alias("returns")),
            allowMissingColumns=True,
        )
        .unionByName(
            navs.select(*key_columns, nav_struct.alias("navs")),
            allowMissingColumns=True,
        )
        .groupBy("portfolio_id", "month")
        .agg(*(collect_set(name).alias(name) for name in ("listed", "returns", "navs")))
    )
    nav = get("nav_values", array_position("nav_days", col("dt")).cast("int") - 1)
    return (
        monthly_sets.withColumns(
            {"nav_days": col("navs.dt"), "nav_values": col("navs.nav")}
        )
        .select("*", inline("listed"))
        .select("*", inline("returns"))
        .withColumn("nav", nav)
        .filter(contains_day("days", "dt") & col("nav").isNotNull())
    )


def cohort_means(detail: DataFrame) -> DataFrame:
    """Compute the mean non-null return and total row count per day and non-empty cohort."""
    return detail.groupBy("dt", *COHORT_KEY).agg(
        avg("daily_return").alias("mean_return"), count("*").alias("row_count")
    )


def daily_cohort_stats(
    detail: DataFrame, period: Period, cohorts: Sequence[Cohort]
) -> DataFrame:
    """Compute ``cohort_means`` for every day and cohort; gaps get a null mean and a count of 0."""
    date_spine = cohort_days(detail.sparkSession, period, cohorts)
    return date_spine.join(cohort_means(detail), ["dt", *COHORT_KEY], "left").fillna(
        {"row_count": 0}
    )


def nav_weighted_returns(
    daily_returns: DataFrame,
    navs: DataFrame,
    portfolios: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Compute cohort returns weighted by the previous day's NAV, plus equal-weighted returns.

    A portfolio counts once per cohort even if it is listed under multiple ids.
    """
    members = merge_days(
        memberships(listings, portfolios), ["portfolio_id", *COHORT_KEY]
    )
    opening_navs = navs.filter(col("nav") > 0).withColumn("dt", date_add("dt", 1))
    finite_returns = daily_returns.filter(is_finite("daily_return"))
    gain = F.sum(col("nav") * col("daily_return"))
    return (
        _member_days(finite_returns, opening_navs, members)
        .groupBy("dt", *COHORT_KEY)
        .agg(
            count("*").alias("portfolio_count"),
            F.sum("nav").alias("opening_nav"),
            (gain / F.sum("nav")).alias("weighted_return"),
            avg("daily_return").alias("equal_return"),
            stddev_samp("daily_return").alias("dispersion"),
        )
    )

"""Fixed composites: the equal-weighted weekday return of each cohort's fixed roster."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from wealthloom.domain import COHORT_KEY, Cohort, Period
from wealthloom.functions.dates import in_period, month_start
from wealthloom.functions.numbers import compound_returns, growth, is_finite
from wealthloom.operators.master import id_pairs, known_ids
from wealthloom.operators.matrices import cohort_days
from wealthloom.operators.returns import (
    first_return_date,
    compound_weekend_returns,
    to_daily_returns,
)
from wealthloom.scratch import materialize

_WEEKEND = timedelta(days=2)


def eligible_members(
    listings: DataFrame,
    cumulative_returns: DataFrame,
    portfolios: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the distinct roster members whose return history starts on or before the cutoff."""
    first_returns = first_return_date(
        cumulative_returns.filter(col("dt") <= cutoff), portfolios
    )
    members = listings.distinct().join(first_returns, "external_id", "left_semi")
    return members.select(*COHORT_KEY, "external_id")


def excluded_members(
    listings: DataFrame,
    cumulative_returns: DataFrame,
    portfolios: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the roster members excluded from the composite, each with its ``reason``."""
    reason = (
        when(col("is_known").isNull(), "unknown id")
        .when(col("first_dt").isNull(), "no returns")
        .when(col("first_dt") > cutoff, "starts after cutoff")
    )
    return (
        listings.distinct()
        .join(known_ids(portfolios, "external_id"), "external_id", "left")
        .join(first_return_date(cumulative_returns, portfolios), "external_id", "left")
        .select(*COHORT_KEY, "external_id", reason.alias("reason"), "first_dt")
        .filter(col("reason").isNotNull())
    )


def composite_returns(
    members: DataFrame,
    cumulative_returns: DataFrame,
    portfolios: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the mean return (``twr``) and ``contributors`` count per cohort and weekday."""
    return _daily_mean_returns(
        member_returns(members, cumulative_returns, portfolios, period)
    )


def member_returns(
    members: DataFrame,
    cumulative_returns: DataFrame,
    portfolios: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute each member's weekday returns, once per cohort and external id it is listed under.

    Only the end of the period can be used to prune the scan: the first day's return needs the
    previous row, which may be arbitrarily old. A final Friday also includes the following weekend.
    """
    # With few members, other portfolios' rows are filtered out at the scan.
    # Otherwise both joins reuse the shuffle by portfolio that the lag already requires.
    member_portfolios = materialize(members.join(id_pairs(portfolios), "external_id"))
    history = cumulative_returns.filter(col("dt") <= period.end + _WEEKEND)
    return (
        compound_weekend_returns(to_daily_returns(history, member_portfolios))
        .filter(in_period("dt", period))
        .join(member_portfolios, "portfolio_id")
        .select("dt", *COHORT_KEY, "portfolio_id", "weekday_return")
    )


def _daily_mean_returns(returns: DataFrame) -> DataFrame:
    grouped = returns.groupBy("dt", *COHORT_KEY)
    return grouped.agg(
        avg("weekday_return").alias("twr"), count("*").alias("contributors")
    )


def monthly_contributions(returns: DataFrame) -> DataFrame:
    """Attribute each composite's monthly return to its portfolios, given ``member_returns``.

    Each daily contribution is scaled by the composite's month-to-date growth before that day,
    so the contributions sum to the compounded ``composite_return`` with no residual.
    """
    returns = materialize(returns)
    month_window = Window.partitionBy(*COHORT_KEY, "month")
    prior_days_window = month_window.orderBy("dt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_growth = coalesce(growth("twr").over(prior_days_window), lit(1.0))
    # Aggregate to one row per cohort and day first, so large cohorts do not skew the window.
    daily_means = _daily_mean_returns(returns).withColumn("month", month_start("dt"))
    weights = daily_means.withColumns(
        {
            "weight": prior_growth / col("contributors"),
            "composite_return": growth("twr").over(month_window) - 1,
        }
    )
    day_mask = bit_or(expr("shiftleft(1L, dayofmonth(dt))"))
    return (
        returns.join(materialize(weights), ["dt", *COHORT_KEY])
        .groupBy(*COHORT_KEY, "month", "portfolio_id")
        .agg(
            bit_count(day_mask).cast("bigint").alias("day_count"),
            F.sum(col("weekday_return") * col("weight")).alias("contribution"),
            F.max("composite_return").alias("composite_return"),
        )
    )


def composite_report(composites: DataFrame, members: DataFrame) -> DataFrame:
    """Format composites for upload. ``member_count`` is the roster size, not daily contributors."""
    roster_sizes = members.groupBy(*COHORT_KEY).agg(count("*").alias("member_count"))
    member_count = coalesce("member_count", lit(0)).alias("member_count")
    return composites.join(roster_sizes, list(COHORT_KEY), "left").select(
        "dt", "risk_level", "twr", member_count, "strategy"
    )


def growth_against_benchmark(
    composites: DataFrame, benchmark_returns: DataFrame
) -> DataFrame:
    """Compare each composite's cumulative growth with that of its risk level's benchmark.

    Both series start on the composite's first day. The benchmark can have returns on days with
    no composite row, so the two series are unioned before compounding.
    """
    composites = materialize(composites)
    start_dates = composites.groupBy(*COHORT_KEY).agg(F.min("dt").alias("first_dt"))
    benchmarks = (
        benchmark_returns.filter(is_finite("daily_return"))
        .join(start_dates, "risk_level")
        .filter(col("dt") >= col("first_dt"))
    )
    running_window = Window.partitionBy(*COHORT_KEY).orderBy("dt")
    curves = composites.unionByName(benchmarks, allowMissingColumns=True).withColumns(
        {
            "composite_growth": growth("twr").over(running_window),
            "benchmark_growth": coalesce(
                growth("daily_return").over(running_window), lit(1.0)
            ),
        }
    )
    excess = col("composite_growth") - col("benchmark_growth")
    return curves.filter(col("twr").isNotNull()).select(
        *COHORT_KEY,
        "dt",
        "composite_growth",
        "benchmark_growth",
        excess.alias("excess_return")
    )


def monthly_roster_gap(
    composites: DataFrame,
    daily_means: DataFrame,
    period: Period,
    cohorts: Sequence[Cohort],
) -> DataFrame:
    """Compute the fixed-roster minus the daily-roster return per cohort and month of the period."""
    daily_returns = (
        cohort_days(composites.sparkSession, period, cohorts)
        .join(composites, ["dt", *COHORT_KEY], "left")
        .join(daily_means, ["dt", *COHORT_KEY], "left")
    )
    return (
        daily_returns.groupBy(*COHORT_KEY, month_start("dt").alias("month"))
        .agg(
            compound_returns("twr").alias("fixed_return"),
            compound_returns("mean_return").alias("daily_roster_return"),
        )
        .withColumn("gap", col("fixed_return") - col("daily_roster_return"))
    )

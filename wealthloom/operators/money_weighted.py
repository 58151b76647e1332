"""Money-weighted return: the constant annual rate that reproduces a portfolio's closing NAV.

For a candidate rate, the balance starts at the opening NAV, compounds daily and is adjusted by
each day's cash flows. Among rates that never overdraw it, the final balance increases
monotonically with the rate. There is therefore at most one solution, which bisection finds,
whereas Newton's method could converge to a spurious root.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    exp,
    get,
    greatest,
    lead,
    least,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from wealthloom.domain import Period
from wealthloom.functions.dates import in_period
from wealthloom.operators.series import portfolio_date_window

MIN_RATE = -0.99
MAX_RATE = 10.0

_DAYS_PER_YEAR = 365
_BISECTION_STEPS = 48
# Floating-point tolerance, so that rounding error does not reject a rate exactly at a bound
# or a withdrawal of the full balance.
_TOLERANCE = 1e-12


def money_weighted_return(
    flows: DataFrame, navs: DataFrame, period: Period
) -> DataFrame:
    """Compute ``annual_return`` for each portfolio with positive opening and closing NAVs.

    The opening NAV is from the day before the period. The return is null if there is no
    solution between ``MIN_RATE`` and ``MAX_RATE``. Cash flows are summed per day first, so a
    schedule's size is bounded by the period length regardless of the number of flows.
    """
    opening_day = period.start - timedelta(days=1)
    boundary_navs = (
        navs.filter(col("dt").isin(opening_day, period.end) & (col("nav") > 0))
        .groupBy("portfolio_id")
        .agg(
            F.max(when(col("dt") == opening_day, col("nav"))).alias("opening_nav"),
            F.max(when(col("dt") == period.end, col("nav"))).alias("closing_nav"),
        )
        .dropna()
    )
    first_flow_day = coalesce(get("schedule", 0).dt, lit(period.end))
    opening_step = _step(lit(opening_day), col("opening_nav"), first_flow_day)
    return (
        boundary_navs.join(_cash_flow_schedules(flows, period), "portfolio_id", "left")
        .withColumn(
            "schedule", concat(array(opening_step), coalesce("schedule", array()))
        )
        .select(
            "portfolio_id",
            "opening_nav",
            "closing_nav",
            coalesce("flow_count", lit(0)).alias("flow_count"),
            _bisect_rate().alias("annual_return"),
        )
    )


def _cash_flow_schedules(flows: DataFrame, period: Period) -> DataFrame:
    """Collect each portfolio's daily net ``amount`` and ``years`` to the next flow or period end."""
    next_dt = coalesce(lead("dt").over(portfolio_date_window()), lit(period.end))
    return (
        flows.filter(in_period("transaction_dt", period))
        .groupBy("portfolio_id", col("transaction_dt").alias("dt"))
        .agg(F.sum("amount").alias("amount"), count("*").alias("flow_count"))
        .withColumn("step", _step(col("dt"), col("amount"), next_dt))
        .groupBy("portfolio_id")
        .agg(
            sort_array(collect_list("step")).alias("schedule"),
            F.sum("flow_count").alias("flow_count"),
        )
    )


def _step(day: Column, amount: Column, next_day: Column) -> Column:
    years = datediff(next_day, day) / _DAYS_PER_YEAR
    return struct(
        day.alias("dt"), amount.cast("double").alias("amount"), years.alias("years")
    )


def _bisect_rate() -> Column:
    """Solve by bisection for the highest rate whose final balance is below the closing NAV."""
    target = col("closing_nav").cast("double")
    interval_width = MAX_RATE - MIN_RATE + 2 * _TOLERANCE
    step_sizes = [
        interval_width / 2**iteration for iteration in range(1, _BISECTION_STEPS + 1)
    ]

    def update_lower_bound(low: Column, step_size: Column) -> Column:
        return when(_final_balance(low + step_size) >= target, low).otherwise(
            low + step_size
        )

    def finalize_rate(low: Column) -> Column:
        is_bracketed = target.between(
            _final_balance(low), _final_balance(low + _TOLERANCE / 2)
        )
        return when(is_bracketed, least(greatest(low, lit(MIN_RATE)), lit(MAX_RATE)))

    return aggregate(
        lit(step_sizes), lit(MIN_RATE - _TOLERANCE), update_lower_bound, finalize_rate
    )


def _final_balance(rate: Column) -> Column:
    """Return the balance after applying the schedule at ``rate``, or null if ever overdrawn."""

    def apply_step(balance: Column, step: Column) -> Column:
        is_covered = balance >= step.amount * (_TOLERANCE - 1)
        return when(is_covered, (balance + step.amount) * exp(step.years * log1p(rate)))

    return aggregate("schedule", lit(0.0), apply_step)

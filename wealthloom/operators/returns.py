"""Derive daily, weekday and period returns from cumulative time-weighted returns (``twr``)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_add, lag, when

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import weekday_on_or_before
from wealthloom.functions.numbers import (
    compound_returns,
    finite_or_null,
    is_finite,
    return_between,
)
from wealthloom.operators.master import id_pairs
from wealthloom.operators.pruning import Ids, filter_portfolios
from wealthloom.operators.series import (
    portfolio_date_window,
    align_series,
    twr_history,
    with_same_day_nav,
)

NAV_THRESHOLD = 40_000
EXTRACT_ATTRIBUTES = (
    "bank_account",
    "state",
    "risk_level",
    "strategy",
    "created_dt",
    "external_id",
)


def period_return(
    cumulative_returns: DataFrame, start: date, end: date, ids: Ids | None = None
) -> DataFrame:
    """Compute each portfolio's return from the close of ``start`` to the close of ``end``.

    The return is null if either date is missing; there is no fallback to a nearby date. If
    ``ids`` is given, only those portfolios are read.
    """
    if start is None or end is None:
        raise ValueError("a period return needs both a start and an end date")

    def get_twr_on(day: date) -> Column:
        return F.max(when(col("dt") == day, finite_or_null(col("twr"))))

    return (
        filter_portfolios(cumulative_returns, ids)
        .filter(col("dt").isin(start, end))
        .groupBy("portfolio_id")
        .agg(get_twr_on(start).alias("start_twr"), get_twr_on(end).alias("end_twr"))
        .withColumn("period_return", return_between(col("start_twr"), col("end_twr")))
    )


def first_return_date(
    cumulative_returns: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Return each external id's ``first_dt`` across its portfolios, including null returns."""
    first_dates = cumulative_returns.groupBy("portfolio_id").agg(
        F.min("dt").alias("first_dt")
    )
    mapped = first_dates.join(id_pairs(portfolios), "portfolio_id")
    return mapped.groupBy("external_id").agg(F.min("first_dt").alias("first_dt"))


def to_daily_returns(
    cumulative_returns: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Compute the return since each portfolio's previous row, regardless of date gaps.

    A null ``twr``, or a loss of 100% or more, drops both that row and the next. If ``ids`` is
    given, other portfolios are filtered out before the window sort.
    """
    history = twr_history(cumulative_returns)
    if ids is not None:
        history = history.join(ids, "portfolio_id", "left_semi")
    daily_returns = history.select(
        *PORTFOLIO_DAY_KEY,
        lag("dt").over(portfolio_date_window()).alias("previous_dt"),
        _daily_return_expr().alias("daily_return"),
    )
    return daily_returns.filter(col("daily_return").isNotNull())


def _daily_return_expr() -> Column:
    """Compute the daily return. Keep invalid rows in the input, or ``lag`` would skip over them."""
    twr = col("twr")
    previous_twr = lag("twr", default=0.0).over(portfolio_date_window())
    return when((twr > -1) & (previous_twr > -1), return_between(previous_twr, twr))


def compound_weekend_returns(
    daily_returns: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compound Saturday and Sunday into the preceding Friday, also computing any ``extra_aggs``."""
    return daily_returns.groupBy(
        "portfolio_id", weekday_on_or_before("dt").alias("dt")
    ).agg(
        compound_returns("daily_return").alias("weekday_return"),
        count("daily_return").alias("observations"),
        *extra_aggs,
    )


def compute_revised_daily_returns(recent_twrs: DataFrame) -> DataFrame:
    """Compute the daily returns added or changed by new rows; null marks one that must not exist.

    ``recent_twrs`` holds date ranges of each portfolio's series, with a finite or null ``twr``
    and an ``is_new`` flag. A new row affects its own return and the next row's, so its range
    must run from the row before its weekday through the weekend of the next row.
    """
    return (
        _compute_recent_returns(recent_twrs)
        .filter("is_revised")
        .select(*PORTFOLIO_DAY_KEY, "daily_return")
    )


def compute_revised_weekday_returns(recent_twrs: DataFrame) -> DataFrame:
    """Like ``compute_revised_daily_returns``, but compound weekends into the preceding Friday."""
    compounded = compound_weekend_returns(
        _compute_recent_returns(recent_twrs), bool_or("is_revised").alias("revised")
    )
    return compounded.filter("revised").select(*PORTFOLIO_DAY_KEY, "weekday_return")


def _compute_recent_returns(recent_twrs: DataFrame) -> DataFrame:
    return align_series(recent_twrs, spread=False).select(
        *PORTFOLIO_DAY_KEY,
        _daily_return_expr().alias("daily_return"),
        (
            col("is_new") | lag("is_new", default=False).over(portfolio_date_window())
        ).alias("is_revised"),
    )


def get_invested_returns(
    cumulative_returns: DataFrame,
    navs: DataFrame,
    portfolios: DataFrame,
    attributes: tuple[str, ...] = EXTRACT_ATTRIBUTES,
    *,
    min_nav: int = NAV_THRESHOLD,
    min_age_days: int = 7,
    state: str = "Invested",
) -> DataFrame:
    """Return finite cumulative returns and NAVs for established portfolios in the given state.

    A day is included if the NAV exceeds ``min_nav`` and the portfolio is over ``min_age_days``
    old. Each day has one row per distinct combination of the master ``attributes``.
    """
    master = (
        portfolios.filter(col("state") == state)
        .groupBy("portfolio_id", *attributes)
        .agg(date_add(F.min("created_dt"), min_age_days).alias("established_dt"))
    )
    eligible_navs = navs.filter(col("nav") > min_nav)
    return (
        with_same_day_nav(
            cumulative_returns.filter(is_finite("twr")), "twr", eligible_navs
        )
        .join(master, "portfolio_id")
        .filter(col("dt") > col("established_dt"))
        .select(*PORTFOLIO_DAY_KEY, "twr", "nav", *attributes)
    )

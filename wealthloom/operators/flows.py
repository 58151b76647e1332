"""Analysis of client deposits and withdrawals, based on the output of ``cash_flows``.

The data can be heavily skewed, as one pooled portfolio may account for most flows. Windows never
run over all of a portfolio's raw flows: these are first aggregated by day or split into chunks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    last_day,
    lit,
    struct,
    unix_date,
    when,
)

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import month_start
from wealthloom.functions.numbers import MONEY_TOTAL_TYPE, growth, zero_amount
from wealthloom.operators.ledger import (
    DEPOSIT,
    FLOW_COLUMNS,
    WITHDRAWAL,
    is_type,
    sum_by_type,
)
from wealthloom.operators.performance import levels
from wealthloom.operators.series import (
    as_of_join,
    portfolio_date_window,
    get_non_null_navs,
    align_series,
)
from wealthloom.operators.skew import with_running_totals
from wealthloom.scratch import materialize


def running_net_deposits(flows: DataFrame) -> DataFrame:
    """Compute each portfolio's cumulative net deposits and their running peak after every flow."""
    order_by = ["transaction_dt", "transaction_id"]
    return with_running_totals(flows, ["portfolio_id"], order_by, col("amount")).select(
        *FLOW_COLUMNS,
        col("running_total").cast(MONEY_TOTAL_TYPE).alias("net_deposit"),
        col("running_peak").cast(MONEY_TOTAL_TYPE).alias("peak_net_deposit"),
    )


def flows_against_nav(flows: DataFrame, navs: DataFrame) -> DataFrame:
    """Express each flow as a share of the portfolio's last known NAV before the flow date."""
    flows = _with_dt(materialize(flows))
    valuations = get_non_null_navs(navs).withColumnsRenamed(
        {"dt": "nav_dt", "nav": "prior_nav"}
    )
    prior_navs = as_of_join(
        flows.select(*PORTFOLIO_DAY_KEY).distinct(),
        valuations,
        "nav_dt",
        same_day=False,
    )
    share = when(col("prior_nav") > 0, col("amount").cast("double") / col("prior_nav"))
    return flows.join(prior_navs, list(PORTFOLIO_DAY_KEY)).select(
        *FLOW_COLUMNS, "nav_dt", "prior_nav", share.alias("nav_share")
    )


def withdrawals_after_deposits(flows: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find withdrawals with deposits on the same day or within the previous ``lookback_days``."""
    flows = _with_dt(materialize(flows))
    deposit_amount = when(is_type(DEPOSIT) & (col("amount") > 0), col("amount"))
    lookback_window = (
        Window.partitionBy("portfolio_id")
        .orderBy(unix_date("dt"))
        .rangeBetween(-lookback_days, Window.currentRow)
    )
    deposit_date = when(col("count") > 0, col("dt"))
    recent_deposits = (
        flows.groupBy(*PORTFOLIO_DAY_KEY)
        .agg(count(deposit_amount).alias("count"), F.sum(deposit_amount).alias("total"))
        .select(
            *PORTFOLIO_DAY_KEY,
            F.sum("count").over(lookback_window).alias("deposit_count"),
            F.sum("total")
            .over(lookback_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("deposit_total"),
            F.max(deposit_date).over(lookback_window).alias("latest_deposit_date"),
        )
    )
    return (
        flows.filter(is_type(WITHDRAWAL) & (col("amount") < 0))
        .join(recent_deposits.filter(col("deposit_count") > 0), list(PORTFOLIO_DAY_KEY))
        .select(*FLOW_COLUMNS, "deposit_count", "deposit_total", "latest_deposit_date")
    )


def monthly_nav_bridge(flows: DataFrame, navs: DataFrame) -> DataFrame:
    """Break down each month's NAV change into deposits, withdrawals and market gain.

    A month is included only if both its last day and the previous month's last day have a NAV.
    """
    month = month_start("dt").alias("month")
    is_consecutive = lag("dt").over(portfolio_date_window()) == date_sub(
        month_start("dt"), 1
    )
    monthly_navs = (
        get_non_null_navs(navs.filter(col("dt") == last_day("dt")))
        .select(
            "portfolio_id",
            month,
            when(is_consecutive, lag("nav").over(portfolio_date_window())).alias(
                "opening_nav"
            ),
            col("nav").alias("closing_nav"),
        )
        .filter(col("opening_nav").isNotNull())
    )
    monthly_flows = (
        _with_dt(flows)
        .groupBy("portfolio_id", month)
        .agg(
            sum_by_type(DEPOSIT).alias("deposits"),
            sum_by_type(WITHDRAWAL).alias("withdrawals"),
        )
    )
    deposits = coalesce("deposits", zero_amount())
    withdrawals = coalesce("withdrawals", zero_amount())
    market_gain = col("closing_nav") - col("opening_nav") - deposits - withdrawals
    return monthly_navs.join(monthly_flows, ["portfolio_id", "month"], "left").select(
        "portfolio_id",
        "month",
        "opening_nav",
        deposits.alias("deposits"),
        withdrawals.alias("withdrawals"),
        market_gain.cast(MONEY_TOTAL_TYPE).alias("market_gain"),
        "closing_nav",
    )


def recompute_returns(
    flows: DataFrame, navs: DataFrame, cumulative_returns: DataFrame
) -> DataFrame:
    """Recompute time-weighted returns from NAVs and flows to reconcile with the stored returns.

    Each pair of consecutive non-null NAVs defines a subperiod. Its return excludes the net flow,
    and is null unless the opening NAV and flow-adjusted closing NAV are both positive.
    ``rebuilt_twr`` compounds the subperiod returns.
    """
    daily_flows = (
        _with_dt(flows).groupBy(*PORTFOLIO_DAY_KEY).agg(F.sum("amount").alias("paid"))
    )
    cumulative_flow = coalesce(
        F.sum("paid").over(portfolio_date_window()), zero_amount()
    ).cast(MONEY_TOTAL_TYPE)
    subperiods = (
        align_series(
            navs.select(*PORTFOLIO_DAY_KEY, "nav"),
            daily_flows,
            levels(cumulative_returns),
        )
        .withColumn("paid", cumulative_flow)
        .filter(col("nav").isNotNull())
        .withColumn(
            "previous",
            lag(struct("dt", "nav", "paid", "level")).over(portfolio_date_window()),
        )
        .filter(col("previous").isNotNull())
    )
    net_flow = (col("paid") - col("previous.paid")).cast(MONEY_TOTAL_TYPE)
    closing = col("nav") - net_flow
    opening = col("previous.nav")
    rebuilt_return = when(
        (closing > 0) & (opening > 0), closing.cast("double") / opening - 1
    )
    return subperiods.withColumn("rebuilt_return", rebuilt_return).select(
        *PORTFOLIO_DAY_KEY,
        col("previous.dt").alias("previous_dt"),
        net_flow.alias("net_flow"),
        "rebuilt_return",
        coalesce(
            growth("rebuilt_return").over(portfolio_date_window()) - 1, lit(0.0)
        ).alias("rebuilt_twr"),
        (col("level") / col("previous.level") - 1).alias("stored_return"),
    )


def daily_deposits(flows: DataFrame) -> DataFrame:
    """Count and sum each portfolio's positive deposits per day."""
    deposits = _with_dt(flows).filter(is_type(DEPOSIT) & (col("amount") > 0))
    return deposits.groupBy(*PORTFOLIO_DAY_KEY).agg(
        count("*").alias("deposit_count"), F.sum("amount").alias("deposit_total")
    )


def deposit_bursts(
    daily_totals: DataFrame, max_gap_days: int = 3, min_deposits: int = 3
) -> DataFrame:
    """Sessionize ``daily_deposits`` into bursts, which may indicate one top-up split into several.

    The input may have multiple rows per day; their gap is zero, so they fall in the same burst.
    """
    gap_days = datediff("dt", lag("dt").over(portfolio_date_window()))
    return (
        daily_totals.withColumn("starts_burst", gap_days > max_gap_days)
        .withColumn("burst", count_if("starts_burst").over(portfolio_date_window()))
        .groupBy("portfolio_id", "burst")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum("deposit_count").alias("deposit_count"),
            F.sum("deposit_total").cast(MONEY_TOTAL_TYPE).alias("deposit_total"),
        )
        .filter(col("deposit_count") >= min_deposits)
        .drop("burst")
    )


def _with_dt(flows: DataFrame) -> DataFrame:
    return flows.withColumn("dt", col("transaction_dt"))

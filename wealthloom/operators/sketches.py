"""Approximate statistics using mergeable sketches whose size is independent of the input size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
    year,
)

from wealthloom.domain import COHORT_KEY
from wealthloom.functions.dates import is_weekday, month_start, week_start
from wealthloom.operators.master import distinct_attributes, portfolio_cohorts
from wealthloom.operators.series import finite_returns, get_non_null_navs

NAV_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05}


def compute_nav_quantiles(
    navs: DataFrame, portfolios: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute daily NAV quantiles per month and strategy, with rank error up to 1/``accuracy``."""
    return (
        get_non_null_navs(navs)
        .join(distinct_attributes(portfolios, "strategy"), "portfolio_id")
        .groupBy(month_start("dt").alias("month"), "strategy")
        .agg(
            count("*").alias("observations"),
            *_approx_quantile_columns("nav", NAV_QUANTILES, accuracy),
        )
    )


def compute_value_at_risk(
    daily_returns: DataFrame, portfolios: DataFrame, accuracy: int = 4_000
) -> DataFrame:
    """Compute each cohort's historical one-day value at risk, per quarter and overall (``all``)."""
    quarter = concat(
        year("dt").cast("string"), lit("-Q"), F.quarter("dt").cast("string")
    )
    return (
        finite_returns(daily_returns.filter(is_weekday("dt")))
        .join(portfolio_cohorts(portfolios), "portfolio_id")
        .withColumn("period", explode(array(quarter, lit("all"))))
        .groupBy(*COHORT_KEY, "period")
        .agg(
            count("*").alias("observations"),
            F.min("daily_return").alias("worst_return"),
            *_approx_quantile_columns("daily_return", TAIL_QUANTILES, accuracy),
        )
    )


def _approx_quantile_columns(
    value_col: str, quantiles: dict[str, float], accuracy: int
) -> list[Column]:
    """Build named quantile columns from a single sketch, which guarantees they are monotonic."""
    percentiles = percentile_approx(value_col, list(quantiles.values()), accuracy)
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_active_portfolios(
    transactions: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate weekly, rolling 13-week and cumulative distinct portfolios per transaction type.

    The ledger is aggregated into one HyperLogLog sketch of ``2 ** precision`` buckets per type
    and week; longer windows union the weekly sketches. The default precision has a standard
    error of about 0.6%.
    """
    weekly_sketches = (
        transactions.dropna(
            subset=["portfolio_id", "transaction_dt", "transaction_type"]
        )
        .groupBy("transaction_type", week_start("transaction_dt").alias("week_start"))
        .agg(hll_sketch_agg(xxhash64("portfolio_id"), precision).alias("sketch"))
    )
    cumulative_window = Window.partitionBy("transaction_type").orderBy(
        unix_date("week_start")
    )
    rolling_window = cumulative_window.rangeBetween(-12 * 7, Window.currentRow)
    merged_sketch = hll_union_agg("sketch")
    return weekly_sketches.select(
        "transaction_type",
        "week_start",
        hll_sketch_estimate("sketch").alias("portfolios_week"),
        hll_sketch_estimate(merged_sketch.over(rolling_window)).alias(
            "portfolios_13_weeks"
        ),
        hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
            "portfolios_ever"
        ),
    )

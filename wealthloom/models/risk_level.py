"""Predict risk levels from returns, to impute missing levels and detect off-mandate portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    median,
    percentile,
    try_divide,
    when,
)

from wealthloom.functions.numbers import is_finite
from wealthloom.models.regression import fit_and_predict, assign_split
from wealthloom.operators.series import finite_returns
from wealthloom.scratch import materialize

NAME = "risk_level"
FEATURES = ("relative_move", "typical_move")
RISK_RANGE = (10.0, 100.0)


def return_features(
    daily_returns: DataFrame, benchmark_returns: DataFrame, min_days: int = 60
) -> DataFrame:
    """Compute market-relative and absolute volatility features for each portfolio.

    The market return is the mean of all benchmarks, as the portfolio's own would leak the label.
    Both features are quantiles over all days, so they are robust to pricing errors without
    dropping outliers. ``typical_move`` uses the upper quartile to stay above flat weekend returns.
    """
    market_returns = (
        benchmark_returns.filter(is_finite("daily_return"))
        .groupBy("dt")
        .agg(avg("daily_return").alias("market"))
    )
    portfolio_return = col("daily_return")
    return (
        finite_returns(daily_returns)
        .join(market_returns, "dt", "left")
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("days"),
            median(F.abs(try_divide(portfolio_return, "market"))).alias(
                "relative_move"
            ),
            percentile(F.abs(portfolio_return), 0.75).alias("typical_move"),
        )
        .filter(col("days") >= min_days)
        .fillna(0.0, subset=FEATURES)
    )


def predict_risk_levels(
    daily_returns: DataFrame,
    portfolios: DataFrame,
    benchmark_returns: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Train on portfolios with exactly one distinct risk level and predict a level for all.

    With no training data, the prediction falls back to the midpoint of ``RISK_RANGE``.
    """
    min_level = F.min("risk_level")
    max_level = F.max("risk_level")
    stated_levels = portfolios.groupBy("portfolio_id").agg(
        when(min_level == max_level, min_level).alias("risk_level")
    )
    examples = materialize(
        return_features(daily_returns, benchmark_returns)
        .join(stated_levels, "portfolio_id", "left")
        .withColumn("label", col("risk_level").cast("double"))
        .withColumn("split", assign_split("portfolio_id"))
    )
    predictions = fit_and_predict(
        examples, FEATURES, RISK_RANGE, f"{output_dir}/{NAME}"
    )
    risk = coalesce("prediction", lit(sum(RISK_RANGE) / 2))
    return predictions.select(
        "portfolio_id", "risk_level", "split", risk.alias("predicted_risk")
    )

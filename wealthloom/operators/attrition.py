"""Funnel analysis of why daily roster members are included in or excluded from the cohort report."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    when,
)

from wealthloom.domain import COHORT_KEY
from wealthloom.functions.dates import month_start
from wealthloom.operators.day_sets import (
    bitmask_to_dates,
    day_bit,
    contains_day,
    pack_days,
)
from wealthloom.operators.master import id_pairs, known_ids
from wealthloom.operators.returns import NAV_THRESHOLD

OUTCOMES = ("unknown", "no_return", "no_nav", "below_threshold", "included")


def roster_attrition(
    listings: DataFrame,
    portfolios: DataFrame,
    daily_returns: DataFrame,
    navs: DataFrame,
    min_nav: Decimal | int = NAV_THRESHOLD,
) -> DataFrame:
    """Count members per day and cohort, in total (``listed_count``) and for each of ``OUTCOMES``.

    A member's outcome is the furthest funnel stage reached by any of its portfolios. Days are
    packed into monthly bitmasks for the joins and exploded only for the final count.
    """
    stage_masks = _funnel_stage_days(daily_returns, navs, min_nav)
    stages = stage_masks.drop("portfolio_id", "month").columns
    member_masks = (
        stage_masks.join(id_pairs(portfolios), "portfolio_id")
        .groupBy("external_id", "month")
        .agg(*(bit_or(stage).alias(stage) for stage in stages))
    )
    stage_conditions = [
        col("is_known"),
        *(contains_day(stage, "dt") for stage in stages),
    ]
    outcome = sum(when(condition, 1).otherwise(0) for condition in stage_conditions)
    return (
        pack_days(listings, ["external_id", *COHORT_KEY])
        .join(member_masks, ["external_id", "month"], "left")
        .join(known_ids(portfolios, "external_id"), "external_id", "left")
        .withColumn("dt", explode(bitmask_to_dates(col("days"))))
        .withColumn("outcome", outcome)
        .groupBy("dt", *COHORT_KEY)
        .agg(
            count("*").alias("listed_count"),
            *(
                count_if(col("outcome") == index).alias(f"{name}_count")
                for index, name in enumerate(OUTCOMES)
            ),
        )
    )


def _funnel_stage_days(
    daily_returns: DataFrame, navs: DataFrame, min_nav: Decimal | int
) -> DataFrame:
    """Build a bitmask of the days that pass each funnel stage, per portfolio and month.

    The stages are cumulative: has a return, also has a NAV, and that NAV is at least ``min_nav``.
    """
    key_columns = (
        "portfolio_id",
        month_start("dt").alias("month"),
        day_bit("dt").alias("bit"),
    )
    returns_and_navs = daily_returns.select(*key_columns).unionByName(
        navs.select(*key_columns, "nav").dropna(), allowMissingColumns=True
    )
    return_mask, nav_mask, threshold_mask = (
        bit_or(when(condition, col("bit")))
        for condition in (isnull("nav"), isnotnull("nav"), col("nav") >= min_nav)
    )
    return returns_and_navs.groupBy("portfolio_id", "month").agg(
        return_mask.alias("returned"),
        return_mask.bitwiseAND(nav_mask).alias("valued"),
        return_mask.bitwiseAND(threshold_mask).alias("large"),
    )

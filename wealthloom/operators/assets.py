"""Assets under management."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    grouping_id,
    row_number,
    struct,
    unix_date,
)

from wealthloom.functions.numbers import MONEY_TOTAL_TYPE
from wealthloom.operators.series import get_non_null_navs

HIERARCHY = ("business_line", "strategy", "risk_level")


def assets_rollup(navs: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Roll up daily NAV with subtotals. ``level`` is the number of ``HIERARCHY`` columns in use.

    Conflicting master rows are deduplicated to the first in sort order for each portfolio, so
    every level adds up to the same total. Subtotals are built from the finest-grained totals,
    which avoids replicating each NAV row once per level.
    """
    window = Window.partitionBy("portfolio_id").orderBy(*map(asc_nulls_last, HIERARCHY))
    portfolio_hierarchy = (
        portfolios.select(
            "portfolio_id", *HIERARCHY, row_number().over(window).alias("nth")
        )
        .filter("nth = 1")
        .drop("nth")
    )
    leaf_totals = (
        get_non_null_navs(navs)
        .join(portfolio_hierarchy, "portfolio_id", "left")
        .groupBy("dt", *HIERARCHY)
        .agg(F.sum("nav").alias("nav"), count("*").alias("portfolios"))
    )
    grouping_sets = [["dt", *HIERARCHY[:level]] for level in range(len(HIERARCHY) + 1)]
    return (
        leaf_totals.groupingSets(grouping_sets, "dt", *HIERARCHY)
        .agg(
            (len(HIERARCHY) - bit_count(grouping_id())).alias("level"),
            F.sum("nav").cast(MONEY_TOTAL_TYPE).alias("total_nav"),
            F.sum("portfolios").alias("portfolio_count"),
        )
        .select("dt", "level", *HIERARCHY, "total_nav", "portfolio_count")
    )


def latest_navs(navs: DataFrame) -> DataFrame:
    """Return each portfolio's latest non-null NAV, its peak NAV and the first date of that peak.

    Max aggregates are unaffected by duplicates and arrival order, so this also works on streams.
    """
    latest = F.max(struct("dt", "nav"))
    peak = F.max(struct("nav", -unix_date("dt"), "dt"))
    return (
        navs.filter(col("nav").isNotNull())
        .groupBy("portfolio_id")
        .agg(
            latest.dt.alias("dt"),
            latest.nav.alias("nav"),
            peak.nav.alias("peak_nav"),
            peak.dt.alias("peak_dt"),
        )
    )

"""Operations on daily time series with one value per portfolio and day.

Rows are deduplicated first, using partial aggregation before the shuffle. A portfolio then has
at most one row per calendar day, so its window partition stays small at any scale.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import date_sequence
from wealthloom.functions.numbers import finite_or_null, is_finite
from wealthloom.operators.day_sets import pack_days, consecutive_day_ranges
from wealthloom.operators.pruning import Ids, filter_portfolios
from wealthloom.sources.filesystem import get_max_split_bytes, estimate_unbucketed_bytes

# When sorted and grouped by day, a series expands to dozens of times its size on disk.
_TASKS_PER_SPLIT = 32


def portfolio_date_window() -> WindowSpec:
    """Return a window partitioned by portfolio and ordered by ascending date."""
    return Window.partitionBy("portfolio_id").orderBy("dt")


def by_portfolio(series: DataFrame, spread: bool = True) -> DataFrame:
    """Deduplicate a series and partition it by portfolio.

    Deduplicating by day would take one shuffle, and a window over the portfolio a second.
    ``collect_set`` per portfolio needs one shuffle for both, and still deduplicates map-side.

    Spark sizes tasks by compressed shuffle bytes, far less than the rows occupy in a window or
    an aggregate. Large tables are therefore repartitioned in proportion to their size. Disable
    ``spread`` when only a small part of the table is selected.
    """
    day_struct = struct(*series.drop("portfolio_id").columns)
    grouped = series.groupBy("portfolio_id").agg(collect_set(day_struct).alias("days"))
    if spread:
        spark = series.sparkSession
        num_tasks = -(
            -estimate_unbucketed_bytes(series)
            * _TASKS_PER_SPLIT
            // get_max_split_bytes(spark)
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
            grouped = grouped.repartition(num_tasks, "portfolio_id")
    return grouped.select("portfolio_id", inline("days"))


def twr_history(cumulative_returns: DataFrame, spread: bool = True) -> DataFrame:
    """Like ``deduplicate_twrs``, but deduplicate and partition using ``by_portfolio``."""
    twr = finite_or_null(col("twr")).alias("twr")
    return by_portfolio(cumulative_returns.select(*PORTFOLIO_DAY_KEY, twr), spread)


def deduplicate_twrs(cumulative_returns: DataFrame) -> DataFrame:
    """Return one ``twr`` per portfolio and day, treating non-finite values as null."""
    return cumulative_returns.groupBy(*PORTFOLIO_DAY_KEY).agg(
        F.max(finite_or_null(col("twr"))).alias("twr")
    )


def finite_returns(daily_returns: DataFrame) -> DataFrame:
    """Return one ``daily_return`` per portfolio and day, keeping only finite values."""
    grouped = daily_returns.filter(is_finite("daily_return")).groupBy(
        *PORTFOLIO_DAY_KEY
    )
    return grouped.agg(F.max("daily_return").alias("daily_return"))


def deduplicate_navs(navs: DataFrame) -> DataFrame:
    """Return one ``nav`` per portfolio and day."""
    return navs.groupBy(*PORTFOLIO_DAY_KEY).agg(F.max("nav").alias("nav"))


def get_non_null_navs(navs: DataFrame) -> DataFrame:
    """Return one ``nav`` per portfolio and day, excluding nulls."""
    return deduplicate_navs(navs.filter(col("nav").isNotNull()))


def align_series(*series: DataFrame, spread: bool = True) -> DataFrame:
    """Combine series in one shuffle, like a full outer join on portfolio and day."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), series)
    value_aggs = (
        F.max(name).alias(name) for name in unioned.drop(*PORTFOLIO_DAY_KEY).columns
    )
    return by_portfolio(unioned, spread).groupBy(*PORTFOLIO_DAY_KEY).agg(*value_aggs)


def with_same_day_nav(series: DataFrame, value_col: str, navs: DataFrame) -> DataFrame:
    """Return ``value_col`` and ``nav`` once per portfolio and day of the series with a non-null NAV.

    A single hash aggregate deduplicates and combines the two tables, whereas a join would also
    have to sort them both. Non-finite values become null.
    """
    flagged = series.select(*PORTFOLIO_DAY_KEY, value_col, lit(True).alias("in_series"))
    return (
        flagged.unionByName(
            navs.select(*PORTFOLIO_DAY_KEY, "nav"), allowMissingColumns=True
        )
        .groupBy(*PORTFOLIO_DAY_KEY)
        .agg(
            F.max(finite_or_null(col(value_col))).alias(value_col),
            F.max("nav").alias("nav"),
            bool_or("in_series").alias("in_series"),
        )
        .filter(col("in_series") & col("nav").isNotNull())
        .drop("in_series")
    )


def return_series(cumulative_returns: DataFrame, ids: Ids) -> DataFrame:
    """Return the cumulative returns of the portfolios in ``ids``; ``recency`` 1 is the latest."""
    transform = partial(twr_history, spread=False)
    return _with_recency_rank(filter_portfolios(cumulative_returns, ids, transform))


def nav_series(navs: DataFrame, ids: Ids) -> DataFrame:
    """Return the NAVs of the portfolios in ``ids``; ``recency`` 1 is the latest."""
    transform = partial(by_portfolio, spread=False)
    return _with_recency_rank(
        filter_portfolios(navs.select(*PORTFOLIO_DAY_KEY, "nav"), ids, transform)
    )


def _with_recency_rank(series: DataFrame) -> DataFrame:
    recency = row_number().over(Window.partitionBy("portfolio_id").orderBy(desc("dt")))
    return series.withColumn("recency", recency)


def forward_fill_navs(navs: DataFrame) -> DataFrame:
    """Forward-fill daily NAVs from ``source_dt``, between each portfolio's first and last NAV."""
    last_day = coalesce(date_sub(lead("dt").over(portfolio_date_window()), 1), "dt")
    date_ranges = by_portfolio(navs.select(*PORTFOLIO_DAY_KEY, "nav").dropna()).select(
        "portfolio_id", "nav", col("dt").alias("source_dt"), last_day.alias("last_day")
    )
    day = explode(date_sequence("source_dt", "last_day"))
    return date_ranges.select("portfolio_id", day.alias("dt"), "nav", "source_dt")


def series_gaps(series_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Find the ranges of missing days within each named series of ``(portfolio_id, dt)`` rows."""
    keys = ["series", "portfolio_id"]
    tagged = (
        df.select(lit(name).alias("series"), *PORTFOLIO_DAY_KEY)
        for name, df in series_by_name.items()
    )
    date_ranges = consecutive_day_ranges(
        pack_days(reduce(DataFrame.unionByName, tagged), keys), keys
    )
    next_start = lead("first_dt").over(Window.partitionBy(*keys).orderBy("first_dt"))
    return date_ranges.select(
        *keys,
        date_add("last_dt", 1).alias("gap_start"),
        date_sub(next_start, 1).alias("gap_end"),
        (datediff(next_start, "last_dt") - 1).alias("missing_days"),
    ).filter(col("gap_end").isNotNull())


def as_of_join(
    series: DataFrame, facts: DataFrame, fact_date_col: str, same_day: bool
) -> DataFrame:
    """Join each row of ``series`` to its portfolio's latest fact as of that date, however old.

    Facts take effect on ``fact_date_col`` if ``same_day``, otherwise on the next day. Both inputs
    must have at most one row per portfolio and day. A union and a single window pass avoid
    joining every day to every earlier fact.
    """
    fact_columns = [name for name in facts.columns if name != "portfolio_id"]
    events = facts.select(
        "portfolio_id",
        date_add(fact_date_col, 0 if same_day else 1).alias("dt"),
        struct(*fact_columns).alias("_fact"),
    )
    facts_first_window = Window.partitionBy("portfolio_id").orderBy(
        "dt", col("_fact").isNull()
    )
    running_window = facts_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        series.unionByName(events, allowMissingColumns=True)
        .withColumn("_latest", last("_fact", ignorenulls=True).over(running_window))
        .filter(col("_fact").isNull())
        .select(*series.columns, "_latest.*")
    )

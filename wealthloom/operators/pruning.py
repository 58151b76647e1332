"""Filters that push down to the scan to prune partitions, buckets, files and pages."""

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, expr, last_day, lit

from wealthloom.functions.dates import month_start
from wealthloom.sources.id_partitions import prune_partitions

MAX_LITERAL_IDS = 256

# Parquet checks a page against each id in an IN list up to this size; above it, only the min and max.
_IDS_PER_LIST = 10

# Portfolio ids, as a collection of values or a DataFrame with a ``portfolio_id`` column.
Ids = DataFrame | Collection[str]


def filter_portfolios(
    df: DataFrame,
    ids: Ids | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Filter to the given portfolios, or keep all rows if ``ids`` is None.

    A table partitioned or bucketed by id is pruned for any number of ids. A short id list is
    then pushed down as a filter and a longer one uses a semi join, so the list is never
    truncated. The join runs after ``transform`` so that they can share a shuffle by portfolio.
    """
    if ids is None:
        return transform(df)
    if isinstance(ids, DataFrame):
        ids_df = ids.select("portfolio_id")
        ids = ids_df.limit(MAX_LITERAL_IDS + 1).toArrow()[0].to_pylist()
    else:
        arrow_table = pa.table({"portfolio_id": pa.array(ids, pa.string())})
        ids_df = df.sparkSession.createDataFrame(arrow_table)
    df = transform(prune_partitions(df, ids_df))
    if len(ids) > MAX_LITERAL_IDS:
        distinct_ids = ids_df.distinct().toDF("_wanted")
        return df.join(distinct_ids, col("portfolio_id") == col("_wanted"), "left_semi")
    return df.filter(col("portfolio_id").isin([id_ for id_ in ids if id_ is not None]))


def filter_portfolio_months(series: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter a series to the distinct ``(portfolio_id, month)`` pairs in ``wanted``.

    Each month is pushed down as a date range. The months with the fewest portfolios also push
    down their ids, up to ``MAX_LITERAL_IDS`` in total. If the series is sorted by month and
    portfolio, each of those months reads only a few pages, regardless of the other months.
    """
    month_counts = sorted(
        (count, month) for month, count in wanted.groupBy("month").count().collect()
    )
    if not month_counts:
        return series.limit(0)
    totals = accumulate(count for count, _ in month_counts)
    sparse_months = [
        month
        for total, (_, month) in zip(totals, month_counts)
        if total <= MAX_LITERAL_IDS
    ]
    by_month = wanted.filter(col("month").isin(sparse_months)).groupBy("month")
    ids_by_month = dict(by_month.agg(collect_list("portfolio_id")).collect())

    def build_predicate(month: date) -> Column:
        in_month = col("dt").between(month, last_day(lit(month)))
        if not (ids := ids_by_month.get(month)):
            return in_month
        id_batches = (
            ids[start : start + _IDS_PER_LIST]
            for start in range(0, len(ids), _IDS_PER_LIST)
        )
        return in_month & reduce(or_, map(col("portfolio_id").isin, id_batches))

    pruned = series.filter(
        reduce(or_, (build_predicate(month) for _, month in month_counts))
    )
    with_month = pruned.withColumn("month", month_start("dt"))
    return with_month.join(wanted, ["portfolio_id", "month"], "left_semi").select(
        series.columns
    )


def matches_dates_in(df: DataFrame, day: str) -> Column:
    """Build an IN predicate on column ``day`` from its dates in ``df``, few enough to collect."""
    dates = df.agg(collect_set(day)).first()[0]
    # A SQL string reaches the JVM in one call; ``isin`` would make several calls per date.
    literals = ", ".join(f"DATE '{dt}'" for dt in dates)
    return expr(f"{day} IN ({literals})") if dates else lit(False)

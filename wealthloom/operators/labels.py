"""Time series for manually selected portfolios, identified by label."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit, when

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.functions.numbers import finite_or_null, return_between
from wealthloom.operators.master import resolve_portfolio_ids
from wealthloom.operators.pruning import filter_portfolios
from wealthloom.operators.series import align_series
from wealthloom.scratch import materialize


def label_table(
    spark: SparkSession, ids_by_label: Mapping[str, str], id_column: str
) -> DataFrame:
    """Create a ``(label, <id_column>)`` DataFrame from a label-to-id mapping."""
    return spark.createDataFrame(
        list(ids_by_label.items()), f"label string, {id_column} string"
    )


def nav_matrix(navs: DataFrame, labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot NAVs to one column per label in ``names``, for every day on which any has a row.

    ``labels`` maps ``label`` to ``portfolio_id``. A label with no data gets an all-null column,
    so the output schema never depends on the data.
    """
    # At most one row per label, so the size of ``names`` bounds the collect and the broadcast.
    by_label = labels.filter(col("label").isin(list(names))).groupBy("label")
    label_ids = by_label.agg(F.min("portfolio_id").alias("portfolio_id")).toArrow()
    histories = filter_portfolios(navs, label_ids["portfolio_id"].to_pylist())
    label_lookup = broadcast(navs.sparkSession.createDataFrame(label_ids))
    by_day = histories.join(label_lookup, "portfolio_id").groupBy("dt")
    return by_day.pivot("label", list(names)).agg(F.max("nav"))


def labelled_nav(
    navs: DataFrame, portfolios: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the NAV history of each labelled ``external_id``, keyed by the other label columns."""
    # Materialize for accurate size statistics: a small list is broadcast, avoiding a full NAV shuffle.
    resolved = materialize(
        resolve_portfolio_ids(labels, portfolios).drop("external_id")
    )
    label_columns = resolved.drop("portfolio_id").columns
    filtered_navs = filter_portfolios(navs.select(*PORTFOLIO_DAY_KEY, "nav"), resolved)
    histories = filtered_navs.join(resolved, "portfolio_id")
    return histories.groupBy(*label_columns, "dt").agg(F.max("nav").alias("nav"))


def labelled_nav_matrix(
    navs: DataFrame, portfolios: DataFrame, labels: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Build a ``nav_matrix`` for labels that map to an ``external_id``."""
    return nav_matrix(navs, resolve_portfolio_ids(labels, portfolios), names)


def requested_series(
    request: DataFrame,
    portfolios: DataFrame,
    navs: DataFrame,
    cumulative_returns: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Return daily ``nav`` and ``twr`` per list and label, with the label's ``period_return``.

    A label maps to a ``portfolio_id`` or, if that is null, an ``external_id`` to be resolved. The
    period runs from the close of ``start`` to the close of ``end``. Days present in either series
    are included, and ``in_navs`` flags those with a NAV row.
    """
    columns = ["list_name", "label", "portfolio_id"]
    by_external_id = resolve_portfolio_ids(
        request.filter(isnull("portfolio_id")), portfolios
    )
    resolved = materialize(
        request.filter(isnotnull("portfolio_id"))
        .select(columns)
        .union(by_external_id[columns])
    ).distinct()
    daily_series = align_series(
        filter_portfolios(navs, resolved).select(
            *PORTFOLIO_DAY_KEY, "nav", lit(True).alias("in_navs")
        ),
        filter_portfolios(cumulative_returns, resolved).select(
            *PORTFOLIO_DAY_KEY, finite_or_null(col("twr")).alias("twr")
        ),
        spread=False,
    )

    def get_twr_on(day: date) -> Column:
        twr = when(col("dt") == day, col("twr"))
        return F.max(twr).over(Window.partitionBy("portfolio_id"))

    return (
        daily_series.withColumn(
            "period_return", return_between(get_twr_on(start), get_twr_on(end))
        )
        .join(resolved, "portfolio_id")
        .select(*columns, "dt", "nav", "twr", "period_return", "in_navs")
    )

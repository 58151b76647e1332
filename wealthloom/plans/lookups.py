"""Time series and master data lookups for selected portfolios."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wealthloom.jobs import requests
from wealthloom.operators import labels, master, series
from wealthloom.plans.settings import SHOWCASE_LABELS, WATCH_LABELS, YEAR
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def return_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative returns for each portfolio in the master data, ranked by recency."""
    tables = Warehouse(spark, folder)
    return series.return_series(tables["cumulative_returns"], tables["portfolios"])


def nav_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return NAVs for each portfolio in the master data, ranked by recency."""
    tables = Warehouse(spark, folder)
    return series.nav_series(tables["navs"], tables["portfolios"])


def nav_daily_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill NAVs to produce one row per portfolio and calendar day."""
    return series.forward_fill_navs(Warehouse(spark, folder)["navs"])


def nav_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the watch list portfolios' NAVs into one column per label."""
    tables = Warehouse(spark, folder)
    return labels.nav_matrix(
        tables["navs"], _get_id_labels(tables, "watch"), WATCH_LABELS
    )


def portfolio_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return all master data rows for the portfolios on the watch list."""
    tables = Warehouse(spark, folder)
    return master.portfolio_info(tables["portfolios"], _get_id_labels(tables, "watch"))


def resolve_portfolio_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the portfolio ID for each labelled external ID."""
    tables = Warehouse(spark, folder)
    id_labels_df = tables["id_labels"].select("list_name", "label", "external_id")
    return master.resolve_portfolio_ids(id_labels_df, tables["portfolios"])


def resolve_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the external ID for each labelled portfolio."""
    tables = Warehouse(spark, folder)
    id_labels_df = tables["id_labels"].select("list_name", "label", "portfolio_id")
    return master.resolve_external_ids(id_labels_df, tables["portfolios"])


def labelled_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Return the NAV history for each labelled external ID."""
    tables = Warehouse(spark, folder)
    id_labels_df = tables["id_labels"].select("list_name", "label", "external_id")
    return labels.labelled_nav(tables["navs"], tables["portfolios"], id_labels_df)


def labelled_nav_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the showcase portfolios' NAVs into one column per label."""
    tables = Warehouse(spark, folder)
    return labels.labelled_nav_matrix(
        tables["navs"],
        tables["portfolios"],
        _get_id_labels(tables, "showcase"),
        SHOWCASE_LABELS,
    )


def portfolio_request_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export NAVs, cumulative returns, annual returns and matrices for all listed portfolios."""
    tables = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "request")
    base_date = YEAR.start - timedelta(days=1)
    return requests.export(
        tables, output_path, tables["id_labels"], base_date, YEAR.end
    )


def _get_id_labels(tables: Warehouse, list_name: str) -> DataFrame:
    return tables["id_labels"].filter(col("list_name") == list_name)

"""Data quality checks for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wealthloom.functions.numbers import is_finite
from wealthloom.operators import quality, series
from wealthloom.sources.warehouse import Warehouse

_AUDITED = (
    "portfolios",
    "accounts",
    "transactions",
    "cumulative_returns",
    "navs",
    "daily_rosters",
)


def source_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate source schemas and count data quality issues that drop or duplicate report rows."""
    tables = Warehouse(spark, folder)
    tables.check_schemas(_AUDITED)
    return quality.audit(**{name: tables[name] for name in _AUDITED})


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each portfolio's return and NAV series to support redelivery requests."""
    tables = Warehouse(spark, folder)
    has_value = {
        "cumulative_returns": is_finite("twr"),
        "daily_returns": is_finite("daily_return"),
        "navs": col("nav").isNotNull(),
    }
    return series.series_gaps(
        {name: tables[name].filter(has_value[name]) for name in has_value}
    )


def return_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored daily returns with the cumulative series, per portfolio and month."""
    tables = Warehouse(spark, folder)
    return quality.return_reconciliation(
        tables["cumulative_returns"], tables["daily_returns"]
    )


def cohort_return_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily return outliers within each cohort, which likely indicate pricing errors."""
    tables = Warehouse(spark, folder)
    return quality.return_outliers(tables["daily_returns"], tables["portfolios"])

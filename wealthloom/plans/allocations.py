"""Portfolio allocation reports built from the loaded holdings reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wealthloom.operators import allocation_mix, allocations
from wealthloom.operators.allocations import MONEY_MARKET
from wealthloom.operators.returns import get_invested_returns
from wealthloom.sources.warehouse import Warehouse


def allocation_top_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdings by asset class for each portfolio and snapshot."""
    return allocations.top_level(Warehouse(spark, folder)["allocation_records"])


def allocation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten allocation trees to one row per node value, from the total to the instruments."""
    return allocations.nodes(Warehouse(spark, folder)["allocation_records"])


def money_market_value(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the money-market holding by name, plus the class at its usual fourth position."""
    return allocations.class_values(
        Warehouse(spark, folder)["allocation_records"],
        money_market_value=allocations.class_by_name(MONEY_MARKET)["value"],
        fourth_name=allocations.class_at(3)["name"],
        fourth_value=allocations.class_at(3)["value"],
    )


def allocation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each payload's keys, headers and class count to detect schema drift."""
    return allocations.profile(Warehouse(spark, folder)["allocation_records"])


def allocation_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find totals, classes and sub-classes that do not equal the sum of their child nodes."""
    return allocations.sum_check(Warehouse(spark, folder)["allocation_records"])


def allocation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions each portfolio opened, closed or held between consecutive snapshots."""
    return allocations.instrument_changes(
        Warehouse(spark, folder)["allocation_records"]
    )


def allocation_look_through(spark: SparkSession, folder: str) -> DataFrame:
    """Compute firm-wide exposure to each underlying holding, looking through funds of funds."""
    return allocations.look_through(Warehouse(spark, folder)["allocation_records"])


def cohort_allocation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the asset-class mix for each cohort and snapshot."""
    tables = Warehouse(spark, folder)
    return allocation_mix.cohort_mix(tables["allocation_records"], tables["portfolios"])


def allocation_drift_from_model(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each portfolio's drift from its cohort's model to find rebalancing candidates."""
    tables = Warehouse(spark, folder)
    models = tables["id_labels"].filter(col("list_name") == "model")
    return allocation_mix.drift_from_model(
        tables["allocation_records"], tables["portfolios"], models
    )


def invested_returns_with_money_market(spark: SparkSession, folder: str) -> DataFrame:
    """Join invested portfolios' returns and NAVs to their money-market value as of each date."""
    tables = Warehouse(spark, folder)
    invested_returns = get_invested_returns(
        tables["cumulative_returns"],
        tables["navs"],
        tables["portfolios"],
        attributes=(),
    )
    return allocations.with_latest_class_value(
        invested_returns,
        tables["allocation_records"],
        MONEY_MARKET,
        "money_market_value",
    )

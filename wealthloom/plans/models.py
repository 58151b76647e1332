"""Model training and inference."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.models.allocation_clusters import fit_clusters
from wealthloom.models.potential_assets import estimate_assets
from wealthloom.models.risk_level import predict_risk_levels
from wealthloom.models.topup_propensity import predict_topups
from wealthloom.plans.settings import ALLOCATION_CLUSTER_DAY, TOPUP_FORECAST_PERIOD
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def allocation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster portfolios into eight peer groups by asset allocation on a single snapshot date."""
    allocations_df = Warehouse(spark, folder)["allocation_records"]
    assignments_df = fit_clusters(
        allocations_df, ALLOCATION_CLUSTER_DAY, make_scratch_path(spark, "model")
    )
    return assignments_df.drop("snapshot_dt")


def risk_level_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each portfolio's risk level from its returns and include the stated level."""
    tables = Warehouse(spark, folder)
    return predict_risk_levels(
        tables["daily_returns"],
        tables["portfolios"],
        tables["benchmark_returns"],
        make_scratch_path(spark, "model"),
    )


def topup_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each portfolio's deposit probability for every week of the fourth quarter."""
    transactions_df = Warehouse(spark, folder)["transactions"]
    return predict_topups(
        transactions_df, TOPUP_FORECAST_PERIOD, make_scratch_path(spark, "model")
    )


def potential_assets_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each client's total assets, for use when no value was declared."""
    tables = Warehouse(spark, folder)
    return estimate_assets(
        tables["accounts"],
        tables["portfolios"],
        tables["transactions"],
        make_scratch_path(spark, "model"),
    )

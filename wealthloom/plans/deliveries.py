"""Ingestion of holdings reports from the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.jobs import allocations as job
from wealthloom.operators.deliveries import (
    standalone_reports,
    folder_summary,
    open_files,
)
from wealthloom.plans.settings import ALLOCATION_LOAD_DAY
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def allocation_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the layout, readability and record counts of each file in the landing folder."""
    return folder_summary(open_files(Warehouse(spark, folder)["allocation_files"]))


def bare_allocation_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Extract asset classes from files that contain a single standalone report."""
    return standalone_reports(open_files(Warehouse(spark, folder)["allocation_files"]))


def allocation_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one day's allocation files, producing one row per portfolio record."""
    output_path = make_scratch_path(spark, "allocation-load")
    return job.load_day(Warehouse(spark, folder), output_path, ALLOCATION_LOAD_DAY)


def allocation_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all new and redelivered files into the stored snapshots and return the result."""
    return job.merge(
        Warehouse(spark, folder), make_scratch_path(spark, "allocation-merge")
    )

"""Load roster files into long-format membership tables."""

from pyspark.sql import DataFrame

from wealthloom.operators import rosters
from wealthloom.scratch import cached
from wealthloom.sources.exports import CsvExport, ParquetExport
from wealthloom.sources.warehouse import Warehouse

DAILY_MEMBERS = "daily_members"
FIXED_MEMBERS = "fixed_members"
MISNAMED_FILES = "quarantined_roster_files"
IGNORED_HEADERS = "ignored_headings"


def load_daily(warehouse: Warehouse, output: str) -> DataFrame:
    """Save daily cohort memberships, and quarantine files with invalid names."""
    spark = warehouse.spark
    # Opening thousands of small files dominates the cost, so cache to read them only once. The
    # rebalance hint packs their lines into reasonably sized partitions.
    with cached(warehouse["daily_rosters"].hint("rebalance")) as lines:
        CsvExport(spark, output, MISNAMED_FILES).save(
            rosters.find_misnamed_files(lines)
        )
        members = rosters.times_listed(rosters.parse_daily_rosters(lines))
        return ParquetExport(spark, output, DAILY_MEMBERS).write(members)


def load_fixed(warehouse: Warehouse, output: str) -> DataFrame:
    """Save the fixed roster's members, and report column headers that do not identify a cohort."""
    spark = warehouse.spark
    lines = warehouse["fixed_roster_lines"]
    CsvExport(spark, output, IGNORED_HEADERS).save(rosters.ignored_headings(lines))
    members = rosters.times_listed(rosters.parse_fixed_rosters(lines))
    return ParquetExport(spark, output, FIXED_MEMBERS).write(members)

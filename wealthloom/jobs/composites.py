"""Build the fixed-composite report in three stages, each of which can be run separately.

1. ``eligible_roster``: the members of each composite, one variable-length column per cohort.
2. ``return_matrix``: each composite's return per weekday, computed from the saved roster.
3. ``report``: the long-format upload file, built only from the two saved files.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField

from wealthloom.domain import COHORT_KEY, Cohort, Period
from wealthloom.jobs.stages import run_stages
from wealthloom.operators.composites import (
    composite_report,
    composite_returns,
    eligible_members,
)
from wealthloom.operators.matrices import day_matrix, roster_matrix
from wealthloom.operators.rosters import parse_cohort_columns, parse_fixed_rosters
from wealthloom.sources.exports import CsvExport
from wealthloom.sources.warehouse import Warehouse
from wealthloom.sources.wide_csv import WideCsv

ROSTER = "eligible_roster"
MATRIX = "return_matrix"
REPORT = "report"
REPORT_SCHEMA = (
    "dt date, risk_level int, twr double, member_count bigint, strategy string"
)


def run(warehouse: Warehouse, output: str, cutoff: date, period: Period) -> DataFrame:
    """Run all stages for every cohort in the roster files, resuming an interrupted run."""
    spark = warehouse.spark
    get_roster = cache(lambda: roster_csv(spark, output))
    stages = {
        ROSTER: lambda: export_roster(warehouse, output, cutoff),
        MATRIX: lambda: export_matrix(warehouse, output, period, get_roster()),
        REPORT: lambda: export_report(spark, output, get_roster()),
    }
    run_stages(
        spark,
        f"{output}/_composite_progress",
        repr((warehouse, cutoff, period)),
        stages,
    )
    return CsvExport(spark, output, REPORT).read(REPORT_SCHEMA)


def export_roster(
    warehouse: Warehouse,
    output: str,
    cutoff: date,
    cohorts: Sequence[Cohort] | None = None,
) -> None:
    """Save the members whose history starts on or before the cutoff. Defaults to all cohorts."""
    lines = warehouse["fixed_roster_lines"]
    if cohorts is None:
        # The cohorts become output column names, so they must be collected to build the plan.
        header_cohorts = parse_cohort_columns(lines).select(*COHORT_KEY).distinct()
        cohorts = sorted(Cohort(*row) for row in header_cohorts.collect())
    members = eligible_members(
        parse_fixed_rosters(lines),
        warehouse["cumulative_returns"],
        warehouse["portfolios"],
        cutoff,
    )
    CsvExport(warehouse.spark, output, ROSTER).save(roster_matrix(members, cohorts))


def export_matrix(
    warehouse: Warehouse, output: str, period: Period, roster: WideCsv | None = None
) -> None:
    """Save the mean weekday returns of the saved roster's cohorts, in date order."""
    roster = roster or roster_csv(warehouse.spark, output)
    composites = composite_returns(
        roster.long(), warehouse["cumulative_returns"], warehouse["portfolios"], period
    )
    matrix = day_matrix(composites, "twr", period, roster.cohorts)
    CsvExport(warehouse.spark, output, MATRIX).save(matrix)


def export_report(
    spark: SparkSession, output: str, roster: WideCsv | None = None
) -> DataFrame:
    """Save the long-format report, with one row per non-empty cell of the saved matrix."""
    roster = roster or roster_csv(spark, output)
    composites = matrix_csv(spark, output).long()
    members = roster.long()
    report = composite_report(composites, members).sortWithinPartitions(
        *COHORT_KEY, "dt"
    )
    return CsvExport(spark, output, REPORT).write(report)


def roster_csv(spark: SparkSession, output: str) -> WideCsv:
    """Return a reader for the roster CSV written by the first stage."""
    fields = StructField("position", LongType()), StructField(
        "external_id", StringType()
    )
    return WideCsv(CsvExport(spark, output, ROSTER), *fields)


def matrix_csv(spark: SparkSession, output: str) -> WideCsv:
    """Return a reader for the return matrix CSV written by the second stage."""
    fields = StructField("dt", DateType()), StructField("twr", DoubleType())
    return WideCsv(CsvExport(spark, output, MATRIX), *fields)

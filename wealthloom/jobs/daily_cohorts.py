"""Build the daily-roster report and its supporting member-level detail."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession

from wealthloom.domain import COHORT_KEY, STANDARD_COHORTS, Cohort, Period
from wealthloom.functions.cohorts import in_cohorts
from wealthloom.functions.dates import in_period
from wealthloom.jobs.stages import clear_progress, run_stages
from wealthloom.operators.daily_cohorts import (
    cohort_detail,
    daily_cohort_stats,
    memberships,
)
from wealthloom.operators.matrices import cohort_days, day_matrix
from wealthloom.operators.returns import NAV_THRESHOLD
from wealthloom.operators.rosters import get_listings_in_scope
from wealthloom.scratch import materialize
from wealthloom.sources.exports import CsvExport, ParquetExport
from wealthloom.sources.warehouse import Tables, Warehouse

DETAIL = "detail"
MATRICES = {"mean_returns": "mean_return", "row_counts": "row_count"}
SPLIT_COLUMNS = (*COHORT_KEY, "dt")
DETAIL_SCHEMA = (
    "dt date, strategy string, risk_level int, portfolio_id string, external_id string, "
    "daily_return double, nav decimal(18,2)"
)

_RETAINED_DETAIL = "carried_detail"
_PROGRESS = "_detail_progress"


@dataclass(frozen=True)
class Scope:
    """The period and cohorts that a run covers, and the NAV threshold for including a portfolio."""

    period: Period
    min_nav: Decimal | int = NAV_THRESHOLD
    cohorts: Sequence[Cohort] = STANDARD_COHORTS

    def covers_row(self) -> Column:
        """Return a predicate that matches detail rows in this scope's period and cohorts."""
        return in_period("dt", self.period) & in_cohorts(self.cohorts)


def build_detail_rows(tables: Tables, scope: Scope) -> DataFrame:
    """Return the daily return and NAV of every eligible member, per day and cohort."""
    in_scope = in_period("dt", scope.period)
    returns, navs = (
        tables[name].filter(in_scope) for name in ("daily_returns", "navs")
    )
    listings = get_listings_in_scope(
        tables["daily_rosters"], scope.period, scope.cohorts
    )
    members = memberships(listings, tables["portfolios"])
    return cohort_detail(returns, navs, members, scope.min_nav)


def run(
    warehouse: Warehouse,
    output: str,
    scope: Scope,
    partition_by: Sequence[str] = COHORT_KEY,
) -> DataFrame:
    """Overwrite the detail rows and both day-by-cohort matrices; return the stats in long format.

    Add ``dt`` to ``partition_by`` for one partition of detail rows per cohort and day.
    """
    _validate_split_columns(partition_by)
    spark = warehouse.spark
    clear_progress(spark, f"{output}/{_PROGRESS}")
    # Derive the detail export and the stats from one materialized copy so they stay consistent.
    detail = materialize(build_detail_rows(warehouse, scope))
    CsvExport(spark, output, DETAIL).save(detail, partition_by)
    stats = materialize(daily_cohort_stats(detail, scope.period, scope.cohorts))
    for name, metric in MATRICES.items():
        matrix = day_matrix(
            stats, metric, scope.period, scope.cohorts, lambda c: c.label("_")
        )
        CsvExport(spark, output, name).save(matrix)
    return stats


def export_detail(
    warehouse: Warehouse,
    output: str,
    scope: Scope,
    partition_by: Sequence[str] = COHORT_KEY,
) -> DataFrame:
    """Overwrite the saved detail rows within the scope, and keep all others.

    Only partitions that overlap the scope are rewritten. If a partition extends beyond the scope,
    such as a cohort's partition when one month is rerun, its out-of-scope rows are retained. They
    are staged first, so a retry can recover them even if the partition was already deleted.
    """
    _validate_split_columns(partition_by)
    spark = warehouse.spark
    export = CsvExport(spark, output, DETAIL)
    detail = build_detail_rows(warehouse, scope)
    if not export.exists():
        return export.write(detail, partition_by)

    staging = ParquetExport(spark, output, _RETAINED_DETAIL)

    def stage_retained_rows() -> None:
        overlapping = cohort_days(spark, scope.period, scope.cohorts).select(
            *partition_by
        )
        out_of_scope = export.read(DETAIL_SCHEMA).filter(~scope.covers_row())
        staging.save(out_of_scope.join(overlapping, list(partition_by), "left_semi"))

    def rewrite_partitions() -> None:
        outdated = materialize(
            read_detail(spark, output, scope).select(*partition_by).distinct()
        )
        export.replace_slices(detail.unionByName(staging.read(DETAIL_SCHEMA)), outdated)

    stages = {"set aside": stage_retained_rows, "rewrite": rewrite_partitions}
    run_stages(
        spark, f"{output}/{_PROGRESS}", repr((warehouse, scope, partition_by)), stages
    )
    return read_detail(spark, output, scope)


def read_detail(spark: SparkSession, output: str, scope: Scope) -> DataFrame:
    """Read the saved detail rows within the scope, scanning only the matching partitions."""
    return (
        CsvExport(spark, output, DETAIL).read(DETAIL_SCHEMA).filter(scope.covers_row())
    )


def _validate_split_columns(partition_by: Sequence[str]) -> None:
    if not partition_by or not set(partition_by) <= set(SPLIT_COLUMNS):
        raise ValueError(
            f"split the detail rows by one or more of {', '.join(SPLIT_COLUMNS)}"
        )

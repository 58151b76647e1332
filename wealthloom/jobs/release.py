"""Publish the four main reports atomically from a single snapshot of the warehouse.

Every run writes a new folder under ``releases`` and never modifies an older one. Once its files
reconcile with its manifest, it adds an empty, numbered marker file to ``published`` that names the
folder. Readers use the highest-numbered marker. File creation is atomic even on an object store,
so readers always get a complete release and never see a failed or interrupted run.
"""

import uuid
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from wealthloom.domain import Period
from wealthloom.functions.dates import month_start
from wealthloom.jobs import daily_cohorts, topups
from wealthloom.operators.composites import (
    composite_report,
    composite_returns,
    eligible_members,
)
from wealthloom.operators.daily_cohorts import daily_cohort_stats
from wealthloom.operators.ledger import WEALTH, enriched_transactions
from wealthloom.operators.rosters import parse_fixed_rosters
from wealthloom.operators.topups import TopupPolicy
from wealthloom.scratch import materialize, released_afterwards
from wealthloom.sources.exports import CsvExport
from wealthloom.sources.filesystem import Location
from wealthloom.sources.warehouse import Tables, Warehouse

MANIFEST = "manifest"
MANIFEST_SCHEMA = "report string, month date, row_count bigint, return_total double, amount_total decimal(38,2)"

_SOURCES = (
    "fixed_roster_lines",
    "daily_rosters",
    "portfolios",
    "accounts",
    "cumulative_returns",
    "daily_returns",
    "navs",
)
# Floating-point sums vary slightly with summation order.
_RETURN_TOLERANCE = 1e-9


class _ControlColumns(NamedTuple):
    """A report's date column, and the column summed for its control total in the manifest."""

    day: str
    returns: str | None = None
    amounts: str | None = None


_CONTROLS = {
    "composite_report": _ControlColumns("dt", returns="twr"),
    "daily_cohort_report": _ControlColumns("dt", returns="mean_return"),
    "topup_history_backfill": _ControlColumns("report_date", amounts="net_deposit"),
    "wealth_transaction_extract": _ControlColumns("transaction_dt", amounts="amount"),
}
REPORTS = tuple(_CONTROLS)


class ReleaseMismatch(RuntimeError):
    """Raised when the written reports do not match the control totals in their manifest."""


@dataclass(frozen=True)
class ReleasePlan:
    """Report parameters. Only rows loaded on or before ``release_date`` are included."""

    release_date: date
    composite_cutoff: date
    composite_period: Period
    cohort_scope: daily_cohorts.Scope
    topup_period: Period
    topup_policy: TopupPolicy = TopupPolicy()
    business_line: str = WEALTH


@dataclass(frozen=True)
class Release:
    """A release folder, with a CSV export for each of the ``REPORTS`` and the ``MANIFEST``."""

    spark: SparkSession
    folder: str

    def export(self, name: str) -> CsvExport:
        """Return the CSV export for a report or the manifest."""
        return CsvExport(self.spark, self.folder, name)

    def manifest(self) -> DataFrame:
        """Read the manifest: the row count and return or amount total per report and month."""
        return self.export(MANIFEST).read(MANIFEST_SCHEMA)


def current(spark: SparkSession, output: str) -> Release | None:
    """Return the most recently published release, if any."""
    markers = _list_markers(spark, output)
    return Release(spark, f"{output}/releases/{markers[-1][1]}") if markers else None


def publish(warehouse: Warehouse, output: str, plan: ReleasePlan) -> Release:
    """Write, verify and publish a release.

    Raises ``ReleaseMismatch`` without publishing if verification fails.
    """
    spark = warehouse.spark
    name = f"{plan.release_date}-{uuid.uuid4().hex}"
    release = Release(spark, f"{output}/releases/{name}")
    with released_afterwards():
        reports = dict(
            zip(
                REPORTS,
                _build_reports(_snapshot_as_of(warehouse, plan.release_date), plan),
            )
        )
        written = {
            report: release.export(report).write(df) for report, df in reports.items()
        }
        manifest = materialize(_compute_control_totals(reports))
        release.export(MANIFEST).save(manifest.orderBy("report", "month"))
    Location(spark, f"{release.folder}/parameters.txt").write_text(f"{plan}\n")
    _verify(release.manifest(), _compute_control_totals(written))

    version = (
        max((version for version, _ in _list_markers(spark, output)), default=0) + 1
    )
    Location(spark, f"{output}/published/{version:010d}_{name}").write_text("")
    return release


def _snapshot_as_of(warehouse: Warehouse, day: date) -> Tables:
    """Return the source tables, filtering those with ``loaded_at`` to rows loaded by ``day``.

    Each table's files are listed once, so all reports see the same files despite concurrent loads.
    """
    tables = {name: warehouse[name] for name in _SOURCES}
    tables["transactions"] = warehouse.with_extras("transactions")
    is_loaded = col("loaded_at").cast("date") <= day
    return {
        name: df.filter(is_loaded) if "loaded_at" in df.columns else df
        for name, df in tables.items()
    }


def _build_reports(tables: Tables, plan: ReleasePlan) -> list[DataFrame]:
    """Build the reports in ``REPORTS`` order.

    Each is materialized for reuse by the export and the manifest, except for the transaction
    extract, which is large and cheap to recompute.
    """
    history = tables["cumulative_returns"]
    portfolios = tables["portfolios"]
    listings = parse_fixed_rosters(tables["fixed_roster_lines"])
    scope = plan.cohort_scope
    members = materialize(
        eligible_members(listings, history, portfolios, plan.composite_cutoff)
    )
    composites = composite_returns(members, history, portfolios, plan.composite_period)
    detail = daily_cohorts.build_detail_rows(tables, scope)
    return [
        materialize(composite_report(composites, members)),
        materialize(daily_cohort_stats(detail, scope.period, scope.cohorts)),
        materialize(topups.reports(tables, plan.topup_period, plan.topup_policy)),
        enriched_transactions(tables["transactions"], portfolios, plan.business_line),
    ]


def _compute_control_totals(reports: dict[str, DataFrame]) -> DataFrame:
    def compute_monthly_totals(report: str, control: _ControlColumns) -> DataFrame:
        by_month = reports[report].groupBy(month_start(control.day).alias("month"))
        return by_month.agg(
            count("*").alias("row_count"),
            F.sum(control.returns or lit(None)).alias("return_total"),
            F.sum(control.amounts or lit(None))
            .cast("decimal(38,2)")
            .alias("amount_total"),
        ).select(lit(report).alias("report"), "*")

    return reduce(
        DataFrame.union, (compute_monthly_totals(*item) for item in _CONTROLS.items())
    )


def _verify(manifest: DataFrame, actual: DataFrame) -> None:
    def nest_totals(totals: DataFrame, name: str) -> DataFrame:
        return totals.select(
            struct("report", "month").alias("key"), struct("*").alias(name)
        )

    def is_equal(column: str) -> Column:
        return col("stated")[column].eqNullSafe(col("found")[column])

    expected = col("stated.return_total")
    tolerance = _RETURN_TOLERANCE * greatest(F.abs(expected), lit(1))
    is_close = (F.abs(expected - col("found.return_total")) <= tolerance).eqNullSafe(
        True
    )
    is_match = (
        is_equal("row_count")
        & is_equal("amount_total")
        & (is_equal("return_total") | is_close)
    )
    joined = nest_totals(manifest, "stated").join(
        nest_totals(actual, "found"), "key", "full"
    )
    if mismatch := joined.filter(~is_match).first():
        raise ReleaseMismatch(
            f"the manifest has {mismatch.stated}, but the files have {mismatch.found}"
        )


def _list_markers(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    parts = (
        name.partition("_")
        for name in Location(spark, f"{output}/published").child_names()
    )
    return sorted(
        (int(version), folder) for version, _, folder in parts if version.isdigit()
    )

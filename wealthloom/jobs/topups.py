"""Weekly top-up compliance reports, written as one CSV directory per Monday."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import weekday

from wealthloom.domain import Period
from wealthloom.functions.dates import MONDAY, in_period
from wealthloom.operators.matrices import calendar
from wealthloom.operators.topups import (
    REPORT_SCHEMA,
    TopupPolicy,
    filter_breaches,
    build_topup_history,
)
from wealthloom.sources.exports import CsvExport
from wealthloom.sources.warehouse import Tables, Warehouse

REPORTS = "topup_reports"
BREACHES = "topup_breaches"


def reports(
    warehouse: Tables,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
    as_known_then: bool = False,
) -> DataFrame:
    """Build the report for every Monday in the period without writing it."""
    tables = (
        warehouse[name] for name in ("transactions", "accounts", "portfolios", "navs")
    )
    return build_topup_history(*tables, period, policy, as_known_then)


def backfill(
    warehouse: Warehouse,
    output: str,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
    breaches_only: bool = False,
) -> DataFrame:
    """Overwrite the report for every Monday in the period, leaving other weeks unchanged.

    A week with no rows gets a header-only file to show that it was processed.
    """
    spark = warehouse.spark
    reports_df = reports(warehouse, period, policy)
    export = CsvExport(spark, output, BREACHES if breaches_only else REPORTS)
    report_dates_df = (
        calendar(spark, period).filter(weekday("dt") == MONDAY).toDF("report_date")
    )
    export.replace_slices(
        filter_breaches(reports_df) if breaches_only else reports_df, report_dates_df
    )
    return export.read(REPORT_SCHEMA).filter(in_period("report_date", period))


def run_week(
    warehouse: Warehouse,
    output: str,
    report_date: date,
    policy: TopupPolicy = TopupPolicy(),
    breaches_only: bool = False,
) -> DataFrame:
    """Overwrite the report for ``report_date``, which must be a Monday."""
    if report_date.weekday() != MONDAY:
        raise ValueError(
            f"reports are dated on Mondays, and {report_date} is a {report_date:%A}"
        )
    return backfill(
        warehouse, output, Period(report_date, report_date), policy, breaches_only
    )

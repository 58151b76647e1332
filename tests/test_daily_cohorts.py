from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.files import list_data_files, read_csv
from tests.support.tables import jan, portfolio, make_roster, series
from wealthloom import Cohort, Period
from wealthloom.jobs import daily_cohorts
from wealthloom.jobs.daily_cohorts import DETAIL, SPLIT_COLUMNS, Scope
from wealthloom.sources.exports import CsvExport

CORE = Cohort("Core", 10)
GREEN = Cohort("Core Green", 20)
SCOPE = Scope(Period(jan(1), jan(2)), cohorts=[CORE, GREEN])

# Each portfolio's return and NAV, the same on both days.
RETURNS_AND_NAVS = {
    "P1": (0.25, 40_000),
    "P2": (0.75, 90_000),
    "P3": (None, 50_000),
    "P4": (9.0, 39_999.99),
    "P5": (9.0, None),
}


@pytest.fixture
def tables(warehouse_of):
    def make_two_day_series(column, index):
        return [
            row
            for portfolio_id, values in RETURNS_AND_NAVS.items()
            for row in series(
                portfolio_id, column, dict.fromkeys([jan(1), jan(2)], values[index])
            )
        ]

    return warehouse_of(
        portfolios=map(portfolio, RETURNS_AND_NAVS),
        daily_returns=make_two_day_series("daily_return", 0),
        navs=make_two_day_series("nav", 1),
        daily_rosters=[
            *make_roster(*CORE, jan(1), "X1", "X1", "X2", "X3", "X4", "X5"),
            *make_roster(*CORE, jan(2), "X1"),
            *make_roster(*GREEN, jan(2), "X1"),
        ],
    )


def members(detail_df):
    return detail_df.select("dt", "strategy", "portfolio_id")


def test_null_returns_are_excluded_from_mean_but_included_in_count(tables, output):
    assert_rows(
        daily_cohorts.run(tables, output, SCOPE),
        [
            (jan(1), *CORE, 0.5, 3),
            (jan(1), *GREEN, None, 0),
            (jan(2), *CORE, 0.25, 1),
            (jan(2), *GREEN, 0.25, 1),
        ],
    )
    header = ["dt", "Core_10", "Core Green_20"]
    assert read_csv(Path(output, "mean_returns")) == (
        header,
        [["2024-01-01", "0.5", ""], ["2024-01-02", "0.25", "0.25"]],
    )
    assert read_csv(Path(output, "row_counts")) == (
        header,
        [["2024-01-01", "3", "0"], ["2024-01-02", "1", "1"]],
    )


def test_report_rerun_overwrites_all_previous_output(tables, output):
    daily_cohorts.run(tables, output, SCOPE)
    daily_cohorts.run(tables, output, replace(SCOPE, min_nav=60_000))

    detail_df = daily_cohorts.read_detail(tables.spark, output, SCOPE)
    assert_rows(members(detail_df), [(jan(1), "Core", "P2")])
    assert read_csv(Path(output, "row_counts"))[1][0] == ["2024-01-01", "1", "0"]


def test_detail_can_be_partitioned_by_cohort_and_date(tables, output):
    daily_cohorts.export_detail(tables, output, SCOPE, SPLIT_COLUMNS)
    assert read_csv(
        Path(output, DETAIL, "strategy=Core Green/risk_level=20/dt=2024-01-02")
    ) == (
        ["portfolio_id", "external_id", "daily_return", "nav"],
        [["P1", "X1", "0.25", "40000.00"]],
    )


@pytest.mark.parametrize("split_by", [SPLIT_COLUMNS, ["strategy"]])
def test_partial_rerun_overwrites_only_rows_in_scope(tables, output, split_by):
    daily_cohorts.export_detail(tables, output, SCOPE, split_by)
    other_cohort_files = list_data_files(Path(output, DETAIL, "strategy=Core Green"))

    no_match_scope = Scope(Period(jan(2), jan(2)), min_nav=60_000, cohorts=[CORE])
    assert_rows(
        daily_cohorts.export_detail(tables, output, no_match_scope, split_by), []
    )

    assert_rows(
        members(daily_cohorts.read_detail(tables.spark, output, SCOPE)),
        [(jan(1), "Core", portfolio_id) for portfolio_id in ("P1", "P2", "P3")]
        + [(jan(2), "Core Green", "P1")],
    )
    assert (
        list_data_files(Path(output, DETAIL, "strategy=Core Green"))
        == other_cohort_files
    )


def test_out_of_scope_rows_are_recovered_after_interrupted_overwrite(
    tables, output, monkeypatch
):
    expected_rows = collect_rows(daily_cohorts.export_detail(tables, output, SCOPE))
    single_day_scope = replace(SCOPE, period=Period(jan(2), jan(2)))
    replace_slices = CsvExport.replace_slices

    def truncate_partitions_and_fail(export, df, slices):
        replace_slices(export, df.limit(0), slices)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CsvExport, "replace_slices", truncate_partitions_and_fail)
        daily_cohorts.export_detail(tables, output, single_day_scope)
    daily_cohorts.export_detail(tables, output, single_day_scope)

    assert_rows(daily_cohorts.read_detail(tables.spark, output, SCOPE), expected_rows)


def test_rerun_rejects_different_partition_columns(tables, output):
    daily_cohorts.export_detail(tables, output, SCOPE, ["dt"])
    with pytest.raises(ValueError, match="is split by"):
        daily_cohorts.export_detail(tables, output, SCOPE, ["strategy"])


def test_detail_cannot_be_partitioned_by_portfolio_id(tables, output):
    with pytest.raises(ValueError, match="split the detail rows by"):
        daily_cohorts.export_detail(tables, output, SCOPE, ["portfolio_id"])

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_rows
from tests.support.files import list_data_files, read_csv
from tests.support.tables import jan, portfolio, make_roster_lines, series
from wealthloom import Period
from wealthloom.jobs import composites
from wealthloom.jobs.stages import clear_progress, run_stages

CUTOFF = jan(4)
JANUARY = Period(jan(1), jan(31))
REPORT = [
    (jan(4), 10, 0.05, 2, "Core Green"),
    (jan(5), 10, 0.13, 2, "Core Green"),
    (jan(8), 10, -0.1, 2, "Core Green"),
]


@pytest.fixture
def tables(warehouse_of):
    return warehouse_of(
        fixed_roster_lines=make_roster_lines(
            "green.csv",
            ",Core Green 10,Core Green 20",
            "0,X2,X3",
            "1,X3,",
            "2,X1",
            "3,X1",
        ),
        portfolios=map(portfolio, ["P1", "P1", "P2", "P3"]),
        cumulative_returns=[
            *series(
                "P1", "twr", {jan(4): 0.1, jan(5): 0.21, jan(7): 0.331, jan(8): 0.1979}
            ),
            *series(
                "P2", "twr", {jan(4): 0.0, jan(6): 0.05, jan(8): None, jan(9): 0.1}
            ),
            *series("P3", "twr", {jan(5): 0.02, jan(8): 0.5}),
        ],
    )


def test_report_counts_all_eligible_members_on_every_day(tables, output):
    assert_rows(composites.run(tables, output, CUTOFF, JANUARY), REPORT)

    assert read_csv(Path(output, composites.ROSTER)) == (
        ["position", "Core Green 10", "Core Green 20"],
        [["0", "X1", ""], ["1", "X2", ""]],
    )
    header, rows = read_csv(Path(output, composites.MATRIX))
    assert header == ["dt", "Core Green 10", "Core Green 20"]
    assert [row[0] for row in rows] == ["2024-01-04", "2024-01-05", "2024-01-08"]
    header, _ = read_csv(Path(output, composites.REPORT))
    assert header == ["dt", "risk_level", "twr", "member_count", "strategy"]


def test_friday_only_period_uses_previous_day_and_following_weekend(tables, output):
    composites.run(tables, output, CUTOFF, JANUARY)
    assert_rows(
        composites.run(tables, output, CUTOFF, Period(jan(5), jan(5))), [REPORT[1]]
    )


def test_interrupted_run_resumes_from_saved_roster(tables, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(composites, "export_matrix", Mock(side_effect=InterruptedError))
        composites.run(tables, output, CUTOFF, JANUARY)
    roster_files = list_data_files(Path(output, composites.ROSTER))

    assert_rows(composites.run(tables, output, CUTOFF, JANUARY), REPORT)
    assert list_data_files(Path(output, composites.ROSTER)) == roster_files


def test_stages_restart_after_parameter_change_or_completed_run(spark, output):
    first_stage = Mock()
    second_stage = Mock(side_effect=[InterruptedError, None, None])
    stages = {"first": first_stage, "second": second_stage}
    with pytest.raises(InterruptedError):
        run_stages(spark, output, "january", stages)

    run_stages(spark, output, "february", stages)
    run_stages(spark, output, "february", stages)

    assert first_stage.call_count == second_stage.call_count == 3


def test_stages_restart_after_progress_is_cleared(spark, output):
    stages = {"first": Mock(), "second": Mock(side_effect=[InterruptedError, None])}
    with pytest.raises(InterruptedError):
        run_stages(spark, output, "january", stages)

    clear_progress(spark, output)
    run_stages(spark, output, "january", stages)

    assert stages["first"].call_count == 2


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_export_report_reads_externally_created_files(spark, output, newline):
    files = {
        composites.ROSTER: ',Core 10,Active+ 5\n0,00123,\n1,12e3,""\n',
        composites.MATRIX: "dt,Active+ 5,Core 10\n2024-01-04,0.5,\n2024-01-05,,0.25\n",
    }
    for name, text in files.items():
        Path(output, name).mkdir(parents=True)
        Path(output, name, "by hand.csv").write_text(text, newline=newline)

    assert_rows(
        composites.export_report(spark, output),
        [(jan(4), 5, 0.5, 0, "Active+"), (jan(5), 10, 0.25, 2, "Core")],
    )


def test_empty_roster_produces_empty_report(warehouse_of, output):
    assert_rows(composites.run(warehouse_of(), output, CUTOFF, JANUARY), [])

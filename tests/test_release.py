from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows
from tests.support.files import read_csv
from tests.support.tables import (
    append_rows,
    jan,
    money,
    portfolio,
    make_roster,
    make_roster_lines,
    series,
    make_transaction,
)
from wealthloom import Period
from wealthloom.domain import Cohort
from wealthloom.jobs import release
from wealthloom.jobs.daily_cohorts import Scope
from wealthloom.sources.exports import CsvExport

DAYS = Period(jan(1), jan(8))
PLAN = release.ReleasePlan(
    jan(9), jan(1), DAYS, Scope(DAYS, cohorts=[Cohort("Core", 10)]), DAYS
)
EXTRACT = "wealth_transaction_extract"
MANIFEST = [
    ("composite_report", jan(1), 2, 0.75, None),
    ("daily_cohort_report", jan(1), 8, 0.125, None),
    ("topup_history_backfill", jan(1), 1, None, money(30)),
    (EXTRACT, None, 1, None, None),
    (EXTRACT, jan(1), 2, None, money(30)),
]


@pytest.fixture
def tables(warehouse_of):
    before_cutoff = datetime(2024, 1, 9, 23, 59, 59)
    after_cutoff = datetime(2024, 1, 10)
    return warehouse_of(
        portfolios=[portfolio("P1")],
        accounts=[{"account_id": "A1"}],
        fixed_roster_lines=make_roster_lines("core.csv", ",Core 10", "0,X1"),
        daily_rosters=make_roster("Core", 10, jan(6), "X1"),
        cumulative_returns=series("P1", "twr", {jan(1): 0.25, jan(3): 0.875})
        + series("P1", "twr", {jan(2): 9.0}, loaded_at=after_cutoff),
        daily_returns=series("P1", "daily_return", {jan(6): 0.125}),
        navs=series("P1", "nav", {jan(6): 40_000}),
        transactions=[
            make_transaction("P1", jan(1), 10, memo='two\nlines, "quoted"'),
            make_transaction("P1", jan(2), 20, loaded_at=before_cutoff),
            make_transaction("P1", jan(3), 400, loaded_at=after_cutoff),
            make_transaction("P1", None, None),
        ],
    )


def read_release_files(published_release):
    return {
        path.name: read_csv(path)
        for path in Path(published_release.folder).iterdir()
        if path.is_dir()
    }


def test_publish_is_atomic_and_preserves_previous_release(
    spark, tables, output, monkeypatch
):
    assert release.current(spark, output) is None
    first_release = release.publish(tables, output, PLAN)
    assert_rows(first_release.manifest(), MANIFEST)
    original_files = read_release_files(first_release)
    assert set(original_files) == {*release.REPORTS, release.MANIFEST}

    append_rows(
        tables.folder, "transactions", [make_transaction("P1", jan(4), 5, "Fee")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "_verify", Mock(side_effect=InterruptedError))
        release.publish(tables, output, PLAN)
    assert release.current(spark, output) == first_release

    second_release = release.publish(tables, output, PLAN)
    assert release.current(spark, output) == second_release != first_release
    assert_rows(
        second_release.manifest(),
        [*MANIFEST[:-1], (EXTRACT, jan(1), 3, None, money(35))],
    )
    assert read_release_files(first_release) == original_files


def test_one_cent_manifest_mismatch_blocks_publish(spark, tables, output, monkeypatch):
    def save_corrupted(export, df, split_by=(), save=CsvExport.save):
        overrides = (
            {"amount": col("amount") - money(0.01)} if export.name == EXTRACT else {}
        )
        save(export, df.withColumns(overrides), split_by)

    monkeypatch.setattr(CsvExport, "save", save_corrupted)

    with pytest.raises(release.ReleaseMismatch, match=EXTRACT):
        release.publish(tables, output, PLAN)
    assert release.current(spark, output) is None


def test_reports_exclude_rows_appended_during_publish(tables, output, monkeypatch):
    def append_then_materialize(df, materialize=release.materialize):
        append_rows(tables.folder, "portfolios", [portfolio("P1", external_id="X2")])
        append_rows(tables.folder, "transactions", [make_transaction("P1", jan(4), 5)])
        return materialize(df)

    monkeypatch.setattr(release, "materialize", append_then_materialize)

    assert_rows(release.publish(tables, output, PLAN).manifest(), MANIFEST)


@pytest.mark.parametrize(
    "found",
    [MANIFEST[1:], [(*MANIFEST[0][:3], 0.7501, None), *MANIFEST[1:]]],
    ids=["a month is lost", "a return is changed"],
)
def test_verify_rejects_missing_or_changed_control_totals(spark, found):
    schema = release.MANIFEST_SCHEMA
    expected, found = (
        spark.createDataFrame(rows, schema) for rows in (MANIFEST, found)
    )
    with pytest.raises(release.ReleaseMismatch, match="composite_report"):
        release._verify(expected, found)

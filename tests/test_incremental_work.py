"""Tests that the cost of an incremental run scales with batch size, not history size."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import (
    append_rows,
    make_landed_file,
    money,
    node,
    payload,
    portfolio,
    make_roster,
    series,
    make_transaction,
)
from tests.support.work import collect_task_metrics
from wealthloom import Period
from wealthloom.jobs import allocations, weekday_returns
from wealthloom.operators import deliveries
from wealthloom.plans import returns_sql, streams_sql
from wealthloom.scratch import get_shared_folder
from wealthloom.streaming.ledger import TopupMonitor
from wealthloom.streaming.valuations import CohortReturns, DailyReturns

PORTFOLIO_NUMBERS = range(30)
DAYS = [date(2023, 1, 1) + timedelta(days) for days in range(300)]
HISTORY_ROW_COUNT = len(PORTFOLIO_NUMBERS) * len(DAYS)
GAP, NEXT_DAY = DAYS[5], DAYS[-1] + timedelta(1)

RETURN_JOBS = {
    "stream": (
        lambda tables, output: DailyReturns(tables, output).catch_up(),
        streams_sql.STREAM_RETURNS_FROM_CUMULATIVE_SQL,
    ),
    "upsert": (
        weekday_returns.update,
        f"SELECT * EXCLUDE (observations) FROM ({returns_sql.WEEKEND_FOLDED_RETURNS_SQL})",
    ),
}


def make_series_for_all_portfolios(column, values):
    return [
        row
        for number in PORTFOLIO_NUMBERS
        for row in series(f"P{number}", column, values)
    ]


@pytest.mark.parametrize("run, sql", RETURN_JOBS.values(), ids=RETURN_JOBS)
def test_reprocesses_history_only_for_portfolios_with_late_rows(
    spark, warehouse_of, output, run, sql
):
    twrs = {day: number / 1000 for number, day in enumerate(DAYS) if day != GAP}
    tables = warehouse_of(
        cumulative_returns=make_series_for_all_portfolios("twr", twrs)
    )
    run(tables, output)

    append_rows(
        tables.folder,
        "cumulative_returns",
        make_series_for_all_portfolios("twr", {NEXT_DAY: 0.5}),
    )
    on_time_metrics = collect_task_metrics(spark, lambda: run(tables, output))
    late_rows = series("P1", "twr", {GAP: 0.2}, loaded_at=datetime(2024, 6, 1))
    append_rows(tables.folder, "cumulative_returns", late_rows)
    late_metrics = collect_task_metrics(spark, lambda: run(tables, output))

    assert (
        0 < on_time_metrics.read < HISTORY_ROW_COUNT / 10
        and on_time_metrics.shuffled < HISTORY_ROW_COUNT / 10
    )
    assert late_metrics.shuffled < 2 * len(DAYS)
    assert_matches_sql(run(tables, output), sql, tables.folder)


@pytest.mark.parametrize("run, sql", RETURN_JOBS.values(), ids=RETURN_JOBS)
def test_late_row_reads_only_adjacent_pages(spark, warehouse_of, output, run, sql):
    def append_returns(twrs, portfolio_count, **columns):
        rows = [
            row
            for n in range(portfolio_count)
            for row in series(f"P{n}", "twr", twrs, **columns)
        ]
        append_rows(tables.folder, "cumulative_returns", rows)
        return len(rows)

    tables = warehouse_of()
    gaps = (GAP, DAYS[70], DAYS[-20])
    history_row_count = append_returns(
        {day: n / 1000 for n, day in enumerate(DAYS) if day not in gaps}, 300
    )
    run(tables, output)

    append_returns({gaps[0]: 0.2}, 1, loaded_at=datetime(2024, 6, 1))
    assert (
        collect_task_metrics(spark, lambda: run(tables, output)).read
        < history_row_count / 20
    )

    # When all portfolios have late rows, two of ten months are fully scanned, but none in between.
    append_returns({gaps[1]: 0.3}, 1, loaded_at=datetime(2024, 6, 2))
    append_returns({gaps[2]: 0.4}, 300, loaded_at=datetime(2024, 6, 2))
    assert (
        collect_task_metrics(spark, lambda: run(tables, output)).read
        < history_row_count / 3
    )
    assert_matches_sql(run(tables, output), sql, tables.folder)


def test_static_rosters_are_repacked_only_when_changed(spark, warehouse_of, output):
    external_ids = [f"X{number}" for number in PORTFOLIO_NUMBERS]
    tables = warehouse_of(
        portfolios=[portfolio(f"P{number}") for number in PORTFOLIO_NUMBERS],
        daily_rosters=[
            row for day in DAYS for row in make_roster("Core", 10, day, *external_ids)
        ],
    )

    def run_batch(day):
        append_rows(tables.folder, "navs", series("P1", "nav", {day: 40_000}))
        append_rows(
            tables.folder, "daily_returns", series("P1", "daily_return", {day: 0.1})
        )
        return CohortReturns(tables, output).catch_up()

    run_batch(DAYS[0])
    scratch_paths = set(Path(get_shared_folder(spark)).iterdir())
    assert (
        collect_task_metrics(spark, lambda: run_batch(GAP)).read
        < HISTORY_ROW_COUNT / 10
    )
    assert set(Path(get_shared_folder(spark)).iterdir()) == scratch_paths

    append_rows(tables.folder, "daily_rosters", make_roster("Core", 10, NEXT_DAY, "X1"))
    assert_rows(
        run_batch(NEXT_DAY),
        [(day, "Core", 10, 0.1, 1) for day in (DAYS[0], GAP, NEXT_DAY)],
    )


def test_new_transaction_does_not_rescan_static_navs(spark, warehouse_of, output):
    tables = warehouse_of(
        portfolios=[portfolio("P1")],
        accounts=[{"account_id": "A1"}],
        navs=make_series_for_all_portfolios("nav", dict.fromkeys(DAYS, 7)),
        transactions=[make_transaction("P1", DAYS[20], 1)],
    )
    TopupMonitor(tables, output, Period.year(2023)).catch_up()
    append_rows(tables.folder, "transactions", [make_transaction("P1", DAYS[40], 2)])
    restarted_monitor = TopupMonitor(tables, output, Period.year(2023))

    assert (
        collect_task_metrics(spark, restarted_monitor.catch_up).read
        < HISTORY_ROW_COUNT / 10
    )
    assert_rows(
        restarted_monitor.result()["net_deposit", "snapshot_nav"],
        [(money(3), money(7))],
    )


def test_merge_opens_only_unprocessed_files(warehouse_of, output, monkeypatch):
    def make_snapshot_file(name, hour):
        record = {"portfolio_id": "P1", "payload": payload(node("Total", hour))}
        return make_landed_file(
            f"snapshots/{name}_20231009_0.json.gz",
            [record],
            datetime(2023, 10, 9, hour),
        )

    def count_and_open_files(files, delivery_format):
        opened_counts.append(files.count())
        return open_files(files, delivery_format)

    opened_counts = []
    open_files = deliveries.open_files
    monkeypatch.setattr(deliveries, "open_files", count_and_open_files)
    tables = warehouse_of(
        allocation_files=[make_snapshot_file("a", 2), make_snapshot_file("b", 3)]
    )

    allocations.merge(tables, output)
    allocations.merge(tables, output)
    append_rows(tables.folder, "allocation_files", [make_snapshot_file("c", 1)])
    merged_df = allocations.merge(tables, output)

    assert opened_counts == [2, 1]
    assert_rows(merged_df.select("source_path"), [("snapshots/b_20231009_0.json.gz",)])

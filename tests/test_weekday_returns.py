import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import append_rows, jan, night_after, series
from wealthloom import Warehouse
from wealthloom.jobs.weekday_returns import loaded_through, return_table, update
from wealthloom.plans.returns_sql import WEEKEND_FOLDED_RETURNS_SQL
from wealthloom.sources.filesystem import Location
from wealthloom.sources.keyed_table import KeyedTable

LATE_LOAD_TIME = datetime(2024, 3, 1)
FULL_REBUILD_SQL = (
    f"SELECT * EXCLUDE (observations) FROM ({WEEKEND_FOLDED_RETURNS_SQL})"
)


def test_incremental_updates_match_full_rebuild(spark, messy_folder, output):
    tables = Warehouse(spark, messy_folder)
    for cutoff in (
        datetime(2020, 1, 1),
        datetime(2023, 1, 8),
        datetime(2023, 12, 25),
        None,
        None,
    ):
        result = update(tables, output, cutoff)

    assert_matches_sql(result, FULL_REBUILD_SQL, messy_folder)


def test_sparse_out_of_order_series_match_full_rebuild(warehouse_of, output):
    rng, rows = random.Random(2), []
    for i, density in enumerate([0.02, 0.05, 0.1, 0.3, 0.9] * 12):
        days = [jan(1) + timedelta(day) for day in range(400) if rng.random() < density]
        for day in days:
            loaded_at = LATE_LOAD_TIME + timedelta(
                rng.choices([0, 1, 2], [len(days), 1, 1])[0]
            )
            twr = rng.choice([None, *(rng.random() for _ in range(9))])
            rows += series(f"P{i}", "twr", {day: twr}, loaded_at=loaded_at)
    # The weekend after the late row's successor falls in an otherwise unaffected month.
    rows += series(
        "P99", "twr", {jan(1) + timedelta(day): day / 99 for day in range(151, 170)}
    )
    rows += series(
        "P99", "twr", {jan(9): 0.5}, loaded_at=LATE_LOAD_TIME + timedelta(200)
    )
    tables = warehouse_of(cumulative_returns=rows)

    for days in (1, 2, 199, 201):
        result = update(tables, output, before=LATE_LOAD_TIME + timedelta(days))

    assert_matches_sql(result, FULL_REBUILD_SQL, tables.folder)


def test_late_rows_insert_update_and_delete_after_interrupted_run(
    spark, warehouse_of, output, monkeypatch
):
    initial_twrs = {jan(2): 0.0, jan(30): 0.21}
    tables = warehouse_of(
        cumulative_returns=series("P1", "twr", initial_twrs)
        + series("P2", "twr", initial_twrs)
    )
    update(tables, output)
    late_rows = series("P1", "twr", {jan(6): 0.1}, loaded_at=LATE_LOAD_TIME)
    late_rows += series("P2", "twr", {jan(6): None}, loaded_at=LATE_LOAD_TIME)
    append_rows(tables.folder, "cumulative_returns", late_rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=InterruptedError))
        update(tables, output)
    assert loaded_through(return_table(spark, output)) == night_after(jan(30))

    assert_rows(
        update(tables, output),
        [
            ("P1", jan(2), 0.0),
            ("P1", jan(5), 0.1),
            ("P1", jan(30), 0.1),
            ("P2", jan(2), 0.0),
        ],
    )
    assert loaded_through(return_table(spark, output)) == LATE_LOAD_TIME


def test_non_file_source_is_merged_using_only_load_timestamps(
    spark, warehouse_of, output
):
    file_tables = warehouse_of(
        cumulative_returns=series("P1", "twr", {jan(2): 0.1, jan(3): 0.21})
    )
    spark.createDataFrame(file_tables["cumulative_returns"].toArrow()).createTempView(
        "without_files"
    )
    tables = Warehouse(spark, output, catalog={"cumulative_returns": "without_files"})

    update(tables, output, before=night_after(jan(3)))

    assert_rows(update(tables, output), [("P1", jan(2), 0.1), ("P1", jan(3), 0.1)])


def test_update_resumes_without_saved_series_end_state(spark, warehouse_of, output):
    twrs = {jan(2): 0.1, jan(3): 0.21, jan(4): 0.331}
    table = return_table(spark, output)
    table.upsert(
        0,
        spark.createDataFrame([("P1", jan(day), 0.1) for day in (2, 3)], table.schema),
    )
    Location(spark, f"{table.path}/loaded_through/0").write_text(
        night_after(jan(3)).isoformat()
    )

    result = update(warehouse_of(cumulative_returns=series("P1", "twr", twrs)), output)

    assert_rows(result, [("P1", day, 0.1) for day in twrs])

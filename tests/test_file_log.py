import os
import re
from dataclasses import replace

import pytest

from tests.support.compare import assert_rows
from tests.support.query_plans import physical_plan
from tests.support.tables import append_rows, jan, series
from tests.support.work import collect_task_metrics
from wealthloom.sources import file_log
from wealthloom.sources.file_log import Backlog

SECONDS_PER_DAY = 86_400


def add_source_file(tables, day, modified_at):
    path = append_rows(tables.folder, "navs", series("P1", "nav", {jan(day): 1}))
    os.utime(path, (modified_at, modified_at))


def process_backlog(tables, output, still_needed="false"):
    backlog = Backlog.of(tables, "navs", output)
    backlog.finish(backlog.rows.filter(still_needed))
    return backlog.rows.selectExpr("day(dt)")


@pytest.mark.parametrize("in_catalog", [False, True])
def test_file_stays_in_backlog_until_processed_regardless_of_mtime(
    spark, warehouse_of, output, in_catalog
):
    tables = warehouse_of()
    if in_catalog:
        spark.catalog.createTable("logged_navs", f"{tables.folder}/navs.parquet")
        tables = replace(tables, catalog={"navs": "logged_navs"})
    add_source_file(tables, 1, modified_at=2_000)
    add_source_file(tables, 2, modified_at=3_000)

    assert_rows(
        process_backlog(tables, output, still_needed="day(dt) = 2"), [(1,), (2,)]
    )
    assert_rows(process_backlog(tables, output), [(2,)])
    assert_rows(process_backlog(tables, output), [])
    add_source_file(tables, 3, modified_at=1_000)
    assert_rows(process_backlog(tables, output), [(3,)])


@pytest.mark.parametrize(
    "spans, opened", [(3, [1, 3, 9]), (2, [1, 2, 3, 9]), (1, range(1, 10))]
)
def test_backlog_with_late_files_skips_longest_processed_ranges(
    spark, warehouse_of, output, monkeypatch, spans, opened
):
    monkeypatch.setattr(file_log, "MAX_SPANS", spans)
    tables = warehouse_of()
    for day in (2, 4, 5, 6, 7, 8):
        add_source_file(tables, day, modified_at=day * SECONDS_PER_DAY)
    process_backlog(tables, output)
    for day in (1, 3, 9):
        add_source_file(tables, day, modified_at=day * SECONDS_PER_DAY)

    days_df = process_backlog(tables, output)

    metrics = collect_task_metrics(
        spark, lambda: assert_rows(days_df, [(day,) for day in opened])
    )
    assert metrics.read == len(opened)


def test_query_plans_do_not_depend_on_file_log_size(
    spark, warehouse_of, tmp_path, written_plans
):
    def get_normalized_plans(file_count):
        tables = warehouse_of()
        output = f"{tmp_path}/{file_count:05d}"
        log_df = spark.range(file_count).selectExpr(
            "string(id) AS file_path", "id AS modified_at"
        )
        Backlog.of(tables, "navs", output)._log.upsert(0, log_df)
        add_source_file(tables, 1, modified_at=1_000)
        written_plans.clear()
        plans = [physical_plan(process_backlog(tables, output)), *written_plans]
        return re.sub(r"[\da-f]+", "", "".join(plans))

    assert get_normalized_plans(10) == get_normalized_plans(10_000)

"""Tests for lookups in copies of the series tables that are hash-partitioned by portfolio ID."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, collect_rows
from tests.support.files import list_data_files
from tests.support.tables import append_rows, jan, money, series
from tests.support.work import collect_task_metrics
from wealthloom import Warehouse
from wealthloom.jobs import bucketing, lookup_copies, requests
from wealthloom.operators import pruning
from wealthloom.operators.pruning import MAX_LITERAL_IDS, filter_portfolios
from wealthloom.operators.returns import compound_weekend_returns, to_daily_returns
from wealthloom.operators.series import nav_series
from wealthloom.sources.file_log import Backlog


def make_nav_rows(count, day=jan(1)):
    return [series(f"P{number}", "nav", {day: number})[0] for number in range(count)]


def test_lookup_of_300_ids_prunes_most_files(spark, warehouse_of, output):
    copies = lookup_copies.refresh(
        warehouse_of(navs=make_nav_rows(4_000)), output, partitions=800
    )
    ids = {f"label {number}": f"P{number}" for number in range(300)}
    request = requests.build_request(spark, "long", ids, {})
    navs_df = nav_series(copies["navs"], list(ids.values())).select("nav")

    lookup_metrics = collect_task_metrics(
        spark, lambda: assert_rows(navs_df, [(money(n),) for n in range(300)])
    )
    pruned_metrics = collect_task_metrics(
        spark, lambda: requests.export(copies, output, request, jan(1), jan(2))
    )

    assert len(ids) > MAX_LITERAL_IDS
    assert lookup_metrics.read < 0.4 * 4_000
    source = warehouse_of(navs=make_nav_rows(4_000))
    unpruned_metrics = collect_task_metrics(
        spark, lambda: requests.export(source, output, request, jan(1), jan(2))
    )
    assert unpruned_metrics.read - pruned_metrics.read > 0.5 * 4_000


def test_id_list_above_literal_limit_still_prunes_buckets(
    spark, warehouse_of, output, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_LITERAL_IDS", 2)
    tables = bucketing.bucket_series(
        warehouse_of(navs=make_nav_rows(900)), output, "many_", buckets=20
    )
    navs_df = nav_series(tables["navs"], ["P1", "P2", "P3"]).select("nav")

    metrics = collect_task_metrics(
        spark, lambda: assert_rows(navs_df, [(money(nav),) for nav in (1, 2, 3)])
    )

    assert metrics.read < 900 / 5


def test_refresh_is_incremental_and_rejects_partition_count_change(
    warehouse_of, output
):
    tables = warehouse_of(navs=make_nav_rows(9))
    lookup_copies.refresh(tables, output, partitions=4)
    existing_files = list_data_files(output)
    append_rows(tables.folder, "navs", make_nav_rows(1, jan(2)))

    copies = lookup_copies.refresh(tables, output, partitions=4)

    new_file_dirs = sorted(
        Path(name).parts[1] for name in list_data_files(output) - existing_files
    )
    assert new_file_dirs == ["copied_files", "navs"]
    assert_rows(copies["navs"], collect_rows(tables["navs"]))
    with pytest.raises(ValueError, match="has 4 partitions, not 5"):
        lookup_copies.refresh(tables, output, partitions=5)


def test_lookup_includes_rows_added_since_refresh_and_still_prunes_files(
    spark, warehouse_of, output, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_LITERAL_IDS", 1)
    tables = warehouse_of(navs=make_nav_rows(900))
    copies = lookup_copies.refresh(tables, output, partitions=20)
    append_rows(tables.folder, "navs", make_nav_rows(30, jan(2)))
    result_df = filter_portfolios(copies["navs"], ["P1", "P40"]).select(
        "portfolio_id", "dt"
    )

    expected = [("P1", jan(1)), ("P1", jan(2)), ("P40", jan(1))]
    assert (
        collect_task_metrics(spark, lambda: assert_rows(result_df, expected)).read
        < 900 / 5
    )


def test_refresh_copies_new_file_with_old_mtime(warehouse_of, output):
    tables = warehouse_of(navs=make_nav_rows(2))
    lookup_copies.refresh(tables, output, partitions=2)
    os.utime(
        append_rows(tables.folder, "navs", make_nav_rows(2, jan(2))), (1_000, 1_000)
    )

    copies = lookup_copies.refresh(tables, output, partitions=2)

    assert_rows(copies["navs"], collect_rows(tables["navs"]))


def test_refresh_retries_failed_batch_and_copies_new_files(warehouse_of, output):
    tables = warehouse_of()
    first_file = append_rows(
        tables.folder, "cumulative_returns", series("P1", "twr", {jan(1): 0.1})
    )
    content = first_file.read_bytes()
    # Simulate corruption so the batch fails after its input files have been selected.
    first_file.write_bytes(bytes(len(content)))
    with pytest.raises(StreamingQueryException):
        lookup_copies.refresh(tables, output, partitions=2)
    first_file.write_bytes(content)
    append_rows(tables.folder, "cumulative_returns", series("P1", "twr", {jan(2): 0.2}))

    copies = lookup_copies.refresh(tables, output, partitions=2)

    assert_rows(copies["cumulative_returns"].select("twr"), [(0.1,), (0.2,)])


def test_rebuild_compacts_files_and_commits_atomically(
    warehouse_of, output, monkeypatch
):
    def raise_interrupted(backlog):
        raise InterruptedError

    tables = warehouse_of(navs=make_nav_rows(20))
    lookup_copies.refresh(tables, output, partitions=2)
    append_rows(tables.folder, "navs", make_nav_rows(20, jan(2)))
    previous_df = lookup_copies.refresh(tables, output, partitions=2)["navs"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Backlog, "finish", raise_interrupted)
        lookup_copies.rebuild(tables, output, partitions=3)
    assert (
        len(lookup_copies.with_lookup_copies(tables, output)["navs"].inputFiles()) == 4
    )

    rebuilt_df = lookup_copies.rebuild(tables, output, partitions=3)["navs"]

    assert len(rebuilt_df.inputFiles()) == 3
    assert_rows(rebuilt_df, collect_rows(previous_df))
    append_rows(tables.folder, "navs", make_nav_rows(1, jan(3)))
    refreshed_df = lookup_copies.refresh(tables, output, partitions=3)["navs"]
    assert_rows(refreshed_df, collect_rows(tables["navs"]))


def test_ignores_uncommitted_files_from_interrupted_refresh(warehouse_of, output):
    copies = lookup_copies.refresh(
        warehouse_of(navs=make_nav_rows(1)), output, partitions=1
    )
    uncommitted_file = Path(copies.paths["navs"], "id_hash_of_1=0", "part-9.parquet")
    uncommitted_file.write_bytes(b"made-up remains of a write that was cut off")

    assert_rows(filter_portfolios(copies["navs"], ["P0"]).select("nav"), [(money(0),)])


def test_lookup_copies_return_same_results_as_source(spark, messy_folder, output):
    def build_queries(tables):
        totals_df = tables["navs"].groupBy("portfolio_id").agg(F.sum("nav"))
        return [
            compound_weekend_returns(to_daily_returns(tables["cumulative_returns"])),
            tables.with_extras("navs"),
            filter_portfolios(totals_df, ["P1", "P2"]),
            filter_portfolios(
                filter_portfolios(tables["navs"], ["P1", "P2", None]), ["P2"]
            ),
            filter_portfolios(tables["navs"], []),
        ]

    source = Warehouse(spark, messy_folder)
    copies = lookup_copies.refresh(source, output, partitions=5)

    assert copies.stream("navs").dtypes == source["navs"].dtypes
    for result_df, expected_df in zip(build_queries(copies), build_queries(source)):
        assert_rows(result_df, collect_rows(expected_df))

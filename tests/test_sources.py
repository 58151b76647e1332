import itertools
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.compare import assert_rows
from tests.support.files import list_data_files, read_csv
from tests.support.messy import MEMOS
from wealthloom import Warehouse
from wealthloom.sources.exports import SUPERSEDED_DIR, CsvExport, ParquetExport
from wealthloom.sources.filesystem import Location
from wealthloom.sources.keyed_table import KeyedTable
from wealthloom.sources.warehouse import SchemaMismatch


def test_csv_export_round_trips_arbitrary_text(spark, output):
    texts = [*MEMOS, " ", '"', '""', "\r", "\t", "null", "\\N", "x" * 20_000]
    rows = [(text, datetime(2024, 1, 2, 3, 4, 5, 678_901), text) for text in texts]
    df = spark.createDataFrame(rows, "first string, moment timestamp_ntz, last string")

    assert_rows(CsvExport(spark, output, "texts").write(df), rows)
    _, csv_rows = read_csv(Path(output, "texts"))
    assert sorted(row[-1] for row in csv_rows) == sorted(text or "" for text in texts)


def test_export_preserves_other_files_in_output_folder(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    export = CsvExport(spark, str(tmp_path), "numbers")
    export.save(spark.range(3))

    assert_rows(export.write(spark.range(1)), [(0,)])
    assert notes.read_text() == "keep"


@pytest.mark.parametrize("kind", [CsvExport, ParquetExport])
def test_failed_rerun_leaves_only_previous_export(spark, output, kind, monkeypatch):
    def fail_on_staged_move(source, target, original_move=Location.move_to):
        if "_staged" in source.qualified():
            raise InterruptedError
        original_move(source, target)

    export = kind(spark, output, "numbers")
    export.save(spark.range(2))
    files_before = list_data_files(output)
    failing_col = when(col("id") < 7, col("id")).otherwise(raise_error(lit("lost")))

    with pytest.raises(PySparkException, match="lost"):
        export.save(spark.range(8).select(failing_col.alias("id")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_staged_move)
        export.save(spark.range(9))

    assert export.is_complete() and list_data_files(output) == files_before
    assert_rows(export.read("id bigint"), [(0,), (1,)])


@pytest.fixture
def killed_after(monkeypatch):
    """Return a helper that simulates a crash mid-write by failing all renames after the first N."""

    def run(max_renames, write):
        rename_counter = itertools.count()
        original_move = Location.move_to

        def move_or_fail(source, target):
            if next(rename_counter) >= max_renames:
                raise InterruptedError
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Location, "move_to", move_or_fail)
            write()

    return run


@pytest.mark.parametrize("kind", [CsvExport, ParquetExport])
@pytest.mark.parametrize("renames, visible", [(0, 0), (1, 0), (2, 1)])
def test_complete_version_is_readable_after_crash_at_any_swap_step(
    spark, output, killed_after, kind, renames, visible
):
    export = kind(spark, output, "numbers")
    export.save(spark.range(1))

    killed_after(renames, lambda: export.save(spark.range(1, 2)))

    assert export.is_complete()
    assert_rows(recovered_df := export.read("id bigint"), [(visible,)])
    assert_rows(export.write(recovered_df.selectExpr("id + 5 AS id")), [(visible + 5,)])
    assert export.readable_path() == export.path
    assert len(list(Path(output, SUPERSEDED_DIR, "numbers").iterdir())) == visible + 1


def test_partition_overwrite_after_interrupted_swap_keeps_other_partitions(
    spark, output, killed_after
):
    export = CsvExport(spark, output, "numbers")
    df = spark.range(2).selectExpr("id", "id AS day")
    export.save(df, ["day"])
    killed_after(1, lambda: export.save(df.limit(1), ["day"]))

    updated_df = df.filter("day = 1").withColumn("id", lit(7))
    export.replace_slices(updated_df, updated_df.select("day"))

    assert_rows(export.read(df.schema), [(0, 0), (7, 1)])


def test_export_can_read_from_and_archive_its_previous_version(spark, output):
    export = CsvExport(spark, output, "numbers/day=1")
    previous_df = export.write(spark.range(1))

    assert_rows(export.write(previous_df.selectExpr("id + 5 AS id")), [(5,)])
    (superseded_path,) = Path(output, "numbers", SUPERSEDED_DIR, "day=1").iterdir()
    assert read_csv(superseded_path) == (["id"], [["0"]])
    assert_rows(spark.read.csv(f"{output}/numbers", header=True), [("5", 1)])


@pytest.mark.parametrize("name", ["", ".", "../beside", "/elsewhere"])
def test_export_path_must_be_strictly_inside_output_folder(spark, output, name):
    with pytest.raises(ValueError, match="inside its folder"):
        CsvExport(spark, output, name)


def test_warehouse_rejects_source_overrides_for_unsupported_tables(spark, output):
    with pytest.raises(ValueError, match="nav, transactions"):
        Warehouse(
            spark, output, landing={"transactions": output}, catalog={"nav": "navs"}
        )


def test_missing_columns_and_type_mismatches_are_reported_together(spark, tmp_path):
    pq.write_table(
        pa.table({"account_id": [1], "extra": [2]}), tmp_path / "accounts.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="account_id is bigint.*potential_assets is missing"
    ):
        Warehouse(spark, str(tmp_path)).check_schemas(["accounts"])


@pytest.fixture
def table(spark, output):
    return KeyedTable(
        spark, output, "name string, size bigint", ["name"], snapshot_every=3
    )


def make_dataframe(table, *rows):
    names, sizes = zip(*rows)
    columns = {
        "name": pa.array(names, pa.string()),
        "size": pa.array(sizes, pa.int64()),
    }
    return table.spark.createDataFrame(pa.table(columns))


def test_keyed_table_upsert_inserts_updates_and_deletes(table):
    assert_rows(table.read(), [])
    table.upsert(0, make_dataframe(table, ("kept", 1), ("deleted", 2), (None, 3)))
    initial_df = table.read()

    changes_df = make_dataframe(table, ("new", 4), ("deleted", None), (None, 5))
    table.upsert(1, changes_df, delete_where=col("size").isNull())

    assert_rows(table.read(), [("kept", 1), ("new", 4), (None, 5)])
    assert_rows(initial_df, [("kept", 1), ("deleted", 2), (None, 3)])


def test_replace_keys_replaces_all_rows_for_each_key(table):
    table.upsert(0, make_dataframe(table, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    keys_df = make_dataframe(table, ("a", 0), ("b", 0)).select("name")
    table.replace_keys(1, keys_df, make_dataframe(table, ("a", 5), ("a", 6), ("a", 7)))
    assert_rows(table.read(), [("a", 5), ("a", 6), ("a", 7), ("c", 4)])


def test_partially_written_version_is_ignored_until_rewritten(table):
    table.upsert(0, make_dataframe(table, ("a", 1)))
    partial_file = Path(table.path, "changes/0000000001/part-0.parquet")
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"made-up remains of a write that was cut off")

    assert_rows(table.read(), [("a", 1)])
    table.upsert(table.next_version(), make_dataframe(table, ("a", 2)))
    assert_rows(table.read(), [("a", 2)])


def test_version_is_preserved_after_crash_during_rewrite(table, killed_after):
    table.upsert(0, make_dataframe(table, ("a", 1)))

    killed_after(1, lambda: table.upsert(0, make_dataframe(table, ("a", 1))))

    table.upsert(table.next_version(), make_dataframe(table, ("b", 2)))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_reads_start_from_the_latest_snapshot(table):
    for version in range(5):
        table.upsert(
            version, make_dataframe(table, ("latest", version), (f"v{version}", 0))
        )

    assert_rows(
        table.read(), [("latest", 4), *((f"v{version}", 0) for version in range(5))]
    )
    folders = {"/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert folders == {"snapshots/0000000003", "changes/0000000004"}
    assert_rows(table.read(before=3).filter("name = 'latest'"), [("latest", 2)])


def test_small_upserts_do_not_trigger_snapshot_of_large_table(table):
    table.upsert(0, make_dataframe(table, *((f"row {i}", i) for i in range(20_000))))
    for version in range(1, 4):
        table.upsert(version, make_dataframe(table, ("row 0", version)))

    assert not Path(table.path, "snapshots").exists()


def test_table_without_key_is_append_only(table):
    log = replace(table, key=())
    for version in range(4):
        log.upsert(version, make_dataframe(log, ("same", version)))

    assert_rows(log.read(), [("same", version) for version in range(4)])
    assert_rows(log.read_version(3), [("same", 3)])

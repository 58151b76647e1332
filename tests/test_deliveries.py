import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import deliveries as by_hand
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import list_data_files, read_csv
from tests.support.tables import (
    append_rows,
    make_landed_file,
    node,
    payload,
    read_table_rows,
)
from wealthloom import Warehouse
from wealthloom.jobs import allocations as job
from wealthloom.operators.deliveries import DeliveryFormat
from wealthloom.plans import deliveries as plans
from wealthloom.streaming.allocations import CurrentAllocations

NINTH = date(2023, 10, 9)
TENTH = date(2023, 10, 10)


def record(portfolio_id, total):
    return {"portfolio_id": portfolio_id, "payload": payload(node("Total", total))}


@pytest.fixture
def files(messy_folder):
    return read_table_rows(messy_folder, "allocation_files")


def test_scan_classifies_every_file(spark, messy_folder, files):
    expected = []
    for file, document in by_hand.documents(files):
        counts = (None, None, None)
        if document is by_hand.UNREADABLE:
            layout = "unreadable"
        elif isinstance(document, list):
            records = by_hand.deliveries([file])
            ids = {delivery.portfolio_id for delivery in records} - {None}
            tree_count = sum(
                by_hand.parse_root(delivery.payload) is not None for delivery in records
            )
            layout = "records"
            counts = (len(records), len(ids), tree_count)
        else:
            layout = (
                "other" if by_hand.parse_root(json.dumps(document)) is None else "bare"
            )
        expected.append(
            (
                file["file_path"],
                by_hand.parse_path_date(file["file_path"]),
                layout,
                *counts,
            )
        )

    assert {row[2] for row in expected} == {"unreadable", "records", "bare", "other"}
    assert_rows(plans.allocation_folder_scan(spark, messy_folder), expected)


def test_bare_reports_list_asset_classes(spark, messy_folder, files):
    roots = {
        file["file_path"]: by_hand.parse_root(json.dumps(document))
        for file, document in by_hand.documents(files)
        if document is not by_hand.UNREADABLE
    }
    assert_rows(
        plans.bare_allocation_reports(spark, messy_folder),
        [
            (path, position, root.get("name"), name, value)
            for path, root in roots.items()
            for position, name, value in by_hand.parse_asset_classes(root)
        ],
    )


def test_load_keeps_all_records_for_snapshot_date(spark, messy_folder, files):
    expected = []
    for _, _, path, position, portfolio_id, raw_payload in by_hand.deliveries(files):
        root = by_hand.parse_root(raw_payload)
        parsed_fields = (
            root is not None,
            by_hand.field(root, "name"),
            by_hand.parse_node_value(root),
        )
        if "20231009" in path:
            expected.append(
                (path, position, NINTH, portfolio_id, raw_payload, *parsed_fields)
            )
    assert_rows(plans.allocation_snapshot_load(spark, messy_folder), expected)


def test_merge_upserts_latest_valid_delivery(spark, messy_folder, files):
    expected = {
        (row["portfolio_id"], row["snapshot_dt"]): (row["payload"], None)
        for row in read_table_rows(messy_folder, "allocation_records")
    }
    latest_by_key = by_hand.get_latest_deliveries(
        files, lambda delivery: (delivery.portfolio_id, delivery.snapshot_dt)
    )
    expected.update(
        {
            key: (delivery.payload, delivery.file_path)
            for key, delivery in latest_by_key.items()
        }
    )
    assert_rows(
        plans.allocation_snapshot_merge(spark, messy_folder),
        [(*key, *value) for key, value in expected.items()],
    )


def test_reload_overwrites_only_target_date_partition(spark, warehouse_of, output):
    tables = warehouse_of(
        allocation_files=[
            make_landed_file("snapshots/a_20231009_0.json.gz", [record("P1", 1)]),
            make_landed_file("snapshots/a_20231009_1.json.gz", b"made-up damage"),
            make_landed_file("snapshots/a_20231010_0.json.gz", [record("P1", 2)]),
        ]
    )
    job.load_day(tables, output, NINTH)
    job.load_day(tables, output, TENTH)
    other_partition = Path(output, job.DAILY_RECORDS, f"snapshot_dt={TENTH}")
    other_partition_files = list_data_files(other_partition)
    late_file = make_landed_file("snapshots/a_20231009_2.json.gz", [record("P2", 3)])
    append_rows(tables.folder, "allocation_files", [late_file])

    job.load_day(tables, output, NINTH)

    loaded_df = spark.read.parquet(f"{output}/{job.DAILY_RECORDS}").select(
        "snapshot_dt", "total_value"
    )
    assert_rows(loaded_df, [(NINTH, 1.0), (TENTH, 2.0), (NINTH, 3.0)])
    assert list_data_files(other_partition) == other_partition_files
    _, quarantined_rows = read_csv(
        Path(output, job.UNREADABLE_FILES, f"snapshot_dt={NINTH}")
    )
    assert quarantined_rows == [["snapshots/a_20231009_1.json.gz", "unreadable file"]]


def test_merge_is_idempotent_and_ignores_stale_files(spark, warehouse_of, output):
    newer_records = [
        record("P1", 2),
        record(None, 3),
        {"portfolio_id": "P2", "payload": "{"},
    ]
    tables = warehouse_of(
        allocation_files=[
            make_landed_file(
                "snapshots/a_20231009_.gz", newer_records, datetime(2023, 10, 12)
            ),
            make_landed_file("snapshots/undated.gz", [record("P1", 4)]),
            make_landed_file("snapshots/empty_20231009_.gz", b""),
        ]
    )
    older_file = make_landed_file(
        "snapshots/b_20231009_.gz", [record("P1", 1)], datetime(2023, 10, 11)
    )

    merged_rows = collect_rows(job.merge(tables, output))

    assert merged_rows == [
        ("P1", NINTH, newer_records[0]["payload"], "snapshots/a_20231009_.gz")
    ]
    assert_rows(job.merge(tables, output), merged_rows)
    assert_rows(
        job.merge(warehouse_of(allocation_files=[older_file]), output), merged_rows
    )
    assert_rows(
        job.quarantine_table(spark, output).read(),
        [
            ("snapshots/a_20231009_.gz", 1, "no portfolio id"),
            ("snapshots/a_20231009_.gz", 2, "payload has no tree"),
            ("snapshots/undated.gz", 0, "no snapshot day in path"),
            ("snapshots/empty_20231009_.gz", None, "unreadable file"),
        ],
    )


def test_loads_and_streams_landing_directory_with_custom_field_names(
    spark, tmp_path, output
):
    report = payload(node("Total", 5, node("Cash", 5)))
    file = make_landed_file(
        "in box/a+b_20231009_0.json", [{"Client Id": "P1", "Report": report}]
    )
    Path(tmp_path, "drop zone/in box").mkdir(parents=True)
    Path(tmp_path, "drop zone", file["file_path"]).write_bytes(file["file_bytes"])
    tables = Warehouse(
        spark, str(tmp_path), {"allocation_files": f"{tmp_path}/drop zone"}
    )
    delivery_format = DeliveryFormat(
        "in box/", id_field="Client Id", payload_field="Report"
    )

    assert_rows(
        job.load_day(tables, output, NINTH, delivery_format),
        [(file["file_path"], 0, NINTH, "P1", report, True, "Total", 5.0)],
    )
    current_df = CurrentAllocations(tables, output, delivery_format).catch_up()
    assert_rows(current_df, [("P1", 0, NINTH, "Cash", 5.0)])


def test_load_day_does_not_read_files_for_other_dates(
    spark, tmp_path, output, configure
):
    snapshots_dir = tmp_path / "drop zone" / "snapshots"
    snapshots_dir.mkdir(parents=True)
    (snapshots_dir / "a_20231009_0.json.gz").write_bytes(
        make_landed_file("", [record("P1", 1)])["file_bytes"]
    )
    # This dummy file exceeds binaryFile.maxLength, so reading it would fail the load.
    (snapshots_dir / "a_20231010_0.json.gz").write_bytes(b"x" * 2_000)
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    tables = Warehouse(
        spark, str(tmp_path), {"allocation_files": str(snapshots_dir.parent)}
    )

    assert_rows(job.load_day(tables, output, NINTH).select("portfolio_id"), [("P1",)])

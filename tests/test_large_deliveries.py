"""Tests for landed files too large for a task to hold decompressed. All data is synthetic."""

import gzip
import json
import tracemalloc
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_rows
from tests.support.files import read_csv
from tests.support.tables import make_landed_file, node, payload
from wealthloom import Warehouse
from wealthloom.jobs import allocations as job
from wealthloom.operators import gzipped_json
from wealthloom.operators.deliveries import DeliveryFormat
from wealthloom.sources import landing

FIELDS = ("portfolio_id", "payload")
SNAPSHOT_DATE = date(2023, 10, 9)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(st.sampled_from(FIELDS), inner),
    max_leaves=12,
)


def decompress_and_validate(compressed, max_value_chars=2**30):
    return gzipped_json._validate_and_read(
        pa.py_buffer(compressed), FIELDS, max_value_chars
    )


def make_padded_records(count, padding):
    reports = (
        payload(node("Total", number)) + " " * padding for number in range(count)
    )
    return json.dumps(
        [{"portfolio_id": "P1", "payload": report} for report in reports]
    ).encode()


def quarantine(output):
    return sorted(
        read_csv(Path(output, job.UNREADABLE_FILES, f"snapshot_dt={SNAPSHOT_DATE}"))[1]
    )


@given(
    JSON_VALUES,
    st.integers(0, 200),
    st.sampled_from(["", "", " ", ",", "]", '"', "1", "\\"]),
)
@settings(max_examples=600, deadline=None)
def test_streaming_parse_with_small_buffer_matches_full_parse(
    value, offset, inserted_char
):
    text = json.dumps(value, ensure_ascii=offset % 2, indent=offset % 3 or None)
    text = text[:offset] + inserted_char + text[offset:]
    with patch.multiple(gzipped_json, _READ_CHARS=1, _BATCH_BYTES=300):
        layout, records = decompress_and_validate(gzip.compress(text.encode()))
        records = list(records)

    try:
        parsed = json.loads(text, parse_int=str)
    except ValueError:
        assert (layout, records) == ("unreadable", [(None, None, None)])
    else:
        if isinstance(parsed, list):
            rows = (
                [gzipped_json.get_field(item, name) for name in FIELDS]
                for item in parsed
            )
            expected = [
                (n, *map(gzipped_json.as_text, row)) for n, row in enumerate(rows)
            ]
            assert (layout, records) == ("records", expected or [(None, None, None)])
        else:
            assert (layout, records) == (
                "document",
                [(None, None, text.strip(" ").encode())],
            )


def test_peak_memory_does_not_scale_with_decompressed_size():
    chunk = gzip.compress(make_padded_records(100, 100_000)[1:-1] + b",", 1)
    compressed = gzip.compress(b"[") + chunk * 30 + gzip.compress(b"null]")

    tracemalloc.start()
    _, records = decompress_and_validate(compressed)
    decompressed_bytes = sum(len(report or b"") for _, _, report in records)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert decompressed_bytes > 300_000_000 > 10 * peak_bytes


@pytest.mark.parametrize(
    "closed, layout", [(50_000, "oversized"), (49_990, "unreadable")]
)
def test_excessive_nesting_is_classified_without_raising(closed, layout):
    assert (
        decompress_and_validate(gzip.compress(b"[" * 50_000 + b"]" * closed))[0]
        == layout
    )


def test_large_file_is_fully_loaded_or_quarantined(warehouse_of, output):
    large_json = make_padded_records(400, 100_000)
    contents = {
        "large": large_json,
        "cut off": large_json[:-1],
        "one huge report": make_padded_records(2, 300_000),
    }
    files = [
        make_landed_file(f"snapshots/{name}_20231009_", gzip.compress(contents[name]))
        for name in contents
    ]
    delivery_format = DeliveryFormat(max_report_chars=200_000)

    loaded_df = job.load_day(
        warehouse_of(allocation_files=files), output, SNAPSHOT_DATE, delivery_format
    )

    expected = [
        ("snapshots/large_20231009_", number, float(number)) for number in range(400)
    ]
    assert_rows(loaded_df["file_path", "position", "total_value"], expected)
    assert quarantine(output) == [
        ["snapshots/cut off_20231009_", "unreadable file"],
        ["snapshots/one huge report_20231009_", "oversized file or report"],
    ]


def test_file_over_compressed_size_limit_is_quarantined_without_being_read(
    spark, tmp_path, output, configure, monkeypatch
):
    Path(tmp_path, "snapshots").mkdir()
    Path(tmp_path, "snapshots/a_20231009_").write_bytes(
        gzip.compress(make_padded_records(1, 0))
    )
    Path(tmp_path, "snapshots/b_20231009_").write_bytes(b"x" * 2_000)
    configure({"spark.sql.sources.binaryFile.maxLength": "1000"})
    monkeypatch.setattr(landing, "MAX_PACKED_BYTES", 1_000)
    tables = Warehouse(spark, str(tmp_path), {"allocation_files": str(tmp_path)})

    assert_rows(
        job.load_day(tables, output, SNAPSHOT_DATE).select("portfolio_id"), [("P1",)]
    )
    assert quarantine(output) == [["snapshots/b_20231009_", "oversized file or report"]]

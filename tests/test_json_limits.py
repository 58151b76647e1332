"""Tests for valid JSON beyond Spark's parser limits. Unusual and malformed inputs are synthetic."""

import gzip

import pytest
from pyspark.errors import PythonException

from tests.support.compare import assert_rows, collect_rows
from tests.support.messy import generate_messy_tables
from tests.support.query_plans import physical_plan
from tests.support.tables import jan, make_landed_file, node, payload
from wealthloom.operators import allocations, deliveries, json_reading

CASH_PAYLOAD = payload(node("Total", 5, node("Cash", 5)))


def make_nested_payload(depth):
    leaf = '{"name": "Gold", "values": [{"rawValue": 2}]}'
    funds = '{"name": "Fund", "subLines": [' * (depth - 1) + leaf + "]}" * (depth - 1)
    return payload(node("Total", 7, node("Cash", 5), "FUNDS")).replace('"FUNDS"', funds)


def with_duplicate_key(text):
    return text.replace("{", '{"x": 1, "x": 2, ', 1)


@pytest.fixture
def records_of(warehouse_of):
    def build_records(payloads):
        rows = (
            {"portfolio_id": portfolio_id, "snapshot_dt": jan(1), "payload": text}
            for portfolio_id, text in payloads.items()
        )
        return warehouse_of(allocation_records=rows)["allocation_records"]

    return build_records


@pytest.mark.parametrize("repeated_keys_allowed", ["false", "true"])
def test_json_validity_is_independent_of_parser_limits_and_config(
    records_of, configure, repeated_keys_allowed
):
    configure({"spark.sql.variant.allowDuplicateKeys": repeated_keys_allowed})
    records_df = records_of(
        {
            "deep": make_nested_payload(600),
            "long": CASH_PAYLOAD.replace('"Total"', f'"{"x" * 21 * 2**20}"'),
            "repeated": with_duplicate_key(CASH_PAYLOAD),
            "forged": CASH_PAYLOAD + '],"x":[1',
            "constant": CASH_PAYLOAD.replace("5", "NaN"),
            "cut off": make_nested_payload(50_000)[:-9],
        }
    )

    assert_rows(
        allocations.look_through(records_df),
        [(jan(1), "Cash", 15.0, 3, 1), (jan(1), "Gold", 2.0, 1, 600)],
    )
    assert_rows(
        allocations.top_level(records_df).filter("value = 5").select("portfolio_id"),
        [("deep",), ("long",), ("repeated",)],
    )
    assert_rows(
        allocations.profile(records_df).dropna().select("payload_keys", "class_count"),
        [(["headers", "resultLine"], count) for count in (1, 2)]
        + [(["x", "headers", "resultLine"], 1)],
    )


@pytest.mark.parametrize("operator", [allocations.nodes, allocations.look_through])
def test_python_fallback_matches_spark_parser(records_of, written_plans, operator):
    texts = {
        row["payload"] or "" for row in generate_messy_tables()["allocation_records"]
    }
    payloads = {str(number): text for number, text in enumerate(texts)}
    fallback_payloads = {
        portfolio_id: with_duplicate_key(text)
        for portfolio_id, text in payloads.items()
    }

    native_df = operator(records_of(payloads))

    assert "".join([*written_plans, physical_plan(native_df)]).count("parseJson") == 1
    assert_rows(operator(records_of(fallback_payloads)), collect_rows(native_df))


def test_python_fallback_parses_only_payloads_rejected_by_spark(
    records_of, written_plans, monkeypatch
):
    rejected_payload = with_duplicate_key(CASH_PAYLOAD)
    monkeypatch.setattr(
        json_reading,
        "_load",
        {rejected_payload: json_reading._load(rejected_payload)}.__getitem__,
    )
    records_df = records_of(
        {"valid": CASH_PAYLOAD, "null": None, "repeated": rejected_payload}
    )

    assert_rows(
        allocations.top_level(records_df).select("portfolio_id"),
        [("valid",), ("repeated",)],
    )
    assert "parseJson" in written_plans[0] and "Python" not in written_plans[0]


def test_file_with_long_string_or_duplicate_key_is_readable(warehouse_of):
    records = [
        {"portfolio_id": "P1", "payload": text}
        for text in (CASH_PAYLOAD, CASH_PAYLOAD + " " * 21 * 2**20)
    ]
    duplicate_key_json = (
        b'[{"portfolio_id": "P0", "portfolio_id": "P1"}, {"portfolio_id": "P1"}]'
    )
    files = [
        make_landed_file("snapshots/long", records),
        make_landed_file("snapshots/twice", gzip.compress(duplicate_key_json)),
    ]

    parsed_df = deliveries.open_files(
        warehouse_of(allocation_files=files)["allocation_files"]
    )

    assert_rows(
        deliveries.folder_summary(parsed_df).drop("snapshot_dt"),
        [
            ("snapshots/long", "records", 2, 1, 2),
            ("snapshots/twice", "records", 2, 1, 0),
        ],
    )


def test_raises_when_nesting_exceeds_both_parser_limits(records_of):
    with pytest.raises(PythonException, match="nests too deeply"):
        allocations.top_level(
            records_of({"bottomless": make_nested_payload(500_000)})
        ).collect()

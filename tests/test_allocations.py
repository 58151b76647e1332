import pytest

from tests.support.compare import assert_rows
from tests.support.messy import MALFORMED_PAYLOADS
from tests.support.query_plans import physical_plan
from tests.support.tables import jan, node, payload
from wealthloom.operators import allocations
from wealthloom.operators.allocations import SNAPSHOT_KEY

TREE = node(
    "Total",
    100,
    node("Equity", 70, node("Developed", 70, node("Fund A", 69))),
    node("Cash", "30"),
)


@pytest.fixture
def records_of(warehouse_of):
    """Return a factory for one portfolio's allocation records, with payloads on consecutive days."""

    def build_records(*payloads):
        rows = [
            {"portfolio_id": "P1", "snapshot_dt": jan(day), "payload": raw_payload}
            for day, raw_payload in enumerate(payloads, start=1)
        ]
        return warehouse_of(allocation_records=rows * 2)["allocation_records"]

    return build_records


def test_nodes_are_identified_by_path(records_of):
    assert_rows(
        allocations.nodes(records_of(payload(TREE))).drop(*SNAPSHOT_KEY, "value_index"),
        [
            ("", 0, "Total", 100.0),
            ("0", 1, "Equity", 70.0),
            ("0/0", 2, "Developed", 70.0),
            ("0/0/0", 3, "Fund A", 69.0),
            ("1", 1, "Cash", 30.0),
        ],
    )


def test_sum_check_flags_parent_that_differs_from_sum_of_children(records_of):
    mismatches_df = allocations.sum_check(records_of(payload(TREE)))
    assert_rows(mismatches_df.drop(*SNAPSHOT_KEY), [("0/0", "Developed", 70.0, 69.0)])


def test_class_values_selects_by_name_or_position_and_keeps_malformed_rows(records_of):
    class_values_df = allocations.class_values(
        records_of(payload(TREE), None),
        cash=allocations.class_by_name("Cash")["value"],
        first=allocations.class_at(0)["name"],
        fourth=allocations.class_at(3)["name"],
    )
    assert_rows(
        class_values_df.drop(*SNAPSHOT_KEY),
        [(30.0, "Equity", None), (None, None, None)],
    )


def test_malformed_payloads_produce_no_nodes(records_of):
    assert_rows(allocations.nodes(records_of(*MALFORMED_PAYLOADS)), [])


def test_type_mismatch_does_not_affect_other_fields_or_nodes(records_of):
    malformed_node = {"name": "Odd", "values": {"rawValue": 1}, "subLines": "none"}
    classes_df = allocations.top_level(
        records_of(payload(node("Total", 1, malformed_node, 7, node("Cash", 2))))
    )
    assert_rows(
        classes_df.drop(*SNAPSHOT_KEY),
        [(0, "Odd", None), (1, None, None), (2, "Cash", 2.0)],
    )


def test_look_through_traverses_deeply_nested_unnamed_funds(records_of):
    tree = node("Deep Fund", 5)
    for _ in range(200):
        tree = {"subLines": [tree]}
    compact_json = payload(tree).replace(": ", ":")
    assert_rows(
        allocations.look_through(records_of(compact_json)),
        [(jan(1), "Deep Fund", 5.0, 1, 200)],
    )


def test_instrument_changes_skips_malformed_snapshots_but_keeps_empty_ones(records_of):
    changes_df = allocations.instrument_changes(
        records_of(payload(TREE), "{", payload({}))
    )
    assert_rows(changes_df, [("P1", jan(3), "Fund A", jan(1), "closed", 69.0, None)])


@pytest.mark.parametrize(
    "operator",
    [
        allocations.top_level,
        allocations.nodes,
        allocations.sum_check,
        allocations.profile,
        allocations.instrument_changes,
        allocations.look_through,
    ],
)
def test_each_payload_is_parsed_once(records_of, written_plans, operator):
    last_plan = physical_plan(operator(records_of(payload(TREE))))
    assert "".join([*written_plans, last_plan]).count("parseJson") == 1

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.compare import assert_rows, collect_rows
from tests.support.query_plans import physical_plan
from wealthloom.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRoute

RECORD_DTYPE = np.dtype([("to", "<i8"), ("sender", "<i4"), ("content", "u1", (2,))])


def make_parcels(spark, route, receivers):
    """Build a DataFrame of shuffle blocks with one record per (sender, receiver) pair."""
    rows = []
    for sender in range(route.ends):
        records = np.array(
            [(receiver, sender, (sender, receiver)) for receiver in receivers],
            RECORD_DTYPE,
        )
        rows += [
            (int(zone), *rest) for zone, *rest in zip(*route.send(sender, records))
        ]
    return spark.createDataFrame(rows, SHUFFLE_BLOCK_SCHEMA)


@given(st.integers(0, 10**12), st.integers(2, 5_000))
def test_shuffle_stages_respect_fan_out_limit(num_endpoints, fan_out):
    sizes = [num_endpoints, *ShuffleRoute(num_endpoints, fan_out).zone_sizes]

    assert sizes[-1] == 1
    assert all(size <= fan_out * next_size for size, next_size in zip(sizes, sizes[1:]))


def test_records_for_a_billion_receivers_are_batched_into_few_blocks():
    records = np.zeros(100_000, RECORD_DTYPE)
    records["to"] = np.random.default_rng(0).integers(10**9, size=len(records))

    _, _, blocks = ShuffleRoute(10**9, 4_096).send(7, records)

    assert len(blocks) == 1_000


@pytest.mark.parametrize("fan_out, shuffles", [(20, 1), (5, 2), (3, 3)])
def test_each_record_is_delivered_exactly_once(spark, fan_out, shuffles):
    def to_columns(receiver, records):
        return [
            [receiver] * len(records),
            records["sender"],
            records["content"].tolist(),
        ]

    route = ShuffleRoute(20, fan_out)
    blocks = make_parcels(spark, route, range(20))

    received = route.deliver(
        blocks, RECORD_DTYPE, to_columns, "to long, sender int, content array<int>"
    )

    assert physical_plan(received).count("Exchange") == shuffles
    assert_rows(
        received,
        [
            (receiver, sender, [sender, receiver])
            for receiver in range(20)
            for sender in range(20)
        ],
    )


def test_intermediate_stages_combine_records_for_a_hot_key(spark):
    def keep_first_sender(records):
        return records[records["sender"] == records["sender"].min()]

    def summarize(_, records):
        return [[len(records)], [records["sender"].min()]]

    route = ShuffleRoute(216, 6)

    received = route.deliver(
        make_parcels(spark, route, [3]),
        RECORD_DTYPE,
        summarize,
        "records int, first int",
        keep_first_sender,
    )

    assert collect_rows(received) == [(6, 0)]

"""Shuffle large numbers of tiny records as a few compressed blocks.

The overhead of a Spark row would exceed the size of such a record, so each mapper writes one block
per reducer. With millions of reducers, those blocks would shrink to single records again. Records
are therefore routed as in a radix sort: each shuffle resolves one digit of the reducer id, and
intermediate tasks repack the blocks between shuffles. Reducers whose ids share a prefix form a
``zone``, which has as many intermediate tasks, each identified by a ``lane``, as reducers. An
intermediate task thus holds about as much data as one reducer.

Records are NumPy structured arrays with the reducer id in the field ``to``. Scalar fields must
come before array fields.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wealthloom.llm.arrays import lengths_to_offsets, iter_runs, splitmix64

SHUFFLE_BLOCK_SCHEMA = "zone long, lane long, parcel binary"

Combiner = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-stage shuffle between at most ``ends`` mappers and as many reducers.

    No task writes more than ``fan_out`` blocks, or reads many more than that.
    """

    ends: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @cached_property
    def zone_sizes(self) -> list[int]:
        """The number of reducers per zone at each shuffle stage, down to one in the last."""
        num_stages = 1
        while self.fan_out**num_stages < self.ends:
            num_stages += 1
        radix = min(self.fan_out, math.ceil(self.ends ** (1 / num_stages)))
        return [radix**digit for digit in reversed(range(num_stages))]

    def send(self, mapper_id: int, records: np.ndarray) -> list:
        """Serialize one mapper's records into the columns of ``SHUFFLE_BLOCK_SCHEMA``."""
        return _serialize_blocks(
            records, self.zone_sizes[0], int(splitmix64(np.array([mapper_id]))[0])
        )

    def deliver(
        self,
        blocks: DataFrame,
        dtype: np.dtype,
        reduce_fn: Callable[[int, np.ndarray], list],
        output_schema: str,
        combiner: Combiner | None = None,
    ) -> DataFrame:
        """Shuffle ``blocks``; ``reduce_fn`` maps each reducer's id and records to output columns.

        Intermediate tasks forward only the output of ``combiner``, which limits hot-key skew.
        """
        schema = arrow_schema(output_schema)

        def reduce_group(group: pa.Table) -> pa.Table:
            columns = reduce_fn(
                group["zone"][0].as_py(), _deserialize_blocks(group["parcel"], dtype)
            )
            return pa.table(columns, schema=schema)

        for zone_size in self.zone_sizes[1:]:
            blocks = _reshuffle_blocks(blocks, dtype, combiner, zone_size)
        return blocks.groupBy("zone").applyInArrow(reduce_group, output_schema)


def compress(data: bytes) -> bytes:
    """Compress to length-prefixed zstd, which shrinks text much more than the shuffle codec."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(packed: bytes) -> np.ndarray:
    """Decompress the output of ``compress`` into a byte array."""
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(
        pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to the Arrow schema for a task's output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _reshuffle_blocks(
    blocks: DataFrame, dtype: np.dtype, combiner: Combiner | None, zone_size: int
) -> DataFrame:
    """Repartition each lane's blocks into the smaller zones of the next stage."""
    schema = arrow_schema(SHUFFLE_BLOCK_SCHEMA)

    def repack(group: pa.Table) -> pa.Table:
        records = _deserialize_blocks(group["parcel"], dtype)
        records = combiner(records) if combiner else records
        return pa.table(
            _serialize_blocks(records, zone_size, group["lane"][0].as_py()),
            schema=schema,
        )

    return blocks.groupBy("zone", "lane").applyInArrow(repack, SHUFFLE_BLOCK_SCHEMA)


def _serialize_blocks(records: np.ndarray, zone_size: int, lane: int) -> list:
    """Serialize one block per zone. Scalar fields are byte-transposed for better compression."""
    zones = records["to"] // zone_size
    order = np.argsort(zones, kind="stable")
    zones, scalar_size = zones[order], _scalar_bytes(records.dtype)
    rows = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    zone_ranges = list(iter_runs(zones))
    return [
        [zones[start] for start, _ in zone_ranges],
        [lane % zone_size] * len(zone_ranges),
        [
            compress(
                rows[start:end, :scalar_size].T.tobytes()
                + rows[start:end, scalar_size:].tobytes()
            )
            for start, end in zone_ranges
        ],
    ]


def _deserialize_blocks(blocks: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    buffers = list(map(expand, blocks.to_pylist()))
    scalar_size = _scalar_bytes(dtype)
    offsets = lengths_to_offsets(
        [len(buffer) // dtype.itemsize for buffer in buffers]
    ).tolist()
    rows = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for buffer, start, end in zip(buffers, offsets, offsets[1:]):
        count = end - start
        rows[start:end, :scalar_size] = (
            buffer[: count * scalar_size].reshape(scalar_size, count).T
        )
        rows[start:end, scalar_size:] = buffer[count * scalar_size :].reshape(count, -1)
    return rows.view(dtype).ravel()


def _scalar_bytes(dtype: np.dtype) -> int:
    return sum(dtype[name].itemsize for name in dtype.names if not dtype[name].shape)

"""Partition rows into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Sample-based range partitioning balances row counts, and only approximately. Here, each pass sums
the exact bytes between candidate keys over a narrow projection of all rows, and adds finer probes
wherever a splitter is still too far from its target. The full rows are then shuffled once.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from wealthloom.scratch import materialize

ROW_OVERHEAD_BYTES = 16

_PROBES_PER_SPLITTER = 32
_MEMBER_BITS = 24
_MIN_KEY = -(2**63)


class Splitter(NamedTuple):
    """A partition boundary: the partition's first key and the number of rows before it."""

    key: int
    rows_below: int


def stored_size(text_col: str = "text") -> Column:
    """Return a document's size in UTF-8 bytes (0 for a null text) plus a fixed per-row overhead."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def text_hash_key(seed: int = 0) -> Column:
    """Return a pseudorandom sort key that keeps duplicate texts together, except at a splitter."""
    text_hash = shiftleft(xxhash64(lit(seed), "text"), _MEMBER_BITS)
    return text_hash + pmod(xxhash64("doc_id"), lit(2**_MEMBER_BITS))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.001,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard``, ordered by the integer ``key``, and ``slot``, a 0-based row index within it.

    Each boundary is within ``tolerance`` (a fraction of a shard's ``size``) of its target, or as
    close as whole rows allow, so a row larger than a shard can leave another shard empty. Rows
    with equal keys share a shard and get consecutive slots, ordered by the ``then_by`` columns.
    A null key sorts first and a null size counts as 0. Existing ``shard`` or ``slot`` columns are
    replaced, and empty input gives empty output.

    Shards are subdivided for sorting to match the number of shuffle partitions, so that a few
    large shards still use the whole cluster.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    keyed = df.select(
        struct("*").alias("row"),
        coalesce(key.cast("long"), lit(_MIN_KEY)).alias("key"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
    )
    partitions_per_shard = -(
        -int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    splitters = find_splitters(
        materialize(keyed.drop("row")), num_partitions, tolerance * partitions_per_shard
    )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    window = Window.partitionBy("piece").orderBy(
        "key", *(f"row.{name}" for name in then_by)
    )
    row_idx = row_number().over(window) - 1
    sharded_row = (
        col("row")
        .withField("shard", floor(col("piece") / partitions_per_shard).cast("int"))
        .withField("slot", get(_array_literal(slot_offsets), "piece") + row_idx)
    )
    return (
        keyed.withColumn("piece", _rank([splitter.key for splitter in splitters]))
        .repartitionById(num_partitions, "piece")
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Run ``assign_shards`` in a seeded random order, with an independent sort key for every row.

    Duplicate rows, such as a document repeated over epochs, are numbered first to spread them out.
    All input columns are preserved: one named ``shard`` or ``slot`` is prefixed with ``input_``
    until its name is unique.
    """
    structs = documents.select(struct("*").alias("document"))
    document_counts = materialize(structs.groupBy("document").count())
    copies = document_counts.select(
        "document", explode(sequence(lit(1), "count")).alias("copy")
    )
    sort_key = xxhash64(lit(seed), "document.doc_id", "document.text", "copy")
    size = stored_size("document.text")
    tiebreakers = ["document.doc_id", "document.text", "copy"]
    sharded = assign_shards(copies, num_shards, sort_key, size, then_by=tiebreakers)

    used_names = {"shard", "slot", *map(str.lower, documents.columns)}

    def restore_column(name: str) -> Column:
        column = col("document")[name]
        if name.lower() in ("shard", "slot"):
            while name.lower() in used_names:
                name = f"input_{name}"
        return column.alias(name)

    return sharded.select(*map(restore_column, documents.columns), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    df: DataFrame, num_partitions: int, tolerance: float
) -> list[Splitter]:
    """Find splitters that range-partition rows by ``key`` into partitions of equal total ``size``.

    ``tolerance`` is a fraction of one partition. Trailing empty partitions get no splitter. Each
    pass collects a few dozen counts per partition and narrows unresolved ranges at least 32-fold.
    """
    probes: set[int] = set()
    while bins := _histogram(df, sorted(probes)):
        size_offsets = [0, *accumulate(bin_stats.size for bin_stats in bins)]
        partition_size = size_offsets[-1] / num_partitions
        nearest_edges, probes_per_bin, probes = [], Counter(), set()
        for partition in range(1, num_partitions):
            target = partition * partition_size
            bin_idx = min(bisect_right(size_offsets, target), len(bins)) - 1
            edge = (
                bin_idx
                if target - size_offsets[bin_idx] <= size_offsets[bin_idx + 1] - target
                else bin_idx + 1
            )
            nearest_edges.append(edge)
            probes.update(bin_stats.low for bin_stats in bins[bin_idx : bin_idx + 2])
            if (
                abs(size_offsets[edge] - target) > tolerance * partition_size
                and bins[bin_idx].low < bins[bin_idx].high
            ):
                probes_per_bin[bin_idx] += _PROBES_PER_SPLITTER
        if not probes_per_bin:
            row_offsets = [0, *accumulate(bin_stats.rows for bin_stats in bins)]
            return [
                Splitter(bins[edge].low, row_offsets[edge])
                for edge in nearest_edges
                if edge < len(bins)
            ]
        for bin_idx, num_probes in probes_per_bin.items():
            low, high = bins[bin_idx].low, bins[bin_idx].high
            probes.update(
                low + (high - low + 1) * step // num_probes
                for step in range(num_probes)
            )
    return []


def _histogram(df: DataFrame, probes: Sequence[int]) -> list[Row]:
    """Return the non-empty bins between probes in key order, with exact sizes and row counts."""
    bins = df.groupBy(_rank(probes)).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("size"),
        count("*").alias("rows"),
    )
    return sorted(bins.collect(), key=lambda row: row.low)


def _rank(bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``key``, using binary search."""

    def advance(acc: Column, step: Column) -> Column:
        can_advance = get(_array_literal(bounds), acc + step - 1) <= col("key")
        return when(can_advance, acc + step).otherwise(acc)

    steps = [2**bit for bit in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance).alias("rank")


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array that the planner sees as one literal instead of one expression per value."""
    return from_json(lit(json.dumps(values)), "array<long>")

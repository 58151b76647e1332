"""Route queries to vector index blocks while limiting the index rows and queries per task."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wealthloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    iter_runs,
    splitmix64,
    iter_sorted_groups,
)
from wealthloom.llm.vectors import split_batches

QUERIES_AT_ONCE = 256

# Takes a block's index rows and returns a function that searches them for a batch of queries.
BlockSearcherFactory = Callable[
    [pa.RecordBatch], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
]


def tiles(rows: DataFrame, visitors: DataFrame, visitors_per_task: int) -> DataFrame:
    """Co-partition index ``rows`` and queries (``visitors``) by ``block`` and salt (``lane``).

    Each query is hashed to one salt, and a queried block's rows are replicated for every salt.
    """
    num_salts = ceil(count("*") / visitors_per_task).alias("lanes")
    salt_counts_df = visitors.groupBy("block").agg(num_salts)
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    index_df = rows.join(salt_counts_df, "block").withColumns(
        {"lane": all_salts, "is_visitor": lit(0)}
    )
    query_salt = pmod(xxhash64("vec_id"), "lanes")
    queries_df = visitors.join(salt_counts_df, "block").withColumns(
        {"lane": query_salt, "is_visitor": lit(1)}
    )
    combined_df = index_df.unionByName(queries_df, allowMissingColumns=True).drop(
        "lanes"
    )
    return combined_df.repartition("block", "lane")


def visit(
    rows: DataFrame,
    visitors: DataFrame,
    queries_per_task: int,
    make_searcher: BlockSearcherFactory,
    schema: str,
    *sort_cols: str
) -> DataFrame:
    """Run the queries in ``visitors`` against their index blocks.

    Each block's rows are held in memory while its queries are streamed in ``sort_cols`` order.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searchers = {}
        for (block, _, is_query), group_batches in iter_sorted_groups(
            batches, "block", "lane", "is_visitor"
        ):
            if not is_query:
                searchers = {
                    block: make_searcher(pa.concat_batches(list(group_batches)))
                }
            elif block in searchers:
                for queries in split_batches(group_batches, QUERIES_AT_ONCE):
                    yield from searchers[block](queries)

    partitioned_df = tiles(rows, visitors, queries_per_task)
    sorted_df = partitioned_df.sortWithinPartitions(
        "block", "lane", "is_visitor", *sort_cols
    )
    return sorted_df.mapInArrow(search_partition, schema)


def group_queries_by_list(wanted: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(list_id, query_indices)`` pairs, given the inverted lists that each query probes."""
    list_ids = wanted.flatten().to_numpy()
    order = np.argsort(list_ids)
    query_indices = segment_ids(wanted.value_lengths().to_numpy())[order]
    return (
        (list_ids[order[start]], query_indices[start:end])
        for start, end in iter_runs(list_ids[order])
    )


@dataclass(frozen=True)
class Blocks:
    """Inverted lists of exact ``sizes``, concatenated and split into blocks of ``rows`` rows.

    A large list spans multiple blocks, while small lists share a block.
    """

    sizes: np.ndarray
    rows: int

    @classmethod
    def of(cls, sizes: np.ndarray, max_rows: int) -> "Blocks":
        """Build a layout with the fewest blocks needed. At least one list must be non-empty."""
        return cls(sizes, math.ceil(sizes.sum() / math.ceil(sizes.sum() / max_rows)))

    def holding(self, list_id_col: str) -> Column:
        """Assign each row to a ``block`` of its inverted list by hashing its unique ``vec_id``."""

        @arrow_udf("long")
        def assign_block(vec_ids: pa.Array, list_ids: pa.Array) -> pa.Array:
            list_indices = list_ids.to_numpy()
            positions = (
                splitmix64(vec_ids.to_numpy()).view(np.int64) % self.sizes[list_indices]
            )
            return pa.array(
                (lengths_to_offsets(self.sizes)[list_indices] + positions) // self.rows
            )

        return assign_block("vec_id", list_id_col).alias("block")

    def visits(
        self, wanted: Sequence[Sequence[int]]
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Map the inverted lists that each query probes to the blocks that store them.

        Return parallel arrays of query index, block ID and the lists to probe in that block.
        """
        offsets = lengths_to_offsets(self.sizes)
        list_ids = np.array(
            [list_id for probes in wanted for list_id in sorted(probes)], np.int32
        )
        first_block = offsets[list_ids] // self.rows
        last_block = (offsets[list_ids + 1] - 1) // self.rows
        block_counts = np.where(
            self.sizes[list_ids] > 0, last_block - first_block + 1, 0
        )
        query_indices = np.repeat(
            segment_ids([len(probes) for probes in wanted]), block_counts
        )
        block_ids = concat_ranges(first_block, block_counts)
        is_start = run_start_mask(query_indices, block_ids)
        block_lists = to_list_array(
            np.cumsum(is_start) - 1,
            is_start.sum(),
            pa.array(np.repeat(list_ids, block_counts)),
        )
        return query_indices[is_start], pa.array(block_ids[is_start]), block_lists

"""Connected components of a graph with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wealthloom.operators.linkage import connected_components


def smallest_reachable(
    edges_df: DataFrame, at_most: int, edges_per_task: int = 2**20
) -> DataFrame:
    """Map node IDs (``high``) to the minimum ID in their connected component (``low``).

    ``at_most`` is an upper bound on the edge count, used to limit partition size. Each partition
    first contracts its edges into stars locally. This leaves less work for the distributed
    star-contraction rounds, which cost several shuffles each.
    """
    partitioned_df = edges_df.repartition(at_most // edges_per_task + 1)
    return connected_components(
        partitioned_df.mapInArrow(_contract, "high long, low long")
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find, hooking roots to their smallest neighbour and compressing paths until stable."""
    pairs = [
        np.empty((0, 2), np.int64),
        *(np.column_stack(batch.columns) for batch in batches),
    ]
    node_ids, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    root = np.arange(len(node_ids))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = node_ids != node_ids[root]
    yield pa.record_batch(
        {"high": node_ids[is_non_root], "low": node_ids[root[is_non_root]]}
    )

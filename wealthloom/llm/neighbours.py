"""Approximate nearest neighbour search by maximum inner product, using a k-means tree.

The top-level tree is fitted on a bounded sample, and every vector is assigned to a leaf. Tasks
then fit a subtree for each oversized leaf, tier by tier, so the index scales with the table and
only the top-level tree is held on the driver. A query runs a best-bin-first search in each subtree
it reaches and keeps the best leaves overall as its beam for the next tier.

The number of leaves to probe is calibrated. A sample of queries is answered by brute force, and
the probe count is increased until the search across all tiers reaches the target recall.

Input rows have an integer ``vec_id`` and an ``embedding``; other columns are ignored. A row is
dropped if its id is null, or if its vector is null, zero, or has a null or non-finite component.
Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    exists,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wealthloom.llm import blocks
from wealthloom.llm.arrays import (
    first_per_group,
    to_list_array,
    segment_ids,
    records,
    run_start_mask,
    iter_runs,
    splitmix64,
)
from wealthloom.llm.blocks import QUERIES_AT_ONCE, group_queries_by_list
from wealthloom.llm.kmeans_tree import KMeansTree
from wealthloom.llm.vectors import (
    Extent,
    has_finite_embedding,
    split_batches,
    matrix,
    sample,
    limit_duplicates,
)
from wealthloom.scratch import materialize

_INITIAL_PROBES = 256
_PROBE_GROWTH_FACTOR = 4
_ROOT_NODE = 0

_ASSIGNMENT_SCHEMA = "vec_id long, vector array<double>, node long"
_SUBTREE_SCHEMA = (
    "node long, centres array<double>, reach array<double>, bounds array<long>"
)
_BEAM_SCHEMA = "vec_id long, bins array<struct<key: double, node: long, turn: long>>"
_PROBE_SCHEMA = f"{_BEAM_SCHEMA}, vector array<double>, block long"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, node long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index size limits. The top tree and each subtree are fitted on about ``sample_size`` rows.

    A task holds about ``block_rows`` vectors or centroids for about ``block_queries`` queries.
    """

    sample_size: int = 32_768
    branching: int = 16
    leaf_size: int = 64
    block_rows: int = 8_192
    block_queries: int = 65_536
    calibration_queries: int = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the exact inner product in double precision, and ties go to the
    smaller id. A query never matches its own id. Leaves are probed until they hold enough vectors,
    so a query gets fewer than ``k`` results only if no more exist. The result is empty if there
    are no valid vectors.
    """
    index = TreeIndex.build(vectors, k, settings)
    if index is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    queries = materialize(select_valid_vectors(queries))
    visits = index.calibrate(
        sample(queries, settings.calibration_queries, queries.count()), recall
    )
    return index.search(queries, visits).select("query_id", "rank", "vec_id", "score")


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the valid rows, deduplicated by id."""
    vector = col("embedding").cast("array<double>")
    is_valid = (
        isnotnull("vec_id") & has_finite_embedding() & exists(vector, lambda x: x != 0)
    )
    by_id = rows.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("vector"))


@dataclass(frozen=True)
class TreeIndex:
    """A top-``k`` index over materialized ``rows`` of ``vec_id``, ``vector`` and leaf ``node``."""

    rows: DataFrame
    extent: Extent
    top: KMeansTree
    tiers: list["_Tier"]
    k: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, settings: IndexSettings
    ) -> "TreeIndex | None":
        """Build an index over the valid vectors, or return None if there are none."""
        rows = materialize(
            limit_duplicates(select_valid_vectors(vectors), ["vector"], k + 1)
        )
        count, width, _ = extent = Extent.of(rows)
        if not count:
            return None
        sampled = matrix(
            sample(rows, settings.sample_size, count).toArrow()["vector"], width
        )
        top = KMeansTree.fit(sampled, settings.branching, settings.leaf_size, count)

        root_rows = rows.withColumn("node", lit(_ROOT_NODE))
        assigned = materialize(
            _map_with_top_tree(root_rows, top, _assign_to_leaves, _ASSIGNMENT_SCHEMA)
        )
        finalized = []
        tiers = []
        while tier := _Tier.below(assigned, width, settings):
            finalized.append(assigned.join(tier.subtrees, "node", "left_anti"))
            to_reassign = assigned.join(tier.subtrees, "node", "left_semi")
            assigned = materialize(
                tier.visit(
                    _with_block(to_reassign, tier.blocks),
                    _assign_to_leaves,
                    _ASSIGNMENT_SCHEMA,
                )
            )
            tiers.append(tier)
        return cls(
            reduce(DataFrame.unionByName, finalized, assigned),
            extent,
            top,
            tiers,
            k,
            settings,
        )

    def calibrate(self, queries: DataFrame, recall: float) -> int:
        """Return the minimum probe count at which a sample of valid queries reaches ``recall``."""
        queries = materialize(queries)
        brute_force = partial(
            _brute_force_search, self.k, self.extent.width, queries.toArrow()
        )
        ground_truth = self._best(self.rows.mapInArrow(brute_force, _CANDIDATE_SCHEMA))
        target_leaves = materialize(
            ground_truth.select(col("query_id").alias("vec_id"), "node")
        )
        visits = _INITIAL_PROBES
        while True:
            beams = self.leaves_for(queries, visits).join(target_leaves, "vec_id")
            min_probes = get(F.filter("bins", lambda x: x.node == col("node")), 0).turn
            probe_counts = sorted(
                n or math.inf for (n,) in beams.select(min_probes).collect()
            )
            needed = (
                probe_counts[math.ceil(recall * len(probe_counts)) - 1]
                if probe_counts
                else 1
            )
            if needed <= visits:
                return needed
            visits *= _PROBE_GROWTH_FACTOR

    def leaves_for(self, queries: DataFrame, visits: int) -> DataFrame:
        """Return each query's ``bins``: the leaves to probe, each with its minimum probe count."""
        expand = partial(_expand_beams, visits)
        root = struct(
            lit(0.0).alias("key"), lit(_ROOT_NODE).alias("node"), lit(0).alias("turn")
        )
        beams = _map_with_top_tree(
            queries.withColumn("bins", array(root)), self.top, expand, _BEAM_SCHEMA
        )
        best = F.slice(sort_array(flatten(collect_list("bins"))), 1, visits)
        bins = transform(
            best, lambda x, i: x.withField("turn", greatest(x.turn, i + 1))
        )
        for tier in self.tiers:
            expanded = tier.visit(
                _route_queries_to_blocks(beams, queries, tier.blocks),
                expand,
                _BEAM_SCHEMA,
            )
            beams = expanded.groupBy("vec_id").agg(bins.alias("bins"))
        return beams

    def search(self, queries: DataFrame, visits: int) -> DataFrame:
        """Return the top ``k`` per valid, materialized query, probing ``visits`` leaves or more."""
        num_blocks = math.ceil(self.extent.rows / self.settings.block_rows)
        probes = _route_queries_to_blocks(
            self.leaves_for(queries, visits), queries, num_blocks
        )
        load_block = partial(_LeafBlock, self.k, self.extent.width)
        rows = _with_block(self.rows, num_blocks)
        queries_per_task = self.settings.block_queries
        results = materialize(
            self._best(
                blocks.visit(
                    rows, probes, queries_per_task, load_block, _CANDIDATE_SCHEMA
                )
            )
        )

        complete_ids = results.filter(col("rank") == self.k).select("query_id")
        incomplete = queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        if visits >= self.extent.rows or incomplete.isEmpty():
            return results
        retried = self.search(
            materialize(incomplete), max(visits * _PROBE_GROWTH_FACTOR, self.k + 1)
        )
        return results.join(complete_ids, "query_id", "left_semi").unionByName(retried)

    def _best(self, candidates: DataFrame) -> DataFrame:
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window)
        return candidates.withColumn("rank", rank).filter(col("rank") <= self.k)


# Subtrees keyed by parent node, and a function that applies them to a batch of rows.
_Trees = dict[int, KMeansTree]
_Step = Callable[[_Trees, pa.RecordBatch], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class _Tier:
    """The materialized ``subtrees`` at one depth, keyed by ``node``, in ``blocks`` blocks."""

    subtrees: DataFrame
    blocks: int
    settings: IndexSettings

    @classmethod
    def below(
        cls, assigned: DataFrame, width: int, settings: IndexSettings
    ) -> "_Tier | None":
        """Fit a subtree for each oversized leaf, or return None if none can be split."""
        counts = assigned.groupBy("node").count()
        oversized = materialize(counts.filter(col("count") > 2 * settings.leaf_size))
        if oversized.isEmpty():
            return None

        def fit_subtree(rows: pa.Table) -> pa.Table:
            sampled = matrix(rows.sort_by("vec_id")["vector"], width)
            count = rows["count"][0].as_py()
            tree = KMeansTree.fit(
                sampled, settings.branching, settings.leaf_size, count
            )
            fields = [tree.centres.ravel()], [tree.reach], [tree.bounds]
            return pa.table(
                [rows["node"][:1], *fields], ["node", "centres", "reach", "bounds"]
            )

        is_sampled = pmod(xxhash64("node", "vec_id"), "count") < settings.sample_size
        samples = assigned.join(oversized, "node").filter(is_sampled)
        fitted = samples.groupBy("node").applyInArrow(fit_subtree, _SUBTREE_SCHEMA)
        subtrees = materialize(fitted.filter(size("reach") > 1))
        num_centroids = subtrees.agg(F.sum(size("reach"))).first()[0]
        return (
            cls(subtrees, -(-num_centroids // settings.block_rows), settings)
            if num_centroids
            else None
        )

    def visit(self, df: DataFrame, step: _Step, schema: str) -> DataFrame:
        """Apply ``step`` to the rows of ``df``, using the subtrees in each row's block."""

        def load_block(
            rows: pa.RecordBatch,
        ) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
            trees = {}
            for node, *fields in zip(
                *rows.select(["node", "centres", "reach", "bounds"])
            ):
                centroids, reach, bounds = (field.values.to_numpy() for field in fields)
                centroids = centroids.reshape(len(reach), -1)
                trees[node.as_py()] = KMeansTree(centroids, reach, bounds.tolist())
            return partial(step, trees)

        subtrees = _with_block(self.subtrees, self.blocks)
        return blocks.visit(
            subtrees, df, self.settings.block_queries, load_block, schema, "node"
        )


class _LeafBlock:
    """Scores queries against one block's vectors, which are sorted by leaf."""

    def __init__(self, k: int, width: int, rows: pa.RecordBatch):
        rows = rows.sort_by("node")
        self.k = k
        self.vectors = matrix(rows["vector"], width)
        self.ids = rows["vec_id"].to_numpy()
        self.nodes = rows["node"].to_numpy()

    def __call__(self, probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queries = matrix(probes["vector"], self.vectors.shape[1])
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        query_idx, (_, nodes, _) = _flatten_bins(probes)
        for node, query_rows in group_queries_by_list(
            to_list_array(query_idx, len(queries), pa.array(nodes))
        ):
            rows = slice(
                *(np.searchsorted(self.nodes, node, side) for side in ("left", "right"))
            )
            scores[query_rows, rows] = queries[query_rows] @ self.vectors[rows].T
        yield self.best(probes["vec_id"].to_numpy(), queries, scores)

    def best(
        self, ids: np.ndarray, queries: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Return each query's top ``k``, given approximate scores for its candidate rows."""
        scores[ids[:, None] == self.ids] = -np.inf
        # Rounding error in a matrix product varies by position. Rescore candidates within that
        # tolerance of the top k in a fixed summation order, so that equal vectors tie exactly.
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        kth = -min(self.k, len(self.ids))
        threshold = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        query_idx, row_idx = np.nonzero(
            (scores >= threshold[:, None]) & (scores > -np.inf)
        )
        exact = sum(
            q[query_idx] * v[row_idx] for q, v in zip(queries.T, self.vectors.T)
        )
        top_k = first_per_group(self.k, query_idx, -exact, self.ids[row_idx])
        columns = (
            ids[query_idx[top_k]],
            self.ids[row_idx[top_k]],
            exact[top_k],
            self.nodes[row_idx[top_k]],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score", "node"])


def _brute_force_search(
    k: int, width: int, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids = queries["vec_id"].to_numpy()
    vectors = matrix(queries["vector"], width)
    for block in (_LeafBlock(k, width, batch) for batch in batches if len(batch)):
        yield block.best(ids, vectors, vectors @ block.vectors.T)


def _map_with_top_tree(
    rows: DataFrame, top: KMeansTree, step: _Step, schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 * QUERIES_AT_ONCE):
            yield from step({_ROOT_NODE: top}, batch)

    return rows.mapInArrow(map_partition, schema)


def _assign_to_leaves(trees: _Trees, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Assign each row to a leaf of the subtree rooted at its current node."""
    vectors = _vector_matrix(trees, rows)
    nodes = rows["node"].to_numpy()
    leaves = [
        trees[nodes[start]].leaf_of(vectors[start:end])
        for start, end in iter_runs(nodes)
    ]
    leaf_ids = pa.array(_node_ids(nodes, np.concatenate(leaves)))
    yield rows.select(["vec_id", "vector"]).append_column("node", leaf_ids)


def _expand_beams(
    visits: int, trees: _Trees, queries: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Expand each bin that has a subtree into its best leaves, and keep each query's best bins."""
    vectors, (query_indices, fields), parts = (
        _vector_matrix(trees, queries),
        _flatten_bins(queries),
        [],
    )
    for query_idx, key, node, min_probes in zip(query_indices, *fields):
        if node in trees:
            key, leaves = np.transpose(
                trees[node].best_bins(vectors[query_idx], visits)
            )
            node = _node_ids(node, leaves)
            min_probes = np.maximum(min_probes, np.arange(len(leaves)) + 1)
        parts.append(np.broadcast_arrays([query_idx], key, node, min_probes))
    query_idx, key, node, min_probes = map(np.concatenate, zip(*parts))
    best = first_per_group(visits, query_idx, key, node)
    bins = to_list_array(
        query_idx[best],
        len(queries),
        records(key=key, node=node, turn=min_probes).take(best),
    )
    yield pa.record_batch({"vec_id": queries["vec_id"], "bins": bins})


def _route_queries_to_blocks(
    beams: DataFrame, queries: DataFrame, num_blocks: int
) -> DataFrame:
    """Return one row per query and probed block, with only the query's bins in that block."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, QUERIES_AT_ONCE):
            query_idx, (_, node, _) = _flatten_bins(batch)
            order = np.lexsort([node % num_blocks, query_idx])
            block = node[order] % num_blocks
            is_start = run_start_mask(query_idx, block)
            bins = to_list_array(
                np.cumsum(is_start) - 1,
                is_start.sum(),
                batch["bins"].flatten().take(order),
            )
            vec_id, vector = batch.select(["vec_id", "vector"]).take(
                query_idx[is_start]
            )
            columns = [vec_id, bins, vector, block[is_start]]
            yield pa.record_batch(columns, ["vec_id", "bins", "vector", "block"])

    return materialize(
        beams.join(queries, "vec_id").mapInArrow(route_partition, _PROBE_SCHEMA)
    )


def _with_block(rows: DataFrame, num_blocks: int) -> DataFrame:
    return rows.withColumn("block", pmod("node", lit(num_blocks)))


def _node_ids(parents: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Hash to uniformly distributed node ids, so tasks can assign them without coordination."""
    return splitmix64(leaves.astype(np.int64) ^ parents).view(np.int64)


def _vector_matrix(trees: _Trees, rows: pa.RecordBatch) -> np.ndarray:
    return matrix(rows["vector"], next(iter(trees.values())).centres.shape[1])


def _flatten_bins(queries: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten all queries' bins into an array of query indices and one array per bin field."""
    fields = [field.to_numpy() for field in queries["bins"].flatten().flatten()]
    return segment_ids(queries["bins"].value_lengths().to_numpy()), fields

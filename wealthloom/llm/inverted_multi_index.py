"""Exact integer inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each assigned to the nearest centre in its subspace's
codebook. The pair of centres identifies the vector's *cell*. A centre's radius is its maximum
distance to any assigned subvector, so a query's score in a cell is bounded by the sum of the two
subspace bounds. The multi-sequence algorithm enumerates cells by descending upper bound.

A query requests the top rows within score ranges called *windows*. A window is complete once the
next cell's upper bound is below its floor: its minimum score or, once its quota is filled, the
score of its last result. Queries probe cells in progressively larger sweeps, and floors are
tightened between sweeps using the results from all blocks.

Cells are concatenated and partitioned into equal-sized *blocks*, so a skewed cell is spread over
many tasks. A query is routed only to the blocks of the cells it probes, and a block that receives
too many queries is replicated.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    row_number,
    struct,
    transform,
)

from wealthloom.llm.arrays import first_per_group, records
from wealthloom.llm.blocks import Blocks, visit, group_queries_by_list
from wealthloom.llm.kmeans import k_means, nearest_centres
from wealthloom.llm.vectors import Extent, split_batches, matrix, sample
from wealthloom.scratch import materialize

_PROBE_GROWTH_FACTOR = 16
_PROBE_BATCH_SIZE = 2**17

_PROBE_SCHEMA = (
    "vec_id long, label string, vector array<long>, floors array<long>, highs array<long>, "
    "block long, cells array<int>"
)
_CANDIDATE_SCHEMA = "query_id long, window int, vec_id long, score long"


@dataclass(frozen=True)
class MultiIndexSettings:
    """Index tuning parameters. They affect search cost but never the results.

    Each codebook is fitted on at most ``sample_size`` rows, with enough centres to target
    ``cell_rows`` rows per cell, up to ``max_centres``. A task handles about ``block_rows`` rows
    and ``block_queries`` queries. A query's first sweep covers ``first_sweep_rows`` rows.
    """

    sample_size: int = 16_384
    cell_rows: int = 64
    max_centres: int = 512
    block_rows: int = 8_192
    block_queries: int = 16_384
    first_sweep_rows: int = 1_024


@dataclass(frozen=True)
class MultiIndex:
    """Materialized index ``rows``: ``vec_id``, ``label``, ``vector``, ``cell`` and ``block``."""

    rows: DataFrame
    grid: "_Grid"
    settings: MultiIndexSettings

    @classmethod
    def build(
        cls, df: DataFrame, extent: Extent, settings: MultiIndexSettings
    ) -> "MultiIndex":
        """Index a non-empty, materialized DataFrame. ``extent`` must also cover the queries."""
        max_score = extent.width * extent.magnitude**2
        if max_score >= 2**63:
            raise OverflowError(
                "the inner products of these vectors do not fit in 64 bits"
            )
        width = 2 * max(-(-extent.width // 2), 1)
        num_centres = min(
            math.isqrt(extent.rows // settings.cell_rows) + 1, settings.max_centres
        )
        sampled = (
            sample(df, settings.sample_size, extent.rows)
            .select("vector")
            .toArrow()["vector"]
        )
        centres = [
            k_means(half, num_centres) for half in _split_subvectors(sampled, width)
        ]

        @arrow_udf("cell int, first double, second double")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            subvectors = _split_subvectors(vectors, width)
            codes = list(map(nearest_centres, subvectors, centres))
            first_distance, second_distance = (
                np.linalg.norm(half - codebook[code], axis=1)
                for half, codebook, code in zip(subvectors, centres, codes)
            )
            cell = codes[0] * len(centres[1]) + codes[1]
            return records(
                cell=cell.astype(np.int32), first=first_distance, second=second_distance
            )

        assigned = materialize(
            df.withColumn("filed", assign_cell("vector")).select(*df, "filed.*")
        )
        cell_stats = (
            assigned.groupBy("cell")
            .agg(count("*"), F.max("first"), F.max("second"))
            .toArrow()
        )
        shape = tuple(map(len, centres))
        sizes, first_radii, second_radii = (
            np.bincount(cell_stats["cell"], column, math.prod(shape)).reshape(shape)
            for column in cell_stats.columns[1:]
        )
        blocks = Blocks.of(sizes.ravel().astype(np.int64), settings.block_rows)
        # Multiplication is much faster in float64 than in int64, and is exact below 2**53.
        score_type = np.float64 if max_score < 2**53 else np.int64
        grid = _Grid(
            centres,
            [first_radii.max(axis=1), second_radii.max(axis=0)],
            blocks,
            width,
            score_type,
        )
        indexed = assigned.select(
            "vec_id", "label", "vector", "cell", blocks.holding("cell")
        )
        return cls(materialize(indexed), grid, settings)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Find the top ``k`` rows per query and window, with either the same or a different label.

        ``queries`` must be materialized and have a unique ``vec_id``, a ``label``, a ``vector``,
        and inclusive window bounds in the ``floors`` and ``highs`` arrays. The ``quota`` column
        is ``k``, or the number of eligible rows if that is known to be lower.

        Returns ``query_id``, ``window`` (0-based), ``vec_id``, ``score`` and ``rank`` (1-based).
        Ties are broken by smallest id, and a query never matches its own id.
        """
        rank_window = Window.partitionBy("query_id", "window").orderBy(
            desc("score"), "vec_id"
        )
        rank = row_number().over(rank_window)
        block_factory = partial(
            _IndexBlock, self.grid.width, self.grid.score_type, k, same_label
        )
        top_k = queries.sparkSession.createDataFrame(
            [], f"{_CANDIDATE_SCHEMA}, rank int"
        ).limit(0)
        sweep = range(self.settings.first_sweep_rows)
        while sweep.start < self.grid.blocks.sizes.sum():
            route = partial(self.grid.route, sweep)
            probes = materialize(
                _tighten_lower_bounds(queries, top_k).mapInArrow(route, _PROBE_SCHEMA)
            )
            if not probes.isEmpty():
                candidates = visit(
                    self.rows,
                    probes,
                    self.settings.block_queries,
                    block_factory,
                    _CANDIDATE_SCHEMA,
                )
                ranked = top_k.drop("rank").union(candidates).withColumn("rank", rank)
                top_k = materialize(ranked.filter(col("rank") <= k))
            sweep = range(sweep.stop, sweep.stop * _PROBE_GROWTH_FACTOR)
        return top_k


def multi_sequence(
    first: Sequence[float], second: Sequence[float]
) -> Iterator[tuple[int, int]]:
    """Lazily yield all index pairs of two descending sequences, by descending sum of values."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield row, column
        if column + 1 < len(second):
            heapq.heappush(heap, (-first[row] - second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(first):
            heapq.heappush(heap, (-first[row + 1] - second[0], row + 1, 0))


@dataclass(frozen=True)
class _Grid:
    """The centres and radii of each subspace, used to select the cells a query probes."""

    centres: list[np.ndarray]
    radii: list[np.ndarray]
    blocks: Blocks
    width: int
    score_type: type

    def route(
        self, sweep: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each query to the blocks of the cells it probes in this sweep."""
        max_probes = max(
            len(self.blocks.sizes), self.blocks.sizes.sum() // self.blocks.rows
        )
        for queries in split_batches(batches, max(_PROBE_BATCH_SIZE // max_probes, 1)):
            subvectors = zip(*_split_subvectors(queries["vector"], self.width))
            windows = queries["floors"].to_pylist(), queries["highs"].to_pylist()
            probed_cells = list(map(partial(self._cells, sweep), subvectors, *windows))
            query_idx, block, cells = self.blocks.visits(probed_cells)
            yield queries.take(query_idx).append_column("block", block).append_column(
                "cells", cells
            )

    def _cells(
        self,
        sweep: range,
        subvectors: Sequence[np.ndarray],
        min_scores: list[int],
        max_scores: list[int],
    ) -> list[int]:
        """Return the cells that start within this sweep and could still improve a window."""
        (first_codes, first_upper, first_lower), (
            second_codes,
            second_upper,
            second_lower,
        ) = map(_subspace_score_bounds, subvectors, self.centres, self.radii)
        min_score = min(min_scores)
        max_score = max(max_scores)
        windows = list(zip(min_scores, max_scores))
        cells, row_offset = [], 0
        for i, j in multi_sequence(first_upper, second_upper):
            upper, lower = (
                first_upper[i] + second_upper[j],
                first_lower[i] + second_lower[j],
            )
            if upper < min_score or row_offset >= sweep.stop:
                break
            cell = first_codes[i] * len(second_codes) + second_codes[j]
            if lower <= max_score and (size := self.blocks.sizes.item(cell)):
                in_sweep = row_offset >= sweep.start
                if in_sweep and any(
                    low <= upper and lower <= high for low, high in windows
                ):
                    cells.append(cell)
                row_offset += size
        return cells


class _IndexBlock:
    """The rows of one index block, sorted by cell."""

    def __init__(
        self,
        width: int,
        score_type: type,
        k: int,
        same_label: bool,
        rows: pa.RecordBatch,
    ):
        self.k = k
        self.same_label = same_label
        rows = rows.sort_by("cell")
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.labels = rows["label"].dictionary_encode()
        self.vectors = matrix(rows["vector"], width).astype(score_type)

    def __call__(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` rows per query and window from the probed cells in this block."""
        window_counts = queries["floors"].value_lengths().to_numpy()
        min_scores, max_scores = (
            matrix(queries[name], window_counts.max()) for name in ("floors", "highs")
        )
        min_scores = np.where(
            np.arange(window_counts.max()) < window_counts[:, None],
            min_scores,
            2**63 - 1,
        )
        query_idx, row_idx, score = self._scores(
            queries, min_scores.min(axis=1), max_scores.max(axis=1)
        )

        query_ids = queries["vec_id"].to_numpy()
        query_labels = (
            pc.index_in(queries["label"], self.labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        labels_match = (
            query_labels[query_idx] == self.labels.indices.to_numpy()[row_idx]
        )
        eligible = (labels_match == self.same_label) & (
            query_ids[query_idx] != self.ids[row_idx]
        )
        for window, (low, high) in enumerate(zip(min_scores.T, max_scores.T)):
            in_range = np.flatnonzero(
                eligible & (low[query_idx] <= score) & (score <= high[query_idx])
            )
            sort_keys = -score[in_range], self.ids[row_idx[in_range]]
            top_k = in_range[first_per_group(self.k, query_idx[in_range], *sort_keys)]
            window_ids = np.full(len(top_k), window, np.int32)
            columns = [
                query_ids[query_idx[top_k]],
                window_ids,
                self.ids[row_idx[top_k]],
                score[top_k],
            ]
            yield pa.record_batch(columns, ["query_id", "window", "vec_id", "score"])

    def _scores(
        self, queries: pa.RecordBatch, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return query index, row index and score for probed rows within the query's bounds."""
        vectors = matrix(queries["vector"], self.vectors.shape[1]).astype(
            self.vectors.dtype
        )
        matches = []
        for cell, cell_queries in group_queries_by_list(queries["cells"]):
            start, end = np.searchsorted(self.cells, [cell, cell + 1])
            scores = (vectors[cell_queries] @ self.vectors[start:end].T).astype(
                np.int64
            )
            query_idx, row_idx = np.nonzero(
                (low[cell_queries, None] <= scores)
                & (scores <= high[cell_queries, None])
            )
            matches.append(
                [cell_queries[query_idx], start + row_idx, scores[query_idx, row_idx]]
            )
        return np.hstack(matches)


def _tighten_lower_bounds(queries: DataFrame, top_k: DataFrame) -> DataFrame:
    """Raise a window's lower bound to its last result's score once its ``quota`` is filled."""

    def tighten_bound(min_score: Column, window: Column) -> Column:
        last_result = F.filter(
            "results", lambda row: (row.window == window) & (row.rank == quota)
        )
        return greatest(min_score, get(last_result, 0).score)

    quota = col("quota")
    results = collect_list(struct("window", "rank", "score"))
    results_by_query = top_k.groupBy(col("query_id").alias("vec_id")).agg(
        results.alias("results")
    )
    return queries.join(results_by_query, "vec_id", "left").select(
        "vec_id",
        "label",
        "vector",
        transform("floors", tighten_bound).alias("floors"),
        "highs",
    )


def _subspace_score_bounds(
    half: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> list[list]:
    """Return centre indices and their upper and lower score bounds, by descending upper bound."""
    # The epsilon term absorbs floating-point error, so the bounds hold for the exact scores.
    margin = np.linalg.norm(half) * (
        radii + 1e-9 * (radii + np.abs(centres).sum(axis=1))
    )
    scores = centres @ half
    order = np.argsort(-(scores + margin), kind="stable")
    return [
        order.tolist(),
        (scores + margin)[order].tolist(),
        (scores - margin)[order].tolist(),
    ]


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    return np.hsplit(matrix(vectors, width).astype(np.float64), 2)

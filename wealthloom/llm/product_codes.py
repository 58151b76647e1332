"""Compress vectors to one byte per subvector by product quantisation (Jégou et al., 2011).

Each subvector is replaced by the index of the nearest centroid in its codebook. The nearest
centroid is found by equal-average search (Guan and Kamel, 1992): two n-dimensional vectors whose
sums differ by g have a squared distance of at least g * g / n. Centroids are therefore visited
outward from the subvector's own sum, until this lower bound prunes all remaining candidates.

The codebooks are trained on every row. Each k-means iteration is one pass that does not shuffle
the vectors, and only per-centroid sums are collected. All arithmetic is in integers, so the result
does not depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, struct

from wealthloom.llm.arrays import lengths_to_offsets, records, rows_to_strings
from wealthloom.llm.texts import to_flat_bytes
from wealthloom.llm.vectors import (
    Extent,
    has_finite_embedding,
    quantize_embedding,
    matrix,
)
from wealthloom.scratch import materialize


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / ``scale``, indexed by subspace, centroid and dimension."""

    entries: np.ndarray
    scale: int

    def split(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split integer vectors into subvectors, indexed by subspace, row and dimension."""
        parts, _, width = self.entries.shape
        return matrix(vectors, parts * width).reshape(-1, parts, width).swapaxes(0, 1)

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct a vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to one row. Save it with the codes, which cannot be decoded without it."""
        row = self.scale, list(self.entries.shape), self.entries.ravel().tolist()
        return spark.createDataFrame(
            [row], "scale long, shape array<int>, components array<long>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load codebooks serialised by ``to_table``."""
        scale, shape, components = table.select("scale", "shape", "components").first()
        return cls(np.array(components, np.int64).reshape(shape), scale)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train one codebook per subspace with k-means on all rows of ``vec_id`` and ``embedding``.

    Centroids are initialised from the rows with the smallest ids, with nulls last and ties broken
    by vector. Fewer rows than ``entries`` give fewer centroids, and an empty table gives none.
    Each iteration updates a centroid to the floored mean of its assigned subvectors, if any.

    Duplicate rows are included. Vectors that are null or have a null or non-finite component are
    excluded. The rest are zero-padded as needed so that all subvectors have the same length.
    """
    if not 0 < entries <= 256:
        raise ValueError(
            "a codebook has from 1 to 256 entries, so that an index fits a byte"
        )
    valid_df = vectors.filter(has_finite_embedding())
    df = materialize(valid_df.select("vec_id", quantize_embedding(scale)))
    extent = Extent.of(df)
    width = max(-(-extent.width // parts), 1)
    _check_distance_overflow(extent.magnitude, width * max(width, parts), scale)

    seeds = (
        df.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(
        Codebooks(np.empty((parts, 0, width)), scale).split(seeds), scale
    )
    for _ in range(rounds if extent.rows else 0):
        codebooks = _update_centroids(df, codebooks)
    return codebooks


def compress(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each row's binary ``code`` and squared reconstruction ``error``.

    Rows that ``fit_codebooks`` would exclude are dropped. Ties between centroids go to the lower
    index. Other columns pass through, and existing ``code`` or ``error`` columns are replaced.

    The input may differ from the training data. Components beyond the last subvector decode to
    zero and contribute to the error. Empty codebooks give a null code and error.
    """
    parts, n_centroids, width = codebooks.entries.shape

    @arrow_udf("code binary, error long")
    def encode(column: pa.Array) -> pa.Array:
        if not n_centroids:
            nulls = pa.nulls(len(column))
            return records(code=nulls.cast(pa.binary()), error=nulls.cast(pa.int64()))
        components = np.r_[
            column.flatten().to_numpy(), codebooks.entries.ravel()
        ].astype(float)
        n_terms = int(column.value_lengths().to_numpy().max(initial=width * parts))
        _check_distance_overflow(
            np.abs(components).max(), max(n_terms, width**2), codebooks.scale
        )

        indices, distances = zip(
            *map(nearest_entries, codebooks.split(column), codebooks.entries)
        )
        code = rows_to_strings(np.column_stack(indices).astype(np.uint8))
        truncation_error = _squared_norms(pc.list_slice(column, parts * width))
        return records(
            code=code.cast(pa.binary()), error=sum(distances) + truncation_error
        )

    encoded_df = vectors.filter(has_finite_embedding()).select(
        struct("*").alias("row"),
        encode(quantize_embedding(codebooks.scale)).alias("coded"),
    )
    row = col("row").withField("code", col("coded.code"))
    return encoded_df.select(
        row.withField("error", col("coded.error")).alias("row")
    ).select("row.*")


def decompress(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct each row's ``embedding`` from its ``code``.

    The embedding is null if the code is null, has the wrong length or contains an out-of-range
    centroid index. Other columns pass through, and no shuffle is needed.
    """
    parts, n_centroids, width = codebooks.entries.shape

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        has_valid_length = pc.equal(pc.binary_length(codes), parts).fill_null(False)
        indices = to_flat_bytes(codes.filter(has_valid_length))[0].reshape(-1, parts)
        in_range = (indices < n_centroids).all(axis=1)
        is_valid = np.array(has_valid_length)
        is_valid[np.flatnonzero(is_valid)] = in_range
        values = (
            codebooks.entries[np.arange(parts), indices[in_range]].ravel()
            / codebooks.scale
        )
        offsets = lengths_to_offsets(is_valid * parts * width)
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

    return encoded_df.withColumn("embedding", decode("code"))


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index and squared distance.

    The equal-average search is vectorised over all subvectors. Each step checks the unvisited
    centroid with the closest sum. A search stops only when the lower bound strictly exceeds the
    best distance, so centroids that could tie are still checked.
    """
    n_centroids, width = entries.shape
    sum_order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums = entries.sum(axis=1)[sum_order]
    part_sums = parts.sum(axis=1)
    nearest = np.zeros(len(parts), np.int64)
    min_dist = np.full(len(parts), np.iinfo(np.int64).max // width)

    rows = np.arange(len(parts))
    above = np.searchsorted(entry_sums, part_sums)
    for n_visited in range(n_centroids):
        below = above - n_visited - 1
        gap_above = entry_sums.take(above, mode="clip") - part_sums[rows]
        gap_below = part_sums[rows] - entry_sums.take(below, mode="clip")
        use_above = (below < 0) | ((above < n_centroids) & (gap_above <= gap_below))
        is_active = (
            np.where(use_above, gap_above, gap_below) ** 2 <= min_dist[rows] * width
        )
        entry = sum_order[np.where(use_above, above, below)[is_active]]
        rows = rows[is_active]
        above = (above + use_above)[is_active]

        dist = squared_distances(parts[rows], entries[entry])
        is_better = (dist < min_dist[rows]) | (
            (dist == min_dist[rows]) & (entry < nearest[rows])
        )
        nearest[rows[is_better]], min_dist[rows[is_better]] = (
            entry[is_better],
            dist[is_better],
        )
    return nearest, min_dist


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance between corresponding rows."""
    difference = left - right
    return np.einsum("ij,ij->i", difference, difference)


def _squared_norms(vectors: pa.Array) -> np.ndarray:
    """Return each vector's squared norm, which stays exact even if the cumulative sum overflows."""
    prefix_sums = lengths_to_offsets(vectors.flatten().to_numpy() ** 2)
    return np.diff(prefix_sums[lengths_to_offsets(vectors.value_lengths().to_numpy())])


def _check_distance_overflow(magnitude: float, n_terms: int, scale: int) -> None:
    if (2 * magnitude) ** 2 * n_terms >= 2**63:
        raise OverflowError(f"squared distances at scale {scale} do not fit in 64 bits")


def _update_centroids(df: DataFrame, codebooks: Codebooks) -> Codebooks:
    shape = codebooks.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for subspace, parts in enumerate(codebooks.split(batch["vector"])):
                nearest, _ = nearest_entries(parts, codebooks.entries[subspace])
                np.add.at(totals[subspace], nearest, parts)
                counts[subspace] += np.bincount(nearest, minlength=shape[1])[:, None]
        used = np.flatnonzero(counts)
        columns = {
            "component": used,
            "total": totals.flat[used],
            "members": counts.flat[used],
        }
        yield pa.record_batch(columns)

    sums = df.drop("vec_id").mapInArrow(
        sum_partition, "component long, total long, members long"
    )
    global_sums = sums.groupBy("component").sum("total", "members").toArrow()
    component, totals, counts = (column.to_numpy() for column in global_sums.columns)
    entries = codebooks.entries.copy()
    entries.flat[component] = totals // counts
    return Codebooks(entries, codebooks.scale)

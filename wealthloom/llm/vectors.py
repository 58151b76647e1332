"""Helpers to validate, measure and sample embedding tables and convert their vectors to matrices.

Vectors of different lengths are compared as if the shorter ones were zero-padded.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    floor,
    forall,
    greatest,
    size,
    transform,
    xxhash64,
)


class Extent(NamedTuple):
    """A table's row count, maximum vector length and maximum absolute component."""

    rows: int
    width: int
    magnitude: float

    @classmethod
    def of(cls, df: DataFrame) -> "Extent":
        """Compute the extent of the ``vector`` column. All fields are 0 for an empty table."""
        abs_extremes = (
            F.abs(extreme("vector").cast("double"))
            for extreme in (array_min, array_max)
        )
        stats = df.agg(
            count("*"), F.max(size("vector")), F.max(greatest(*abs_extremes))
        )
        return cls(*(value or 0 for value in stats.first()))


def has_finite_embedding() -> Column:
    """Check that ``embedding`` is non-null and contains only finite numbers."""
    vector = col("embedding").cast("array<double>")
    return forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def quantize_embedding(scale: int) -> Column:
    """Quantize each component x of ``embedding`` to floor(scale * x), so that sums are exact."""
    return transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )


def limit_duplicates(
    df: DataFrame, key_columns: Sequence[str], max_per_key: int
) -> DataFrame:
    """Keep the ``max_per_key`` rows with the lowest ``vec_id`` for each key.

    Rows with equal ``key_columns`` always tie, so a search can only return their lowest IDs.
    Spark also applies this limit before the shuffle, so heavily duplicated keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_columns).orderBy("vec_id"))
    return (
        df.withColumn("turn", row_number)
        .filter(col("turn") <= max_per_key)
        .drop("turn")
    )


def sample(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ID hashes.

    A pre-filter reduces the input to about twice that many candidates before sorting.
    """
    id_hash = xxhash64("vec_id")
    fraction = (2 * sample_size + 64) / max(total_rows, 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "vec_id")
        .limit(sample_size)
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padding or truncating each to ``width`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    padded = np.zeros((len(vectors), max(width, lengths.max())), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :width]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty batches of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)

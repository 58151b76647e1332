"""NumPy and Arrow building blocks for the work inside one task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def iter_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns)).tolist()
    return zip(starts, [*starts[1:], len(columns[0])])


def run_ends(*columns: np.ndarray) -> np.ndarray:
    """For each row, where its run of equal rows ends."""
    bounds = np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def first_per_group(count: int, group: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """The indices of each numbered group's first ``count`` rows in that order."""
    rows = np.lexsort([*reversed(order), group])
    return rows[concat_ranges(0, np.bincount(group)) < count]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Each value of the non-null numeric ``keys`` in sorted batches, with a stream of its rows."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in iter_runs(*columns):
                yield tuple(column[start] for column in columns), batch[start:end]

    for values, group in groupby(pieces(), key=itemgetter(0)):
        yield values, map(itemgetter(1), group)


def rows_to_strings(rows: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as Arrow strings of fixed width."""
    count, width = rows.shape
    return pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(rows.ravel())]
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number equal values alike, from 0 in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly and reversibly over 64 bits, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct of these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(owner: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
    """``count`` Arrow lists of ``values``, which are in ascending order of their ``owner``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(count + 1)), values
    )


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix with a one at each ``(row, column)``: which row has which feature."""

    row: np.ndarray
    column: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, per_column: np.ndarray) -> np.ndarray:
        """The matrix times a vector."""
        return np.bincount(self.row, per_column[self.column], self.shape[0])

    def column_sums(self, per_row: np.ndarray) -> np.ndarray:
        """A vector times the matrix."""
        return np.bincount(self.column, per_row[self.row], self.shape[1])

    def columns(self, chosen: np.ndarray) -> "Incidence":
        """Only the columns of a mask, numbered anew."""
        kept = chosen[self.column]
        number = np.cumsum(chosen, dtype=np.int32) - 1
        return Incidence(
            self.row[kept], number[self.column[kept]], (self.shape[0], chosen.sum())
        )

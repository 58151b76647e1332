"""Group a shard's windows (fixed-length substrings) into fragments by minimizer.

A window's *anchor* is its minimizer: the smallest hash among its substrings of about half the
window length. Identical windows have the same anchor regardless of position, and adjacent windows
usually share one. A *fragment* is a run of consecutive windows with the same anchor, so it
represents about a dozen suffixes in little more space than one.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wealthloom.llm.arrays import (
    factorize,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rows_to_strings,
    run_start_mask,
    splitmix64,
)

_CACHED_WINDOWS = 2**15

# Maps per-window flags of the deduplicated fragments back to the windows of all fragments.
Spread = Callable[[np.ndarray], np.ndarray]


def max_fragment_windows(length: int) -> int:
    """Return the maximum number of ``length``-byte windows that an anchor or fragment can span."""
    return length - _anchor_length(length) + 1


def max_fragment_bytes(length: int) -> int:
    """Return the maximum size of a fragment in bytes."""
    return max_fragment_windows(length) + length - 1


def group_duplicate_fragments(
    content: np.ndarray, window_counts: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign group ids to identical fragments and flag those also found in a smaller ``doc_id``."""
    group_ids = factorize(rows_to_strings(content)).astype(np.int64)
    group_ids = factorize(group_ids << 32 | window_counts)
    min_doc_id = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, group_ids, doc_id)
    return group_ids, doc_id > min_doc_id[group_ids]


@dataclass(frozen=True)
class Fragments:
    """Runs of ``windows`` consecutive ``length``-byte windows, at offset ``start`` in ``data``."""

    data: np.ndarray
    length: int
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
    ) -> "Fragments":
        """Build fragments that cover each window within a single text exactly once."""
        padded = np.concatenate([data, np.zeros(2 * length + 8, np.uint8)])
        anchors = _find_anchors(padded, len(data), length)
        start_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        boundaries = np.append(run_start_mask(anchors), True)
        boundaries[offsets] = boundaries[start_limits] = True
        boundaries = np.flatnonzero(boundaries)

        start = boundaries[:-1]
        text_idx = np.searchsorted(offsets, start, side="right") - 1
        candidates = cls(
            padded,
            length,
            start,
            np.diff(boundaries),
            anchors[start],
            doc_ids[text_idx],
        )
        return candidates.take(start < start_limits[text_idx]).split(
            max_fragment_windows(length)
        )

    def __add__(self, other: "Fragments") -> "Fragments":
        columns = map(np.concatenate, zip(self._columns(), other._columns()))
        return Fragments(self.data, self.length, *columns)

    def take(self, rows: np.ndarray) -> "Fragments":
        """Select fragments by boolean mask or indices."""
        return Fragments(
            self.data, self.length, *(column[rows] for column in self._columns())
        )

    def split(self, max_windows: int) -> "Fragments":
        """Split into fragments of at most ``max_windows`` windows, preserving window order."""
        chunk_counts = -(-self.windows // max_windows)
        parents = self.take(segment_ids(chunk_counts))
        offsets = concat_ranges(0, chunk_counts) * max_windows
        window_counts = np.minimum(max_windows, parents.windows - offsets)
        return replace(parents, start=parents.start + offsets, windows=window_counts)

    def scatter(self) -> "Fragments":
        """Split into single-window fragments, each anchored by the hash of the whole window."""
        exploded = self.split(1)
        return replace(
            exploded, anchor=_hash_substrings(self.data, exploded.start, self.length)
        )

    def window_starts(self) -> np.ndarray:
        """Return the start offset of every window in every fragment."""
        return concat_ranges(self.start, self.windows)

    def content(self) -> np.ndarray:
        """Return one zero-padded row of bytes per fragment."""
        width = max_fragment_bytes(self.length)
        rows = sliding_window_view(self.data, width)[self.start]
        rows *= np.tri(width, dtype=np.uint8)[self.windows + self.length - 2]
        return rows

    def first_copies(self) -> tuple["Fragments", Spread]:
        """Deduplicate fragments by content, keeping one copy with the smallest ``doc_id``.

        Also returns a function that maps per-window duplicate flags back to all fragments. Copies
        inherit the flags of the retained fragment, and copies in later documents are fully flagged.
        """
        group_ids, in_later_doc = group_duplicate_fragments(
            self.content(), self.windows, self.doc_id
        )
        canonical_idx = np.empty(group_ids.max(initial=-1) + 1, np.int64)
        canonical_idx[group_ids[~in_later_doc]] = np.flatnonzero(~in_later_doc)

        def propagate_flags(is_duplicate: np.ndarray) -> np.ndarray:
            first_window = lengths_to_offsets(self.windows[canonical_idx])[group_ids]
            return is_duplicate[concat_ranges(first_window, self.windows)] | np.repeat(
                in_later_doc, self.windows
            )

        return self.take(canonical_idx), propagate_flags

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self.start, self.windows, self.anchor, self.doc_id


def _anchor_length(length: int) -> int:
    return max(1, length // 2 - 1)


def _find_anchors(data: np.ndarray, count: int, length: int) -> np.ndarray:
    """Compute anchors for the first ``count`` windows using a sliding minimum of doubling width."""
    span = max_fragment_windows(length)
    anchors = np.empty(count, np.uint64)
    for start in range(0, count, _CACHED_WINDOWS):
        end = min(start + _CACHED_WINDOWS, count)
        min_hashes = _hash_substrings(
            data, slice(start, end + span - 1), _anchor_length(length)
        )
        width = 1
        while step := min(width, span - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        anchors[start:end] = min_hashes
    return anchors


def _hash_substrings(
    data: np.ndarray, starts: slice | np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset, reading eight bytes at a time."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    offsets = np.arange(0, length, 8)
    hashes = np.uint64(0)
    for offset, multiplier in zip(offsets, splitmix64(offsets) | np.uint64(1)):
        # Shift the multiplier so that bytes past the substring's end overflow out of the product.
        excess_bits = np.uint64(8 * max(0, offset + 8 - length))
        hashes = hashes + words[offset:][starts] * (multiplier << excess_bits)
    return hashes

"""Longest previous factor (LPF) computation for a set of suffixes (Crochemore and Ilie, 2008).

Among all suffixes at smaller positions, the one with the longest common prefix (LCP) with a given
suffix is the nearest in suffix array order: the previous or the next smaller position. The LCP of
the two is the minimum of the LCP array over the range between them.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wealthloom.llm.arrays import run_start_mask


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    positions: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at a smaller position.

    A suffix is the ``depth`` bytes of ``data`` from an offset in ``starts``, and must be followed
    by eight more bytes. Factors shorter than ``min_length`` are skipped and reported as 0.
    """
    order = build_suffix_array(data, starts, depth)
    lcp = _build_lcp_array(data, starts[order], depth)
    lcp[lcp < min_length] = 0
    positions = positions[order]

    factors = np.empty(len(order), lcp.dtype)
    factors[order] = np.maximum(
        _lcp_with_previous_smaller(positions, lcp),
        _lcp_with_previous_smaller(positions[::-1], lcp[::-1])[::-1],
    )
    return factors


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices into ``starts`` that sort the suffixes lexicographically.

    Each pass sorts every group of tied suffixes by a few more bytes. Duplicates share long
    prefixes, so after the first passes a group skips to where its members first differ.
    """
    words = np.ndarray(len(data) - 7, ">u8", data, strides=1)
    order = np.arange(len(starts))
    tied = order.copy()
    offsets = np.zeros(len(starts), np.int64)
    is_first = tied == 0
    while len(tied):
        # Pack the group, bytes and index into one integer: sorting it is far faster than argsort.
        group_ids = (np.cumsum(is_first) - 1).view(np.uint64)
        index_bits = len(tied).bit_length()
        step = (64 - index_bits - int(group_ids[-1]).bit_length()) // 8
        members = order[tied]
        key = group_ids << 8 * step | words[starts[members] + offsets] >> 64 - 8 * step
        key = np.sort(key << index_bits | np.arange(len(tied), dtype=np.uint64))
        order[tied] = members[(key & 2**index_bits - 1).view(np.int64)]

        is_first = run_start_mask(key >> index_bits)
        still_tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        tied = tied[still_tied]
        is_first = is_first[still_tied]
        offsets = offsets[still_tied] + step
        if len(tied) and offsets.min() > 8:
            lcp = _build_lcp_array(data, starts[order[tied]], depth)
            lcp[is_first[1:]] = depth
            group_starts = np.flatnonzero(is_first)
            group_lcp = np.minimum.reduceat(lcp, group_starts).astype(np.int64)
            offsets = np.repeat(group_lcp, np.diff(group_starts, append=len(tied)))
        unfinished = np.flatnonzero(offsets < depth)
        tied = tied[unfinished]
        is_first = is_first[unfinished]
        offsets = offsets[unfinished]
    return order


def _build_lcp_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length, in bytes, of each pair of adjacent suffixes."""
    suffixes = sliding_window_view(data, depth + 1)[starts]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, depth] = True
    return mismatches.argmax(axis=1).astype(np.min_scalar_type(depth))


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    Uses binary lifting to skip blocks that contain no smaller position, so a search takes a
    logarithmic number of steps for any order of positions. It never has to cross an LCP of 0.
    """
    lcp = np.insert(adjacent_lcp, 0, 0)[: len(positions)]
    longest_run = np.diff(np.flatnonzero(lcp == 0), append=len(lcp)).max(initial=1)
    levels = [(np.ascontiguousarray(positions), lcp)]
    while 2 ** len(levels) <= longest_run:
        half = 2 ** (len(levels) - 1)
        levels.append(
            tuple(np.minimum(minima, np.roll(minima, half)) for minima in levels[-1])
        )

    cursors = np.flatnonzero((adjacent_lcp > 0) & (positions[:-1] >= positions[1:]))
    query_indices = cursors + 1
    query_positions = positions[query_indices]
    result = lcp[query_indices]
    for level, (min_position, min_lcp) in reversed(list(enumerate(levels))):
        skips = np.flatnonzero(
            (min_position[cursors] >= query_positions) & (result > 0)
        )
        result[skips] = np.minimum(result[skips], min_lcp[cursors[skips]])
        cursors[skips] -= 2**level
    lcp[query_indices] = result
    return lcp

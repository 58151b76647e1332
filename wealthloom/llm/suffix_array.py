"""A suffix array over one shard's word ids, with vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wealthloom.llm.arrays import segment_ids, concat_ranges, run_start_mask


class Matches(NamedTuple):
    """Pattern suffixes whose first ``length`` symbols match, each at ``order[low:high]``."""

    length: int
    suffix: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Sorted suffixes of positive ``symbols``. A 0 terminates a suffix and must end the array."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, pattern: "SuffixArray") -> Iterator[Matches]:
        """Binary-search every suffix of ``pattern``, extending matches by one symbol per step.

        Suffixes are processed in sorted order, so each distinct prefix is searched once. A suffix
        is dropped after its longest match, so each step only examines the remaining matches.
        """
        suffix = pattern.order
        candidates = np.arange(len(self.order))
        depth = 0
        query_keys = np.zeros(len(suffix), np.int64)
        index_keys = np.zeros(len(candidates), np.int64)
        while len(suffix):
            # Key both sides by the id of the prefix matched so far and the next symbol.
            query_keys = query_keys << 32 | pattern.symbols[depth:][suffix]
            index_keys = index_keys << 32 | self.symbols[depth:][self.order[candidates]]
            run_starts = np.flatnonzero(run_start_mask(query_keys))
            prefix = query_keys[run_starts]
            run_lengths = np.diff(run_starts, append=len(query_keys))
            low = np.searchsorted(index_keys, prefix)
            matched = np.flatnonzero(
                (np.append(index_keys, -1)[low] == prefix) & (prefix & 0xFFFFFFFF > 0)
            )
            low = low[matched]
            run_lengths = run_lengths[matched]
            match_counts = (
                np.searchsorted(index_keys, prefix[matched], side="right") - low
            )

            suffix = suffix[concat_ranges(run_starts[matched], run_lengths)]
            depth = depth + 1
            query_keys = segment_ids(run_lengths)
            index_keys = segment_ids(match_counts)
            yield Matches(
                depth,
                suffix,
                candidates[low][query_keys],
                (candidates[low] + match_counts)[query_keys],
            )
            candidates = candidates[concat_ranges(low, match_counts)]


def longest_prefix_matches(
    needles: np.ndarray, haystack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and first position of the longest match for each suffix of ``needles``.

    Both arrays are 0-terminated. Their substrings are ranked together by prefix doubling, so a
    binary search compares any two in one step, and a long match costs no more than a short one.
    """
    ranks = _prefix_doubling_ranks(np.concatenate([needles, haystack]))
    suffix = np.arange(len(needles))
    order = len(needles) + np.argsort(ranks[-1, len(needles) :])
    insert_idx = np.searchsorted(ranks[-1, order], ranks[-1, suffix])

    def common_prefix_length(other: np.ndarray) -> np.ndarray:
        length = np.zeros(len(suffix), np.int64)
        for level in reversed(range(len(ranks))):
            length += (
                ranks[level, suffix + length] == ranks[level, other + length]
            ) * 2**level
        return length

    length = np.maximum(
        *(
            common_prefix_length(order.take(idx, mode="clip"))
            for idx in (insert_idx - 1, insert_idx)
        )
    )
    level = np.log2(np.maximum(length, 1)).astype(np.int64)
    tail_offset = np.maximum(length - 2**level, 0)

    def has_match(idx: np.ndarray) -> np.ndarray:
        other = order.take(idx, mode="clip")
        other_tail = np.minimum(other + tail_offset, ranks.shape[1] - 1)
        in_bounds = (0 <= idx) & (idx < len(order))
        head_matches = in_bounds & (ranks[level, suffix] == ranks[level, other])
        return head_matches & (
            ranks[level, suffix + tail_offset] == ranks[level, other_tail]
        )

    low, high = insert_idx.copy(), insert_idx.copy()
    for step in 2 ** np.arange(len(order).bit_length())[::-1]:
        low -= step * has_match(low - step)
        high += step * has_match(high + step - 1)
    return length, _range_minima(order, low, high) - len(needles)


def _prefix_doubling_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank all substrings of length 2 ** j in row j. Each 0 is made unique, so it never matches."""
    with_unique_terminators = np.where(symbols == 0, -np.arange(len(symbols)), symbols)
    levels = [
        np.unique(with_unique_terminators, return_inverse=True)[1].astype(np.int32)
    ]
    while (rank := levels[-1].astype(np.int64)).max() + 1 < len(symbols):
        rank_pair = rank << 32 | np.roll(rank, -(2 ** (len(levels) - 1)))
        levels.append(np.unique(rank_pair, return_inverse=True)[1].astype(np.int32))
    return np.array(levels)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each ``values[low:high]`` (0 if empty) by the sparse table method."""
    minima = np.zeros(len(low), values.dtype)
    width = 1
    while len(active := np.flatnonzero(high - low >= width)):
        minima[active] = np.minimum(values[low[active]], values[high[active] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, 2007), re-sorting only ties."""
    order = np.flatnonzero(symbols)
    terminators = np.flatnonzero(symbols == 0)
    next_terminator = np.repeat(terminators, np.diff(terminators, prepend=-1))
    rank = symbols.astype(np.int64)
    tied, step = np.arange(len(order)), 1
    while len(tied):
        start = order[tied]
        rank_pair = (
            rank[start] << 32 | rank[np.minimum(start + step, next_terminator[start])]
        )
        sort_idx = np.argsort(rank_pair)
        start = start[sort_idx]
        rank_pair = rank_pair[sort_idx]
        is_run_start = run_start_mask(rank_pair)
        order[tied] = start
        rank[start] = np.maximum.accumulate(tied * is_run_start) + 1
        is_unique = is_run_start & np.roll(is_run_start, -1)
        is_terminated = rank_pair & 0xFFFFFFFF == 0
        tied = tied[~(is_unique | is_terminated)]
        step = 2 * step
    return order

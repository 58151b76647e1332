"""Best-two-fit bin packing (Friesen and Langston, 1991) over a histogram of item lengths.

Items of equal length are interchangeable, so each packing pattern is computed once and repeated
while enough items remain. Runtime depends on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A bin's item counts by length (``items``) and the number of ``bins`` packed that way."""

    items: Counter[int]
    bins: int


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns for items with lengths from 1 to ``capacity``.

    Each bin is filled greedily with the longest item that fits. If it then holds multiple items
    and is not full, its smallest item is replaced by the best-fitting pair of unpacked items,
    provided that the swap leaves less free space.
    """
    remaining = _RemainingItems(histogram)
    while remaining.lengths:
        items, free_space = Counter(), capacity
        while length := remaining.longest_within(free_space):
            items[length] = min(remaining.counts[length], free_space // length)
            remaining.change(length, -items[length])
            free_space -= length * items[length]

        smallest, swapped_out = min(items), Counter()
        if (
            free_space
            and items.total() > 1
            and (pair := remaining.best_pair(smallest + 1, smallest + free_space))
        ):
            swapped_out[smallest] = 1
            items = items - swapped_out + Counter(pair)
            remaining.change(smallest, 1)
            for length in pair:
                remaining.change(length, -1)

        # The pattern repeats while all of its items, plus any swapped-out item, are available.
        repeats = min(
            (remaining.counts[length] - swapped_out[length]) // n
            for length, n in items.items()
        )
        for length, count in items.items():
            remaining.change(length, -repeats * count)
        yield PackingPattern(items, 1 + repeats)


class _RemainingItems:
    """A multiset of unpacked items, with ``counts`` by length and ascending distinct ``lengths``."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        """Adjust the number of items of the given length by ``delta``."""
        previous_count = self.counts[length]
        self.counts[length] += delta
        if delta and not previous_count:
            insort(self.lengths, length)
        elif delta and not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def longest_within(self, max_length: int) -> int | None:
        """Return the longest remaining length up to ``max_length``, or None if nothing fits."""
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else None

    def best_pair(self, min_sum: int, max_sum: int) -> tuple[int, int] | None:
        """Return the pair with the largest sum in range, if any. Ties go to the most balanced pair."""
        best = None
        for index in reversed(range(bisect_right(self.lengths, max_sum // 2))):
            shorter = self.lengths[index]
            longer = self.longest_within(max_sum - shorter)
            if shorter + longer >= min_sum and (
                longer > shorter or self.counts[shorter] > 1
            ):
                best = (longer, shorter)
                min_sum = shorter + longer + 1
                if min_sum > max_sum:
                    break
        return best

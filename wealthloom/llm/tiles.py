"""Compare the members of each tile within a task: filter by signature, then verify by text.

Each member row has ``tile``, ``slot`` (its bucket's index slot), ``doc_id``, ``signature`` and
``group``. Members of the same group do not need to be compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wealthloom.llm.arrays import run_ends, iter_sorted_groups
from wealthloom.llm.minhash import ShingleSets
from wealthloom.llm.multi_index import MultiIndex
from wealthloom.scratch import materialize


@dataclass(frozen=True)
class TileComparison:
    """Finds candidate pairs by Hamming distance and verifies them by Jaccard similarity.

    If ``groups_are_linked``, each group is already connected, so one link between two is enough.
    """

    index: MultiIndex
    shingle_words: int
    similarity: Fraction
    groups_are_linked: bool = True

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep only the members that belong to a candidate pair.

        Most tiles are tiny, so each step compares one pair per member across the whole batch.
        """
        for batch in _rebatch_by_tile(batches):
            tile, slot, group = (
                batch[name].to_numpy() for name in ("tile", "slot", "group")
            )
            signatures = self.index.matrix(batch["signature"])
            tile_end = run_ends(tile, slot)
            is_candidate = np.zeros(len(batch), bool)
            left = np.arange(len(batch))
            right = run_ends(tile, slot, group)
            while (pending := right < tile_end[left]).any():
                left, right = left[pending], right[pending]
                is_match = self.index.joins(
                    signatures[left], signatures[right], slot[left]
                )
                is_candidate[left[is_match]] = is_candidate[right[is_match]] = True
                right += 1
            yield batch.filter(is_candidate)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield verified links tile by tile, holding only one tile's shingle sets in memory."""
        for _, tile_batches in iter_sorted_groups(batches, "tile", "slot"):
            tile = pa.concat_batches(list(tile_batches))
            if links := list(self._spanning_forest(tile)):
                doc_id, other_id = tile["doc_id"].to_numpy()[np.transpose(links)]
                yield pa.record_batch({"doc_id": doc_id, "other": other_id})

    def _spanning_forest(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        signatures = self.index.matrix(tile["signature"])
        slot = tile["slot"].to_numpy()
        shingle_sets = ShingleSets(tile["text"], self.shingle_words)
        group = tile["group"].to_numpy().copy()
        numerator, denominator = self.similarity.as_integer_ratio()
        for member in range(len(tile) - 1):
            candidates = member + np.flatnonzero(group[member:] != group[member])
            if not len(candidates):
                break
            candidates = candidates[
                self.index.joins(
                    signatures[candidates], signatures[member], slot[candidates]
                )
            ]
            intersection, union = shingle_sets.overlaps(member, candidates)
            for neighbor in candidates[
                (intersection > 0) & (intersection * denominator >= numerator * union)
            ]:
                if group[neighbor] != group[member]:
                    yield neighbor, member
                    if self.groups_are_linked:
                        group[group == group[neighbor]] = group[member]


def confirmed_links(
    members: DataFrame, texts: DataFrame, comparison: TileComparison
) -> DataFrame:
    """Return just enough links from ``doc_id`` to an earlier ``other`` to connect all similar pairs.

    Texts are joined only to members that have a neighbor within the Hamming radius.
    """
    candidates = _partition_by_tile(members).mapInArrow(
        comparison.screen, members.schema
    )
    with_texts = _partition_by_tile(candidates.join(texts, "doc_id"))
    return materialize(
        with_texts.mapInArrow(comparison.link, "doc_id long, other long")
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "slot", "group")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry each batch's last tile over to the next, so that no tile is split across batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        tile = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile, tile[-1])
        carryover = [batch[last_tile_start:]]
        yield batch[:last_tile_start]
    yield from carryover

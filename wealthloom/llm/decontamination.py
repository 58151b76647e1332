"""Detect benchmark contamination in training documents and filter out contaminated documents.

A word-level suffix array is built for each document shard, and every suffix of every benchmark
item is binary-searched in it. The corpus is never shuffled: the benchmark is sent to the
executors in size-bounded blocks. Words are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased. Word ids come from each block's vocabulary, so matches are exact.

A benchmark has ``item_id`` and ``text`` columns. Ids are cast to strings, a null id becomes the
empty string, and rows with the same id are one item. A null text has no words and never matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from wealthloom.llm.arrays import (
    first_per_group,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    records,
)
from wealthloom.llm.suffix_array import SuffixArray, longest_prefix_matches
from wealthloom.llm.texts import LETTERS_AND_DIGITS, Words, apply_text_udf, iter_slices
from wealthloom.scratch import materialize

BLOCK_BYTES = 16 * 2**20

_MIN_SHARD_BYTES = 4 * 2**20
_HITS = "array<struct<start: long, end: long, item_id: string>>"
_LONGEST = "array<struct<length: long, start: long, item_id: string>>"
_FOUND = f"n_words long, hits {_HITS}, longest {_LONGEST}"
_MATCHES = "item_id string, item_start long, length long, doc_id long, doc_start long"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hits``, ``n_hit`` (number of words covered by hits) and ``longest``.

    A hit ``(start, end, item_id)`` is a maximal span of document words covered by exact matches
    with that item of at least ``window`` words, or of the whole item if it is shorter.
    ``longest`` is the ``(length, start, item_id)`` of the longest single such match, or null.
    Ties are broken by earliest start, then by smallest item id.

    Each row is searched independently and in full, regardless of its length or other values.
    Existing columns with these four names are overwritten. Empty input returns no rows, and an
    empty benchmark produces no hits. Each ``block_bytes`` of benchmark text costs one pass over
    the documents, which materializes only the hits, keyed by text digest.
    """
    if window < 1:
        raise ValueError("window must be positive")
    digest = unhex(sha2("text", 256)).alias("digest")
    prior_results = []
    block_result = None
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        if block_result is not None:
            contaminated = documents.select(digest, block_result).filter(
                F.size("found.hits") > 0
            )
            prior_results.append(materialize(contaminated.dropDuplicates(["digest"])))
        block_result = apply_text_udf(
            partial(block.hits, window), _FOUND, block.shard_bytes
        ).alias("found")

    searched = documents.select(struct("*").alias("row"), digest, block_result)
    all_results = array("found")
    if prior_results:
        by_digest = reduce(DataFrame.union, prior_results).groupBy("digest")
        prior_by_digest = materialize(
            by_digest.agg(collect_list("found").alias("earlier"))
        )
        searched = searched.join(prior_by_digest, "digest", "left")
        all_results = concat(all_results, coalesce("earlier", array()))
    hits = sort_array(flatten(all_results["hits"]))
    row = (
        col("row")
        .withField("n_words", col("found.n_words"))
        .withField("hits", hits)
        .withField("n_hit", _count_covered_words(hits))
        .withField("longest", _pick_longest_match(flatten(all_results["longest"])))
    )
    return searched.select(row.alias("row")).select("row.*")


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that have no benchmark hits, with all columns unchanged."""
    packed = documents.select("text", struct("*").alias("document"))
    marked = mark_contamination(packed, benchmark, window)
    return marked.filter(F.size("hits") == 0).select("document.*")


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start`` for suffixes
    that match at least ``min_words`` words. Positions and lengths are in words. Ties are broken
    by smallest ``doc_id`` (nulls first), then by earliest position.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    sort_key = struct(-col("length"), "doc_id", "doc_start", "length")
    best_per_block = (
        materialize(
            texts.mapInArrow(partial(block.longest, min_words), _MATCHES)
            .groupBy("item_id", "item_start")
            .agg(F.min(sort_key).alias("best"))
            .select(
                "item_id", "item_start", "best.length", "best.doc_id", "best.doc_start"
            )
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return reduce(DataFrame.unionByName, best_per_block)


class _BenchmarkBlock:
    """Benchmark items sorted by id and encoded as one word id sequence, each terminated by 0."""

    def __init__(self, items: pa.Table):
        items = items.sort_by("item_id")
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = Words.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        self.vocabulary, word_ids = words.distinct()
        symbols, self.item_offsets = _add_terminators(word_ids + 1, words.counts)
        self.pattern = SuffixArray(symbols)
        # The whole block is searched once per shard, so scale the shard size with the block size.
        self.shard_bytes = max(_MIN_SHARD_BYTES, len(words.data) // 2)

    def hits(self, window: int, texts: pa.Array) -> pa.Array:
        """Return the word count, hits and longest match (if any) for each text."""
        shard, text_offsets = self._index(texts)
        suffix, length, low, high = self._windows_in(shard, window)
        windows = np.column_stack(
            [_find_segment(self.item_offsets, suffix), length, low, high]
        )
        item, size, low, high = np.unique(windows, axis=0).T
        window_idx = segment_ids(high - low)
        start = shard.order[concat_ranges(low, high - low)]
        order = np.lexsort([start, item[window_idx]])
        item = item[window_idx[order]]
        size = size[window_idx[order]]
        start = start[order]

        shard_starts = start[size == window]
        pattern_starts = suffix[length == window]
        shard_pos, match_len, pattern_pos = _extend_matches(
            shard, shard_starts, self.pattern, pattern_starts, window
        )
        matches = np.hstack(
            [
                [size, start, item],
                [match_len, shard_pos, _find_segment(self.item_offsets, pattern_pos)],
            ]
        )
        return records(
            n_words=np.diff(text_offsets) - 1,
            hits=self._merged(text_offsets, item, start, start + size),
            longest=self._longest_per_text(text_offsets, *matches),
        )

    def longest(
        self, min_words: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the first occurrence of each item suffix's longest match, one batch per shard."""
        for batch in batches:
            for shard_slice in iter_slices(batch["text"], self.shard_bytes):
                sorted_docs = batch[shard_slice].sort_by(
                    "doc_id", null_placement="at_start"
                )
                yield self._longest_in(sorted_docs, max(1, min_words))

    def _longest_in(self, documents: pa.RecordBatch, window: int) -> pa.RecordBatch:
        shard, text_offsets = self._index(documents["text"])
        matches = self._windows_in(shard, window)
        suffix, _, *bounds = matches[:, matches[1] == window]
        low, high = np.unique(bounds, axis=1)
        shard_starts = shard.order[concat_ranges(low, high - low)]
        suffix, length, start = _extend_matches(
            self.pattern, suffix, shard, shard_starts, window
        )
        text_idx = _find_segment(text_offsets, start)
        item = _find_segment(self.item_offsets, suffix)
        return pa.record_batch(
            {
                "item_id": self.item_ids.take(item),
                "item_start": suffix - self.item_offsets[item],
                "length": length,
                "doc_id": documents["doc_id"].take(text_idx),
                "doc_start": start - text_offsets[text_idx],
            }
        )

    def _index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Build a shard's suffix array, treating out-of-vocabulary words as terminators."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_ids = (
            pc.index_in(words.values(), self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols, text_offsets = _add_terminators(word_ids, words.counts)
        return SuffixArray(symbols), text_offsets

    def _windows_in(self, shard: SuffixArray, window: int) -> np.ndarray:
        """Return (suffix, length, low, high) for each window or whole shorter item in the shard."""
        matches = [np.empty((4, 0), np.int64)]
        item_lengths = np.diff(self.item_offsets) - 1
        for length, suffix, low, high in islice(shard.search(self.pattern), window):
            whole_item_starts = self.item_offsets[:-1][item_lengths == length]
            indices = np.flatnonzero(
                (length == window) | np.isin(suffix, whole_item_starts)
            )
            matches.append(
                [
                    suffix[indices],
                    np.full(len(indices), length),
                    low[indices],
                    high[indices],
                ]
            )
        return np.hstack(matches)

    def _merged(
        self,
        text_offsets: np.ndarray,
        item: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> pa.Array:
        """Merge overlapping or adjacent matches, sorted by item and start, into hits per text."""
        is_new_hit = np.ones(len(item), bool)
        is_new_hit[1:] = (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        item = item[is_new_hit]
        start = start[is_new_hit]
        end = end[np.roll(is_new_hit, -1)]
        text_idx = _find_segment(text_offsets, start)
        base = text_offsets[text_idx]
        order = np.argsort(text_idx)
        hits = records(
            start=start - base, end=end - base, item_id=self.item_ids.take(item)
        )
        return to_list_array(text_idx[order], len(text_offsets) - 1, hits.take(order))

    def _longest_per_text(
        self,
        text_offsets: np.ndarray,
        length: np.ndarray,
        start: np.ndarray,
        item: np.ndarray,
    ) -> pa.Array:
        text_idx = _find_segment(text_offsets, start)
        best = first_per_group(1, text_idx, -length, start, item)
        start = start[best] - text_offsets[text_idx[best]]
        longest = records(
            length=length[best], start=start, item_id=self.item_ids.take(item[best])
        )
        return to_list_array(text_idx[best], len(text_offsets) - 1, longest)


def _extend_matches(
    query: SuffixArray,
    starts: np.ndarray,
    other: SuffixArray,
    other_starts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend shared windows to full matches, returning start, length and position in ``other``.

    A longer match consists of shared windows, so only the spans they cover are compared.
    """
    (query_symbols, query_positions), (other_symbols, other_positions) = (
        _extract_covered_symbols(suffix_array.symbols, window_starts, window)
        for suffix_array, window_starts in ((query, starts), (other, other_starts))
    )
    length, match_pos = longest_prefix_matches(query_symbols, other_symbols)
    matched = np.flatnonzero(length >= window)
    return (
        query_positions[matched],
        length[matched],
        other_positions[match_pos[matched]],
    )


def _extract_covered_symbols(
    symbols: np.ndarray, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the covered symbols, with each span terminated by 0, and their original positions."""
    starts = np.unique(starts)
    positions = concat_ranges(
        starts, np.minimum(np.diff(starts, append=len(symbols)), window)
    )
    span_ends = np.append(np.flatnonzero(np.diff(positions) > 1) + 1, len(positions))
    return [
        np.insert(values, span_ends, 0) for values in (symbols[positions], positions)
    ]


def _find_segment(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the items by id, deriving the number of blocks from the total text size."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), "text").distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_id in range(num_blocks):
        yield _BenchmarkBlock(
            items.filter(
                pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
            ).toArrow()
        )


def _add_terminators(
    word_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(word_ids, np.cumsum(counts), 0), lengths_to_offsets(counts + 1)


def _pick_longest_match(matches: Column) -> Column:
    ranked = transform(
        matches, lambda match: struct(-match["length"], match.alias("match"))
    )
    return array_min(ranked)["match"]


def _count_covered_words(sorted_hits: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        end = greatest(acc["end"], hit["end"])
        word_count = acc["words"] + end - greatest(acc["end"], hit["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    initial = struct(zero.alias("words"), zero.alias("end"))
    return aggregate(sorted_hits, initial, merge_hit)["words"]

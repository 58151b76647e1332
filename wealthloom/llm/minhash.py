"""Word shingles and their b-bit MinHash signatures (Li and König, 2010).

Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size
produces a single shingle, and a null or blank text produces none.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from wealthloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    records,
    rows_to_strings,
    splitmix64,
)
from wealthloom.llm.texts import NOT_WHITESPACE, Words, hash_texts

SIGNATURE_SCHEMA = "n_shingles long, signature binary"
SYMBOL_DTYPE = np.dtype("<u2")


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are dictionary-encoded, not hashed."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words.of(texts, NOT_WHITESPACE)
        padded, starts, counts = _pad_for_shingling(
            words.distinct()[1] + 1, words.counts, shingle_words
        )
        shingle_ids = np.zeros(len(starts), np.int64)
        for shift in range(shingle_words):
            shingle_ids, distinct_shingles = pd.factorize(
                shingle_ids << 32 | padded[starts + shift]
            )
        text_ids, self._members = np.divmod(
            pd.unique(segment_ids(counts) << 32 | shingle_ids), 2**32
        )
        self._sizes = np.bincount(text_ids, minlength=len(texts))
        self._offsets = lengths_to_offsets(self._sizes)
        self._marked = np.zeros(len(distinct_shingles), bool)

    def overlaps(
        self, text_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of ``text_id`` with each of ``other_ids``."""
        shingle_ids = self._members[self._offsets[text_id] : self._offsets[text_id + 1]]
        other_sizes = self._sizes[other_ids]
        self._marked[shingle_ids] = True
        is_shared = self._marked[
            self._members[concat_ranges(self._offsets[other_ids], other_sizes)]
        ]
        self._marked[shingle_ids] = False
        intersection_sizes = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(other_sizes)]
        )
        return intersection_sizes, len(shingle_ids) + other_sizes - intersection_sizes


def sign(shingle_words: int, symbols: int, bits: int, texts: pa.Array) -> pa.Array:
    """Compute each text's distinct shingle count and MinHash signature.

    Each minimum is reduced to ``bits`` bits and stored as ``SYMBOL_DTYPE``.
    """
    shingles, offsets = _distinct_shingle_hashes(texts, shingle_words)
    counts = np.diff(offsets)

    # An odd multiplier permutes the 32-bit hashes, which are already uniformly distributed.
    hashes = shingles.astype(np.uint32)
    starts = offsets[:-1][counts > 0]
    min_hashes = np.zeros((len(texts), symbols), np.uint32)
    for i, multiplier in enumerate(
        splitmix64(np.arange(symbols)).astype(np.uint32) | 1
    ):
        min_hashes[counts > 0, i] = np.minimum.reduceat(hashes * multiplier, starts)
    signatures = (
        (splitmix64(min_hashes) >> np.uint64(64 - bits))
        .astype(SYMBOL_DTYPE)
        .view(np.uint8)
    )
    return records(
        n_shingles=counts, signature=rows_to_strings(signatures).cast(pa.binary())
    )


def hashed_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return each text's distinct shingles as 64-bit hashes."""
    shingles, offsets = _distinct_shingle_hashes(texts, shingle_words)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def _distinct_shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, counts = _shingle_hashes(texts, shingle_words)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first_occurrence = np.diff(shingles, prepend=np.uint64(0)) != 0
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, NOT_WHITESPACE)
    vocabulary, word_ids = words.distinct()
    padded, starts, counts = _pad_for_shingling(
        hash_texts(vocabulary)[word_ids], words.counts, shingle_words
    )
    combined = np.uint64(0)
    for shift, multiplier in enumerate(
        splitmix64(np.arange(shingle_words)) | np.uint64(1)
    ):
        combined = combined + np.roll(padded, -shift) * multiplier
    return splitmix64(combined[starts]), counts


def _pad_for_shingling(
    words: np.ndarray, word_counts: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return the padded words, each shingle's start offset, and the shingle count per text.

    Each text is zero-padded at the end so that a short text still produces one full shingle.
    """
    padded = np.insert(words, np.repeat(np.cumsum(word_counts), shingle_words), 0)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return (
        padded,
        concat_ranges(
            lengths_to_offsets(word_counts + shingle_words)[:-1], shingle_counts
        ),
        shingle_counts,
    )

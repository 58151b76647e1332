"""Utilities for processing texts and their words as flat arrays, in size-bounded slices."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wealthloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_runs,
    splitmix64,
)

SLICE_BYTES = 2 * 2**20

_SPACE = ord(" ")


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` of text, exceeding it by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in iter_runs(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in slices to bound memory usage."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts, slice_bytes)]
        )

    return text_udf("text")


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets. A null text is treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    data, offsets = to_flat_bytes(texts)
    byte_hashes = splitmix64(concat_ranges(0, np.diff(offsets)) * 256 + data)
    return splitmix64(np.diff(np.cumsum(np.insert(byte_hashes, 0, 0))[offsets]))


def build_translation_table(byte_class: bytes, lower: bool = True) -> bytes:
    """Build a table for ``Words.of`` that maps bytes outside the regex class to spaces.

    A-Z are also lowercased if ``lower`` is set.
    """
    table = bytes(
        byte if re.match(byte_class, bytes([byte])) else _SPACE for byte in range(256)
    )
    return table.lower() if lower else table


NOT_WHITESPACE = build_translation_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_translation_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. A word is a maximal run of non-separator bytes."""

    data: np.ndarray
    text_offsets: np.ndarray
    edges: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Split ``texts`` using a table from ``build_translation_table``. Nulls have no words."""
        data, offsets = to_flat_bytes(texts)
        delimited = np.insert(data, offsets[1:], _SPACE).tobytes()
        data = np.frombuffer(delimited.translate(table), np.uint8)
        offsets = offsets + np.arange(len(offsets))
        edges = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        return cls(data, offsets, edges, np.diff(np.searchsorted(edges, offsets)) // 2)

    def values(self) -> pa.Array:
        """Return the bytes of each word."""
        words_and_separators = from_flat_bytes(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text index and its start and end byte offsets within that text."""
        text_idx = segment_ids(self.counts)
        base = self.text_offsets[text_idx]
        return text_idx, self.edges[::2] - base, self.edges[1::2] - base


def lower_case(words: pa.Array) -> pa.Array:
    """Decode and lowercase words, which must not contain spaces. Invalid UTF-8 becomes U+FFFD."""
    data, offsets = to_flat_bytes(words)
    delimited = np.insert(data, offsets[1:], _SPACE).tobytes().decode(errors="replace")
    return pc.split_pattern(pc.utf8_lower(pa.array([delimited])), " ").flatten()[:-1]


def to_code_point_offsets(
    texts: pa.Array, text_idx: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within the texts at ``text_idx`` to code point offsets."""
    data, offsets = to_flat_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    start, end = np.searchsorted(
        continuations, [offsets[text_idx], offsets[text_idx] + byte_offsets]
    )
    return byte_offsets - (end - start)

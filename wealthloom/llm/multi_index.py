"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for signatures of b-bit symbols.

Two signatures that differ in at most ``chunks * (chunk_errors + 1) - 1`` symbols must, by the
pigeonhole principle, have a chunk with at most ``chunk_errors`` mismatches. Each combination of
mismatch positions defines a *slot*, keyed by the chunk's remaining symbols. Every pair within
that Hamming radius is therefore guaranteed to share a key.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from wealthloom.llm.minhash import SYMBOL_DTYPE
from wealthloom.llm.texts import to_flat_bytes


@dataclass(frozen=True)
class MultiIndex:
    """Defines the layout of signatures and their index keys.

    The defaults suit similarity thresholds of 0.8 and above. They produce 48-bit keys, which
    rarely collide by chance even among a trillion documents.
    """

    bits: int = 12
    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_symbols):
            raise ValueError(
                "symbols have 1 to 16 bits, and a chunk more symbols than errors"
            )
        num_slots, symbols_per_key = self.slots.shape
        if num_slots << self.bits * symbols_per_key > 2**63:
            raise ValueError("a key and its slot must fit into 63 bits")

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def slots(self) -> np.ndarray:
        """The signature positions that form each slot's key."""
        symbols_per_key = self.chunk_symbols - self.chunk_errors
        chunks = np.arange(self.symbols).reshape(self.chunks, -1)
        return np.array(
            [slot for chunk in chunks for slot in combinations(chunk, symbols_per_key)]
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(self.symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (self.symbols - k)
            for k in range(self.radius + 1, self.symbols + 1)
        )

    def keys(self, signature_col: str) -> Column:
        """Return an array column of each signature's index keys, one per slot."""

        @arrow_udf("array<long>")
        def index_keys(signatures: pa.Array) -> pa.Array:
            rows = self.matrix(signatures)
            keys = np.zeros((len(rows), len(self.slots)), np.int64)
            for positions in self.slots.T:
                keys = keys << self.bits | rows[:, positions]
            keys = keys * len(self.slots) + np.arange(len(self.slots))
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * keys.shape[1], keys.ravel()
            )

        return index_keys(signature_col)

    def slot_of(self, key_col: str) -> Column:
        """Extract the slot number from an index key."""
        return col(key_col) % len(self.slots)

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row of symbols per signature."""
        return to_flat_bytes(signatures)[0].view(SYMBOL_DTYPE).reshape(-1, self.symbols)

    def joins(
        self, left: np.ndarray, right: np.ndarray, slot: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that are within the radius and share no key before ``slot``.

        A similar pair appears in many buckets, so this ensures it is only verified in the first.
        """
        mismatches = left != right
        is_candidate = mismatches.sum(axis=1, dtype=np.uint16) <= self.radius
        key_mismatches = mismatches[is_candidate][:, self.slots.T].any(axis=1)
        is_candidate[is_candidate] = key_mismatches.argmin(axis=1) >= slot[is_candidate]
        return is_candidate

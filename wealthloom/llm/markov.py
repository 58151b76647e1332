"""Second-order character Markov models of random strings and of ordinary identifiers.

Each model interpolates two chains: one over characters and one over character classes (lowercase,
uppercase, digit, punctuation). The class chain prevents an unseen word from being scored as random
just because its character sequences are rare.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from wealthloom.llm.arrays import segment_ids, concat_ranges
from wealthloom.llm.texts import to_flat_bytes

TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# A space is the start-of-token marker.
_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CLASSES)
_CLASS_SIZES = np.array([len(chars) for chars in _CLASSES])
_CLASS_OF = segment_ids(_CLASS_SIZES)
_SYMBOL_OF = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])

_PRIOR_COUNT = 20.0
_CLASS_SHARE = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log2 likelihood ratios of the random model to the ordinary model."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on the trigram counts of ``token``, labelled by the boolean ``is_random``.

        Rows with nulls are skipped and characters outside the alphabet are dropped. The size of
        the collected counts is bounded by the alphabet, regardless of the number of samples.
        With no samples, every log ratio is 0.
        """
        padded = concat(
            lit("  "), regexp_replace("token", f"[^{TOKEN_CHARACTERS}]", "")
        )
        trigram = explode(regexp_extract_all(padded, lit("(?=(...))"), 1)).alias(
            "trigram"
        )
        trigrams = samples.dropna(subset="is_random").select("is_random", trigram)
        count_table = (
            trigrams.groupBy(col("is_random").cast("int"), "trigram").count().toArrow()
        )

        counts = np.zeros((2, *[len(_ALPHABET)] * 3))
        symbols = _SYMBOL_OF[to_flat_bytes(count_table[1].combine_chunks())[0]].reshape(
            -1, 3
        )
        counts[(count_table[0].to_numpy(), *symbols.T)] = count_table[2].to_numpy()
        ordinary_probs, random_probs = map(_transition_probabilities, counts)
        return cls(np.log2(random_probs / ordinary_probs).astype(np.float32))

    def bits(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio of random to ordinary, in bits."""
        data, offsets = to_flat_bytes(tokens)
        symbols = _SYMBOL_OF[data]
        lengths = np.diff(offsets)
        positions = concat_ranges(0, lengths)
        prev2, prev1 = (np.roll(symbols, lag) * (positions >= lag) for lag in (2, 1))
        return np.bincount(
            segment_ids(lengths), self.log_ratios[prev2, prev1, symbols], len(tokens)
        )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(third | first, second), backing off to shorter contexts for sparse counts."""
    class_counts = counts
    for axis in range(3):
        class_counts = np.add.reduceat(
            class_counts, np.cumsum(_CLASS_SIZES) - _CLASS_SIZES, axis
        )
    class_probs = (
        _smooth_with_backoff(class_counts, _CLASS_SIZES / len(_ALPHABET)) / _CLASS_SIZES
    )
    class_probs = class_probs[np.ix_(_CLASS_OF, _CLASS_OF, _CLASS_OF)]
    char_probs = _smooth_with_backoff(counts, 1 / len(_ALPHABET))
    return _CLASS_SHARE * class_probs + (1 - _CLASS_SHARE) * char_probs


def _smooth_with_backoff(
    counts: np.ndarray, estimate: np.ndarray | float
) -> np.ndarray:
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        estimate = (ngram_counts + _PRIOR_COUNT * estimate) / (total + _PRIOR_COUNT)
    return estimate

"""Word-level language identification, including for code-switched text.

A word is a whitespace-delimited token that contains a letter, lowercased and reduced to its letters
and combining marks. Its features are character n-grams, prefixes, suffixes and lexicon membership.
A conditional random field (CRF) combines them with learned transitions between adjacent words.

Labels are only available per document, so training sequences are built by concatenating passages
from different documents. This lets the CRF learn both same-language and switching transitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from wealthloom.llm.arrays import (
    Incidence,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    records,
    run_start_mask,
    splitmix64,
)
from wealthloom.llm.crf import Batch, Chain, Lattice
from wealthloom.llm.sampling import stratified_sample, text_key
from wealthloom.llm.texts import (
    NOT_WHITESPACE,
    Words,
    to_code_point_offsets,
    hash_texts,
    lower_case,
    apply_text_udf,
)

UNDETERMINED = "und"

_FEATURE_BITS = range(8, 18)
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_MIN_TEXTS = 3

_PASSAGE_WORDS = 16
_SEQUENCE_WORDS = 64
_BATCHES = 32
_BATCH_WORDS_TIMES_LANGUAGES = 2**21

# The lattice stores one value per word and language, so slices shrink as languages are added.
_SLICE_BYTES_TIMES_LANGUAGES = 12 * 2**20
_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<start: long, end: long, lang: string>>"


def fit_language_model(
    documents: DataFrame, sample_bytes: int = 4 * 2**20, model_bytes: int = 32 * 2**20
) -> "LanguageModel":
    """Train a model for all languages in ``lang`` on a ``stratified_sample`` of ``sample_bytes``.

    Any number of languages is supported: the number of feature hash buckets is reduced, to a
    minimum of 256, so that the weights fit in ``model_bytes``. Rows with a null ``text`` or
    ``lang`` are ignored. If no rows remain, the model has no languages.
    """
    labelled = documents.select(text_key(), col("lang").alias("label"))
    sample = stratified_sample(documents, labelled, sample_bytes).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    texts, labels = (sample[name].combine_chunks() for name in ("text", "label"))
    return LanguageModel.fit(texts, labels, model_bytes)


def identify_languages(documents: DataFrame, model: "LanguageModel") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns, based only on the full ``text``.

    ``lang_pred`` is the language with the largest expected share of words, with ties broken
    alphabetically, and ``score`` is that share. ``segments`` holds the code point offsets of runs
    of words with the same most likely language. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Existing columns with these names
    are overwritten. Duplicate rows get the same score, and empty input returns no rows.
    """
    prediction = _predict_language(model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "segments")}
    )


def filter_by_language_score(
    documents: DataFrame, model: "LanguageModel", min_score: float = 0.5
) -> DataFrame:
    """Keep documents in which one language accounts for at least ``min_score`` of the words.

    Columns are unchanged. A model with no languages cannot score, so it only drops texts that
    contain no letters.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(model)
    return documents.filter(
        (size(prediction["segments"]) > 0) & (prediction["score"] >= min_score)
    )


def _predict_language(model: "LanguageModel") -> Column:
    slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return apply_text_udf(model.identify, _PREDICTION_SCHEMA, slice_bytes)


@dataclass(frozen=True)
class Lexicon:
    """Maps each frequent word to a hash code of the set of languages in which it is frequent."""

    words: pa.Array
    codes: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        text_ids: np.ndarray,
        lang_ids: np.ndarray,
    ) -> "Lexicon":
        """Build a lexicon from each occurrence's word and text ids, and each text's language id."""
        text_ids, word_ids = np.divmod(
            np.unique(text_ids * len(vocabulary) + word_ids), max(len(vocabulary), 1)
        )
        entries, doc_freqs = np.unique(
            [word_ids, lang_ids[text_ids]], axis=1, return_counts=True
        )
        word_ids, lang_ids = entries[:, doc_freqs >= _LEXICON_MIN_TEXTS]
        codes = np.zeros(len(vocabulary), np.uint64)
        np.add.at(codes, word_ids, splitmix64(lang_ids))
        return cls(vocabulary.filter(codes > 0), codes[codes > 0])

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's code, or 0 if it is not in the lexicon."""
        indices = pc.index_in(words, self.words).fill_null(len(self.codes)).to_numpy()
        return np.append(self.codes, np.uint64(0))[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's languages, lexicon and CRF. Takes up to 0.5 MB per language."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    chain: Chain

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: pa.Array, model_bytes: int
    ) -> "LanguageModel":
        """Train on a sample of monolingual texts."""
        encoded = labels.dictionary_encode()
        languages = tuple(encoded.dictionary.to_pylist())
        lang_ids = encoded.indices.to_numpy()
        vocabulary, word_ids, (text_ids, _, _) = _tokenize_words(texts)
        lexicon = Lexicon.of(vocabulary, word_ids, text_ids, lang_ids)
        feasible_bits = (
            bits for bits in _FEATURE_BITS if 4 * len(languages) << bits <= model_bytes
        )
        num_features = 2 ** max(feasible_bits, default=min(_FEATURE_BITS))

        rng = np.random.default_rng(0)
        passage_ids = np.cumsum(
            run_start_mask(text_ids) | (rng.random(len(word_ids)) < 1 / _PASSAGE_WORDS)
        )
        shuffled_indices = np.argsort(
            rng.permutation(len(word_ids) + 1)[passage_ids], kind="stable"
        )
        batches = []
        min_batches = len(word_ids) * len(languages) // _BATCH_WORDS_TIMES_LANGUAGES
        for indices in filter(
            len, np.array_split(shuffled_indices, max(min_batches, _BATCHES))
        ):
            batch_word_ids, feature_rows = np.unique(
                word_ids[indices], return_inverse=True
            )
            lengths = np.bincount(np.arange(len(indices)) // _SEQUENCE_WORDS)
            features = _extract_features(
                vocabulary.take(batch_word_ids), lexicon, num_features
            )
            batches.append(
                Batch(features, feature_rows, lang_ids[text_ids[indices]], lengths)
            )
        return cls(languages, lexicon, Chain.fit(batches, len(languages), num_features))

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict the language, score and segments of each text."""
        if not self.languages:
            texts = pa.nulls(len(texts), pa.string())
        vocabulary, word_ids, (text_ids, starts, ends) = _tokenize_words(texts)
        word_counts = np.bincount(text_ids, minlength=len(texts))
        marginals = self._marginals(vocabulary, word_ids, word_counts)
        expected_counts = np.column_stack(
            [np.bincount(text_ids, p, len(texts)) for p in marginals.T]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        is_start = run_start_mask(text_ids, labels)
        segments = records(
            start=to_code_point_offsets(texts, text_ids[is_start], starts[is_start]),
            end=to_code_point_offsets(
                texts, text_ids[is_start], ends[np.roll(is_start, -1)]
            ),
            lang=lang_names.take(labels[is_start]),
        )
        return records(
            lang_pred=lang_names.take(
                np.where(
                    word_counts, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            score=np.minimum(
                expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0
            ),
            segments=to_list_array(text_ids[is_start], len(texts), segments),
        )

    def _marginals(
        self, vocabulary: pa.Array, word_ids: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        if not len(word_ids):
            return np.empty((0, 1))
        scores = self.chain.scores(
            _extract_features(vocabulary, self.lexicon, self.chain.weights.shape[1])
        )
        return Lattice(
            scores, word_ids, word_counts, self.chain.transitions
        ).marginals()


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return the vocabulary, each occurrence's word id, and its text id, start and end."""
    tokens = Words.of(texts, NOT_WHITESPACE)
    distinct_tokens, token_ids = tokens.distinct()
    normalized = lower_case(distinct_tokens)
    has_non_letters = pc.invert(pc.utf8_is_alpha(normalized))
    cleaned = pc.replace_substring_regex(
        normalized.filter(has_non_letters), r"^\PL+|[^\pL\pM]+", ""
    )
    normalized = pc.replace_with_mask(normalized, has_non_letters, cleaned)

    is_word = (pc.binary_length(normalized).to_numpy() > 0)[token_ids]
    encoded = normalized.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[token_ids[is_word]]
    return encoded.dictionary, word_ids, [column[is_word] for column in tokens.places()]


def _extract_features(
    words: pa.Array, lexicon: Lexicon, num_features: int
) -> Incidence:
    """Return hashed features per word. Words are space-padded to mark prefixes and suffixes."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], padded), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(lengths)
    char_to_word = segment_ids(lengths)
    remaining_chars = offsets[char_to_word + 1] - np.arange(len(code_points))

    word_ids = np.arange(len(words))
    codes = lexicon.look_up(words)
    features = [
        (word_ids, splitmix64(codes)),
        (word_ids[codes > 0], hash_texts(words.filter(codes > 0))),
    ]
    ngram_hashes = np.ones(len(code_points), np.uint64)
    for n in range(1, _LONGEST_AFFIX + 2):
        ngram_hashes = (ngram_hashes + np.roll(code_points, 1 - n)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if n <= _LONGEST_NGRAM:
            starts = np.flatnonzero(
                remaining_chars >= n if n > 1 else code_points != ord(" ")
            )
        else:
            is_long_enough = lengths >= n
            starts = np.concatenate(
                [offsets[:-1][is_long_enough], offsets[1:][is_long_enough] - n]
            )
        features.append((char_to_word[starts], ngram_hashes[starts]))

    row_indices = np.concatenate([rows for rows, _ in features], dtype=np.int32)
    col_indices = np.concatenate([hashes for _, hashes in features]) >> np.uint64(
        65 - num_features.bit_length()
    )
    return Incidence(
        row_indices, col_indices.astype(np.int32), (len(words), num_features)
    )

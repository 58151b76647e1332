"""Score texts for several categories of toxicity with a classifier chain.

Features are built from a text's words, word stems and punctuation sequences. Term presence is a
binary feature, so a single insult is not diluted in a long document. Additional features flag
high term density and repetition, for terms that are harmless when used occasionally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from wealthloom.llm.arrays import (
    Incidence,
    to_list_array,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from wealthloom.llm.classifier_chain import Link, fit_chain, predict_chain
from wealthloom.llm.sampling import stratified_sample, text_key
from wealthloom.llm.texts import (
    LETTERS_AND_DIGITS,
    Words,
    build_translation_table,
    hash_texts,
    lower_case,
    apply_text_udf,
)

_PUNCTUATION = build_translation_table(rb"[!-/:-@\[-`{-~]")
_STEM_LENGTHS = (3, 5, 7)
_WORDS_PER_DENSE_TERM = 400

# The low bits of a feature ID encode its level: present, dense, or both dense and repeated.
_TERM_MASK = ~3

_LABEL_VALUES = {"0": 0.0, "1": 1.0, "?": np.nan}


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_bytes: int = 16 * 2**20,
    num_folds: int = 5,
    min_g_statistic: float = 16.0,
) -> "ToxicityModel":
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in that order.

    Training samples at most ``sample_bytes`` of text, split equally across label combinations
    and reweighted to their true frequencies. Each classifier uses the features whose G statistic
    is at least ``min_g_statistic``. A null label is unknown for that category only, and conflicting
    labels for a ``doc_id`` resolve to 1. A category with no examples is never predicted.
    """
    label_codes = (
        coalesce(F.max(col(name).cast("boolean")).cast("int").cast("string"), lit("?"))
        for name in categories
    )
    combinations = labels.groupBy("doc_id").agg(concat(*label_codes).alias("label"))
    labelled = documents.select("doc_id", text_key()).join(combinations, "doc_id")
    sample = (
        stratified_sample(documents, labelled, sample_bytes)
        .select(
            "label",
            "draw",
            "weight",
            apply_text_udf(_feature_lists, "array<long>").alias("features"),
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )

    feature_lists = sample["features"].combine_chunks()
    encoded = feature_lists.flatten().dictionary_encode()
    row_indices = segment_ids(feature_lists.value_lengths().to_numpy()).astype(np.int32)
    features = Incidence(
        row_indices,
        encoded.indices.to_numpy(),
        (len(feature_lists), len(encoded.dictionary)),
    )
    is_recurring = np.bincount(features.column, minlength=features.shape[1]) > 1

    label_values = [
        _LABEL_VALUES[code] for label in sample["label"].to_pylist() for code in label
    ]
    sample_weights = sample["weight"].to_numpy()
    links = fit_chain(
        features.columns(is_recurring),
        np.reshape(label_values, (-1, len(categories))),
        sample_weights * len(sample_weights) / max(sample_weights.sum(), 1),
        sample["draw"].to_numpy() % num_folds,
        min_g_statistic,
    )
    is_selected = np.any([link.weights != 0 for link in links], axis=0)
    links = [Link(link.weights[is_selected], link.carried) for link in links]
    vocabulary = encoded.dictionary.filter(is_recurring).filter(is_selected)
    return ToxicityModel(tuple(categories), vocabulary, links)


def score_toxicity(documents: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Add or replace a ``<category>_score`` probability column for each category.

    Each text is scored in full and independently, so duplicate rows get the same scores. Null or
    blank text scores 0, and an empty input returns an empty DataFrame.
    """
    scores = apply_text_udf(model.predict, "array<double>")
    return documents.withColumns(
        {f"{name}_score": scores[index] for index, name in enumerate(model.categories)}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one link per category, over the hashed features in ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    links: list[Link]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a list of per-category probabilities for each text."""
        features = _vocabulary_features(texts, self.vocabulary)
        has_text = (
            pc.match_substring_regex(texts, r"\S").fill_null(False).to_numpy(False)
        )
        scores = predict_chain(self.links, features) * has_text[:, None]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.links), scores.ravel()
        )


def _feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, feature_ids = _features(texts)
    return to_list_array(text_indices, len(texts), pa.array(feature_ids))


def _vocabulary_features(texts: pa.Array, vocabulary: pa.Array) -> Incidence:
    text_indices, feature_ids = _features(
        texts, pc.bit_wise_and(vocabulary, _TERM_MASK).unique()
    )
    columns = pc.index_in(feature_ids, vocabulary).fill_null(-1).to_numpy()
    return Incidence(
        text_indices[columns >= 0], columns[columns >= 0], (len(texts), len(vocabulary))
    )


def _features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted text indices and their feature IDs, limited to hashed ``terms`` if given."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    punct = Words.of(texts, _PUNCTUATION)
    (unique_words, word_ids), (unique_punct, punct_ids) = (
        words.distinct(),
        punct.distinct(),
    )
    # A trailing space distinguishes a whole word from a stem with the same letters.
    terminated = pc.binary_join_element_wise(lower_case(unique_words), " ", "")
    forms = [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS),
    ]
    term_groups = [(form, word_ids, words.counts) for form in forms] + [
        (unique_punct, punct_ids, punct.counts)
    ]
    term_hashes = [
        pa.array(
            splitmix64(hash_texts(values) + np.uint64(group_index)).view(np.int64)
            & _TERM_MASK
        )
        for group_index, (values, _, _) in enumerate(term_groups)
    ]
    if terms is None:
        terms = pa.concat_arrays(term_hashes).unique()

    pairs = []
    for values, (_, token_ids, counts) in zip(term_hashes, term_groups):
        term_indices = pc.index_in(values, terms).fill_null(-1).to_numpy()[token_ids]
        matched = np.flatnonzero(term_indices >= 0)
        pairs.append(
            np.searchsorted(np.cumsum(counts), matched, side="right") << 32
            | term_indices[matched]
        )
    pairs, term_counts = np.unique(np.concatenate(pairs), return_counts=True)
    text_indices, term_indices = np.divmod(pairs, 2**32)

    is_dense = term_counts * _WORDS_PER_DENSE_TERM >= words.counts[text_indices]
    levels = 1 + is_dense.astype(int) + (is_dense & (term_counts > 1))
    return np.repeat(text_indices, levels), concat_ranges(0, levels) + np.repeat(
        terms.to_numpy()[term_indices], levels
    )

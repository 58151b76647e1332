"""Validate every report column against a Python reference, for any corpus with unique IDs."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, personal_values
from tests.llm.corpora import read_rows
from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm import languages, queries, toxicity
from wealthloom.llm.corpus import SHARDS, read_table


def read_texts(folder):
    return dict(read_rows(folder, "documents", "doc_id", "text"))


def collect_by_doc_id(report_df, folder):
    rows = collect_rows(report_df)
    assert sorted(row[0] for row in rows) == sorted(read_texts(folder))
    return {doc_id: values for doc_id, *values in rows}


def check_pseudonymised_documents(spark, folder):
    actual = collect_by_doc_id(queries.pseudonymised_documents(spark, folder), folder)
    for doc_id, original in read_texts(folder).items():
        text, count = actual[doc_id]
        assert (text is None) == (original is None)
        assert count == len(
            personal_values.extract_pseudonyms(original or "", text or "")
        )


def check_toxic_documents(spark, folder):
    """Verify scores by summing each chained classifier's feature weights for each document."""
    labels_df = read_table(spark, folder, "labels").selectExpr(
        "*", "quality = 0 AS spam"
    )
    model = toxicity.fit_toxicity(
        read_table(spark, folder, "documents"), labels_df, ["spam", "toxic"]
    )
    vocabulary = model.vocabulary.to_pylist()
    expected = []
    for doc_id, text in read_texts(folder).items():
        features, chain_scores = set(
            toxicity._features(pa.array([text], pa.string()))[1]
        ), [1.0]
        for link in model.links:
            text_logit = sum(
                w for term, w in zip(vocabulary, link.weights) if term in features
            )
            chain_scores.append(
                0.5 + 0.5 * math.tanh((text_logit + link.carried @ chain_scores) / 2)
            )
        _, spam, toxic = chain_scores if (text or "").strip() else [0.0] * 3
        expected.append((doc_id, toxic >= 0.5, toxic, spam))
    assert_rows(queries.toxic_documents(spark, folder), expected)


def check_source_mix(spark, folder):
    documents = read_rows(folder, "documents", "doc_id", "text", "source")
    totals = Counter()
    sizes = {
        doc_id: len(brute_force.utf8(text).split()) for doc_id, text, _ in documents
    }
    for doc_id, _, source in documents:
        totals[source] += sizes[doc_id]
    weights = dict(
        zip(sorted(totals, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    targets, budget = {}, totals.total()
    while weights:
        shares = {
            name: Fraction(budget * weights[name], sum(weights.values()))
            for name in weights
        }
        capped = {
            name: 3 * totals[name]
            for name in weights
            if shares[name] > 3 * totals[name]
        }
        targets.update(capped or shares)
        weights = {name: weights[name] for name in weights.keys() - targets}
        budget -= sum(capped.values())

    actual = collect_by_doc_id(queries.source_mix(spark, folder), folder)
    sampled_words = Counter()
    for doc_id, _, source in documents:
        size, source_size, target, words, copies = actual[doc_id]
        assert (size, source_size, words) == (
            sizes[doc_id],
            totals[source],
            size * copies,
        )
        assert target == pytest.approx(targets[source]) and 0 <= copies <= 3
        sampled_words[source] += words
    for name in totals:
        max_size = max(
            sizes[doc_id] for doc_id, _, source in documents if source == name
        )
        assert abs(sampled_words[name] - targets[name]) <= max_size / 2


def check_balanced_shards(spark, folder):
    texts = read_texts(folder)
    actual = collect_by_doc_id(queries.balanced_shards(spark, folder), folder)
    sorted_ids = sorted(actual, key=lambda doc_id: actual[doc_id][3:5])
    counts, totals = Counter(), Counter()
    for doc_id in sorted_ids:
        data, shard = brute_force.utf8(texts[doc_id]), actual[doc_id][3]
        assert actual[doc_id] == [
            len(data) + 16,
            crc32(data),
            "bytes",
            shard,
            counts[shard],
            None,
        ]
        counts[shard] += 1
        totals[shard] += len(data) + 16

    assert len(list(groupby(sorted_ids, texts.get))) == len(set(texts.values()))
    max_size = max(size for size, *_ in actual.values())
    assert set(totals) <= set(range(SHARDS))
    assert all(
        abs(totals[shard] - totals.total() / SHARDS) <= max_size
        for shard in range(SHARDS)
    )


def check_document_languages(spark, folder):
    """Refit on the training split and verify predictions with log-space forward-backward."""
    texts = read_texts(folder)
    actual = collect_by_doc_id(queries.document_languages(spark, folder), folder)
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 4 == 2}
    train_df = read_table(spark, folder, "documents").filter(
        f"doc_id NOT IN {tuple(held_out)}"
    )
    model = languages.fit_language_model(train_df)
    logsumexp = np.logaddexp.reduce
    transitions = model.chain.transitions
    n_features = model.chain.weights.shape[1]
    for doc_id, text in texts.items():
        if not any(map(str.isalpha, text or "")):
            assert actual[doc_id] == [doc_id in held_out, "und", 0]
            continue
        vocabulary, word_ids, _ = languages._tokenize_words(pa.array([text]))
        scores = model.chain.scores(
            languages._extract_features(vocabulary, model.lexicon, n_features)
        )[word_ids]
        forward = [scores[0]]
        backward = [np.zeros(len(transitions))]
        for forward_emission, backward_emission in zip(scores[1:], scores[:0:-1]):
            forward.append(
                logsumexp(forward[-1][:, None] + transitions) + forward_emission
            )
            backward.append(
                logsumexp(transitions + backward_emission + backward[-1], axis=1)
            )
        mean_probs = np.exp(
            np.add(forward, backward[::-1]) - logsumexp(forward[-1])
        ).mean(axis=0)
        language = model.languages[mean_probs.argmax()]
        assert actual[doc_id] == [
            doc_id in held_out,
            language,
            pytest.approx(mean_probs.max()),
        ]

"""The insults and threats here are nonsense words, made up for the tests."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support.compare import collect_rows
from wealthloom.llm.arrays import Incidence
from wealthloom.llm.classifier_chain import fit_chain, predict_chain
from wealthloom.llm.toxicity import fit_toxicity, score_toxicity

CATEGORIES = ["insult", "threat", "toxic"]


def fit_test_chain(feature_mask, labels, min_evidence):
    features = Incidence(*np.nonzero(feature_mask), feature_mask.shape)
    num_rows = len(feature_mask)
    labels = np.transpose(labels).astype(float)
    return features, fit_chain(
        features, labels, np.ones(num_rows), np.arange(num_rows) % 4, min_evidence
    )


def test_chained_classifier_learns_from_upstream_probability():
    feature_mask = np.random.default_rng(0).random((400, 1)) < 0.5

    features, classifiers = fit_test_chain(
        feature_mask, [feature_mask[:, 0], ~feature_mask[:, 0]], min_evidence=16
    )

    assert not classifiers[1].weights.any()
    assert np.array_equal(
        predict_chain(classifiers, features)[:, 1] > 0.5, ~feature_mask[:, 0]
    )


def test_overfitted_classifier_gets_low_downstream_weight():
    random_labels = np.random.default_rng(0).random(400) < 0.5

    features, classifiers = fit_test_chain(
        np.eye(400, dtype=bool), [random_labels, random_labels], min_evidence=0
    )

    assert np.array_equal(
        predict_chain(classifiers, features)[:, 0] > 0.5, random_labels
    )
    assert abs(classifiers[1].carried[1]) < 1


@pytest.fixture(scope="module")
def labelled():
    generator = TextGenerator(9)
    texts = []
    labels = []
    for doc_id in range(900):
        has_insult = generator.random() < 0.15
        has_threat = generator.random() < 0.1
        words = (
            generator.words(60)
            + [f"Grubz{generator.prose(1)}!"] * has_insult
            + ["smazh"] * has_threat
        )
        generator.shuffle(words)
        texts.append((doc_id, " ".join(words)))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def model(spark, documents_of, labelled):
    texts, labels = labelled
    training_labels = [
        *labels[:600],
        labels[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (-1, 1, None, 1),
    ]
    labels_df = spark.createDataFrame(
        training_labels, "doc_id long, insult int, threat int, toxic int"
    )
    return fit_toxicity(
        documents_of([*texts, (-1, None), texts[0]]), labels_df, CATEGORIES
    )


def test_predicts_all_categories_on_held_out_documents(documents_of, labelled, model):
    texts, labels = labelled

    scored = score_toxicity(documents_of(texts[600:]), model)

    predictions = scored.selectExpr(
        "doc_id", *(f"int({category}_score > 0.5)" for category in CATEGORIES)
    )
    assert len(set(collect_rows(predictions)) & set(labels)) >= 297


def test_edge_cases_are_not_flagged_and_long_texts_are_not_truncated(
    documents_of, model
):
    long_text = TextGenerator(10).prose(30_000)
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (1, long_text),
        (2, f"{long_text} GRUBZED smazh"),
    ]

    scores = collect_rows(
        score_toxicity(documents_of(rows), model)["doc_id", "text", "toxic_score"]
    )

    assert len(scores) == len(rows)
    assert [doc_id for doc_id, _, score in scores if score > 0.5] == [2]
    assert all(score == 0 for _, text, score in scores if not (text or "").strip())

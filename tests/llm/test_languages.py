import itertools

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator
from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm.crf import Lattice
from wealthloom.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from wealthloom.llm.sampling import stratified_sample, text_key


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for rows in filter(len, np.split(np.arange(16), np.cumsum(lengths))):
        paths = np.array(list(itertools.product(range(3), repeat=len(rows))))
        edges = paths[:, :-1], paths[:, 1:]
        weight = np.exp(
            scores[rows, paths].sum(axis=1) + transitions[edges].sum(axis=1)
        )[:, None]
        np.add.at(marginals, (rows, paths), weight / weight.sum())
        np.add.at(transition_counts, edges, weight / weight.sum())

    lattice = Lattice(scores, np.arange(16), lengths, transitions)

    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.expected_transitions() == pytest.approx(transition_counts)


@pytest.fixture(scope="module")
def model(documents_of):
    generator = TextGenerator(13)
    rows = [
        (None, generator.prose(80, lang), lang) for lang in SYLLABLES for _ in range(60)
    ]
    rows += [
        (1, None, "north"),
        (2, generator.prose(9), None),
        (3, "", "south"),
        rows[0],
    ]
    return fit_language_model(documents_of(rows))


def test_self_transitions_have_highest_weight(model):
    assert model.languages == ("east", "north", "south")
    assert model.chain.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_predicts_language_of_held_out_texts_regardless_of_label(documents_of, model):
    generator = TextGenerator(14)
    expected = list(enumerate(list(SYLLABLES) * 30))
    rows = [
        (doc_id, generator.prose(4, lang).upper(), "north") for doc_id, lang in expected
    ]

    assert_rows(
        identify_languages(documents_of(rows), model)["doc_id", "lang_pred"], expected
    )


def test_segments_code_switched_text_at_language_boundaries(documents_of, model):
    generator = TextGenerator(15)
    word_counts = {"south": 6, "east": 3, "north": 11}
    segments = [
        (lang, generator.prose(count, lang)) for lang, count in word_counts.items()
    ]
    text = " — 42 ".join(segment for _, segment in segments)

    row = identify_languages(documents_of([(1, text)]), model).first()

    assert [
        (span.lang, text[span.start : span.end]) for span in row.segments
    ] == segments
    assert (row.lang_pred, row.score) == ("north", pytest.approx(0.55, abs=0.03))


def test_non_alphabetic_texts_are_undetermined_and_long_texts_not_truncated(
    documents_of, model
):
    generator = TextGenerator(16)
    long_text = f"{generator.prose(9_000)} {generator.prose(11_000, 'south')}"
    texts = [*EDGE_CASE_TEXTS * 2, "́", "漢字", long_text]

    predictions_df = identify_languages(
        documents_of((None, text) for text in texts), model
    )

    rows = collect_rows(predictions_df["text", "lang_pred", "score"])
    assert len(rows) == len(texts)
    for text, language, score in rows:
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
        assert score <= 1 and (text != long_text or language == "south")


def test_drops_documents_without_majority_language(documents_of, model):
    generator = TextGenerator(17)
    mixed_text = " ".join(generator.prose(20, lang) for lang in SYLLABLES)
    docs_df = documents_of(enumerate([generator.prose(5), mixed_text, None, "1 2"]))

    assert_rows(
        filter_by_language_score(docs_df, model)["doc_id", "score"], [(0, "extra")]
    )
    assert_rows(
        filter_by_language_score(docs_df, fit_language_model(docs_df)).select("doc_id"),
        [(0,), (1,)],
    )


def test_fits_hundreds_of_languages_when_texts_exceed_sample_budget(documents_of):
    def generate_text(lang_index, n_words):
        letters = [chr(0x4E00 + 3 * lang_index + i) for i in range(3)]
        return " ".join(
            "".join(generator.choices(letters, k=3)) for _ in range(n_words)
        )

    generator = TextGenerator(19)
    expected = [(i, f"l{i}") for i in range(300)]
    rows = [
        (None, generate_text(i, 9 if i else 5_000), lang)
        for i, lang in expected
        for _ in range(3)
    ]

    model = fit_language_model(
        documents_of(rows), sample_bytes=2**20, model_bytes=8 * 2**20
    )

    assert model.chain.weights.nbytes <= 8 * 2**20
    held_out_df = documents_of((i, generate_text(i, 20)) for i, _ in expected)
    assert_rows(identify_languages(held_out_df, model)["doc_id", "lang_pred"], expected)


def test_stratified_sample_is_bounded_and_truncates_only_oversized_texts(documents_of):
    rows = [(n, f"{n:036}", "rare" if n < 3 else "common") for n in range(2_000)]
    docs_df = documents_of([*rows, *[rows[5]] * 1_000, (1, "x" * 9_000, "rare")])
    labels_df = docs_df.select(text_key(), docs_df["lang"].alias("label"))

    sample_df = stratified_sample(docs_df, labels_df, max_bytes=10_000)

    grouped = sample_df.selectExpr("label", "length(text) AS size", "weight").groupBy(
        "label", "size"
    )
    assert_rows(
        grouped.count(), [("common", 36, 50), ("rare", 36, 3), ("rare", 1_186, 1)]
    )
    assert_rows(
        sample_df.groupBy("label").sum("weight"), [("common", 1_997.0), ("rare", 4.0)]
    )

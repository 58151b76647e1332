import os
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support.compare import assert_rows, collect_rows
from tests.support.query_plans import physical_plan
from wealthloom.llm import decontamination
from wealthloom.llm.decontamination import (
    decontaminate,
    longest_matches,
    mark_contamination,
)
from wealthloom.llm.suffix_array import SuffixArray, longest_prefix_matches

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 3]), max_size=50).map(
    lambda s: [*s, 0]
)


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_suffix_array_search_finds_all_substring_occurrences(symbols, pattern):
    index = SuffixArray(np.array(symbols))

    actual = {
        (suffix, matches.length, start)
        for matches in index.search(SuffixArray(np.array(pattern)))
        for suffix, low, high in zip(matches.suffix, matches.low, matches.high)
        for start in index.order[low:high]
    }

    assert actual == {
        (suffix, length, start)
        for suffix in range(len(pattern))
        for length in range(1, pattern.index(0, suffix) - suffix + 1)
        for start in range(len(symbols))
        if symbols[start : start + length] == pattern[suffix : suffix + length]
    }


@settings(deadline=None, max_examples=300)
@given(SYMBOLS, SYMBOLS)
def test_longest_prefix_matches_returns_first_occurrence_per_suffix(patterns, symbols):
    for suffix, match in enumerate(
        zip(*longest_prefix_matches(np.array(patterns), np.array(symbols)))
    ):
        query = patterns[suffix : patterns.index(0, suffix)]
        candidates = (symbols[start:] for start in range(len(symbols)))
        lengths = [
            len(os.path.commonprefix([query, candidate])) for candidate in candidates
        ]
        assert (
            match == (max(lengths), lengths.index(max(lengths)))
            or match[0] == max(lengths) == 0
        )


@pytest.mark.parametrize("word", ["w{}", "same"])
def test_runtime_scales_roughly_linearly_with_match_length(word):
    def measure_cpu_time(n_words):
        text = " ".join(map(word.format, range(n_words)))
        block = decontamination._BenchmarkBlock(
            pa.table({"item_id": ["a"], "text": [text]})
        )
        start_time = time.process_time()
        result = block.hits(10, pa.array([f"own {text}"]))[0].as_py()
        assert result["longest"] == [{"length": n_words, "start": 1, "item_id": "a"}]
        return time.process_time() - start_time

    assert measure_cpu_time(80_000) < 32 * measure_cpu_time(10_000)


@pytest.fixture(scope="module")
def leaks():
    generator = TextGenerator(3)
    latin = generator.words(30)
    cyrillic = generator.words(12, "east")
    benchmark = [
        (10, " ".join(latin)),
        (9, " ".join(latin[5:20] + cyrillic)),
        (2, "Two words"),
        (3, ""),
    ]
    benchmark += [(4, None), (None, "ab " * 12), (2, "Two words"), (2, "É")]
    texts = [
        " ".join(latin[:9]),
        " ".join(latin[9:19]),
        "; ".join(latin).upper(),
        " ".join([*latin[:10], "gap", *latin[15:], "two", "TWO_words"]),
        " ".join(cyrillic[:10]),
        " ".join(cyrillic[:10]).upper(),
        "two",
        "words é",
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate(texts), (2, texts[2]), (None, texts[1])], benchmark


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_edge_cases_match_brute_force_across_block_sizes(
    table_of, documents_of, leaks, block_bytes, monkeypatch
):
    captured = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: captured.append(df) or materialize(df),
    )
    documents, benchmark = leaks

    marked_df = mark_contamination(
        documents_of(documents), table_of("benchmark", benchmark), 10, block_bytes
    )

    item_ids = "sort_array(array_distinct(hits.item_id))"
    summary_exprs = [
        f"size({item_ids})",
        f"sha2(array_join({item_ids}, ','), 256)",
        "n_hit > 0",
    ]
    assert_rows(
        marked_df.selectExpr("doc_id", "n_words", "n_hit", *summary_exprs),
        brute_force.benchmark_overlap(documents, benchmark),
    )
    assert_rows(
        marked_df.select("doc_id", "longest.*"),
        brute_force.find_longest_matches(*leaks),
    )
    assert not any("text" in df.schema.simpleString() for df in captured)


def test_drops_only_contaminated_documents_without_shuffle(
    table_of, documents_of, leaks
):
    docs_df = documents_of(leaks[0])

    clean_df = decontaminate(docs_df, table_of("benchmark", leaks[1]))

    assert clean_df.columns == docs_df.columns
    assert physical_plan(clean_df).count("Exchange") == physical_plan(docs_df).count(
        "Exchange"
    )
    contaminated_ids = {1, 2, 3, 4, 16, None}
    assert_rows(
        clean_df,
        [row for row in collect_rows(docs_df) if row[0] not in contaminated_ids],
    )


def test_longest_matches_returns_first_occurrence_per_item_suffix(
    table_of, documents_of
):
    generator = TextGenerator(4)
    documents = [(i, generator.choices("abc", k=30)) for i in range(12)]
    benchmark = [(i, generator.choices("abcd", k=15)) for i in range(4)]
    expected = []
    for item_id, item in benchmark:
        for start in range(len(item)):
            neg_length, *location = min(
                (
                    -len(os.path.commonprefix([item[start:], words[offset:]])),
                    doc_id,
                    offset,
                )
                for doc_id, words in documents
                for offset in range(len(words))
            )
            expected += [(str(item_id), start, -neg_length, *location)] * (
                neg_length <= -2
            )

    matches_df = longest_matches(
        documents_of([(doc_id, " ".join(words)) for doc_id, words in documents]),
        table_of(
            "benchmark", [(item_id, " ".join(words)) for item_id, words in benchmark]
        ),
        min_words=2,
    )

    assert_rows(matches_df, expected)

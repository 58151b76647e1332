import os
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support.compare import assert_rows
from wealthloom.llm.fragments import Fragments
from wealthloom.llm.previous_factors import longest_previous_factors
from wealthloom.llm.repeats import TaskLimits, remove_repeats

TINY_SIZES = TaskLimits(
    shard_bytes=700, census_bytes=9_000, bucket_suffixes=4_000, crowded_windows=40
)
LOW_FAN_OUT_SIZES = replace(TINY_SIZES, fan_out=4)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 0, 1, 255]), min_size=100, max_size=100),
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 6)), max_size=40),
    st.integers(1, 30),
    st.integers(1, 30),
)
def test_longest_previous_factors_match_pairwise_comparison(
    data, suffixes, depth, min_length
):
    starts, positions = np.array(suffixes, np.int64).reshape(-1, 2).T
    texts = [
        (bytes(data[start : start + depth]), position) for start, position in suffixes
    ]
    longest_matches = [
        max(
            [
                0,
                *(
                    len(os.path.commonprefix([text, other]))
                    for other, other_position in texts
                    if other_position < position
                ),
            ]
        )
        for text, position in texts
    ]

    factors = longest_previous_factors(
        np.uint8(data), starts, depth, positions, min_length
    )

    assert factors.tolist() == [
        length if length >= min_length else 0 for length in longest_matches
    ]


def test_removes_repeats_and_keeps_first_occurrence(documents_of):
    rows = [
        (2, "xxABCDEyyBCDEF"),
        (1, "ABCDEF"),
        (3, "ABCD ABCD"),
        (0, "Q" * 8),
        (4, "ABCDE" * 2),
    ]

    result = remove_repeats(documents_of(rows), length=5)

    assert_rows(
        result.selectExpr("doc_id", "text", "removed.start", "removed.end"),
        [
            (0, "QQQQQQQQ", [], []),
            (1, "ABCDEF", [], []),
            (2, "xxyy", [2, 9], [7, 14]),
            (3, "ABCD ABCD", [], []),
            (4, "", [0], [10]),
        ],
    )


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, TaskLimits()),
        (50, TINY_SIZES),
        (7, TINY_SIZES),
        (1, TINY_SIZES),
        (50, LOW_FAN_OUT_SIZES),
        (7, LOW_FAN_OUT_SIZES),
    ],
)
def test_edge_cases_and_frequent_passages_match_brute_force(
    documents_of, length, sizes
):
    generator = TextGenerator(1)
    passage = generator.prose(20, "south")
    short_passage = generator.prose(6)
    texts = [
        f"{generator.prose(9)} {passage[i % 30 :]} {generator.prose(9)}"
        for i in range(80)
    ]
    texts += (
        EDGE_CASE_TEXTS * 2
        + [passage] * 30
        + [
            "q" * 49,
            "q" * 50,
            "q" * 51,
            short_passage,
            short_passage * 2,
            short_passage,
        ]
    )
    generator.shuffle(texts)
    rows = list(enumerate(texts, -20))
    rows += [
        rows[0],
        (rows[1][0], passage),
        (None, passage),
        (None, "z" * 60),
        (None, "z" * 60),
    ]
    generator.shuffle(rows)

    result = remove_repeats(documents_of(rows), length, sizes)

    summary_exprs = [
        "n_bytes",
        "n_bytes - length(kept)",
        "size(removed)",
        "sha2(kept, 256)",
    ]
    assert_rows(
        result.selectExpr("doc_id", *summary_exprs),
        brute_force.find_repeated_passages(rows, length),
    )


def test_shard_with_repeated_passage_emits_each_window_once():
    passage = TextGenerator(2).prose(40).encode()
    data = np.frombuffer(passage * 500, np.uint8)
    offsets = np.arange(501) * len(passage)
    fragments = Fragments.of(data, offsets, np.arange(500)[::-1], 50)

    emitted, _ = fragments.first_copies()[0].scatter().first_copies()

    assert len(set(emitted.anchor)) == len(emitted.start) == len(passage) - 49
    assert set(emitted.doc_id) == {0}

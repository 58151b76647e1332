import itertools
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_VECTORS, clustered_vectors
from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm import blocks
from wealthloom.llm.hard_negatives import mine_hard_negatives
from wealthloom.llm.inverted_multi_index import MultiIndexSettings, multi_sequence

# Force three search passes over many blocks and lanes with only a few hundred rows.
SMALL_SETTINGS = MultiIndexSettings(
    sample_size=100, cell_rows=4, block_rows=50, block_queries=7, first_sweep_rows=8
)
DESCENDING_LISTS = st.lists(st.integers(-9, 9), min_size=1, max_size=6).map(
    lambda v: sorted(v)[::-1]
)


def every_nth_vector(n):
    return col("vec_id") % n == 0


def count_scored_rows(tiles):
    probed_dfs = (
        df.select(explode("cells").alias("cell")).join(df, "cell") for df in tiles
    )
    return sum(df.count() for df in probed_dfs)


@pytest.fixture
def tiles(monkeypatch):
    """Capture the DataFrame of indexed rows and queries built for each search pass."""
    captured, original = [], blocks.tiles
    monkeypatch.setattr(
        blocks, "tiles", lambda *args: captured.append(original(*args)) or captured[-1]
    )
    return captured


@given(DESCENDING_LISTS, DESCENDING_LISTS)
def test_multi_sequence_yields_each_cell_once_by_descending_sum(first, second):
    cells = list(multi_sequence(first, second))

    assert sorted(cells) == list(
        itertools.product(range(len(first)), range(len(second)))
    )
    sums = [first[row] + second[column] for row, column in cells]
    assert sums == sorted(sums, reverse=True)


@pytest.mark.parametrize(
    "settings", [SMALL_SETTINGS, MultiIndexSettings()], ids=["small", "default"]
)
def test_triplets_match_brute_force_with_ties_duplicates_and_edge_cases(
    table_of, settings
):
    vectors = clustered_vectors(300, 7, clusters=9, spread=0.2)
    vectors += [
        [round(x) for x in vector]
        for vector in clustered_vectors(100, 7, 3, spread=0.8)
    ]
    vectors += [vectors[0]] * 150 + EDGE_CASE_VECTORS * 10
    rows = [(i - 20, vector, i % 3) for i, vector in enumerate(vectors)]
    rows += [
        *rows[:30],
        (0, vectors[9], 1),
        (None, vectors[1], 1),
        (1_000, vectors[2], None),
    ]
    rows += [(1_010, vectors[3], 77), (1_020, [1.0], 88), (1_021, [-1.0], 88)]

    triplets_df = mine_hard_negatives(
        table_of("embeddings", rows), every_nth_vector(10), settings=settings
    )

    expected = list(brute_force.hard_negatives(rows, 10))
    assert len(expected) > 2_000
    assert_rows(triplets_df, expected)


def test_score_window_bounds_are_inclusive_and_exact(table_of):
    scores = {1: 110, 2: 100, 3: 99, 4: 33, 5: 32}
    rows = [
        (0, [1.0], 0),
        *((key, [score], int(key > 1)) for key, score in scores.items()),
    ]

    triplets_df = mine_hard_negatives(
        table_of("embeddings", rows), every_nth_vector(100), scale=1
    )

    assert_rows(triplets_df, [(0, 1, 1, 3, 110, 99), (0, 1, 2, 4, 110, 33)])


def test_scores_are_exact_beyond_double_precision(table_of):
    vectors = [
        [x * 2**21, 1 / 256, x] for x, *_ in clustered_vectors(40, 2, clusters=40)
    ]
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)]

    expected = list(brute_force.hard_negatives(rows, 5))
    assert any(float(score) != score for *_, score in expected)
    assert_rows(
        mine_hard_negatives(table_of("embeddings", rows), every_nth_vector(5)), expected
    )


def test_early_termination_prunes_most_cells(table_of, tiles):
    vectors = clustered_vectors(20_000, 4, clusters=20_000)
    rows = [(i, vector, i % 3) for i, vector in enumerate(vectors)]
    settings = MultiIndexSettings(cell_rows=4, first_sweep_rows=256)

    triplets_df = mine_hard_negatives(
        table_of("embeddings", rows), every_nth_vector(1_000), settings=settings
    )

    assert_rows(triplets_df, brute_force.hard_negatives(rows, 1_000))
    assert count_scored_rows(tiles) < 0.1 * 2 * 20 * len(rows)


def test_rare_label_search_stops_after_finding_all_positives(table_of, tiles):
    centroids = clustered_vectors(7_000, 4, clusters=7_000)
    labelled_vectors = [
        ([x + 0.01 * member for x in centroid], label)
        for label, centroid in enumerate(centroids)
        for member in range(label % 5 + 1)
    ]
    rows = [
        (i, [x / math.hypot(*vector) for x in vector], label)
        for i, (vector, label) in enumerate(labelled_vectors)
    ]
    settings = MultiIndexSettings(cell_rows=4, first_sweep_rows=256)

    triplets_df = mine_hard_negatives(
        table_of("embeddings", rows), every_nth_vector(1_001), settings=settings
    )

    assert_rows(triplets_df, brute_force.hard_negatives(rows, 1_001))
    assert count_scored_rows(tiles) < 0.1 * 2 * 21 * len(rows)


def test_skewed_cell_and_its_queries_are_split_across_tasks(table_of, tiles):
    vectors = clustered_vectors(600, 6, clusters=1, spread=0.004)
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)]
    settings = MultiIndexSettings(max_centres=1, block_rows=50, block_queries=20)

    mine_hard_negatives(
        table_of("embeddings", rows), every_nth_vector(3), settings=settings
    )

    for df in tiles:
        assert (
            max(collect_rows(df.groupBy("block", "lane").count().select("count")))[0]
            < 120
        )


def test_returns_empty_result_without_anchors(table_of):
    assert mine_hard_negatives(
        table_of("embeddings", [(1, [1.0], 0)]), every_nth_vector(2)
    ).isEmpty()

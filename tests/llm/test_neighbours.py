import math

import numpy as np

from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm.kmeans_tree import KMeansTree
from wealthloom.llm.neighbours import (
    IndexSettings,
    TreeIndex,
    nearest_neighbours,
    select_valid_vectors,
)
from wealthloom.scratch import materialize

SMALL_SETTINGS = IndexSettings(
    sample_size=600, branching=4, leaf_size=16, block_rows=400
)


def exact_neighbours(vectors, query_ids, k):
    max_dim = max(map(len, vectors))
    padded = [[*vector, *[0] * (max_dim - len(vector))] for vector in vectors]
    vectors = np.float32(padded).astype(float)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(neighbour_ids[:k], 1):
            yield query_id, rank, int(vec_id), float(scores[vec_id])


def test_best_bin_first_visits_each_leaf_once_in_order_independent_of_limit():
    sample = np.random.default_rng(1).normal(size=(600, 8))
    tree = KMeansTree.fit(sample, branching=3, leaf_size=10)

    visit_order = tree.best_bins(sample[0], 10**6)

    assert (
        sorted(leaf for _, leaf in visit_order)
        == tree.leaves
        == sorted(set(tree.leaf_of(sample)))
    )
    assert tree.best_bins(sample[0], 7) == visit_order[:7]


def rows_scored_per_query(table_of, vectors):
    """Calibrate leaf visits, check held-out recall, and return the mean rows scored per query."""
    embeddings = table_of("embeddings", enumerate(vectors.tolist()))
    index = TreeIndex.build(embeddings, 10, SMALL_SETTINGS)
    held_out = materialize(select_valid_vectors(embeddings.filter("vec_id < 150")))

    visits = index.calibrate(
        select_valid_vectors(embeddings.filter("vec_id BETWEEN 150 AND 400")),
        recall=0.95,
    )
    result = index.search(held_out, visits)

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in exact_neighbours(vectors, range(150), 10)
    }
    assert len(
        ground_truth & set(collect_rows(result.select("query_id", "vec_id")))
    ) >= 0.9 * len(ground_truth)
    assert index.rows.count() == len(vectors)
    visited_leaves = index.leaves_for(held_out, visits).selectExpr("inline(bins)")
    return visited_leaves.join(index.rows, "node").count() / 150


def test_high_norm_vectors_are_found_in_few_leaves(table_of):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 16))
    clustered = centroids[np.arange(3_000) % 30] + rng.normal(0, 0.4, (3_000, 16))

    assert (
        rows_scored_per_query(table_of, clustered * rng.uniform(0.5, 2, (3_000, 1)))
        < 750
    )


def test_rows_scored_grow_sublinearly_with_index_size(table_of):
    vectors = np.random.default_rng(4).normal(size=(40_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    small_index_cost, large_index_cost = (
        rows_scored_per_query(table_of, subset) for subset in (vectors[:4_000], vectors)
    )

    assert large_index_cost < 2 * small_index_cost


def test_heavily_duplicated_vector_breaks_ties_by_smallest_id(table_of):
    vectors = np.random.default_rng(3).normal(size=(3_000, 6))
    vectors[::3] = [9.1, 9.2, 9.3, 9.4, 9.5, 9.6]
    embeddings = table_of("embeddings", enumerate(vectors.tolist()))

    result = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id IN (0, 6, 2997)"),
        5,
        settings=SMALL_SETTINGS,
    )

    assert_rows(result, exact_neighbours(vectors, [0, 6, 2997], 5))


def test_ignores_invalid_rows_and_accepts_vectors_of_any_dimension(table_of):
    valid = [
        [1.0, 0.0],
        [-2.0, 0.5],
        [0.0, 3.0],
        [1.0, 0.0],
        [1.0] * 3,
        [0.0, 0.0, 2.0],
        [4.0],
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *enumerate(valid + invalid),
        (None, [5.0, 5.0]),
        (2, valid[2]),
        (1, [7.0, 7.0]),
    ]
    embeddings = table_of("embeddings", rows)

    result = nearest_neighbours(
        embeddings, embeddings, k=20, settings=IndexSettings(leaf_size=1)
    )

    assert_rows(result, exact_neighbours(valid, range(7), 20))
    assert nearest_neighbours(embeddings, embeddings.limit(0)).isEmpty()

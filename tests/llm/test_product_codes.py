import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_VECTORS, clustered_vectors, write_corpus
from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm import product_codes, queries
from wealthloom.llm.product_codes import (
    Codebooks,
    compress,
    decompress,
    fit_codebooks,
    nearest_entries,
)

SUBVECTORS = st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=12)
TWO_BY_TWO_CODEBOOKS = Codebooks(np.array([[[0], [10]], [[0], [-10]]]), scale=2)


@given(SUBVECTORS, SUBVECTORS)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    subvectors, centroids
):
    result = zip(*nearest_entries(np.array(subvectors), np.array(centroids)))
    assert list(result) == [
        brute_force.nearest_centroid(subvector, centroids) for subvector in subvectors
    ]


def test_centroid_exactly_on_the_bound_is_not_pruned():
    nearest, distance = nearest_entries(np.array([[0, 0]]), np.array([[1, 1], [1, -1]]))
    assert (nearest[0], distance[0]) == (0, 2)


def test_centroids_with_distant_component_sums_are_pruned(monkeypatch):
    batch_sizes = []
    distance_fn = product_codes.squared_distances
    monkeypatch.setattr(
        product_codes,
        "squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or distance_fn(a, b),
    )
    rng = np.random.default_rng(0)
    subvectors = rng.integers(-1_000, 1_000, (500, 1)) + rng.integers(-9, 9, (500, 8))

    nearest_entries(subvectors, subvectors[:64])

    assert sum(batch_sizes) < 3 * len(subvectors)


@pytest.mark.parametrize("count", [3, 150])
def test_codes_match_brute_force_with_ties_duplicates_and_edge_cases(
    spark, tmp_path, count
):
    vectors = clustered_vectors(count, 16, clusters=5)
    vectors = [
        vectors[0],
        *EDGE_CASE_VECTORS,
        *vectors,
        *[vectors[1]] * (count // 2),
        [-0.3] * 19,
    ]
    rows = [
        (5 - i if i % 2 else i * 2, vector, i % 4 or None)
        for i, vector in enumerate(vectors)
    ]
    rows += [rows[0], (None, vectors[9], 1)]

    encoded = queries.vector_codes(spark, write_corpus(tmp_path, embeddings=rows))

    assert_rows(encoded, brute_force.vector_codes(rows))


def test_compress_reports_reconstruction_error_and_preserves_columns(table_of):
    vectors = table_of(
        "embeddings", list(enumerate(clustered_vectors(400, 12, clusters=30)))
    )

    def fit_and_compress(rounds):
        codebooks = fit_codebooks(
            vectors, parts=3, entries=200, rounds=rounds, scale=100
        )
        return codebooks, compress(vectors, codebooks)

    (_, untrained), (codebooks, trained) = fit_and_compress(0), fit_and_compress(3)

    assert_rows(
        trained.drop("code", "error"), collect_rows(vectors.drop("code", "error"))
    )
    for embedding, code, error in collect_rows(trained["embedding", "code", "error"]):
        residual = np.floor(100 * np.array(embedding)) - 100 * codebooks.decode(code)
        assert residual @ residual == pytest.approx(error)
    assert collect_rows(trained.agg({"error": "sum"})) < collect_rows(
        untrained.agg({"error": "sum"})
    )


def test_fit_raises_on_reconstruction_error_overflow(table_of):
    with pytest.raises(OverflowError):
        fit_codebooks(table_of("embeddings", [(1, [1e30] * 8), (2, [0.0] * 8)]))


def test_compress_raises_on_reconstruction_error_overflow(table_of):
    with pytest.raises(PythonException, match="do not fit in 64 bits"):
        compress(
            table_of("embeddings", [(1, [2.0**40, 0.0])]), TWO_BY_TWO_CODEBOOKS
        ).collect()


def test_compress_reports_full_error_for_vectors_of_any_dimension(table_of):
    rows = [
        (1, [5.0, -4.0, 1.0, 2.0]),
        (2, [4.0]),
        (3, []),
        (4, None),
        (5, [0.0, 0.0, 3.0]),
    ]

    encoded = compress(table_of("embeddings", rows), TWO_BY_TWO_CODEBOOKS)

    expected = [
        (1, "0101", 4 + 4 + 16),
        (2, "0100", 4),
        (3, "0000", 0),
        (5, "0000", 36),
    ]
    assert_rows(encoded.selectExpr("vec_id", "hex(code)", "error"), expected)


def test_saved_codebooks_decode_only_valid_codes(spark, output):
    TWO_BY_TWO_CODEBOOKS.to_table(spark).write.parquet(output)
    codes = [b"\1\1", None, b"\1", b"\1\2", b"\1\0", b"", b"\1\1"]
    encoded = spark.createDataFrame(enumerate(codes), "vec_id long, code binary")

    decoded = decompress(encoded, Codebooks.from_table(spark.read.parquet(output)))

    vectors = [row.embedding for row in decoded.orderBy("vec_id").collect()]
    assert vectors == [[5.0, -5.0], None, None, None, [5.0, 0.0], None, [5.0, -5.0]]


def test_codebooks_fitted_on_empty_table_produce_null_codes(spark, table_of):
    codebooks = Codebooks.from_table(
        fit_codebooks(table_of("embeddings", [])).to_table(spark)
    )

    encoded = compress(table_of("embeddings", [(1, [1.0])]), codebooks)

    assert_rows(
        decompress(encoded, codebooks)["code", "error", "embedding"],
        [(None, None, None)],
    )

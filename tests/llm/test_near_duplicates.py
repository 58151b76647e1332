from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm import crowds, minhash
from wealthloom.llm.components import smallest_reachable
from wealthloom.llm.multi_index import MultiIndex
from wealthloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from wealthloom.llm.tiles import confirmed_links


@pytest.fixture
def compared_tiles(monkeypatch):
    """Capture the ``(tile, doc_id)`` rows of the cluster-centre comparison and the next pass."""
    calls = []

    def spy_confirmed_links(members, texts, comparison):
        calls.append(collect_rows(members.select("tile", "doc_id")))
        return confirmed_links(members, texts, comparison)

    monkeypatch.setattr(
        "wealthloom.llm.near_duplicates.confirmed_links", spy_confirmed_links
    )
    return calls


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(1, 4, 12, 2), MultiIndex(4, 9, 3, 0)]
)
def test_signatures_with_evenly_spread_errors_within_radius_share_a_key(spark, index):
    rng = np.random.default_rng(0)
    signatures = np.zeros((40, index.chunks, index.chunk_symbols), minhash.SYMBOL_DTYPE)
    signatures[:, :, : index.chunk_errors + 1] = 1
    outside_radius = signatures[0].tobytes()
    signatures[np.arange(40), rng.integers(index.chunks, size=40), 0] = 0
    within_radius = [row.tobytes() for row in rng.permuted(signatures, axis=2)]
    assert {sum(signature) for signature in within_radius} == {index.radius}
    df = spark.createDataFrame(
        pa.table(
            {"signature": [bytes(len(outside_radius)), outside_radius, *within_radius]}
        )
    )

    keys = df.select(index.keys("signature")).toArrow()[0].to_pylist()

    assert [bool(set(keys[0]) & set(other)) for other in keys[1:]] == [False] + [
        True
    ] * 40


def test_close_pair_is_reported_under_exactly_one_shared_key():
    index = MultiIndex()
    signatures = np.zeros((3, index.symbols), np.uint8)
    signatures[1, :12], signatures[2, -index.radius - 1 :] = 1, 2
    shared_slots = np.flatnonzero(~signatures[1, index.slots].any(axis=1))

    close, far = (
        index.joins(
            signatures[[other] * len(shared_slots)], signatures[0], shared_slots
        )
        for other in (1, 2)
    )

    assert len(shared_slots) > 1 and close.sum() == 1 and not far.any()


@pytest.mark.parametrize("links_per_task", [1_000, 10])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    chain = TextGenerator(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (51, 50), (50, 51), (60, 60)]
    edges_df = spark.createDataFrame(edges, "doc_id long, other long")

    components = smallest_reachable(edges_df, len(edges), links_per_task)

    assert_rows(components, [(51, 50), *((node, 0) for node in range(1, 40))])


def test_signature_distances_match_binomial_distribution_assumed_by_radius():
    word_lists = [[f"w{pair}x{i}" for i in range(100)] for pair in range(1_000)]
    texts = [
        " ".join(subset) for words in word_lists for subset in (words[:90], words[10:])
    ]

    signatures = MultiIndex().matrix(
        minhash.sign(1, 100, 8, pa.array(texts)).field("signature")
    )

    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(20, abs=0.5)
    assert distances.std() == pytest.approx(4, abs=0.3)
    assert MultiIndex().miss_probability(0.8) < 4e-6


@pytest.mark.parametrize("shingle_words, block_size", [(2, 256), (2, 6), (5, 6)])
def test_edge_cases_chains_and_large_clusters_match_brute_force(
    documents_of, shingle_words, block_size
):
    generator = TextGenerator(5)
    base = generator.prose(100)
    chain = [generator.prose(100)]
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 2))
    distinct_words = [f"w{i}" for i in range(60)]
    texts = (
        [generator.edited(base, generator.randint(1, 7)) for _ in range(70)]
        + [base] * 20
        + chain
    )
    texts += [
        " ".join(distinct_words[: size + shingle_words - 1]) for size in (50, 40, 31)
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["One", "one", "One two", "ONE\ttwo ", "É", "é"]
    generator.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, base),
        (-5, texts[0]),
        (0, generator.edited(chain[0], 1)),
    ]

    result = near_duplicates(documents_of(rows), shingle_words, block_size=block_size)

    assert_rows(result, brute_force.find_duplicate_groups(rows, shingle_words))


def make_templated_texts(generator, body_word_counts):
    template = " ".join(f"menu{i}" for i in range(100))
    bodies = (
        " ".join(f"w{generator.randrange(10**9)}" for _ in range(count))
        for count in body_word_counts
    )
    return [f"{template} {body}" for body in bodies]


def test_pages_sharing_only_a_template_are_pruned_from_comparison(
    documents_of, compared_tiles
):
    generator = TextGenerator(9)
    texts = make_templated_texts(generator, [20] * 2_000)
    rows = list(enumerate([*texts, generator.edited(texts[5], 2)]))

    result = near_duplicates(documents_of(rows), shingle_words=2)

    assert_rows(result.filter("NOT kept")["doc_id", "component_id"], [(2_000, 5)])
    assert len(compared_tiles[1]) < 20


@pytest.mark.parametrize("shingle_words, block_size", [(2, 512), (1, 8)])
def test_large_cluster_near_similarity_threshold_matches_brute_force(
    documents_of, shingle_words, block_size, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 1_000)
    generator = TextGenerator(10)
    pages = [
        page.split()
        for page in make_templated_texts(
            generator, generator.choices(range(14, 31), k=150)
        )
    ]
    for page in pages[:100]:
        unique_words = [f"{page[-1]}-{i}" for i in range(generator.randint(0, 16))]
        pages.append(
            page[generator.randint(0, 12) : generator.randint(108, len(page))]
            + unique_words
        )
    rows = [(doc_id, " ".join(page)) for doc_id, page in enumerate(pages)]
    expected = list(brute_force.find_duplicate_groups(rows, shingle_words))

    result = near_duplicates(documents_of(rows), shingle_words, block_size=block_size)

    assert 40 < sum(kept for *_, kept in expected) < 210
    assert_rows(result, expected)


def test_cluster_centre_is_replicated_once_per_block(documents_of, compared_tiles):
    base = TextGenerator(7).prose(300)
    rows = [(i, f"{base} copy{i}") for i in range(400)]

    result = near_duplicates(documents_of(rows))

    assert_rows(result.select("doc_id", "component_id"), [(i, 0) for i in range(400)])
    tiles_per_doc = Counter(doc_id for _, doc_id in compared_tiles[0])
    docs_per_tile = Counter(tile for tile, _ in compared_tiles[0])
    assert (
        len(tiles_per_doc) > 380
        and max(tiles_per_doc.values()) <= 13
        and max(docs_per_tile.values()) <= 64
    )


def test_long_texts_are_partitioned_into_tiles_by_byte_size(
    documents_of, compared_tiles
):
    generator = TextGenerator(8)
    shared_prefix = generator.prose(8_000)
    rows = [
        (doc_id, f"{shared_prefix} {generator.prose(1_100)}") for doc_id in range(24)
    ]
    rows.append((24, generator.edited(rows[7][1], 5)))

    result = near_duplicates(documents_of(rows), block_size=16)

    assert_rows(result, brute_force.find_duplicate_groups(rows, 5))
    assert all(
        max(Counter(tile for tile, _ in step).values()) <= 10 for step in compared_tiles
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(documents_of):
    generator = TextGenerator(6)
    text = generator.prose(200)
    other_text = generator.prose(200)
    expected = [(1, text), (4, other_text), (5, None), (6, None), (None, text)]
    documents = documents_of(
        [*expected, (1, text), (2, text), (3, generator.edited(text, 1))]
    )

    result = drop_near_duplicates(documents)

    assert result.columns == documents.columns
    assert_rows(
        result.select("doc_id", "text", "kept"), [(*row, "extra") for row in expected]
    )


def test_rejects_similarity_below_index_guarantee(documents_of):
    with pytest.raises(ValueError, match="radius"):
        near_duplicates(documents_of([]), similarity=0.6)

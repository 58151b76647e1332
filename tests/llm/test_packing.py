from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support.compare import assert_rows, collect_rows
from wealthloom.llm import tokens
from wealthloom.llm.best_two_fit import best_two_fit
from wealthloom.llm.packing import (
    ID_TYPE,
    pack_pieces,
    build_sequences,
    tokenize_into_pieces,
    unpack_sequences,
)
from wealthloom.llm.tokens import Encoder, read_vocabulary

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'<1a",
    "'s",
    "é",
    "中",
    "😀",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5
)


def pack_bins(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(items.elements())[::-1]
        for items, num_bins in patterns
        for _ in range(num_bins)
    ]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    vocabulary = read_vocabulary(request.param)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary)


@given(texts=TEXTS)
@settings(max_examples=1_000, deadline=None)
def test_cached_chunk_encoding_matches_reference_tokenizer(both_tokenizers, texts):
    encoder, reference = both_tokenizers
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encode_texts(encoder, texts) == expected


def test_full_cache_is_cleared_without_changing_token_ids(vocabulary, monkeypatch):
    texts = [TextGenerator(seed).prose(300) for seed in range(4)]
    encoder = Encoder(vocabulary)
    expected = encode_texts(encoder, texts)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100)

    assert [encode_texts(encoder, [text])[0] for text in texts] == expected
    assert len(encoder._chunks) <= 300


def test_replacing_smallest_item_with_two_items_saves_a_bin():
    """Greedy packing would need three bins: 5 + 4, 4 + 3 + 2, and 2."""
    assert pack_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
@settings(max_examples=500, deadline=None)
def test_pattern_packing_matches_item_by_item_packing(histogram):
    lengths = list(Counter(histogram).elements())
    assert pack_bins(lengths, 30) == brute_force.best_two_fit(lengths, 30)


def test_packs_a_trillion_items_with_few_patterns():
    counts = np.random.default_rng(0).integers(1, 10**9, 2_048).tolist()
    histogram = dict(enumerate(counts, start=1))

    patterns = list(best_two_fit(histogram, 2_048))

    assert len(patterns) < 3 * 2_048
    packed_counts = Counter()
    for items, num_bins in patterns:
        assert sum(length * count for length, count in items.items()) <= 2_048
        packed_counts.update(
            {length: count * num_bins for length, count in items.items()}
        )
    assert packed_counts == histogram


def test_packed_sequences_round_trip_all_documents(documents_of, vocabulary):
    generator = TextGenerator(1)
    texts = [*EDGE_CASE_TEXTS, *(" the" * count for count in (62, 63, 64, 127, 128))]
    texts += [
        generator.prose(generator.randint(1, 30), "south") for _ in range(120)
    ] + ["copy"] * 70
    rows = [*enumerate(texts), (3, texts[3]), (None, "nobody's")]
    expected = list(brute_force.tokenize_and_chunk(rows, vocabulary, 64))

    packed = pack_pieces(
        tokenize_into_pieces(documents_of(rows), vocabulary, capacity=64), capacity=64
    )

    assert_rows(packed.drop("sequence_id", "offset"), expected)
    bins = brute_force.lengths_by_sequence(
        collect_rows(packed["sequence_id", "offset", "length"])
    )
    assert bins == brute_force.best_two_fit([row[3] for row in expected], 64)
    unpacked = Counter(
        (doc_id, piece, np.frombuffer(ids, ID_TYPE)[offset : offset + length].tobytes())
        for _, ids, pieces in build_sequences(packed).collect()
        for offset, length, doc_id, piece in pieces
    )
    assert unpacked == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected
    )


def test_repacking_filtered_sequences_matches_packing_filtered_input(
    documents_of, vocabulary
):
    generator = TextGenerator(2)
    texts = [None, "", *(generator.prose(generator.randint(1, 40)) for _ in range(60))]
    pieces = tokenize_into_pieces(
        documents_of(list(enumerate(texts))), vocabulary, capacity=64
    )
    doc_filter = col("doc_id") % 3 != 2
    sequences = build_sequences(pack_pieces(pieces, capacity=64)).withColumn(
        "length", lit("extra")
    )

    repacked = pack_pieces(unpack_sequences(sequences).filter(doc_filter), capacity=64)

    assert_rows(
        repacked,
        collect_rows(pack_pieces(pieces.filter(doc_filter).drop("start"), capacity=64)),
    )
    assert unpack_sequences(sequences.limit(0)).isEmpty()


def test_packing_is_independent_of_partitioning_and_preserves_columns(
    documents_of, configure
):
    piece_columns = {"piece": lit(0), "length": least(col("doc_id") % 9 + 1, lit(6))}
    pieces = documents_of([(doc_id,) for doc_id in range(300)]).withColumns(
        piece_columns
    )
    expected = collect_rows(pack_pieces(pieces, capacity=16))
    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )

    result = pack_pieces(pieces.repartition(5), capacity=16)

    assert_rows(result, expected)
    assert_rows(result.drop("sequence_id", "offset"), collect_rows(pieces))


def test_rejects_piece_longer_than_sequence_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )

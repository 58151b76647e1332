"""Pack tokenised documents into training sequences, splitting only those that cannot fit in one.

The corpus is bin-packed globally without being collected. Spark computes a histogram of piece
lengths, with at most one entry per possible length, and best-two-fit turns that histogram into
slots. The n-th piece of a given length is then assigned the n-th slot of that length. The result
matches a single-machine run, regardless of partitioning.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wealthloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    records,
)
from wealthloom.llm.best_two_fit import PackingPattern, best_two_fit
from wealthloom.llm.texts import from_flat_bytes, iter_slices
from wealthloom.llm.tokens import Encoder
from wealthloom.operators.skew import with_running_totals
from wealthloom.scratch import materialize

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 4 * 2**20


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` and ``length`` in tokens, and ``ids`` as
    bytes of ``ID_TYPE``. Only oversized documents are split, and only their first piece can be
    short. ``vocabulary`` is the content of a tokenizer file, so executors need no local copy.

    A null or empty text yields only the end id. Every row is a document, even with a null or
    duplicate id. Texts are read in full, other columns are ignored, and empty input gives no rows.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        end = doc_lengths[doc_idx] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
        length = np.minimum(end, capacity)
        id_bytes = from_flat_bytes(
            ids, lengths_to_offsets(length) * ID_TYPE.itemsize
        ).cast(pa.binary())
        doc_id = batch["doc_id"].take(doc_idx)
        columns = doc_id, piece_idx.astype(np.int32), end - length, length, id_bytes
        return pa.record_batch(
            list(columns), ["doc_id", "piece", "start", "length", "ids"]
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocab.value)
        for batch in batches:
            yield from (
                tokenize_batch(batch[rows], encoder)
                for rows in iter_slices(batch["text"], _SLICE_BYTES)
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both gapless from 0.

    Pieces must have a ``length`` from 1 to ``capacity``. Those of equal length are ordered by a
    hash of ``doc_id`` and ``piece``, so reruns are deterministic; duplicate rows each get a slot.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    keyed = pieces.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        xxhash64("doc_id", "piece").alias("draw"),
        monotonically_increasing_id().alias("copy"),
    )
    keyed = materialize(keyed)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = _Places.of(best_two_fit(histogram, capacity))

    @arrow_udf("sequence_id long, offset long")
    def find_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        return slots.find(length.to_numpy(), rank.to_numpy())

    ranked = with_running_totals(keyed, ["length"], ["draw", "copy"], lit(1))
    assigned = ranked.select(
        "row", find_slot("length", col("running_total") - 1).alias("place")
    )
    row = col("row").withField("sequence_id", col("place.sequence_id"))
    row = row.withField("offset", col("place.offset"))
    return assigned.select(row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per ``sequence_id``, with its concatenated ``ids`` and ``pieces``.

    ``pieces`` lists ``offset``, ``length``, ``doc_id`` and ``piece``, for attention masking.
    """
    piece = struct("offset", "length", "doc_id", "piece").alias("piece")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(piece, "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.piece").alias("pieces")
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode ``build_sequences`` output into ``doc_id``, ``piece``, ``length`` and ``ids``.

    To remove documents or merge corpora without tokenising again, filter or union these pieces
    and pass them to ``pack_pieces``. A sequence whose ``pieces`` are null gives no rows, and
    other columns are ignored.
    """
    bytes_per_id = ID_TYPE.itemsize

    def with_token_ids(piece: Column) -> Column:
        ids = substring(
            "ids", piece.offset * bytes_per_id + 1, piece.length * bytes_per_id
        )
        return piece.withField("ids", ids)

    pieces = sequences.select(inline(transform("pieces", with_token_ids)))
    return pieces.select("doc_id", "piece", "length", "ids")


@dataclass(frozen=True)
class _Places:
    """A lookup table with one run of slots per pattern and piece length, sorted by length."""

    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray
    sequence_count: np.ndarray

    @classmethod
    def of(cls, patterns: Iterable[PackingPattern]) -> "_Places":
        """Assign sequence ids to the patterns, and lay out each with its longest piece first."""
        runs, sequence_id = [], 0
        for length_counts, num_sequences in patterns:
            offset = 0
            for length, count in sorted(length_counts.items(), reverse=True):
                runs.append((length, sequence_id, offset, count, num_sequences))
                offset += length * count
            sequence_id += num_sequences
        return cls(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> pa.Array:
        """Return each piece's sequence id and offset from its zero-based rank within its length."""
        starts = lengths_to_offsets(self.per_sequence * self.sequence_count)
        slot = starts[np.searchsorted(self.length, length)] + rank
        run = np.searchsorted(starts, slot, side="right") - 1
        sequence_idx, position = np.divmod(slot - starts[run], self.per_sequence[run])
        return records(
            sequence_id=self.first_sequence[run] + sequence_idx,
            offset=self.first_offset[run] + position * length,
        )

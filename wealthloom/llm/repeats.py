"""Exact substring deduplication: remove passages that already occur in an earlier document.

A single suffix array of a large corpus does not fit in memory, and shuffling every suffix would
move fifty times the input. The suffix array is therefore built per bucket, on candidates only:

1. Pack texts into shards and split them into fragments by anchor (see ``fragments``).
2. Find the anchors that occur in multiple documents. No other suffix can have a match.
3. Bucket their fragments by anchor. Each bucket sorts its suffixes and computes their
   longest previous factors, using the document id as the position.
4. Send one flag per window back to the shards, which remove the duplicate bytes.

Hashes are used only for partitioning; matches are decided on the actual bytes. To avoid skew, a
hot anchor's windows are partitioned individually. They are deduplicated in each shard and at every
intermediate shuffle stage (see ``parcels``), so a very common passage cannot overload a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    make_valid_utf8,
    monotonically_increasing_id,
)

from wealthloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
    run_start_mask,
    splitmix64,
)
from wealthloom.llm.fragments import (
    Fragments,
    group_duplicate_fragments,
    max_fragment_bytes,
    max_fragment_windows,
)
from wealthloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRoute,
    arrow_schema,
    compress,
    expand,
)
from wealthloom.llm.previous_factors import longest_previous_factors
from wealthloom.llm.texts import to_flat_bytes, from_flat_bytes, iter_slices
from wealthloom.scratch import materialize

# A request dropped mid-shuffle gets an all-zero response, so 0 must mean a hot anchor (_CROWDED).
_CROWDED, _SHARED, _LONELY = range(3)

# Routing header: destination, source shard, and index among that shard's requests.
_ADDRESS_FIELDS = [("to", "<i8"), ("shard", "<i8"), ("place", "<u4")]

_SHARD_SCHEMA = "doc_ids array<long>, offsets array<long>, packed binary, size long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data one task holds at a time. They never affect the result.

    ``crowded_windows`` is the window count above which an anchor is hot and its windows scattered.
    ``fan_out`` is the maximum number of shuffle blocks a shard or bucket writes. Each additional
    factor of ``fan_out`` in the shard or bucket count costs one more shuffle of the requests and
    responses, and one more pass over the shards, but no extra disk space.
    """

    shard_bytes: int = 4 * 2**20
    census_bytes: int = 16 * 2**20
    bucket_suffixes: int = 2**17
    crowded_windows: int = 2**12
    fan_out: int = 2**12


def remove_repeats(
    documents: DataFrame, length: int = 50, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans,
    the ``kept`` bytes, and those bytes decoded as ``text``, where a split character becomes U+FFFD.
    Other columns are ignored. Matches are found in the original input and never span documents.

    A null text is treated as empty. Duplicates within a document, or between rows with the same
    id, are kept. A null id sorts last. A text is never split across shards, whatever its length.
    """
    if length < 1:
        raise ValueError("length must be positive")
    shards = materialize(_pack_shards(documents, limits.shard_bytes))
    num_shards = shards.count()

    classifier = _AnchorClassifier(
        length,
        _bucket_count(shards, "size", limits.census_bytes),
        limits.crowded_windows,
    )
    anchor_kinds = _exchange(shards, num_shards, classifier, limits.fan_out, "kinds")
    shards = shards.hint("merge").join(anchor_kinds.drop("suffixes"), "shard", "left")

    search = _RepeatSearch(
        classifier, _bucket_count(anchor_kinds, "suffixes", limits.bucket_suffixes)
    )
    window_flags = _exchange(shards, num_shards, search, limits.fan_out, "flags")
    shards = shards.hint("merge").join(window_flags.drop("suffixes"), "shard", "left")

    result = _map_shards(shards, search.cut, _RESULT_SCHEMA)
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _pack_shards(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Pack texts into one row per shard, compressed as shards are saved once and shuffled twice."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], shard_bytes):
                ids = batch["doc_id"][rows]
                data, offsets = to_flat_bytes(batch["text"][rows])
                doc_ids = pa.ListArray.from_arrays([0, len(ids)], ids)
                compressed = compress(data.tobytes())
                yield pa.record_batch(
                    [doc_ids, [offsets], [compressed], [len(data)]], schema
                )

    schema = arrow_schema(_SHARD_SCHEMA)
    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(pack_batches, _SHARD_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )


class _Shard:
    """A decompressed row of the shard table."""

    def __init__(self, row: pa.StructScalar):
        self.row = row
        self.doc_ids = row["doc_ids"].values
        self.offsets = row["offsets"].values.to_numpy()
        self.data = expand(row["packed"].as_py())

    def fragments(self, length: int) -> Fragments:
        doc_ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return Fragments.of(self.data, self.offsets, doc_ids, length)

    def answers(self, column: str, bucket_ids: np.ndarray, width: int) -> np.ndarray:
        """Return a ``width``-byte response per request, given the bucket each was sent to."""
        responses = np.zeros((len(bucket_ids), width), np.uint8)
        request_order = np.argsort(bucket_ids, kind="stable")
        for payload in self.row[column].as_py() or []:
            received = np.frombuffer(payload, np.uint8).reshape(-1, width)
            responses[request_order[: len(received)]] |= received
        return responses


@dataclass(frozen=True)
class _AnchorClassifier:
    """Classifies each anchor as unique to one document, shared between documents, or hot."""

    length: int
    buckets: int
    crowded_windows: int

    record = np.dtype(
        [*_ADDRESS_FIELDS, ("anchor", "<u8"), ("windows", "<u4"), ("shared", "?")]
    )
    answer_bytes = 1

    def ask(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's distinct anchors and a request record for each."""
        fragments = shard.fragments(self.length)
        group_ids, anchors = pd.factorize(fragments.anchor)
        any_doc_id = np.empty(len(anchors), np.int64)
        any_doc_id[group_ids] = fragments.doc_id

        requests = np.zeros(len(anchors), self.record)
        requests["anchor"], requests["windows"] = anchors, np.bincount(
            group_ids, fragments.windows
        )
        requests["shared"][group_ids[fragments.doc_id != any_doc_id[group_ids]]] = True
        return anchors, requests

    def thin(self, requests: np.ndarray) -> np.ndarray:
        """Combine the requests for each anchor already known to be hot into a single record."""
        group_ids, window_counts, kinds = self._tally(requests)
        is_hot = kinds == _CROWDED
        requests["windows"][is_hot], requests["shared"][is_hot] = (
            window_counts[is_hot],
            True,
        )
        return requests[~is_hot | run_start_mask(np.maximum.accumulate(group_ids))]

    def answer(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each request's anchor kind and its number of suffixes that need sorting."""
        _, _, kinds = self._tally(requests)
        return kinds[:, None], requests["windows"] * (kinds != _LONELY)

    def shared_and_crowded(self, shard: _Shard) -> tuple[Fragments, Fragments]:
        """Return the candidate fragments, split into those with shared and with hot anchors."""
        fragments = shard.fragments(self.length)
        group_ids, anchors = pd.factorize(fragments.anchor)
        responses = shard.answers(
            "kinds", _bucket_of(anchors, self.buckets), self.answer_bytes
        )
        kinds = responses.ravel()[group_ids]
        return fragments.take(kinds == _SHARED), fragments.take(kinds == _CROWDED)

    def _tally(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each request's anchor index (in first-seen order), total window count and kind."""
        group_ids, _ = pd.factorize(requests["anchor"])
        is_shared = (np.bincount(group_ids)[group_ids] > 1) | requests["shared"]
        window_counts = np.bincount(group_ids, requests["windows"]).clip(
            max=2**32 - 1
        )[group_ids]
        kinds = np.select(
            [~is_shared, window_counts > self.crowded_windows],
            [_LONELY, _CROWDED],
            _SHARED,
        )
        return group_ids, window_counts, kinds


@dataclass(frozen=True)
class _RepeatSearch:
    """Detects which windows of the shared fragments also occur in an earlier document."""

    census: _AnchorClassifier
    buckets: int

    @property
    def record(self) -> np.dtype:
        content_field = ("content", "u1", (max_fragment_bytes(self.census.length),))
        return np.dtype(
            [*_ADDRESS_FIELDS, ("doc_id", "<i8"), ("windows", "<i4"), content_field]
        )

    @property
    def answer_bytes(self) -> int:
        return -(-max_fragment_windows(self.census.length) // 8)

    def ask(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors of the shard's outgoing fragments and a request record for each."""
        outgoing, _ = self._condense(shard)
        requests = np.empty(len(outgoing.start), self.record)
        requests["doc_id"], requests["windows"] = outgoing.doc_id, outgoing.windows
        requests["content"] = outgoing.content()
        return outgoing.anchor, requests

    def thin(self, requests: np.ndarray) -> np.ndarray:
        """Drop exact duplicates of an earlier document's fragments, as they have no new windows."""
        _, is_duplicate = group_duplicate_fragments(
            requests["content"], requests["windows"], requests["doc_id"]
        )
        return requests[~is_duplicate]

    def answer(self, requests: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a bitmask of new windows per request, and 0 for the suffixes left to sort."""
        length = self.census.length
        depth = requests["content"].shape[1]
        padded = np.pad(
            requests["content"], ((0, 0), (0, max_fragment_windows(length) + 8))
        )
        starts = concat_ranges(
            np.arange(len(padded)) * padded.shape[1], requests["windows"]
        )
        doc_rank = np.unique(requests["doc_id"], return_inverse=True)[1].astype(
            np.int32
        )
        positions = np.repeat(doc_rank, requests["windows"])

        factors = longest_previous_factors(
            padded.ravel(), starts, depth, positions, length
        )
        is_window = self._window_bits(requests["windows"])
        is_new = np.zeros_like(is_window)
        is_new[is_window] = factors < length
        return np.packbits(is_new, axis=1), 0

    def cut(self, shard: _Shard) -> list:
        """Remove duplicate windows from the shard's documents and return the result columns."""
        outgoing, locate_duplicates = self._condense(shard)
        flags = shard.answers(
            "flags", _bucket_of(outgoing.anchor, self.buckets), self.answer_bytes
        )
        is_duplicate = (
            np.unpackbits(flags, axis=1)[self._window_bits(outgoing.windows)] == 0
        )
        return _remove_windows(
            shard, locate_duplicates(is_duplicate), self.census.length
        )

    def _window_bits(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the bits in each response that correspond to a window."""
        return np.arange(8 * self.answer_bytes) < window_counts[:, None]

    def _condense(
        self, shard: _Shard
    ) -> tuple[Fragments, Callable[[np.ndarray], np.ndarray]]:
        """Return outgoing fragments and a function mapping their flags to all duplicate windows."""
        shared, hot = self.census.shared_and_crowded(shard)
        distinct, expand_to_hot = hot.first_copies()
        single_windows, expand_to_distinct = distinct.scatter().first_copies()

        def locate_duplicates(flags: np.ndarray) -> np.ndarray:
            shared_flags, single_window_flags = np.split(flags, [shared.windows.sum()])
            hot_flags = expand_to_hot(expand_to_distinct(single_window_flags))
            duplicate_starts = [
                shared.window_starts()[shared_flags],
                hot.window_starts()[hot_flags],
            ]
            return np.sort(np.concatenate(duplicate_starts), kind="stable")

        return shared + single_windows, locate_duplicates


def _remove_windows(shard: _Shard, window_starts: np.ndarray, length: int) -> list:
    """Remove the windows at the ascending ``window_starts`` and return the result columns."""
    text_idx = np.searchsorted(shard.offsets, window_starts, side="right") - 1
    starts_span = np.ones(len(window_starts), bool)
    starts_span[1:] = (np.diff(window_starts) > length) | (np.diff(text_idx) > 0)
    start = window_starts[starts_span]
    end = window_starts[np.roll(starts_span, -1)] + length
    text_idx = text_idx[starts_span]

    base = shard.offsets[text_idx]
    removed_spans = to_list_array(
        text_idx, len(shard.doc_ids), records(start=start - base, end=end - base)
    )
    kept_offsets = (
        shard.offsets
        - lengths_to_offsets(end - start)[removed_spans.offsets.to_numpy()]
    )
    kept_bytes = from_flat_bytes(
        np.delete(shard.data, concat_ranges(start, end - start)), kept_offsets
    )
    return [shard.doc_ids, np.diff(shard.offsets), removed_spans, kept_bytes]


def _exchange(
    shards: DataFrame,
    num_shards: int,
    step: _AnchorClassifier | _RepeatSearch,
    fan_out: int,
    output_col: str,
) -> DataFrame:
    """Shuffle requests to their buckets and collect each shard's responses in ``output_col``.

    Every shuffle stage keeps a copy of its data. To bound disk usage, the buckets are processed in
    as many passes as there are stages, and each pass's shuffle data is released before the next.
    """
    route = ShuffleRoute(max(num_shards, step.buckets), fan_out)
    num_passes = len(route.zone_sizes)
    response_dtype = np.dtype(
        [*_ADDRESS_FIELDS, ("suffixes", "<u4"), ("answer", "u1", (step.answer_bytes,))]
    )

    def send_requests(pass_idx: int, shard: _Shard) -> list:
        shard_id, (anchors, requests) = shard.row["shard"].as_py(), step.ask(shard)
        requests["to"] = bucket_ids = _bucket_of(anchors, step.buckets)
        requests = requests.take(np.argsort(bucket_ids, kind="stable"))
        requests["shard"], requests["place"] = shard_id, np.arange(len(requests))
        return route.send(
            shard_id,
            requests.compress(requests["to"] * num_passes // step.buckets == pass_idx),
        )

    def handle_requests(bucket_id: int, requests: np.ndarray) -> list:
        responses = np.empty(len(requests), response_dtype)
        responses["to"] = _bucket_of(requests["shard"], num_shards)
        responses["shard"], responses["place"] = requests["shard"], requests["place"]
        responses["answer"], responses["suffixes"] = step.answer(requests)
        return route.send(bucket_id, responses)

    def run_pass(pass_idx: int) -> DataFrame:
        requests = _map_shards(
            shards, partial(send_requests, pass_idx), SHUFFLE_BLOCK_SCHEMA
        )
        responses = route.deliver(
            requests, step.record, handle_requests, SHUFFLE_BLOCK_SCHEMA, step.thin
        )
        output_schema = "shard long, answers binary, suffixes long"
        return materialize(
            route.deliver(
                responses, response_dtype, _group_responses_by_shard, output_schema
            )
        )

    by_shard = reduce(DataFrame.union, map(run_pass, range(num_passes))).groupBy(
        "shard"
    )
    responses_col = collect_list("answers").alias(output_col)
    return by_shard.agg(responses_col, F.sum("suffixes").alias("suffixes"))


def _group_responses_by_shard(_receiver: int, replies: np.ndarray) -> list:
    """Return columns with one row per shard: id, responses in request order, and suffix count."""
    shard_ids = pd.unique(replies["shard"])
    payloads = []
    suffix_counts = []
    for shard_id in shard_ids:
        shard_responses = replies.compress(replies["shard"] == shard_id)
        ordered = np.zeros(
            (shard_responses["place"].max() + 1, shard_responses["answer"].shape[1]),
            np.uint8,
        )
        ordered[shard_responses["place"]] = shard_responses["answer"]
        payloads.append(ordered.tobytes())
        suffix_counts.append(shard_responses["suffixes"].sum(dtype=np.int64))
    return [shard_ids, payloads, suffix_counts]


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], list], output_schema: str
) -> DataFrame:
    schema = arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(func(_Shard(row)), schema)

    return shards.mapInArrow(map_batches, output_schema)


def _bucket_count(df: DataFrame, size_col: str, bucket_size: int) -> int:
    return (df.agg(F.sum(size_col)).first()[0] or 0) // bucket_size + 1


def _bucket_of(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (splitmix64(keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )

"""Exact candidate filtering for documents that share hot index keys, such as templated pages.

With shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter of
their suffixes from the first shared shingle. This gives the length, prefix and positional filters
of Xiao et al. (2008). Pages with enough unique text have no template shingles in their prefix,
so they generate no candidates. There are no false negatives, since every similar pair passes the
filters at its rarest shared shingle.

All shingles of these documents are counted, with pre-aggregation within blocks of documents.
Template shingles are therefore shuffled for counting once per block rather than once per page.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wealthloom.llm import minhash
from wealthloom.llm.arrays import (
    factorize,
    to_list_array,
    segment_ids,
    run_ends,
    run_start_mask,
)
from wealthloom.llm.texts import apply_text_udf
from wealthloom.scratch import materialize

BLOCK_SHINGLES = 2**19

_MEMBER = ["doc_id", "weight", "group"]
_COUNTS = "block long, part long, keys array<long>, counts array<long>"
_POSTINGS = "doc_id long, weight long, group long, key long, previous long, size long, reach long"

# Floating-point tolerance: rounding may cause false positives, but must never cause false negatives.
_SLACK = 1e-6


def rare_shingle_buckets(
    documents_df: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Bucket documents by shingle hash (``key``) so that every similar pair shares a bucket.

    ``documents_df`` has ``doc_id``, ``weight``, ``group`` and ``text``. The output drops the text
    and adds ``previous``, the preceding shingle in the document's sort order, and ``is_spent``,
    which is true when too few shingles remain to match a set of the same size. A pair can be
    skipped if both rows have ``is_spent`` set or have the same ``previous`` shingle.
    """
    keys = apply_text_udf(
        partial(minhash.hashed_sets, shingle_words), "array<long>"
    ).alias("keys")
    shingles_df = materialize(documents_df.select(*_MEMBER, keys))
    num_blocks = shingles_df.agg(F.sum(F.size("keys"))).first()[0] // BLOCK_SHINGLES + 1
    blocks = shingles_df.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    ).groupBy("block")

    partial_counts = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, num_blocks), _COUNTS
    ).groupBy("part")
    global_counts = materialize(
        partial_counts.applyInArrow(_merge_shingle_counts, _COUNTS)
    ).groupBy("block")
    postings_df = materialize(
        blocks.cogroup(global_counts).applyInArrow(
            lambda block, counts: _build_prefix_rows(block, counts, float(similarity)),
            _POSTINGS,
        )
    )
    size_bounds_df = postings_df.groupBy("key").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    return (
        postings_df.join(size_bounds_df, "key")
        .filter(
            (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))
        )
        .select(
            "key", *_MEMBER, "previous", (col("reach") < col("size")).alias("is_spent")
        )
    )


def _count_block_shingles(block: pa.Table, parts: int) -> pa.Table:
    """Count each shingle in a block and hash-partition the counts into ``parts`` partitions."""
    key, count = np.unique(_flatten_list_column(block["keys"])[1], return_counts=True)
    order = np.argsort(key % parts)
    part, row_indices = np.unique(key[order] % parts, return_inverse=True)
    keys, counts = (
        to_list_array(row_indices, len(part), pa.array(column[order]))
        for column in (key, count)
    )
    block_ids = pa.repeat(block["block"][0], len(part))
    return pa.table({"block": block_ids, "part": part, "keys": keys, "counts": counts})


def _merge_shingle_counts(part: pa.Table) -> pa.Table:
    """Replace a partition's per-block counts with global counts, dropping shingles that occur once."""
    row_indices, key = _flatten_list_column(part["keys"])
    shingle_ids = factorize(key)
    total = np.bincount(shingle_ids, _flatten_list_column(part["counts"])[1]).astype(
        np.int64
    )[shingle_ids]
    is_shared = total > 1
    keys, counts = (
        to_list_array(row_indices[is_shared], len(part), pa.array(column[is_shared]))
        for column in (key, total)
    )
    return pa.table(
        {"block": part["block"], "part": part["part"], "keys": keys, "counts": counts}
    )


def _build_prefix_rows(
    block: pa.Table, global_counts: pa.Table, similarity: float
) -> pa.Table:
    """Return a posting for each shingle that could be the rarest one shared with a similar set.

    ``reach`` is the maximum size the other set can have while still meeting the threshold.
    """
    doc_indices, key = _flatten_list_column(block["keys"])
    size = np.bincount(doc_indices)[doc_indices]
    count_indices = (
        pc.index_in(key, pa.array(_flatten_list_column(global_counts["keys"])[1]))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.flatnonzero(count_indices >= 0)
    rows = rows[
        np.lexsort(
            [
                key[rows],
                _flatten_list_column(global_counts["counts"])[1][count_indices[rows]],
                doc_indices[rows],
            ]
        )
    ]
    doc_indices, key, size = doc_indices[rows], key[rows], size[rows]

    suffix_length = run_ends(doc_indices) - np.arange(len(doc_indices)) + _SLACK
    columns = {
        **{name: block[name].take(doc_indices) for name in _MEMBER},
        "key": key,
        "previous": pa.array(np.roll(key, 1), mask=run_start_mask(doc_indices)),
        "size": size,
        "reach": (suffix_length + suffix_length / similarity).astype(np.int64) - size,
    }
    return pa.table(columns).filter(suffix_length >= similarity * size)


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    list_array = column.combine_chunks()
    return (
        segment_ids(list_array.value_lengths().to_numpy()),
        list_array.flatten().to_numpy(),
    )

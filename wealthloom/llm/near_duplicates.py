"""Cluster near-duplicate documents using a Hamming join on their MinHash signatures.

Documents that share a multi-index key form a bucket. Candidate pairs are never materialized.
Instead, each bucket is split into *tiles* of bounded size. A task compares a tile's signatures,
verifies close pairs on their full shingle sets, and returns only the edges that merge two groups.

Several steps keep large clusters cheap. Exact duplicates are reduced to one representative.
Members of large buckets are first compared with a single centre document, and those that match it
are never compared with each other. If a bucket still has many groups, it is treated as skewed, and
its members' pairs first go through exact filters, once across all their keys. No bucket is
truncated and no edge is lost.
"""

from dataclasses import replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from wealthloom.llm import minhash
from wealthloom.llm.components import smallest_reachable
from wealthloom.llm.crowds import rare_shingle_buckets
from wealthloom.llm.multi_index import MultiIndex
from wealthloom.llm.texts import apply_text_udf
from wealthloom.llm.tiles import TileComparison, confirmed_links
from wealthloom.scratch import materialize

_BYTES_PER_WEIGHT = 8 * 2**10
_LARGE_BUCKET_SIZE = 16
_SKEWED_BUCKET_SIZE = 32
_CENTRE_BLOCK_SIZE = 32
_MAX_FALSE_NEGATIVE_RATE = 1e-4


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: MultiIndex = MultiIndex(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``similarity``. Each connected component is identified by its smallest ``doc_id``, and that
    document is kept. With the default index, the false negative rate at exactly 0.8 is three in a
    million. A tile holds about twice ``block_size`` documents. Long documents count once per
    8 KB, which also bounds the tile's size in bytes.

    Rows with a null or blank text or a null id produce no edges and are kept. Rows with the same
    id form one node with the edges of all their texts. Other columns are ignored, texts are never
    truncated, and empty input returns no rows.
    """
    if index.miss_probability(similarity) > _MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"the index's radius is too small for a similarity of {similarity}"
        )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    minhash_col = apply_text_udf(
        partial(minhash.sign, shingle_words, index.symbols, index.bits),
        minhash.SIGNATURE_SCHEMA,
    )
    weight = least(ceil(octet_length("text") / _BYTES_PER_WEIGHT), lit(block_size))
    hashed_docs = materialize(
        texts.withColumn("sign", minhash_col).select(
            "doc_id", "digest", weight.alias("weight"), "sign.*"
        )
    )

    valid_docs = hashed_docs.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_docs = materialize(
        valid_docs.groupBy("digest", "signature", "weight").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_matches = valid_docs.join(
        unique_docs.select("digest", F.col("doc_id").alias("other")), "digest"
    )

    signatures = unique_docs.select("doc_id", "signature")
    texts = texts.drop("digest")
    comparison = TileComparison(index, shingle_words, Fraction(str(similarity)))
    postings = _shared_key_postings(unique_docs, index)
    tiles = _centre_tiles(postings).join(signatures, "doc_id")
    centre_edges = confirmed_links(
        tiles, texts, replace(comparison, groups_are_linked=False)
    )
    tiles = _remaining_tiles(postings, centre_edges, texts, comparison, block_size)
    remaining_edges = confirmed_links(
        tiles.join(signatures, "doc_id"), texts, comparison
    )

    edges = (
        exact_matches.select("doc_id", "other")
        .union(centre_edges)
        .union(remaining_edges)
    )
    components = smallest_reachable(
        edges, at_most=hashed_docs.count() + remaining_edges.count()
    )
    return hashed_docs.join(
        components, F.col("doc_id") == F.col("high"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("low", "doc_id").alias("component_id"),
        F.col("low").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one document per cluster, with all its columns, deduplicated by id and text."""
    flagged_docs = near_duplicates(documents, shingle_words, similarity)
    affected_ids = materialize(
        flagged_docs.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    deduplicated = documents.join(affected_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = documents.join(duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def _shared_key_postings(unique_docs: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``key``, ``doc_id``, ``weight`` and ``bucket_size`` (total weight) for shared keys."""
    key = explode(index.keys("signature")).alias("key")
    postings = unique_docs.select(key, "doc_id", "weight")
    size_if_shared = when(count("*") > 1, F.sum("weight"))
    bucket_sizes = materialize(
        postings.groupBy("key").agg(size_if_shared.alias("bucket_size")).dropna()
    )
    return materialize(postings.join(bucket_sizes, "key"))


def _centre_tiles(postings: DataFrame) -> DataFrame:
    """Build tiles that pair a centre with a block of documents that have the same largest bucket.

    The centre is the member with the highest total bucket size, which is typical of an original
    among its near-duplicates. It is replicated once per block. Small blocks keep that cost
    acceptable and distribute skewed buckets evenly.
    """
    assignments = (
        postings.filter(F.col("bucket_size") > _LARGE_BUCKET_SIZE)
        .groupBy("doc_id", "weight")
        .agg(
            F.max(struct("bucket_size", "key"))["key"].alias("key"),
            struct(F.sum("bucket_size"), "doc_id").alias("rank"),
        )
    )
    centres = assignments.groupBy("key").agg(
        F.max("rank")["doc_id"].alias("centre"),
        ceil(F.sum("weight") / _CENTRE_BLOCK_SIZE).alias("blocks"),
    )
    pairs = assignments.join(materialize(centres), "key").filter(
        F.col("centre") != F.col("doc_id")
    )
    return pairs.select(
        xxhash64("centre", pmod(xxhash64("doc_id"), "blocks")).alias("tile"),
        lit(0).alias("slot"),
        posexplode(array("centre", "doc_id")).alias("group", "doc_id"),
    ).distinct()


def _remaining_tiles(
    postings: DataFrame,
    centre_edges: DataFrame,
    texts: DataFrame,
    comparison: TileComparison,
    block_size: int,
) -> DataFrame:
    """Build tiles for all pairs that share a key and aren't known to be connected or dissimilar."""
    members = postings.join(centre_edges, "doc_id", "left").select(
        *postings.columns, coalesce("other", "doc_id").alias("group")
    )
    members = members.withColumns(
        {"kin": _exclusion_tags("group"), "slot": comparison.index.slot_of("key")}
    )
    large_buckets = _bucket_stats(
        members.filter(F.col("bucket_size") > _SKEWED_BUCKET_SIZE)
    )
    skewed_keys = materialize(
        large_buckets.filter(F.col("outer_size") > _SKEWED_BUCKET_SIZE).select("key")
    )
    if skewed_keys.isEmpty():
        return _bucket_tiles(members, block_size)

    skewed_docs = (
        members.join(skewed_keys, "key").groupBy("doc_id").max("weight", "group")
    )
    skewed_docs = materialize(skewed_docs.toDF("doc_id", "weight", "group"))
    remaining_keys = (
        postings.join(skewed_docs, "doc_id", "left_anti").select("key").distinct()
    )
    shingle_members = rare_shingle_buckets(
        skewed_docs.join(texts, "doc_id"),
        comparison.shingle_words,
        comparison.similarity,
    )
    pruning_tag = when(F.col("is_spent"), lit(0).cast("long"))
    shingle_members = shingle_members.withColumns(
        {"kin": _exclusion_tags("group", "previous", pruning_tag), "slot": lit(0)}
    )
    columns = ["key", "slot", "doc_id", "weight", "group", "kin"]
    return _bucket_tiles(
        members.join(remaining_keys, "key")[columns].union(shingle_members[columns]),
        block_size,
    )


def _bucket_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair in a bucket that does not share an exclusion tag (``kin``).

    Large buckets are hash-partitioned into blocks, with two blocks per tile. Members with the
    highest-weight tag go into separate *inner* blocks, which only need to be compared with the
    *outer* blocks that hold the other members.
    """
    members = materialize(members)
    stats = materialize(_bucket_stats(members).filter(F.col("outer_size") > 0))

    is_large = F.col("inner_size") + F.col("outer_size") > 2 * block_size
    num_inner = when(is_large, ceil(F.col("inner_size") / block_size)).otherwise(0)
    num_outer = when(is_large, ceil(F.col("outer_size") / block_size)).otherwise(1)
    is_inner = is_large & array_contains("kin", F.col("inner_kin"))
    doc_hash = xxhash64("doc_id")
    block_id = when(is_inner, num_outer + pmod(doc_hash, num_inner)).otherwise(
        pmod(doc_hash, num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    paired_blocks = when(
        num_outer + num_inner > 1, array_remove(paired_blocks, block_id)
    ).otherwise(paired_blocks)
    tile_id = xxhash64("key", least(block_id, "meets"), greatest(block_id, "meets"))
    tile_members = members.join(stats, "key").withColumn(
        "meets", explode(paired_blocks)
    )
    return tile_members.select(tile_id.alias("tile"), "slot", "group", "doc_id")


def _bucket_stats(members: DataFrame) -> DataFrame:
    """Return each key's highest-weight tag (``inner_kin``) and the weights with and without it."""
    tags = members.select("key", "weight", posexplode("kin").alias("place", "mark"))
    tag_weights = tags.groupBy("key", "mark", F.col("place") == 0).sum("weight")
    # Every member's first tag is its group, so the group weights sum to the bucket total.
    total_weight = F.sum(when(F.col("is_group"), F.col("size")))
    top_tag = F.max(struct("size", "mark"))
    return (
        tag_weights.toDF("key", "mark", "is_group", "size")
        .groupBy("key")
        .agg(
            top_tag["mark"].alias("inner_kin"),
            top_tag["size"].alias("inner_size"),
            (total_weight - top_tag["size"]).alias("outer_size"),
        )
    )


def _exclusion_tags(*cols: Column | str) -> Column:
    """Hash each non-null value into a tag. Members that share a tag need not be compared."""
    tags = (when(isnotnull(col), xxhash64(lit(i), col)) for i, col in enumerate(cols))
    return array_compact(array(*tags))

"""Queries that run each operator with production settings on a full table in a corpus folder.

The results are compact reports, with digests and counts in place of the texts and spans that the
operators return.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from wealthloom.llm import sharding
from wealthloom.llm.corpus import SHARDS, assign_cyclic_weights, read_table
from wealthloom.llm.decontamination import mark_contamination
from wealthloom.llm.hard_negatives import mine_hard_negatives
from wealthloom.llm.languages import fit_language_model, identify_languages
from wealthloom.llm.markov import RandomnessModel
from wealthloom.llm.mixing import Mixture
from wealthloom.llm.near_duplicates import near_duplicates
from wealthloom.llm.neighbours import nearest_neighbours
from wealthloom.llm.packing import pack_pieces, tokenize_into_pieces
from wealthloom.llm.product_codes import compress, fit_codebooks
from wealthloom.llm.pseudonyms import pseudonymise
from wealthloom.llm.repeats import remove_repeats
from wealthloom.llm.tokens import read_vocabulary
from wealthloom.llm.toxicity import fit_toxicity, score_toxicity
from wealthloom.scratch import materialize

PSEUDONYM_KEY_SETTING = "spark.wealthloom.pseudonyms.secret"
EXAMPLE_PSEUDONYM_KEY = "public example, protects nothing"


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the personal data in each document, using the key in the session config.

    If no key is configured, a public example key is used and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_PSEUDONYM_KEY)
    if key == EXAMPLE_PSEUDONYM_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    pseudonymised_df = pseudonymise(read_table(spark, folder, "documents"), key)
    return pseudonymised_df.select(
        "doc_id", "text", _count("pseudonyms").alias("n_pseudonyms")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return remove_repeats(read_table(spark, folder, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items matched.

    The last three columns give the longest match's length in words, start position and item id.
    """
    documents = read_table(spark, folder, "documents")
    marked_df = mark_contamination(
        documents, read_table(spark, folder, "benchmark"), window=10
    )
    item_ids = sort_array(array_distinct("hits.item_id"))
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce("longest.length", lit(0)).alias("longest_match"),
        col("longest.start").alias("longest_start"),
        col("longest.item_id").alias("longest_item_id"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20, recall=0.95
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each document is toxic, using a classifier chain that predicts spam first.

    Documents labelled as low quality are treated as spam.
    """
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").withColumn("spam", col("quality") == 0)
    scored_df = score_toxicity(
        documents, fit_toxicity(documents, labels, ["spam", "toxic"])
    )
    is_toxic = (col("toxic_score") >= 0.5).alias("toxic")
    return scored_df.select("doc_id", is_toxic, "toxic_score", "spam_score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mixture of at most three epochs."""
    mixture = Mixture(read_table(spark, folder, "documents"))
    plan = mixture.plan(
        assign_cyclic_weights(mixture.sources()), budget=1.0, max_epochs=3
    )
    sampled = (col("size") * col("copies")).alias("taken")
    return mixture.copies(plan).select(
        "doc_id", "size", "source_size", "target", sampled, "copies"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping equal texts adjacent."""
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        sharding.text_hash_key().alias("order"),
    )
    sort_key, size = col("order"), col("size")
    return sharding.assign_shards(
        metadata_df, SHARDS, sort_key, size, then_by=["doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2, similarity=0.8
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine ten negatives in the 30% to 90% band for every 100th vector and its top 5 positives."""
    return mine_hard_negatives(
        read_table(spark, folder, "embeddings"), col("vec_id") % 100 == 0
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting long ones, and report the positions."""
    documents = read_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(
        documents, read_vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode vectors with eight 16-centroid codebooks and report the error per vector and label."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    join_key = struct("label").alias("group")
    codes = materialize(
        compress(vectors, codebooks).select("vec_id", join_key, "code", "error")
    )
    label_errors = materialize(
        codes.groupBy("group").agg(F.sum("error").alias("label_error"))
    )
    return codes.join(label_errors, "group").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("long")

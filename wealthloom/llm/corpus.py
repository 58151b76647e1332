"""Corpus table access and settings shared by the reports and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit

from wealthloom.operators.skew import with_running_totals

SHARDS = 40
CYCLIC_SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def read_table(spark: SparkSession, corpus_path: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{corpus_path}/{name}.parquet")


def assign_cyclic_weights(sources_df: DataFrame) -> DataFrame:
    """Assign ``CYCLIC_SOURCE_WEIGHTS`` round-robin to a DataFrame of distinct sources.

    Sources are ordered by code point, with nulls last.
    """
    keyed_df = sources_df.select(
        "source", isnull("source").alias("last"), lit(0).alias("list")
    )
    ranked_df = with_running_totals(keyed_df, ["list"], ["last", "source"], lit(1))
    weight_index = ((col("running_total") - 1) % len(CYCLIC_SOURCE_WEIGHTS)).cast("int")
    return ranked_df.select(
        "source", get(lit(list(CYCLIC_SOURCE_WEIGHTS)), weight_index).alias("weight")
    )

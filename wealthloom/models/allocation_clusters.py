"""Cluster portfolios into peer groups by actual asset allocation, regardless of stated cohort."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    lit,
    struct,
    transform,
    zip_with,
)

from wealthloom.functions.numbers import array_sum
from wealthloom.operators.allocation_mix import class_totals, class_weights
from wealthloom.operators.allocations import SNAPSHOT_KEY
from wealthloom.scratch import materialize
from wealthloom.sources.exports import ParquetExport

CENTRES_DATASET = "allocation_cluster_centres"
ASSET_CLASSES = (
    "Equity",
    "Bonds",
    "Commodities",
    "Money Market",
    "Cash",
    "Alternatives",
)

Centres = Sequence[Sequence[float]]


def weight_vectors(records: DataFrame) -> DataFrame:
    """Build a ``weights`` array per snapshot, normalised over and ordered by ``ASSET_CLASSES``."""
    totals = class_totals(records).filter(col("class_name").isin(*ASSET_CLASSES))
    weights = (coalesce(col("weights")[name], lit(0.0)) for name in ASSET_CLASSES)
    return class_weights(totals).select(*SNAPSHOT_KEY, array(*weights).alias("weights"))


def fit_clusters(
    records: DataFrame,
    snapshot_date: date,
    output_dir: str,
    num_clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster one day's snapshots with k-means and save the centres for use on later snapshots."""
    vectors = materialize(
        weight_vectors(records.filter(col("snapshot_dt") == snapshot_date))
    )
    # With at most num_clusters distinct vectors, each vector is its own centre.
    centres = sorted(
        row.weights
        for row in vectors.select("weights").distinct().take(num_clusters + 1)
    )
    if len(centres) > num_clusters:
        features = vectors.select(array_to_vector(col("weights")).alias("features"))
        model = KMeans(k=num_clusters, seed=seed).fit(features)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    spark = records.sparkSession
    centres_df = spark.tvf.posexplode(_centres_literal(centres)).toDF(
        "cluster", "centre"
    )
    ParquetExport(spark, output_dir, CENTRES_DATASET).write(centres_df)
    return assign_clusters(vectors, centres)


def load_centres(spark: SparkSession, output_dir: str) -> Centres:
    """Load the centres saved by ``fit_clusters``, ordered by cluster ID."""
    centres_df = ParquetExport(spark, output_dir, CENTRES_DATASET).read(
        "cluster int, centre array<double>"
    )
    return [row.centre for row in sorted(centres_df.collect())]


def assign_clusters(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre, to the output of ``weight_vectors``."""

    def distance_with_id(centre: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with(
            "weights", centre, lambda weight, mean: (weight - mean) ** 2
        )
        return struct(array_sum(squared_diffs), cluster_id.alias("number"))

    nearest = array_min(transform(_centres_literal(centres), distance_with_id))
    return vectors.withColumn("cluster", nearest.number)


def _centres_literal(centres: Centres) -> Column:
    return lit([list(centre) for centre in centres]).cast("array<array<double>>")

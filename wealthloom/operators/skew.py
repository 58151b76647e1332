"""Exact aggregations and joins for skewed data, where a group is too large for one task.

A window or ``median`` over a pooled portfolio or a large cohort would shuffle the whole group
into one partition. These functions return the same results while distributing each group
across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from wealthloom.scratch import materialize
from wealthloom.sources.filesystem import is_broadcastable

ROWS_PER_TASK = 500_000

# A key is hot if its row count exceeds this fraction of ROWS_PER_TASK.
_HOT_SHARE = 0.2

_SALTS = 4096


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add the ``running_total`` of ``amount`` per key and its running maximum, ``running_peak``.

    Range partitioning splits the ordered rows into similarly sized partitions regardless of key
    skew. Totals are computed within each partition, then offset by the key's total from the
    preceding partitions. Only keys that span a partition boundary need an offset, so there are
    fewer offset rows than partitions.
    The keys must not be null, and ``order_by`` must be unique within a key.
    """
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumn("running_total", F.sum(amount).over(cumulative_window))
        .withColumn("running_peak", F.max("running_total").over(cumulative_window))
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce("_carried_total", lit(0))
    partition_offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_total"), F.max("running_total").alias("_peak"))
        .withColumn("_carried_total", F.sum("_total").over(preceding_window))
        .withColumn(
            "_carried_peak", F.max(offset + col("_peak")).over(preceding_window)
        )
        .filter(col("_carried_total").isNotNull())
    )
    return partitioned.join(partition_offsets, [*keys, "_slice"], "left").select(
        *df.columns,
        (offset + col("running_total")).alias("running_total"),
        greatest("_carried_peak", offset + col("running_peak")).alias("running_peak"),
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of the non-null column ``value`` per key.

    A quantile sketch first finds narrow bounds that are guaranteed to contain the middle values.
    Clamping preserves the median and maps all but a few in every ``accuracy`` values to one of
    the two bounds. Spark's exact median aggregates repeated values into counts before the shuffle.
    """
    margin = 2 / accuracy
    bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_by_key = materialize(df.groupBy(*keys).agg(bounds.alias("_bracket")))
    clamped = least(greatest(value, col("_bracket")[0]), col("_bracket")[1])
    return (
        df.join(bounds_by_key, list(keys))
        .groupBy(*keys)
        .agg(median(clamped).alias("median"), count("*").alias("value_count"))
    )


def with_group_minimum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add a ``minimum`` column with the smallest ``value`` per ``key``.

    Rows are salted by a hash of their value. Each key's minimum is replicated only to the salts
    present for that key, which distributes large groups without inflating small ones.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(value), lit(_SALTS)))
    minimums = (
        salted.groupBy(key, "_salt")
        .agg(F.min(value).alias("minimum"))
        .withColumn("minimum", F.min("minimum").over(Window.partitionBy(key)))
    )
    return salted.join(minimums, [key, "_salt"]).drop("_salt")


def join_with_bounded_partitions(
    df: DataFrame, lookup: DataFrame, key: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Inner join ``df`` to a ``lookup`` with few rows per ``key``, keeping partition size bounded.

    If the lookup is broadcastable, ``df`` is not shuffled. Otherwise it is counted and
    repartitioned with a target of ``ROWS_PER_TASK`` rows per partition. Hot keys would create
    oversized partitions, so their rows skip the shuffle and use a broadcast join against the
    matching lookup rows. Both strategies return the same result.

    If ``df`` is expensive to compute, pass its source as ``sized_by`` to count that instead.
    """

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left[key] == right[key]).drop(right[key])

    if df.isStreaming or is_broadcastable(lookup):
        return join_on_key(df, lookup)
    key_counts = (df if sized_by is None else sized_by).groupBy(key).count()
    hot_key = when(col("count") > _HOT_SHARE * ROWS_PER_TASK, col(key))
    row_count, hot_keys = key_counts.agg(F.sum("count"), collect_list(hot_key)).first()
    if (row_count or 0) <= ROWS_PER_TASK:
        return join_on_key(df, lookup)

    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(-(-row_count // ROWS_PER_TASK), shuffle_partitions)
    is_hot = col(key).isin(hot_keys)
    non_hot_joined = join_on_key(
        *(
            side.filter(~is_hot).repartition(num_partitions, key)
            for side in (df, lookup)
        )
    )
    if not hot_keys:
        return non_hot_joined
    return join_on_key(df.filter(is_hot), broadcast(lookup.filter(is_hot))).union(
        non_hot_joined
    )

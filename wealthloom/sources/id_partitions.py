"""Hash partitioning by portfolio id, so that lookups scan only a few files.

A DataFrame read from such a table has the same columns as an unpartitioned one. The layout is
stored in the column metadata of ``portfolio_id``, where ``prune_partitions`` reads it.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

_PARTITION_COLUMN_PREFIX = "id_hash_of_"
_PARTITION_METADATA_KEY = "id_partitions"


class IdPartitions(NamedTuple):
    """A layout of ``count`` partitions, with SQL that maps a file or an id to its partition."""

    count: int
    of_file: str
    of_id: str

    @classmethod
    def folders(cls, num_partitions: int) -> "IdPartitions":
        """Return the layout for self-describing partition folders like ``id_hash_of_4096=17``."""
        return cls(
            num_partitions,
            f"{_PARTITION_COLUMN_PREFIX}{num_partitions}",
            f"int(pmod(xxhash64(portfolio_id), {num_partitions}))",
        )

    @classmethod
    def buckets(cls, num_buckets: int) -> "IdPartitions":
        """Return the layout for a table bucketed by id, which Spark prunes only for literal ids."""
        bucket_id_expr = "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
        return cls(
            num_buckets, bucket_id_expr, f"pmod(hash(portfolio_id), {num_buckets})"
        )

    @classmethod
    def named_in(cls, names: Iterable[str]) -> "IdPartitions | None":
        """Infer a ``folders`` layout from column or folder names, or return None if none match."""
        matches = (
            re.fullmatch(rf"{_PARTITION_COLUMN_PREFIX}(\d+)(=\d+)?", name)
            for name in names
        )
        return next((cls.folders(int(match[1])) for match in matches if match), None)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.of_file, expr(self.of_id))

    def mark(self, scan_df: DataFrame) -> DataFrame:
        """Attach this layout to a table scan as ``portfolio_id`` column metadata."""
        return scan_df.withMetadata(
            "portfolio_id", {_PARTITION_METADATA_KEY: self._asdict()}
        )


def hide_partition_column(scan_df: DataFrame) -> DataFrame:
    """Drop a table scan's hash partition column, if any, and record the layout as metadata."""
    layout = IdPartitions.named_in(scan_df.columns)
    return layout.mark(scan_df.drop(layout.of_file)) if layout else scan_df


def union_unpartitioned_rows(
    scan_df: DataFrame, unpartitioned_df: DataFrame
) -> DataFrame:
    """Union a table scan with rows not yet partitioned, then apply ``hide_partition_column``."""
    layout = IdPartitions.named_in(scan_df.columns)
    return hide_partition_column(
        scan_df.unionByName(
            layout.assign(unpartitioned_df) if layout else unpartitioned_df
        )
    )


def prune_partitions(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Skip partitions that cannot contain any ``portfolio_id`` in ``ids_df``.

    The query plan gets at most one literal per partition, regardless of the number of ids. Data
    that is unpartitioned, or was aggregated or combined after the scan, is returned unfiltered.
    """
    if _PARTITION_METADATA_KEY not in (metadata := df.schema["portfolio_id"].metadata):
        return df
    layout = IdPartitions(**metadata[_PARTITION_METADATA_KEY])
    df = df.withMetadata("portfolio_id", {})
    try:
        df = df.filter(f"{layout.of_file} IS NOT NULL")
    except AnalysisException:
        return df
    partition_ids = ", ".join(
        map(str, ids_df.agg(collect_set(expr(layout.of_id))).first()[0])
    )
    return df.filter(
        f"{layout.of_file} IN ({partition_ids})" if partition_ids else "false"
    )

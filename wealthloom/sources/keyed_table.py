"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite.

Each change is written to its own versioned folder and is committed by Spark's success marker.
An interrupted write therefore leaves the previous state readable, and can be retried with the
same version. For every key, readers see the rows of the latest version that contains it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from wealthloom.sources.exports import SUPERSEDED_DIR, ParquetExport
from wealthloom.sources.filesystem import Location

_CHANGES_DIR = "changes"
_SNAPSHOTS_DIR = "snapshots"
_SNAPSHOT_CHANGE_RATIO = 0.25
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass
class KeyedTable:
    """A versioned table at ``path`` with the given ``schema``, upserted by ``key``.

    Without a key, the table is append-only. Versions are consecutive, starting at 0.

    Every ``snapshot_every`` versions the changes are compacted into a snapshot, provided they
    are large enough relative to the base. This avoids rewriting a large table for a few updates.
    No files are deleted: superseded folders are left to the storage retention policy.

    With ``cluster_by``, each folder is globally sorted by those columns and uses small Parquet
    pages, so that filters on them can skip most non-matching data.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    snapshot_every: int = 20
    cluster_by: Sequence[Column] = ()

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return self._latest(_CHANGES_DIR)

    def next_version(self) -> int:
        """Return the next version number, reusing that of an uncommitted write."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def upsert(
        self, version: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, writing rows that match ``delete_where`` as tombstones.

        Columns not in the table schema are dropped, and those missing from ``df`` are null.
        """
        is_deleted = lit(False) if delete_where is None else delete_where
        changes_df = df.withColumns({"_version": lit(version), "_deleted": is_deleted})
        self._save(_CHANGES_DIR, version, changes_df.to(self._stored_schema()))
        if (
            version
            and version % self.snapshot_every == 0
            and self._has_outgrown_base(version)
        ):
            self._save(
                _SNAPSHOTS_DIR, version, self._state(version).filter("NOT _deleted")
            )

    def replace_keys(self, version: int, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert ``df`` and delete any key in ``keys_df`` that has no replacement rows."""
        changes_df = df.unionByName(
            keys_df.withColumn("_marker", lit(True)), allowMissingColumns=True
        )
        self.upsert(version, changes_df, delete_where=col("_marker").isNotNull())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state ``before`` a version, isolated from later writes."""
        return _drop_tombstones(
            self._state((self.next_version() if before is None else before) - 1)
        )

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written by ``version``, excluding tombstones."""
        return _drop_tombstones(self._scan([self._folder(_CHANGES_DIR, version)]))

    def _save(self, subdir: str, version: int, df: DataFrame) -> None:
        if self.cluster_by:
            df = df.orderBy(*self.cluster_by)
        self._folder(subdir, version).save(
            df, **(_SMALL_PAGE_OPTIONS if self.cluster_by else {})
        )

    def _state(self, version: int) -> DataFrame:
        folders = self._folders(version)
        if len(folders) < 2 or not self.key:
            return self._scan(folders)
        # Rank only the changes; the much larger base needs just an anti join.
        base_df = self._scan(folders[:1])
        changes_df = self._scan(folders[1:])
        join_condition = [
            base_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
        latest_df = changes_df.withColumn("_rank", rank().over(version_window)).filter(
            "_rank = 1"
        )
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            latest_df.drop("_rank")
        )

    def _folders(self, version: int) -> list[ParquetExport]:
        """Return the latest snapshot as of ``version``, if any, and the subsequent changes."""
        snapshot_version = self._latest(_SNAPSHOTS_DIR, version)
        base = (
            []
            if snapshot_version is None
            else [self._folder(_SNAPSHOTS_DIR, snapshot_version)]
        )
        change_versions = range(
            0 if snapshot_version is None else snapshot_version + 1, version + 1
        )
        return base + [self._folder(_CHANGES_DIR, v) for v in change_versions]

    def _has_outgrown_base(self, version: int) -> bool:
        paths = (folder.readable_path() for folder in self._folders(version))
        base_size, *change_sizes = (Location(self.spark, path).size() for path in paths)
        return sum(change_sizes) >= _SNAPSHOT_CHANGE_RATIO * base_size

    def _latest(self, subdir: str, max_version: float = math.inf) -> int | None:
        paths = f"{self.path}/{subdir}", f"{self.path}/{subdir}/{SUPERSEDED_DIR}"
        names = {
            name for path in paths for name in Location(self.spark, path).child_names()
        }
        for version in sorted(
            (int(name) for name in names if name.isdigit()), reverse=True
        ):
            if version <= max_version and self._folder(subdir, version).is_complete():
                return version
        return None

    def _folder(self, subdir: str, version: int) -> ParquetExport:
        return ParquetExport(self.spark, self.path, f"{subdir}/{version:010d}")

    def _scan(self, folders: Sequence[ParquetExport]) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).to(self._stored_schema())
        reader = self.spark.read.schema(self._stored_schema())
        return reader.parquet(*(folder.readable_path() for folder in folders))

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.schema}, _version bigint, _deleted boolean"
        ).toNullable()


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").drop("_version", "_deleted")

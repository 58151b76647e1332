"""Maintain lookup copies of the daily series, hash-partitioned by portfolio id.

The series arrive by day, so every file has rows for every portfolio and any lookup needs a full
scan. With these copies, a request for n portfolios reads at most n partitions, plus the source
files that arrived since the last refresh. A missed refresh slows lookups but loses no rows.

Each refresh appends a file to every partition. A rebuild starts a new *generation* of compacted
files. Earlier generations stay readable, and cleanup is left to the storage retention policy.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wealthloom.jobs.bucketing import SERIES
from wealthloom.scratch import released_afterwards
from wealthloom.sources.file_log import Backlog
from wealthloom.sources.filesystem import SUCCESS_MARKER, Location
from wealthloom.sources.id_partitions import IdPartitions, union_unpartitioned_rows
from wealthloom.sources.schemas import SCHEMAS
from wealthloom.sources.warehouse import Warehouse

COPIES = "series_by_id"
GENERATIONS = f"{COPIES}/generations"


def refresh(warehouse: Warehouse, output: str, partitions: int) -> Warehouse:
    """Append the files added since the last refresh, and return a warehouse that reads the copies.

    Each copy is a streaming sink. Its checkpoint tracks the processed files, and readers see only
    committed batches, so an interrupted refresh is safe to retry. Set ``partitions`` to several
    times the number of ids in a typical request.
    """
    _Generation.current(warehouse.spark, output).extend(warehouse, partitions)
    return with_lookup_copies(warehouse, output)


def rebuild(warehouse: Warehouse, output: str, partitions: int) -> Warehouse:
    """Rebuild the copies to compact small files, change ``partitions`` or pick up rewritten files.

    Lookups and refreshes use the previous generation until the new one is complete. An interrupted
    rebuild resumes if it is rerun with the same ``partitions``.
    """
    number = _Generation.current(warehouse.spark, output).number + 1
    generation = _Generation(
        number, f"{output}/{GENERATIONS}/{number:06d}-in-{partitions}"
    )
    generation.extend(warehouse, partitions)
    generation.marker(warehouse.spark).write_text("")
    return with_lookup_copies(warehouse, output)


def with_lookup_copies(warehouse: Warehouse, output: str) -> Warehouse:
    """Return a warehouse that reads its series from the copies in ``output`` plus any newer files.

    Until the next refresh a row may appear twice, like any other duplicate in a series. Streams,
    SQL queries and sources that are not plain folders use only the copy.
    """
    generation = _Generation.current(warehouse.spark, output)
    paths = {**warehouse.paths, **{name: generation.path(name) for name in SERIES}}
    catalog = {
        name: table for name, table in warehouse.catalog.items() if name not in SERIES
    }
    fields = {**vars(warehouse), "paths": paths, "catalog": catalog}
    return _WarehouseWithCopies(**fields, source=warehouse, generation=generation)


@dataclass(frozen=True)
class _Generation:
    """One set of lookup copies, with their checkpoints and logs of copied source files."""

    number: int
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, output: str) -> "_Generation":
        """Return the generation of the last completed rebuild, or the initial one if none."""
        for name in sorted(
            Location(spark, f"{output}/{GENERATIONS}").child_names(), reverse=True
        ):
            if (number := name.partition("-")[0]).isdigit():
                generation = cls(int(number), f"{output}/{GENERATIONS}/{name}")
                if generation.marker(spark).exists():
                    return generation
        return cls(0, f"{output}/{COPIES}")

    def path(self, name: str) -> str:
        """Return the path of the lookup copy for a series."""
        return f"{self.folder}/{name}"

    def marker(self, spark: SparkSession) -> Location:
        """Return the location of the success marker written when a rebuild completes."""
        return Location(spark, f"{self.folder}/{SUCCESS_MARKER}")

    def uncopied(self, source: Warehouse, name: str) -> Backlog:
        """Return the backlog of source files that may be missing from the copy of a series."""
        return Backlog.of(source, name, f"{self.folder}/copied_files/{name}")

    @released_afterwards()
    def extend(self, source: Warehouse, partitions: int) -> None:
        """Incrementally copy new data from ``source`` into this generation."""
        if partitions < 1:
            raise ValueError("partitions must be positive")
        layout = IdPartitions.folders(partitions)
        for name in SERIES:
            path = self.path(name)
            existing_layout = IdPartitions.named_in(
                Location(source.spark, path).child_names()
            )
            if existing_layout not in (None, layout):
                message = (
                    f"{path} has {existing_layout.count} partitions, not {partitions}"
                )
                raise ValueError(f"{message}; only a rebuild can change that")
            # List the files before starting the stream, so only files it has processed are logged.
            backlog = self.uncopied(source, name)
            (
                layout.assign(source.stream(name))
                .hint("rebalance", layout.of_file)
                .writeStream.partitionBy(layout.of_file)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(availableNow=True)
                .start(path, format="parquet")
                .awaitTermination()
            )
            backlog.finish()


@dataclass(frozen=True, kw_only=True)
class _WarehouseWithCopies(Warehouse):
    source: Warehouse
    generation: _Generation

    def __getitem__(self, name: str) -> DataFrame:
        if (
            name in SERIES
            and (backlog := self.generation.uncopied(self.source, name)).has_files
        ):
            lookup_copy = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.paths[name]
            )
            return union_unpartitioned_rows(lookup_copy, backlog.rows)
        return super().__getitem__(name)

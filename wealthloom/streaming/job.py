"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wealthloom.scratch import released_afterwards
from wealthloom.sources.exports import ParquetExport
from wealthloom.sources.keyed_table import KeyedTable
from wealthloom.sources.warehouse import Warehouse


class LoggedRows(NamedTuple):
    """Log rows from previous batches (``earlier``) and from the current batch (``new``)."""

    earlier: DataFrame
    new: DataFrame

    def history(self) -> DataFrame:
        """Return the union of the earlier and new rows."""
        return self.earlier.unionByName(self.new)


class StreamJob(ABC):
    """A streaming job that maintains ``table``, upserting rows of ``schema`` by ``key``.

    The table and checkpoint are stored in ``<output>/<name>`` and must stay in sync. Batch n is
    written as table version n, so replaying a batch after a restart is idempotent.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    output_mode = "append"
    snapshot_every = KeyedTable.snapshot_every

    def __init__(self, warehouse: Warehouse, output: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = f"{output}/{self.name}"
        self.table = self._table("table", self.schema, self.key)

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    def store(self, batch: DataFrame, version: int) -> None:
        """Write a batch as the given version of ``table``. Any other writes must come first."""
        self.table.upsert(version, batch)

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.table.read()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        Without a trigger ``interval`` such as ``5 minutes``, process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_once)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start().awaitTermination()
        return self.result()

    def log(self, name: str, df: DataFrame, version: int) -> LoggedRows:
        """Append a batch's rows to the named log. A replayed batch overwrites its earlier write."""
        log_table = self._table(name, df.schema.toDDL())
        log_table.upsert(version, df)
        return LoggedRows(
            log_table.read(before=version), log_table.read_version(version)
        )

    def prepared(
        self,
        name: str,
        tables: Sequence[str],
        build: Callable[..., DataFrame],
        *settings: object,
    ) -> DataFrame:
        """Materialize ``build(*tables, *settings)`` from static tables and return the result.

        The result is reused across batches and restarts, and is rebuilt only if the tables'
        files or the settings change.
        """
        fingerprint = repr([*map(self.warehouse.state_of, tables), *settings])
        cache_key = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        export = ParquetExport(self.spark, self.folder, f"{name}/{cache_key}")
        if not export.is_complete():
            export.save(build(*(self.warehouse[table] for table in tables), *settings))
        return self.spark.read.parquet(export.readable_path())

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key, self.snapshot_every
        )

    def _store_once(self, batch: DataFrame, version: int) -> None:
        expected_version = self.table.next_version()
        if version == expected_version:
            with released_afterwards():
                self.store(batch, version)
        elif version == expected_version - 1:
            # Already written before the restart. Spark must still run the batch to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint and table in {self.folder} do not belong together"
            )

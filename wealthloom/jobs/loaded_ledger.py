"""Load deliveries into a single ledger table, with schema evolution."""

import json
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, first, lit, size, struct
from pyspark.sql.types import StructType

from wealthloom.operators.pruning import matches_dates_in
from wealthloom.scratch import cached
from wealthloom.sources.filesystem import Location
from wealthloom.sources.keyed_table import KeyedTable
from wealthloom.sources.schemas import SCHEMAS
from wealthloom.sources.warehouse import SchemaMismatch, Warehouse

ROWS_PER_TASK = 500_000

_KEY = ["load_day", "transaction_id"]

# A transaction id is a hot key if its duplicates would fill about a fifth of a task.
_SAMPLED_PER_TASK = 100
_SAMPLED_IF_CROWDED = 20


class LoadedLedger:
    """The ledger in ``<output>/ledger``: one row per transaction, with every column ever delivered.

    New transactions are appended. In the rare case that a duplicate fills a null column of the
    stored row, it is upserted into a small amendments table, so delivery order affects no value.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = f"{output}/ledger"

    def load(self, delivery: DataFrame) -> None:
        """Load a delivery idempotently, matching its columns by name.

        Duplicates share their ``loaded_at``, so only stored rows from the same load days are read.
        """
        columns = self._widen(delivery.schema)
        added, amended = self._tables(columns)
        incoming = delivery.to(columns).select(
            F.col("loaded_at").cast("date").alias("load_day"),
            "transaction_id",
            struct("*").alias("row"),
        )
        existing = self._rows(columns).filter(matches_dates_in(incoming, "load_day"))

        fields = [F.col("row")[name] for name in columns.names]
        non_null_count = size(
            array_remove(array(*(col.isNull() for col in fields)), True)
        )
        first_values = (
            first(col, True).alias(name) for col, name in zip(fields, columns.names)
        )
        row = struct(*first_values).alias("row")
        existing_count = existing.count()
        combined = incoming.unionByName(
            existing.withColumn("filled", non_null_count), allowMissingColumns=True
        )
        merged = _merge(
            combined,
            incoming.count() + existing_count,
            row,
            F.max("filled").alias("filled"),
        )
        if not existing_count:
            added.upsert(added.next_version(), merged)
            return
        with cached(merged):
            added.upsert(added.next_version(), merged.filter(F.col("filled").isNull()))
            if not (
                amendments := merged.filter(non_null_count > F.col("filled"))
            ).isEmpty():
                amended.upsert(amended.next_version(), amendments)

    def read(self) -> DataFrame:
        """Read the ledger, with the declared columns first and extra columns sorted by name.

        Columns that were never delivered for a transaction are null.
        """
        return self._rows(self._columns()).select("row.*")

    def within(self, warehouse: Warehouse) -> Warehouse:
        """Return a warehouse that reads ``transactions`` from this ledger, for extracts and SQL."""
        view = f"loaded_ledger_{uuid.uuid4().hex}"
        self.read().createTempView(view)
        return replace(warehouse, catalog={**warehouse.catalog, "transactions": view})

    def _rows(self, columns: StructType) -> DataFrame:
        added, amended = (table.read() for table in self._tables(columns))
        return added.join(amended, _KEY, "left_anti").unionByName(amended)

    def _tables(self, columns: StructType) -> tuple[KeyedTable, KeyedTable]:
        """Return the tables of added and amended transactions.

        Delivered columns are nested in ``row`` so they cannot collide with the tables' own columns.
        """
        schema = StructType.fromDDL("load_day date, transaction_id bigint").add(
            "row", columns
        )
        return (
            KeyedTable(self.spark, f"{self.folder}/added", schema.toDDL()),
            KeyedTable(self.spark, f"{self.folder}/amended", schema.toDDL(), _KEY),
        )

    def _columns(self) -> StructType:
        """Return the latest fully written schema, defaulting to the declared one.

        Each schema version is a separate file, so an interrupted write cannot lose an earlier one.
        """
        columns = StructType.fromDDL(SCHEMAS["transactions"])
        for name in sorted(
            Location(self.spark, f"{self.folder}/columns").child_names()
        ):
            schema_json = Location(
                self.spark, f"{self.folder}/columns/{name}"
            ).read_text()
            if schema_json.endswith("\n"):
                columns = StructType.fromJson(json.loads(schema_json))
        return columns

    def _widen(self, incoming_schema: StructType) -> StructType:
        columns = self._columns()
        fields_by_name = {field.name.lower(): field for field in columns}
        for field in incoming_schema.toNullable():
            expected = fields_by_name.setdefault(field.name.lower(), field).dataType
            if field.dataType != expected:
                raise SchemaMismatch(
                    f"{field.simpleString()} must be {expected.simpleString()}"
                )
        if len(fields_by_name) > len(columns):
            declared_names = StructType.fromDDL(SCHEMAS["transactions"]).names
            names = declared_names + sorted(fields_by_name.keys() - declared_names)
            columns = StructType([fields_by_name[name] for name in names])
            schema_file = Location(
                self.spark, f"{self.folder}/columns/{len(columns):06d}"
            )
            schema_file.write_text(columns.json() + "\n")
        return columns


def _merge(df: DataFrame, row_count: int, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per transaction, with about ``ROWS_PER_TASK`` rows in each task.

    Aggregating strings requires a sort. A map-side sort would hold all the rows of a file at once,
    so a large delivery is repartitioned first. Only hot keys are partially aggregated before the
    shuffle, to avoid skewed tasks. Both paths give the same result.
    """
    if row_count <= ROWS_PER_TASK:
        return df.groupBy(_KEY).agg(*aggregates)
    sample = df.select("transaction_id").sample(
        _SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0
    )
    hot_keys = (
        sample.groupBy("transaction_id")
        .count()
        .filter(F.col("count") >= _SAMPLED_IF_CROWDED)
    )
    hot_ids = [row.transaction_id for row in hot_keys.dropna().collect()]
    is_hot_key = (
        F.col("transaction_id").isin(hot_ids).eqNullSafe(True)
        if hot_ids
        else lit(False)
    )

    num_tasks = max(
        -(-row_count // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
    non_skewed = (
        df.filter(~is_hot_key)
        .repartition(num_tasks, *_KEY)
        .groupBy(_KEY)
        .agg(*aggregates)
    )
    return non_skewed.union(df.filter(is_hot_key).groupBy(_KEY).agg(*aggregates))

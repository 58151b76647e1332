"""Ingest holdings reports from the landing folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wealthloom.functions.dates import timestamp_ntz_literal
from wealthloom.operators import deliveries
from wealthloom.operators.allocations import SNAPSHOT_KEY
from wealthloom.operators.deliveries import (
    DELIVERY_ORDER,
    QUARANTINE_SCHEMA,
    DeliveryFormat,
)
from wealthloom.operators.pruning import matches_dates_in
from wealthloom.scratch import materialize, released_afterwards
from wealthloom.sources.exports import CsvExport, ParquetExport
from wealthloom.sources.keyed_table import KeyedTable
from wealthloom.sources.warehouse import Warehouse

DAILY_RECORDS = "loaded_records"
UNREADABLE_FILES = "unreadable_files"

_FILE_KEY = ["file_path", "modified_at"]
_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz"
_SNAPSHOT_SCHEMA = (
    "portfolio_id string, snapshot_dt date, payload string, "
    "modified_at timestamp_ntz, file_path string, position int"
)


def load_day(
    warehouse: Warehouse,
    output: str,
    day: date,
    delivery_format: DeliveryFormat = DeliveryFormat(),
) -> DataFrame:
    """Overwrite one day's partition with records from the files whose path contains that date.

    Unreadable files are skipped and listed in that day's quarantine partition.
    """
    spark = warehouse.spark
    partition = f"snapshot_dt={day}"
    files = warehouse["allocation_files"].filter(
        col("file_path").contains(f"{day:%Y%m%d}")
    )
    with released_afterwards():
        delivered = deliveries.deliveries(deliveries.open_files(files, delivery_format))
        unreadable = delivered.filter(col("position").isNull()).select(
            "file_path", "reason"
        )
        CsvExport(spark, output, f"{UNREADABLE_FILES}/{partition}").save(unreadable)
        records = deliveries.loaded_records(delivered)
        table = ParquetExport(spark, output, f"{DAILY_RECORDS}/{partition}")
        saved_records = table.write(records.drop("snapshot_dt"))
    return saved_records.withColumn("snapshot_dt", lit(day)).select(*records.columns)


def snapshot_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of one payload per portfolio and day, with its source delivery, if any."""
    return KeyedTable(
        spark, f"{output}/allocation_snapshots", _SNAPSHOT_SCHEMA, SNAPSHOT_KEY
    )


def quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of unreadable files and invalid records, with their rejection reasons."""
    return KeyedTable(
        spark, f"{output}/quarantine", QUARANTINE_SCHEMA, ["file_path", "position"]
    )


def merge(
    warehouse: Warehouse,
    output: str,
    delivery_format: DeliveryFormat = DeliveryFormat(),
) -> DataFrame:
    """Upsert the landed files into the snapshot table, keeping the latest valid delivery per key.

    The table is seeded from ``allocation_records``. Merged files are logged and not read again
    unless they are re-sent. Each row tracks its source delivery, so merging a superseded file, or
    merging a file again after an interruption, is a no-op.
    """
    spark = warehouse.spark
    table = snapshot_table(spark, output)
    if table.latest_version() is None:
        table.upsert(
            0, warehouse["allocation_records"].dropDuplicates(list(SNAPSHOT_KEY))
        )

    file_log = KeyedTable(spark, f"{output}/merged_files", _FILE_SCHEMA)
    files = warehouse["allocation_files"]
    files = files.filter(col("file_path").startswith(delivery_format.prefix))
    new_files = materialize(
        files.select(_FILE_KEY).join(file_log.read(), _FILE_KEY, "left_anti")
    )
    if min_modified_at := new_files.agg(F.min("modified_at")).first()[0]:
        files = files.filter(
            col("modified_at") >= timestamp_ntz_literal(min_modified_at)
        ).join(new_files, _FILE_KEY, "left_semi")
        opened_files = deliveries.open_files(files, delivery_format)
        _upsert(opened_files, table, quarantine_table(spark, output))
        file_log.upsert(file_log.next_version(), new_files)
    return table.read().select(
        *SNAPSHOT_KEY, "payload", col("file_path").alias("source_path")
    )


def _upsert(opened_files: DataFrame, table: KeyedTable, quarantine: KeyedTable) -> None:
    with released_afterwards():
        delivered = deliveries.deliveries(opened_files).drop("root")
        quarantine.upsert(
            quarantine.next_version(), deliveries.select_rejected_deliveries(delivered)
        )
        candidates = deliveries.select_valid_deliveries(delivered)
        existing = table.read().filter(matches_dates_in(candidates, "snapshot_dt"))
        upserts = deliveries.select_upserts(
            candidates, existing, SNAPSHOT_KEY, DELIVERY_ORDER
        )
        table.upsert(table.next_version(), upserts)

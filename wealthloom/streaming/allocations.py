"""Streaming ingestion of holdings report files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wealthloom.functions.payloads import child_values
from wealthloom.jobs.allocations import quarantine_table
from wealthloom.operators import deliveries
from wealthloom.operators.allocations import explode_classes
from wealthloom.operators.deliveries import DELIVERY_ORDER, DeliveryFormat
from wealthloom.sources.warehouse import Warehouse
from wealthloom.streaming.job import StreamJob


class CurrentAllocations(StreamJob):
    """Maintains the asset classes from each portfolio's latest report, and a ``quarantine`` table.

    All of a portfolio's classes are stored in one row, so a newer report replaces them
    together, and a report with no classes still supersedes older reports.
    """

    name = "current_allocations"
    schema = (
        "portfolio_id string, snapshot_dt date, modified_at timestamp_ntz, file_path string, "
        "position int, classes array<struct<name: string, value: double>>"
    )
    key = ("portfolio_id",)

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        delivery_format: DeliveryFormat = DeliveryFormat(),
    ):
        super().__init__(warehouse, output)
        self.delivery_format = delivery_format
        self.quarantine = quarantine_table(self.spark, self.folder)

    def changes(self) -> DataFrame:
        files = self.warehouse.stream("allocation_files")
        return deliveries.open_files(files, self.delivery_format)

    def store(self, batch: DataFrame, version: int) -> None:
        order_columns = ("snapshot_dt", *DELIVERY_ORDER)
        batch_deliveries = deliveries.deliveries(batch)
        self.quarantine.upsert(
            version, deliveries.select_rejected_deliveries(batch_deliveries)
        )
        valid_reports = deliveries.select_valid_deliveries(batch_deliveries).withColumn(
            "classes", child_values(col("root"))
        )
        candidates = valid_reports.drop("payload", "root")
        upserts = deliveries.select_upserts(
            candidates, self.table.read(), self.key, order_columns
        )
        self.table.upsert(version, upserts)

    def result(self) -> DataFrame:
        reports = self.table.read().select("portfolio_id", "snapshot_dt", "classes")
        return explode_classes(reports).select(
            "portfolio_id", "position", "snapshot_dt", "class_name", "value"
        )

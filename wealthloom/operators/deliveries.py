"""Ingest holdings reports delivered as gzipped JSON files in a landing folder.

A record file is an array of ``{portfolio id, payload}``, where each payload is a JSON-encoded
string. A bare report is a file containing a single payload. Corrupt files are flagged instead of
raising an error, and no partial records are recovered from them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, max_by, struct, when

from wealthloom.functions.paths import extract_date_from_path
from wealthloom.functions.payloads import child_values, node_value
from wealthloom.operators.allocations import explode_classes
from wealthloom.operators.gzipped_json import (
    DOCUMENT,
    OVERSIZED,
    RECORDS,
    UNREADABLE,
    extract_records,
)
from wealthloom.operators.payloads import with_root

# When a snapshot has several deliveries, the last one in this sort order takes precedence.
DELIVERY_ORDER = ("modified_at", "file_path", "position")
QUARANTINE_SCHEMA = "file_path string, position int, reason string"


@dataclass(frozen=True)
class DeliveryFormat:
    """The reports' path prefix in the landing folder and the id and payload field names.

    There is no limit on a file's decompressed size, but each record or bare report must fit in
    task memory. If one exceeds ``max_report_chars``, its file is quarantined as oversized.
    """

    prefix: str = "snapshots/"
    id_field: str = "portfolio_id"
    payload_field: str = "payload"
    max_report_chars: int = 256 * 2**20


def open_files(
    files: DataFrame, delivery_format: DeliveryFormat = DeliveryFormat()
) -> DataFrame:
    """Run ``extract_records`` on files under the prefix and add ``snapshot_dt`` from each path."""
    fields = delivery_format.id_field, delivery_format.payload_field
    matching_files = files.filter(col("file_path").startswith(delivery_format.prefix))
    raw_records = extract_records(
        matching_files, fields, delivery_format.max_report_chars
    )
    return raw_records.withColumn(
        "snapshot_dt", extract_date_from_path(col("file_path"))
    )


def folder_summary(raw_records: DataFrame) -> DataFrame:
    """Summarize each file's layout, with record, portfolio and tree counts for record files."""

    def when_record_file(count: Column) -> Column:
        return when(col("found") == RECORDS, count)

    document_layout = when(F.count("root") > 0, "bare").otherwise("other")
    parsed = with_root(raw_records, 0).withColumnRenamed("layout", "found")
    summary = parsed.groupBy("file_path", "snapshot_dt", "found").agg(
        when(col("found") == DOCUMENT, document_layout)
        .otherwise(col("found"))
        .alias("layout"),
        when_record_file(F.count("position")).alias("record_count"),
        when_record_file(count_distinct("portfolio_id")).alias("portfolio_count"),
        when_record_file(F.count("root")).alias("tree_count"),
    )
    return summary.drop("found")


def standalone_reports(raw_records: DataFrame) -> DataFrame:
    """Extract the asset classes from files that contain a single report."""
    root = col("root")
    reports = with_root(raw_records.filter(col("layout") == DOCUMENT), 1).select(
        "file_path",
        root["name"].alias("root_name"),
        child_values(root).alias("classes"),
    )
    return explode_classes(reports).select(
        "file_path", "position", "root_name", "class_name", "value"
    )


def deliveries(raw_records: DataFrame) -> DataFrame:
    """Return one row per record with its parsed ``root``, plus one row per rejected file.

    Rejected files have a null ``position``. ``reason`` explains why a row cannot update a
    portfolio's holdings, and is null for valid rows.
    """
    reason = (
        when(col("layout") == UNREADABLE, "unreadable file")
        .when(col("layout") == OVERSIZED, "oversized file or report")
        .when(col("snapshot_dt").isNull(), "no snapshot day in path")
        .when(col("portfolio_id").isNull(), "no portfolio id")
        .when(col("root").isNull(), "payload has no tree")
    )
    records = raw_records.filter(
        isnotnull("position") | col("layout").isin(UNREADABLE, OVERSIZED)
    )
    parsed = with_root(records.withColumn("as_sent", col("payload")), 1)
    validated = parsed.withColumn("reason", reason).drop("layout")
    return validated.withColumnRenamed("as_sent", "payload")


def loaded_records(deliveries_df: DataFrame) -> DataFrame:
    """Return every record in ``deliveries``, valid or not, with its root's name and value."""
    root = col("root")
    return deliveries_df.filter(col("position").isNotNull()).select(
        "file_path",
        "position",
        "snapshot_dt",
        "portfolio_id",
        "payload",
        root.isNotNull().alias("has_tree"),
        root["name"].alias("root_name"),
        node_value(root).alias("total_value"),
    )


def select_rejected_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``deliveries`` to quarantine, in ``QUARANTINE_SCHEMA``."""
    return deliveries_df.filter(col("reason").isNotNull()).select(
        "file_path", "position", "reason"
    )


def select_valid_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``deliveries`` that have a snapshot date, a portfolio id and a holdings tree."""
    return deliveries_df.filter(col("reason").isNull()).drop("reason")


def select_upserts(
    source: DataFrame, target: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest source row per key, if it is new or sorts after the target row.

    Rows are compared on ``order_by``, so merges are idempotent and independent of file order.
    """
    value_columns = [name for name in source.columns if name not in key]
    latest = source.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("row")
    )
    target_versions = target.select(*key, struct(*order_by).alias("incumbent"))
    return (
        latest.select(*key, "row.*")
        .join(target_versions, list(key), "left")
        .filter(col("incumbent").isNull() | (struct(*order_by) > col("incumbent")))
        .drop("incumbent")
    )

"""CSV, Parquet and model outputs.

An export is a named folder inside a job's output folder. A write overwrites only that export.
The new version is written to a staging folder and moved into place once complete, so a failed
rerun leaves the previous version intact. After a successful rerun, the previous version is
archived under ``_superseded`` and left to the storage retention policy.

The swap takes two renames, between which the previous version is held at a fixed backup path. If
the job is killed at that point, readers fall back to the backup and the next write recovers it.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_replace, split
from pyspark.sql.types import StructType

from wealthloom.functions.csv_text import parse_csv_line
from wealthloom.scratch import cached
from wealthloom.sources.filesystem import (
    SUCCESS_MARKER,
    FULL_OVERWRITE_OPTIONS,
    Location,
    TemporaryFolder,
)

SUPERSEDED_DIR = "_superseded"

# Fields may contain line breaks, so CSV files are not splittable and each is read by one task.
ROWS_PER_CSV_FILE = 200_000

_OUTGOING_DIR = "outgoing"

# RFC 4180 quoting, preserving whitespace and line breaks within fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader auto-detects line endings. By default Spark truncates timestamps to milliseconds.
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Null is written as an empty field and the empty string as "". The reader distinguishes them
# only if its nullValue is something else, so it is set to a Unicode noncharacter.
_SENTINEL_CHAR = chr(0xFFFF)

# With noncharacters as the separator and quote, a single column is written verbatim.
_RAW_LINE_OPTIONS = {
    **_CSV_WRITE_OPTIONS,
    "header": "false",
    "sep": _SENTINEL_CHAR,
    "quote": chr(0xFFFE),
}


@dataclass(frozen=True)
class Export:
    """An output stored in the subfolder ``name`` of ``folder``."""

    spark: SparkSession
    folder: str
    name: str

    def __post_init__(self) -> None:
        if {"", ".", ".."} & set(self.name.split("/")):
            raise ValueError(
                f"an export must lie inside its folder, and {self.name!r} does not"
            )

    @property
    def path(self) -> str:
        """The export's output path."""
        return f"{self.folder}/{self.name}"

    def readable_path(self) -> str:
        """Return ``path``, or the previous version's backup path if a swap is incomplete."""
        if Location(self.spark, self.path).exists():
            return self.path
        backup_path = self._superseded(_OUTGOING_DIR)
        return backup_path if Location(self.spark, backup_path).exists() else self.path

    def exists(self) -> bool:
        """Return whether the export exists, even if it is incomplete."""
        return Location(self.spark, self.readable_path()).exists()

    def is_complete(self) -> bool:
        """Return whether the last full write completed, based on its success marker."""
        return Location(self.spark, f"{self.readable_path()}/{SUCCESS_MARKER}").exists()

    def _publish(self, write_fn: Callable[[str], None]) -> None:
        if not self.exists():
            write_fn(self.path)
            return
        # Spark's readers ignore folders whose names start with an underscore.
        parent, _, name = self.path.rpartition("/")
        staging_dir = TemporaryFolder(
            self.spark, f"{parent}/_staged-{_generate_version_name()}"
        )
        staged = Location(self.spark, f"{staging_dir.qualified()}/{name}")
        published = Location(self.spark, self.path)
        try:
            write_fn(staged.qualified())
            self._settle()
            published.move_to(Location(self.spark, self._superseded(_OUTGOING_DIR)))
            staged.move_to(published)
        finally:
            self._settle()
            staging_dir.discard()
        self.spark.catalog.refreshByPath(self.path)

    def _settle(self) -> None:
        """Archive any pending backup if a new version was published; otherwise restore it."""
        backup = Location(self.spark, self._superseded(_OUTGOING_DIR))
        if backup.exists():
            is_replaced = Location(self.spark, self.path).exists()
            target = (
                self._superseded(_generate_version_name()) if is_replaced else self.path
            )
            backup.move_to(Location(self.spark, target))

    def _superseded(self, version_name: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/{SUPERSEDED_DIR}/{name}/{version_name}"


class ParquetExport(Export):
    """A Parquet table for downstream processing."""

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.save(df)
        return self.read(df.schema)

    def save(self, df: DataFrame, **options: str) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df.write.options(**FULL_OVERWRITE_OPTIONS, **options).parquet)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table with the given schema."""
        return self.spark.read.schema(schema).parquet(self.readable_path())


class ModelExport(Export):
    """A trained MLlib model."""

    def save(self, model: MLWritable) -> None:
        """Overwrite the saved model."""
        self._publish(model.save)


class CsvExport(Export):
    """CSV files with a header, for users and external systems. Strings round-trip unchanged."""

    def write(self, df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the whole export with ``df`` and read it back.

        The output is partitioned by the ``split_by`` columns, with one folder per partition.
        """
        self.save(df, split_by)
        return self.read(df.schema)

    def save(self, df: DataFrame, split_by: Sequence[str] = ()) -> None:
        """Overwrite the whole export with ``df``."""
        self._publish(
            _build_writer(df, split_by)
            .options(**FULL_OVERWRITE_OPTIONS, **_CSV_WRITE_OPTIONS)
            .save
        )

    def replace_slices(self, df: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``partitions_df``.

        The export is partitioned by the columns of ``partitions_df``. Dynamic partition overwrite
        stages the files and commits only once all are written, but it skips empty partitions.
        A second write gives each of those a header-only file, so no stale data remains.
        """
        split_by = partitions_df.columns
        if (existing := self.split_columns()) and existing != split_by:
            raise ValueError(f"{self.path} is split by {existing}, not by {split_by}")
        header = ",".join(name for name in df.columns if name not in split_by)
        with cached(df):
            self._overwrite_slices(
                _build_writer(df, split_by).options(**_CSV_WRITE_OPTIONS)
            )
            empty_partitions_df = partitions_df.join(
                df.select(*split_by).distinct(), split_by, "left_anti"
            )
            self.replace_lines(empty_partitions_df.withColumn("line", lit(header)))

    def replace_lines(self, lines_df: DataFrame) -> None:
        """Overwrite partitions with preformatted lines, in order, so each can have its own header.

        The export is partitioned by all columns except ``line``. Spark never writes an empty
        line, so empty lines within a quoted field are padded with a carriage return.
        """
        physical_lines = split(regexp_replace("line", r"(?<=\n)(?=\n)", "\r"), "\n")
        exploded_df = lines_df.withColumn("line", explode(physical_lines))
        writer = exploded_df.write.format("csv").options(**_RAW_LINE_OPTIONS)
        self._overwrite_slices(writer.partitionBy(lines_df.drop("line").columns))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the export. Filters on its partition columns use partition pruning."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        reader = self.spark.read.schema(schema).options(**_CSV_DIALECT)
        df = reader.csv(self.readable_path(), multiLine=True, nullValue=_SENTINEL_CHAR)
        # Spark moves partition columns to the end, so restore the schema's column order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def split_columns(self) -> list[str]:
        """Return the export's partition columns, or an empty list if it has no partitions."""
        columns, path = [], self.readable_path()
        while partition_dirs := [
            name for name in Location(self.spark, path).child_names() if "=" in name
        ]:
            columns.append(partition_dirs[0].partition("=")[0])
            path = f"{path}/{partition_dirs[0]}"
        return columns

    def headings(self) -> list[str]:
        """Return the header fields exactly as written."""
        lines_df = self.spark.read.text(self.readable_path())
        return lines_df.select(parse_csv_line(col("value"))).first()[0]

    def _overwrite_slices(self, writer: DataFrameWriter) -> None:
        self._settle()
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")


def _generate_version_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _build_writer(df: DataFrame, split_by: Sequence[str]) -> DataFrameWriter:
    """Build a CSV writer partitioned by ``split_by``.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks.
    Files are capped at ``ROWS_PER_CSV_FILE`` rows, unless the session sets its own limit.
    """
    if split_by:
        df = df.hint("rebalance", *split_by)
    max_records = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    writer = df.write.option(
        "maxRecordsPerFile", max_records if max_records > 0 else ROWS_PER_CSV_FILE
    )
    return writer.format("csv").partitionBy(*split_by)

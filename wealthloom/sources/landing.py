"""Readers that load raw landing folders with the schemas of the corresponding source tables."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    convert_timezone,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wealthloom.functions.cohorts import parse_roster_file_name
from wealthloom.functions.paths import percent_decode, relative_to
from wealthloom.sources.filesystem import Location, get_max_split_bytes

_ROSTER_FILE_SCHEMA = "row_index string, external_id string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Matches a complete single-line CSV record: every field is either quote-free or fully quoted.
_CELL = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_WHOLE_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\r?\z"

# A task holds the compressed file in memory, but never its full decompressed contents.
MAX_PACKED_BYTES = 2**30


def read_daily_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, external_id)`` for every line of the roster files in a folder.

    Each file has the header ``,0`` followed by ``<index>,<id>`` lines. Only files with a valid
    name are opened, since other files may contain anything. An extra row with a null id is
    added for every listed file, so that misnamed files and empty rosters still appear.

    Large files are read in parallel splits unless they contain a quoted line break.
    """
    files = spark.read.csv(
        folder, schema=_ROSTER_FILE_SCHEMA, escape='"', multiLine=True
    )
    is_splittable = _build_splittable_filter(files, folder)
    if is_splittable is None:
        lines = _parse_roster_lines(files)
    else:
        splittable_files = spark.read.csv(
            folder, schema=_ROSTER_FILE_SCHEMA, escape='"'
        ).filter(is_splittable)
        lines = _parse_roster_lines(files.filter(~is_splittable)).union(
            _parse_roster_lines(splittable_files)
        )
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    file_names = paths.select(
        percent_decode(substring_index("path", "/", -1)).alias("file_name")
    )
    return lines.unionByName(file_names, allowMissingColumns=True)


def _parse_roster_lines(files: DataFrame) -> DataFrame:
    is_header = col("row_index").isNull() & (col("external_id") == "0")
    external_id = when(~is_header, col("external_id")).alias("external_id")
    return files.filter(_is_roster()).select(_file_name(), external_id)


def _build_splittable_filter(files: DataFrame, folder: str) -> Column | None:
    """Build a filter for roster files that exceed the split size and have one record per line.

    Return None if no roster file exceeds the split size. Only large files are scanned, also in
    splits, and the filter lists only the paths that cannot be split.
    """
    spark = files.sparkSession
    path = col("_metadata.file_path")
    is_large = _is_roster() & (col("_metadata.file_size") > get_max_split_bytes(spark))
    if files.filter(is_large).isEmpty():
        return None
    lines = spark.read.text(folder, lineSep="\n").filter(is_large)
    unsplittable_paths = lines.filter(~col("value").rlike(_WHOLE_RECORD)).agg(
        collect_set(path)
    )
    return is_large & ~path.isin(unsplittable_paths.first()[0])


def _file_name() -> Column:
    return percent_decode(col("_metadata.file_name")).alias("file_name")


def _is_roster() -> Column:
    return parse_roster_file_name(_file_name())["dt"].isNotNull()


def read_fixed_roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, line_no, line_text)`` for the wide roster files under a folder.

    ``line_no`` is 0 for the header and increases monotonically within a file. It has gaps
    between the splits of a large file, so that each split can be numbered by a separate task.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        percent_decode(col("_metadata.file_path")).alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    split_window = Window.partitionBy("path", "split_start").orderBy("read_order")
    return lines.select(
        relative_to(col("path"), Location(spark, folder).qualified()).alias(
            "file_name"
        ),
        (col("split_start") + row_number().over(split_window) - 1).alias("line_no"),
        "line_text",
    )


def read_allocation_files(
    spark: SparkSession,
    folder: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Return ``(file_path, modified_at, file_bytes)`` for every non-empty file under a folder.

    Pass ``spark.readStream`` as the reader to ingest files as they arrive. Files larger than
    ``MAX_PACKED_BYTES`` are not opened and have a null ``file_bytes``.
    """
    files = (reader or spark.read).load(
        folder,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    # Filtering on _metadata.file_path prunes files before they are opened; the path column does not.
    path = percent_decode(col("_metadata.file_path"))
    metadata_columns = (
        relative_to(path, Location(spark, folder).qualified()).alias("file_path"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
    )
    within_size_limit = col("length") <= MAX_PACKED_BYTES
    loaded_files = files.filter(within_size_limit).select(
        *metadata_columns, col("content").alias("file_bytes")
    )
    return loaded_files.unionByName(
        files.filter(~within_size_limit).select(*metadata_columns),
        allowMissingColumns=True,
    )


LANDING_READERS = {
    "daily_rosters": read_daily_rosters,
    "fixed_roster_lines": read_fixed_roster_lines,
    "allocation_files": read_allocation_files,
}

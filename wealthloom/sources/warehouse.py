"""Access to the source tables by name, as batch or streaming DataFrames."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wealthloom.sources.filesystem import Location
from wealthloom.sources.id_partitions import IdPartitions, hide_partition_column
from wealthloom.sources.landing import LANDING_READERS, read_allocation_files
from wealthloom.sources.schemas import SCHEMAS

# Cap the micro-batch size so that little work is lost if a query stops during a backlog.
_DEFAULT_STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}

# By default Spark ignores files more than a week older than the newest one it has seen,
# which could skip restored or moved files.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared columns and types."""


@dataclass(frozen=True)
class Warehouse:
    """A folder with one Parquet file or folder, ``<name>.parquet``, per source table.

    The source can be overridden per table. ``landing`` maps ``daily_rosters``,
    ``fixed_roster_lines`` or ``allocation_files`` to a folder of raw files. ``catalog`` maps
    any name to a table in the session's catalog, and ``paths`` to another Parquet file or folder.
    ``stream_options`` apply to every streaming read.
    """

    spark: SparkSession = field(repr=False)
    folder: str
    landing: Mapping[str, str] = field(default_factory=dict)
    catalog: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(
        default_factory=_DEFAULT_STREAM_OPTIONS.copy
    )
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        overridden_tables = self.catalog.keys() | self.paths.keys()
        if unknown := (self.landing.keys() - LANDING_READERS) | (
            overridden_tables - SCHEMAS.keys()
        ):
            raise ValueError(
                f"cannot read these from elsewhere: {', '.join(sorted(unknown))}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""
        if name in self.landing:
            return LANDING_READERS[name](self.spark, self.landing[name])
        if name in self.catalog:
            df = _conform_to_schema(self.spark.table(self.catalog[name]), name)
            if (metadata := self._described(name)).get(
                "Bucket Columns"
            ) == "[`portfolio_id`]":
                return IdPartitions.buckets(int(metadata["Num Buckets"])).mark(df)
            return df
        return hide_partition_column(
            self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        )

    def with_extras(self, name: str) -> DataFrame:
        """Read the full table with its declared columns, followed by any extra stored columns.

        Discovering extra columns reads every file's footer, which ``warehouse[name]`` avoids.
        """
        if name in self.landing:
            return self[name]
        if name in self.catalog:
            stored_df = self.spark.table(self.catalog[name])
            return stored_df.to(_extend_declared_schema(name, stored_df.schema))
        stored_df = self.spark.read.parquet(self._path(name), mergeSchema=True)
        reader = self.spark.read.schema(_extend_declared_schema(name, stored_df.schema))
        return hide_partition_column(reader.parquet(self._path(name)))

    def listing(self, name: str) -> DataFrame | None:
        """Return one row per file without opening it, or None if the table is not a plain folder."""
        folder = (
            self._catalog_folder(name) if name in self.catalog else self._path(name)
        )
        if folder is None or name in self.landing:
            return None
        return self.spark.read.load(folder, format="binaryFile")

    def state_of(self, name: str) -> object:
        """Return a fingerprint that changes when the table's files change.

        A catalog table with no visible files gets a new fingerprint on every call.
        """
        files = sorted(self[name].inputFiles())
        if name in self.catalog:
            return files or uuid.uuid4()
        location = Location(self.spark, self.landing.get(name) or self._path(name))
        return files, location.size(), location.modified_at()

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing files, then new files regardless of modification time."""
        reader = self.spark.readStream.options(
            **{**_NO_FILE_AGE_LIMIT_OPTIONS, **self.stream_options}
        )
        if name == "allocation_files" and name in self.landing:
            return read_allocation_files(self.spark, self.landing[name], reader)
        if name in self.catalog:
            return _conform_to_schema(reader.table(self.catalog[name]), name)
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # The file stream source accepts a folder or a glob, but not a single file path.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return (
            reader.schema(SCHEMAS[name])
            .parquet(path)
            .to(StructType.fromDDL(SCHEMAS[name]))
        )

    def register_views(self, table_names: Iterable[str] = SCHEMAS) -> None:
        """Register a temp view for each given table that exists, including any extra columns."""
        folder_entries = Location(self.spark, self.folder).child_names()
        for name in table_names:
            if (
                name in {*self.landing, *self.catalog, *self.paths}
                or f"{name}.parquet" in folder_entries
            ):
                self.with_extras(name).createOrReplaceTempView(name)

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Raise ``SchemaMismatch`` listing all declared columns that are missing or mistyped.

        Reading with a declared schema would silently return nulls for a missing column.
        Extra columns are allowed. Landing and catalog tables are validated on read instead.
        """
        mismatches = []
        for name in table_names:
            if name in self.landing or name in self.catalog:
                continue
            stored_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
            for column in StructType.fromDDL(SCHEMAS[name]):
                expected = column.dataType.simpleString()
                actual = stored_types.get(column.name, "missing")
                if actual != expected:
                    mismatches.append(
                        f"{name}.{column.name} is {actual}, declared as {expected}"
                    )
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))

    def _path(self, name: str) -> str:
        return self.paths.get(name, f"{self.folder}/{name}.parquet")

    def _catalog_folder(self, name: str) -> str | None:
        """Return a catalog table's location if it is unpartitioned Parquet, otherwise None."""
        self.spark.catalog.refreshTable(self.catalog[name])
        metadata = self._described(name)
        is_unpartitioned_parquet = (
            metadata.get("Provider") == "parquet"
            and "# Partition Information" not in metadata
        )
        return unquote(metadata["Location"]) if is_unpartitioned_parquet else None

    def _described(self, name: str) -> dict[str, str]:
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": self.catalog[name]}
        )
        return {row.col_name: row.data_type for row in metadata_df.collect()}


# Any object that supports looking up source tables by name.
Tables = Warehouse | Mapping[str, DataFrame]


def _extend_declared_schema(name: str, stored_schema: StructType) -> StructType:
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    extra_fields = [
        column
        for column in stored_schema
        if column.name.lower() not in declared_schema.names
    ]
    return StructType([*declared_schema, *extra_fields])


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    # toDF drops the table qualifier, which would otherwise stop Spark from recognizing that a
    # union of two bucketed tables is still bucketed.
    return (
        df.select(*declared_schema.names)
        .to(declared_schema)
        .toDF(*declared_schema.names)
    )

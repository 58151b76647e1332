"""A log of a table's processed files, so that incremental jobs can skip them.

The log is itself a table and is anti-joined with the folder's file listing. The query plan
contains at most ``MAX_SPANS`` modification time ranges, regardless of the number of files.
"""

import heapq
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_micros

from wealthloom.scratch import materialize
from wealthloom.sources.keyed_table import KeyedTable
from wealthloom.sources.warehouse import Warehouse

MAX_SPANS = 16

_MICROSECONDS_PER_HOUR = 3_600 * 10**6
_SCHEMA = "file_path string, file_size bigint, modified_at bigint"
_FILE = ["file_path", "file_size", "modified_at"]


@dataclass(frozen=True)
class Backlog:
    """The ``rows`` of a table's unprocessed files, and possibly of files written between them."""

    rows: DataFrame
    _files: DataFrame | None
    _log: KeyedTable

    @classmethod
    def of(cls, warehouse: Warehouse, name: str, log_path: str) -> "Backlog":
        """Return a table's unprocessed backlog, or the whole table if its files cannot be listed.

        Modified files count as new, and late-arriving files with old timestamps are detected too.
        Processed files dated between such a late file and the recent ones are skipped.
        """
        log = KeyedTable(warehouse.spark, log_path, _SCHEMA)
        # List the files before reading the table, so that the scan covers every listed file.
        listing_df = warehouse.listing(name)
        df = warehouse[name]
        if listing_df is None:
            return cls(df, None, log)
        files = materialize(
            listing_df.select(_file_key_columns()).join(log.read(), _FILE, "left_anti")
        )
        if not (time_ranges := _get_modification_time_ranges(files)):
            return cls(df.limit(0), None, log)
        in_any_range = reduce(
            or_, (_modified_at().between(*bounds) for bounds in time_ranges)
        )
        return cls(df.filter(in_any_range), files, log)

    @property
    def has_files(self) -> bool:
        """Whether the table's files can be listed and any of them are unprocessed."""
        return self._files is not None

    def finish(self, still_needed: DataFrame | None = None) -> None:
        """Mark the files as processed, except those containing any ``still_needed`` rows."""
        if (processed_df := self._files) is None:
            return
        if still_needed is not None:
            pending_df = still_needed.select(_file_key_columns()).distinct()
            processed_df = processed_df.join(pending_df, _FILE, "left_anti")
        self._log.upsert(self._log.next_version(), processed_df.hint("rebalance"))


def _get_modification_time_ranges(files: DataFrame) -> list[tuple[int, int]]:
    """Return ranges covering the files' modification times, split at the largest gaps.

    Collects one row per hour that has a file, so the row count is bounded by elapsed time.
    """
    by_hour = files.groupBy(floor(col("modified_at") / _MICROSECONDS_PER_HOUR))
    agg_exprs = F.min("modified_at").alias("first"), F.max("modified_at").alias("last")
    if not (hourly_ranges := sorted(by_hour.agg(*agg_exprs).collect())):
        return []
    gaps = ((earlier.last, later.first) for earlier, later in pairwise(hourly_ranges))
    largest_gaps = heapq.nlargest(MAX_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [
        hourly_ranges[0].first,
        *chain(*sorted(largest_gaps)),
        hourly_ranges[-1].last,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _file_key_columns() -> list[Column]:
    metadata = col("_metadata")
    return [metadata[name].alias(name) for name in _FILE[:2]] + [
        _modified_at().alias("modified_at")
    ]


def _modified_at() -> Column:
    return unix_micros("_metadata.file_modification_time")

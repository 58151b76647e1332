"""An incrementally maintained table of weekday returns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import timestamp_ntz_literal
from wealthloom.jobs.series_memory import SeriesStateStore
from wealthloom.operators.returns import compute_revised_weekday_returns
from wealthloom.scratch import released_afterwards
from wealthloom.sources.file_log import Backlog
from wealthloom.sources.filesystem import Location
from wealthloom.sources.keyed_table import KeyedTable
from wealthloom.sources.warehouse import Warehouse

_SCHEMA = "portfolio_id string, dt date, weekday_return double"


def return_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the weekday returns table, keyed by portfolio and date."""
    return KeyedTable(spark, f"{output}/weekday_returns", _SCHEMA, PORTFOLIO_DAY_KEY)


def loaded_through(table: KeyedTable) -> datetime | None:
    """Return the table's watermark: the latest ``loaded_at`` processed, if any."""
    if (version := table.latest_version()) is None:
        return None
    return datetime.fromisoformat(
        _watermark_location(table, version).read_text().split()[0]
    )


@released_afterwards()
def update(
    warehouse: Warehouse, output: str, before: datetime | None = None
) -> DataFrame:
    """Merge cumulative returns loaded since the last update and earlier than ``before``, if given.

    The result matches a full rebuild: a late-arriving row also updates or deletes the next return.
    Rows loaded exactly at the watermark are reprocessed, in case their load was still in
    progress. Filters on ``loaded_at`` are not pushed down to the Parquet scan, so fully
    processed files are logged and skipped instead.
    """
    table = return_table(warehouse.spark, output)
    state_store = SeriesStateStore(warehouse.spark, table.path)
    version = table.next_version()
    is_new = is_before_cutoff = (
        lit(True)
        if before is None
        else col("loaded_at") < timestamp_ntz_literal(before)
    )
    if watermark := loaded_through(table):
        is_new = is_before_cutoff & (
            col("loaded_at") >= timestamp_ntz_literal(watermark)
        )
        if state_store.lags_behind(version):
            history_df = warehouse["cumulative_returns"].filter(
                col("loaded_at") <= timestamp_ntz_literal(watermark)
            )
            state_store.catch_up(version, history_df)

    backlog = Backlog.of(warehouse, "cumulative_returns", f"{table.path}/merged_files")
    new_df = backlog.rows.filter(is_new)
    if new_watermark := new_df.agg(F.max("loaded_at")).first()[0]:
        # Write the watermark first so that it takes effect when its version is committed.
        _watermark_location(table, version).write_text(new_watermark.isoformat())
        with state_store.take_in(version, new_df) as observations_df:
            changes_df = compute_revised_weekday_returns(observations_df)
            table.upsert(
                version, changes_df, delete_where=col("weekday_return").isNull()
            )
    backlog.finish(still_needed=backlog.rows.filter(~is_before_cutoff))
    return table.read()


def _watermark_location(table: KeyedTable, version: int) -> Location:
    return Location(table.spark, f"{table.path}/loaded_through/{version}")

"""Per-series state that lets an incremental return job avoid scanning the full history.

The state holds each portfolio's most recent rows (``tail``) and last observed date in each month
(``month_ends``). On-time rows only need the tail. For late-arriving rows, the month ends identify
which months to read from the observation log, which holds all rows sorted by month and portfolio.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    explode,
    get,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
)

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import month_start, weekday_on_or_before
from wealthloom.functions.numbers import finite_or_null
from wealthloom.operators.pruning import filter_portfolio_months
from wealthloom.scratch import cached
from wealthloom.sources.keyed_table import KeyedTable

_TAIL_ROWS = 7
_TAIL_STATE_SCHEMA = "portfolio_id string, tail array<struct<dt: date, twr: double>>, month_ends array<date>"
_LOG_SCHEMA = "portfolio_id string, dt date, twr double"


class SeriesStateStore:
    """Series state stored under a job's ``base_path``, versioned in sync with the job's table."""

    def __init__(self, spark: SparkSession, base_path: str):
        cluster_cols = [month_start("dt"), *map(col, PORTFOLIO_DAY_KEY)]
        self._log = KeyedTable(
            spark, f"{base_path}/observations", _LOG_SCHEMA, cluster_by=cluster_cols
        )
        self._ends = KeyedTable(
            spark, f"{base_path}/series_ends", _TAIL_STATE_SCHEMA, ["portfolio_id"]
        )

    @contextmanager
    def take_in(self, version: int, new_df: DataFrame) -> Iterator[DataFrame]:
        """Ingest new cumulative returns and yield the rows needed to recompute affected returns.

        It is safe to retry a ``version`` after an interruption.
        """
        self.catch_up(version, self._log.read(before=version))
        self._log.upsert(version, _to_log_rows(new_df))
        state_df = self._ends.read(before=version)
        with cached(
            _join_new_rows_with_state(self._log.read_version(version), state_df)
        ) as updates_df:
            self._ends.upsert(version, _advance_state(updates_df))
            new_rows_df = updates_df.select(
                "portfolio_id", inline("new"), lit(True).alias("is_new")
            )
            yield (
                new_rows_df.union(self._known_around(updates_df, version))
                if version
                else new_rows_df
            )

    def lags_behind(self, version: int) -> bool:
        """Return whether the state store is missing any version before ``version``."""
        return min(self._log.next_version(), self._ends.next_version()) < version

    def catch_up(self, version: int, history_df: DataFrame) -> None:
        """Backfill missing versions before ``version`` from ``history_df``, which has all their rows."""
        for table, transform in (
            (self._log, _to_log_rows),
            (self._ends, self._ends_of),
        ):
            for missing in range(table.next_version(), version):
                table.upsert(
                    missing,
                    transform(
                        history_df if missing == version - 1 else history_df.limit(0)
                    ),
                )

    def _known_around(self, updates_df: DataFrame, version: int) -> DataFrame:
        lookback_df = filter_portfolio_months(
            self._log.read(before=version), _get_lookback_months(updates_df)
        )
        context_df = updates_df.select("portfolio_id", inline("tail")).union(
            lookback_df
        )
        return context_df.select(
            *PORTFOLIO_DAY_KEY, finite_or_null(col("twr")), lit(False)
        )

    def _ends_of(self, rows: DataFrame) -> DataFrame:
        return _advance_state(
            _join_new_rows_with_state(rows, self._ends.read(before=0))
        )


def _to_log_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows before logging, since the log's sort would send all duplicates to one task."""
    return rows.select(*PORTFOLIO_DAY_KEY, "twr").distinct()


def _join_new_rows_with_state(rows: DataFrame, state_df: DataFrame) -> DataFrame:
    """Collect each portfolio's rows into a sorted ``new`` array and left join its stored state."""
    observations = collect_set(struct("dt", finite_or_null(col("twr")).alias("twr")))
    grouped_df = rows.groupBy("portfolio_id").agg(sort_array(observations).alias("new"))
    return grouped_df.join(state_df, "portfolio_id", "left")


def _get_lookback_months(updates_df: DataFrame) -> DataFrame:
    """Return the ``(portfolio_id, month)`` pairs to read for late rows not covered by the tail.

    These months cover the weekday on or before each late row, the row preceding that weekday,
    the next row, and the weekend following the next row.
    """
    weekday = weekday_on_or_before("dt")
    prev_month_end = array_max(F.filter("month_ends", lambda day: day < weekday))
    next_month_end = array_min(F.filter("month_ends", lambda day: day > col("dt")))
    dates = array_compact(
        array(
            prev_month_end, weekday, "dt", next_month_end, date_add(next_month_end, 2)
        )
    )
    return (
        updates_df.filter(size("tail") == _TAIL_ROWS)
        .select("portfolio_id", "tail", "month_ends", explode("new.dt").alias("dt"))
        .filter(get("tail", 0)["dt"] >= weekday)
        .select("portfolio_id", explode(F.transform(dates, month_start)).alias("month"))
        .distinct()
    )


def _advance_state(updates_df: DataFrame) -> DataFrame:
    def merge_sorted(state_col: str, new_col: str) -> Column:
        return sort_array(concat(coalesce(state_col, array()), new_col))

    def is_last_in_month(day: Column, index: Column) -> Column:
        return ~month_start(day).eqNullSafe(month_start(get("days", index + 1)))

    latest_rows = array_distinct(
        F.slice(reverse(merge_sorted("tail", "new")), 1, 2 * _TAIL_ROWS)
    )
    return updates_df.withColumn("days", merge_sorted("month_ends", "new.dt")).select(
        "portfolio_id",
        reverse(F.slice(latest_rows, 1, _TAIL_ROWS)).alias("tail"),
        F.filter("days", is_last_in_month).alias("month_ends"),
    )

"""Format and parse cohort labels in column headers and roster file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, col, concat, lit, regexp_extract, struct

from wealthloom.domain import Cohort

_HEADER_PATTERN = r"(?s)\A(.+) ([0-9]{1,3})\z"
_ROSTER_FILE_PATTERN = (
    r"(?s)\Aids_(.+)_([0-9]{1,3})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
)


def cohort_label() -> Column:
    """Return the row's ``<strategy> <risk>`` label, or null if either part is null."""
    return concat("strategy", lit(" "), col("risk_level").cast("string"))


def in_cohorts(cohorts: Sequence[Cohort]) -> Column:
    """Check whether the row belongs to one of the given cohorts."""
    return cohort_label().isin([cohort.label() for cohort in cohorts])


def cohort_array(cohorts: Sequence[Cohort]) -> Column:
    """Return the cohorts as a literal array of ``(strategy, risk_level)`` structs."""
    strategies = lit([cohort.strategy for cohort in cohorts])
    risk_levels = lit([cohort.risk_level for cohort in cohorts])
    pairs = arrays_zip(strategies, risk_levels)
    return pairs.cast("array<struct<strategy: string, risk_level: int>>")


def is_cohort_header(header: Column) -> Column:
    """Check whether a column header is text followed by a space and one to three digits."""
    return header.rlike(_HEADER_PATTERN)


def parse_cohort_header(header: Column) -> dict[str, Column]:
    """Extract ``strategy`` and ``risk_level`` from a cohort column header."""
    return {
        "strategy": regexp_extract(header, _HEADER_PATTERN, 1),
        "risk_level": regexp_extract(header, _HEADER_PATTERN, 2).try_cast("int"),
    }


def parse_roster_file_name(file_name: Column) -> Column:
    """Parse ``ids_<strategy>_<risk>_<yyyy-MM-dd>.csv`` into ``(dt, strategy, risk_level)``.

    ``dt`` is null unless the file name matches this pattern exactly and has a valid date.
    """
    return struct(
        regexp_extract(file_name, _ROSTER_FILE_PATTERN, 3).try_cast("date").alias("dt"),
        regexp_extract(file_name, _ROSTER_FILE_PATTERN, 1).alias("strategy"),
        regexp_extract(file_name, _ROSTER_FILE_PATTERN, 2)
        .try_cast("int")
        .alias("risk_level"),
    )

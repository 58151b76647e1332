"""Derive cohort membership from the fixed and daily roster files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    posexplode,
    struct,
    when,
)

from wealthloom.domain import COHORT_KEY, Cohort, Period
from wealthloom.functions.cohorts import (
    parse_cohort_header,
    in_cohorts,
    is_cohort_header,
    parse_roster_file_name,
)
from wealthloom.functions.csv_text import parse_csv_line
from wealthloom.functions.dates import in_period
from wealthloom.operators.day_sets import pack_days, consecutive_day_ranges
from wealthloom.scratch import materialize


def parse_fixed_rosters(lines: DataFrame) -> DataFrame:
    """Return ``(strategy, risk_level, external_id)`` for each non-empty cell of the wide rosters.

    Columns vary between files, so each cell is joined to its own file's header.
    """
    ids = _cells(lines.filter(col("line_no") != 0), "external_id")
    return (
        ids.filter(col("external_id") != "")
        .join(parse_cohort_columns(lines), ["file_name", "position"])
        .select(*COHORT_KEY, "external_id")
    )


def parse_cohort_columns(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, position, strategy, risk_level)`` for columns with a cohort header."""
    header = col("heading")
    columns = _parse_headers(lines).filter(is_cohort_header(header))
    return columns.withColumns(parse_cohort_header(header)).drop("heading")


def ignored_headings(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, position, heading)`` for columns without a cohort header."""
    return _parse_headers(lines).filter(~is_cohort_header(col("heading")))


def _parse_headers(lines: DataFrame) -> DataFrame:
    return _cells(lines.filter(col("line_no") == 0), "heading")


def _cells(lines: DataFrame, output_col: str) -> DataFrame:
    """Explode CSV lines into cells, skipping the row index in the first column."""
    cells = posexplode(parse_csv_line(col("line_text"))).alias("position", output_col)
    return lines.select("file_name", cells).filter(col("position") > 0)


def parse_daily_rosters(daily_rosters: DataFrame) -> DataFrame:
    """Return ``(dt, strategy, risk_level, external_id)`` for each id in a validly named daily file.

    File names are parsed once per file rather than once per row.
    """
    files = materialize(_parse_file_names(daily_rosters).filter(col("dt").isNotNull()))
    ids = daily_rosters.filter(col("external_id").isNotNull())
    return ids.join(files, "file_name").select("dt", *COHORT_KEY, "external_id")


def get_listings_in_scope(
    daily_rosters: DataFrame, period: Period, cohorts: Sequence[Cohort]
) -> DataFrame:
    """Return the ``parse_daily_rosters`` rows for the given period and cohorts."""
    return parse_daily_rosters(daily_rosters).filter(
        in_period("dt", period) & in_cohorts(cohorts)
    )


def find_misnamed_files(daily_rosters: DataFrame) -> DataFrame:
    """Return the daily file names that cannot be parsed into a cohort and date."""
    return (
        _parse_file_names(daily_rosters).filter(col("dt").isNull()).select("file_name")
    )


def _parse_file_names(daily_rosters: DataFrame) -> DataFrame:
    """Parse distinct file names. The generator stops filters being pushed down to every line."""
    parts = inline(array(parse_roster_file_name(col("file_name"))))
    return daily_rosters.select("file_name").distinct().select("file_name", parts)


def times_listed(listings: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct listing."""
    return listings.groupBy(*listings.columns).agg(count("*").alias("times_listed"))


def member_universe(listings: DataFrame) -> DataFrame:
    """Return the distinct external ids in the listings."""
    return listings.select("external_id").distinct()


def membership_spells(listings: DataFrame) -> DataFrame:
    """Collapse daily listings into ranges of consecutive days per external id and cohort."""
    member_keys = ["external_id", *COHORT_KEY]
    return consecutive_day_ranges(pack_days(listings, member_keys), member_keys).select(
        *member_keys,
        col("first_dt").alias("valid_from"),
        col("last_dt").alias("valid_to"),
        (datediff("last_dt", "first_dt") + 1).alias("day_count"),
    )


def find_single_cohort_members(listings: DataFrame) -> DataFrame:
    """Return the ids listed in exactly one cohort, with their date range and listed day count."""
    cohort = struct(*COHORT_KEY)
    return (
        membership_spells(listings)
        .groupBy("external_id")
        .agg(
            when(F.min(cohort) == F.max(cohort), F.min(cohort)).alias("cohort"),
            F.min("valid_from").alias("first_dt"),
            F.max("valid_to").alias("last_dt"),
            F.sum("day_count").alias("listed_days"),
        )
        .filter(col("cohort").isNotNull())
        .select("external_id", "cohort.*", "first_dt", "last_dt", "listed_days")
    )

"""Pivot to wide format with one column per cohort. Data stays in long format until this step."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, inline, lit, year

from wealthloom.domain import COHORT_KEY, Cohort, Period
from wealthloom.functions.cohorts import cohort_array, cohort_label, in_cohorts
from wealthloom.operators.skew import with_running_totals

ColumnNamer = Callable[[Cohort], str]


def calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return a date spine with one ``dt`` row for each day of the period."""
    day = date_add(lit(period.start), col("id").cast("int"))
    return spark.range(period.day_count).select(day.alias("dt"))


def cohort_days(
    spark: SparkSession, period: Period, cohorts: Sequence[Cohort]
) -> DataFrame:
    """Return every ``(dt, strategy, risk_level)`` combination that a report must cover."""
    return calendar(spark, period).select("dt", inline(cohort_array(cohorts)))


def cohort_matrix(
    df: DataFrame,
    index_col: str,
    value_col: str,
    cohorts: Sequence[Cohort],
    column_namer: ColumnNamer = Cohort.label,
) -> DataFrame:
    """Pivot ``value_col`` by cohort, with a row per ``index_col`` value found in any cohort.

    The pivot values are explicit, so a cohort without rows still gets a column. A single
    range shuffle serves both the pivot and the output ordering.
    """
    cells = _cells(df, index_col, value_col, cohorts).repartitionByRange(index_col)
    return _pivot_by_cohort(cells, index_col, value_col, cohorts, column_namer)


def day_matrix(
    df: DataFrame,
    value_col: str,
    period: Period,
    cohorts: Sequence[Cohort],
    column_namer: ColumnNamer = Cohort.label,
) -> DataFrame:
    """Build a daily ``cohort_matrix`` for a period, partitioned by year to sort without sampling."""
    year_offset = year("dt") - period.start.year
    cells = _cells(df, "dt", value_col, cohorts).withColumn("year", year_offset)
    by_year = cells.repartitionById(period.end.year - period.start.year + 1, "year")
    return _pivot_by_cohort(by_year, "dt", value_col, cohorts, column_namer)


def _cells(
    df: DataFrame, index_col: str, value_col: str, cohorts: Sequence[Cohort]
) -> DataFrame:
    return df.filter(in_cohorts(cohorts)).select(
        index_col, cohort_label().alias("cohort"), value_col
    )


def _pivot_by_cohort(
    cells: DataFrame,
    index_col: str,
    value_col: str,
    cohorts: Sequence[Cohort],
    column_namer: ColumnNamer,
) -> DataFrame:
    group_keys = cells.drop("cohort", value_col).columns
    return (
        cells.groupBy(group_keys)
        .pivot("cohort", [cohort.label() for cohort in cohorts])
        .agg(F.max(value_col))
        .drop(*(key for key in group_keys if key != index_col))
        .sortWithinPartitions(index_col)
        .toDF(index_col, *map(column_namer, cohorts))
    )


def roster_matrix(
    members: DataFrame,
    cohorts: Sequence[Cohort],
    column_namer: ColumnNamer = Cohort.label,
) -> DataFrame:
    """Pivot distinct members into one null-padded column of ascending external ids per cohort."""
    ranked = with_running_totals(members, COHORT_KEY, ["external_id"], lit(1))
    positions = ranked.withColumn("position", col("running_total") - 1)
    return cohort_matrix(positions, "position", "external_id", cohorts, column_namer)

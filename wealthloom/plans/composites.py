"""Cohort returns over a fixed roster."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.domain import STANDARD_COHORTS
from wealthloom.jobs import composites as job
from wealthloom.jobs.daily_cohorts import Scope, build_detail_rows
from wealthloom.jobs.rosters import load_fixed
from wealthloom.operators import composites
from wealthloom.operators.daily_cohorts import cohort_means
from wealthloom.operators.rosters import parse_fixed_rosters
from wealthloom.plans.settings import (
    COMPOSITE_CUTOFF,
    COMPOSITE_PERIOD,
    DAILY_ROSTER_PERIOD,
)
from wealthloom.scratch import materialize, make_scratch_path
from wealthloom.sources.warehouse import Warehouse


def composite_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three stages to build the upload report of mean weekday returns per cohort."""
    output_path = make_scratch_path(spark, "composites")
    return job.run(
        Warehouse(spark, folder), output_path, COMPOSITE_CUTOFF, COMPOSITE_PERIOD
    )


def eligible_roster_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and read back the eligible members of each standard cohort (stage 1)."""
    output_path = make_scratch_path(spark, "composites")
    job.export_roster(
        Warehouse(spark, folder), output_path, COMPOSITE_CUTOFF, STANDARD_COHORTS
    )
    return job.roster_csv(spark, output_path).wide()


def composite_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and read back each standard cohort's mean return per weekday (stage 2)."""
    tables = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "composites")
    job.export_roster(tables, output_path, COMPOSITE_CUTOFF, STANDARD_COHORTS)
    job.export_matrix(tables, output_path, COMPOSITE_PERIOD)
    return job.matrix_csv(spark, output_path).wide()


def fixed_roster_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the wide roster files into a single long-format membership table."""
    return load_fixed(
        Warehouse(spark, folder), make_scratch_path(spark, "fixed-roster")
    )


def eligible_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each composite's eligible members in long format, including pilot strategies."""
    return composites.eligible_members(
        *_load_eligibility_inputs(spark, folder), COMPOSITE_CUTOFF
    )


def excluded_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster members excluded from the composites, with the exclusion reason."""
    return composites.excluded_members(
        *_load_eligibility_inputs(spark, folder), COMPOSITE_CUTOFF
    )


def composite_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each composite's weekday returns and the number of contributing portfolios."""
    tables = Warehouse(spark, folder)
    return composites.composite_returns(
        materialize(eligible_members(spark, folder)),
        tables["cumulative_returns"],
        tables["portfolios"],
        COMPOSITE_PERIOD,
    )


def composite_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each composite's monthly return into additive per-portfolio contributions."""
    tables = Warehouse(spark, folder)
    members = eligible_members(spark, folder)
    cumulative_returns = tables["cumulative_returns"]
    portfolios = tables["portfolios"]
    returns = composites.member_returns(
        members, cumulative_returns, portfolios, COMPOSITE_PERIOD
    )
    return composites.monthly_contributions(returns)


def composite_vs_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each composite's growth curve with the benchmark for its risk level."""
    benchmarks = Warehouse(spark, folder)["benchmark_returns"]
    return composites.growth_against_benchmark(
        composite_returns(spark, folder), benchmarks
    )


def fixed_vs_daily_roster_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference between monthly fixed-roster and daily-roster returns."""
    detail = build_detail_rows(Warehouse(spark, folder), Scope(DAILY_ROSTER_PERIOD))
    return composites.monthly_roster_gap(
        composite_returns(spark, folder),
        cohort_means(detail),
        DAILY_ROSTER_PERIOD,
        STANDARD_COHORTS,
    )


def _load_eligibility_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    tables = Warehouse(spark, folder)
    roster_entries = parse_fixed_rosters(tables["fixed_roster_lines"])
    return roster_entries, tables["cumulative_returns"], tables["portfolios"]

"""Year-end report release."""

from pyspark.sql import DataFrame, SparkSession

from wealthloom.jobs import release as job
from wealthloom.jobs.daily_cohorts import Scope
from wealthloom.plans import settings
from wealthloom.scratch import make_scratch_path
from wealthloom.sources.warehouse import Warehouse

YEAR_END = job.ReleasePlan(
    settings.RELEASE_DATE,
    settings.COMPOSITE_CUTOFF,
    settings.COMPOSITE_PERIOD,
    Scope(settings.DAILY_ROSTER_PERIOD),
    settings.YEAR,
)


def report_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four main reports together as of January 1 and return their control totals."""
    return job.publish(
        Warehouse(spark, folder), make_scratch_path(spark, "release"), YEAR_END
    ).manifest()

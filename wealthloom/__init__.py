"""Portfolio performance, compliance and holdings analytics on Apache Spark."""

from wealthloom.domain import STANDARD_COHORTS, Cohort, Period
from wealthloom.session import build_session
from wealthloom.sources.warehouse import Warehouse

__all__ = ["STANDARD_COHORTS", "Cohort", "Period", "Warehouse", "build_session"]

"""Registry of standard reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wealthloom.plans import (
    adhoc,
    allocations,
    composites,
    daily_cohorts,
    deliveries,
    ledger,
    lookups,
    models,
    quality,
    release,
    returns,
    risk,
    streams,
    topups,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    lookups,
    returns,
    risk,
    composites,
    daily_cohorts,
    topups,
    ledger,
    release,
    adhoc,
    allocations,
    deliveries,
    quality,
    streams,
    models,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

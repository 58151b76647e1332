"""Write copies of the daily series bucketed by portfolio.

The series arrive by day, while most reports group by portfolio and so start with a shuffle.
When many reports run between two loads, it is cheaper to shuffle once up front. On a bucketed
copy, the same operators deduplicate, lag and compound without a shuffle.
"""

from dataclasses import replace

from wealthloom.domain import PORTFOLIO_DAY_KEY
from wealthloom.sources.warehouse import Warehouse

# The ledger is excluded because a pooled portfolio would skew its bucket, whereas the size of a
# series is bounded by the number of calendar days.
SERIES = ("cumulative_returns", "daily_returns", "navs")


def bucket_series(
    warehouse: Warehouse, output: str, prefix: str, buckets: int
) -> Warehouse:
    """Save each series as a new catalog table ``<prefix><name>``, bucketed by portfolio.

    Returns a warehouse that reads those tables. Use a new prefix for each load, such as
    ``series_20240108_``, so that reports still running on the previous copies are unaffected.
    """
    tables = {name: f"{prefix}{name}" for name in SERIES}
    for name, table in tables.items():
        df = warehouse[name].distinct().repartition(buckets, "portfolio_id")
        writer = df.write.bucketBy(buckets, "portfolio_id").sortBy(*PORTFOLIO_DAY_KEY)
        writer.saveAsTable(table, format="parquet", path=f"{output}/{table}")
    return replace(warehouse, catalog={**warehouse.catalog, **tables})

"""Run ad hoc SQL queries against the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wealthloom.sources.exports import CsvExport, ParquetExport
from wealthloom.sources.schemas import SCHEMAS
from wealthloom.sources.warehouse import Warehouse


def run_sql(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    export: CsvExport | ParquetExport | None = None,
) -> DataFrame:
    """Run a Spark SQL statement with the full source tables registered as views by name.

    Named markers such as ``:as_of`` are bound to ``parameters`` as typed values, never
    interpolated into the SQL text. If ``export`` is given, the result is also written to it.
    """
    warehouse.register_views(name for name in SCHEMAS if name in statement.lower())
    result = warehouse.spark.sql(statement, args=dict(parameters or {}))
    return result if export is None else export.write(result)

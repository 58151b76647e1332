"""Export series for caller-supplied lists of labelled portfolios."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wealthloom.operators.labels import requested_series
from wealthloom.operators.sheets import build_matrix_lines
from wealthloom.scratch import released_afterwards
from wealthloom.sources.exports import CsvExport, ParquetExport
from wealthloom.sources.schemas import SCHEMAS
from wealthloom.sources.warehouse import Warehouse

SERIES = "requested_series"
MATRICES = "nav_matrices"


def build_request(
    spark: SparkSession,
    list_name: str,
    portfolio_ids: Mapping[str, str],
    external_ids: Mapping[str, str],
) -> DataFrame:
    """Build the request for one list from mappings of labels to portfolio ids and external ids."""
    rows = [
        (label, list_name, None, portfolio_id)
        for label, portfolio_id in portfolio_ids.items()
    ]
    rows += [
        (label, list_name, external_id, None)
        for label, external_id in external_ids.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["id_labels"])


@released_afterwards()
def export(
    warehouse: Warehouse, output: str, request: DataFrame, start: date, end: date
) -> DataFrame:
    """Save the NAVs, cumulative returns and period return for every label in ``request``.

    ``request`` has the ``id_labels`` schema. Each list also gets a date-by-label CSV, newest date
    first, in which a label without a series has an empty column. All CSVs are saved in one write.
    """
    spark = warehouse.spark
    tables = (warehouse[name] for name in ("portfolios", "navs", "cumulative_returns"))
    series = ParquetExport(spark, output, SERIES).write(
        requested_series(request, *tables, start, end)
    )
    lines = build_matrix_lines(request, series.filter("in_navs"), "nav")
    CsvExport(spark, output, MATRICES).replace_lines(lines)
    return series.drop("in_navs")

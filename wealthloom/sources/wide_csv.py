"""Wide-format CSV exports: an index column, then one ``<strategy> <risk>`` column per cohort."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.types import ArrayType, StructField, StructType

from wealthloom.domain import Cohort
from wealthloom.functions.cohorts import cohort_array
from wealthloom.sources.exports import CsvExport


class WideCsv:
    """A wide-format CSV, read with a schema built from the ``index`` and ``cell`` fields."""

    def __init__(self, export: CsvExport, index: StructField, cell: StructField):
        headers = export.headings()[1:]
        self.cohorts = [Cohort.from_label(header) for header in headers]
        self._index = index.name
        self._cell = cell.name
        self._cell_type = cell.dataType
        cell_fields = [
            StructField(name, cell.dataType)
            for name in _disambiguate_column_names(headers)
        ]
        self._rows = export.read(StructType([index, *cell_fields]))

    def wide(self) -> DataFrame:
        """Return the data in wide format, with column names such as ``core_green_10``."""
        return self._rows.toDF(self._index, *map(Cohort.column_name, self.cohorts))

    def long(self) -> DataFrame:
        """Unpivot to one ``(index, strategy, risk_level, cell)`` row per non-empty cell."""
        column_names = [f"cell_{position}" for position in range(len(self.cohorts))]
        cells = array(*column_names).cast(ArrayType(self._cell_type))
        return (
            self._rows.toDF(self._index, *column_names)
            .select(self._index, posexplode(cells).alias("column", self._cell))
            .filter(col(self._cell).cast("string") != "")
            .withColumn("cohort", cohort_array(self.cohorts)[col("column")])
            .select(self._index, "cohort.*", self._cell)
        )


def _disambiguate_column_names(headers: list[str]) -> list[str]:
    """Append the column position to headers that collide when case is ignored.

    Strategy names are case-sensitive, but Spark column names are not.
    """
    header_counts = Counter(header.lower() for header in headers)
    return [
        header if header_counts[header.lower()] == 1 else f"{header} ({position})"
        for position, header in enumerate(headers)
    ]

"""Parse and format CSV lines whose column count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Match a comma followed by either a fully quoted cell or anything up to the next comma.
_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings, preserving whitespace."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    return transform(cells, _unquote_cell)


def format_csv_line(cells: Column) -> Column:
    """Join cells into a CSV line, quoting any that are empty or contain special characters."""
    return array_join(transform(cells, _quote_cell), ",")


def _quote_cell(cell: Column) -> Column:
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(cell)


def _unquote_cell(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) > 1)
    unquoted = substring(cell, 2, length(cell) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(cell)

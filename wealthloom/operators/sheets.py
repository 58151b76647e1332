"""Build many date-by-label matrices at once, each with its own header.

A pivot needs its columns at planning time, so it would take one query per matrix. Instead, headers
are treated as data and each matrix is rendered as CSV lines, so a single partitioned write
produces one directory per list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    datediff,
    desc_nulls_first,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from wealthloom.functions.csv_text import format_csv_line
from wealthloom.scratch import materialize

CELLS_PER_FILE = 10_000_000


def build_matrix_lines(
    labels: DataFrame,
    cells: DataFrame,
    value_col: str,
    cells_per_file: int = CELLS_PER_FILE,
) -> DataFrame:
    """Return ``(list_name, line)``, distributed and sorted for a write partitioned by ``list_name``.

    Both inputs have ``list_name`` and ``label``; ``cells`` also has ``dt`` and a numeric
    ``value_col``, with one row per list, label and date. Each list gets a column per label in
    sorted order, even if empty, and a line per date with data, latest first. A list exceeding
    ``cells_per_file`` is split by date into files written by separate tasks, each with a header.
    """
    num_tasks = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layouts = materialize(_build_layouts(labels, cells, cells_per_file, num_tasks))
    layout_columns = layouts.drop("labels").columns
    label_positions = layouts.select(
        *layout_columns, posexplode("labels").alias("position", "label")
    )

    file_index = floor(
        datediff("last_dt", "dt").cast("long") * col("files") / col("days")
    )
    body = cells.join(label_positions, ["list_name", "label"]).select(
        (col("first_task") + file_index).cast("int").alias("task"),
        "list_name",
        "dt",
        "width",
        struct("position", col(value_col).cast("string").alias("text")).alias("cell"),
    )
    # A header row has a null date and stores its full text in the last cell.
    header_line = format_csv_line(array_prepend("labels", "dt"))
    headers = layouts.select(
        explode(sequence("first_task", col("first_task") + col("files") - 1)),
        "list_name",
        lit(None),
        "width",
        struct((col("width") - 1).alias("position"), header_line.alias("text")),
    )
    return (
        body.union(headers)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "list_name", "dt", "width")
        .agg(sort_array(collect_list("cell")).alias("cells"))
        .sortWithinPartitions("list_name", desc_nulls_first("dt"))
        .select(
            "list_name",
            coalesce(_format_matrix_line(), col("cells")[0].text).alias("line"),
        )
    )


def _build_layouts(
    labels: DataFrame, cells: DataFrame, cells_per_file: int, num_tasks: int
) -> DataFrame:
    """Compute each list's labels and file count, assigning consecutive tasks from a hashed offset."""
    headers = labels.groupBy("list_name").agg(
        sort_array(collect_set("label")).alias("labels")
    )
    date_ranges = cells.groupBy("list_name").agg(
        F.max("dt").alias("last_dt"),
        (datediff(F.max("dt"), F.min("dt")) + 1).alias("days"),
    )
    required_files = ceil(size("labels") / cells_per_file * col("days"))
    num_files = least(greatest(required_files, lit(1)), lit(num_tasks)).cast("int")
    first_task = pmod(F.hash("list_name"), num_tasks - num_files + 1)
    return headers.join(date_ranges, "list_name", "left").withColumns(
        {"width": size("labels"), "files": num_files, "first_task": first_task}
    )


def _format_matrix_line() -> Column:
    """Format the date and ``cells`` as a CSV line, with empty fields for missing positions."""

    def prepend_delimiters(cell: Column, index: Column) -> Column:
        previous_position = coalesce(get("cells", index - 1).position, lit(-1))
        return concat_ws(
            "", repeat(lit(","), cell.position - previous_position), cell.text
        )

    cells_text = array_join(transform("cells", prepend_delimiters), "")
    trailing_commas = repeat(
        lit(","), col("width") - 1 - element_at("cells", -1).position
    )
    return concat(col("dt").cast("string"), cells_text, trailing_commas)

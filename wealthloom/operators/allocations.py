"""Extract holdings from the JSON allocation tree of each portfolio and snapshot date.

Payloads are the widest rows in the warehouse. Operators that need only a few fields
parse before deduplicating, so the raw JSON is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    flatten,
    get,
    inline,
    lag,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from wealthloom.functions.numbers import array_sum, parse_number
from wealthloom.functions.payloads import (
    child_values,
    children,
    first_value,
    flatten_subtree,
)
from wealthloom.operators.payloads import with_leaves, with_root, with_shape
from wealthloom.operators.series import as_of_join

SNAPSHOT_KEY = ("portfolio_id", "snapshot_dt")
MONEY_MARKET = "Money Market"
INSTRUMENT_DEPTH = 3


def extract_from_trees(
    records: DataFrame,
    levels: int,
    output_column: str,
    extract: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per snapshot that has a tree, with ``extract(root)`` as ``output_column``."""
    extracted = _parse_roots(records, levels).select(
        *SNAPSHOT_KEY, extract(col("root")).alias(output_column)
    )
    return _deduplicate_snapshots(extracted)


def asset_classes(records: DataFrame) -> DataFrame:
    """Extract the top-level ``(name, value)`` lines as ``classes`` for each snapshot with a tree."""
    return extract_from_trees(records, 1, "classes", child_values)


def _parse_roots(records: DataFrame, levels: int) -> DataFrame:
    return (
        with_root(records, levels)
        .filter(col("root").isNotNull())
        .select(*SNAPSHOT_KEY, "root")
    )


def _deduplicate_snapshots(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(list(SNAPSHOT_KEY))


def explode_classes(df: DataFrame) -> DataFrame:
    """Explode the ``classes`` array into ``position``, ``class_name`` and ``value``."""
    exploded = df.select("*", posexplode("classes").alias("position", "line"))
    fields = {"class_name": col("line.name"), "value": col("line.value")}
    return exploded.withColumns(fields).drop("classes", "line")


def top_level(records: DataFrame) -> DataFrame:
    """Return each top-level asset class's position and value, without merging duplicate names."""
    return explode_classes(asset_classes(records))


def nodes(records: DataFrame, max_depth: int = INSTRUMENT_DEPTH) -> DataFrame:
    """Return one row per node value down to ``max_depth``. A node with no values yields one row."""
    return (
        _flatten_nodes(_deduplicate_snapshots(records), max_depth)
        .select("*", posexplode_outer("values.rawValue").alias("value_index", "text"))
        .withColumn("value", parse_number(col("text")))
        .select(*SNAPSHOT_KEY, "node_path", "depth", "name", "value_index", "value")
    )


def _flatten_nodes(records: DataFrame, max_depth: int) -> DataFrame:
    roots = _parse_roots(records, max_depth + 1)
    return roots.select(*SNAPSHOT_KEY, inline(flatten_subtree(col("root"), max_depth)))


def sum_check(
    records: DataFrame, max_depth: int = 2, tolerance: float = 0.005
) -> DataFrame:
    """Find nodes whose value differs from the sum of their children by more than ``tolerance``.

    A node is skipped if it or any of its children has no value.
    """
    parents = _flatten_nodes(records, max_depth).filter(size("line_values") > 0)
    totals = parents.select(
        *SNAPSHOT_KEY,
        "node_path",
        "name",
        first_value(col("values")).alias("value"),
        array_sum(transform("line_values", first_value)).alias("children_total"),
    )
    return totals.filter(
        F.abs(col("value") - col("children_total")) > tolerance
    ).distinct()


def profile(records: DataFrame) -> DataFrame:
    """Profile each payload's structure: top-level keys, root keys, headers and class count."""
    return _deduplicate_snapshots(with_shape(records).select(*SNAPSHOT_KEY, "shape.*"))


def class_by_name(name: str) -> Column:
    """Return the first element of ``classes`` with exactly this name, or null."""
    return get(F.filter("classes", lambda line: line["name"] == name), 0)


def class_at(position: int) -> Column:
    """Return the element of ``classes`` at the zero-based ``position``, or null."""
    return get("classes", position)


def class_values(records: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per snapshot, even if malformed, with ``columns`` derived from ``classes``.

    For example ``class_values(records, cash=class_by_name("Cash")["value"])``.
    """
    classes = with_root(records, 1).withColumn("classes", child_values(col("root")))
    return _deduplicate_snapshots(
        classes.withColumns(columns).select(*SNAPSHOT_KEY, *columns)
    )


def with_latest_class_value(
    portfolio_days: DataFrame, records: DataFrame, class_name: str, output_column: str
) -> DataFrame:
    """Add the latest parseable ``snapshot_dt`` as of each portfolio-day and the class's value in it.

    If that snapshot lacks the class, the value is null; there is no fallback to older snapshots.
    """
    values = asset_classes(records).select(
        *SNAPSHOT_KEY, class_by_name(class_name)["value"].alias(output_column)
    )
    return as_of_join(portfolio_days, values, "snapshot_dt", same_day=True)


def instrument_changes(records: DataFrame) -> DataFrame:
    """Classify instruments as opened, closed or held between consecutive parseable snapshots."""
    window = Window.partitionBy("portfolio_id").orderBy("snapshot_dt")
    snapshot_pairs = (
        extract_from_trees(records, INSTRUMENT_DEPTH, "later", _extract_instruments)
        .withColumn("previous_dt", lag("snapshot_dt").over(window))
        .withColumn("earlier", lag("later").over(window))
        .filter(col("previous_dt").isNotNull())
    )
    lines = snapshot_pairs.select(
        *SNAPSHOT_KEY,
        "previous_dt",
        posexplode(array("earlier", "later")).alias("side", "lines"),
    ).select(
        *SNAPSHOT_KEY,
        "previous_dt",
        (col("side") == 1).alias("is_later"),
        inline("lines"),
    )
    is_later = col("is_later")
    status = when(bool_and(is_later), "opened").when(bool_or(is_later), "held")
    return lines.groupBy(
        *SNAPSHOT_KEY, col("name").alias("instrument"), "previous_dt"
    ).agg(
        status.otherwise("closed").alias("status"),
        F.sum(when(~is_later, col("value"))).alias("previous_value"),
        F.sum(when(is_later, col("value"))).alias("value"),
    )


def _extract_instruments(root: Column) -> Column:
    sub_classes = flatten(transform(children(root), children))
    instruments = flatten(transform(sub_classes, child_values))
    return F.filter(instruments, lambda line: line["name"].isNotNull())


def look_through(records: DataFrame) -> DataFrame:
    """Compute firm-wide exposure per underlying holding, expanding funds of funds to any depth."""
    # Deduplication already partitions by snapshot, so the first aggregation needs no extra shuffle.
    per_portfolio = (
        with_leaves(_deduplicate_snapshots(records))
        .select(*SNAPSHOT_KEY, inline("leaves"))
        .filter(col("name").isNotNull())
        .groupBy(*SNAPSHOT_KEY, col("name").alias("holding"))
        .agg(
            F.sum(first_value(col("values"))).alias("value"),
            F.max("depth").alias("depth"),
        )
    )
    return per_portfolio.groupBy("snapshot_dt", "holding").agg(
        F.sum("value").alias("total_value"),
        count("*").alias("portfolio_count"),
        F.max("depth").alias("max_depth"),
    )
